"""Column expressions for parsing HTML and URLs that tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Matches comments, scripts, styles and site boilerplate, up to the end of the page if unclosed.
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w+;"
_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = [
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
]
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:\s.])"
)


def extract_main_text(html: Column) -> Column:
    """Extract a page's text, stripping markup, scripts, navigation and footers."""
    return regexp_replace(
        regexp_replace(html, _BOILERPLATE_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def declared_language(html: Column) -> Column:
    """Extract the language code, without its region, from `<html>` or, failing that, `<meta>`."""
    return lower(
        coalesce(
            *(
                _extract_or_null(html, pattern)
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return _extract_or_null(lower(url), _HOST_PATTERN)


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
