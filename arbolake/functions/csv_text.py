"""Parse and validate the CSV text of weekly extracts.

Fields are split on every comma and mapped by position, without quoting or trimming. A field is
*valid* if it parses as its type: an in-range integer, a finite decimal number or a real yyyy-MM-dd
date. A line is *well-formed* if it has 30 fields that are each empty or valid.

Spark's CSV parser is too permissive (quotes, `NaN`, `1f`, padded numbers, partial dates), so it
only receives text validated here. A single regex provides a fast path for typical lines; the few
others fall back to per-field validation. Functions take the name of the text column.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    get,
    greatest,
    lit,
    lower,
    ltrim,
    nullif,
    nvl,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring,
    substring_index,
    translate,
)

from arbolake.functions.columns import finite_or_null
from arbolake.schema import EXTRACT_SCHEMA, FIELD_TYPES, FIELDS

EXPECTED_FIELD_COUNT = len(FIELDS)
DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# Valid syntax for each field type. Range and calendar date checks are left to the cast.
# In Spark, \d matches ASCII digits only, and possessive quantifiers (trailing +) never backtrack.
_TYPE_PATTERNS = {
    "int": r"[+-]?+\d++",
    "bigint": r"[+-]?+\d++",
    "float": r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+",
    "date": f"(?!0000){DATE_PATTERN}",
}

# Fast-path patterns for empty fields and common values whose cast cannot fail: numbers too short
# to overflow, and dates that exist in every year.
_SAFE_TYPE_PATTERNS = {
    "int": r"\d{0,9}+",
    "bigint": r"\d{0,18}+",
    "float": r"(?:-\d)?+\d{0,30}+(?:\.\d+)?+",
    "date": (
        r"(?:[12]\d\d\d-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
        r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31))?+"
    ),
}
_SAFE_LINE_PATTERN = ",".join(
    _SAFE_TYPE_PATTERNS[data_type] for data_type in FIELD_TYPES.values()
)

# Skip leading blank lines and capture the next line without its LF or CRLF.
_FIRST_LINE_PATTERN = r"^(?: *+\r?\n)*+(?! *+\z)((?:[^\r\n]++|\r(?!\n))++)"

_FIELD_NAMES_SQL = f"array{tuple(FIELDS)}"
_FIELD_TYPES_SQL = f"array{tuple(FIELD_TYPES.values())}"


# Response bodies and CSV headers


def body_lines(body: str = "body") -> Column:
    """Split a response body into non-blank lines, header first. Null yields an empty array."""
    lines_sql = f"split(replace(nvl({body}, ''), '\r\n', '\n'), '\n')"
    return expr(f"filter({lines_sql}, text -> ltrim(text) <> '')")


def body_header(body: str = "body") -> Column:
    """Return the first non-blank line of a response body, or an empty string if there is none."""
    return regexp_extract(nvl(body, lit("")), _FIRST_LINE_PATTERN, 1)


def data_line_count(body: str = "body") -> Column:
    """Count the non-blank lines after the header in a response body."""
    return greatest(size(body_lines(body)) - 1, lit(0))


def starts_like_header(line: str = "line") -> Column:
    """Check whether a line starts with the first field name, ignoring case."""
    return lower(substring(line, 1, len(FIELDS[0]))) == FIELDS[0]


def column_names(header: Column | str) -> Column:
    """Split a header line into untrimmed column names, lowercasing ASCII letters only."""
    return split(translate(header, string.ascii_uppercase, string.ascii_lowercase), ",")


def field_names() -> Column:
    """Return the 30 field names as an array."""
    return expr(_FIELD_NAMES_SQL)


# Line validation


def is_non_blank(line: str = "line") -> Column:
    """Check whether a line contains anything other than spaces. Used to skip blank lines."""
    return ltrim(line) != ""


def has_number_or_date(line: str = "line") -> Column:
    """Check whether any field of a line is a number or ends in a date."""
    return col(line).rlike(
        rf"(?:(?:^|,){_TYPE_PATTERNS['float']}|{DATE_PATTERN})(?:,|\z)"
    )


def field_count(line: str = "line") -> Column:
    """Count the fields in a line as the number of commas plus one."""
    return expr(_field_count_sql(line))


def well_formed(line: str = "line") -> Column:
    """Check whether a line has exactly 30 fields, each either empty or valid."""
    return expr(f"{_matches(line, _SAFE_LINE_PATTERN)} OR ({_validate_line_sql(line)})")


def is_loadable(line: str = "line") -> Column:
    """Check whether a line is well-formed and has an id, so that it can be merged as is."""
    return well_formed(line) & (_extract_field_text("id", line) != "")


def first_invalid_field(line: str = "line") -> Column:
    """Return the name of the first non-empty field that fails to parse, or null if none does."""
    return expr(
        f"get({_FIELD_NAMES_SQL}, int({_first_invalid_position_sql(line)}) - 1)"
    )


# Parsing unvalidated lines


def read_field(name: str, line: str = "line") -> Column:
    """Parse one field of a line, returning null if it is empty, missing or invalid."""
    data_type = FIELD_TYPES[name]
    pattern = (
        rf"^(?:[^,]*+,){{{FIELDS.index(name)}}}({_TYPE_PATTERNS[data_type]})(?:,|\z)"
    )
    value = get(regexp_extract_all(line, lit(pattern)), 0).try_cast(data_type)
    return finite_or_null(value) if data_type == "float" else value


def parse_fields(line: str = "line") -> Column:
    """Parse the 30 fields into a struct, dropping extras. Empty, missing or invalid ones are null."""
    sanitized_sql = (
        f"IF({_matches(line, _SAFE_LINE_PATTERN)}, {line}, {_sanitize_line_sql(line)})"
    )
    return from_csv(expr(sanitized_sql), EXTRACT_SCHEMA)


def parse_and_validate_fields(line: str = "line") -> Column:
    """Parse like `parse_fields` and add `well_formed` as a 31st field, with one fast-path check."""
    fast_path_sql = f"{line} || ',true'"
    fallback_sql = f"{_sanitize_line_sql(line)} || ',' || ({_validate_line_sql(line)})"
    sanitized_sql = (
        f"IF({_matches(line, _SAFE_LINE_PATTERN)}, {fast_path_sql}, {fallback_sql})"
    )
    return from_csv(expr(sanitized_sql), f"{EXTRACT_SCHEMA}, well_formed boolean")


# Parsing lines already known to be well-formed, which is much cheaper


def read_checked_field(name: str, line: str = "line") -> Column:
    """Parse one field of a well-formed line, returning null if it is empty."""
    return nullif(_extract_field_text(name, line), lit("")).try_cast(FIELD_TYPES[name])


def parse_validated_fields(line: str = "line") -> Column:
    """Parse a well-formed line into a struct of 30 fields."""
    return from_csv(line, EXTRACT_SCHEMA)


def _extract_field_text(name: str, line: str) -> Column:
    return substring_index(substring_index(line, ",", FIELDS.index(name) + 1), ",", -1)


# SQL expression builders


def _matches(text_sql: str, pattern: str) -> str:
    return rf"{text_sql} RLIKE r'^(?:{pattern})\z'"


def _field_count_sql(line: str) -> str:
    return f"octet_length({line}) - octet_length(replace({line}, ',')) + 1"


def _map_fields_sql(line: str, lambda_body: str) -> str:
    """Build SQL that applies `lambda_body` to the value (`text`) and type (`kind`) of all 30 fields."""
    fields_sql = f"slice(split({line}, ',', {EXPECTED_FIELD_COUNT + 1}), 1, {EXPECTED_FIELD_COUNT})"
    return f"zip_with({fields_sql}, {_FIELD_TYPES_SQL}, (text, kind) -> {lambda_body})"


def _is_parsable_sql() -> str:
    """Build a SQL predicate that checks whether `text` parses as the data type `kind`."""
    when_clauses = []
    for data_type, pattern in _TYPE_PATTERNS.items():
        cast_sql = f"try_cast(text AS {data_type})"
        in_range_sql = (
            f"abs({cast_sql}) < float('inf')"
            if data_type == "float"
            else f"{cast_sql} IS NOT NULL"
        )
        when_clauses.append(
            f"WHEN kind = '{data_type}' AND {_matches('text', pattern)} THEN {in_range_sql}"
        )
    return f"CASE {' '.join(when_clauses)} ELSE false END"


def _sanitize_line_sql(line: str) -> str:
    """Build SQL that pads or truncates a line to 30 fields and blanks out the invalid ones."""
    sanitized_fields_sql = _map_fields_sql(line, f"IF({_is_parsable_sql()}, text, '')")
    return f"array_join({sanitized_fields_sql}, ',')"


def _first_invalid_position_sql(line: str) -> str:
    """Build SQL for the 1-based position of the first invalid field, or 0 if there is none."""
    invalid_flags_sql = _map_fields_sql(
        line, f"text <> '' AND NOT {_is_parsable_sql()}"
    )
    return f"array_position({invalid_flags_sql}, true)"


def _validate_line_sql(line: str) -> str:
    """Build SQL that validates a line field by field, short-circuiting on disallowed characters."""
    valid_chars_sql = _matches(line, r"[-+.,\deE]*+")
    return f"{valid_chars_sql} AND {_field_count_sql(line)} = {EXPECTED_FIELD_COUNT} AND {_first_invalid_position_sql(line)} = 0"
