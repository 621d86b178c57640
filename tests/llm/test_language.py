import pytest
from pyspark.sql.functions import col, split, trim

from arbolake.llm import markup
from arbolake.llm.language import fit_language_id_model, identify_languages
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "de": ["sch", "ung", "keit", "ü", "ein"],
    "en": ["th", "ing", "wh", "ly", "ed"],
    "fr": ["eau", "é", "oi", "que", "ç"],
}


def make_page(language, seed, declared=None, n_words=40):
    lang_attribute = f' lang="{declared}"' if declared else ""
    boilerplate = generate_text(seed, 200, SYLLABLES["en"])
    body = generate_text(seed, n_words, SYLLABLES[language])
    return f"<html{lang_attribute}><nav>{boilerplate}</nav><p>{body}</p></html>"


def make_crawl():
    """Build a mostly English crawl in which one TLD, one domain and one host are non-English."""
    sites = [(f"site{n}.com", "en") for n in range(90)] + [
        (f"w{n}.de", "de") for n in range(30)
    ]
    sites += [(f"blog{n}.paris.com", "fr") for n in range(30)] + [
        ("berlin.paris.com", "de")
    ] * 20
    return [
        (n, f"https://{host}/{n}", make_page(language, n, declared=language))
        for n, (host, language) in enumerate(sites, 100)
    ]


PROBE_PAGES = [
    (1, "http://new.org/", make_page("de", 1, n_words=0), "en"),
    (2, "http://new.de/", make_page("en", 2, n_words=0), "de"),
    (3, "http://new.paris.com/", make_page("en", 3, n_words=0), "fr"),
    (4, "http://user@Berlin.Paris.com:80/", make_page("en", 4, n_words=0), "de"),
    (5, "http://new.org/", make_page("en", 5, "FR-ca", n_words=0), "fr"),
    (6, "http://new.de/", make_page("fr", 6, "de"), "fr"),
    (7, None, make_page("de", 7, "xx"), "de"),
    (8, "no address", None, "en"),
    (8, "no address", None, "en"),
    (
        None,
        None,
        "<p" * 50_000 + ">" + generate_text(9, 100_000, SYLLABLES["fr"]) + "<script>",
        "fr",
    ),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(n, 200, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(10)
    ]
    rows += [(None, "unlabelled"), ("en", None), ("fr", "")]
    return fit_language_id_model(make_df(spark, rows, "lang string, text string"))


@pytest.mark.parametrize("paths", ["spark", "huge_data_paths"])
def test_each_signal_determines_language_when_others_are_missing(
    request, spark, model, paths
):
    request.getfixturevalue(paths)
    rows = make_crawl() + [probe[:3] for probe in PROBE_PAGES]
    pages_df = with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)).selectExpr(
        "*", "1 AS host"
    )
    predictions = identify_languages(pages_df, model).collect()
    assert len(predictions) == len(rows) and all(
        1 / 3 < row.probability <= 1 for row in predictions
    )
    probe_predictions = [
        (row.page_id, row.language) for row in predictions if (row.page_id or 0) < 100
    ]
    assert_same_rows(probe_predictions, [(probe[0], probe[3]) for probe in PROBE_PAGES])
    crawl_predictions = [row for row in predictions if (row.page_id or 0) >= 100]
    assert all(
        row.language == row.text_language == row.declared_language
        for row in crawl_predictions
    )


def test_ignores_declared_language_shared_by_all_pages(spark, model):
    rows = [
        (n, None, make_page("en" if n % 4 == 0 else "fr", n, "en"))
        for n in range(1, 100)
    ]
    pages_df = make_df(
        spark, [*rows, (0, None, make_page("en", 0, "en", n_words=0))], PAGES_SCHEMA
    )
    result_df = identify_languages(pages_df, model).where("page_id = 0")
    assert rows_of(result_df, "language", "text_language") == [("fr", None)]


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_id_model(make_df(spark, [], "lang string, text string"))
    result_df = identify_languages(
        make_df(spark, [PROBE_PAGES[5][:3]], PAGES_SCHEMA), model
    )
    assert rows_of(result_df, "language", "probability") == [("und", 1.0)]


def test_extracts_declared_language_and_main_text_from_malformed_html(spark):
    pages = [
        "<HTML class=x xml:lang='pt_BR'><script>a</p>b</SCRIPT>one&nbsp;<!-- <p>c -->two",
        '<html><meta content="es" http-equiv="Content-Language"><navy>three</navy><footer>d',
        '<html lang="english"><p lang="de">four',
    ]
    html = col("html")
    result_df = make_df(spark, zip(pages), "html string").select(
        markup.declared_language(html),
        split(trim(markup.extract_main_text(html)), " +"),
    )
    assert rows_of(result_df) == [
        (None, ["four"]),
        ("es", ["three"]),
        ("pt", ["one", "two"]),
    ]
