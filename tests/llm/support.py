"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arbolake.llm.corpus import TABLE_COLUMNS
from tests.support import assert_same_rows

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "digest",
    "start",
    "end",
    "spans",
    "count",
    "first",
    "node",
    "row",
    "_input0",
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=DOCS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def words(seed, n_words, syllables=_SYLLABLES):
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(seed, n_words, syllables=_SYLLABLES):
    return " ".join(words(seed, n_words, syllables))


def replace_words(tokens, *positions, mark="x"):
    """Join `tokens` with spaces, replacing those at `positions` with `mark` plus the index."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(tokens)
    )


def lowercase_ascii(text):
    return (text or "").translate(_LOWER_CASE)


def split(text):
    return re.findall(r"[^ \t-\r]+", lowercase_ascii(text))


def shingles(tokens, size=5):
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + size]) for start in starts}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def sort_distinct_documents(rows):
    """Deduplicate `(doc_id, text)` rows and sort by id (nulls last), then by text.

    Assumes that rows with different texts have different ids.
    """
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0], row[1] or ""))


def assert_matches_sql(result_df, corpus_dir, sql, **tables):
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        assert result_df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(
            result_df.select(*expected.columns).collect(), expected.fetchall()
        )
