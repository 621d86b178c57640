"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from arbolake.llm.documents import DOC_KEY, annotate, exclude_keys
from arbolake.llm.postings import (
    build_index,
    get_document_lengths,
    find_phrases,
    extract_terms,
)
from arbolake.llm.spans import collect_spans, let, total_length
from arbolake.llm.steps import materialize
from arbolake.sources.files import TemporaryFolder
from arbolake.sources.scratch import get_shared_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_RESULT_COLUMNS = ["n_words", "n_hit", "hit_spans", "item_ids", "contaminated"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Look up every benchmark n-gram of `window_size` words in an inverted index of `docs`.

    A shorter item is treated as a single n-gram. Null text has no words, and an item without words
    matches nothing. Items with a null id count toward hits but are not listed; items that share an
    id are listed once. Duplicate rows of `docs` all get the same result.

    Args:
        benchmark: Benchmark items with `item_id` and `text` columns.

    Returns:
        `docs` with `n_words`, `n_hit` (the number of words covered by any match), `hit_spans` (the
        spans of those words), the matching `item_ids` as sorted strings, and `contaminated`: true
        if `n_hit` is positive and at least `min_hit_percent` percent of `n_words`.
    """
    results = _compute_contamination(docs, benchmark, window_size, min_hit_percent)
    return annotate(docs, results, **{name: col(name) for name in _RESULT_COLUMNS})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated."""
    return exclude_keys(
        docs,
        _compute_contamination(docs, benchmark, window_size, min_hit_percent).where(
            "contaminated"
        ),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int, min_hit_percent: int
) -> DataFrame:
    spark = docs.sparkSession
    with TemporaryFolder(spark, get_shared_folder(spark)) as path:
        index = build_index(docs, path)
        matches = find_phrases(index, _build_benchmark_windows(benchmark, window_size))
        hit_spans = collect_spans(
            matches.select(*DOC_KEY, "start", "end").distinct(), DOC_KEY
        )
        matched_items = matches.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("phrase_id")).alias("items")
        )
        n_hit = total_length(col("spans"))
        return materialize(
            get_document_lengths(index)
            .join(hit_spans, DOC_KEY, "left")
            .join(matched_items, DOC_KEY, "left")
            .select(
                *DOC_KEY,
                "n_words",
                n_hit,
                coalesce("spans", array()),
                coalesce("items", array()),
                (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words")),
            )
            .toDF(*DOC_KEY, *_RESULT_COLUMNS)
        )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    windows = let(
        extract_terms(coalesce("text", lit(""))),
        lambda terms: transform(
            sequence(lit(1), greatest(size(terms) - window_size + 1, lit(1))),
            lambda start: F.slice(terms, start, window_size),
        ),
    )
    return benchmark.select(
        col("item_id").alias("phrase_id"), explode(windows).alias("terms")
    )
