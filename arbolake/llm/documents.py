"""Document keys and join helpers that tolerate null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from arbolake.llm.steps import Step

# The document key is never null and sorts in document order. The digest hashes both id and text, so
# it also serves as a salt that spreads duplicate texts across partitions.
DOC_KEY = ["id", "digest"]
DOC_KEY_SCHEMA = "id bigint, digest bigint"

_NULL_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the expressions that derive `DOC_KEY` from `doc_id` and `text`."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID)).alias("id"),
        xxhash64("doc_id", "text").alias("digest"),
    ]


def doc_id_from_key(key_id: Column) -> Column:
    """Convert a key's `id` back to a `doc_id`, mapping the sentinel value to null."""
    return when(key_id != _NULL_ID, key_id)


def get_distinct_texts(docs: DataFrame, step: Step) -> DataFrame:
    """Return `DOC_KEY` and `text`, deduplicated by key. Texts are shuffled only if ids repeat."""
    texts = docs.select(*key_columns(), "text")
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        return texts
    return step(texts.dropDuplicates(DOC_KEY))


def annotate(docs: DataFrame, annotations: DataFrame, **columns: Column) -> DataFrame:
    """Left join `annotations` to `docs` and add or replace the given columns.

    Args:
        annotations: At most one row per `DOC_KEY`.
        columns: Expressions over `doc_id`, `text` and the annotation columns (null if unmatched).
    """
    keyed_docs, original_columns = _isolate_columns(docs)
    existing_names = [name.lower() for name in docs.columns]
    new_columns = {name: column.alias(name) for name, column in columns.items()}
    return _join(keyed_docs, annotations, "left").select(
        *(
            new_columns.get(name, original)
            for name, original in zip(existing_names, original_columns)
        ),
        *(column for name, column in new_columns.items() if name not in existing_names),
    )


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `DOC_KEY` is not in `keys`."""
    keyed_docs, original_columns = _isolate_columns(docs)
    return _join(keyed_docs, keys, "left_anti").select(*original_columns)


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each matching `DOC_KEY` in `keys`."""
    keyed_docs, original_columns = _isolate_columns(docs)
    return _join(keyed_docs.dropDuplicates(DOC_KEY), keys, "left_semi").select(
        *original_columns
    )


def _join(keyed_docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Sort-merge join on `DOC_KEY`.

    Never broadcast `annotations`: they grow with the corpus, and their file size does not bound
    their size in memory.
    """
    return keyed_docs.join(annotations.hint("merge"), DOC_KEY, how)


def _isolate_columns(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Add the key columns and alias the input columns to avoid name collisions.

    Returns:
        The keyed DataFrame and the expressions that restore the original columns.
    """
    aliases = [f"_input{index}" for index in range(len(docs.columns))]
    keyed_docs = docs.select("*", "doc_id", "text", *key_columns()).toDF(
        *aliases, "doc_id", "text", *DOC_KEY
    )
    return keyed_docs, [
        col(alias).alias(name) for alias, name in zip(aliases, docs.columns)
    ]
