"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Edge-case rows are handled as described in
`arbolake.llm`, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from arbolake.llm import bpe
from arbolake.llm.corpus import BYTE_TOKENIZER, read_table, tokenizer_path
from arbolake.llm.decontamination import drop_contaminated
from arbolake.llm.line_dedup import drop_repeated_lines
from arbolake.llm.near_dedup import drop_near_duplicates
from arbolake.llm.quality import drop_low_quality, fit_quality_model
from arbolake.llm.steps import steps, materialize
from arbolake.session import build_session
from arbolake.sources.scratch import tidy_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop null or blank documents."""
    deduped_df = drop_repeated_lines(docs, min_lines=1)
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, of each group of near duplicates or repeated rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens`, `token_ids` and decoded `text`."""
    path = tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(docs, path), path)
    return decoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids AS token_ids", "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with steps(spark) as step:
        for _, stage in upstream_stages:
            docs = step(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    spark = build_session()
    with tidy_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
