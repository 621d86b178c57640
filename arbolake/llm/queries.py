"""Queries that run each operator over a full corpus, all with the signature `(spark, folder)`.

`folder` contains the tables defined in `arbolake.llm.corpus`. Large outputs are returned as digests
so that runs are easy to compare; call the operators directly to get the IDs and item lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from arbolake.llm import bpe
from arbolake.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    tokenizer_path,
)
from arbolake.llm.decontamination import find_contamination
from arbolake.llm.language import fit_language_id_model, identify_languages
from arbolake.llm.line_dedup import remove_repeated_lines
from arbolake.llm.near_dedup import find_near_duplicates
from arbolake.llm.neighbours import find_nearest_neighbours
from arbolake.llm.passage_dedup import remove_repeated_passages
from arbolake.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from arbolake.llm.suffix_tree import fit_suffix_tree, score_texts
from arbolake.llm.token_files import read_token_files, write_token_files
from arbolake.llm.vocabulary import load_tokenizer
from arbolake.sources.scratch import new_scratch_path

END_OF_DOCUMENT = 2


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen lines from each document, whether isolated or consecutive."""
    return remove_repeated_lines(_read_texts(spark, folder), min_lines=1)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, holding out one of four folds from training."""
    docs = _read_texts(spark, folder)
    is_held_out = _assign_fold(4) == 2
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents table."""
    model = fit_language_id_model(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), model)


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words from each document."""
    return remove_repeated_passages(_read_texts(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded text."""
    path = tokenizer_path(BYTE_TOKENIZER)
    return bpe.decode(
        bpe.encode(_read_texts(spark, folder), path), path, packed=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching item IDs."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_contamination(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return find_near_duplicates(_read_texts(spark, folder)).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each one whose ID is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on four of five folds."""
    docs = _read_texts(spark, folder)
    is_held_out = _assign_fold(5) == 1
    tree = fit_suffix_tree(docs.where(~is_held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write compressed token files, read them back, and return each document's offset and checksum."""
    path = tokenizer_path(WORD_TOKENIZER)
    output_dir = new_scratch_path(spark, "tokens")
    tokens = bpe.encode(
        _read_texts(spark, folder), path, packed=True, join_rare_words=False
    )
    write_token_files(
        tokens,
        output_dir,
        load_tokenizer(path).get_vocab_size(),
        end_id=END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold based on the CRC-32 of `doc_id`. Null IDs go to fold 0."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds
