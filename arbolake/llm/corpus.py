"""Read corpus tables, stored in a folder as `<name>.parquet`, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

TABLE_COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, selecting only the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*TABLE_COLUMNS[name])


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in the folder set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
