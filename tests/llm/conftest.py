import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_arrow_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Return a function that writes a corpus directory. Omitted tables are written empty."""

    def write(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                corpus_dir / f"{name}.parquet",
            )
        return str(corpus_dir)

    return write
