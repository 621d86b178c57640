import pytest

import corpus_pipeline
from arbolake.llm.corpus import TABLE_COLUMNS, read_table
from arbolake.llm.steps import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

FOOTER = "\n".join(f"{generate_text(f'footer {n}', 20)}." for n in range(3))
QUESTION = generate_text("question", 30)


def make_article(seed):
    return "\n".join(f"{generate_text(f'{seed} {n}', 50)}." for n in range(2))


TEXTS = {n: make_article(n) for n in range(40)}
# Synthetic low-quality documents; the last one is unlabeled.
TEXTS |= {n: f"{generate_text(n, 1).upper()}!! " * n for n in range(40, 61)}
TEXTS |= {
    100: f"{make_article(100)}\n{FOOTER}",
    101: f"{make_article(101)}\n{FOOTER}",
    102: f"{make_article(100)}\n{FOOTER}",
    103: f"{make_article(1)} And more.",
    104: f"{QUESTION}. {make_article(104)}",
    105: f"Also {make_article(3)} And more.",
}
REMOVED_IDS_BY_STAGE = [set(range(40, 61)), {102}, {105}, {104}, set()]


@pytest.fixture(scope="module")
def corpus(write_corpus):
    rows = [*TEXTS.items(), (2, TEXTS[2]), (None, make_article("no id"))]
    return write_corpus(
        documents=[(doc_id, text, None, "made up", len(text)) for doc_id, text in rows]
        + [(40, None, None, None, None), (41, "", "en", None, 0)],
        labels=[(n, int(n < 40)) for n in range(60)],
        benchmark=[(1, QUESTION)],
    )


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(read_table(spark, corpus, "documents"))
    expected_dtypes = docs.dtypes
    expected_ids = {*TEXTS, None}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, REMOVED_IDS_BY_STAGE, strict=True
    ):
        assert docs.dtypes == expected_dtypes
        assert_conflicting_columns_preserved(docs.collect())
        assert docs.where("n_chars != length(text)").isEmpty()
        docs = materialize(stage(spark, docs, corpus))
        expected_ids -= removed_ids
        assert {row.doc_id for row in docs.collect()} == expected_ids


def test_pipeline_outputs_one_tokenized_row_per_clean_document(spark, corpus):
    unchanged_rows = [
        (None, make_article("no id")),
        *((n, TEXTS[n]) for n in [*range(40), 100]),
    ]
    result_df = corpus_pipeline.run(spark, corpus)
    line_deduped_rows = [(101, make_article(101)), (103, TEXTS[103].split("\n")[1])]
    assert rows_of(result_df, "doc_id", "text") == [*unchanged_rows, *line_deduped_rows]
    assert result_df.where("n_tokens = 0 OR n_tokens != size(token_ids)").isEmpty()


def test_all_stages_handle_empty_input(spark, write_corpus):
    corpus = write_corpus()
    docs = read_table(spark, corpus, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == TABLE_COLUMNS["documents"]
        docs = stage(spark, docs, corpus)
        assert docs.collect() == []
