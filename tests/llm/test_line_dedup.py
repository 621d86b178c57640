import random

import pytest

import corpus_pipeline
from arbolake.llm import queries
from arbolake.llm.documents import key_columns
from arbolake.llm.line_dedup import drop_repeated_lines, remove_repeated_lines, winnow
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    sort_distinct_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of


def dedup_lines_brute_force(rows, min_lines):
    seen_runs, results = set(), {}
    for doc_id, text in sort_distinct_documents(rows):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (index, line.strip()) for index, line in enumerate(lines) if line.strip()
        ]
        removed_indices = set()
        for length in (min_lines, min_lines + 1):
            for start in range(len(non_blank_lines) - length + 1):
                indices, run = zip(*non_blank_lines[start : start + length])
                if run in seen_runs:
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen_runs.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text if removed_indices else text,
            len(removed_indices),
        )
    return [results[row] for row in rows]


def make_random_rows(n_docs):
    rng = random.Random(1)
    lines = ["menu"] * 4 + ["", " ", "a", " a\r", "b", "c", "é", "A"]
    return [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(n_docs)
    ]


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_winnowing_finds_every_repeated_run(spark, min_lines):
    rows = make_random_rows(150)
    result_df = remove_repeated_lines(make_df(spark, rows), min_lines)
    assert_same_rows(
        result_df.drop("removed_lines").collect(),
        dedup_lines_brute_force(rows, min_lines),
    )


def test_salting_frequent_lines_does_not_change_result(spark, huge_data_paths):
    rows = make_random_rows(300)
    result_df = remove_repeated_lines(make_df(spark, rows))
    assert_same_rows(
        result_df.drop("removed_lines").collect(), dedup_lines_brute_force(rows, 3)
    )


def test_detects_repeated_run_whose_lines_first_occur_in_another_document(spark):
    rows = [
        (1, "d\nc\nb\na"),
        (2, "a\nb\nc\nd"),
        (3, "new\na\n\nb\nc\nd\n\nend"),
        (4, "b\nc\nd\n"),
    ]
    docs = make_df(spark, rows)
    assert rows_of(remove_repeated_lines(docs).where("doc_id = 3")) == [
        (3, "new\n\nend", [(1, 6)], 5)
    ]
    assert rows_of(drop_repeated_lines(docs)) == [*rows[:2], (3, "new\n\nend")]


def test_query_and_pipeline_stage_remove_one_and_two_line_duplicates(
    spark, write_corpus
):
    long_line = generate_text("paragraph", 92)
    rows = [
        (1, f"{long_line}\na\nb"),
        (2, long_line),
        (3, "new\na\n\nb\nend"),
        (4, "menu"),
    ]
    rows += [(n, f"own {n}\nmenu") for n in range(5, 30)]
    expected = [
        rows[0],
        (3, "new\nend"),
        rows[3],
        *((n, f"own {n}") for n in range(5, 30)),
    ]
    corpus = write_corpus(documents=rows)
    query_df = queries.line_dedup(spark, corpus).select("doc_id", "text")
    assert_same_rows(query_df.collect(), [*expected, (2, "")])
    stage_df = corpus_pipeline.dedup_lines(spark, make_df(spark, rows), corpus)
    assert_same_rows(stage_df.select("doc_id", "text").collect(), expected)


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {index % 20_000}" for index in range(50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\nb\nc"),
        (3, "a\nb\nc"),
        (3, "other"),
        (4, long_text),
    ]
    rows += [(None, "x\na\nb\nc"), (None, None)]
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'old' AS N_Removed_Lines"
    )
    result_rows = remove_repeated_lines(docs).collect()
    assert_conflicting_columns_preserved(result_rows)
    actual = [(row.doc_id, row.text, row.n_removed_lines) for row in result_rows]
    assert_same_rows(actual, dedup_lines_brute_force(rows, 3))


def test_physical_plans_have_no_python_operators(spark):
    docs = make_df(spark, make_random_rows(20))
    plans = get_physical_plan(winnow(docs.select(*key_columns(), "text"), 3))
    plans += get_physical_plan(remove_repeated_lines(docs))
    assert not any(name in plans for name in ["Python", "Pandas", "Arrow"])
