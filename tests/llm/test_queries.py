"""Test every query on the sample corpus against SQL, the tokenizers library or held-out labels."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from arbolake.llm import queries, queries_sql
from arbolake.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.support import assert_matches_sql, shingles, split
from tests.llm.test_line_dedup import dedup_lines_brute_force as lines_by_brute_force
from tests.llm.test_passage_dedup import remove_exact_repeats
from tests.support import assert_same_rows

QUERIES = [
    queries.passage_dedup,
    queries.near_duplicates,
    queries.suffix_tree_scores,
    queries.token_file_round_trip,
    queries.bpe_round_trip,
    queries.page_languages,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.quality_scores,
    queries.embedding_neighbours,
]


def run_all(spark, snapshot_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(QUERIES, pool.map(lambda query: query(spark, snapshot_dir), QUERIES))
        )


def read(snapshot_dir, table_name, *columns):
    table = pq.read_table(f"{snapshot_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def encode_all(tokenizer_name, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return tokenizer, [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def results(spark, sample_snapshot):
    return run_all(spark, sample_snapshot)


@pytest.fixture(scope="module")
def docs(sample_snapshot):
    return sorted(read(sample_snapshot, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.CONTAMINATION),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.embedding_neighbours, queries_sql.NEAREST_VECTORS),
    ],
    ids=["contamination", "near duplicates", "neighbours"],
)
def test_exact_queries_match_reference_sql(results, sample_snapshot, query, sql):
    assert_matches_sql(results[query], sample_snapshot, sql)


def test_line_dedup_matches_brute_force(results, docs):
    actual = results[queries.line_dedup].drop("removed_lines").collect()
    assert_same_rows(actual, lines_by_brute_force(docs, 1))


def test_passage_dedup_removes_all_exact_duplicates_without_false_positives(
    results, docs
):
    remaining = remove_exact_repeats(docs, 50)
    texts = dict(docs)
    seen = set()
    for row in sorted(results[queries.passage_dedup].collect()):
        assert not Counter(split(row.text)) - Counter(remaining[row.doc_id])
        text_bytes = texts[row.doc_id].encode()
        for start, end, _ in row.passages:
            removed = shingles(split(text_bytes[start:end].decode()))
            assert 4 * len(
                removed - seen - shingles(split(text_bytes[:start].decode()))
            ) <= len(removed)
        seen |= shingles(split(texts[row.doc_id]))


def test_quality_predictions_are_accurate_on_held_out_documents(
    results, sample_snapshot
):
    labels = dict(read(sample_snapshot, "labels", "doc_id", "quality"))
    rows = results[queries.quality_scores].collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_detected_language_matches_url_path(results):
    rows = results[queries.page_languages].collect()
    assert np.mean([f"/{row.language}/" in row.url for row in rows]) >= 0.98


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_text(
    results, sample_snapshot, docs
):
    result = results[queries.suffix_tree_scores]
    ids = [doc_id for doc_id, _ in docs]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in ids]}
    )
    assert_matches_sql(
        result, sample_snapshot, queries_sql.WORD_FREQUENCY_SCORES, folds=folds
    )
    held_out = result.where("held_out").collect()
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.75


def test_bpe_round_trip_digests_match_tokenizers_library(results, docs):
    tokenizer, encoded = encode_all(BYTE_TOKENIZER, docs)
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for (doc_id, _), ids in zip(docs, encoded)
    ]
    assert_same_rows(results[queries.bpe_round_trip].collect(), expected)


def test_token_file_ids_and_offsets_match_tokenizers_library(results, docs):
    encoded = [
        np.array([*ids, 2], "<u4") for ids in encode_all(WORD_TOKENIZER, docs)[1]
    ]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(docs, starts, encoded)
    ]
    assert_same_rows(results[queries.token_file_round_trip].collect(), expected)


def test_empty_input_returns_empty_results_with_same_schema(
    spark, results, write_corpus
):
    for query, result in run_all(spark, write_corpus()).items():
        assert (result.dtypes, result.collect()) == (results[query].dtypes, [])
