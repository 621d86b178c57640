import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import normalizers, pre_tokenizers

from arbolake.llm import bpe
from arbolake.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from arbolake.llm.vocabulary import WordEncoder, pre_tokenize, load_tokenizer
from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, rows_of, session_settings

# Fragments that affect token boundaries: whitespace, punctuation, accents and special tokens.
FRAGMENTS = [
    *"aZ7 .,!'\n\r\t\0\x1c\x85\xa0\u180e\u2003\u2028\u200b\u3000\u0301éΣİ字😀",
    *["'s", "'ll", "  ", "\n\n", "...", "<|endoftext|>", "<|startoftext|>", "the"],
]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path):
    return load_tokenizer(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def make_edge_case_rows():
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=n))) for n in range(10, 150)]
    rows += [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (3, "c"),
        (None, "d e"),
        (None, None),
    ]
    return rows + [(4, generate_text(4, 30_000)), (5, "ab" * 20_000)]


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    words, _ = pre_tokenize(pa.array([text]))
    assert b"".join(words.to_pylist()) == text.encode()
    assert encoder(words).flatten().to_pylist() == encode_with_library(tokenizer, text)


@pytest.mark.parametrize("normalizer", [None, normalizers.NFD()])
def test_preserves_word_boundaries_when_normalization_changes_length(path, normalizer):
    tokenizer = load_tokenizer(path)
    rng = random.Random(5)
    if normalizer:
        tokenizer.normalizer = normalizer
    letters = [*"aeioustnrXY" * 9, *map(chr, range(0xC0, 0x100))]
    words = [
        "".join([rng.choice("   \n"), *rng.choices(letters, k=n % 9)])
        for n in range(900)
    ]
    actual = WordEncoder(tokenizer)(pa.array(words, pa.binary())).to_pylist()
    assert actual == [encode_with_library(tokenizer, word) for word in words]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 30])
def test_encode_matches_library_for_any_broadcast_limit(
    spark, path, tokenizer, broadcast_bytes
):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "0 AS ids", "0 AS word"
    )
    expected = [(doc_id, encode_with_library(tokenizer, text)) for doc_id, text in rows]
    assert_same_rows(bpe.encode(docs, path, broadcast_bytes).collect(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 1 << 30])
def test_encodes_rare_words_without_shuffle(spark, path, tokenizer, broadcast_bytes):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "0 AS ids", "0 AS word"
    )
    result_df = bpe.encode(docs, path, broadcast_bytes, join_rare_words=False)
    assert_same_rows(
        result_df.collect(),
        [(n, encode_with_library(tokenizer, text)) for n, text in rows],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_word_counts_are_exact_across_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_COUNTED_BYTES", 2000)
    monkeypatch.setattr(bpe, "_BUCKET_BYTES", 700)
    rows = make_edge_case_rows()
    expected = Counter(
        pre_tokenize(pa.array([text for _, text in rows]))[0].to_pylist()
    )
    actual = bpe._count_words(make_df(spark, rows)).collect()
    assert sorted((bytes(word), n) for word, n in actual) == sorted(expected.items())


def test_encode_decode_round_trip(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    rows = make_edge_case_rows() + [(n, "x7 " * 150_000) for n in range(6, 9)]
    tokens_df = bpe.encode(make_df(spark, rows), path).coalesce(1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "999"}
    ):
        actual = bpe.decode(tokens_df, path).collect()
    assert_same_rows(
        [row[::2] for row in actual], [(n, text or "") for n, text in rows]
    )
    assert_same_rows([row[:2] for row in actual], tokens_df.collect())


def test_decode_matches_library_for_arbitrary_ids_without_shuffle(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    tokenizer = load_tokenizer(path)
    rng = random.Random(4)
    id_sequences = [rng.choices(range(300), k=20) for _ in range(50)] + [
        list(range(50_300)),
        [],
    ]
    rows = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([64, None, -1, 65], "ab")]
    tokens_df = with_conflicting_columns(
        make_df(spark, rows, "ids array<int>, expected string")
    )
    result_df = bpe.decode(
        tokens_df.selectExpr("*", "1 AS doc_id", "0 AS text", "0 AS piece"), path
    )
    actual = result_df.collect()
    assert [row.ids for row in actual] == [*id_sequences, [], [64, -1, 65]]
    assert [row.text for row in actual] == [text for _, text in rows]
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and "hashpartitioning" not in get_physical_plan(result_df)


def test_encode_handles_only_empty_or_null_texts(spark, path):
    assert rows_of(bpe.encode(make_df(spark, [(1, ""), (2, None)]), path)) == [
        (1, []),
        (2, []),
    ]


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    prefix_space_tokenizer = load_tokenizer(tokenizer_path(BYTE_TOKENIZER))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.decode(make_df(spark, [], "ids array<int>"), tokenizer_path(WORD_TOKENIZER))
