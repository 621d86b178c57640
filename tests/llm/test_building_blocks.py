import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lpad

from arbolake.llm import ragged
from arbolake.llm.blocks import BATCH_BYTES, BATCH_BYTES_SETTING, map_partitions
from arbolake.llm.broadcasts import map_broadcast_blocks, hot_key_filter
from arbolake.llm.components import connected_components
from arbolake.llm.spans import merge_spans
from arbolake.llm.steps import steps
from arbolake.llm.words import split_words
from tests.llm.support import make_df, split
from tests.support import rows_of, session_settings

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n\t", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_and_shingle_hashes_are_equal_iff_values_are_equal(texts):
    words = split_words(pa.array(["not this one", *texts], pa.string())[1:])
    expected = [split(text) for text in texts]
    all_words = [word for tokens in expected for word in tokens]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == [word.encode() for word in all_words]

    bigrams = [bigram for tokens in expected for bigram in zip(tokens, tokens[1:])]
    for items, hashes in [(all_words, words.hashes()), (bigrams, words.shingles(2)[0])]:
        assert (
            len(set(items))
            == len(set(hashes))
            == len(set(zip(items, hashes, strict=True)))
        )


def test_long_word_hash_depends_on_every_byte():
    word = "a" * 100
    variants = [word, *(word[:n] + "b" + word[n + 1 :] for n in range(100))]
    assert len(set(split_words(pa.array(variants)).hashes())) == 101


def test_chunks_respect_size_limit_and_isolate_oversized_items():
    chunks = ragged.iter_chunks(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(1, 0, 9), (1, 0, 2), (1, 3, 4), (1, 9, 11), (1, 12, 13), (2, 10, 12)]
    merged_df = merge_spans(
        make_df(spark, spans, "doc int, start int, end int"), ["doc"]
    )
    assert rows_of(merged_df) == [(1, 0, 11), (1, 12, 13), (2, 10, 12)]


def test_step_files_are_deleted_on_context_exit(spark):
    with steps(spark) as step:
        files = [
            path.removeprefix("file://") for path in step(spark.range(5)).inputFiles()
        ]
        assert files and all(map(os.path.exists, files))
        assert files[0].startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not any(map(os.path.exists, files))


def test_hot_key_filter_respects_size_limit_and_target_share(spark):
    usage_df = spark.range(1, 11).withColumn("uses", F.pow(2, "id"))
    size_limited_df = usage_df.where(
        hot_key_filter(usage_df, col("uses"), lit(10), limit=35)
    )
    assert rows_of(size_limited_df, "id") == [(8,), (9,), (10,)]
    share_limited_df = usage_df.where(
        hot_key_filter(usage_df, col("uses"), lit(10), limit=100, share=0.7)
    )
    assert rows_of(share_limited_df, "id") == [(9,), (10,)]


def test_broadcasts_each_query_once_in_bounded_blocks(spark):
    block_sizes = []

    def process_block(block):
        block_sizes.append(len(block.value))
        return spark.createDataFrame(block.value)

    result_df = map_broadcast_blocks(spark.range(100), lit(1), 30, process_block)
    assert rows_of(result_df) == [(n,) for n in range(100)]
    assert max(block_sizes) <= 31


def test_connected_components_on_chain_star_and_single_edge(spark):
    chain_edges = [(n, n + 1) for n in range(40)]
    star_edges = [(500, n) for n in range(100, 160)]
    edges = chain_edges + star_edges + [(900, 901)]
    random.Random(0).shuffle(edges)
    with steps(spark) as step:
        components_df = connected_components(
            make_df(spark, edges, "a bigint, b bigint"), step
        )
        actual = rows_of(
            components_df.groupBy("root").agg(F.min("node"), count("*")).drop("root")
        )
    assert actual == [(0, 41), (100, 61), (900, 2)]


def test_arrow_batches_use_default_byte_limit_unless_session_overrides_it(spark):
    session, text_bytes = spark.newSession(), 1 << 20
    texts_df = session.range(30, numPartitions=1).select(
        lpad("id", text_bytes, "x").alias("text")
    )

    def get_max_batch_bytes():
        sizes_df = map_partitions(
            texts_df, lambda batches: [{"n": list(map(len, batches))}], "n int"
        )
        return sizes_df.agg(F.max("n")).first()[0] * text_bytes

    assert get_max_batch_bytes() == BATCH_BYTES
    with session_settings(session, {BATCH_BYTES_SETTING: str(2 * BATCH_BYTES)}):
        assert get_max_batch_bytes() == 2 * BATCH_BYTES
