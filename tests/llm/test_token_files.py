import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from arbolake.llm.rans import (
    CorruptFrameError,
    FrequencyTable,
    decode_frame,
    encode_frame,
)
from arbolake.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import assert_same_rows, rows_of, session_settings

TOKENS_SCHEMA = "doc_id bigint, ids array<int>"


def make_skewed_ids(n, vocabulary_size=70_000):
    ids = (np.random.default_rng(n).zipf(1.3, n) % vocabulary_size).astype(np.int32)
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=vocabulary_size))


@pytest.mark.parametrize("n", [0, 1, 255, 257, 513, 100_003, 1_300_001])
def test_frame_supports_full_and_range_decoding(n):
    ids, table = make_skewed_ids(n)
    encoded = encode_frame(ids, table)
    assert np.array_equal(decode_frame(encoded, table), ids)
    for start, stop in [
        (n // 2, n // 2 + 5),
        (max(n - 3, 0), n + 9),
        (n // 3, n),
        (n, n + 1),
    ]:
        assert np.array_equal(
            decode_frame(encoded, table, start, stop), ids[start:stop]
        )


def test_frame_size_is_close_to_entropy_bound():
    ids, table = make_skewed_ids(1 << 20)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert len(encode_frame(ids, table)) < 1.05 * entropy_bytes


def test_single_symbol_table_round_trips_and_rejects_other_ids():
    ids = np.full(5000, 2)
    table = FrequencyTable.from_counts(np.array([0, 0, 10**15]))
    assert np.array_equal(decode_frame(encode_frame(ids, table), table), ids)
    with pytest.raises(ValueError, match="does not occur"):
        encode_frame(np.array([1]), table)


def test_detects_frame_corruption():
    ids, table = make_skewed_ids(100)
    encoded = encode_frame(ids, table)
    # Corrupt the frame by flipping one bit at each byte position in turn.
    corrupted = [
        encoded[:n] + bytes([byte ^ 1]) + encoded[n + 1 :]
        for n, byte in enumerate(encoded)
    ]
    for frame in [*corrupted, encoded[:-1], b""]:
        with pytest.raises(CorruptFrameError):
            decode_frame(frame, table)
    with pytest.raises(CorruptFrameError, match="frequency table"):
        decode_frame(encoded, make_skewed_ids(101)[1])


def test_round_trip_orders_documents_across_shards_and_blocks(spark, tmp_path):
    rng = random.Random(7)
    path = str(tmp_path / "tokens")
    rows = [(n, rng.choices(range(70_000), k=n % 50)) for n in range(-20, 300)]
    rows += [
        (None, [5]),
        (7, [1, 2]),
        (7, [1, 2]),
        (300, None),
        (301, [3, 69_999] * 100_000),
    ]
    rng.shuffle(rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(make_df(spark, rows, TOKENS_SCHEMA)),
            path,
            70_000,
            200,
        )

    actual = sorted(
        read_token_files(spark, path).collect(), key=lambda r: (r.start, len(r.ids))
    )
    assert_same_rows(
        [(r.doc_id, r.ids) for r in actual], [(n, ids or []) for n, ids in rows]
    )
    assert [r.start for r in actual] == [
        0,
        *accumulate(len(r.ids) for r in actual[:-1]),
    ]
    assert [r.doc_id for r in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]

    stream = [token for row in actual for token in row.ids]
    chunks = rows_of(read_token_range(spark, path, 1234, 9000))
    assert chunks[0][0] == 1234
    assert [token for _, ids in chunks for token in ids] == stream[1234:9000]


def test_packed_ids_round_trip_like_arrays(spark, tmp_path):
    rows = [(1, np.array([7, 69_999], "<u4").tobytes()), (2, None)]
    write_token_files(
        make_df(spark, rows, "doc_id int, ids binary"), str(tmp_path), 70_000, end_id=2
    )
    assert rows_of(read_token_files(spark, str(tmp_path))) == [
        (1, 0, [7, 69_999, 2]),
        (2, 3, [2]),
    ]
    assert rows_of(read_token_files(spark, str(tmp_path), packed=True))[1] == (
        2,
        3,
        b"\2\0\0\0",
    )


def test_reading_corrupt_file_fails_checksum(spark, tmp_path):
    write_token_files(
        make_df(spark, [(1, [1, 2, 3])], TOKENS_SCHEMA), str(tmp_path / "good"), 10
    )
    # Copy the dataset, truncating its frame to simulate corruption.
    for name in ["frequencies", "blocks", "shards"]:
        table = pq.read_table(tmp_path / "good" / name)
        if name == "blocks":
            truncated = pa.array([table["frame"][0].as_py()[:-1]])
            table = table.drop_columns("frame").append_column("frame", truncated)
        pq.write_to_dataset(table, tmp_path / "bad" / name)
    with pytest.raises(Exception, match="fails its checksum"):
        read_token_files(spark, str(tmp_path / "bad")).collect()


@pytest.mark.parametrize("ids", [[10], [-1], [1, None]])
def test_rejects_out_of_vocabulary_ids(spark, tmp_path, ids):
    with pytest.raises(Exception, match="a token id"):
        write_token_files(
            make_df(spark, [(1, ids)], TOKENS_SCHEMA), str(tmp_path / "tokens"), 10
        )
