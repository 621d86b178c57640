"""Encode text to BPE token ids using a word lookup table, and decode ids using a join.

A corpus has far fewer distinct words than total words, so each distinct word is tokenized once.
The most frequent rows of the word table are broadcast and joined map-side on a 64-bit hash, which
keeps hot keys out of the shuffle. The remaining words get their ids from a shuffle join and are
reassembled by document and position. Few of these rare words repeat, so they can optionally be
encoded map-side instead, which avoids shuffling any documents.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from tokenizers import decoders

from arbolake.llm import ragged, token_ids
from arbolake.llm.blocks import (
    Columns,
    select_columns,
    map_blocks,
    map_groups,
    map_partitions,
)
from arbolake.llm.broadcasts import BROADCAST_BYTES, hot_key_filter
from arbolake.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    get_distinct_texts,
    key_columns,
)
from arbolake.llm.steps import steps, materialize
from arbolake.llm.vocabulary import (
    WordEncoder,
    pre_tokenize,
    load_tokenizer,
    build_piece_table,
)
from arbolake.llm.words import hash_spans

# Larger blocks pre-aggregate more words, so fewer rows are sent back from Python.
_COUNTED_BYTES = 8 << 20
_BUCKET_BYTES = 16 << 20
_WORD_BYTES = 64 << 10
_ENTRY_DTYPE = np.dtype([("length", "<i4"), ("count", "<i4")])
_RUN_TOKENS = 8
_BLOCK_RUNS = 1 << 16
_FREQUENT_SHARE = 0.98
_RARE_WORD_INDEX = -1


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    packed: bool = False,
    join_rare_words: bool = True,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching the tokenizer's output on the full text.

    No special tokens are added, but those present in the text are recognised. Null and empty texts
    produce no ids. Null and duplicate `doc_id` values are preserved, and other columns are ignored.

    Args:
        tokenizer_path: Path to a `tokenizers` file that is readable on the driver.
        broadcast_bytes: Size limit for the word table broadcast. Does not affect the result.
        packed: Whether to return the ids as bytes instead of a list; see `token_ids`.
        join_rare_words: Whether words outside the broadcast are encoded once and joined, rather
            than encoded once per block. Does not affect the result.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(WordEncoder(load_tokenizer(tokenizer_path)))
    schema = f"doc_id bigint, ids {token_ids.column_type(packed)}"
    if not join_rare_words:
        with steps(spark) as step:
            counts = step(_count_words(docs, min_count=2))
            candidates = counts.where(
                _frequent_word_filter(counts, "word", broadcast_bytes)
            )
            table = step(_build_word_table(candidates, encoder))
            word_broadcasts = _broadcast_word_table(
                table.where(_frequent_word_filter(table, "ids", broadcast_bytes))
            )
        texts = docs.select(col("doc_id").cast("bigint"), "text")
        return map_blocks(
            texts, partial(_encode_in_place, encoder, *word_broadcasts, packed), schema
        )

    with steps(spark) as step:
        texts = get_distinct_texts(docs, step)
        table = step(_build_word_table(_count_words(texts), encoder))
        is_frequent = _frequent_word_filter(
            table, "ids", broadcast_bytes, _FREQUENT_SHARE
        )
        frequent, frequent_ids = _broadcast_word_table(table.where(is_frequent))
        rare_ids = materialize(
            _join_rare_words(texts, table.where(~is_frequent), frequent)
        )

    indexed_docs = map_blocks(
        docs.select(col("doc_id").cast("bigint"), *key_columns(), "text"),
        partial(_encode_word_indices, frequent),
        f"doc_id bigint, {DOC_KEY_SCHEMA}, layout binary",
    )
    return map_blocks(
        indexed_docs.join(rare_ids.hint("merge"), DOC_KEY, "left").drop(*DOC_KEY),
        partial(_assemble_token_ids, frequent_ids, packed),
        schema,
        sized_by="layout",
    )


def decode(tokens: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Decode each row's list of token ids and return its `doc_id`, `ids` and `text`.

    The tokenizer must be byte-level. Null ids are dropped, unknown ids produce no text, and invalid
    UTF-8 is replaced with U+FFFD. Other columns are ignored. The piece table is bounded by the
    vocabulary size and is broadcast, so tokens are never shuffled and keep their order.

    Args:
        packed: Whether to return the ids as bytes instead of a list; see `token_ids`.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{tokenizer_path} has no byte-level decoder")
    pieces = broadcast(
        materialize(tokens.sparkSession.createDataFrame(build_piece_table(tokenizer)))
    )
    # Sending a row to Python costs far more than a lookup, so look up several tokens per row.
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_RUN_TOKENS))
    runs = transform(starts, lambda start: F.slice("ids", start, _RUN_TOKENS))
    joined = tokens.select("doc_id", posexplode(runs).alias("run", "ids")).selectExpr(
        "bigint(doc_id) AS doc_id", "run = 0 AS is_first", "ids", "X'' AS pieces"
    )
    for position in range(_RUN_TOKENS):
        joined = (
            joined.withColumn("id", get("ids", position))
            .join(pieces, "id", "left")
            .selectExpr(
                "doc_id", "is_first", "ids", "concat(pieces, nvl(piece, X'')) AS pieces"
            )
        )
    return map_partitions(
        joined,
        lambda batches: map(
            partial(_concatenate_token_runs, packed), _rebatch_by_document(batches)
        ),
        f"doc_id bigint, ids {token_ids.column_type(packed)}, text string",
    )


def _count_words(texts: DataFrame, min_count: int = 1) -> DataFrame:
    """Return each distinct `word` that occurs at least `min_count` times, with its `count`.

    Each block emits one row of partial counts per hash bucket. The number of buckets scales with
    the input size to keep each bucket bounded.
    """
    n_buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BUCKET_BYTES + 1

    def count_block_words(block: pa.RecordBatch) -> Columns:
        words, counts = pc.value_counts(pre_tokenize(block["text"])[0]).flatten()
        buckets = (_hash_words(words) % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bucket_ids, sizes = np.unique(buckets, return_counts=True)
        (data, bounds), offsets = ragged.from_binary(
            words.take(order)
        ), ragged.lengths_to_offsets(sizes)
        entries = {"length": np.diff(bounds), "count": counts.to_numpy()[order]}
        return {
            "bucket": bucket_ids.astype(np.int64),
            "words": ragged.to_binary(data, bounds[offsets]),
            "entries": ragged.to_records(entries, _ENTRY_DTYPE, offsets),
        }

    def merge_counts(bucket: pa.Table) -> Iterator[Columns]:
        entries, _ = ragged.from_records(
            bucket["entries"].combine_chunks(), _ENTRY_DTYPE
        )
        data, _ = ragged.from_binary(bucket["words"].combine_chunks())
        words = ragged.to_binary(
            data, ragged.lengths_to_offsets(entries["length"])
        ).dictionary_encode()
        counts = np.bincount(words.indices.to_numpy(), entries["count"]).astype(
            np.int64
        )
        meets_min_count = counts >= min_count
        yield {
            "word": words.dictionary.filter(meets_min_count),
            "count": counts[meets_min_count],
        }

    schema = "bucket bigint, words binary, entries binary"
    partial_counts = map_blocks(
        texts.select("text"), count_block_words, schema, limit=_COUNTED_BYTES
    )
    return map_groups(
        partial_counts, ["bucket"], merge_counts, "word binary, count bigint"
    )


def _build_word_table(counts: DataFrame, encoder: Broadcast) -> DataFrame:
    """Add the `hash` and packed token `ids` of each `word` to the word counts."""

    def tokenize(block: pa.RecordBatch) -> Columns:
        ids = _tokenize(encoder, block["word"])
        return select_columns(block, ["word", "count"]) | {
            "hash": _hash_words(block["word"]),
            "ids": ids,
        }

    schema = "word binary, count bigint, hash bigint, ids binary"
    return map_blocks(counts, tokenize, schema, sized_by="word")


def _frequent_word_filter(
    table: DataFrame, sized_by: str, limit: int, share: float = 1
) -> Column:
    return hot_key_filter(table, col("count"), length(sized_by) + 20, limit, share)


def _broadcast_word_table(table: DataFrame) -> tuple[Broadcast, Broadcast]:
    """Broadcast word hashes and token ids separately, since a task may need only one of them."""
    sc = table.sparkSession.sparkContext
    sorted_table = table.drop("word").toArrow().sort_by([("count", "descending")])
    hashes = sc.broadcast(pd.Index(sorted_table["hash"].to_numpy()))
    return hashes, sc.broadcast(sorted_table["ids"].combine_chunks())


def _tokenize(encoder: Broadcast, words: pa.Array) -> pa.Array:
    """Return the packed token ids of each word."""
    chunks = ragged.iter_chunks(ragged.get_lengths(words), _WORD_BYTES)
    encoded_chunks = [
        ragged.to_binary(*ragged.from_lists(encoder.value(words[chunk])))
        for chunk in chunks
    ]
    return pa.chunked_array(encoded_chunks, pa.binary()).combine_chunks()


def _encode_in_place(
    encoder: Broadcast,
    frequent: Broadcast,
    frequent_ids: Broadcast,
    packed: bool,
    block: pa.RecordBatch,
) -> Columns:
    words, offsets = pre_tokenize(block["text"])
    word_indices = _lookup_frequent_words(frequent, words)
    table = frequent_ids.value
    rare_positions = np.flatnonzero(word_indices == _RARE_WORD_INDEX)
    rare_words = words.take(rare_positions).dictionary_encode()
    word_indices[rare_positions] = len(table) + rare_words.indices.to_numpy()
    table = pa.concat_arrays([table, _tokenize(encoder, rare_words.dictionary)])
    ids, bounds = token_ids.from_column(table.take(word_indices))
    return {
        "doc_id": block["doc_id"],
        "ids": token_ids.to_column(ids, bounds[offsets], packed),
    }


def _join_rare_words(
    texts: DataFrame, rare_table: DataFrame, frequent: Broadcast
) -> DataFrame:
    """Return `rare_ids` for each document: the token ids of its non-broadcast words, in order."""

    def extract_rare_words(block: pa.RecordBatch) -> Columns:
        words, offsets = pre_tokenize(block["text"])
        rare_positions = np.flatnonzero(
            _lookup_frequent_words(frequent, words) == _RARE_WORD_INDEX
        )
        doc_indices = np.searchsorted(offsets, rare_positions, "right") - 1
        locations = select_columns(block, DOC_KEY, doc_indices) | {
            "position": rare_positions - offsets[doc_indices]
        }
        return locations | {"word": words.take(rare_positions)}

    ordered_ids = sort_array(collect_list(struct("position", "ids"))).getField("ids")
    return (
        map_blocks(
            texts, extract_rare_words, f"{DOC_KEY_SCHEMA}, position int, word binary"
        )
        .join(rare_table.hint("merge"), "word")
        # The join spreads a document's words across partitions, so partial aggregation won't help.
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(ordered_ids.alias("rare_ids"))
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, bounds = ragged.from_binary(words)
    return hash_spans(np.pad(data, (0, 8)), bounds[:-1], np.diff(bounds)).view(np.int64)


def _lookup_frequent_words(frequent: Broadcast, words: pa.Array) -> np.ndarray:
    """Return each word's index in the broadcast table, or `_RARE_WORD_INDEX` if it is absent."""
    return frequent.value.get_indexer(_hash_words(words)).astype(np.int32)


def _encode_word_indices(frequent: Broadcast, block: pa.RecordBatch) -> Columns:
    """Encode each text as word table indices, split into byte planes for better compression."""
    words, offsets = pre_tokenize(block["text"])
    planes = _lookup_frequent_words(frequent, words).view(np.uint8).reshape(-1, 4).T
    layouts = [doc_planes.tobytes() for doc_planes in np.hsplit(planes, offsets[1:-1])]
    return select_columns(block, ["doc_id", *DOC_KEY]) | {"layout": layouts}


def _assemble_token_ids(
    frequent_ids: Broadcast, packed: bool, block: pa.RecordBatch
) -> Columns:
    data, bounds = ragged.from_binary(block["layout"])
    planes = np.hstack(
        [layout.reshape(4, -1) for layout in np.split(data, bounds[1:-1])]
    )
    word_indices = np.column_stack(planes).view(np.int32).ravel()
    table = frequent_ids.value
    rare_ids = block["rare_ids"].flatten()
    word_indices[word_indices == _RARE_WORD_INDEX] = len(table) + np.arange(
        len(rare_ids)
    )
    ids, offsets = token_ids.from_column(
        pa.concat_arrays([table, rare_ids]).take(word_indices)
    )
    ids_column = token_ids.to_column(ids, offsets[bounds // 4], packed)
    return {"doc_id": block["doc_id"], "ids": ids_column}


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the joined token runs so that no document is split across blocks."""
    pending, n_pending = [], 0
    for batch in batches:
        if (
            n_pending >= _BLOCK_RUNS
            and (doc_start := pc.index(batch["is_first"], True).as_py()) >= 0
        ):
            yield pa.concat_batches([*pending, batch[:doc_start]])
            pending = []
            n_pending = 0
            batch = batch[doc_start:]
        pending.append(batch)
        n_pending += len(batch)
    if n_pending:
        yield pa.concat_batches(pending)


def _concatenate_token_runs(packed: bool, block: pa.RecordBatch) -> Columns:
    doc_starts = np.flatnonzero(block["is_first"].to_numpy(zero_copy_only=False))
    data, bounds = ragged.from_binary(block["pieces"])
    ids = block["ids"].flatten()
    run_offsets = ragged.lengths_to_offsets(ragged.get_lengths(block["ids"]))
    n_valid = ragged.lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))
    offsets = n_valid[run_offsets[np.append(doc_starts, len(block))]]
    return {
        "doc_id": block["doc_id"].take(doc_starts),
        "ids": token_ids.to_column(ids.drop_null().to_numpy(), offsets, packed),
        "text": [
            str(text, "utf-8", "replace")
            for text in np.split(data, bounds[doc_starts[1:]])
        ],
    }
