"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of whole documents and
stores the sorted, segment-relative positions of each term. Posting lists are therefore bounded by
the segment size, even for frequent terms, and segments are built and searched independently.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from arbolake.llm import ragged
from arbolake.llm.blocks import Columns, map_partitions, split_batches
from arbolake.llm.broadcasts import map_broadcast_blocks
from arbolake.llm.documents import DOC_KEY, get_distinct_texts, doc_id_from_key
from arbolake.llm.steps import steps, materialize
from arbolake.llm.words import split_words

SEGMENT_BYTES = 8 << 20
PHRASE_BLOCK_BYTES = 16 << 20

_NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Sentinel that cannot collide with a real term. Its row stores a segment's documents, not positions.
_DIRECTORY_TERM = b""
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("digest", "<i8"), ("n_words", "<i8")])
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(DOC_KEY, pa.int64())
    | {"phrase_id": pa.string(), "start": "int32", "end": "int32"}
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms: runs of digits, ASCII letters (lowercased) and non-ASCII."""
    return regexp_extract_all(
        translate(text, _LETTERS.upper(), _LETTERS), lit(_TERM_PATTERN), 0
    )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build an inverted index of all words and write it to `path` or the shared directory.

    Returns:
        One row per `segment` and `term`, with positions in `postings` as little-endian uint32.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_id = TaskContext.get().partitionId() << 32
        for segment_id, block in enumerate(
            split_batches(batches, limit=segment_bytes), first_id
        ):
            yield from _index_segment(segment_id, block)

    with steps(docs.sparkSession) as step:
        schema = "segment bigint, term binary, postings binary"
        return materialize(
            map_partitions(get_distinct_texts(docs, step), index_partition, schema),
            path,
        )


def get_document_lengths(index: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns and `n_words` for every indexed document."""

    def decode_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            documents = ragged.from_binary(batch["postings"])[0].view(_DOCUMENT_DTYPE)
            yield {name: documents[name].copy() for name in _DOCUMENT_DTYPE.names}

    directories = index.where(col("term") == _DIRECTORY_TERM).select("postings")
    return map_partitions(
        directories, decode_directories, "id bigint, digest bigint, n_words bigint"
    )


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_bytes: int = PHRASE_BLOCK_BYTES,
) -> DataFrame:
    """Find all in-order occurrences of each phrase's terms within a single document.

    Args:
        phrases: Rows of `phrase_id` (not necessarily unique) and `terms` from `extract_terms`.
            Phrases are deduplicated, and empty phrases match nothing.
        slop: Maximum total number of other words allowed between the terms. Only the shortest
            match is returned for each start position.
        block_bytes: Size of the phrase block that is broadcast for each scan of the index.

    Returns:
        `doc_id`, the `DOC_KEY` columns, `phrase_id` as a string, and the zero-based word span.
    """
    spark = index.sparkSession
    schema = from_arrow_schema(_MATCH_SCHEMA)

    def search_block(block: Broadcast) -> DataFrame:
        terms = [
            _DIRECTORY_TERM,
            *pc.unique(pc.list_flatten(block.value["terms"])).to_pylist(),
        ]
        query_terms = spark.createDataFrame(pa.table({"term": terms}))
        return (
            index.join(broadcast(query_terms), "term", "left_semi")
            .groupBy("segment")
            .applyInArrow(lambda rows: _search(rows, block.value, slop), schema)
        )

    with steps(spark) as step:
        distinct_phrases = step(
            phrases.where(size("terms") > 0)
            .select(col("phrase_id").cast("string"), col("terms").cast("array<binary>"))
            .distinct()
        )
        id_bytes = coalesce(octet_length("phrase_id"), lit(0))
        row_bytes = aggregate(
            "terms", id_bytes + 8, lambda acc, term: acc + length(term) + 4
        )
        matches = map_broadcast_blocks(
            distinct_phrases, row_bytes, block_bytes, search_block
        )
    return matches.select(doc_id_from_key(col("id")).alias("doc_id"), "*")


def _index_segment(segment_id: int, block: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(block["text"], _NOT_ALPHANUMERIC)
    documents = np.rec.fromarrays(
        [*(block[name] for name in DOC_KEY), words.counts], _DOCUMENT_DTYPE
    )
    yield {
        "segment": [segment_id],
        "term": [_DIRECTORY_TERM],
        "postings": [documents.tobytes()],
    }

    terms = words.spellings().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    yield {
        "segment": np.full(len(terms.dictionary), segment_id),
        "term": terms.dictionary,
        "postings": ragged.to_binary(
            positions, ragged.lengths_to_offsets(np.bincount(term_ids))
        ),
    }


class _Segment:
    """A segment's postings, stored as one sorted array with the term ID in the high bits."""

    def __init__(self, rows: pa.Table):
        self.terms = rows["term"].combine_chunks()
        data, byte_offsets = ragged.from_binary(rows["postings"].combine_chunks())
        self.positions = data.view("<u4")
        self.offsets = byte_offsets // 4
        self.frequencies = np.diff(self.offsets)
        self._sorted = np.append(
            ragged.parent_indices(self.offsets) << 32 | self.positions, 1 << 62
        )

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or >= 2**32 if none exists."""
        base = term_ids << 32
        return self._sorted[np.searchsorted(self._sorted, base + positions)] - base

    def match(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the phrase index, start and end of every match, given phrases as term ID lists."""
        phrase_idx, anchor = self._intersect(term_ids, offsets, slop)
        shifts = np.arange(slop + 1)
        candidates = np.column_stack(
            [np.repeat(phrase_idx, slop + 1), (anchor[:, None] - shifts).ravel()]
        )
        phrase_idx, start = np.unique(candidates, axis=0).T
        lengths, last_pos = np.diff(offsets), start - 1
        for term_idx in range(lengths[phrase_idx].max(initial=0)):
            is_active = lengths[phrase_idx] > term_idx
            last_pos[is_active] = self.next_position(
                term_ids[offsets[phrase_idx[is_active]] + term_idx],
                last_pos[is_active] + 1,
            )
            in_range = last_pos - start <= term_idx + (slop if term_idx else 0)
            phrase_idx = phrase_idx[in_range]
            start = start[in_range]
            last_pos = last_pos[in_range]
        return phrase_idx, start, last_pos + 1

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect each phrase's posting lists, rarest first, subtracting each term's offset."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        frequency_order = np.lexsort(
            [self.frequencies[term_ids], ragged.parent_indices(offsets)]
        )
        rarest_idx = frequency_order[starts]
        counts = self.frequencies[term_ids[rarest_idx]]
        phrase_idx = np.repeat(np.arange(len(starts)), counts)
        anchor = self.positions[
            ragged.concat_ranges(self.offsets[term_ids[rarest_idx]], counts)
        ]
        anchor = anchor - (rarest_idx - starts)[phrase_idx]
        for rank in range(1, lengths.max()):
            term_idx = frequency_order[
                starts[phrase_idx] + np.minimum(rank, lengths[phrase_idx] - 1)
            ]
            expected_pos = anchor + term_idx - starts[phrase_idx]
            in_range = (
                self.next_position(term_ids[term_idx], expected_pos - slop)
                <= expected_pos + slop
            )
            phrase_idx = phrase_idx[in_range]
            anchor = anchor[in_range]
        return phrase_idx, anchor


def _search(rows: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    is_directory = pc.equal(rows["term"], _DIRECTORY_TERM)
    documents = np.frombuffer(
        rows.filter(is_directory)["postings"][0].as_py(), _DOCUMENT_DTYPE
    )
    doc_offsets = ragged.lengths_to_offsets(documents["n_words"])
    segment = _Segment(rows.filter(pc.invert(is_directory)))

    nullable_term_ids = pc.index_in(pc.list_flatten(phrases["terms"]), segment.terms)
    term_ids = nullable_term_ids.fill_null(-1).to_numpy().astype(np.int64)
    lengths = ragged.get_lengths(phrases["terms"])
    offsets = ragged.lengths_to_offsets(lengths)
    n_candidates = ragged.reduce(
        np.minimum, np.append(segment.frequencies, 0)[term_ids], offsets
    )
    candidate_idx = np.flatnonzero(n_candidates)

    def match_phrases(indices: np.ndarray) -> pa.RecordBatch:
        terms = term_ids[ragged.concat_ranges(offsets[indices], lengths[indices])]
        phrase_idx, start, end = segment.match(
            terms, ragged.lengths_to_offsets(lengths[indices]), slop
        )
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        columns = {name: documents[name][doc_idx] for name in DOC_KEY} | {
            "phrase_id": phrases["phrase_id"]
            .take(indices[phrase_idx])
            .combine_chunks(),
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
        }
        return pa.RecordBatch.from_pydict(columns, _MATCH_SCHEMA).filter(
            end <= doc_offsets[doc_idx + 1]
        )

    chunks = ragged.iter_chunks(
        n_candidates[candidate_idx] * (slop + 1), _CANDIDATE_BATCH_SIZE
    )
    return pa.Table.from_batches(
        [match_phrases(candidate_idx[chunk]) for chunk in chunks], _MATCH_SCHEMA
    )
