"""Word-level probabilistic suffix tree language model (Ron, Singer and Tishby, 1996).

Each node is a context of preceding words, and its parent is that context without its oldest word.
The root is the unigram distribution with add-0.5 smoothing. A deeper node stores discounted
frequencies for the words that often follow it, and backs off to its parent for the remaining
probability mass. A node is retained if it, or any descendant, diverges enough from its own parent.

A token's log-probability in its longest retained context is a sum along the path from the root: a
back-off weight for each context, plus a weight for each (context, token) entry. The number of
contexts is bounded by their minimum relative frequency. The entries grow with the corpus, so they
stay in a DataFrame: the most frequent are broadcast and the rest are joined. Words and contexts are
identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    log,
    log10,
    when,
)

from arbolake.llm import ragged
from arbolake.llm.blocks import Columns, select_columns, map_blocks
from arbolake.llm.broadcasts import BROADCAST_BYTES, hot_key_filter
from arbolake.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, annotate, get_distinct_texts
from arbolake.llm.steps import Step, steps, materialize
from arbolake.llm.words import mix64, split_words
from arbolake.operators.joins import shuffle_lookup_join

_END = 1
_ROOT = 0
_ROOT_PSEUDO_COUNT = 0.5
_DISCOUNT = 0.9
_MIN_CONTEXT_COUNT = 10
_ENTRY_BYTES = 24
_FREQUENT_SHARE = 0.85
_COUNTED_BYTES = 6 << 20


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    Attributes:
        n_tokens, n_types: Total and distinct token counts in the training corpus.
        contexts: The `depth` and `log_backoff` of each retained context, indexed by its hash.
        entries: One row per `entry` (context hash XOR word hash), with its `count`, its
            `weight`, and an `is_word` flag for root (unigram) entries.
    """

    n_tokens: int
    n_types: int
    contexts: pd.DataFrame
    entries: DataFrame


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_context_fraction: float = 1e-5,
    min_count: int = 3,
    min_divergence: float = 3.0,
) -> SuffixTree:
    """Fit a suffix tree on the `text` column without deduplicating rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The end
    token also serves as the context of a text's first word. Nulls are treated as empty texts.

    Args:
        max_depth: Maximum number of words in a context.
        min_context_fraction: Minimum fraction of all tokens that a candidate context must precede.
        min_count: Minimum number of times a word must follow a context to get its own entry.
        min_divergence: Minimum Kullback-Leibler divergence from the parent, in nats, weighted by
            the context's count. Uses leave-one-out estimates so that sampling noise alone does
            not reach the threshold.
    """
    texts = docs.select("text")
    with steps(docs.sparkSession) as step:
        unigrams = step(_count_entries(texts, []))
        n_tokens, n_types = unigrams.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        ratio_to_unseen = 1 + col("count") / _ROOT_PSEUDO_COUNT
        entries = unigrams.withColumn(
            "probability", ratio_to_unseen * _unseen_probability(n_tokens, n_types)
        )
        levels = [
            _Level(np.zeros((1, 0), np.int64), pd.DataFrame(index=[_ROOT]), entries)
        ]
        min_context_count = max(_MIN_CONTEXT_COUNT, min_context_fraction * n_tokens)
        while len(levels) <= max_depth and (
            level := _build_next_level(
                texts, levels, min_context_count, min_count, step
            )
        ):
            levels.append(level)

        contexts = _prune_contexts(levels[1:], min_divergence)
        backoffs = docs.sparkSession.createDataFrame(
            pa.table(
                {"context": contexts.index, "log_backoff": contexts["log_backoff"]}
            )
        )
        entry_weight = log10(col("probability") / col("parent_probability")) - col(
            "log_backoff"
        )
        weighted_entries = [unigrams.withColumn("weight", log10(ratio_to_unseen))] + [
            level.entries.join(broadcast(backoffs), "context").select(
                *unigrams.columns, entry_weight
            )
            for level in levels[1:]
        ]
        entries = reduce(DataFrame.union, weighted_entries).select(
            col("context").bitwiseXOR(col("word")).alias("entry"),
            "count",
            "weight",
            (col("context") == _ROOT).alias("is_word"),
        )
        return SuffixTree(n_tokens, n_types, contexts, materialize(entries))


def score_texts(
    docs: DataFrame, tree: SuffixTree, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score each full text. Nulls are treated as empty texts, which have only the end token.

    Args:
        broadcast_bytes: Size budget for the broadcast entries. Does not affect the result.

    Returns:
        `docs` with `n_tokens`, `n_known` (tokens seen in training), and the text's log10
        probability under the unigram model (`base_score`) and the full tree (`score`). All
        out-of-vocabulary words map to one symbol, so a tree fitted on no data scores every text 0.
    """
    spark = docs.sparkSession
    is_frequent = hot_key_filter(
        tree.entries, col("count"), lit(_ENTRY_BYTES), broadcast_bytes, _FREQUENT_SHARE
    )
    frequent_entries = (
        tree.entries.where(is_frequent).select("entry", "weight").toArrow().to_pandas()
    )
    model = spark.sparkContext.broadcast(
        (tree.contexts["log_backoff"], frequent_entries.set_index("entry")["weight"])
    )
    with steps(spark) as step:
        schema = (
            f"{DOC_KEY_SCHEMA}, n_tokens bigint, n_known bigint, word_weight double, "
            "context_weight double, others array<bigint>"
        )
        partial_sums = step(
            map_blocks(
                get_distinct_texts(docs, step), partial(_sum_weights, model), schema
            )
        )
        unmatched_entries = partial_sums.select(
            *DOC_KEY, explode("others").alias("entry")
        )
        rare_entries = tree.entries.where(~is_frequent).hint("merge")
        rare_weights = shuffle_lookup_join(
            unmatched_entries, rare_entries, ["entry"], "inner", "digest"
        ).selectExpr(
            *DOC_KEY,
            "0L AS n_tokens",
            "bigint(is_word) AS n_known",
            "IF(is_word, weight, 0) AS word_weight",
            "IF(is_word, 0, weight) AS context_weight",
        )
        all_weights = partial_sums.drop("others").unionByName(rare_weights)
        sum_exprs = (
            F.sum(name).alias(name) for name in all_weights.drop(*DOC_KEY).columns
        )
        totals = materialize(all_weights.groupBy(*DOC_KEY).agg(*sum_exprs))

    unseen_log_prob = math.log10(_unseen_probability(tree.n_tokens, tree.n_types))
    base_score = col("n_tokens") * unseen_log_prob + col("word_weight")
    return annotate(
        docs,
        totals,
        n_tokens=col("n_tokens"),
        n_known=col("n_known"),
        base_score=base_score,
        score=base_score + col("context_weight"),
    )


@dataclass(frozen=True)
class _Level:
    """Candidate contexts at one depth: their words, statistics indexed by hash, and entries."""

    words: np.ndarray
    contexts: pd.DataFrame
    entries: DataFrame


def _build_next_level(
    texts: DataFrame,
    levels: list[_Level],
    min_context_count: float,
    min_count: int,
    step: Step,
) -> _Level | None:
    """Build the next level from the deepest entries seen at least `min_context_count` times."""
    prev_level = levels[-1]
    # An end token can only be the oldest word of a context.
    can_extend = (col("word") != _END) | (col("context") == _ROOT)
    frequent_entries = prev_level.entries.where(
        (col("count") >= min_context_count) & can_extend
    ).toArrow()
    if len(frequent_entries) == 0:
        return None
    prefixes = prev_level.words[
        prev_level.contexts.index.get_indexer(frequent_entries["context"].to_numpy())
    ]
    words = np.column_stack([prefixes, frequent_entries["word"]])
    parents = reduce(_extend_context_hashes, words.T[:0:-1], np.full(len(words), _ROOT))
    candidates = pa.table(
        {
            "context": _extend_context_hashes(parents, words[:, 0]),
            "parent": parents,
            "total": frequent_entries["count"],
        }
    )
    contexts = candidates.to_pandas().set_index("context")

    parent_probs = prev_level.entries.select(
        col("context").alias("parent"),
        "word",
        col("probability").alias("parent_probability"),
    )
    entries = step(
        _count_entries(
            texts, [*(level.contexts.index for level in levels[1:]), contexts.index]
        )
        .where(col("count") >= min_count)
        .join(broadcast(texts.sparkSession.createDataFrame(candidates)), "context")
        .join(parent_probs, ["parent", "word"])
        .withColumn("probability", (col("count") - _DISCOUNT) / col("total"))
    )
    return _Level(
        words,
        _score_contexts(contexts, entries, min_count).assign(depth=len(levels)),
        entries,
    )


def _score_contexts(
    contexts: pd.DataFrame, entries: DataFrame, min_count: int
) -> pd.DataFrame:
    """Add each context's `log_backoff` and its leave-one-out `divergence` from its parent."""
    n = when(col("count") > min_count, col("count"))
    leave_one_out_prob = (n - 1 - _DISCOUNT) / col("total")
    sums = entries.groupBy("context").agg(
        F.sum("probability").alias("own_mass"),
        F.sum("parent_probability").alias("parent_mass"),
        F.sum(n).alias("n_predicted"),
        F.sum(n * log(leave_one_out_prob / col("parent_probability"))).alias("gain"),
    )
    sums = (
        sums.toArrow()
        .to_pandas()
        .set_index("context")
        .reindex(contexts.index)
        .fillna(0)
    )
    backoff = (1 - sums["own_mass"]) / (1 - sums["parent_mass"])
    divergence = sums["gain"] + (contexts["total"] - sums["n_predicted"]) * np.log(
        backoff
    )
    return contexts.assign(log_backoff=np.log10(backoff), divergence=divergence)


def _prune_contexts(levels: list[_Level], min_divergence: float) -> pd.DataFrame:
    """Keep only the contexts that reach `min_divergence`, plus their ancestors."""
    empty = np.zeros(0, np.int64)
    retained = [
        pd.DataFrame({"parent": empty, "depth": empty, "log_backoff": 0.0}, index=empty)
    ]
    for level in reversed(levels):
        is_ancestor = level.contexts.index.isin(retained[-1]["parent"])
        is_divergent = level.contexts["divergence"] >= min_divergence
        retained.append(
            level.contexts.loc[is_divergent | is_ancestor, retained[0].columns]
        )
    return pd.concat(retained).drop(columns="parent")


def _count_entries(texts: DataFrame, contexts: list[pd.Index]) -> DataFrame:
    """Count (`context`, `word`) occurrences for the deepest level in `contexts`."""
    depth = len(contexts)
    hashes = pd.Index(np.concatenate([[_ROOT], *contexts]))
    contexts_bc = texts.sparkSession.sparkContext.broadcast(hashes)

    def count_block(block: pa.RecordBatch) -> Columns:
        tokens, _ = _tokenize(block["text"])
        positions, nodes = next(
            islice(_match_contexts_by_depth(tokens, contexts_bc.value), depth, None)
        )
        token_contexts = contexts_bc.value.to_numpy()[nodes]
        codes, entries = pd.factorize(token_contexts ^ tokens[positions])
        entry_contexts = np.empty_like(entries)
        entry_contexts[codes] = token_contexts
        return {
            "context": entry_contexts,
            "word": entries ^ entry_contexts,
            "count": np.bincount(codes),
        }

    return (
        map_blocks(
            texts,
            count_block,
            "context bigint, word bigint, count bigint",
            limit=_COUNTED_BYTES,
        )
        .groupBy("context", "word")
        .agg(F.sum("count").alias("count"))
    )


def _sum_weights(model: Broadcast, block: pa.RecordBatch) -> Columns:
    """Sum the broadcast weights per text, listing unmatched entries in `others` to join later."""
    backoffs, weights = model.value
    tokens, offsets = _tokenize(block["text"])
    token_to_text = ragged.parent_indices(offsets)
    unmatched_text_idx, unmatched_entries = [], []

    def lookup_weights(text_idx: np.ndarray, entries: np.ndarray) -> np.ndarray:
        row_idx = weights.index.get_indexer(entries)
        is_match = row_idx >= 0
        unmatched_text_idx.append(text_idx[~is_match])
        unmatched_entries.append(entries[~is_match])
        return np.bincount(
            text_idx[is_match], weights.to_numpy()[row_idx[is_match]], len(block)
        )

    word_weight = lookup_weights(token_to_text, tokens)
    n_known = np.diff(offsets) - np.bincount(
        unmatched_text_idx[0], minlength=len(block)
    )
    context_weight = np.zeros(len(block))
    for positions, nodes in islice(
        _match_contexts_by_depth(tokens, backoffs.index), 1, None
    ):
        if len(positions) == 0:
            break
        text_idx = token_to_text[positions]
        context_weight += np.bincount(text_idx, backoffs.to_numpy()[nodes], len(block))
        context_weight += lookup_weights(
            text_idx, backoffs.index.to_numpy()[nodes] ^ tokens[positions]
        )

    text_idx = np.concatenate(unmatched_text_idx)
    unmatched_by_text = np.concatenate(unmatched_entries)[
        np.argsort(text_idx, kind="stable")
    ]
    return select_columns(block, DOC_KEY) | {
        "n_tokens": np.diff(offsets),
        "n_known": n_known,
        "word_weight": word_weight,
        "context_weight": context_weight,
        "others": ragged.to_lists(
            unmatched_by_text,
            ragged.lengths_to_offsets(np.bincount(text_idx, None, len(block))),
        ),
    }


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _match_contexts_by_depth(
    tokens: np.ndarray, contexts: pd.Index
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 0, yield the token positions with a known context and its row index."""
    positions = np.arange(len(tokens))
    hashes = np.full(len(tokens), _ROOT)
    yield positions, np.zeros_like(positions)
    for depth in count(1):
        # Lookback from the first text wraps around to the last text's end token.
        hashes = _extend_context_hashes(
            hashes, tokens.take(positions - depth, mode="wrap")
        )
        nodes = contexts.get_indexer(hashes)
        matched = np.flatnonzero(nodes >= 0)
        positions = positions[matched]
        hashes = hashes[matched]
        yield positions, nodes[matched]


def _extend_context_hashes(contexts: np.ndarray, older_words: np.ndarray) -> np.ndarray:
    return mix64((contexts + older_words).view(np.uint64)).view(np.int64)


def _unseen_probability(n_tokens: int, n_types: int) -> float:
    return _ROOT_PSEUDO_COUNT / (n_tokens + _ROOT_PSEUDO_COUNT * (n_types + 1))
