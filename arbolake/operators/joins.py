"""Joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from arbolake.operators.hot_groups import SkewedGroups, find_skewed_groups

BROADCAST_BYTES_SETTING = "spark.arbolake.broadcastBytes"

_BROADCAST_BYTES = 64 * 1024 * 1024
_KEYS_PER_WORD = 6
_MAX_WORDS = 1 << 20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    salt: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key.

    The lookup table is broadcast if its estimated size is small enough. Otherwise both sides are
    shuffled, and each skewed key, including null, is salted across several tasks with its lookup
    row replicated to each. The size and skew checks need extra scans, so both sides should be
    materialized or cheap to compute.

    Args:
        how: One of inner, left, full, left_semi and left_anti.
        salt: A column that distinguishes rows with the same key. Its hash is used as the salt, so
            task retries are deterministic. Omit it only if no key can be skewed.
    """
    return prepare_lookup_join(lookup, key, salt)(df, how)


def prepare_lookup_join(
    lookup: DataFrame, key: Sequence[str], salt: str | None = None
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable `lookup_join` taking `df` and `how`, estimating the lookup size once."""
    if fits_broadcast(lookup):
        return lambda df, how: _broadcast_join(df, lookup, list(key), how)
    return lambda df, how: shuffle_lookup_join(df, lookup, key, how, salt)


def shuffle_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    salt: str | None = None,
) -> DataFrame:
    """Like `lookup_join` without the size check, for lookup tables that grow with the data."""
    if salt and (skewed := find_skewed_groups(df, key)):
        return _salted_join(df, lookup, list(key), how, salt, skewed)
    return df.join(lookup, list(key), how)


def sparse_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    salt: str | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a wide, materialized `df` in which most rows have no match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Rows rejected by the filter are never shuffled.

    Args:
        how: One of inner, left, right, left_semi and left_anti.
    """
    if how != "right" and fits_broadcast(lookup):
        return _broadcast_join(df, lookup, list(key), how)
    flagged = _mark_possible_matches(df, lookup, key)
    candidates = flagged.where("_possible").drop("_possible")
    if salt and (skewed := find_skewed_groups(df, key)):
        joined = _salted_join(candidates, lookup, list(key), how, salt, skewed)
    else:
        joined = candidates.join(lookup, list(key), how)
    if how not in ("left", "left_anti"):
        return joined
    unmatched = flagged.where("NOT _possible").drop("_possible")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def filter_possible_matches(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter `df`, without shuffling it, using a Bloom filter of the keys in `lookup`.

    The result may include a few false positives. `lookup` should be materialized.
    """
    return _mark_possible_matches(df, lookup, key).where("_possible").drop("_possible")


def anti_join(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing`. Only `existing` may be skewed."""
    return df.join(existing.select(*key).distinct(), list(key), "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit, estimating size with actual string lengths."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_sizes = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{16 + 8 * len(df.columns)}L", *string_sizes])
    [(total_bytes,)] = df.selectExpr(f"nvl(sum({row_bytes}), 0)").collect()
    return total_bytes <= int(conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES)))


def _broadcast_join(
    df: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    if how != "full":
        return df.join(broadcast(lookup), key, how)
    # Spark cannot broadcast either side of a full join, so append unmatched lookup rows separately.
    # The matched keys are a subset of the lookup table, so they can be broadcast too.
    matched_keys = df.join(broadcast(lookup), key, "left_semi").select(*key).distinct()
    unmatched = lookup.join(broadcast(matched_keys), key, "left_anti")
    joined = df.join(broadcast(lookup), key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _mark_possible_matches(
    df: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a `_possible` flag for rows that pass a Bloom filter of the keys in `lookup`.

    Each key sets four bits in one 64-bit word. The word count is capped, so a very large lookup
    table only raises the false positive rate. There are no false negatives.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in key)).alias(
        "_digest"
    )
    n_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = expr(f"pmod(shiftright(_digest, 24), {n_words})")
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {n}) & 63))" for n in (0, 6, 12, 18)
    )
    bloom_filter = (
        lookup.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(expr(f"bit_or({mask}) _bits"))
    )
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_filter), word_index == col("_word"), "left")
        .withColumn("_possible", expr(f"(({mask}) & ~_bits) <=> 0"))
        .drop("_digest", "_word", "_bits")
    )


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    salt: str,
    skewed: SkewedGroups,
) -> DataFrame:
    n_slices = coalesce("_slices", lit(1))
    salted = (
        df.join(broadcast(skewed.groups), struct(*key) == col("_group"), "left")
        .withColumns({"_salt": pmod(xxhash64(salt), n_slices), "_is_row": lit(True)})
        .drop("_group", "_slices")
    )
    skewed_keys = skewed.groups.select("_group.*", "_slices")
    replicated = lookup.join(broadcast(skewed_keys), key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_slices - 1))
    )
    joined = salted.join(replicated, [*key, "_salt"], how)
    if how in ("full", "right"):
        # A skewed key is known to have rows in `df`, so drop unmatched replicas of its lookup row.
        joined = joined.where("_is_row OR _slices IS NULL")
    return joined.drop("_salt", "_is_row", "_slices")
