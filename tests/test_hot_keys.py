"""Test correctness and task balance of joins and running aggregates under key skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from arbolake.operators.hot_groups import find_skewed_groups
from arbolake.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from arbolake.operators.newest import latest_per_key
from arbolake.sources.scratch import materialize
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    get_physical_plan,
    rows_of,
    session_settings,
)

N_ROWS = 6000
MANY_TASKS_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Build a single-file dataset: a third of the rows share a hot key and a third have null keys."""
    skewed_df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        "id AS row_id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 500) END AS key",
        "IF(id % 7 = 0, NULL, pmod(hash(id), 1000)) AS value",
    )
    return materialize(skewed_df)


@pytest.fixture(scope="module")
def table(spark):
    keys = ["hot", None, "unmatched", *map(str, range(0, 500, 2))]
    return make_df(
        spark, "key string, label string", [(key, f"about {key}") for key in keys]
    )


def measure_largest_task_share(df):
    """Return the largest partition's row count as a fraction of `N_ROWS`.

    All columns are collected so that Spark does not optimize away the step being measured.
    """
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / N_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
def test_lookup_join_matches_plain_join(spark, rows, table, how, settings):
    expected_df = rows.join(table, "key", how)
    with session_settings(spark, settings):
        joined_df = lookup_join(rows, table, ["key"], how, salt="row_id")
        assert ("_salt" in get_physical_plan(joined_df)) == bool(settings)
        assert joined_df.columns == expected_df.columns
        assert rows_of(joined_df) == rows_of(expected_df)


def test_full_lookup_join_adds_no_rows_for_unused_salts(rows, table, huge_data_paths):
    joined_df = lookup_join(rows, table, ["key"], "full", salt="key")
    assert rows_of(joined_df) == rows_of(rows.join(table, "key", "full"))


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(spark, rows, table):
    with session_settings(spark, MANY_TASKS_SETTINGS):
        assert measure_largest_task_share(rows.join(table, "key", "left")) > 0.33
        assert (
            measure_largest_task_share(
                lookup_join(rows, table, ["key"], "left", salt="row_id")
            )
            < 0.12
        )


def test_string_length_counts_toward_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert fits_broadcast(make_df(spark, "name string", [("short",), (None,)]))
        assert not fits_broadcast(make_df(spark, "name string", [("long" * 250,)]))
        assert not fits_broadcast(spark.range(100))


def test_split_point_count_is_bounded_for_large_groups(spark, huge_data_paths):
    single_key_df = spark.range(1_000_000).withColumn("key", lit(1))
    assert 16 <= find_skewed_groups(single_key_df, ["key"], ["id"]).n_cuts <= 64


def test_uniform_keys_are_not_flagged_as_skewed(spark, huge_data_paths):
    assert find_skewed_groups(spark.range(10_000), ["id"]) is None


def test_latest_per_key_partially_deduplicates_before_shuffle(rows):
    plan = get_physical_plan(
        latest_per_key(rows.repartition(2), ["key"], ["value", "row_id"])
    )
    pre_shuffle_node = plan.split("Exchange hashpartitioning")[1].splitlines()[1]
    assert "WindowGroupLimit" in pre_shuffle_node and "Partial" in pre_shuffle_node
