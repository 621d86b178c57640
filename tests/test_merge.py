import random
from datetime import date, datetime, timedelta

import pytest

from arbolake import schema
from arbolake.operators import checkpoints
from arbolake.operators.merge import MergeRule, upsert
from arbolake.operators.newest import latest_per_id
from arbolake.operators.versions import get_retained_versions
from tests.support import (
    LARGE_DATA_SETTINGS,
    NOW,
    make_df,
    make_response,
    rows_of,
    session_settings,
)

ROWS_SCHEMA = "id bigint, row_id bigint, casos int"


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "salted"]
)
@pytest.mark.parametrize("seed", range(2))
def test_upsert_matches_dict_update_and_is_idempotent(spark, settings, seed):
    rng = random.Random(seed)
    target_rows = [
        (rng.choice([None, 7, rng.randrange(40)]), row_id, row_id)
        for row_id in range(300)
    ]
    updates = {
        key: rng.choice([None, -key]) for key in [7, *rng.sample(range(8, 80), 30)]
    }
    new_keys = updates.keys() - {key for key, _, _ in target_rows}
    expected = [
        *[(key, row_id, updates.get(key, casos)) for key, row_id, casos in target_rows],
        *[(key, 1000 + key, updates[key]) for key in new_keys],
    ]

    source_df = make_df(
        spark, ROWS_SCHEMA, [(key, 1000 + key, casos) for key, casos in updates.items()]
    )
    rule = MergeRule(row_number="row_id")
    with session_settings(spark, settings):
        first_result = rows_of(
            upsert(make_df(spark, ROWS_SCHEMA, target_rows), source_df, ["id"], rule)
        )
        second_result = rows_of(
            upsert(make_df(spark, ROWS_SCHEMA, first_result), source_df, ["id"], rule)
        )
    assert (
        first_result == second_result == rows_of(make_df(spark, ROWS_SCHEMA, expected))
    )


def test_merge_rule_applies_to_updates_but_not_inserts(spark):
    target_df = make_df(spark, ROWS_SCHEMA, [(1, 10, 5), (2, 20, 5), (3, 30, None)])
    source_df = make_df(
        spark, ROWS_SCHEMA, [(1, 1, 6), (2, 1, 4), (3, 1, 9), (4, 1, 0)]
    )
    rule = MergeRule(
        only_if="new_casos > casos", assign={"row_id": "row_id + new_row_id"}
    )
    merged_df = upsert(target_df, source_df, ["id"], rule)
    assert rows_of(merged_df) == [(1, 11, 6), (2, 20, 5), (3, 30, None), (4, 1, 0)]


def test_latest_per_id_returns_entire_row_regardless_of_input_order(spark):
    early, late = date(2026, 1, 1), date(2026, 2, 1)
    latest_rows = [("dengue", 1, late, 2, None), ("zika", 1, None, 6, 60)]
    dropped_rows = [
        ("dengue", 1, late, 1, 10),
        ("dengue", 1, early, 3, 30),
        ("dengue", 1, None, 4, 40),
        ("zika", 1, None, 5, 50),
        ("zika", None, late, 7, 70),
    ]
    staged_schema = (
        "disease string, id bigint, versao_modelo date, stage_id bigint, casos int"
    )
    for rows, n_partitions in [
        (latest_rows + dropped_rows, 1),
        (dropped_rows + latest_rows, 5),
    ]:
        staged_df = make_df(spark, staged_schema, rows).repartition(n_partitions)
        assert rows_of(latest_per_id(staged_df, "stage_id")) == latest_rows


def test_checkpoint_is_updated_only_when_non_null_and_changed(spark):
    previous_ts = datetime(2026, 1, 1)
    watermarks = [
        ("1", 2025, 53),
        ("2", 2026, 48),
        ("3", None, None),
        ("5", 2026, 1),
        ("6", 2027, 1),
    ]
    target_df = make_df(
        spark,
        schema.CHECKPOINTS,
        [(c, "dengue", y, w, previous_ts) for c, y, w in watermarks],
    )
    responses = [make_response(code, code, 2026, 1, 48) for code in (1, 2, 3, 4, 6)]
    responses += [
        make_response(7, 4, 2025, 1, 53),
        make_response(8, 5, 2026, 2, 48, status=500),
    ]
    merged_df = checkpoints.merge_checkpoints(
        target_df, make_df(spark, schema.API_RESPONSES, responses), NOW
    )
    assert rows_of(merged_df.drop("disease")) == [
        ("1", 2026, 48, NOW, "update"),
        ("2", 2026, 48, previous_ts, "noop"),
        ("3", None, None, previous_ts, "noop"),
        ("4", 2026, 48, NOW, "insert"),
        ("5", 2026, 1, previous_ts, "keep"),
        ("6", 2026, 48, NOW, "update"),
    ]


def test_retention_keeps_version_superseded_exactly_at_cutoff(spark):
    old_ts = datetime(2020, 1, 1)
    just_before_cutoff = NOW - timedelta(microseconds=1)
    rows = [
        ("a", old_ts, 1),
        ("a", just_before_cutoff, 2),
        ("a", NOW, 3),
        ("b", old_ts, 4),
    ]
    versions_df = make_df(spark, "key string, at timestamp_ntz, number int", rows)
    retained_df = get_retained_versions(versions_df, ["key"], "at", "number", NOW)
    assert rows_of(retained_df, "number", "superseded_at") == [
        (2, NOW),
        (3, None),
        (4, None),
    ]
