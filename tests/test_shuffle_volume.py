"""Tests for the number of rows each job shuffles. All rows are synthetic."""

from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from arbolake import schema
from arbolake.operators.joins import sparse_lookup_join
from arbolake.plans import bronze
from arbolake.sources import table as tables
from arbolake.sources.catalog import NamedTable
from arbolake.sources.service import MirroredService, RecordedService
from arbolake.streaming.deliveries import replay
from tests.support import (
    LARGE_DATA_SETTINGS,
    NOW,
    append_rows,
    make_df,
    numbered,
    rows_of,
    session_settings,
    make_week_row,
)

N_ROWS = 4000
WEEK_ROWS = numbered(
    "row_id", [make_week_row(3100000 + n, 202605, casos=1) for n in range(N_ROWS)]
)


@contextmanager
def recorded_stages(spark, broadcast_limit="-1"):
    """Yield a list that is populated on exit with the last attempt of each stage run in the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    attempts = []
    sc.addJobTag(job_tag)
    try:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            yield attempts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    attempts += map(jvm_sc.statusStore().lastStageAttempt, stage_ids)


@contextmanager
def shuffling_at_most(spark, n_rows, broadcast_limit="-1"):
    with recorded_stages(spark, broadcast_limit) as attempts:
        yield
    assert 0 < sum(attempt.shuffleWriteRecords() for attempt in attempts) <= n_rows


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_regular_join(spark, how):
    keys = [*range(900), *[7, 8, None] * 200]
    df = make_df(
        spark, "id bigint, row_id bigint", [(key, n) for n, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark, "id int, casos int", [(n, n) for n in [None, *range(0, 1200, 7)]]
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = rows_of(sparse_lookup_join(df, lookup_df, ["id"], how, "row_id"))
    assert actual == rows_of(df.join(lookup_df, "id", how))


def test_merge_shuffles_unmatched_rows_only_on_write(spark, lake):
    append_rows(lake.bronze_rows, WEEK_ROWS)
    source_df = make_df(
        spark, schema.BRONZE_ROWS, [row | {"casos": 2} for row in WEEK_ROWS[::50]]
    )
    with shuffling_at_most(spark, 1.5 * N_ROWS):
        bronze.upsert_bronze(lake.bronze_rows, source_df)
    expected = [(n + 1, 1 if n % 50 else 2) for n in range(N_ROWS)]
    assert rows_of(lake.bronze_rows.read(), "row_id", "casos") == expected


def test_backlog_is_joined_once(spark, lake):
    append_rows(lake.bronze_rows, WEEK_ROWS[:40])
    source_df = make_df(spark, schema.BRONZE_ROWS, WEEK_ROWS).withColumnRenamed(
        "row_id", "line_id"
    )
    with shuffling_at_most(spark, 3 * N_ROWS):
        bronze.upsert_newer(lake.bronze_rows, source_df)
    assert rows_of(lake.bronze_rows.read(), "id", "line_id") == rows_of(
        source_df, "id", "line_id"
    )


def test_replay_does_not_shuffle_micro_batches(spark, tmp_path):
    batch_sizes = []

    def build_writer(stream_df):
        writer = stream_df.writeStream.option("checkpointLocation", str(tmp_path))
        return writer.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    with shuffling_at_most(spark, N_ROWS / 10):
        replay(spark.range(N_ROWS), "id", build_writer)
    assert (len(batch_sizes), sum(batch_sizes)) == (3, N_ROWS)


def test_with_actions_does_not_shuffle_unmatched_rows(spark, lake):
    append_rows(lake.bronze_rows, WEEK_ROWS)
    source_df = make_df(spark, schema.BRONZE_ROWS, WEEK_ROWS[:40])
    table = lake.bronze_rows
    with shuffling_at_most(spark, N_ROWS / 4):
        actions = rows_of(
            bronze.with_actions(table, source_df, table.current()), "action"
        )
    assert actions == [("keep",)] * (N_ROWS - 40) + [("update",)] * 40


def test_mirrored_service_shuffles_only_requested_weeks(spark):
    week_rows = [
        (n, "zika", str(n // 50), 2026, n % 50, f"line {n}") for n in range(N_ROWS)
    ]
    years_df = make_df(spark, schema.SERVICE_YEARS, [("1", "zika", 2026, 200)])
    service = MirroredService(years_df, make_df(spark, schema.SERVICE_WEEKS, week_rows))
    requests_df = years_df.selectExpr(
        *schema.RAW_FILE_KEY, "3 AS ew_start", "4 AS ew_end"
    )
    with shuffling_at_most(spark, N_ROWS / 4):
        [response] = service.answer(requests_df).collect()
    assert response.body.splitlines()[1:] == ["line 53", "line 54"]


def test_recorded_service_shuffles_only_requested_bodies(spark):
    log_schema = (
        "response_id bigint, disease string, cod_municipio string, ano int, body string"
    )
    log_rows = [(n, "zika", str(n // 2), 2026, f"body {n}") for n in range(N_ROWS)]
    log_df = make_df(spark, log_schema, log_rows).selectExpr(
        "*", "3 AS ew_start", "4 AS ew_end"
    )
    with shuffling_at_most(spark, N_ROWS / 10):
        [response] = (
            RecordedService(log_df).answer(log_df.where("response_id = 6")).collect()
        )
    assert response.body == "body 7"


def test_partitioned_write_avoids_spillable_sort(spark, lake):
    with recorded_stages(spark) as attempts:
        append_rows(lake.bronze_rows, WEEK_ROWS)
    write_attempts = [attempt for attempt in attempts if attempt.outputRecords()]
    assert [attempt.peakExecutionMemory() for attempt in write_attempts] == [0]
    assert lake.bronze_rows.read().count() == N_ROWS
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_merge_rewrites_large_files_without_full_shuffle(spark, lake, broadcast_limit):
    n_rows, table = 30_000, lake.bronze_rows
    ids_df = spark.range(n_rows).selectExpr(
        "id + 1 AS row_id", "310000020260500000 + id AS id"
    )
    [template_row] = (
        make_df(spark, schema.BRONZE_ROWS, WEEK_ROWS[:1]).drop("row_id", "id").collect()
    )
    target_df = table.append(
        ids_df.withColumns({n: lit(v) for n, v in template_row.asDict().items()})
    )
    source_df = target_df.where("row_id % 100 = 0").withColumn("casos", lit(2))
    with shuffling_at_most(spark, n_rows / 5, broadcast_limit):
        bronze.upsert_bronze(table, source_df)
    expected = [(n, 1 if n % 100 else 2) for n in range(1, n_rows + 1)]
    assert rows_of(table.read(), "row_id", "casos") == expected


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
def test_merge_rewrites_large_adopted_data_without_full_shuffle(
    spark, lake, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "_SMALL_FILE_ROWS", 100)
    monkeypatch.setattr(tables, "_OPEN_FILES", 5)
    edge_cases = [
        WEEK_ROWS[1] | {"id": None},
        WEEK_ROWS[1],
        WEEK_ROWS[0] | {"data_ini_se": None},
    ]
    edge_cases += [WEEK_ROWS[0] | {"data_ini_se": None, "id": WEEK_ROWS[0]["id"] + 1}]
    target_rows = [
        *WEEK_ROWS,
        *(row | {"row_id": n} for n, row in enumerate(edge_cases, N_ROWS + 1)),
    ]
    make_df(spark, schema.BRONZE_ROWS, target_rows).write.parquet(
        str(tmp_path / "given")
    )
    lake.bronze_rows.adopt(str(tmp_path / "given"))
    updates = {row["id"]: row | {"casos": 2} for row in WEEK_ROWS[::50]}
    source_df = make_df(spark, schema.BRONZE_ROWS, list(updates.values()))
    with shuffling_at_most(spark, N_ROWS / 2, broadcast_limit):
        bronze.upsert_bronze(lake.bronze_rows, source_df)
    expected = [
        (row["row_id"], 2 if row["id"] in updates else 1) for row in target_rows
    ]
    assert rows_of(lake.bronze_rows.read(), "row_id", "casos") == expected


def test_large_catalog_table_is_migrated_and_merged_without_full_shuffle(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_FILE_ROWS", 150)
    monkeypatch.setattr(tables, "_OPEN_FILES", 5)
    table_name = f"weeks_{uuid4().hex}"
    existing_df = make_df(spark, schema.BRONZE_ROWS, WEEK_ROWS)
    existing_df.drop("row_id").repartition(20).write.saveAsTable(
        table_name, path=str(tmp_path / "given")
    )
    table = NamedTable.like(lake.bronze_rows, table_name, str(tmp_path / "taken"))
    source_df = make_df(
        spark, schema.BRONZE_ROWS, [row | {"casos": 2} for row in WEEK_ROWS[::50]]
    )
    with shuffling_at_most(spark, N_ROWS / 2):
        table.take_over(NOW)
        bronze.upsert_bronze(table, source_df)
    expected = [(row["id"], 1 if n % 50 else 2) for n, row in enumerate(WEEK_ROWS)]
    assert rows_of(spark.table(table_name), "id", "casos") == expected
    assert table.read().select("row_id").distinct().count() == N_ROWS
