from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from arbolake import schema
from arbolake.plans.bronze import upsert_bronze
from arbolake.sources import scratch
from arbolake.sources.files import Folder
from arbolake.sources.table import BUCKETS_SETTING, Table
from tests.support import (
    NOW,
    corrupt_files,
    append_rows,
    make_df,
    rows_of,
    session_settings,
    make_week_row,
)

TABLE_SCHEMA = "n bigint, disease string, ano int"
ROWS = [(1, "dengue", 2025), (2, "dengue", 2026), (3, "zika", 2026)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), TABLE_SCHEMA, ["disease", "ano"])


def test_missing_table_reads_as_empty_and_is_not_created(table):
    assert table.read().columns == ["n", "disease", "ano"]
    assert table.read().isEmpty()
    append_rows(table, [])
    table.expire(NOW)
    assert not table.exists()


def test_empty_append_to_unpartitioned_table_does_not_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    for rows in ([], ROWS, []):
        append_rows(table, rows)
    assert (table.current().number, len(table.current().folders)) == (1, 1)


class StrictFileSystem:
    """Local file system wrapper that, like HDFS, fails a rename if the target parent is missing."""

    def __init__(self, local_fs):
        self._local = local_fs

    def __getattr__(self, name):
        return getattr(self._local, name)

    def rename(self, source, target):
        return self._local.exists(target.getParent()) and self._local.rename(
            source, target
        )


@pytest.fixture
def strict_renames(monkeypatch):
    original_init = Folder.__init__

    def init_with_strict_fs(folder, *args):
        original_init(folder, *args)
        folder._fs = StrictFileSystem(folder._fs)

    monkeypatch.setattr(Folder, "__init__", init_with_strict_fs)


def test_initial_commits_succeed_when_rename_requires_parent(
    spark, table, lake, strict_renames
):
    lake.checkpoints.create_if_absent()
    assert rows_of(table.overwrite(make_df(spark, TABLE_SCHEMA, ROWS))) == ROWS
    for cases in (1, 2):
        source_df = make_df(
            spark, schema.BRONZE_ROWS, [make_week_row(3100104, 202601, casos=cases)]
        )
        upsert_bronze(lake.bronze_rows, source_df)
    assert lake.checkpoints.exists() and rows_of(lake.bronze_rows.read(), "casos") == [
        (2,)
    ]


def test_failed_rename_is_not_reported_as_write_conflict(
    table, strict_renames, monkeypatch
):
    monkeypatch.setattr(StrictFileSystem, "rename", lambda *args: False)
    with pytest.raises(OSError, match="refused"):
        table.create_if_absent()


def test_bucket_count_is_fixed_at_table_creation(spark, tmp_path):
    def open_table():
        return Table(spark, str(tmp_path), TABLE_SCHEMA, ["disease"], bucket_by="n")

    rows = [(n, "zika", 2026) for n in range(40)]
    with session_settings(spark, {BUCKETS_SETTING: "3"}):
        append_rows(open_table(), rows)
    append_rows(open_table(), rows)
    assert len(open_table().current().folders) == 6
    bucket_rows = rows_of(
        open_table().read_buckets_of(make_df(spark, TABLE_SCHEMA, rows[7:8]))
    )
    assert bucket_rows.count(rows[7]) == 2 and len(bucket_rows) < 50


def test_id_assignment_does_not_read_data_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, numbered_by="n")
    append_rows(table, ROWS)
    corrupt_files(table)
    assert table.numbered(spark.range(1, numPartitions=1), "n").first().n == 4


def test_table_can_be_overwritten_from_itself(table):
    append_rows(table, ROWS)
    assert rows_of(table.overwrite(table.read().where("n > 1"))) == ROWS[1:]


def test_failed_overwrite_preserves_existing_rows(table):
    append_rows(table, ROWS)
    failing_df = table.read().selectExpr(
        "IF(n = 3, raise_error('stop'), -n) AS n", "disease", "ano"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.overwrite(failing_df)
    assert rows_of(table.read()) == ROWS


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    append_rows(table, ROWS)
    untouched_files = {path for path in table.read().inputFiles() if "ano=2025" in path}
    replacement_df = make_df(spark, TABLE_SCHEMA, [(4, "dengue", 2026)])
    table.replace_partitions([("dengue", 2026), ("zika", 2026)], replacement_df)
    assert rows_of(table.read()) == [ROWS[0], (4, "dengue", 2026)]
    assert untouched_files and untouched_files < set(table.read().inputFiles())


def test_read_prunes_unselected_partitions(table):
    append_rows(table, ROWS)
    corrupt_files(table, "disease=zika")
    assert rows_of(table.read([("dengue", 2026)])) == [ROWS[1]]


def test_thousands_of_partitions_can_be_selected(table):
    append_rows(table, ROWS)
    missing_partitions = [(f"disease {n}", 2026) for n in range(3000)]
    assert rows_of(
        table.read([*missing_partitions, ("dengue", 2025), ("zika", 2026)])
    ) == [ROWS[0], ROWS[2]]


def test_partition_values_support_arbitrary_strings(spark, table):
    values = [
        "",
        " ",
        "~",
        "007",
        "7",
        "Zika",
        "zika",
        "a/b=c %2F+é*",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    rows = [(n, value, -1) for n, value in enumerate(values)]
    append_rows(table, rows)
    assert rows_of(table.read()) == rows
    table.replace_partitions(
        [(v, -1) for v in values if v != "7"], make_df(spark, TABLE_SCHEMA, [])
    )
    assert rows_of(table.read()) == [(4, "7", -1)]


def test_replace_partitions_hides_adopted_rows_without_modifying_source(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "original")
    make_df(spark, TABLE_SCHEMA, ROWS).write.parquet(source_path)
    table.adopt(source_path)
    table.replace_partitions(
        [("zika", 2026)], make_df(spark, TABLE_SCHEMA, [(4, "zika", 2026)])
    )
    table.replace_partitions([("dengue", 2025)], make_df(spark, TABLE_SCHEMA, []))
    assert rows_of(table.read()) == [ROWS[1], (4, "zika", 2026)]
    assert rows_of(spark.read.parquet(source_path)) == ROWS


def test_generated_ids_exceed_max_stored_id(spark, table):
    append_rows(table, ROWS)
    df = make_df(
        spark, TABLE_SCHEMA, [(None, "zika", 1), (2, "zika", 2), (None, "zika", 3)]
    )
    explicit_id, *generated_ids = [
        row_id for row_id, _, _ in rows_of(table.numbered(df, "n"))
    ]
    assert explicit_id == 2 and 3 < generated_ids[0] < generated_ids[1]


def test_writes_are_idempotent_per_delivery_id(spark, table):
    df = make_df(spark, TABLE_SCHEMA, ROWS)
    for delivery_id in ("first", "first", "second"):
        table.append(df, delivery=delivery_id)
    table.overwrite(df, delivery="second")
    assert table.read().count() == 2 * len(ROWS)


def test_current_returns_latest_version(table):
    for version_number in range(20):
        assert table.current().number == version_number
        table.commit(table.current(), NOW)


def test_concurrent_commit_from_stale_version_fails(table):
    append_rows(table, ROWS)
    base_version = table.current()
    table.commit(base_version, NOW)
    with pytest.raises(FileExistsError):
        table.commit(base_version, NOW)


def test_retention_preserves_time_travel_for_last_240_hours(spark, table):
    for n, age_hours in enumerate([500, 241, 240, 1]):
        df = make_df(spark, TABLE_SCHEMA, [(n, "zika", 2026)])
        table.overwrite(df, NOW - timedelta(hours=age_hours))
    expired_paths = [f"{table.root}/{folder}" for folder in table.history()[0].folders]

    table.expire(NOW)
    assert rows_of(table.read_as_of(NOW - timedelta(hours=241)), "n") == [(1,)]
    assert rows_of(table.read(), "n") == [(3,)]
    assert table.reclaimable() == expired_paths
    with pytest.raises(LookupError):
        table.read_as_of(NOW - timedelta(hours=300))

    latest_version = table.current()
    table.expire(NOW)
    assert table.current() == latest_version


def test_intermediate_tables_are_materialized_in_shared_folder_and_cleaned_up(spark):
    shared_folder = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    initial_paths = set(shared_folder.iterdir())
    with scratch.tidy_scratch(spark), scratch.materialized(spark.range(3)) as scoped_df:
        for materialized_df in (scoped_df, scratch.materialize(spark.range(3))):
            assert materialized_df.count() == 3
            assert all(
                str(shared_folder) in path for path in materialized_df.inputFiles()
            )
    assert set(shared_folder.iterdir()) == initial_paths


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
