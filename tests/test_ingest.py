"""Tests for the bronze ingestion and maintenance jobs. All malformed lines are synthetic."""

from datetime import date, timedelta
from functools import partial

import pytest

from arbolake import schema
from arbolake.operators.merge import Merge
from arbolake.plans import drills, ingest, maintenance
from arbolake.plans.batches import BatchLog, merge_batches
from arbolake.plans.municipalities import load_municipalities
from arbolake.plans.raw_files import append_lines, describe_files
from arbolake.run import Run
from arbolake.sources.lake import Lake
from tests.support import (
    HEADER,
    NOW,
    RUN,
    corrupt_files,
    append_rows,
    make_df,
    numbered,
    raw_lines,
    rows_of,
    make_week_line,
    make_week_row,
)

DUE = "3100104"
BEHIND = "3100203"
UNTRACKED = "3100302"
EARLY, LATE = date(2026, 2, 1), date(2026, 3, 1)


@pytest.fixture
def collected(lake):
    """Return a lake after a collection run that left one municipality's checkpoint lagging."""
    checkpoint_rows = [
        (DUE, "dengue", 2026, 23),
        (BEHIND, "dengue", 2026, 20),
        (DUE, "zika", 2026, 23),
    ]
    append_rows(lake.checkpoints, checkpoint_rows)
    due_file = [
        HEADER,
        make_week_line(DUE, 202601, casos=11, versao_modelo=LATE),
        make_week_line(DUE, 202601, casos=10, versao_modelo=EARLY),
        make_week_line(DUE, 202602, casos="5.0"),
        make_week_line(DUE, 202603, id=None),
        make_week_line(BEHIND, 202604, casos=40),
        make_week_line(UNTRACKED, 202605, casos=50),
    ]
    files = {
        ("dengue", DUE, 2026): due_file,
        ("dengue", DUE, 2025): [HEADER, make_week_line(DUE, 202510, casos=1)],
        ("dengue", BEHIND, 2026): [HEADER, make_week_line(BEHIND, 202606, casos=60)],
    }
    append_rows(lake.raw_lines, raw_lines(files))
    return lake


def read_cases(lake):
    return rows_of(lake.bronze_rows.read(), "se", "casos")


def list_data_files(table, folder):
    return {path for path in table.read().inputFiles() if folder in path}


def staged(spark, *rows):
    staged_rows = [{"batch_no": 1, "received_at": NOW} | row for row in rows]
    return make_df(spark, schema.STAGED_ROWS, numbered("stage_id", staged_rows))


def test_ingest_is_idempotent(collected):
    assert ingest.ingest(collected, RUN) == [("dengue", 2026)]
    assert read_cases(collected) == [(202601, 11), (202602, None), (202605, 50)]
    first_run_rows = rows_of(collected.bronze_rows.read())
    versions = {name: table.current() for name, table in collected.tables().items()}
    assert ingest.ingest(collected, RUN) == []
    assert {
        name: table.current() for name, table in collected.tables().items()
    } == versions
    assert rows_of(collected.bronze_rows.read()) == first_run_rows
    assert rows_of(collected.raw_quarantine.read(), "line_id", "reason") == [
        (5, "missing_id")
    ]


def test_ingest_creates_no_table_without_due_lines(collected):
    assert ingest.ingest(collected, Run(NOW, diseases=["zika", "chikungunya"])) == []
    assert not collected.bronze_rows.exists()


def test_dry_run_reports_counts_without_writing(collected):
    versions_before = {
        name: table.current() for name, table in collected.tables().items()
    }
    assert rows_of(ingest.dry_run(collected, RUN)) == [
        ("chikungunya", 0, 0, 0, 0, 0, 0, 0, 0, False),
        ("dengue", 1, 0, 6, 1, 1, 1, 0, 3, True),
        ("zika", 1, 1, 0, 0, 0, 0, 0, 0, False),
    ]
    assert {
        name: table.current() for name, table in collected.tables().items()
    } == versions_before


def test_interrupted_ingest_leaves_bronze_unchanged_and_completes_on_restart(collected):
    bronze = collected.bronze_rows
    existing_rows = [
        make_week_row(DUE, 202601, casos=0),
        make_week_row(DUE, 202609, casos=9, disease="zika"),
    ]
    append_rows(bronze, numbered("row_id", existing_rows))
    zika_files = list_data_files(bronze, "disease=zika")

    assert drills.crash_before_commit(
        collected, "bronze_rows", partial(ingest.ingest, run=RUN)
    )
    assert bronze.reclaimable()
    assert read_cases(collected) == [(202601, 0), (202609, 9)]

    ingest.ingest(collected, RUN)
    assert read_cases(collected) == [
        (202601, 11),
        (202602, None),
        (202605, 50),
        (202609, 9),
    ]
    assert rows_of(bronze.read(), "row_id", "se")[:2] == [(1, 202601), (2, 202609)]
    assert bronze.read().select("row_id").distinct().count() == 4
    assert collected.raw_quarantine.read().count() == 1
    assert list_data_files(bronze, "disease=zika") == zika_files


def test_ingest_expires_versions_past_retention(collected):
    for days_ago in (30, 20):
        row = make_week_row(DUE, 202610, row_id=days_ago)
        append_rows(collected.bronze_rows, [row], NOW - timedelta(days=days_ago))
    ingest.ingest(collected, RUN)
    assert collected.bronze_rows.read_as_of(NOW - timedelta(days=10)).count() == 2
    with pytest.raises(LookupError):
        collected.bronze_rows.read_as_of(NOW - timedelta(days=25))


def test_catch_up_merges_each_line_exactly_once(collected):
    assert drills.crash_before_commit(
        collected, "merge_log", partial(ingest.catch_up, run=RUN)
    )
    assert not collected.merge_log.exists()
    assert ingest.catch_up(collected, RUN) == []
    assert rows_of(collected.merge_log.read()) == [("dengue", 11)]
    assert [se for se, _ in read_cases(collected)] == [
        202510,
        202601,
        202602,
        202604,
        202605,
        202606,
    ]
    assert ingest.catch_up(collected, RUN) == []

    append_rows(
        collected.raw_lines,
        [(100, "dengue", DUE, 2025, make_week_line(DUE, 202510, casos=2))],
    )
    assert ingest.catch_up(collected, RUN) == [("dengue", 2025)]
    assert read_cases(collected)[0] == (202510, 2)


def test_catch_up_result_is_independent_of_batch_boundaries(spark, tmp_path):
    misfiled_line = make_week_line(DUE, 202601, casos=1, versao_modelo=EARLY)
    files = {
        ("dengue", DUE, 2026): [
            HEADER,
            make_week_line(DUE, 202601, casos=20, versao_modelo=LATE),
        ],
        ("dengue", BEHIND, 2026): [
            HEADER,
            misfiled_line,
            make_week_line(BEHIND, 202602, casos=3),
        ],
    }
    for i, boundaries in enumerate([[None], [4, None], [1, 3, None]]):
        lake = Lake(spark, str(tmp_path / str(i)))
        append_rows(lake.raw_lines, raw_lines(files))
        for max_line_id in boundaries:
            ingest.catch_up(lake, RUN, max_line_id)
        assert read_cases(lake) == [(202601, 20), (202602, 3)]
        assert not lake.raw_quarantine.exists()


def test_upsert_rewrites_only_buckets_with_changed_rows(spark, lake):
    rows = [
        make_week_row(3100000 + n, se, casos=1)
        for n in range(30)
        for se in (202510, 202610)
    ]
    append_rows(lake.bronze_rows, numbered("row_id", rows))
    before = set(lake.bronze_rows.current().folders)
    ingest.upsert_staged(lake, staged(spark, rows[0] | {"casos": 2}, *rows[1:]))
    after = set(lake.bronze_rows.current().folders)
    assert len(before) > 10 and len(before - after) == len(after - before) == 1
    assert sorted(casos for _, casos in read_cases(lake)) == [1] * 59 + [2]


def test_ingest_of_stale_pair_prunes_other_buckets(spark, lake):
    codes = [str(3100000 + n) for n in range(30)]
    files = {
        ("dengue", code, 2023): [HEADER, make_week_line(code, 202310)] for code in codes
    }
    append_rows(lake.raw_lines, raw_lines(files))
    append_rows(lake.checkpoints, [(codes[0], "dengue", 2023, 53)])
    stale_file_df = make_df(
        spark, "disease string, cod_municipio string, ano int", list(files)[:1]
    )
    [(_, _, bucket)] = lake.raw_lines.partitions_of(stale_file_df)
    for folder in lake.raw_lines.current().folders:
        if not folder.endswith(f"bucket={bucket}"):
            corrupt_files(lake.raw_lines, folder)
    assert rows_of(ingest.dry_run(lake, RUN).where("will_write"), "inserts") == [(1,)]
    assert ingest.ingest(lake, RUN) == [("dengue", 2023)]


def test_describe_files_uses_index_and_unindexed_lines(spark, collected):
    append_lines(
        collected,
        make_df(spark, schema.RAW_LINES, [(None, "dengue", DUE, 2026, "more")]),
    )
    corrupt_files(collected.raw_lines)
    files = [("dengue", DUE, 2026), ("zika", DUE, 2026), ("zika", DUE, 2025)]
    files_df = make_df(spark, "disease string, cod_municipio string, ano int", files)
    assert rows_of(describe_files(collected, files_df)) == [(DUE, "dengue", 2026, 1, 7)]

    max_line_id = collected.raw_lines.current().highest
    new_lines = [(*files[1], " "), (*files[1], "a"), (*files[2], "")]
    append_rows(
        collected.raw_lines,
        [(max_line_id + n, *line) for n, line in enumerate(new_lines, 1)],
    )
    file_stats_df = describe_files(collected, files_df.where("disease = 'zika'"))
    assert rows_of(file_stats_df, "header_id", "data_lines") == [
        (None, 0),
        (max_line_id + 2, 0),
    ]


def test_backfill_is_insert_only(collected):
    append_rows(collected.bronze_rows, [make_week_row(DUE, 202601, casos=0, row_id=1)])
    inserted = [(202510, 1), (202604, 40), (202605, 50), (202606, 60)]
    assert rows_of(ingest.backfill(collected), "se", "casos") == inserted
    assert read_cases(collected) == sorted([(202601, 0), *inserted])
    assert ingest.backfill(collected).isEmpty()


def test_concatenated_row_recovery_preserves_last_field(lake):
    concatenated_line = "".join(
        make_week_line(DUE, 202600 + week, notif_accum_year=week) for week in (1, 2, 3)
    )
    append_rows(
        lake.raw_lines, raw_lines({("dengue", DUE, 2026): [HEADER, concatenated_line]})
    )
    append_rows(lake.bronze_rows, [make_week_row(DUE, 202601, row_id=1)])
    recovered_df = ingest.recover_concatenated_rows(lake)
    assert rows_of(recovered_df, "se", "notif_accum_year") == [(202602, 2), (202603, 3)]


def test_upsert_moves_row_across_year_partitions_without_duplicating(spark, lake):
    bronze = lake.bronze_rows
    append_rows(
        bronze,
        numbered("row_id", [make_week_row(DUE, 202410), make_week_row(DUE, 202510)]),
    )
    unaffected_files = list_data_files(bronze, "ano=2024")
    source_df = staged(
        spark,
        make_week_row(DUE, 202510, data_ini_se=None),
        make_week_row(DUE, 202511, id=None),
    )

    assert ingest.upsert_staged(lake, source_df) == [("dengue", 0), ("dengue", 2025)]
    assert ingest.upsert_staged(lake, source_df) == []
    assert rows_of(bronze.read(), "se", "ano") == [(202410, 2024), (202510, 0)]
    assert list_data_files(bronze, "ano=2024") == unaffected_files
    assert rows_of(lake.staged_quarantine.read(), "se") == [(202511,)]


def test_upsert_appends_new_ids_without_rewriting_partition(spark, lake):
    append_rows(lake.bronze_rows, [make_week_row(DUE, 202601, row_id=1)])
    files_before = list_data_files(lake.bronze_rows, "ano=2026")
    assert ingest.upsert_staged(lake, staged(spark, make_week_row(DUE, 202602))) == [
        ("dengue", 2026)
    ]
    assert files_before < list_data_files(lake.bronze_rows, "ano=2026")
    actual = rows_of(lake.bronze_rows.read(), "se", "last_action")
    assert actual == [(202601, None), (202602, "insert")]


def test_merge_fails_on_concurrent_commit(spark, lake, monkeypatch):
    append_rows(lake.bronze_rows, [make_week_row(DUE, 202601, casos=1, row_id=1)])

    def inject_concurrent_append(*args, original_method=Merge.spared):
        append_rows(lake.bronze_rows, [make_week_row(DUE, 202602, casos=2, row_id=2)])
        return original_method(*args)

    monkeypatch.setattr(Merge, "spared", inject_concurrent_append)
    with pytest.raises(FileExistsError, match="another writer"):
        ingest.upsert_staged(lake, staged(spark, make_week_row(DUE, 202601, casos=9)))
    assert read_cases(lake) == [(202601, 1), (202602, 2)]


def test_merge_batches_applies_each_batch_once_and_keeps_latest(spark, lake):
    batch_log = BatchLog(spark, lake.batch_log)
    target = lake.batch_rows
    rows = [
        make_week_row(DUE, 202601, batch_no=1, casos=1, versao_modelo=LATE),
        make_week_row(DUE, 202601, batch_no=2, casos=2, versao_modelo=LATE),
        make_week_row(DUE, 202601, batch_no=3, casos=3, versao_modelo=EARLY),
    ]
    assert drills.crash_before_logging(lake, staged(spark, *rows), n_batches=2)
    assert rows_of(target.read(), "casos") == [(2,)]
    assert merge_batches(staged(spark, *rows), target, batch_log) == [2, 3]
    assert rows_of(target.read(), "casos", "first_batch", "n_batches") == [(3, 1, 3)]

    version = target.current()
    assert merge_batches(staged(spark, *rows), target, batch_log) == []
    assert target.current() == version


def test_key_repair_quarantines_rows_without_data_loss(lake):
    latest_row = make_week_row(DUE, 202601, versao_modelo=LATE, rt=float("nan"))
    rows = [
        latest_row,
        latest_row,
        latest_row | {"versao_modelo": EARLY},
        latest_row | {"id": None},
    ]
    append_rows(
        lake.bronze_rows, numbered("row_id", [*rows, make_week_row(DUE, 202602)])
    )

    drills.crash_and_restart(lake, "bronze_rows", maintenance.repair_bronze_keys)
    quarantined = rows_of(
        lake.bronze_quarantine.read(), "row_id", "reason", "kept_row_id"
    )
    assert quarantined == [(1, "copy", 2), (3, "superseded", 2), (4, "null_id", None)]
    assert rows_of(lake.bronze_rows.read(), "row_id") == [(2,), (5,)]
    assert maintenance.repair_bronze_keys(lake).isEmpty()


def test_compaction_overwrites_previous_output(collected):
    expected = [
        ("dengue", 2025, 1, 1, 0, 0, 1, 1),
        ("dengue", 2026, 2, 7, 2, 1, 4, 161),
    ]
    for _ in range(2):
        assert rows_of(maintenance.compact_raw_lines(collected)) == expected
    assert collected.compacted_rows.read().count() == 5
    assert collected.compaction_quarantine.read().count() == 2


def test_partitions_are_compacted_only_when_fragmented(lake):
    table = lake.raw_lines
    lines = raw_lines({("dengue", DUE, 2026): ["a", "b", "c"]})
    for line in lines:
        assert not maintenance.compact_partitions(table, max_folders=2)
        append_rows(table, [line])
    assert maintenance.compact_partitions(table, max_folders=2)
    assert rows_of(table.read()) == lines
    assert len(table.read().inputFiles()) == 1


def test_invalid_lines_are_quarantined_once(collected):
    quarantined_df = maintenance.quarantine_raw_lines(collected)
    expected = [("missing_id", None), ("unreadable_value", "casos")]
    assert rows_of(quarantined_df, "reason", "bad_field") == expected
    assert maintenance.quarantine_raw_lines(collected).isEmpty()


def test_prune_revisions_is_idempotent(lake):
    deliveries = [
        {"batch_no": 1, "received_at": NOW - timedelta(days=age)} for age in (30, 20, 5)
    ]
    append_rows(
        lake.staged_rows,
        numbered("stage_id", [make_week_row(DUE, 202601, **d) for d in deliveries]),
    )
    assert rows_of(maintenance.prune_revisions(lake, NOW)) == [("dengue", 1, 1, 1, 1)]
    assert rows_of(maintenance.prune_revisions(lake, NOW)) == [("dengue", 1, 1, 1, 0)]


def test_load_municipalities_overwrites_dimension_table(spark, lake):
    append_rows(lake.municipalities, [(99, "Old", 9900000, "Old")])
    cells = [
        (7, "31", "3100001"),
        (8, " 31 ", "3100104 "),
        (9, "--", "3100203"),
        (12, "31", "n/d"),
    ]
    rows = [
        {"row_no": row_no, "uf": uf, "codigo_completo": code}
        for row_no, uf, code in cells
    ]
    load_municipalities(
        make_df(spark, schema.MUNICIPALITY_SHEET, rows), lake.municipalities
    )
    loaded = rows_of(lake.municipalities.read(), "cod_municipio", "cod_uf")
    assert loaded == [(3100104, 31), (3100203, None)]
