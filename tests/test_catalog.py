import pytest

from arbolake import schema
from arbolake.cli import main
from arbolake.plans.refresh import refresh_named
from arbolake.sources.catalog import publish
from arbolake.sources.service import RecordedService
from tests.hostile import EDGE_CASE_DISEASES
from tests.support import (
    NOW,
    RUN,
    append_rows,
    make_df,
    numbered,
    make_response,
    rows_of,
    make_week_line,
    make_week_row,
)


def test_new_session_reads_published_version_by_name(spark, lake, lasting_catalog):
    rows = [
        make_week_row(3100104, 202601, disease=name)
        for name in ["dengue", *EDGE_CASE_DISEASES, "a,{*}"]
    ]
    append_rows(lake.bronze_rows, numbered("row_id", rows))
    published_rows = rows_of(lake.bronze_rows.read())
    publish(lake, "published")
    lake.bronze_rows.overwrite(
        make_df(spark, schema.BRONZE_ROWS, [make_week_row(3100104, 202602)])
    )

    reader_session = spark.newSession()
    assert rows_of(reader_session.table("published.bronze_rows")) == published_rows
    assert rows_of(reader_session.table("published.bronze_dengue"), "se") == [(202601,)]
    main(["publish", "--lake", lake.root, "--database", "published"], spark)
    assert rows_of(reader_session.table("published.bronze_dengue"), "se") == [(202602,)]
    assert not reader_session.catalog.tableExists("published.checkpoints")


def test_publish_includes_empty_and_adopted_tables(spark, lake, tmp_path):
    municipalities = [(31, "Serra", 3100104, "Alta")]
    make_df(spark, schema.MUNICIPALITIES, municipalities).write.parquet(
        str(tmp_path / "places")
    )
    lake.municipalities.adopt(str(tmp_path / "places"))
    lake.checkpoints.create_if_absent(NOW)
    publish(lake, "sparse")
    assert rows_of(spark.table("sparse.municipalities")) == municipalities
    assert spark.table("sparse.checkpoints").dtypes == lake.checkpoints.read().dtypes
    assert spark.table("sparse.checkpoints").isEmpty()


def test_publish_preserves_numeric_string_partition_values(spark, lake):
    append_rows(lake.bronze_rows, [make_week_row(3100104, 202601, disease="007")])
    publish(lake, "numeric")
    assert rows_of(spark.table("numeric.bronze_rows"), "disease") == [("007",)]


def test_view_excludes_replaced_partitions(spark, lake):
    append_rows(
        lake.bronze_rows, [make_week_row(3100104, se) for se in (202510, 202601)]
    )
    replacement_df = make_df(
        spark, schema.BRONZE_ROWS, [make_week_row(3100104, 202602)]
    )
    lake.bronze_rows.replace_partitions([("dengue", 2026)], replacement_df)
    publish(lake, "merged")
    assert rows_of(spark.table("merged.bronze_dengue"), "se") == [(202510,), (202602,)]


def test_rejects_non_persistent_catalog(spark, lake):
    for command in ("publish", "ingest"):
        with pytest.raises(SystemExit, match="would not last"):
            main([command, "--lake", lake.root, "--database", "fleeting"], spark)


def test_refresh_named_adopts_and_refreshes_tables_and_preserves_originals(
    spark, lake, tmp_path
):
    code = "3100104"
    roles = ["municipalities", "checkpoints", *RUN.diseases]
    tables = {role: (f"named.{role}", str(tmp_path / role)) for role in roles}
    spark.sql("CREATE DATABASE named")
    checkpoints_df = make_df(
        spark, schema.CHECKPOINTS, [(code, "dengue", 2026, 22, NOW)]
    )
    checkpoints_df.write.saveAsTable("named.checkpoints")
    existing_df = make_df(
        spark,
        schema.EXTRACT_SCHEMA,
        [make_week_row(code, se, casos=1) for se in (202622, 202623)],
    )
    existing_df.write.saveAsTable("named.dengue", "orc", partitionBy="se")
    sheet_rows = [
        {"row_no": 8, "uf": "31", "codigo_completo": code, "nome_municipio": "Alta"}
    ]
    responses = [
        make_response(1, code, 2026, 23, 23, make_week_line(code, 202623, casos=2)),
        make_response(
            2, code, 2026, 1, 23, make_week_line(code, 202601, casos=3), disease="zika"
        ),
    ]
    service = RecordedService(make_df(spark, schema.API_RESPONSES, responses))

    for _ in range(2):
        refresh_named(
            lake,
            tables,
            make_df(spark, schema.MUNICIPALITY_SHEET, sheet_rows),
            service,
            RUN,
        )
        assert rows_of(spark.table("named.dengue"), "se", "casos") == [
            (202622, 1),
            (202623, 2),
        ]
        assert rows_of(spark.table("named.zika"), "casos") == [(3,)]
    assert spark.table("named.dengue").columns == schema.FIELDS
    assert rows_of(spark.table("named.checkpoints"), "semana_ultima_coleta") == [
        (23,),
        (23,),
    ]
    assert rows_of(spark.table("named.municipalities"), "municipio") == [("Alta",)]
    assert rows_of(spark.table("named.dengue_original"), "casos") == [(1,), (1,)]
    assert not spark.catalog.tableExists("named.chikungunya")
