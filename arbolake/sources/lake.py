"""Definitions of the lake tables, each stored in its own directory under a common root."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from arbolake import schema
from arbolake.functions.columns import CODE_LENGTH
from arbolake.sources.table import Table

# Large tables are partitioned by disease and year: either the request year or the year of the row's
# week start date (0 if unknown). The two largest are also bucketed by municipality.
_PARTITION_BY_FILE_YEAR = {"partition_by": ("disease", "ano")}
_PARTITION_BY_WEEK_YEAR = _PARTITION_BY_FILE_YEAR | {
    "derived": {"ano": "coalesce(year(data_ini_se), 0)"}
}
_SHEET_OPTIONS = {"optional": ("nome_regiao", "codigo_curto")}

_FILE_KEY_SCHEMA = "disease string, cod_municipio string, ano int"
_SERIES_KEY_SCHEMA = "disease string, cod_municipio string, localidade_id int"
_PARSE_ERROR_SCHEMA = "reason string, n_fields int, bad_field string, line string"
_REQUEST_OUTCOME_SCHEMA = (
    "ew_start int, ew_end int, status int, fetched_at timestamp_ntz"
)


class Lake:
    """The tables that the jobs read and write.

    `locations` maps table names to paths for tables stored outside the root.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.locations = dict(locations or {})

        def define_table(name: str, *schema_parts: str, **options) -> Table:
            location = self.locations.get(name, f"{self.root}/{name}")
            return Table(
                spark, location.rstrip("/"), ", ".join(schema_parts), **options
            )

        # Weekly pipeline.
        self.municipality_sheet = define_table(
            "municipality_sheet", schema.MUNICIPALITY_SHEET, **_SHEET_OPTIONS
        )
        self.municipalities = define_table("municipalities", schema.MUNICIPALITIES)
        self.checkpoints = define_table("checkpoints", schema.CHECKPOINTS)
        self.checkpoint_history = define_table(
            "checkpoint_history",
            schema.CHECKPOINT_HISTORY,
            "superseded_at timestamp_ntz",
            optional=["superseded_at"],
        )
        self.request_log = define_table(
            "request_log",
            f"response_id bigint, {_FILE_KEY_SCHEMA}, {_REQUEST_OUTCOME_SCHEMA}, data_lines bigint",
            numbered_by="response_id",
        )
        self.raw_lines = define_table(
            "raw_lines",
            schema.RAW_LINES,
            bucket_by="cod_municipio",
            numbered_by="line_id",
            **_PARTITION_BY_FILE_YEAR,
        )
        self.raw_files = define_table(
            "raw_files",
            _FILE_KEY_SCHEMA,
            "header_id bigint, n_lines bigint",
            **_PARTITION_BY_FILE_YEAR,
        )
        self.raw_quarantine = define_table(
            "raw_quarantine", "line_id bigint", _FILE_KEY_SCHEMA, _PARSE_ERROR_SCHEMA
        )
        self.merge_log = define_table(
            "merge_log", "disease string, last_line_id bigint"
        )
        self.bronze_rows = define_table(
            "bronze_rows",
            schema.BRONZE_ROWS,
            "line_id bigint, written_at timestamp_ntz, last_action string, ano int",
            optional=["line_id", "written_at", "last_action"],
            bucket_by=f"left(string(id), {CODE_LENGTH})",
            numbered_by="row_id",
            **_PARTITION_BY_WEEK_YEAR,
        )

        # Import from a directory of CSV files written by an external program.
        self.import_marks = define_table(
            "import_marks",
            _FILE_KEY_SCHEMA,
            "import_no int, size bigint, last_line_no bigint, last_line_length int",
        )
        self.folder_quarantine = define_table(
            "folder_quarantine",
            "source_path string, source_line bigint",
            _PARSE_ERROR_SCHEMA,
        )

        # Fetching and landing as separate steps.
        response_line_schema = f"response_id bigint, line_no int, {_FILE_KEY_SCHEMA}"
        self.api_responses = define_table(
            "api_responses", schema.API_RESPONSES, numbered_by="response_id"
        )
        self.landed_responses = define_table("landed_responses", "response_id bigint")
        self.failed_responses = define_table(
            "failed_responses",
            "response_id bigint",
            _FILE_KEY_SCHEMA,
            _REQUEST_OUTCOME_SCHEMA,
        )
        self.landed_rows = define_table(
            "landed_rows",
            response_line_schema,
            schema.EXTRACT_SCHEMA,
            **_PARTITION_BY_FILE_YEAR,
        )
        self.landing_quarantine = define_table(
            "landing_quarantine", response_line_schema, _PARSE_ERROR_SCHEMA
        )
        self.year_marks = define_table(
            "year_marks",
            "cod_municipio string, disease string, ano int, n_requests bigint, n_successes bigint",
            "requested_through int, observed_through int, last_success_at timestamp_ntz",
        )

        # Batch ingestion of typed rows.
        self.staged_rows = define_table(
            "staged_rows",
            schema.STAGED_ROWS,
            "superseded_at timestamp_ntz",
            optional=["superseded_at"],
        )
        self.staged_quarantine = define_table("staged_quarantine", schema.STAGED_ROWS)
        self.batch_rows = define_table(
            "batch_rows",
            "disease string",
            schema.EXTRACT_SCHEMA,
            "stage_id bigint, batch_no int, first_batch int, n_batches bigint, ano int",
            **_PARTITION_BY_WEEK_YEAR,
        )
        self.batch_log = f"{self.root}/batch_log"

        # Maintenance and publishing.
        self.compacted_rows = define_table(
            "compacted_rows",
            "line_id bigint",
            _FILE_KEY_SCHEMA,
            schema.EXTRACT_SCHEMA,
            **_PARTITION_BY_FILE_YEAR,
        )
        self.compaction_quarantine = define_table(
            "compaction_quarantine",
            "line_id bigint",
            _FILE_KEY_SCHEMA,
            _PARSE_ERROR_SCHEMA,
        )
        self.bronze_quarantine = define_table(
            "bronze_quarantine", schema.BRONZE_ROWS, "reason string, kept_row_id bigint"
        )
        self.clean_weeks = define_table(
            "clean_weeks",
            _SERIES_KEY_SCHEMA,
            "data_ini_se date, se int, cod_uf int, uf string, municipio string",
            "casos int, casos_est float, nivel int, pop float, versao_modelo date",
        )

        # Streaming outputs and the state persisted between batches.
        self.failure_windows = define_table(
            "failure_windows",
            "window_start timestamp_ntz",
            "n_requests bigint, n_failed bigint, n_unavailable bigint, outage boolean",
        )
        self.counted_rows = define_table(
            "counted_rows",
            "disease string, id bigint, versao_modelo date, stage_id bigint",
            "data_ini_se date, se int, casos int, nivel int, ano int",
            **_PARTITION_BY_WEEK_YEAR,
        )
        self.weekly_totals = define_table(
            "weekly_totals",
            "disease string, se int, n_ids bigint, casos bigint, n_alert bigint",
        )
        self.alert_levels = define_table(
            "alert_levels",
            _SERIES_KEY_SCHEMA,
            "data_ini_se date, versao_modelo date, stage_id bigint, nivel int",
        )
        self.alert_notices = define_table(
            "alert_notices",
            "stage_id bigint",
            _SERIES_KEY_SCHEMA,
            "municipio string, data_ini_se date, previous_nivel int, nivel int",
        )

        if unknown_tables := self.locations.keys() - vars(self).keys():
            raise ValueError(f"a lake has no tables named {sorted(unknown_tables)}")

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        all_tables = {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }
        return {name: table for name, table in all_tables.items() if table.exists()}

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
