"""Bronze data quality checks: validation rules, column profiling and reconciliation with raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from arbolake.functions.columns import municipality_code, starts_on_sunday, total
from arbolake.operators import lines
from arbolake.operators.joins import lookup_join
from arbolake.operators.merge import pack_fields
from arbolake.operators.newest import latest_per_id, count_rows_per_id
from arbolake.quality.findings import explode_findings
from arbolake.schema import FIELD_TYPES, ROW_KEY
from arbolake.sources.scratch import materialize

HUMIDITY_RANGE = (0, 100)
TEMPERATURE_RANGE = (-50, 60)


def find_duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Return the (id, disease) keys that occur in more than one row."""
    return count_rows_per_id(bronze).where("n_rows > 1").select(*ROW_KEY)


def find_violations(bronze: DataFrame) -> DataFrame:
    """Return one row per bronze row and violated rule. Null and NaN values pass range checks."""

    def to_double(name: str) -> Column:
        return when(~isnan(name), col(name).cast("double"))

    def is_out_of_range(bounds: tuple[int, int], *names: str) -> Column:
        values = [to_double(name) for name in names]
        return (least(*values) < bounds[0]) | (greatest(*values) > bounds[1])

    estimate = to_double("casos_est")
    rules = {
        "null_id": col("id").isNull(),
        "repeated_id": col("repeated"),
        "week_start": ~starts_on_sunday().eqNullSafe(True),
        "negative_cases": col("casos") < 0,
        "estimate_interval": (
            (estimate < col("cases_est_min")) | (estimate > col("cases_est_max"))
        ),
        "alert_level": ~col("nivel").between(1, 4),
        "population": to_double("pop") <= 0,
        "humidity": is_out_of_range(HUMIDITY_RANGE, "umidmin", "umidmed", "umidmax"),
        "temperature": is_out_of_range(
            TEMPERATURE_RANGE, "tempmin", "tempmed", "tempmax"
        ),
    }
    duplicate_keys_df = materialize(find_duplicate_keys(bronze)).withColumn(
        "repeated", lit(True)
    )
    flagged_df = lookup_join(bronze, duplicate_keys_df, ROW_KEY, "left", salt="row_id")
    return explode_findings(flagged_df, rules, "rule_name").select(
        "row_id", "rule_name", "disease"
    )


def profile_fields(bronze: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min, max and mean per disease and field.

    Values are pre-aggregated so that only distinct values are shuffled, rather than every cell.
    Dates are converted to days since the epoch. NaN and infinite values are treated as null.
    """
    cast_templates = {
        "date": "double(unix_date({0})) AS {0}",
        "int": "double({0}) AS {0}",
        "float": "double(IF(abs({0}) < double('inf'), {0}, NULL)) AS {0}",
    }
    numeric_exprs = [
        cast_templates[field_type].format(name)
        for name, field_type in FIELD_TYPES.items()
        if name != "id"
    ]
    # Profile ids separately because a double lacks the precision to keep them distinct.
    ids_df = bronze.select("disease", "id")
    return _profile_columns(bronze.selectExpr("disease", *numeric_exprs)).union(
        _profile_columns(ids_df)
    )


def reconcile(raw_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare the latest raw and bronze rows by id, counting results per disease and municipality."""
    latest_df = lines.get_latest_valid_lines(lines.data_lines(raw_df))
    packed_raw_df = pack_fields(lines.parse_well_formed_fields(latest_df), "raw")
    packed_bronze_df = pack_fields(latest_per_id(bronze, "row_id"), "bronze")
    raw_record = col("raw")
    bronze_record = col("bronze")
    raw_version = struct(raw_record.versao_modelo)
    bronze_version = struct(bronze_record.versao_modelo)
    status = (
        when(bronze_record.isNull(), "only_raw")
        .when(raw_record.isNull(), "only_bronze")
        .when(raw_version > bronze_version, "raw_newer")
        .when(raw_version < bronze_version, "bronze_newer")
        .when(raw_record == bronze_record, "same")
        .otherwise("conflicting")
    )
    statuses = [
        "only_raw",
        "only_bronze",
        "same",
        "raw_newer",
        "bronze_newer",
        "conflicting",
    ]
    return (
        packed_raw_df.join(packed_bronze_df, ROW_KEY, "full")
        .withColumn("verdict", status)
        .groupBy("disease", municipality_code().alias("cod_municipio"))
        .agg(*[count_if(col("verdict") == name).alias(name) for name in statuses])
    )


def build_inventory(bronze: DataFrame) -> DataFrame:
    """Summarize rows, ids, cases and latest version per disease and municipality ('' for null ids)."""
    municipality = coalesce(municipality_code(), lit("")).alias("cod_municipio")
    return bronze.groupBy("disease", municipality).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_ids"),
        total("casos").alias("casos"),
        F.max("versao_modelo").alias("latest_version"),
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    value = col("value").cast("double")
    frequency = col("count")
    n_non_null = total(when(value.isNotNull(), frequency))
    field_names = [name for name in df.columns if name != "disease"]
    return (
        df.select("disease", posexplode(array(*field_names)).alias("position", "value"))
        .groupBy("disease", "position", "value")
        .count()
        .groupBy("disease", get(lit(field_names), "position").alias("field_name"))
        .agg(
            F.sum(frequency).alias("n_rows"),
            (F.sum(frequency) - n_non_null).alias("n_null"),
            count(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(F.sum(value * frequency), n_non_null).alias("mean_value"),
        )
    )
