"""DuckDB reference SQL for the queries in `bronze`."""

from arbolake.queries.collection_sql import STATE_AFTER_COLLECTION
from arbolake.queries.raw_sql import SPLIT_LINES_CTE
from arbolake.queries.shared_sql import (
    MUNICIPALITY_CODE_FROM_ID,
    DISEASE_NAMES,
    FIELD_LIST,
    IS_DUE,
    PARSED_RAW,
    LATEST_RAW,
    current_response_ctes,
    data_lines,
    parsed_lines_sql,
    latest_per_id_sql,
)
from arbolake.queries.surveillance_sql import REFETCH_REQUESTS
from arbolake.schema import FIELD_TYPES, FIELDS


def ingest_ctes(checkpoints_table: str, raw_table: str) -> str:
    return f"""
due AS (
    SELECT disease, cod_municipio, ano_ultima_coleta AS ano FROM {checkpoints_table}
    WHERE {IS_DUE} AND disease IN ('dengue', 'zika', 'chikungunya')),
due_lines AS (SELECT * FROM {data_lines(raw_table)} SEMI JOIN due USING (disease, cod_municipio, ano)),
incoming AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {checkpoints_table} c
        WHERE c.disease = l.disease AND c.cod_municipio = {MUNICIPALITY_CODE_FROM_ID} AND NOT {IS_DUE}) AS held
    FROM {parsed_lines_sql("due_lines")} l),
source AS {latest_per_id_sql("(SELECT * FROM incoming WHERE NOT held)", "line_id")}"""


def _fields_equal_sql(left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in FIELDS
    )


def _field_profile_sql(name: str, field_type: str) -> str:
    value_expr = {
        "date": f"{name} - DATE '1970-01-01'",
        "float": f"CASE WHEN isfinite({name}) THEN {name} END",
    }.get(field_type, name)
    return f"""
SELECT disease, '{name}' AS field_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(DISTINCT v) AS n_distinct, CAST(min(v) AS DOUBLE) AS min_value,
       CAST(max(v) AS DOUBLE) AS max_value, avg(CAST(v AS DOUBLE)) AS mean_value
FROM (SELECT disease, {value_expr} AS v FROM bronze_rows) GROUP BY disease"""


def _out_of_range_sql(low: int, high: int, *columns: str) -> str:
    return " OR ".join(
        f"(NOT isnan({col}) AND {col} NOT BETWEEN {low} AND {high})" for col in columns
    )


_UPSERTED = f"""(
    SELECT disease, {FIELD_LIST}, 'keep' AS action
    FROM bronze_rows ANTI JOIN source USING (disease, id)
    UNION ALL
    SELECT disease, {FIELD_LIST}, if(row_id IS NULL, 'insert', 'update')
    FROM source LEFT JOIN (SELECT row_id, disease, id FROM bronze_rows) USING (disease, id))"""

_UPSERTED_UNLESS_OLDER = f"""(
    WITH replaced AS (
        SELECT row_id, disease, id FROM bronze_rows b JOIN source s USING (disease, id)
        WHERE b.versao_modelo IS NULL OR b.versao_modelo <= s.versao_modelo)
    SELECT disease, {FIELD_LIST}, 'keep' AS action
    FROM bronze_rows ANTI JOIN replaced USING (row_id)
    UNION ALL SELECT disease, {FIELD_LIST}, 'update' FROM source JOIN replaced USING (disease, id)
    UNION ALL
    SELECT disease, {FIELD_LIST}, 'insert' FROM source ANTI JOIN bronze_rows USING (disease, id))"""

_LATEST_STAGED = latest_per_id_sql("staged_rows", "stage_id")
_LATEST_BRONZE = latest_per_id_sql("bronze_rows", "row_id")

BRONZE_AFTER_REFRESH = f"""
WITH {STATE_AFTER_COLLECTION}, {ingest_ctes("checkpoints_after", "raw_after")}
SELECT * EXCLUDE (action) FROM {_UPSERTED}
"""

BRONZE_AFTER_INGEST = f"""
WITH {ingest_ctes("checkpoints", "raw_lines")} SELECT * EXCLUDE (action) FROM {_UPSERTED}
"""

BRONZE_AFTER_FIRST_LOAD = f"""
WITH {ingest_ctes("checkpoints", "raw_lines")} SELECT disease, {FIELD_LIST} FROM source
"""

INVENTORY_AFTER_INGEST = f"""
SELECT disease, coalesce({MUNICIPALITY_CODE_FROM_ID}, '') AS cod_municipio, count(*) AS n_rows,
       count(DISTINCT id) AS n_ids, CAST(coalesce(sum(casos), 0) AS BIGINT) AS casos,
       max(versao_modelo) AS latest_version
FROM ({BRONZE_AFTER_INGEST}) GROUP BY ALL
"""

INGEST_COUNTS = f"""
WITH {ingest_ctes("checkpoints", "raw_lines")},
missing AS (SELECT * FROM due ANTI JOIN raw_lines USING (disease, cod_municipio, ano)),
classed AS (
    SELECT disease,
           CASE WHEN id IS NULL THEN 'null_id' WHEN held THEN 'filtered'
                WHEN line_id NOT IN (SELECT line_id FROM source) THEN 'superseded'
                WHEN EXISTS (FROM bronze_rows b WHERE b.disease = i.disease AND b.id = i.id)
                THEN 'update' ELSE 'insert' END AS fate
    FROM incoming i)
SELECT disease,
       (SELECT count(*) FROM due WHERE due.disease = diseases.disease) AS files_due,
       (SELECT count(*) FROM missing WHERE missing.disease = diseases.disease) AS files_missing,
       count(fate) AS data_lines, count(*) FILTER (fate = 'null_id') AS null_ids,
       count(*) FILTER (fate = 'filtered') AS filtered,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'update') AS updates, count(*) FILTER (fate = 'insert') AS inserts,
       updates + inserts > 0 AS will_write
FROM {DISEASE_NAMES} LEFT JOIN classed USING (disease) GROUP BY disease
"""

BRONZE_AFTER_CATCH_UP = f"""
WITH incoming AS (SELECT * FROM {PARSED_RAW} SEMI JOIN {DISEASE_NAMES} USING (disease)),
source AS {latest_per_id_sql("incoming", "line_id")}
SELECT * EXCLUDE (action) FROM {_UPSERTED_UNLESS_OLDER}
"""

BRONZE_AFTER_REFETCH = f"""
WITH {current_response_ctes(REFETCH_REQUESTS)},
loadable AS (SELECT * FROM {parsed_lines_sql("answered")} WHERE well_formed),
source AS {latest_per_id_sql("loadable", "line_id")}
SELECT * FROM {_UPSERTED_UNLESS_OLDER}
"""

RECOVERED_ROWS = f"""
WITH RECURSIVE {SPLIT_LINES_CTE},
recovered AS (SELECT * FROM {parsed_lines_sql("cut")} WHERE piece_no > 0 AND well_formed)
SELECT disease, {FIELD_LIST} FROM {latest_per_id_sql("recovered", "line_id DESC, piece_no")}
ANTI JOIN bronze_rows USING (disease, id)
"""

BACKFILLED_ROWS = f"""
SELECT disease, {FIELD_LIST} FROM {LATEST_RAW} ANTI JOIN bronze_rows USING (disease, id)
"""

DUE_STAGED_ROWS = f"""
SELECT stage_id, s.disease, {FIELD_LIST},
       CASE WHEN c.disease IS NULL THEN 'no_checkpoint'
            WHEN ano_ultima_coleta < 2026 THEN 'earlier_year' ELSE 'current_week' END AS reason
FROM staged_rows s LEFT JOIN checkpoints c ON c.disease = s.disease AND cod_municipio = {MUNICIPALITY_CODE_FROM_ID}
WHERE c.disease IS NULL OR {IS_DUE}
"""

LATEST_STAGED_ROWS = f"""
SELECT disease, {FIELD_LIST}, stage_id, n_rows FROM {_LATEST_STAGED}
JOIN (SELECT disease, id, count(*) AS n_rows FROM staged_rows GROUP BY ALL) USING (disease, id)
"""

BRONZE_AFTER_UPSERT = f"WITH source AS {_LATEST_STAGED} SELECT * FROM {_UPSERTED}"

FOLDERS_AFTER_UPSERT = f"""
WITH source AS {_LATEST_STAGED},
both_states AS (
    SELECT disease, data_ini_se, false AS after, NULL AS casos,
           EXISTS (SELECT 1 FROM source s WHERE s.disease = b.disease AND s.id = b.id) AS hit
    FROM bronze_rows b
    UNION ALL SELECT disease, data_ini_se, true, casos, action <> 'keep' FROM {_UPSERTED})
SELECT disease, CAST(coalesce(year(data_ini_se), 0) AS INT) AS ano,
       count(*) FILTER (NOT after) AS rows_before, count(*) FILTER (after) AS rows_after,
       CAST(coalesce(sum(casos), 0) AS BIGINT) AS casos_after, bool_or(hit) AS touched
FROM both_states GROUP BY ALL
"""

MERGED_BATCHES = f"""
SELECT disease, {FIELD_LIST}, stage_id, batch_no, min(batch_no) OVER key AS first_batch,
       count(DISTINCT batch_no) OVER key AS n_batches
FROM staged_rows WHERE id IS NOT NULL WINDOW key AS (PARTITION BY disease, id)
QUALIFY row_number() OVER (
    PARTITION BY disease, id
    ORDER BY batch_no DESC, versao_modelo DESC NULLS LAST, stage_id DESC) = 1
"""

_CHANGED_FIELD_NAMES = ", ".join(
    f"if(s.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)" for name in FIELDS
)

CHANGES = f"""
SELECT disease, id, if(row_id IS NULL, 'insert', 'update') AS change_type,
       if(row_id IS NULL, NULL, concat_ws(',', {_CHANGED_FIELD_NAMES})) AS changed_fields,
       b.casos AS casos_before, s.casos AS casos_after,
       coalesce(s.versao_modelo < b.versao_modelo, false) AS goes_back
FROM {_LATEST_STAGED} s LEFT JOIN {_LATEST_BRONZE} b USING (disease, id)
WHERE NOT ({_fields_equal_sql("s", "b")})
"""

REVISION_PERIODS = """
WITH versions AS (
    SELECT * FROM staged_rows WHERE id IS NOT NULL AND versao_modelo IS NOT NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY disease, id, versao_modelo)),
openings AS (
    SELECT * FROM versions WINDOW key AS (PARTITION BY disease, id ORDER BY versao_modelo)
    QUALIFY row_number() OVER key = 1 OR casos IS DISTINCT FROM lag(casos) OVER key
         OR nivel IS DISTINCT FROM lag(nivel) OVER key)
SELECT disease, id, CAST(row_number() OVER key AS INT) AS revision_no, casos, nivel,
       versao_modelo AS valid_from, lead(versao_modelo) OVER key AS valid_to
FROM openings WINDOW key AS (PARTITION BY disease, id ORDER BY versao_modelo)
"""

RETENTION_COUNTS = """
WITH versions AS (
    SELECT disease, batch_no,
           if(id IS NULL, NULL, lead(received_at) OVER (
               PARTITION BY disease, id ORDER BY received_at, stage_id)) AS superseded_at
    FROM staged_rows)
SELECT disease, batch_no, count(*) FILTER (superseded_at IS NULL) AS n_current,
       count(*) FILTER (superseded_at >= TIMESTAMP '2026-05-31 12:00:00') AS n_retained,
       count(*) FILTER (superseded_at < TIMESTAMP '2026-05-31 12:00:00') AS n_expired
FROM versions GROUP BY ALL
"""

REMOVED_ROWS = f"""
SELECT b.row_id, disease, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN {_fields_equal_sql("b", "k")} THEN 'copy'
            ELSE 'superseded' END AS reason,
       k.row_id AS kept_row_id
FROM bronze_rows b LEFT JOIN {_LATEST_BRONZE} k USING (disease, id)
WHERE b.row_id IS DISTINCT FROM k.row_id
"""

_RULES = {
    "null_id": "id IS NULL",
    "repeated_id": "id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY disease, id) > 1",
    "week_start": "data_ini_se IS NULL OR isodow(data_ini_se) <> 7",
    "negative_cases": "casos < 0",
    "estimate_interval": (
        "NOT isnan(casos_est) "
        "AND CAST(casos_est AS DOUBLE) NOT BETWEEN cases_est_min AND cases_est_max"
    ),
    "alert_level": "nivel < 1 OR nivel > 4",
    "population": "pop <= 0",
    "humidity": _out_of_range_sql(0, 100, "umidmin", "umidmed", "umidmax"),
    "temperature": _out_of_range_sql(-50, 60, "tempmin", "tempmed", "tempmax"),
}

VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT row_id, '{name}' AS rule_name, disease FROM bronze_rows WHERE {violation_condition}"
    for name, violation_condition in _RULES.items()
)

FIELD_PROFILES = "\nUNION ALL".join(
    _field_profile_sql(*field) for field in FIELD_TYPES.items()
)

RECONCILIATION = f"""
WITH compared AS (
    SELECT disease, {MUNICIPALITY_CODE_FROM_ID} AS cod_municipio,
           coalesce(r.versao_modelo, DATE '-infinity') AS raw_version,
           coalesce(b.versao_modelo, DATE '-infinity') AS bronze_version,
           CASE WHEN row_id IS NULL THEN 'only_raw' WHEN line_id IS NULL THEN 'only_bronze'
                WHEN {_fields_equal_sql("r", "b")} THEN 'same'
                WHEN raw_version > bronze_version THEN 'raw_newer'
                WHEN raw_version < bronze_version THEN 'bronze_newer'
                ELSE 'conflicting' END AS verdict
    FROM {LATEST_RAW} r FULL JOIN {_LATEST_BRONZE} b USING (disease, id))
SELECT disease, cod_municipio,
       count(*) FILTER (verdict = 'only_raw') AS only_raw,
       count(*) FILTER (verdict = 'only_bronze') AS only_bronze,
       count(*) FILTER (verdict = 'same') AS same,
       count(*) FILTER (verdict = 'raw_newer') AS raw_newer,
       count(*) FILTER (verdict = 'bronze_newer') AS bronze_newer,
       count(*) FILTER (verdict = 'conflicting') AS conflicting
FROM compared GROUP BY ALL
"""
