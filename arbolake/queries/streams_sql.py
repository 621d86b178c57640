"""DuckDB SQL equivalents of the queries in `streams`, written as batch queries over all rows."""

from arbolake.queries.shared_sql import (
    MUNICIPALITY_CODE_FROM_ID,
    FIELD_LIST,
    UNIQUE_MUNICIPALITIES,
    RESPONSES,
    SUCCESSES,
    parsed_lines_sql,
    latest_per_id_sql,
)

STREAMED_ROWS = f"""
WITH loaded AS (SELECT * FROM {parsed_lines_sql("raw_lines")} WHERE well_formed)
SELECT disease, {FIELD_LIST}, line_id FROM {latest_per_id_sql("loaded", "line_id")}
"""

FURTHEST_CHECKPOINTS = f"""
SELECT cod_municipio, disease, ano AS ano_ultima_coleta, ew_end AS semana_ultima_coleta,
       fetched_at AS data_ultima_coleta
FROM {SUCCESSES}
QUALIFY row_number() OVER (
    PARTITION BY cod_municipio, disease ORDER BY ano DESC, ew_end DESC, fetched_at) = 1
"""

FAILURE_WINDOWS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(10 * back) AS window_start,
       count(*) AS n_requests, count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
       count(*) FILTER (status IS NULL OR status = 429 OR status >= 500) AS n_unavailable,
       2 * n_unavailable > n_requests AS outage
FROM {RESPONSES}, range(3) AS steps(back) GROUP BY window_start
"""

WEEKLY_TOTALS = f"""
SELECT disease, se, count(*) AS n_ids, CAST(sum(greatest(casos, 0)) AS BIGINT) AS casos,
       count(*) FILTER (nivel IN (3, 4)) AS n_alert
FROM {latest_per_id_sql("staged_rows", "stage_id")} WHERE se IS NOT NULL GROUP BY ALL
"""

ESCALATIONS = f"""
WITH readings AS (
    SELECT *, {MUNICIPALITY_CODE_FROM_ID} AS cod_municipio,
           [data_ini_se, coalesce(versao_modelo, DATE '-infinity')] AS recency
    FROM staged_rows
    WHERE id IS NOT NULL AND localidade_id IS NOT NULL AND data_ini_se IS NOT NULL
      AND nivel BETWEEN 1 AND 4),
replacements AS (
    SELECT * FROM readings
    QUALIFY recency = max(recency) OVER (
        PARTITION BY disease, cod_municipio, localidade_id ORDER BY stage_id))
SELECT stage_id, disease, cod_municipio, localidade_id, municipio, data_ini_se,
       lag(nivel) OVER (PARTITION BY disease, cod_municipio, localidade_id ORDER BY stage_id)
           AS previous_nivel,
       nivel
FROM replacements LEFT JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio)
QUALIFY previous_nivel <= 2 AND nivel >= 3
"""
