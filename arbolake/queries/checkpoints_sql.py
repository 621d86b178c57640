"""DuckDB reference SQL for the queries in `checkpoints`."""

from arbolake.queries.shared_sql import (
    MUNICIPALITY_CODE_FROM_ID,
    UNIQUE_MUNICIPALITIES,
    RESPONSES,
    SUCCESSES,
    body_lines_sql,
    parsed_lines_sql,
)

ADVANCED_CHECKPOINTS = f"""
WITH source AS (
    SELECT * FROM {SUCCESSES}
    QUALIFY row_number() OVER (
        PARTITION BY cod_municipio, disease ORDER BY ano DESC, ew_end DESC) = 1),
merged AS (
    SELECT *,
           CASE WHEN s.disease IS NULL THEN 'keep' WHEN c.disease IS NULL THEN 'insert'
                WHEN ano_ultima_coleta <> ano OR semana_ultima_coleta <> ew_end THEN 'update'
                ELSE 'noop' END AS action,
           action IN ('insert', 'update') AS moves
    FROM checkpoints c FULL JOIN source s USING (cod_municipio, disease))
SELECT cod_municipio, disease,
       if(moves, ano, ano_ultima_coleta) AS ano_ultima_coleta,
       if(moves, ew_end, semana_ultima_coleta) AS semana_ultima_coleta,
       if(moves, TIMESTAMP '2026-06-10 12:00:00', data_ultima_coleta) AS data_ultima_coleta, action
FROM merged
"""

YEAR_WATERMARKS = f"""
WITH observed AS (
    SELECT response_id, max(se - 100 * CAST(ano AS BIGINT)) AS week
    FROM {parsed_lines_sql(body_lines_sql(SUCCESSES))}
    WHERE line_no > 0 AND well_formed AND se - 100 * CAST(ano AS BIGINT) BETWEEN 1 AND 53
    GROUP BY ALL)
SELECT cod_municipio, disease, ano, count(*) AS n_requests,
       count(*) FILTER (status = 200) AS n_successes,
       max(ew_end) FILTER (status = 200) AS requested_through,
       CAST(max(week) AS INT) AS observed_through,
       max(fetched_at) FILTER (status = 200) AS last_success_at
FROM {RESPONSES} LEFT JOIN observed USING (response_id) GROUP BY ALL
"""

RETAINED_VERSIONS = """
SELECT *, lead(committed_at) OVER (
    PARTITION BY cod_municipio, disease ORDER BY committed_at, version_id) AS superseded_at
FROM checkpoint_history
QUALIFY superseded_at IS NULL OR superseded_at >= TIMESTAMP '2026-05-31 12:00:00'
"""

RESTORED_CHECKPOINTS = """
WITH states AS (
    SELECT * FROM checkpoint_history WHERE committed_at <= TIMESTAMP '2026-05-31 12:00:00'
    QUALIFY row_number() OVER (
        PARTITION BY cod_municipio, disease ORDER BY committed_at DESC, version_id DESC) = 1)
SELECT cod_municipio, disease, s.ano_ultima_coleta, s.semana_ultima_coleta, committed_at,
       CASE WHEN s.disease IS NULL THEN 'delete' WHEN c.disease IS NULL THEN 'insert'
            WHEN s.ano_ultima_coleta IS NOT DISTINCT FROM c.ano_ultima_coleta
             AND s.semana_ultima_coleta IS NOT DISTINCT FROM c.semana_ultima_coleta THEN 'same'
            ELSE 'revert' END AS action
FROM states s FULL JOIN checkpoints c USING (cod_municipio, disease)
"""

CHECKPOINT_PROBLEMS = f"""
WITH marks AS (
    SELECT cod_municipio, disease, ano_ultima_coleta AS ano, semana_ultima_coleta AS week
    FROM checkpoints)
SELECT cod_municipio, disease, 'null_mark' AS problem FROM marks WHERE ano IS NULL OR week IS NULL
UNION ALL
SELECT cod_municipio, disease, 'ahead' FROM marks WHERE ano > 2026 OR (ano = 2026 AND week > 23)
UNION ALL
SELECT cod_municipio, disease, 'behind_in_year' FROM marks WHERE ano = 2026 AND week < 23
UNION ALL
SELECT cod_municipio, disease, 'unknown_disease' FROM marks
WHERE disease NOT IN ('dengue', 'zika', 'chikungunya')
UNION ALL
SELECT cod_municipio, disease, 'unlisted' FROM marks ANTI JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio)
UNION ALL
SELECT cod_municipio, disease, 'file_missing'
FROM marks ANTI JOIN raw_lines USING (cod_municipio, disease, ano) WHERE ano IS NOT NULL
UNION ALL
SELECT DISTINCT cod_municipio, disease, 'no_checkpoint'
FROM raw_lines ANTI JOIN marks USING (cod_municipio, disease)
"""

UNTRACKED_SERIES = f"""
SELECT disease, cod_municipio, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(se) AS first_se, max(se) AS last_se,
       cod_municipio IN (SELECT cod_municipio FROM {UNIQUE_MUNICIPALITIES}) AS listed
FROM (SELECT *, {MUNICIPALITY_CODE_FROM_ID} AS cod_municipio FROM staged_rows WHERE id IS NOT NULL)
ANTI JOIN checkpoints USING (cod_municipio, disease)
GROUP BY disease, cod_municipio
"""
