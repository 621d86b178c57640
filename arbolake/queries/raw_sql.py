"""DuckDB SQL equivalents of the queries in `raw`."""

from arbolake.queries.shared_sql import (
    MUNICIPALITY_CODE_FROM_ID,
    FIELD_LIST,
    IS_DUE,
    PARSED_RAW,
    data_lines,
    parsed_lines_sql,
    latest_per_id_sql,
)

DUE_FILES = f"""
WITH files AS (
    SELECT disease, cod_municipio, ano, count(*) FILTER (trim(line, ' ') <> '') AS n
    FROM raw_lines GROUP BY ALL)
SELECT disease, cod_municipio, ano, disease || '/' || cod_municipio || '-' || ano || '.csv' AS path,
       n IS NOT NULL AS present, greatest(n - 1, 0) AS data_lines
FROM (SELECT *, ano_ultima_coleta AS ano FROM checkpoints)
LEFT JOIN files USING (disease, cod_municipio, ano)
WHERE {IS_DUE} AND disease IN ('dengue', 'zika', 'chikungunya')
"""

TYPED_LINES = (
    f"SELECT disease, cod_municipio, ano, {FIELD_LIST}, well_formed FROM {PARSED_RAW}"
)

INVALID_LINES = f"""
SELECT line_id, disease, cod_municipio, ano,
       CASE WHEN n_fields < 30 THEN 'too_few_fields' WHEN n_fields > 30 THEN 'too_many_fields'
            WHEN NOT well_formed THEN 'unreadable_value' ELSE 'missing_id' END AS reason,
       CAST(n_fields AS INT) AS n_fields, CASE WHEN n_fields = 30 THEN bad_field END AS bad_field,
       line
FROM {PARSED_RAW} WHERE NOT well_formed OR id IS NULL
"""

# Recursive CTE that splits concatenated lines into segments, numbered from 1.
SPLIT_LINES_CTE = f"""cut AS (
    SELECT line_id, disease, 0 AS piece_no, '' AS line, line AS rest FROM {data_lines("raw_lines")}
    WHERE regexp_full_match(
        line, '[^,]*((,[^,]*){{29}}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})+(,[^,]*){{29}}')
    UNION ALL
    SELECT line_id, disease, piece_no + 1, head, substr(rest, length(head) + 1)
    FROM (SELECT *, regexp_extract(rest, '^[^,]*(,[^,]*){{29}}') AS to_seam,
                 if(to_seam = rest, rest, left(to_seam, -10)) AS head
          FROM cut WHERE rest <> ''))"""

SPLIT_ROWS = f"""
WITH RECURSIVE {SPLIT_LINES_CTE}
SELECT line_id, piece_no, disease, line AS row_text, id, notif_accum_year, well_formed
FROM {parsed_lines_sql("cut")} WHERE piece_no > 0
"""

COMPACTION_COUNTS = f"""
WITH lines AS {PARSED_RAW},
kept AS {latest_per_id_sql("(SELECT * FROM lines WHERE well_formed)", "line_id")}
SELECT r.disease, r.ano, count(DISTINCT r.cod_municipio) AS n_files, count(l.line_id) AS data_lines,
       count(l.line_id) FILTER (NOT l.well_formed OR l.id IS NULL) AS quarantined,
       count(l.id) FILTER (l.well_formed AND k.id IS NULL) AS superseded,
       count(k.id) AS kept, CAST(coalesce(sum(k.casos), 0) AS BIGINT) AS casos
FROM raw_lines r LEFT JOIN lines l USING (line_id) LEFT JOIN kept k USING (line_id)
GROUP BY ALL
"""

MISFILED_LINES = f"""
SELECT line_id, disease, cod_municipio, ano, {MUNICIPALITY_CODE_FROM_ID} AS row_municipio, se // 100 AS row_ano
FROM {PARSED_RAW} WHERE well_formed AND (row_municipio <> cod_municipio OR row_ano <> ano)
"""

# The exact counts that `distinct_id_estimates` approximates.
EXACT_ID_COUNTS = f"""
SELECT ['year', 'disease', NULL, 'total'][grouping(l.disease, l.ano) + 1] AS grain,
       coalesce(l.disease, 'all') AS disease, coalesce(CAST(l.ano AS VARCHAR), 'all') AS ano,
       count(*) AS n_lines, count(DISTINCT (l.disease, id)) AS n_ids
FROM {parsed_lines_sql("raw_lines")} l WHERE id IS NOT NULL GROUP BY ROLLUP (l.disease, l.ano)
"""
