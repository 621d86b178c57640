"""DuckDB SQL equivalents of the queries in `collection`."""

from arbolake.queries.shared_sql import (
    DISEASE_NAMES,
    FIELD_LIST,
    UNIQUE_MUNICIPALITIES,
    RESPONSES,
    SHEET_ROWS,
    SUCCESSES,
    body_lines_sql,
    current_response_ctes,
    data_lines,
    parsed_lines_sql,
)
from arbolake.schema import FIELDS


def _planned_requests_sql(checkpoints: str) -> str:
    return f"""(
    SELECT cod_municipio, disease, CAST(ano AS INT) AS ano,
           CASE WHEN ano = y AND w < 23 THEN w + 1 ELSE 1 END AS ew_start,
           CASE WHEN ano = 2026 THEN 23 ELSE 53 END AS ew_end
    FROM (SELECT cod_municipio, disease,
                 coalesce(ano_ultima_coleta, 2022) AS y, coalesce(semana_ultima_coleta, 0) AS w
          FROM (SELECT DISTINCT CAST(code AS VARCHAR) AS cod_municipio, disease
                FROM {SHEET_ROWS}, {DISEASE_NAMES} WHERE cod_uf = 31)
          LEFT JOIN {checkpoints} USING (cod_municipio, disease)),
         range(2022, 2027) AS years(ano)
    WHERE ano >= y AND NOT (y = 2026 AND w >= 23))"""


def _response_ctes(requests: str) -> str:
    return f"""
answers AS (
    SELECT * FROM {requests}
    LEFT JOIN {RESPONSES} USING (cod_municipio, disease, ano, ew_start, ew_end)
    QUALIFY row_number() OVER (
        PARTITION BY cod_municipio, disease, ano ORDER BY response_id DESC) = 1),
new_lines AS {body_lines_sql("(SELECT * FROM answers WHERE status = 200)")},
reached AS (
    SELECT cod_municipio, disease, max(ano) AS y, arg_max(ew_end, ano) AS w
    FROM answers WHERE status = 200 GROUP BY ALL)"""


_COMPLETE_CHECKPOINTS = """(
    SELECT * FROM checkpoints
    WHERE ano_ultima_coleta IS NOT NULL AND semana_ultima_coleta IS NOT NULL)"""

# CTEs that define `checkpoints_after` and `raw_after`, the state after one collection run.
STATE_AFTER_COLLECTION = f"""{_response_ctes(_planned_requests_sql(_COMPLETE_CHECKPOINTS))},
moved AS (
    SELECT cod_municipio, disease, y, w, TIMESTAMP '2026-06-10 12:00:00'
    FROM reached LEFT JOIN checkpoints c USING (cod_municipio, disease)
    WHERE c.disease IS NULL OR ano_ultima_coleta <> y OR semana_ultima_coleta <> w),
checkpoints_after AS (
    SELECT * FROM checkpoints ANTI JOIN moved USING (cod_municipio, disease)
    UNION ALL SELECT * FROM moved),
raw_after AS (
    SELECT * FROM raw_lines
    UNION ALL
    SELECT (SELECT coalesce(max(line_id), 0) FROM raw_lines)
               + row_number() OVER (ORDER BY response_id, line_no),
           disease, cod_municipio, ano, line
    FROM new_lines n
    WHERE line_no > 0 OR NOT EXISTS (
        SELECT 1 FROM raw_lines r
        WHERE r.disease = n.disease AND r.cod_municipio = n.cod_municipio AND r.ano = n.ano
          AND trim(r.line, ' ') <> ''))"""

MUNICIPALITIES = f"""
SELECT cod_uf, nome_uf AS uf, code AS cod_municipio, nome_municipio AS municipio FROM {SHEET_ROWS}
"""

SHEET_PROBLEMS = f"""
WITH coded AS (
    SELECT *, row_no > min(row_no) OVER same_code AS repeats,
           [CAST(cod_uf AS VARCHAR), nome_uf, nome_municipio] AS content,
           content IS NOT DISTINCT FROM first_value(content) OVER same_code AS agrees
    FROM {SHEET_ROWS} WINDOW same_code AS (PARTITION BY code ORDER BY row_no))
SELECT row_no, CAST(NULL AS INT) AS cod_municipio, nome_municipio AS municipio,
       'unreadable_code' AS problem
FROM municipality_sheet ANTI JOIN coded USING (row_no)
WHERE row_no > 7 AND trim(nome_municipio, ' ') <> ''
UNION ALL SELECT row_no, code, nome_municipio, 'unreadable_state' FROM coded WHERE cod_uf IS NULL
UNION ALL SELECT row_no, code, nome_municipio, 'code_length' FROM coded
WHERE code NOT BETWEEN 1000000 AND 9999999
UNION ALL SELECT row_no, code, nome_municipio, if(agrees, 'repeated_row', 'conflicting_row')
FROM coded WHERE repeats
"""

PLANNED_REQUESTS = f"""
SELECT CAST(cod_municipio AS INT) AS geocode, disease, 'csv' AS format,
       CAST(ew_start AS VARCHAR) AS ew_start, CAST(ew_end AS VARCHAR) AS ew_end,
       CAST(ano AS VARCHAR) AS ey_start, CAST(ano AS VARCHAR) AS ey_end
FROM {_planned_requests_sql(_COMPLETE_CHECKPOINTS)}
"""

YEAR_BOUNDARY_REQUESTS = f"""
WITH runs AS (
    SELECT run_date, isoyear(run_date - 7) AS last_year, week(run_date - 7) AS last_week
    FROM (VALUES (DATE '2026-01-01'), (DATE '2027-01-01'), (DATE '2027-01-13')) AS days(run_date)),
marks AS (
    SELECT * FROM (SELECT cod_municipio, disease FROM {UNIQUE_MUNICIPALITIES}, {DISEASE_NAMES})
    LEFT JOIN {_COMPLETE_CHECKPOINTS} USING (cod_municipio, disease)),
ranges AS (
    SELECT run_date, cod_municipio, disease, ano,
           CASE WHEN ano = ano_ultima_coleta
                THEN greatest(CAST(semana_ultima_coleta AS BIGINT) + 1, 1) ELSE 1 END AS first,
           CASE WHEN ano = last_year THEN last_week ELSE 53 END AS last
    FROM runs, marks, range(2000, 2030) AS years(ano)
    WHERE ano BETWEEN greatest(last_year - 4, ano_ultima_coleta) AND last_year)
SELECT run_date, cod_municipio, disease, CAST(ano AS INT) AS ano,
       CAST(first AS INT) AS ew_start, CAST(last AS INT) AS ew_end
FROM ranges WHERE first <= last
"""

COLLECTION_STATUS = f"""
SELECT cod_municipio, disease, cod_uf, stored.disease IS NOT NULL AS has_checkpoint,
       coalesce(complete.ano_ultima_coleta, 2022) AS last_year,
       coalesce(complete.semana_ultima_coleta, 0) AS last_week,
       NOT (last_year = 2026 AND last_week >= 23) AS update_needed
FROM (SELECT * FROM {UNIQUE_MUNICIPALITIES}, {DISEASE_NAMES})
LEFT JOIN checkpoints stored USING (cod_municipio, disease)
LEFT JOIN {_COMPLETE_CHECKPOINTS} complete USING (cod_municipio, disease)
"""

# The response log produced by a fetch, excluding the generated ids.
REQUEST_OUTCOMES = f"""
WITH {_response_ctes(_planned_requests_sql(_COMPLETE_CHECKPOINTS))}
SELECT disease, cod_municipio, ano, ew_start, ew_end, status, body,
       coalesce(fetched_at, TIMESTAMP '2026-06-10 12:00:00') AS fetched_at
FROM answers
"""

CHECKPOINTS_AFTER_COLLECTION = f"""
WITH {STATE_AFTER_COLLECTION}
SELECT *, (SELECT count(*) FROM new_lines n
           WHERE n.cod_municipio = c.cod_municipio AND n.disease = c.disease AND line_no > 0
          ) AS lines_added
FROM checkpoints_after c
"""

FAILED_REQUESTS = f"""
WITH {STATE_AFTER_COLLECTION}
SELECT cod_municipio, disease, ano, ew_start, ew_end, status,
       coalesce(ano_ultima_coleta > ano AND semana_ultima_coleta IS NOT NULL, false) AS passed_over
FROM answers LEFT JOIN checkpoints_after USING (cod_municipio, disease)
WHERE status IS DISTINCT FROM 200
"""

FIRST_COLLECTION = f"""
WITH {_response_ctes(_planned_requests_sql("(SELECT * FROM checkpoints WHERE false)"))},
files AS (SELECT cod_municipio, disease, ano, count(*) - 1 AS n FROM new_lines GROUP BY ALL)
SELECT cod_municipio, disease, ano, status,
       CASE WHEN status = 200 THEN coalesce(n, 0) END AS data_lines,
       y AS ano_ultima_coleta, w AS semana_ultima_coleta
FROM answers
LEFT JOIN files USING (cod_municipio, disease, ano)
LEFT JOIN reached USING (cod_municipio, disease)
"""

# The simulated crash occurs after the append completes, so the restart duplicates every new line.
FILES_AFTER_RESTART = f"""
WITH {STATE_AFTER_COLLECTION},
stored AS (
    SELECT disease, cod_municipio, ano, line FROM {data_lines("raw_after")}
    UNION ALL SELECT disease, cod_municipio, ano, line FROM new_lines WHERE line_no > 0)
SELECT disease, cod_municipio, ano, count(DISTINCT line) AS distinct_lines,
       count(*) AS stored_lines, ano_ultima_coleta, semana_ultima_coleta
FROM stored LEFT JOIN checkpoints_after USING (cod_municipio, disease)
GROUP BY ALL
"""

LANDED_ROWS = f"""
SELECT response_id, CAST(line_no AS INT) AS line_no, disease, cod_municipio, ano, {FIELD_LIST}
FROM {parsed_lines_sql(body_lines_sql(SUCCESSES))}
WHERE line_no > 0 AND well_formed AND id IS NOT NULL
"""

LINES_AFTER_APPEND = f"""
WITH candidates AS (
    SELECT disease, cod_municipio, ano, line, 0 AS part, line_id AS major, 1 AS minor
    FROM raw_lines WHERE trim(line, ' ') <> ''
    UNION ALL
    SELECT disease, cod_municipio, ano, line, 1, response_id, line_no FROM {body_lines_sql(SUCCESSES)}),
kept AS (
    SELECT * FROM candidates
    QUALIFY minor > 0 OR row_number() OVER (
        PARTITION BY disease, cod_municipio, ano ORDER BY part, major, minor) = 1)
SELECT disease, cod_municipio, ano,
       row_number() OVER (
           PARTITION BY disease, cod_municipio, ano ORDER BY part, major, minor) AS line_no,
       line
FROM kept
"""

RETRIES = f"""
WITH covered AS (
    SELECT cod_municipio, disease, ano, week, response_id, fetched_at,
           status IS DISTINCT FROM 200 AS failed
    FROM {RESPONSES} JOIN range(1, 54) AS weeks(week) ON week BETWEEN ew_start AND ew_end),
lost AS (
    SELECT * FROM covered
    QUALIFY bool_and(failed) OVER (PARTITION BY cod_municipio, disease, ano, week)),
runs AS (
    SELECT *, week - dense_rank() OVER (
        PARTITION BY cod_municipio, disease, ano ORDER BY week) AS run
    FROM lost)
SELECT cod_municipio, disease, ano,
       CAST(min(week) AS INT) AS ew_start, CAST(max(week) AS INT) AS ew_end,
       count(DISTINCT response_id) AS n_failures, max(fetched_at) AS last_failed_at
FROM runs GROUP BY cod_municipio, disease, ano, run
"""

RETRY_OUTCOMES = f"""
WITH {current_response_ctes(RETRIES)},
added AS (SELECT cod_municipio, disease, ano, ew_start, count(*) AS n FROM answered GROUP BY ALL),
files AS (
    SELECT cod_municipio, disease, ano, count(*) AS n_lines
    FROM (FROM {data_lines("raw_lines")} UNION ALL BY NAME FROM answered) GROUP BY ALL)
SELECT cod_municipio, disease, ano, ew_start, ew_end, status, coalesce(n, 0) AS lines_added,
       coalesce(n_lines, 0) AS file_lines, ano_ultima_coleta, semana_ultima_coleta
FROM asked LEFT JOIN added USING (cod_municipio, disease, ano, ew_start)
LEFT JOIN files USING (cod_municipio, disease, ano)
LEFT JOIN checkpoints USING (cod_municipio, disease)
"""

_HEADER_NAMES = """string_split(
    translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ',')"""

REALIGNED_ROWS = f"""
WITH lines AS (SELECT *, string_split(line, ',') AS cells FROM {body_lines_sql(SUCCESSES)}),
headers AS (
    SELECT response_id, line AS header, {_HEADER_NAMES} AS found FROM lines WHERE line_no = 0),
realigned AS (
    SELECT response_id, CAST(line_no AS INT) AS line_no, disease, cod_municipio, ano,
           array_to_string([cells[list_position(found, name)] FOR name IN {FIELDS}], ',') AS line
    FROM lines JOIN headers USING (response_id)
    WHERE line_no > 0 AND len(cells) = len(found)
      AND list_has_all(found, {FIELDS}) AND found <> {FIELDS})
SELECT response_id, line_no, disease, cod_municipio, ano, {FIELD_LIST}
FROM {parsed_lines_sql("realigned")} WHERE well_formed AND id IS NOT NULL
"""

HEADER_DRIFT = f"""
WITH headers AS (
    SELECT coalesce(line, '') AS header, count(*) AS n_responses,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM {SUCCESSES} s
    LEFT JOIN {body_lines_sql(SUCCESSES)} l ON l.response_id = s.response_id AND line_no = 0
    GROUP BY ALL),
named AS (SELECT *, {FIELDS} AS expected, {_HEADER_NAMES} AS found FROM headers)
SELECT header,
       CASE WHEN header = '' THEN 'empty' WHEN found = expected THEN 'match'
            WHEN len(found) <> 30 THEN 'other_width'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'renamed' END AS verdict,
       CASE WHEN header <> '' THEN CAST(list_min(list_filter(
           range(1, 32), lambda i: found[i] IS DISTINCT FROM expected[i])) AS INT)
       END AS first_difference,
       n_responses, first_seen, last_seen
FROM named
"""

FETCH_HEALTH = f"""
WITH judged AS (
    SELECT *, CAST(fetched_at AS DATE) AS fetch_date, status IS NOT DISTINCT FROM 200 AS ok,
           response_id IN (
               SELECT response_id FROM {body_lines_sql(SUCCESSES)} WHERE line_no = 1) AS has_data
    FROM {RESPONSES}),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY fetch_date, disease ORDER BY fetched_at, response_id)
           - row_number() OVER (
               PARTITION BY fetch_date, disease, ok ORDER BY fetched_at, response_id) AS run
    FROM judged),
measured AS (SELECT *, count(*) OVER (PARTITION BY fetch_date, disease, ok, run) AS n FROM runs)
SELECT fetch_date, disease, count(*) AS n_requests,
       count(*) FILTER (has_data) AS n_with_data, count(*) FILTER (ok AND NOT has_data) AS n_empty,
       count(*) FILTER (status <> 200) AS n_http_error,
       count(*) FILTER (status IS NULL) AS n_no_answer,
       avg(CAST(ok AS INT)) AS success_rate, count(DISTINCT cod_municipio) AS n_municipalities,
       max(CASE WHEN ok THEN 0 ELSE n END) AS longest_failure_run
FROM measured GROUP BY ALL
"""
