"""DuckDB reference SQL for the queries in `surveillance`."""

from arbolake.queries.shared_sql import MUNICIPALITY_CODE_FROM_ID, UNIQUE_MUNICIPALITIES

_SERIES_KEY = "disease, cod_municipio, localidade_id"


def _deduplicated_weeks_sql(week_column: str, predicate: str) -> str:
    return f"""(
    SELECT *, {MUNICIPALITY_CODE_FROM_ID} AS cod_municipio FROM bronze_rows
    WHERE id IS NOT NULL AND localidade_id IS NOT NULL AND {predicate}
    QUALIFY row_number() OVER (
        PARTITION BY disease, {MUNICIPALITY_CODE_FROM_ID}, localidade_id, {week_column}
        ORDER BY versao_modelo DESC NULLS LAST, row_id DESC) = 1)"""


def _same_series_sql(left_alias: str, right_alias: str) -> str:
    return " AND ".join(
        f"{left_alias}.{key} = {right_alias}.{key}" for key in _SERIES_KEY.split(", ")
    )


ROWS_BY_SUNDAY = _deduplicated_weeks_sql("data_ini_se", "isodow(data_ini_se) = 7")
ROWS_BY_WEEK_NUMBER = _deduplicated_weeks_sql("se", "se > 0")

_ROWS_WITH_POPULATION = (
    f"(SELECT * FROM {ROWS_BY_SUNDAY} WHERE casos >= 0 AND isfinite(pop) AND pop > 0)"
)
_INCIDENCE = """CAST(sum(casos) AS BIGINT) AS casos, sum(CAST(pop AS DOUBLE)) AS pop,
       100000 * sum(casos) / sum(CAST(pop AS DOUBLE)) AS incidence"""

CLEAN_WEEKS = f"""
SELECT {_SERIES_KEY}, data_ini_se, se, cod_uf, uf, municipio, if(casos >= 0, casos, NULL) AS casos,
       casos_est, if(nivel BETWEEN 1 AND 4, nivel, NULL) AS nivel,
       if(isfinite(pop) AND pop > 0, pop, NULL) AS pop, versao_modelo
FROM {ROWS_BY_SUNDAY} LEFT JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio)
"""

MISSING_WEEKS = f"""
WITH present AS {ROWS_BY_SUNDAY},
wanted AS (
    SELECT {_SERIES_KEY}, CAST(unnest(
        generate_series(first, DATE '2026-06-07', INTERVAL 7 DAY)) AS DATE) AS data_ini_se
    FROM (SELECT {_SERIES_KEY}, min(data_ini_se) AS first FROM present GROUP BY ALL)),
missing AS (
    SELECT *, data_ini_se - CAST(
        7 * row_number() OVER (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se) AS INT) AS run
    FROM wanted ANTI JOIN present USING ({_SERIES_KEY}, data_ini_se))
SELECT {_SERIES_KEY}, min(data_ini_se) AS first_missing, max(data_ini_se) AS last_missing,
       CAST(count(*) AS INT) AS n_weeks, last_missing = DATE '2026-06-07' AS open_ended
FROM missing GROUP BY {_SERIES_KEY}, run
"""

REFETCH_REQUESTS = f"""
WITH present AS {ROWS_BY_SUNDAY},
wanted AS (
    SELECT {_SERIES_KEY}, CAST(unnest(
        generate_series(first, DATE '2026-06-07', INTERVAL 7 DAY)) AS DATE) AS data_ini_se
    FROM (SELECT {_SERIES_KEY}, min(data_ini_se) AS first FROM present GROUP BY ALL)),
weeks AS (
    SELECT cod_municipio, disease, CAST(year(data_ini_se + 3) AS INT) AS ano,
           CAST((dayofyear(data_ini_se + 3) + 6) // 7 AS INT) AS week,
           bool_or(row_id IS NULL) AS missing,
           bool_or(versao_modelo < data_ini_se + 35 AND data_ini_se + 35 <= DATE '2026-06-07')
               AS provisional
    FROM wanted LEFT JOIN present USING ({_SERIES_KEY}, data_ini_se) GROUP BY ALL),
runs AS (
    SELECT *, week - row_number() OVER (PARTITION BY cod_municipio, disease, ano ORDER BY week) run
    FROM weeks WHERE missing OR provisional)
SELECT cod_municipio, disease, ano, min(week) AS ew_start, max(week) AS ew_end,
       CAST(count(*) FILTER (missing) AS INT) AS n_missing,
       CAST(count(*) FILTER (provisional) AS INT) AS n_provisional
FROM runs GROUP BY cod_municipio, disease, ano, run
"""

FILLED_WEEKS = f"""
WITH present AS {ROWS_BY_SUNDAY},
calendar AS (
    SELECT {_SERIES_KEY},
           CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS data_ini_se
    FROM (SELECT {_SERIES_KEY}, min(data_ini_se) AS first, max(data_ini_se) AS last
          FROM present GROUP BY ALL)),
weeks AS (
    SELECT {_SERIES_KEY}, data_ini_se, row_id IS NOT NULL AS observed, casos,
           if(isfinite(pop) AND pop > 0, pop, NULL) AS known_pop,
           if(isfinite(tempmed),
              {{'day': data_ini_se, 'value': CAST(tempmed AS DOUBLE)}}, NULL) AS t
    FROM calendar LEFT JOIN present USING ({_SERIES_KEY}, data_ini_se)),
framed AS (
    SELECT *, last_value(known_pop IGNORE NULLS) OVER forward AS pop,
           last_value(t IGNORE NULLS) OVER forward AS a,
           last_value(t IGNORE NULLS) OVER backward AS b
    FROM weeks
    WINDOW forward AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se),
           backward AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se DESC))
SELECT {_SERIES_KEY}, data_ini_se, observed, casos, pop,
       coalesce(t.value, a.value + (b.value - a.value) * (data_ini_se - a.day)
                                   / nullif(b.day - a.day, 0)) AS tempmed,
       t IS NULL AND tempmed IS NOT NULL AS temp_filled
FROM framed
"""

NEIGHBOUR_INCIDENCE = f"""
WITH places AS (
    SELECT disease, cod_municipio, data_ini_se, regiao, {_INCIDENCE},
           bool_or(nivel IN (3, 4)) AS on_alert
    FROM {_ROWS_WITH_POPULATION} JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio) WHERE regiao IS NOT NULL GROUP BY ALL)
SELECT p.disease, p.cod_municipio, p.data_ini_se, p.regiao, p.incidence,
       count(n.cod_municipio) AS n_neighbours, count(*) FILTER (n.on_alert) AS neighbours_on_alert,
       100000 * sum(n.casos) / sum(n.pop) AS neighbour_incidence
FROM places p
LEFT JOIN places n ON n.regiao = p.regiao AND n.disease = p.disease
    AND n.data_ini_se = p.data_ini_se AND n.cod_municipio <> p.cod_municipio
GROUP BY ALL
"""

STATE_INCIDENCE = f"""
SELECT disease, coalesce(cod_uf, 0) AS cod_uf, data_ini_se, count(*) AS n_series, {_INCIDENCE},
       count(*) FILTER (nivel IN (3, 4)) AS n_alert
FROM {_ROWS_WITH_POPULATION} LEFT JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio) GROUP BY ALL
"""

ANNUAL_CASES = f"""
WITH used AS (
    SELECT *, se // 100 AS ano, coalesce(CAST(cod_uf AS VARCHAR), 'unknown') AS state
    FROM {ROWS_BY_WEEK_NUMBER} LEFT JOIN {UNIQUE_MUNICIPALITIES} USING (cod_municipio) WHERE casos >= 0),
placed AS (
    SELECT *, 'municipality' AS grain, cod_municipio AS place,
           sum(casos) OVER (PARTITION BY disease, ano, state) AS parent FROM used
    UNION ALL SELECT *, 'state', state, sum(casos) OVER (PARTITION BY disease, ano) FROM used
    UNION ALL SELECT *, 'country', 'all', NULL FROM used),
weighed AS (
    SELECT *, sum(casos) OVER (PARTITION BY disease, grain, place, se) AS weekly FROM placed)
SELECT disease, ano, grain, place, CAST(sum(casos) AS BIGINT) AS casos,
       count(DISTINCT cod_municipio) AS n_municipalities,
       first(se ORDER BY weekly DESC, se) AS peak_se,
       sum(casos) / nullif(max(parent), 0) AS parent_share
FROM weighed GROUP BY ALL
"""

TOP_MUNICIPALITIES = f"""
SELECT disease, data_ini_se,
       CAST(row_number() OVER (
           PARTITION BY disease, data_ini_se
           ORDER BY incidence DESC, casos DESC, cod_municipio) AS INT) AS rank_no,
       cod_municipio, casos, pop, incidence
FROM (SELECT disease, data_ini_se, cod_municipio, {_INCIDENCE} FROM {_ROWS_WITH_POPULATION} GROUP BY ALL)
WHERE casos > 0 QUALIFY rank_no <= 10
"""

COCIRCULATION = f"""
SELECT cod_municipio, data_ini_se, max(n) FILTER (disease = 'dengue') AS dengue,
       max(n) FILTER (disease = 'zika') AS zika,
       max(n) FILTER (disease = 'chikungunya') AS chikungunya,
       CAST(count(*) FILTER (n > 0) AS INT) AS n_circulating,
       first(disease ORDER BY n DESC, disease) FILTER (n > 0) AS dominant
FROM (SELECT cod_municipio, data_ini_se, disease, CAST(sum(casos) AS BIGINT) AS n
      FROM {ROWS_BY_SUNDAY}
      WHERE casos >= 0 AND disease IN ('dengue', 'zika', 'chikungunya') GROUP BY ALL)
GROUP BY ALL
"""

ALERT_BOARD = f"""
WITH used AS (
    SELECT *, row_number() OVER backward - 1 AS place, first_value(nivel) OVER backward AS level,
           (first_value(data_ini_se) OVER backward - data_ini_se) // 7 AS age
    FROM {ROWS_BY_SUNDAY} WHERE nivel BETWEEN 1 AND 4 AND data_ini_se <= DATE '2026-06-07'
    WINDOW backward AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se DESC)),
past AS (
    SELECT {_SERIES_KEY}, max(nivel) FILTER (age = 1) AS previous_nivel,
           coalesce(min(place) FILTER (age <> place OR nivel <> level), count(*)) AS run
    FROM used GROUP BY ALL)
SELECT {_SERIES_KEY}, data_ini_se, nivel, casos, casos_est,
       CAST((DATE '2026-06-07' - data_ini_se) // 7 AS INT) AS weeks_behind, previous_nivel,
       CAST(run AS INT) AS weeks_at_level
FROM used JOIN past USING ({_SERIES_KEY}) WHERE place = 0
"""

ALERT_EPISODES = f"""
WITH high AS (
    SELECT *, data_ini_se - lag(data_ini_se) OVER series IS DISTINCT FROM 7 AS opens
    FROM {ROWS_BY_SUNDAY} WHERE nivel IN (3, 4)
    WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se) AS episode
    FROM high)
SELECT {_SERIES_KEY}, min(data_ini_se) AS first_week, max(data_ini_se) AS last_week,
       CAST(count(*) AS INT) AS n_weeks, max(nivel) AS max_nivel,
       CAST(coalesce(sum(n.casos) FILTER (n.casos >= 0), 0) AS BIGINT) AS casos,
       max(n.casos) FILTER (n.casos >= 0) AS peak_casos,
       first(data_ini_se ORDER BY n.casos DESC, data_ini_se) FILTER (n.casos >= 0) AS peak_week
FROM numbered n GROUP BY {_SERIES_KEY}, episode
"""

FOUR_WEEK_SUMS = f"""
WITH sums AS (
    SELECT {_SERIES_KEY}, data_ini_se, casos,
           if(lag(data_ini_se, 3) OVER series = data_ini_se - 21,
              CAST(sum(casos) OVER (series ROWS 3 PRECEDING) AS BIGINT), NULL) AS casos_4w
    FROM {ROWS_BY_SUNDAY} WHERE casos >= 0
    WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se))
SELECT s.*, p.casos_4w AS previous_4w, y.casos_4w AS year_ago_4w,
       s.casos_4w / nullif(p.casos_4w, 0) AS growth
FROM sums s
LEFT JOIN sums p ON {_same_series_sql("s", "p")} AND p.data_ini_se = s.data_ini_se - 28
LEFT JOIN sums y ON {_same_series_sql("s", "y")} AND y.data_ini_se = s.data_ini_se - 364
"""

ENDEMIC_CHANNEL = f"""
WITH used AS (SELECT * FROM {ROWS_BY_WEEK_NUMBER} WHERE casos >= 0),
channel AS (
    SELECT n.disease, n.cod_municipio, n.localidade_id, n.se, n.casos,
           CAST(count(h.casos) AS INT) AS n_years, quantile_cont(h.casos, 0.25) AS q1,
           quantile_cont(h.casos, 0.5) AS q2, quantile_cont(h.casos, 0.75) AS q3
    FROM (SELECT * FROM used WHERE se BETWEEN 202601 AND 202653) n
    LEFT JOIN used h ON {_same_series_sql("n", "h")} AND n.se - h.se IN (100, 200, 300, 400)
    GROUP BY ALL)
SELECT *, CASE WHEN n_years = 0 THEN 'no_history' WHEN casos > q3 THEN 'epidemic'
               WHEN casos > q2 THEN 'alert' WHEN casos >= q1 THEN 'usual' ELSE 'low' END AS zone
FROM channel
"""

WEATHER_CORRELATIONS = f"""
WITH weeks AS {ROWS_BY_SUNDAY},
weather AS (
    SELECT *, data_ini_se + CAST(7 * lag AS INT) AS felt_on
    FROM (SELECT {_SERIES_KEY}, data_ini_se, unnest(['tempmed', 'umidmed']) AS weather_field,
                 CAST(unnest([tempmed, umidmed]) AS DOUBLE) AS value FROM weeks),
         range(9) AS lags(lag)
    WHERE isfinite(value))
SELECT c.disease, c.cod_municipio, c.localidade_id, weather_field, CAST(lag AS INT) AS lag_weeks,
       count(*) AS n_points,
       if(min(casos) < max(casos) AND min(value) < max(value), corr(casos, value), NULL)
           AS correlation
FROM weeks c JOIN weather w ON {_same_series_sql("c", "w")} AND c.data_ini_se = felt_on
WHERE casos >= 0 GROUP BY ALL HAVING count(*) >= 10
"""

NOWCAST_ACCURACY = """
WITH versions AS (
    SELECT *, CAST(floor((versao_modelo - data_ini_se) / 7) AS INT) AS delay_weeks FROM staged_rows
    WHERE id IS NOT NULL AND data_ini_se IS NOT NULL AND versao_modelo IS NOT NULL
    QUALIFY stage_id = max(stage_id) OVER (PARTITION BY disease, id, versao_modelo)),
usable AS (SELECT * FROM versions WHERE delay_weeks >= 0 AND casos >= 0 AND isfinite(casos_est)),
settled AS (
    SELECT * FROM usable
    QUALIFY versao_modelo = max(versao_modelo) OVER (PARTITION BY disease, id) AND delay_weeks >= 5)
SELECT disease, e.delay_weeks, count(*) AS n_rows,
       sum(e.casos) / nullif(sum(s.casos), 0) AS reported_share,
       avg(abs(CAST(e.casos_est AS DOUBLE) - s.casos)) AS mean_abs_error,
       avg(if(s.casos BETWEEN e.cases_est_min AND e.cases_est_max, 1, 0)) AS coverage
FROM usable e JOIN settled s USING (disease, id) WHERE e.versao_modelo < s.versao_modelo
GROUP BY ALL
"""

OUTBREAK_BASELINES = f"""
WITH RECURSIVE passes AS (
    SELECT {_SERIES_KEY}, count(*) AS n_weeks, 0 AS pass, list(CAST(casos AS HUGEINT)) AS kept
    FROM {ROWS_BY_SUNDAY} WHERE casos >= 0 GROUP BY {_SERIES_KEY}
    UNION ALL
    SELECT {_SERIES_KEY}, n_weeks, pass + 1, fewer
    FROM (SELECT *, list_filter(kept, lambda v:
                        n * v <= s OR (n * v - s) * (n * v - s) <= 9 * (n * q - s * s)) AS fewer
          FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s,
                       list_sum(list_transform(kept, lambda v: v * v)) AS q FROM passes))
    WHERE len(fewer) < n)
SELECT {_SERIES_KEY}, CAST(n_weeks AS INT) AS n_weeks,
       CAST(n_weeks - len(kept) AS INT) AS n_outbreak_weeks, pass AS n_rounds,
       list_avg(kept) AS baseline_mean, list_avg(kept) + 3 * list_stddev_pop(kept) AS upper_limit
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY {_SERIES_KEY})
"""

CUSUM_ALARMS = f"""
WITH RECURSIVE weeks AS MATERIALIZED (
    SELECT {_SERIES_KEY}, data_ini_se, casos, row_number() OVER series AS place,
           quantile_disc(casos, 0.5) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
               AS baseline
    FROM {ROWS_BY_SUNDAY} WHERE casos >= 0
    WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY data_ini_se)),
walk AS (
    SELECT *, CAST(0 AS BIGINT) AS excess_sum, false AS alarm FROM weeks WHERE place = 7
    UNION ALL
    SELECT w.*, greatest(0, if(p.alarm, 0, p.excess_sum) + w.casos - w.baseline - 1) AS excess,
           excess > 10 + 2 * CAST(w.baseline AS BIGINT)
    FROM walk p JOIN weeks w ON {_same_series_sql("p", "w")} AND w.place = p.place + 1)
SELECT {_SERIES_KEY}, data_ini_se, casos, baseline, excess_sum FROM walk WHERE alarm
"""

# Exact reference values for validating the approximate quantiles and the models.

SORTED_INCIDENCES = f"""
SELECT disease, se // 100 AS ano, list(p_inc100k ORDER BY p_inc100k) AS incidences
FROM {ROWS_BY_WEEK_NUMBER} WHERE isfinite(p_inc100k) GROUP BY ALL
"""

FORECAST_OUTCOMES = f"""
WITH used AS (SELECT * FROM {ROWS_BY_SUNDAY} WHERE casos >= 0)
SELECT {_SERIES_KEY}, now.data_ini_se, now.casos, later.casos AS actual
FROM used now JOIN used later USING ({_SERIES_KEY})
WHERE now.data_ini_se >= DATE '2026-01-04' AND later.data_ini_se = now.data_ini_se + 28
"""

WARNING_OUTCOMES = f"""
WITH used AS (SELECT * FROM {ROWS_BY_SUNDAY} WHERE nivel BETWEEN 1 AND 4)
SELECT {_SERIES_KEY}, now.data_ini_se, later.nivel >= 3 AS escalated
FROM used now JOIN used later USING ({_SERIES_KEY})
WHERE now.data_ini_se >= DATE '2026-01-04' AND later.data_ini_se = now.data_ini_se + 14
  AND now.nivel <= 2
"""

_CASE_SHARES_SQL = ", ".join(
    f"sum(if(least((se % 100 - 1) // 4, 12) = {bin_index}, casos, 0)) / sum(casos) AS share_{bin_index}"
    for bin_index in range(13)
)

SEASON_SHAPES = f"""
SELECT {_SERIES_KEY}, se // 100 AS ano, CAST(sum(casos) AS BIGINT) AS casos, {_CASE_SHARES_SQL}
FROM {ROWS_BY_WEEK_NUMBER} WHERE casos >= 0 AND se % 100 BETWEEN 1 AND 53
GROUP BY ALL HAVING count(*) >= 48 AND sum(casos) >= 50
"""
