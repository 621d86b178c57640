"""Shared fragments for the DuckDB SQL equivalents of the queries.

The SQL favours readability over performance: windows over whole groups, field-by-field
parsing and self-joins. It assumes a run time of 2026-06-10 12:00 and a run week of 23.
"""

from arbolake.schema import FIELD_TYPES, FIELDS

FIELD_LIST = ", ".join(FIELDS)
MUNICIPALITY_CODE_FROM_ID = "left(CAST(id AS VARCHAR), 7)"

_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "float": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parsed_lines_sql(lines: str) -> str:
    """Build a subquery adding the 30 parsed fields, `n_fields`, `bad_field` and `well_formed`."""
    field_exprs, error_cases = [], []
    for position, (name, data_type) in enumerate(FIELD_TYPES.items(), 1):
        raw_value = f"pieces[{position}]"
        cast = f"TRY_CAST({raw_value} AS {data_type})"
        is_valid = {"float": f"isfinite({cast})", "date": f"year({cast}) > 0"}.get(
            data_type, "true"
        )
        matches_pattern = (
            f"regexp_full_match({raw_value}, '{_TYPE_PATTERNS[data_type]}')"
        )
        field_exprs.append(
            f"CASE WHEN {matches_pattern} AND {is_valid} THEN {cast} END AS {name}"
        )
        error_cases.append(f"WHEN {raw_value} <> '' AND {name} IS NULL THEN '{name}'")
    return f"""(
        SELECT *, len(pieces) AS n_fields, CASE {" ".join(error_cases)} END AS bad_field,
               n_fields = 30 AND bad_field IS NULL AS well_formed
        FROM (SELECT *, {", ".join(field_exprs)}
              FROM (SELECT *, string_split(line, ',') AS pieces FROM {lines})))"""


def latest_per_id_sql(rows: str, sequence_column: str) -> str:
    """Build a subquery for the latest version per disease and non-null id.

    Ties are broken by the highest `sequence_column` value, i.e. the last row to arrive.
    """
    return f"""(
        SELECT * FROM {rows} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY disease, id ORDER BY versao_modelo DESC NULLS LAST, {sequence_column} DESC) = 1)"""


def data_lines(lines: str) -> str:
    """Build a subquery that drops blank lines and each raw file's header (first non-blank line)."""
    return f"""(
        SELECT * FROM {lines} WHERE trim(line, ' ') <> ''
        QUALIFY row_number() OVER (
            PARTITION BY disease, cod_municipio, ano ORDER BY line_id) > 1)"""


def body_lines_sql(responses: str) -> str:
    """Build a subquery for the non-blank lines of distinct responses. Headers have `line_no` 0."""
    return f"""(
        SELECT response_id, disease, cod_municipio, ano, line,
               row_number() OVER (PARTITION BY response_id ORDER BY place) - 1 AS line_no
        FROM (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
              FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\\r?\\n') AS texts
                    FROM {responses}))
        WHERE trim(line, ' ') <> '')"""


def current_response_ctes(requests: str) -> str:
    """Build the CTEs `asked` (requests with their status) and `answered` (their data lines)."""
    return f"""
asked AS (
    SELECT r.*, if(y.disease IS NULL, 404, status) AS status
    FROM ({requests}) r LEFT JOIN service_years y USING (cod_municipio, disease, ano)),
answered AS (
    SELECT * FROM (
        SELECT cod_municipio, disease, ano, ew_start, regexp_replace(line, '\\r$', '') AS line,
               row_number() OVER (ORDER BY cod_municipio, ano, ew_start, entry_id) AS line_id
        FROM asked JOIN service_weeks USING (cod_municipio, disease, ano)
        WHERE status = 200 AND semana BETWEEN ew_start AND ew_end)
    WHERE trim(line, ' ') <> '')"""


DISEASE_NAMES = "(VALUES ('dengue'), ('zika'), ('chikungunya')) AS diseases(disease)"

SHEET_ROWS = """(
    SELECT row_no, CAST(trim(codigo_completo) AS INT) AS code, nome_uf, regiao, nome_municipio,
           if(regexp_full_match(uf, ' *[0-9]{1,9} *'), CAST(trim(uf) AS INT), NULL) AS cod_uf
    FROM municipality_sheet
    WHERE row_no > 7 AND regexp_full_match(codigo_completo, ' *[0-9]{1,9} *'))"""

UNIQUE_MUNICIPALITIES = f"""(
    SELECT CAST(code AS VARCHAR) AS cod_municipio, cod_uf, nome_uf AS uf, regiao,
           nome_municipio AS municipio
    FROM {SHEET_ROWS} QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_no) = 1)"""

RESPONSES = "(SELECT DISTINCT * FROM api_responses)"
SUCCESSES = "(SELECT DISTINCT * FROM api_responses WHERE status = 200)"
PARSED_RAW = parsed_lines_sql(data_lines("raw_lines"))
LATEST_RAW = latest_per_id_sql(
    f"(SELECT * FROM {PARSED_RAW} WHERE well_formed)", "line_id"
)

IS_DUE = """coalesce(ano_ultima_coleta < 2026
    OR (ano_ultima_coleta = 2026 AND semana_ultima_coleta = 23), false)"""
