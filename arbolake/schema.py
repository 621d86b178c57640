"""Schemas and keys of the surveillance tables."""

# Supported diseases, spelled as in the extract service.
DISEASES = ("dengue", "zika", "chikungunya")

# Column names and types of a weekly extract, in CSV column order.
FIELD_TYPES = {
    "data_ini_se": "date",
    "se": "int",
    "casos_est": "float",
    "cases_est_min": "int",
    "cases_est_max": "int",
    "casos": "int",
    "p_rt1": "float",
    "p_inc100k": "float",
    "localidade_id": "int",
    "nivel": "int",
    "id": "bigint",
    "versao_modelo": "date",
    "tweet": "float",
    "rt": "float",
    "pop": "float",
    "tempmin": "float",
    "umidmax": "float",
    "receptivo": "int",
    "transmissao": "int",
    "nivel_inc": "int",
    "umidmed": "float",
    "umidmin": "float",
    "tempmed": "float",
    "tempmax": "float",
    "casprov": "int",
    "casprov_est": "int",
    "casprov_est_min": "int",
    "casprov_est_max": "int",
    "casconf": "int",
    "notif_accum_year": "int",
}
FIELDS = list(FIELD_TYPES)
EXTRACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

# Keys list their most selective column first, which makes sorting by them cheaper.
MUNICIPALITY_DISEASE_KEY = ["cod_municipio", "disease"]
RAW_FILE_KEY = [*MUNICIPALITY_DISEASE_KEY, "ano"]
REQUEST_KEY = [*RAW_FILE_KEY, "ew_start", "ew_end"]
SERIES_KEY = [*MUNICIPALITY_DISEASE_KEY, "localidade_id"]
ROW_KEY = ["id", "disease"]

# Input table schemas.
MUNICIPALITY_SHEET = (
    "row_no bigint, uf string, nome_uf string, regiao string, nome_regiao string, "
    "codigo_curto string, codigo_completo string, nome_municipio string"
)
MUNICIPALITIES = "cod_uf int, uf string, cod_municipio int, municipio string"
CHECKPOINTS = (
    "cod_municipio string, disease string, ano_ultima_coleta int, semana_ultima_coleta int, "
    "data_ultima_coleta timestamp_ntz"
)
CHECKPOINT_HISTORY = (
    "version_id bigint, cod_municipio string, disease string, ano_ultima_coleta int, "
    "semana_ultima_coleta int, committed_at timestamp_ntz"
)
API_RESPONSES = (
    "response_id bigint, disease string, cod_municipio string, ano int, ew_start int, ew_end int, "
    "status int, body string, fetched_at timestamp_ntz"
)
RAW_LINES = "line_id bigint, disease string, cod_municipio string, ano int, line string"
BRONZE_ROWS = f"row_id bigint, disease string, {EXTRACT_SCHEMA}"
STAGED_ROWS = f"stage_id bigint, batch_no int, received_at timestamp_ntz, disease string, {EXTRACT_SCHEMA}"
SERVICE_YEARS = "cod_municipio string, disease string, ano int, status int"
SERVICE_WEEKS = "entry_id bigint, disease string, cod_municipio string, ano int, semana int, line string"
