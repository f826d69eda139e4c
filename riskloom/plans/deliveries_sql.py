"""DuckDB reference queries for the expected output of the delivery jobs."""

from riskloom.plans.features_sql import bureau_statistics
from riskloom.plans.shared_sql import parse_decimal, nan_to_null
from riskloom.sources.schemas import SCHEMAS, number_columns

_COLUMNS = SCHEMAS["bureau"].names
_NUMBERS = number_columns(SCHEMAS["bureau"])
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|),'


def _cast_field(column: str, field: str) -> str:
    if column.startswith("sk_id_"):
        return f"CASE WHEN regexp_full_match({field}, ' *[+-]?[0-9]+ *') THEN try_cast({field} AS BIGINT) END"
    return parse_decimal(field) if column in _NUMBERS else field


_FIELDS = {
    column: f"fields[{position}]" for position, column in enumerate(_COLUMNS, start=1)
}

CSV_SCAN = f"""
    WITH split AS (
        SELECT line_id, regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN}){{16}}') AS is_whole,
            [CASE WHEN f NOT IN ('', 'NA', 'NaN') THEN f END FOR f IN [
                CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-3], '""', '"') ELSE raw[:-2] END
                FOR raw IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}')
            ]] AS fields
        FROM bureau_deliveries WHERE line_no > 1 AND line_text != ''
    ), typed AS (
        SELECT *, {", ".join(f"{_cast_field(column, field)} AS {column}" for column, field in _FIELDS.items())} FROM split
    ), judged AS (
        SELECT *, CASE
            WHEN NOT is_whole THEN 'malformed'
            WHEN {" OR ".join(f"({c} IS NULL AND {field} IS NOT NULL)" for c, field in _FIELDS.items())}
                THEN 'bad_number'
            WHEN sk_id_bureau IS NULL THEN 'no_key'
            ELSE 'ok' END AS outcome
        FROM typed
    )
    SELECT line_id, outcome, {", ".join(f"CASE WHEN outcome = 'ok' THEN {c} END AS {c}" for c in _COLUMNS)}
    FROM judged"""

BUREAU_UPSERT = f"""
    WITH winners AS (
        SELECT * FROM ({CSV_SCAN}) WHERE outcome = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY sk_id_bureau)
    )
    SELECT {", ".join(_COLUMNS)},
        CASE WHEN sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) THEN 'updated' ELSE 'inserted' END AS change_kind,
        line_id
    FROM winners
    UNION ALL
    SELECT {", ".join(nan_to_null(column) if column in _NUMBERS else column for column in _COLUMNS)}, 'kept', NULL
    FROM bureau ANTI JOIN winners USING (sk_id_bureau)"""

FEATURE_REFRESH = f"""
    WITH merged AS MATERIALIZED ({BUREAU_UPSERT}),
    touched AS (
        SELECT unnest([merged.sk_id_curr, bureau.sk_id_curr])
        FROM merged LEFT JOIN bureau USING (sk_id_bureau) WHERE change_kind != 'kept'
    )
    SELECT *, coalesce(sk_id_curr IN (FROM touched), false) AS refreshed FROM ({bureau_statistics("merged")})"""
