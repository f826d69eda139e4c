"""DuckDB reference queries that define the expected output of the ingest jobs."""

from riskloom.plans.shared_sql import (
    ALL_APPLICATIONS,
    cells,
    finite_or_null,
    nan_to_null,
    union,
)
from riskloom.sources.schemas import (
    HISTORY_TABLES,
    SCHEMAS,
    SOURCE_TABLES,
    text_columns,
)

_TEXT_COLUMNS = {table: text_columns(SCHEMAS[table]) for table in SOURCE_TABLES}

_NUMBER_CELLS = union(
    cells(
        table,
        {c: f"{c}::DOUBLE" for c in SCHEMAS[table].names if c not in string_columns},
        f"'{table}' AS table_name",
    )
    for table, string_columns in _TEXT_COLUMNS.items()
)

LOAD_SOURCES = f"""
    SELECT table_name, column_name, count(*) AS n_rows, count(*) - count({nan_to_null("value")}) AS n_null,
        min({finite_or_null("value")}) AS min_value, max({finite_or_null("value")}) AS max_value, NULL::BIGINT AS n_chars
    FROM ({_NUMBER_CELLS}) GROUP BY table_name, column_name
    UNION ALL
    SELECT table_name, column_name, count(*), count(*) - count(nullif(value, '')), NULL, NULL,
        coalesce(sum(length(value)), 0)::BIGINT
    FROM ({union(cells(table, string_columns, f"'{table}' AS table_name") for table, string_columns in _TEXT_COLUMNS.items() if string_columns)})
    GROUP BY table_name, column_name"""

NARROW_TYPES = f"""
    SELECT table_name, column_name, min_value, max_value, CASE
        WHEN integral AND min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN integral AND min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN integral AND min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        WHEN integral THEN 'bigint'
        WHEN NOT infinite AND min_value > -3.4028235e38 AND max_value < 3.4028235e38 THEN 'float'
        ELSE 'double' END AS narrow_type
    FROM (
        SELECT table_name, column_name, min({finite_or_null("value")}) AS min_value, max({finite_or_null("value")}) AS max_value,
            bool_or(isinf(value)) AS infinite,
            starts_with(column_name, 'sk_id_') OR column_name = 'target'
                OR bool_and(coalesce(value = floor(value) AND value >= -pow(2, 63) AND value < pow(2, 63), false))
                AS integral
        FROM ({_NUMBER_CELLS}) GROUP BY table_name, column_name
    )"""

_ROW_COUNT_SOURCES = {
    "n_bureau": "bureau",
    "n_bureau_balance": "bureau JOIN bureau_balance USING (sk_id_bureau)",
    "n_previous": "previous_application",
    "n_pos": "pos_cash_balance",
    "n_installments": "installments_payments",
    "n_card": "credit_card_balance",
}

_ROW_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {source} WHERE sk_id_curr = applicant) AS {alias}"
    for alias, source in _ROW_COUNT_SOURCES.items()
)

HEAD_ROWS = f"""
    SELECT origin, applicant AS sk_id_curr,
        {_ROW_COUNTS}
    FROM (
        SELECT origin, sk_id_curr AS applicant FROM {ALL_APPLICATIONS}
        QUALIFY row_number() OVER (PARTITION BY origin ORDER BY sk_id_curr) <= 50000
    )"""


def _coverage(table: str) -> str:
    join_key, parent_table = (
        ("sk_id_bureau", "bureau")
        if table == "bureau_balance"
        else ("sk_id_curr", ALL_APPLICATIONS)
    )
    return f"""
        WITH parents AS (SELECT DISTINCT {join_key} FROM {parent_table}),
        held AS (SELECT {join_key}, count(*) AS n FROM {table} JOIN parents USING ({join_key}) GROUP BY {join_key})
        SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({join_key}) AS n_null_link,
            (count({join_key}) - (SELECT coalesce(sum(n), 0) FROM held))::BIGINT AS n_orphan,
            (SELECT count(*) FROM parents) AS n_parents, (SELECT count(*) FROM held) AS n_covered,
            (SELECT coalesce(max(n), 0) FROM held) AS max_rows,
            (SELECT held.{join_key} FROM held ORDER BY n DESC, held.{join_key} LIMIT 1) AS top_parent
        FROM {table}"""


HISTORY_COVERAGE = union(map(_coverage, HISTORY_TABLES))
