"""Shared SQL fragments for the ``*_sql`` modules.

Those modules define each job's expected output as a DuckDB reference query over views named after the input tables.
The queries are written for clarity on small data and share no logic with the jobs, so tests can compare the two
independent implementations. Spark never runs them.
"""

from collections.abc import Iterable, Mapping

from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)


def string_literals(values: Iterable[str]) -> str:
    """Format values as a comma-separated list of SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinities with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def clip_to_bounds(expr: str) -> str:
    """Return SQL that clips finite values to the default bounds and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN least(greatest({expr}, -1e10), 1e10) END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid or non-finite."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def union(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cells(
    table: str, columns: Iterable[str] | Mapping[str, str], id_columns: str = ""
) -> str:
    """Return SQL that unpivots columns or named expressions to ``id_columns``, ``column_name`` and ``value``."""
    value_exprs = columns.values() if isinstance(columns, Mapping) else columns
    return f"""SELECT {id_columns + "," if id_columns else ""}
        unnest([{string_literals(columns)}]) AS column_name, unnest([{", ".join(value_exprs)}]) AS value FROM {table}"""


def unpivot_application(table: str, id_columns: str) -> str:
    """Return SQL that unpivots an application table, with finite numbers in ``value`` and strings in ``category``."""
    numeric_sql = cells(table, APPLICATION_NUMERIC_COLUMNS, id_columns)
    string_sql = cells(table, APPLICATION_STRING_COLUMNS, id_columns)
    return union(
        [
            f"""SELECT * REPLACE ({finite_or_null("value")} AS value), NULL::VARCHAR AS category, true AS is_number
            FROM ({numeric_sql})""",
            f"SELECT * REPLACE (NULL::DOUBLE AS value), t.value, false FROM ({string_sql}) t",
        ]
    )


def fit_scaling_stats(features: str) -> str:
    """Return SQL for the scaling statistics of each ``feature`` in a long-format table.

    ``mean`` is computed from the clipped values, and ``std`` from those values after mean imputation.
    """
    return f"""
        SELECT feature, any_value(mean) AS mean,
            CASE WHEN min(x) = max(x) OR stddev_pop(coalesce(x, mean)) < 1e-9 THEN 0
                ELSE stddev_pop(coalesce(x, mean)) END AS std
        FROM (
            SELECT feature, {clip_to_bounds("feature_value")} AS x, avg(x) OVER (PARTITION BY feature) AS mean FROM {features}
        ) GROUP BY feature"""


def in_hash_sample(fraction: str, partition_clause: str = "") -> str:
    """Return a SQL predicate that selects the first ``fraction`` of applicants in seeded MD5 order."""
    row_number = (
        f"row_number() OVER ({partition_clause} ORDER BY md5('42:' || sk_id_curr))"
    )
    return f"{row_number} <= ceil(count(*) OVER ({partition_clause}) * {fraction})"


Z_SCORE = f"CASE WHEN mean IS NOT NULL THEN coalesce(({clip_to_bounds('feature_value')} - mean) / nullif(std, 0), 0) END"

LABELLED_APPLICATIONS = "(SELECT * FROM application_train WHERE target IN (0, 1))"

ALL_APPLICATIONS = """(
    SELECT 'train' AS origin, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS origin, * FROM application_test
)"""

VALID_APPLICATIONS = (
    f"(SELECT * FROM {ALL_APPLICATIONS} WHERE code_gender IS DISTINCT FROM 'XNA')"
)

DECISION_COLUMNS = """p_default, (p_default > 0.5)::INT AS prediction,
    CASE WHEN p_default > 0.5 THEN 'Défaut de paiement' WHEN p_default <= 0.5 THEN 'Pas de défaut de paiement' END
    AS decision"""
