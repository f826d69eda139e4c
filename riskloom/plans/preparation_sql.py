"""DuckDB reference queries for the feature preparation jobs."""

from riskloom.plans.features_sql import WITH_MATRIX
from riskloom.plans.shared_sql import (
    Z_SCORE,
    cells,
    clip_to_bounds,
    fit_scaling_stats,
    string_literals,
)
from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    SCHEMAS,
    text_columns,
)

_PREVIOUS_TEXT_COLUMNS = text_columns(SCHEMAS["previous_application"])


def numeric_features(table: str) -> str:
    """Return SQL that unpivots numeric application columns to ``sk_id_curr``, ``feature`` and ``feature_value``."""
    unpivot_sql = cells(table, APPLICATION_NUMERIC_COLUMNS, "sk_id_curr")
    return f"(SELECT sk_id_curr, column_name AS feature, value AS feature_value FROM ({unpivot_sql}))"


def modes(table: str) -> str:
    """Return SQL for the most frequent non-null value of each application string column."""
    return f"""(
        SELECT column_name, value AS commonest FROM ({cells(table, APPLICATION_STRING_COLUMNS)})
        WHERE value IS NOT NULL GROUP BY column_name, value
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
    )"""


def preprocessed_application_features(fit_table: str, transform_table: str) -> str:
    """Return SQL for each application's standardised numeric features and one-hot indicators."""
    return f"""(
        SELECT sk_id_curr, feature, {Z_SCORE} AS feature_value, true AS is_number
        FROM {numeric_features(transform_table)} JOIN ({fit_scaling_stats(numeric_features(fit_table))}) USING (feature)
        WHERE mean IS NOT NULL
        UNION ALL
        SELECT sk_id_curr, column_name || '_' || known, (coalesce(value, commonest) = known)::INT, false
        FROM ({cells(transform_table, APPLICATION_STRING_COLUMNS, "sk_id_curr")})
        JOIN {modes(fit_table)} USING (column_name)
        JOIN (SELECT DISTINCT column_name, value AS known FROM ({cells(fit_table, APPLICATION_STRING_COLUMNS)}))
            USING (column_name)
        WHERE known IS NOT NULL
    )"""


def anova_ranking(relation: str) -> str:
    """Return SQL for the ANOVA F-score and rank of each ``feature``, given ``target`` and ``feature_value``."""
    return f"""
        SELECT *, (row_number() OVER (ORDER BY f_score DESC, feature))::INT AS feature_rank FROM (
            SELECT feature, CASE WHEN count(DISTINCT target) < 2 OR count(*) < 3 OR NOT bool_or(varies) THEN 0
                ELSE round(sum(pow(class_mean - mean, 2)) / (sum(pow(x - class_mean, 2)) / (count(*) - 2)), 6)
                END AS f_score
            FROM (
                SELECT feature, target, feature_value AS x, avg(x) OVER (PARTITION BY feature) AS mean,
                    avg(x) OVER class AS class_mean, min(x) OVER class < max(x) OVER class AS varies
                FROM {relation} WINDOW class AS (PARTITION BY feature, target)
            ) GROUP BY feature
        )"""


# Adds two CTEs: scale (fitted on the labelled matrix) and standardised (retained features for all applications).
WITH_STANDARDISED = f"""{WITH_MATRIX}, scale AS ({fit_scaling_stats("matrix")}),
    standardised AS (
        SELECT origin, sk_id_curr, target, feature, {Z_SCORE} AS feature_value
        FROM all_features JOIN scale USING (feature) WHERE mean IS NOT NULL
    )"""

CLEAN_EXTREMES = f"""
    SELECT sk_id_curr, feature, cleaned AS feature_value,
        (count(*) FILTER (raw IS NOT NULL AND cleaned IS NULL) OVER (PARTITION BY sk_id_curr))::INT AS n_nulled,
        (count(*) FILTER (raw != cleaned) OVER (PARTITION BY sk_id_curr))::INT AS n_clipped
    FROM (
        SELECT sk_id_curr, feature, feature_value AS raw,
            CASE WHEN NOT (feature = 'days_employed' AND raw = 365243) THEN {clip_to_bounds("raw")} END AS cleaned
        FROM {numeric_features("application_train")}
    )"""

FACTORIZE = f"""
    WITH texts AS ({cells("previous_application", _PREVIOUS_TEXT_COLUMNS, "sk_id_prev")}),
    codes AS (
        SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_prev)) - 1 AS code
        FROM texts WHERE value IS NOT NULL GROUP BY column_name, value
    )
    SELECT sk_id_prev,
        {", ".join(f"coalesce(max(code) FILTER (column_name = '{c}'), -1)::INT AS {c}" for c in _PREVIOUS_TEXT_COLUMNS)}
    FROM texts LEFT JOIN codes USING (column_name, value) GROUP BY sk_id_prev"""

ONE_HOT_FITTED = f"""
    WITH pairs AS (
        SELECT *, list_position([{string_literals(APPLICATION_STRING_COLUMNS)}], column_name) AS place,
            (row_number() OVER (ORDER BY place, value) - 1)::INT AS slot
        FROM (SELECT DISTINCT * FROM ({cells("application_train", APPLICATION_STRING_COLUMNS)}) WHERE value IS NOT NULL)
    )
    SELECT sk_id_curr, column_name, slot, value IS NOT NULL AND slot IS NULL AS unseen,
        (SELECT count(*) FROM pairs)::INT AS width
    FROM ({cells("application_test", APPLICATION_STRING_COLUMNS, "sk_id_curr")}) LEFT JOIN pairs USING (column_name, value)"""

PREPROCESS_APPLICATIONS = f"""
    SELECT sk_id_curr, feature, feature_value FROM {preprocessed_application_features("application_train", "application_test")}
    WHERE is_number OR feature_value = 1"""

PREPROCESS = f"""{WITH_STANDARDISED}
    SELECT feature, count(*) AS n_rows, count(*) - count(feature_value) AS n_missing,
        count(*) FILTER (abs(feature_value) > 1e10) AS n_clipped, mean, std, mean IS NULL AS dropped,
        min({Z_SCORE}) AS z_min, max({Z_SCORE}) AS z_max
    FROM matrix JOIN scale USING (feature) GROUP BY feature, mean, std"""

PREPROCESS_APPLY = f"""{WITH_STANDARDISED}
    SELECT sk_id_curr, feature, {Z_SCORE} AS feature_value
    FROM all_features JOIN scale USING (feature) WHERE origin = 'test' AND is_fixed"""

SELECT_FEATURES = f"""{WITH_STANDARDISED}
    SELECT *, f_score >= median(f_score) OVER () AS selected
    FROM ({anova_ranking("standardised WHERE target IN (0, 1)")})"""
