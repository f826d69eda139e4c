"""DuckDB reference queries for the expected output of the drift jobs."""

from riskloom.plans.preparation_sql import WITH_STANDARDISED
from riskloom.plans.shared_sql import (
    safe_divide,
    in_hash_sample,
    unpivot_application,
    union,
)


def _chi_square_tail(statistic: str, dof: str) -> str:
    a, x = f"(({dof}) / 2)", f"(({statistic}) / 2)"
    cdf = f"list_sum([exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1)) FOR k IN range(3000)])"
    return f"CASE WHEN {x} = 0 THEN 1 WHEN {x} > 2000 THEN 0 ELSE round(abs(1 - {cdf}), 6) END"


def drift_metrics(source_query: str, group_by: str = "column_name") -> str:
    """Build SQL for all drift metrics per group from ``value``, ``category``, ``is_number`` and ``is_current``."""
    return f"""(
        WITH observed AS MATERIALIZED (SELECT *, value IS NOT NULL OR category IS NOT NULL AS present FROM ({source_query})),
        sizes AS (
            SELECT {group_by}, bool_or(is_number) AS is_number, stddev_pop(value) FILTER (NOT is_current) AS deviation,
                count(*) FILTER (present AND NOT is_current) AS n_ref,
                    count(*) FILTER (present AND is_current) AS n_cur,
                count(DISTINCT value) + count(DISTINCT category) AS n_distinct
            FROM observed GROUP BY {group_by}
        ), tallies AS (
            SELECT {group_by}, value, category, count(*) FILTER (NOT is_current) AS r, count(*) FILTER (is_current) AS c
            FROM observed WHERE present GROUP BY ALL
        ), steps AS (
            SELECT *, r / n_ref AS p, c / n_cur AS q, (r + c) / (n_ref + n_cur) AS pooled,
                r * n_cur / n_ref AS expected,
                abs(sum(r) OVER rising / n_ref - sum(c) OVER rising / n_cur) AS gap,
                lead(value) OVER rising - value AS width, row_number() OVER rising AS place
            FROM tallies JOIN sizes USING ({group_by}) WHERE n_ref > 0 AND n_cur > 0
            WINDOW rising AS (PARTITION BY {group_by} ORDER BY value, category)
        ), statistics AS (
            SELECT {group_by}, coalesce(sum(gap * width), 0) AS distance, max(gap) AS ks, bool_or(r = 0) AS has_new,
                sqrt(greatest(0, sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END
                    + CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) / 2)) AS jensen_shannon,
                CASE WHEN NOT has_new THEN sum(pow(c - expected, 2) / expected) END AS chi_square,
                max_by(CASE WHEN pooled = 1 THEN 0
                    ELSE (q - p) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur)) END, place) AS z
            FROM steps GROUP BY {group_by}
        )
        SELECT *, is_number AND n_distinct > 5 AS continuous, distance / greatest(deviation, 0.001) AS wasserstein,
            ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS t,
            CASE WHEN t < 0.02 THEN 1
                ELSE round(2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * t * t) FOR k IN range(1, 400)]), 6) END
                    AS ks_p,
            CASE WHEN has_new THEN 0 ELSE {_chi_square_tail("chi_square", "n_distinct - 1")} END AS chi_square_p,
            {_chi_square_tail("z * z", "1")} AS z_p,
            CASE WHEN n_ref = 0 OR n_cur = 0 THEN NULL
                WHEN n_ref > 1000 AND continuous THEN 'wasserstein' WHEN n_ref > 1000 THEN 'jensen_shannon'
                WHEN continuous THEN 'ks' WHEN n_distinct > 2 THEN 'chi_square' ELSE 'z_test' END AS test_name
        FROM sizes LEFT JOIN statistics USING ({group_by})
    )"""


def report(source_query: str, segment: str = "") -> str:
    """Build the drift report SQL from the same input as ``drift_metrics``, per ``segment`` if given."""
    group_by, over_clause = (
        (f"{segment}, column_name", f"OVER (PARTITION BY {segment})")
        if segment
        else ("column_name", "OVER ()")
    )
    return f"""(
        SELECT *, {safe_divide(f"sum(drifted::INT) {over_clause}", f"count(drifted) {over_clause}")} AS drift_share,
            drift_share >= 0.5 AS dataset_drift
        FROM (
            SELECT {group_by}, n_ref, n_cur, test_name,
                CASE test_name WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
                    WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p WHEN 'z_test' THEN z_p END AS score,
                CASE WHEN test_name IN ('wasserstein', 'jensen_shannon') THEN score >= 0.1 ELSE score < 0.05 END
                    AS drifted
            FROM {drift_metrics(source_query, group_by)}
        )
    )"""


def _union_populations(reference: str, current: str) -> str:
    return union(
        [
            unpivot_application(reference, "income_kind, false AS is_current"),
            unpivot_application(current, "income_kind, true"),
        ]
    )


def _matrix_report(split_query: str) -> str:
    source_query = f"""
        SELECT is_current, feature AS column_name, round(feature_value, 6) AS value, NULL::VARCHAR AS category,
            true AS is_number
        FROM standardised JOIN ({split_query}) USING (origin, sk_id_curr)"""
    return f"{WITH_STANDARDISED} SELECT * RENAME (column_name AS feature) FROM {report(source_query)}"


APPLICATION_POPULATIONS = _union_populations("application_train", "application_test")
_OUTCOME_POPULATIONS = _union_populations(
    "application_train WHERE target = 0", "application_train WHERE target = 1"
)
_COUNT_COLUMNS = "column_name, n_ref, n_cur"

APPLICATION_DRIFT_METRICS = drift_metrics(APPLICATION_POPULATIONS)

DRIFT_JOB = _matrix_report(
    f"SELECT *, {in_hash_sample('0.5')} AS is_current FROM (SELECT DISTINCT origin, sk_id_curr FROM matrix)"
)

DRIFT_NEW_APPLICANTS = _matrix_report(
    """SELECT DISTINCT origin, sk_id_curr, origin = 'test' AS is_current
    FROM all_features WHERE is_current OR target IN (0, 1)"""
)

DRIFT_REPORT = f"SELECT * FROM {report(APPLICATION_POPULATIONS)}"

_SHARED_SEGMENTS = f"""
    SELECT * FROM ({APPLICATION_POPULATIONS}) WHERE column_name != 'income_kind'
        AND income_kind IN (SELECT income_kind FROM application_train INTERSECT SELECT income_kind
            FROM application_test)"""

DRIFT_BY_SEGMENT = (
    f"SELECT * EXCLUDE (dataset_drift) FROM {report(_SHARED_SEGMENTS, 'income_kind')}"
)

REPORT_SINK = f"""
    SELECT run_id, column_name, test_name, score, drifted,
        lag(drifted) OVER (PARTITION BY column_name ORDER BY run_id) AS was_drifted
    FROM (SELECT 1 AS run_id, * FROM {report(APPLICATION_POPULATIONS)} UNION ALL SELECT 2, * FROM {report(_OUTCOME_POPULATIONS)})"""

DRIFT_TEST_CHOICE = f"SELECT {_COUNT_COLUMNS}, n_distinct, continuous, test_name FROM {APPLICATION_DRIFT_METRICS}"

DRIFT_WASSERSTEIN = f"""
    SELECT {_COUNT_COLUMNS}, distance, wasserstein AS score, score >= 0.1 AS drifted FROM {APPLICATION_DRIFT_METRICS} WHERE is_number"""

DRIFT_KS = f"""
    SELECT {_COUNT_COLUMNS}, ks AS statistic, ks_p AS p_value, p_value < 0.05 AS drifted FROM {APPLICATION_DRIFT_METRICS} WHERE is_number"""

DRIFT_JENSEN_SHANNON = f"""
    SELECT {_COUNT_COLUMNS}, jensen_shannon AS score, score >= 0.1 AS drifted FROM {APPLICATION_DRIFT_METRICS} WHERE NOT continuous"""

DRIFT_CHI_SQUARE = f"""
    SELECT {_COUNT_COLUMNS}, (n_distinct - 1)::INT AS dof, chi_square AS statistic, chi_square_p AS p_value,
        p_value < 0.05 AS drifted
    FROM {APPLICATION_DRIFT_METRICS} WHERE NOT continuous AND n_distinct > 2"""

DRIFT_Z_TEST = f"""
    SELECT {_COUNT_COLUMNS}, z, z_p AS p_value, p_value < 0.05 AS drifted FROM {APPLICATION_DRIFT_METRICS} WHERE n_distinct IN (1, 2)"""

DRIFT_HISTOGRAMS = f"""
    WITH ranged AS (
        SELECT *, min(value) OVER (PARTITION BY column_name) AS lo, max(value) OVER (PARTITION BY column_name) AS hi
        FROM ({APPLICATION_POPULATIONS}) WHERE value IS NOT NULL
    ), binned AS (
        SELECT *, CASE WHEN lo = hi THEN 0 ELSE least(floor((value - lo) * 10 / (hi - lo)), 9) END::INT AS bin
        FROM ranged
    ), bins AS (
        SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END))::INT AS bin
        FROM (SELECT DISTINCT column_name, lo, hi FROM ranged)
    )
    SELECT column_name, bin, lo, hi, count(*) FILTER (NOT is_current) AS n_ref, count(*) FILTER (is_current) AS n_cur
    FROM bins LEFT JOIN binned USING (column_name, bin, lo, hi) GROUP BY ALL"""

DRIFT_CATEGORY_SHARES = f"""
    SELECT *, n_ref / nullif(sum(n_ref) OVER (PARTITION BY column_name), 0) AS share_ref,
        n_cur / nullif(sum(n_cur) OVER (PARTITION BY column_name), 0) AS share_cur,
        CASE WHEN n_ref = 0 THEN 'new' WHEN n_cur = 0 THEN 'gone' ELSE 'both' END AS presence
    FROM (
        SELECT column_name, category, count(*) FILTER (NOT is_current) AS n_ref, count(*) FILTER (is_current) AS n_cur
        FROM ({APPLICATION_POPULATIONS}) WHERE category IS NOT NULL GROUP BY ALL
    )"""
