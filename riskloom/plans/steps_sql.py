"""DuckDB reference queries that define the expected output of each individual step."""

from riskloom.plans.features_sql import PAYMENTS, RATIOS, applicant_stats_wide
from riskloom.plans.preparation_sql import (
    anova_ranking,
    numeric_features,
    preprocessed_application_features,
)
from riskloom.plans.shared_sql import (
    LABELLED_APPLICATIONS,
    ALL_APPLICATIONS,
    VALID_APPLICATIONS,
    Z_SCORE,
    clip_to_bounds,
    finite_or_null,
    fit_scaling_stats,
    nan_to_null,
)
from riskloom.sources.schemas import APPLICATION_NUMERIC_COLUMNS, HISTORY_TABLES

_DATE_COLUMNS = [
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
]
_DEBT_AGGREGATIONS = {"max mean sum size": "amt_credit_sum_debt"}

UNION_BY_NAME = f"SELECT * FROM {ALL_APPLICATIONS}"

EXCLUDE_VALUE = f"SELECT * FROM {VALID_APPLICATIONS}"

LABELLED_ROWS = f"SELECT * FROM {ALL_APPLICATIONS} WHERE target IN (0, 1)"

DROP_COLUMNS = f"SELECT * EXCLUDE (sk_id_curr, target) FROM {LABELLED_APPLICATIONS}"

SELECT_BY_TYPE = f"SELECT sk_id_curr, {', '.join(APPLICATION_NUMERIC_COLUMNS)} FROM application_train"

SEGMENT_FILTER = "SELECT * FROM bureau WHERE credit_active = 'Active'"

SENTINEL_TO_NULL = f"""
    SELECT sk_id_prev, {", ".join(f"nullif({nan_to_null(c)}, 365243) AS {c}" for c in _DATE_COLUMNS)} FROM previous_application"""

INFINITY_TO_NULL = f"""
    SELECT sk_id_curr, {", ".join(f"{finite_or_null(c)} AS {c}" for c in APPLICATION_NUMERIC_COLUMNS)} FROM application_train"""

CLIP_EXTREMES = f"""
    SELECT sk_id_curr, {", ".join(f"{clip_to_bounds(c)} AS {c}" for c in APPLICATION_NUMERIC_COLUMNS)} FROM application_train"""

RATIO_FEATURES = f"""
    SELECT origin, sk_id_curr, {", ".join(f"{finite_or_null(ratio)} AS {name}" for name, ratio in RATIOS.items())}
    FROM {ALL_APPLICATIONS}"""

DIFFERENCE_FEATURES = f"""
    SELECT sk_id_prev, sk_id_curr, {nan_to_null("amt_instalment - amt_payment")} AS payment_diff,
        {nan_to_null("days_entry_payment - days_instalment")} AS days_late
    FROM installments_payments"""

POSITIVE_PART = f"SELECT sk_id_prev, sk_id_curr, dpd, dbd FROM {PAYMENTS}"

DECISION_LABEL = f"""
    SELECT sk_id_curr, target, CASE target WHEN 1 THEN 'Défaut de paiement' ELSE 'Pas de défaut de paiement' END
        AS decision
    FROM {LABELLED_APPLICATIONS}"""

STANDARDIZE = f"""
    SELECT sk_id_curr, feature, {Z_SCORE} AS feature_value FROM {numeric_features("application_train")}
    JOIN ({fit_scaling_stats(numeric_features("application_train"))}) USING (feature) WHERE mean IS NOT NULL"""

GROUP_STATS = applicant_stats_wide(
    "previous_application", "prev", {"min max mean": "amt_application amt_credit"}
)

GROUP_SUM = applicant_stats_wide(
    "bureau", "buro", {"sum": "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit"}
)

GROUP_VARIANCE = applicant_stats_wide(
    "installments_payments", "instal", {"var": "amt_instalment amt_payment"}
)

GROUP_SIZE = applicant_stats_wide("pos_cash_balance", "pos", {"size": "months_balance"})

GROUP_DISTINCT = applicant_stats_wide(
    "installments_payments", "instal", {"nunique": "num_instalment_version"}
)

SEGMENT_STATS = f"""
    SELECT * FROM ({applicant_stats_wide("bureau", "buro", _DEBT_AGGREGATIONS)})
    LEFT JOIN ({applicant_stats_wide("bureau", "active", _DEBT_AGGREGATIONS, "credit_active = 'Active'")}) USING (sk_id_curr)
    LEFT JOIN ({applicant_stats_wide("bureau", "closed", _DEBT_AGGREGATIONS, "credit_active = 'Closed'")}) USING (sk_id_curr)"""

ALL_COLUMN_STATS = applicant_stats_wide(
    "pos_cash_balance",
    "all",
    {"min max mean sum var": "months_balance sk_dpd sk_dpd_def"},
)

_HISTORY_ROW_COUNTS = ", ".join(
    f"(SELECT nullif(count(*), 0) FROM {table} WHERE {table}.sk_id_curr = forms.sk_id_curr) AS n_{table}"
    for table in HISTORY_TABLES
    if table != "bureau_balance"
)

STAR_JOIN = (
    f"SELECT sk_id_curr, origin, {_HISTORY_ROW_COUNTS} FROM {ALL_APPLICATIONS} forms"
)

_APPLICATION_FEATURE_RANKING = anova_ranking(
    f"{preprocessed_application_features(LABELLED_APPLICATIONS, LABELLED_APPLICATIONS)} JOIN {LABELLED_APPLICATIONS} USING (sk_id_curr)"
)

RANK_FEATURES = (
    f"SELECT * FROM ({_APPLICATION_FEATURE_RANKING}) WHERE feature_rank <= 20"
)

DELIMITED_SINK = (
    f"SELECT feature, f_score AS importance FROM ({_APPLICATION_FEATURE_RANKING})"
)
