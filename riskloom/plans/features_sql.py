"""DuckDB reference queries that define the expected output of the feature jobs."""

from collections.abc import Mapping

from riskloom.plans.shared_sql import (
    VALID_APPLICATIONS,
    cells,
    finite_or_null,
    nan_to_null,
    string_literals,
    union,
)
from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    SCHEMAS,
    number_columns,
    text_columns,
)


def statistic_names(statistics: Mapping[str, str]) -> list[str]:
    """Return ``<column>_<stat>`` names for a mapping from space-separated statistics to space-separated columns."""
    return [
        f"{c}_{stat}"
        for stats, columns in statistics.items()
        for c in columns.split()
        for stat in stats.split()
    ]


def applicant_stats_long(
    table: str, statistics: Mapping[str, str], where: str = "true"
) -> str:
    """Build a query for per-applicant statistics in long format: ``sk_id_curr``, ``statistic`` and ``value``."""
    columns = sorted(
        {
            column
            for column_list in statistics.values()
            for column in column_list.split()
        }
    )
    unpivoted_sql = cells(
        f"{table} WHERE sk_id_curr IS NOT NULL AND {where}", columns, "sk_id_curr"
    )
    return f"""
        SELECT sk_id_curr, column_name || '_' || stat AS statistic, {finite_or_null("result")} AS value FROM (
            SELECT sk_id_curr, column_name,
                unnest(['min', 'max', 'mean', 'sum', 'var', 'size', 'nunique']) AS stat,
                unnest([min(x), max(x), avg(x), coalesce(sum(x), 0),
                    CASE WHEN bool_and(isfinite(x)) THEN var_samp({finite_or_null("x")}) END,
                    count(*), count(DISTINCT x)]) AS result
            FROM (SELECT *, {nan_to_null("value")} AS x FROM ({unpivoted_sql})) GROUP BY sk_id_curr, column_name
        ) WHERE statistic IN ({string_literals(statistic_names(statistics))})"""


def applicant_stats_wide(
    table: str, prefix: str, statistics: Mapping[str, str], where: str = "true"
) -> str:
    """Build a query that pivots ``applicant_stats_long`` to one column per statistic."""
    columns = (
        f"(max(value) FILTER (statistic = '{name}'))::{'BIGINT' if name.endswith(('size', 'nunique')) else 'DOUBLE'}"
        f" AS {prefix}_{name}"
        for name in statistic_names(statistics)
    )
    stats_sql = applicant_stats_long(table, statistics, where)
    return f"SELECT sk_id_curr, {', '.join(columns)} FROM ({stats_sql}) GROUP BY sk_id_curr"


def _row_count(table: str, alias: str) -> str:
    return f"(SELECT sk_id_curr, count(*) AS {alias} FROM {table} WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr)"


def _segmented_stats(
    table: str,
    statistics: Mapping[str, str],
    prefix: str,
    status_column: str,
    first_status: str,
    second_status: str,
) -> str:
    return f"""
        SELECT sk_id_curr, statistic, whole.value AS {prefix}_value,
            one.value AS {first_status.lower()}_value, two.value AS {second_status.lower()}_value
        FROM ({applicant_stats_long(table, statistics)}) whole
        LEFT JOIN ({applicant_stats_long(table, statistics, f"{status_column} = '{first_status}'")}) one USING (sk_id_curr, statistic)
        LEFT JOIN ({applicant_stats_long(table, statistics, f"{status_column} = '{second_status}'")}) two USING (sk_id_curr, statistic)"""


def _category_code(column: str) -> str:
    first_seen = f"SELECT {column} AS text, min((origin = 'test', sk_id_curr)) AS seen FROM {VALID_APPLICATIONS} GROUP BY text"
    codes = f"SELECT text, row_number() OVER (ORDER BY seen) - 1 AS code FROM ({first_seen}) WHERE text IS NOT NULL"
    return f"coalesce((SELECT code FROM ({codes}) WHERE text = {column}), -1)"


def _segment_features(query: str, *prefixes: str) -> str:
    unpivoted_sql = cells(
        f"({query})",
        {prefix: f"{prefix}_value" for prefix in prefixes},
        "sk_id_curr, statistic",
    )
    return f"SELECT sk_id_curr, column_name || '_' || statistic, value FROM ({unpivoted_sql})"


def _zero_fill_shares(shares_sql: str, applicants_table: str, features_sql: str) -> str:
    return f"""
        SELECT sk_id_curr, feature, coalesce(share, 0) FROM (
            SELECT sk_id_curr, unnest((SELECT list(DISTINCT feature) FROM ({features_sql}))) AS feature
            FROM (SELECT DISTINCT sk_id_curr FROM {applicants_table})
        ) LEFT JOIN ({shares_sql}) USING (sk_id_curr, feature)"""


_ENCODED_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
_SHARE_TABLES = {
    "buro": "bureau",
    "prev": "previous_application",
    "pos": "pos_cash_balance",
}
_SUMMARY_STATS = ["min", "max", "mean", "sum", "var"]

RATIOS = {
    "days_employed_perc": "nullif(days_employed, 365243) / days_birth",
    "income_credit_perc": "amt_income_total / amt_credit",
    "income_per_person": "amt_income_total / cnt_fam_members",
    "annuity_income_perc": "amt_annuity / amt_income_total",
    "payment_rate": "amt_annuity / amt_credit",
}

_APPLICATION_EXPRESSIONS = {
    **{column: _category_code(column) for column in _ENCODED_COLUMNS},
    **{column: column for column in APPLICATION_NUMERIC_COLUMNS},
    "days_employed": "nullif(days_employed, 365243)",
    **RATIOS,
}

_BUREAU_AGGREGATES = {
    "min max mean": "days_credit days_credit_enddate",
    "max mean sum": "amt_credit_sum amt_credit_sum_debt",
    "max mean": "credit_day_overdue amt_annuity",
    "mean sum": "amt_credit_sum_limit months_balance_size",
    "mean": "days_credit_update amt_credit_max_overdue amt_credit_sum_overdue",
    "var": "days_credit",
    "sum": "cnt_credit_prolong",
    "min": "months_balance_min",
    "max": "months_balance_max",
}

_PREVIOUS_AGGREGATES = {
    "min max mean": """amt_annuity amt_application amt_credit app_credit_perc amt_down_payment amt_goods_price
        hour_appr_process_start rate_down_payment days_decision""",
    "var": "app_credit_perc",
    "mean sum": "cnt_payment",
}

_POS_AGGREGATES = {"max mean size": "months_balance", "max mean": "sk_dpd sk_dpd_def"}

_INSTALLMENT_AGGREGATES = {
    "nunique": "num_instalment_version",
    "max mean sum": "dpd dbd payment_perc payment_diff amt_instalment amt_payment days_entry_payment",
    "var": "payment_perc payment_diff",
    "min": "amt_payment",
}

_CARD_AGGREGATES = {
    " ".join(_SUMMARY_STATS): " ".join(number_columns(SCHEMAS["credit_card_balance"]))
}

PAYMENTS = f"""(
    SELECT *, amt_payment / (amt_instalment + 0.0) AS payment_perc, amt_instalment - amt_payment AS payment_diff,
        greatest({nan_to_null("days_entry_payment - days_instalment")}, 0) AS dpd,
        greatest({nan_to_null("days_instalment - days_entry_payment")}, 0) AS dbd
    FROM installments_payments
)"""

APPLICATION_FEATURES = f"""
    SELECT origin, sk_id_curr, target, column_name AS feature, {finite_or_null("value")} AS feature_value
    FROM ({cells(VALID_APPLICATIONS, _APPLICATION_EXPRESSIONS, "origin, sk_id_curr, target")})"""

ONE_HOT = f"""
    SELECT origin, sk_id_curr, column_name || '_' || value AS feature
    FROM ({cells(VALID_APPLICATIONS, [column for column in APPLICATION_STRING_COLUMNS if column not in _ENCODED_COLUMNS], "origin, sk_id_curr")})
    WHERE value IS NOT NULL"""

_STATUS_SHARES = ", ".join(
    f"avg((status IS NOT DISTINCT FROM '{status}')::INT) AS status_{status.lower()}_mean"
    for status in "012345CX"
)

_BUREAU_BALANCE_SUMMARY = f"""(
    SELECT sk_id_bureau, min(month) AS months_balance_min, max(month) AS months_balance_max,
        count(*) AS months_balance_size, {_STATUS_SHARES}, avg((status IS NULL)::INT) AS status_nan_mean
    FROM (SELECT *, {nan_to_null("months_balance")} AS month FROM bureau_balance) GROUP BY sk_id_bureau
)"""

ATTACH_AGGREGATE = f"""
    SELECT * REPLACE (
        {finite_or_null("months_balance_min")} AS months_balance_min, {finite_or_null("months_balance_max")} AS months_balance_max
    )
    FROM (SELECT sk_id_bureau, sk_id_curr FROM bureau) LEFT JOIN {_BUREAU_BALANCE_SUMMARY} USING (sk_id_bureau)"""


def bureau_statistics(credits_table: str) -> str:
    """Build a query that computes the bureau features from ``credits_table``."""
    table = f"{credits_table} LEFT JOIN {_BUREAU_BALANCE_SUMMARY} USING (sk_id_bureau)"
    return _segmented_stats(
        table, _BUREAU_AGGREGATES, "buro", "credit_active", "Active", "Closed"
    )


BUREAU_FEATURES = bureau_statistics("bureau")

PREVIOUS_FEATURES = _segmented_stats(
    "(SELECT *, amt_application / (amt_credit + 0.0) AS app_credit_perc FROM previous_application)",
    _PREVIOUS_AGGREGATES,
    "prev",
    "name_contract_status",
    "Approved",
    "Refused",
)

POS_FEATURES = f"""
    SELECT * FROM ({applicant_stats_wide("pos_cash_balance", "pos", _POS_AGGREGATES)})
    JOIN {_row_count("pos_cash_balance", "pos_count")} USING (sk_id_curr)"""

INSTALLMENT_FEATURES = f"""
    SELECT * FROM ({applicant_stats_wide(PAYMENTS, "instal", _INSTALLMENT_AGGREGATES)})
    JOIN {_row_count("installments_payments", "instal_count")} USING (sk_id_curr)"""

CARD_FEATURES = f"""
    SELECT sk_id_curr, regexp_replace(statistic, '_[a-z]+$', '') AS column_name,
        {", ".join(f"max(value) FILTER (ends_with(statistic, '_{stat}')) AS cc_{stat}" for stat in _SUMMARY_STATS)},
            cc_count
    FROM ({applicant_stats_long("credit_card_balance", _CARD_AGGREGATES)})
    JOIN {_row_count("credit_card_balance", "cc_count")} USING (sk_id_curr) GROUP BY ALL"""

CARD_STATUS_STATS = """
    WITH statuses AS (SELECT coalesce(name_contract_status, 'nan') AS name FROM credit_card_balance UNION SELECT 'nan'),
    pairs AS (SELECT *, unnest((SELECT list(name) FROM statuses)) AS status FROM credit_card_balance)
    SELECT sk_id_curr, status, min(hit) AS ind_min, max(hit) AS ind_max, avg(hit) AS ind_mean,
        sum(hit)::BIGINT AS ind_sum, var_samp(hit) AS ind_var
    FROM (SELECT *, (coalesce(name_contract_status, 'nan') = status)::INT AS hit FROM pairs)
    WHERE sk_id_curr IS NOT NULL GROUP BY ALL"""

TWO_LEVEL_ROLLUP = """
    WITH per_credit AS (
        SELECT sk_id_bureau, coalesce(status, 'nan') AS name,
            count(*) / sum(count(*)) OVER (PARTITION BY sk_id_bureau) AS part
        FROM bureau_balance GROUP BY sk_id_bureau, name
    ), owned AS (
        SELECT *, count(DISTINCT sk_id_bureau) OVER (PARTITION BY sk_id_curr) AS n_credits
        FROM per_credit JOIN bureau USING (sk_id_bureau) WHERE sk_id_curr IS NOT NULL
    )
    SELECT sk_id_curr, 'buro_status_' || name || '_mean_mean' AS feature, sum(part) / max(n_credits) AS share
    FROM owned GROUP BY ALL"""

_CATEGORY_CELLS = {
    prefix: cells(table, text_columns(SCHEMAS[table]), "sk_id_curr")
    for prefix, table in _SHARE_TABLES.items()
}

_SHARES = {
    prefix: f"""
        SELECT sk_id_curr, '{prefix}_' || column_name || '_' || coalesce(value, 'nan') || '_mean' AS feature,
            count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
        FROM ({unpivoted_sql}) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr, column_name, feature"""
    for prefix, unpivoted_sql in _CATEGORY_CELLS.items()
}

CATEGORY_SHARES = union(_SHARES.values())

_FIXED_HISTORY = union(
    [
        _segment_features(BUREAU_FEATURES, "buro", "active", "closed"),
        _segment_features(PREVIOUS_FEATURES, "prev", "approved", "refused"),
        cells(
            f"({POS_FEATURES})",
            [f"pos_{name}" for name in [*statistic_names(_POS_AGGREGATES), "count"]],
            "sk_id_curr",
        ),
        cells(
            f"({INSTALLMENT_FEATURES})",
            [
                f"instal_{n}"
                for n in [*statistic_names(_INSTALLMENT_AGGREGATES), "count"]
            ],
            "sk_id_curr",
        ),
        f"SELECT sk_id_curr, 'cc_' || statistic, value FROM ({applicant_stats_long('credit_card_balance', _CARD_AGGREGATES)})",
        cells(
            _row_count("credit_card_balance", "cc_count"), ["cc_count"], "sk_id_curr"
        ),
    ]
)

_CATEGORY_HISTORY = union(
    [
        *(
            _zero_fill_shares(
                _SHARES[prefix],
                table,
                f"""SELECT '{prefix}_' || column_name || '_' || unnest([coalesce(value, 'nan'), 'nan']) || '_mean'
                    AS feature FROM ({_CATEGORY_CELLS[prefix]})""",
            )
            for prefix, table in _SHARE_TABLES.items()
        ),
        _zero_fill_shares(
            TWO_LEVEL_ROLLUP,
            f"({TWO_LEVEL_ROLLUP})",
            """SELECT 'buro_status_' || unnest([coalesce(status, 'nan'), 'nan']) || '_mean_mean' AS feature
            FROM bureau_balance""",
        ),
        f"""SELECT sk_id_curr, 'cc_name_contract_status_' || status || '_' || column_name, value
            FROM ({cells(f"({CARD_STATUS_STATS})", {s: f"ind_{s}" for s in _SUMMARY_STATS}, "sk_id_curr, status")})""",
    ]
)

_FIXED_NAMES = [
    *_APPLICATION_EXPRESSIONS,
    *(
        f"{prefix}_{name}"
        for prefix in ("buro", "active", "closed")
        for name in statistic_names(_BUREAU_AGGREGATES)
    ),
    *(
        f"{prefix}_{name}"
        for prefix in ("prev", "approved", "refused")
        for name in statistic_names(_PREVIOUS_AGGREGATES)
    ),
    *(
        f"{prefix}_{name}"
        for prefix, statistics in {
            "pos": _POS_AGGREGATES,
            "instal": _INSTALLMENT_AGGREGATES,
            "cc": _CARD_AGGREGATES,
        }.items()
        for name in [*statistic_names(statistics), "count"]
    ),
]

# Defines the CTEs all_features (one row per valid application and feature) and matrix (its labelled rows).
WITH_MATRIX = f"""
    WITH form_values AS MATERIALIZED (
        SELECT origin, sk_id_curr, feature, feature_value AS value FROM ({APPLICATION_FEATURES})
        UNION ALL SELECT *, 1 FROM ({ONE_HOT})
    ), history_values(sk_id_curr, feature, value) AS MATERIALIZED ({_FIXED_HISTORY} UNION ALL {_CATEGORY_HISTORY}),
    fixed_names AS (SELECT unnest([{string_literals(_FIXED_NAMES)}]) AS feature),
    feature_names AS (FROM fixed_names UNION SELECT feature FROM form_values UNION SELECT feature FROM history_values),
    all_features AS MATERIALIZED (
        SELECT origin, sk_id_curr, target, feature, feature IN (FROM fixed_names) AS is_fixed,
            coalesce(f.value, h.value, CASE WHEN feature IN (SELECT feature FROM ({ONE_HOT})) THEN 0 END)
                AS feature_value
        FROM (SELECT origin, sk_id_curr, target, unnest((SELECT list(feature) FROM feature_names)) AS feature
            FROM {VALID_APPLICATIONS})
        LEFT JOIN form_values f USING (origin, sk_id_curr, feature)
        LEFT JOIN history_values h USING (sk_id_curr, feature)
    ), matrix AS (SELECT * FROM all_features WHERE target IN (0, 1))"""

FEATURE_MATRIX = f"{WITH_MATRIX} SELECT sk_id_curr, target, feature, feature_value FROM matrix WHERE is_fixed"

FULL_MATRIX = f"{WITH_MATRIX} SELECT sk_id_curr, feature, feature_value FROM matrix"
