"""Applicant history features: row-level derived columns and their aggregations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.functions.numeric import (
    difference,
    nan_to_null,
    positive_part,
    safe_divide,
    sentinel_to_null,
)
from riskloom.operators.aggregate import AggregationSpec, aggregate_by_key
from riskloom.operators.categories import is_category
from riskloom.operators.joins import join_aggregates
from riskloom.operators.reshape import with_columns
from riskloom.sources.schemas import APPLICANT_KEY, CREDIT_KEY, SCHEMAS, number_columns

# These aggregations define the model's feature set. Saved models reference the features by name.

BUREAU = AggregationSpec(
    "buro",
    {
        "days_credit": ("min", "max", "mean", "var"),
        "days_credit_enddate": ("min", "max", "mean"),
        "days_credit_update": ("mean",),
        "credit_day_overdue": ("max", "mean"),
        "amt_credit_max_overdue": ("mean",),
        "amt_credit_sum": ("max", "mean", "sum"),
        "amt_credit_sum_debt": ("max", "mean", "sum"),
        "amt_credit_sum_overdue": ("mean",),
        "amt_credit_sum_limit": ("mean", "sum"),
        "amt_annuity": ("max", "mean"),
        "cnt_credit_prolong": ("sum",),
        "months_balance_min": ("min",),
        "months_balance_max": ("max",),
        "months_balance_size": ("mean", "sum"),
    },
    segments={
        "active": is_category("credit_active", "Active"),
        "closed": is_category("credit_active", "Closed"),
    },
)

PREVIOUS = AggregationSpec(
    "prev",
    {
        "amt_annuity": ("min", "max", "mean"),
        "amt_application": ("min", "max", "mean"),
        "amt_credit": ("min", "max", "mean"),
        "app_credit_perc": ("min", "max", "mean", "var"),
        "amt_down_payment": ("min", "max", "mean"),
        "amt_goods_price": ("min", "max", "mean"),
        "hour_appr_process_start": ("min", "max", "mean"),
        "rate_down_payment": ("min", "max", "mean"),
        "days_decision": ("min", "max", "mean"),
        "cnt_payment": ("mean", "sum"),
    },
    segments={
        "approved": is_category("name_contract_status", "Approved"),
        "refused": is_category("name_contract_status", "Refused"),
    },
)

POS = AggregationSpec(
    "pos",
    {
        "months_balance": ("max", "mean", "size"),
        "sk_dpd": ("max", "mean"),
        "sk_dpd_def": ("max", "mean"),
    },
    counted=True,
)

INSTALLMENTS = AggregationSpec(
    "instal",
    {
        "num_instalment_version": ("nunique",),
        "dpd": ("max", "mean", "sum"),
        "dbd": ("max", "mean", "sum"),
        "payment_perc": ("max", "mean", "sum", "var"),
        "payment_diff": ("max", "mean", "sum", "var"),
        "amt_instalment": ("max", "mean", "sum"),
        "amt_payment": ("min", "max", "mean", "sum"),
        "days_entry_payment": ("max", "mean", "sum"),
    },
    counted=True,
)

CARD_STATS = ("min", "max", "mean", "sum", "var")
CARD = AggregationSpec(
    "cc",
    dict.fromkeys(number_columns(SCHEMAS["credit_card_balance"]), CARD_STATS),
    counted=True,
)

# Previous-application columns that can contain the missing-date sentinel.
PREVIOUS_DATE_SENTINEL_COLUMNS = [
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
]

# Days from an instalment's due date to its payment, and the amount left unpaid. Both can be negative.
DAYS_LATE = difference("days_entry_payment", "days_instalment")
SHORTFALL = difference("amt_instalment", "amt_payment")


def prepare_bureau_credits(
    bureau: DataFrame,
    balance: DataFrame,
    share_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each bureau credit's first month, last month and month count, or nulls if it has no balance history.

    ``share_conditions`` maps extra column names to predicates; each column holds the fraction of matching months.
    Infinite month values are preserved so that they propagate to the applicant-level aggregates.
    """
    month_aggs = {
        f"months_balance_{stat}": f"{stat}({nan_to_null('months_balance')})"
        for stat in ("min", "max")
    }
    month_aggs["months_balance_size"] = "count(1)"
    share_aggs = {
        name: f"count_if({condition}) / count(1)"
        for name, condition in (share_conditions or {}).items()
    }
    return join_aggregates(
        bureau,
        [aggregate_by_key(balance, CREDIT_KEY, month_aggs | share_aggs)],
        CREDIT_KEY,
    )


def prepare_previous_applications(previous: DataFrame) -> DataFrame:
    """Replace missing-date sentinels with null and add the ratio of requested to granted credit."""
    date_exprs = {
        column: sentinel_to_null(column) for column in PREVIOUS_DATE_SENTINEL_COLUMNS
    }
    return with_columns(
        previous,
        {**date_exprs, "app_credit_perc": safe_divide("amt_application", "amt_credit")},
    )


def prepare_payments(payments: DataFrame) -> DataFrame:
    """Add the fraction paid, shortfall, days past due (``dpd``) and days before due (``dbd``) to each payment."""
    feature_exprs = {
        "payment_perc": safe_divide("amt_payment", "amt_instalment"),
        "payment_diff": SHORTFALL,
        "dpd": positive_part(DAYS_LATE),
        "dbd": positive_part(f"0 - {DAYS_LATE}"),
    }
    return with_columns(payments, feature_exprs)


def aggregate_bureau(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Aggregate bureau credits to one row per applicant."""
    return aggregate_by_key(
        prepare_bureau_credits(bureau, balance), APPLICANT_KEY, BUREAU.expressions()
    )
