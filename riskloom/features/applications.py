"""Features from the application form."""

from pyspark.sql import DataFrame

from riskloom.functions.numeric import finite_or_null, safe_divide, sentinel_to_null
from riskloom.operators.categories import Vocabulary, code, fit_codes, is_category
from riskloom.operators.reshape import union_with_label
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_TABLES,
    APPLICATION_STRING_COLUMNS,
    LABEL_COLUMN,
)
from riskloom.sources.tables import Tables

# Predicates for applications with a known outcome and for those awaiting a decision.
IS_LABELLED = f"{LABEL_COLUMN} IN (0, 1)"
IS_NEW = "origin = 'test'"

# "XNA" means the applicant did not disclose a gender. Null only means it was not recorded.
HAS_GENDER = f"NOT {is_category('code_gender', 'XNA')}"

# Binary columns are label-encoded; all other string columns are one-hot encoded.
LABEL_ENCODED_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
ONE_HOT_COLUMNS = [
    column
    for column in APPLICATION_STRING_COLUMNS
    if column not in LABEL_ENCODED_COLUMNS
]

# Affordability ratios as (numerator, denominator) pairs.
RATIOS = {
    "days_employed_perc": ("days_employed", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}

# Application columns that can contain the missing-date sentinel.
DATE_SENTINEL_COLUMNS = ["days_employed"]


def union_applications(tables: Tables) -> DataFrame:
    """Union the available application tables, setting ``origin`` to ``train`` or ``test``."""
    dfs_by_origin = {
        name.removeprefix("application_"): tables[name]
        for name in APPLICATION_TABLES
        if name in tables
    }
    df = union_with_label(dfs_by_origin, "origin")
    return (
        df
        if LABEL_COLUMN in df.columns
        else df.selectExpr("*", f"int(NULL) AS {LABEL_COLUMN}")
    )


def get_usable_applications(tables: Tables) -> DataFrame:
    """Union the application tables and drop rows with an undisclosed (``XNA``) gender."""
    return union_applications(tables).where(HAS_GENDER)


def fit_application_codes(applications: DataFrame) -> Vocabulary:
    """Fit label encodings for the binary columns by first appearance, ordering train before test, then by applicant."""
    return fit_codes(
        applications.selectExpr("*", f"{IS_NEW} AS is_new"),
        LABEL_ENCODED_COLUMNS,
        ["is_new", APPLICANT_KEY],
    )


def ratio_expressions() -> dict[str, str]:
    """Return the affordability ratio expressions. Infinite or undefined ratios evaluate to null."""
    return {
        name: finite_or_null(safe_divide(*map(_numeric_expression, operands)))
        for name, operands in RATIOS.items()
    }


def application_expressions(codes: Vocabulary) -> dict[str, str]:
    """Return expressions for the fixed application features: label encodings, numeric columns and ratios."""
    return {
        **{column: code(column, codes[column]) for column in LABEL_ENCODED_COLUMNS},
        **{
            column: finite_or_null(_numeric_expression(column))
            for column in APPLICATION_NUMERIC_COLUMNS
        },
        **ratio_expressions(),
    }


def _numeric_expression(column: str) -> str:
    return sentinel_to_null(column) if column in DATE_SENTINEL_COLUMNS else column
