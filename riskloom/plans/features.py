"""Jobs that build the applicant feature matrix and its individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import history
from riskloom.features.applicant_matrix import FIXED_FEATURES, save_labelled_matrix
from riskloom.features.applications import (
    ONE_HOT_COLUMNS,
    application_expressions,
    fit_application_codes,
    get_usable_applications,
)
from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.aggregate import aggregate, aggregate_by_key
from riskloom.operators.categories import (
    MISSING,
    fit_vocabulary,
    is_category,
    compute_observed_shares,
    one_hot_matrix,
    statistics_from_counts,
)
from riskloom.operators.reshape import (
    feature_rows,
    union_with_label,
    unpivot_groups,
    with_columns,
)
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    CREDIT_KEY,
    LABEL_COLUMN,
    text_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, read_tables

# Monthly bureau status codes: on time, five delinquency buckets, closed and unknown.
BUREAU_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")

_SHARE_PREFIXES = {
    "bureau": "buro",
    "previous_application": "prev",
    "pos_cash_balance": "pos",
}


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one feature row per labelled applicant from the eight source tables and write them to ``matrix``.

    The ordered feature names and vocabularies are saved with the matrix, so ``output`` can be used as the data
    directory of downstream jobs. Returns the features with fixed names in long format, one row per applicant
    and feature.
    """
    saved_matrix = save_labelled_matrix(
        read_tables(spark, data_dir), Store.open(spark, output)
    )
    return saved_matrix.select(FIXED_FEATURES).feature_rows(APPLICANT_KEY, LABEL_COLUMN)


def application_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the category codes, numeric features and affordability ratios of historical and new applications.

    Returns one row per application and feature.
    """
    applications_df = get_usable_applications(
        read_tables(spark, data_dir, APPLICATION_TABLES)
    )
    feature_exprs = application_expressions(fit_application_codes(applications_df))
    passthrough_columns = ["origin", APPLICANT_KEY, LABEL_COLUMN]
    features_df = applications_df.selectExpr(
        *passthrough_columns, *sql.aliased(feature_exprs)
    )
    saved_df = Store.open(spark, output).write_table(
        "application_features", features_df
    )
    return feature_rows(saved_df, list(feature_exprs), passthrough_columns)


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One-hot encode the categorical application columns and write the ``indicators`` matrix.

    No level is dropped, and null has no indicator. Returns one row per application and non-zero indicator.
    """
    applications_df = get_usable_applications(
        read_tables(spark, data_dir, APPLICATION_TABLES)
    )
    vocabulary = fit_vocabulary(applications_df, ONE_HOT_COLUMNS)
    matrix = one_hot_matrix(applications_df, ["origin", APPLICANT_KEY], vocabulary)
    saved_matrix = matrix.save(
        Store.open(spark, output), "indicators", vocabulary=vocabulary
    )
    return (
        saved_matrix.feature_rows("origin", APPLICANT_KEY)
        .where("feature_value = 1")
        .drop("feature_value")
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-applicant aggregates of all, active and closed credits at other lenders.

    Returns one row per applicant and statistic, with a value for each of the three subsets.
    """
    features_df = history.aggregate_bureau(
        *read_tables(spark, data_dir, ["bureau", "bureau_balance"]).values()
    )
    return history.BUREAU.by_statistic(
        Store.open(spark, output).write_table("bureau_features", features_df),
        [APPLICANT_KEY],
    )


def previous_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-applicant aggregates of all, approved and refused previous applications.

    Returns one row per applicant and statistic, with a value for each of the three subsets.
    """
    previous_df = history.prepare_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )
    features_df = aggregate_by_key(
        previous_df, APPLICANT_KEY, history.PREVIOUS.expressions()
    )
    return history.PREVIOUS.by_statistic(
        Store.open(spark, output).write_table("previous_features", features_df),
        [APPLICANT_KEY],
    )


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's monthly arrears on point-of-sale (POS) and cash loans."""
    return aggregate_by_key(
        read_table(spark, data_dir, "pos_cash_balance"),
        APPLICANT_KEY,
        history.POS.expressions(),
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's instalment payment delays and shortfalls."""
    payments_df = history.prepare_payments(
        read_table(spark, data_dir, "installments_payments")
    )
    return aggregate_by_key(
        payments_df, APPLICANT_KEY, history.INSTALLMENTS.expressions()
    )


def card_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write five per-applicant statistics for every numeric column of the credit card statements.

    Returns one row per applicant and column.
    """
    features_df = aggregate_by_key(
        read_table(spark, data_dir, "credit_card_balance"),
        APPLICANT_KEY,
        history.CARD.expressions(),
    )
    stats_by_column = {
        column: {
            **{f"cc_{stat}": f"cc_{column}_{stat}" for stat in stats},
            "cc_count": "cc_count",
        }
        for column, stats in history.CARD.statistics.items()
    }
    return unpivot_groups(
        Store.open(spark, output).write_table("card_features", features_df),
        [APPLICANT_KEY],
        "column_name",
        stats_by_column,
    )


def card_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five statistics per applicant and card status indicator, including statuses the applicant never had."""
    cards_df = read_table(spark, data_dir, "credit_card_balance")
    status_column = "name_contract_status"
    statuses = fit_vocabulary(cards_df, [status_column], with_missing=True)[
        status_column
    ]
    applicant_statuses_df = cards_df.where(f"{APPLICANT_KEY} IS NOT NULL").select(
        APPLICANT_KEY, col(status_column).alias("status")
    )
    counts_df = aggregate(
        applicant_statuses_df.fillna(MISSING, ["status"]),
        [APPLICANT_KEY, "status"],
        {"hits": "count(1)"},
    )
    count_exprs = {
        "held": "map_from_entries(collect_list(struct(status, hits)))",
        "n": "sum(hits)",
    }
    all_statuses_df = aggregate(counts_df, [APPLICANT_KEY], count_exprs).selectExpr(
        "*", f"explode({sql.texts(statuses)}) AS status"
    )
    statistics = statistics_from_counts("coalesce(held[status], 0)", "n")
    return all_statuses_df.selectExpr(
        APPLICANT_KEY,
        "status",
        *(f"{expr} AS ind_{stat}" for stat, expr in statistics.items()),
    )


def attach_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bureau credit with the month range, month count and status shares of its balance history."""
    bureau_df, balance_df = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    status_conditions = {
        f"status_{status.lower()}_mean": is_category("status", status)
        for status in BUREAU_STATUSES
    }
    status_conditions[f"status_{MISSING}_mean"] = "status IS NULL"
    credits_df = history.prepare_bureau_credits(
        bureau_df.select(CREDIT_KEY, APPLICANT_KEY), balance_df, status_conditions
    )
    return with_columns(
        credits_df,
        {
            column: finite_or_null(column)
            for column in ("months_balance_min", "months_balance_max")
        },
    )


def two_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau statuses by credit and then by applicant, weighting credits equally.

    Returns one row per applicant and status with a share above 0.
    """
    bureau_df, balance_df = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    credit_applicants_df = bureau_df.select(CREDIT_KEY, APPLICANT_KEY).where(
        col(APPLICANT_KEY).isNotNull()
    )
    credit_shares_df = compute_observed_shares(balance_df, CREDIT_KEY, ["status"]).join(
        credit_applicants_df.hint("merge"), CREDIT_KEY
    )
    # Each credit's shares sum to 1, so an applicant's shares sum to their number of credits with balance history.
    return aggregate(
        credit_shares_df, [APPLICANT_KEY, "category"], {"total": "sum(share)"}
    ).selectExpr(
        APPLICANT_KEY,
        "concat('buro_status_', category, '_mean_mean') AS feature",
        f"total / round(sum(total) OVER (PARTITION BY {APPLICANT_KEY})) AS share",
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-applicant category shares for bureau credits, previous applications and monthly loan balances.

    Returns one row per applicant and category with a share above 0.
    """
    shares_by_prefix = {
        _SHARE_PREFIXES[name]: compute_observed_shares(
            df, APPLICANT_KEY, text_columns(df.schema)
        )
        for name, df in read_tables(spark, data_dir, list(_SHARE_PREFIXES)).items()
    }
    feature_name_expr = (
        "concat_ws('_', prefix, column_name, category, 'mean') AS feature"
    )
    return union_with_label(shares_by_prefix, "prefix").selectExpr(
        APPLICANT_KEY, feature_name_expr, "share"
    )
