"""Individual steps of the feature jobs, each applied to a full source table.

Use these to debug a feature by inspecting the output of one step, without the surrounding joins and fitting.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import history
from riskloom.features.applications import (
    HAS_GENDER,
    IS_LABELLED,
    ratio_expressions,
    union_applications,
)
from riskloom.features.model_inputs import FormInputs
from riskloom.functions import decisions, numeric, sql
from riskloom.models.runs import write_ranking
from riskloom.operators.aggregate import AggregationSpec, aggregate_by_key
from riskloom.operators.categories import is_category
from riskloom.operators.joins import join_aggregates
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.scaling import Scaler
from riskloom.operators.selection import anova_scores
from riskloom.runtime import ensure_min_partitions
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_TABLES,
    LABEL_COLUMN,
    LOAN_KEY,
    number_columns,
    text_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, read_tables


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and new applications by column name; new applications get a null label."""
    return union_applications(read_tables(spark, data_dir, APPLICATION_TABLES))


def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out applications whose gender is marked as undisclosed, keeping those where it is null."""
    return union_by_name(spark, data_dir).where(HAS_GENDER)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications that have a label."""
    return union_by_name(spark, data_dir).where(IS_LABELLED)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the non-feature columns (origin, applicant key and label) from the labelled applications."""
    return labelled_rows(spark, data_dir).drop("origin", APPLICANT_KEY, LABEL_COLUMN)


def select_by_type(
    spark: SparkSession, data_dir: str, *, numbers: bool = True
) -> DataFrame:
    """Select the applicant key and either the numeric or the string columns of the training applications."""
    applications = read_table(spark, data_dir, "application_train")
    return applications.select(
        APPLICANT_KEY,
        *(number_columns if numbers else text_columns)(applications.schema),
    )


def segment_filter(
    spark: SparkSession, data_dir: str, *, status: str = "Active"
) -> DataFrame:
    """Return the bureau credits that match ``status`` exactly, including case and whitespace."""
    return read_table(spark, data_dir, "bureau").where(
        is_category("credit_active", status)
    )


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date columns of previous applications with the missing-date sentinel replaced by null."""
    previous = history.prepare_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )
    return previous.select(LOAN_KEY, *history.PREVIOUS_DATE_SENTINEL_COLUMNS)


def infinity_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of the training applications with NaN and infinities replaced by null."""
    finite_exprs = {
        column: numeric.finite_or_null(column) for column in APPLICATION_NUMERIC_COLUMNS
    }
    return read_table(spark, data_dir, "application_train").selectExpr(
        APPLICANT_KEY, *sql.aliased(finite_exprs)
    )


def clip_extremes(
    spark: SparkSession,
    data_dir: str,
    *,
    lower: float = numeric.LOWER_BOUND,
    upper: float = numeric.UPPER_BOUND,
) -> DataFrame:
    """Clip the finite numeric values of the training applications to the given bounds."""
    clip_exprs = {
        column: numeric.clip(column, lower, upper)
        for column in APPLICATION_NUMERIC_COLUMNS
    }
    return read_table(spark, data_dir, "application_train").selectExpr(
        APPLICANT_KEY, *sql.aliased(clip_exprs)
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five affordability ratios for each application."""
    return union_by_name(spark, data_dir).selectExpr(
        "origin", APPLICANT_KEY, *sql.aliased(ratio_expressions())
    )


def difference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's shortfall (negative if overpaid) and days late (negative if paid early)."""
    payments = read_table(spark, data_dir, "installments_payments")
    diff_exprs = {"payment_diff": history.SHORTFALL, "days_late": history.DAYS_LATE}
    return payments.selectExpr(LOAN_KEY, APPLICANT_KEY, *sql.aliased(diff_exprs))


def positive_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's days past due and days before due; both are 0 where a date is missing."""
    payments = history.prepare_payments(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments.select(LOAN_KEY, APPLICANT_KEY, "dpd", "dbd")


def decision_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each labelled application's ground-truth label to the corresponding decision text."""
    decision_expr = f"{decisions.decision_label(LABEL_COLUMN)} AS decision"
    return labelled_rows(spark, data_dir).selectExpr(
        APPLICANT_KEY, LABEL_COLUMN, decision_expr
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for the numeric columns of the training applications, one row per application and column."""
    applications = ensure_min_partitions(
        read_table(spark, data_dir, "application_train")
    )
    matrix = FeatureMatrix.of(
        applications,
        {column: column for column in APPLICATION_NUMERIC_COLUMNS},
        [APPLICANT_KEY],
    )
    return Scaler.fit(matrix).transform(matrix).feature_rows(APPLICANT_KEY)


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and mean of each applicant's previously requested and granted amounts."""
    spec = AggregationSpec(
        "prev", dict.fromkeys(["amt_application", "amt_credit"], ("min", "max", "mean"))
    )
    return _aggregate_by_applicant(spark, data_dir, "previous_application", spec)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each applicant's bureau credit, debt and limits; 0 where all values are missing."""
    amount_columns = ["amt_credit_sum", "amt_credit_sum_debt", "amt_credit_sum_limit"]
    spec = AggregationSpec("buro", dict.fromkeys(amount_columns, ("sum",)))
    return _aggregate_by_applicant(spark, data_dir, "bureau", spec)


def group_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance of each applicant's instalments and payments; null for fewer than two values."""
    spec = AggregationSpec(
        "instal", dict.fromkeys(["amt_instalment", "amt_payment"], ("var",))
    )
    return _aggregate_by_applicant(spark, data_dir, "installments_payments", spec)


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's monthly balance rows, including duplicates and null months."""
    return _aggregate_by_applicant(
        spark,
        data_dir,
        "pos_cash_balance",
        AggregationSpec("pos", {"months_balance": ("size",)}),
    )


def group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct instalment schedule versions per applicant."""
    spec = AggregationSpec("instal", {"num_instalment_version": ("nunique",)})
    return _aggregate_by_applicant(spark, data_dir, "installments_payments", spec)


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's bureau debt over all, active and closed credits in a single aggregation."""
    spec = AggregationSpec(
        "buro",
        {"amt_credit_sum_debt": ("max", "mean", "sum", "size")},
        history.BUREAU.segments,
    )
    return _aggregate_by_applicant(spark, data_dir, "bureau", spec)


def all_column_stats(
    spark: SparkSession, data_dir: str, *, table: str = "pos_cash_balance"
) -> DataFrame:
    """Compute five statistics per applicant for every numeric column of a history table."""
    df = read_table(spark, data_dir, table)
    spec = AggregationSpec(
        "all", dict.fromkeys(number_columns(df.schema), history.CARD_STATS)
    )
    return aggregate_by_key(df, APPLICANT_KEY, spec.expressions())


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each history table's per-applicant row count to the applications; null where there is no match."""
    tables = read_tables(spark, data_dir)
    counts = [
        aggregate_by_key(df, APPLICANT_KEY, {f"n_{name}": "count(1)"})
        for name, df in tables.items()
        if name not in APPLICATION_TABLES and APPLICANT_KEY in df.columns
    ]
    return join_aggregates(
        union_applications(tables).select(APPLICANT_KEY, "origin"),
        counts,
        APPLICANT_KEY,
    )


def rank_features(spark: SparkSession, data_dir: str, *, top: int = 20) -> DataFrame:
    """Return the ``top`` preprocessed application features by ANOVA F score."""
    return _rank_application_features(spark, data_dir).where(f"feature_rank <= {top}")


def delimited_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the full application feature ranking to the ``;``-delimited file ``form_ranking`` and read it back."""
    store = Store.open(spark, output)
    ranking = _rank_application_features(spark, data_dir).withColumnsRenamed(
        {"feature": "feature_name", "f_score": "importance"}
    )
    write_ranking(store, "form_ranking", ranking)
    return store.read_delimited("form_ranking", "feature string, importance double")


def _aggregate_by_applicant(
    spark: SparkSession, data_dir: str, table: str, spec: AggregationSpec
) -> DataFrame:
    return aggregate_by_key(
        read_table(spark, data_dir, table), APPLICANT_KEY, spec.expressions()
    )


def _rank_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = ensure_min_partitions(
        read_table(spark, data_dir, "application_train").where(IS_LABELLED)
    )
    return anova_scores(
        FormInputs.fit(labelled_df).preparation.transform(labelled_df, [LABEL_COLUMN]),
        LABEL_COLUMN,
    )
