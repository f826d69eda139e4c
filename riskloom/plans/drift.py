"""Jobs that detect data drift between historical and new applications.

Unless stated otherwise, historical applications are the reference population and new ones the current population.
Null, NaN and infinite values are excluded per column; ``n_ref`` and ``n_cur`` count the remaining values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.applicant_matrix import compute_matrix, load_labelled_matrix
from riskloom.features.applications import IS_LABELLED, IS_NEW
from riskloom.functions import sql
from riskloom.operators import drift
from riskloom.operators.aggregate import aggregate
from riskloom.operators.drift import DEFAULT_RULES, DriftRules
from riskloom.operators.populations import Populations, find_low_cardinality_candidates
from riskloom.operators.reshape import union_all
from riskloom.operators.sampling import SEED, in_sample
from riskloom.operators.scaling import Scaler
from riskloom.operators.sketches import approximate_distances
from riskloom.runtime import checkpoint, map_concurrently, run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_TABLES,
    APPLICATION_STRING_COLUMNS,
    LABEL_COLUMN,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_tables

_COUNT_COLUMNS = ["column_name", "n_ref", "n_cur"]


def drift_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    seed: int = SEED,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and standardise the applicant matrix, split it randomly in half, and test each feature for drift.

    A random split should show no drift, so this measures the false positive rate for the current features and rules.
    Writes the ``report``, ``distributions`` and ``verdict`` tables under the next run ID and returns the report.
    """
    store = Store.open(spark, output)
    matrix, _ = load_labelled_matrix(spark, data_dir)
    scaler, is_current = run_concurrently(
        spark,
        lambda: Scaler.fit(matrix),
        lambda: in_sample(matrix.keys(), APPLICANT_KEY, 0.5, seed=seed),
    )
    standardised = scaler.transform(matrix.with_column("is_current", is_current))
    return _write_report(
        store,
        store.next_run_id(),
        Populations.of_matrix(standardised, "is_current"),
        rules,
    )


def drift_new_applicants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    run_id: int = 1,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Test every model input feature for drift between labelled and new applicants.

    Both populations are standardised with a scaler fitted on the labelled applicants. Writes the same tables as
    ``drift_job`` under the given ``run_id`` and returns the report.
    """
    matrix, _ = compute_matrix(
        read_tables(spark, data_dir), f"{IS_LABELLED} OR {IS_NEW}"
    )
    standardised = Scaler.fit(matrix.where(IS_LABELLED)).transform(matrix)
    return _write_report(
        Store.open(spark, output),
        run_id,
        Populations.of_matrix(standardised, IS_NEW),
        rules,
    )


def drift_report(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Report drift for each application column and for the dataset as a whole."""
    return drift.report(
        _load_application_populations(
            spark, data_dir, APPLICATION_NUMERIC_COLUMNS, APPLICATION_STRING_COLUMNS
        ),
        rules,
    )


def drift_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    segment: str = "income_kind",
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the drift report for each value of ``segment`` present in both populations."""
    numeric_columns, string_columns = (
        [c for c in columns if c != segment]
        for columns in (APPLICATION_NUMERIC_COLUMNS, APPLICATION_STRING_COLUMNS)
    )
    return drift.report(
        _load_application_populations(
            spark, data_dir, numeric_columns, string_columns, [segment]
        ),
        rules,
    ).drop("dataset_drift")


def report_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    run_ids: Sequence[int] = (1, 2, 1),
) -> DataFrame:
    """Write drift reports by run ID and return all runs with each column's previous drift flag.

    Run 1 compares new with historical applications, and run 2 compares defaulters with non-defaulters. Reports are
    written in ``run_ids`` order; writing a run again overwrites only that run.
    """
    store = Store.open(spark, output)
    historical_df, new_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    populations_by_run = {
        1: (historical_df, new_df),
        2: (
            historical_df.where(col(LABEL_COLUMN) == 0),
            historical_df.where(col(LABEL_COLUMN) == 1),
        ),
    }

    def build_report(run_id: int) -> DataFrame:
        return checkpoint(
            drift.report(
                Populations.of_tables(
                    *populations_by_run[run_id],
                    APPLICATION_NUMERIC_COLUMNS,
                    APPLICATION_STRING_COLUMNS,
                )
            )
        )

    distinct_run_ids = sorted(set(run_ids))
    reports = dict(
        zip(distinct_run_ids, map_concurrently(spark, build_report, distinct_run_ids))
    )
    for run_id in run_ids:
        store.write_run_table(run_id, "report", reports[run_id])
    was_drifted = (
        "lag(drifted) OVER (PARTITION BY column_name ORDER BY run_id) AS was_drifted"
    )
    return store.read_runs("report").selectExpr(
        "run_id", "column_name", "test_name", "score", "drifted", was_drifted
    )


def drift_test_choice(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Select each column's drift test based on its type, its cardinality and the reference sample size."""
    counts_df = drift.count_values(
        _load_application_populations(
            spark, data_dir, APPLICATION_NUMERIC_COLUMNS, APPLICATION_STRING_COLUMNS
        )
    )
    selection_exprs = {"continuous": rules.continuous, "test_name": rules.test_name}
    return counts_df.selectExpr(
        *_COUNT_COLUMNS, "n_distinct", *sql.aliased(selection_exprs)
    )


def drift_wasserstein(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Wasserstein distance (the area between the two CDFs) for each numeric column.

    ``score`` is ``distance`` normalised by the reference standard deviation.
    """
    score = rules.in_deviations("distance")
    metrics_df = drift.compare_distributions(
        _load_application_populations(spark, data_dir, APPLICATION_NUMERIC_COLUMNS)
    )
    return metrics_df.selectExpr(
        *_COUNT_COLUMNS,
        "distance",
        f"{score} AS score",
        f"{rules.is_far(score)} AS drifted",
    )


def drift_ks(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on each numeric column."""
    metrics_df = drift.compare_distributions(
        _load_application_populations(spark, data_dir, APPLICATION_NUMERIC_COLUMNS)
    )
    return metrics_df.selectExpr(
        *_COUNT_COLUMNS, "ks AS statistic", *_significance_columns("ks_p", rules)
    )


def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the Jensen-Shannon distance for each string or low-cardinality column."""
    return _compute_discrete_metrics(spark, data_dir, rules).selectExpr(
        *_COUNT_COLUMNS,
        "jensen_shannon AS score",
        f"{rules.is_far('jensen_shannon')} AS drifted",
    )


def drift_chi_square(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Run Pearson's chi-square goodness-of-fit test on each discrete column with more than two distinct values."""
    metrics_df = _compute_discrete_metrics(spark, data_dir, rules).where(
        "n_distinct > 2"
    )
    return metrics_df.selectExpr(
        *_COUNT_COLUMNS,
        "int(n_distinct - 1) AS dof",
        "chi_square AS statistic",
        *_significance_columns("chi_square_p", rules),
    )


def drift_z_test(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Run a two-proportion z-test on each constant or binary column; ``z > 0`` if the greater value's share rose."""
    metrics_df = _compute_discrete_metrics(spark, data_dir, rules).where(
        "n_distinct IN (1, 2)"
    )
    return metrics_df.selectExpr(
        *_COUNT_COLUMNS,
        "greatest_value_trend * abs_z AS z",
        *_significance_columns("z_p", rules),
    )


def drift_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute histograms of both populations with shared bins per numeric column, for drift report charts."""
    return drift.compute_histograms(
        _load_application_populations(spark, data_dir, APPLICATION_NUMERIC_COLUMNS),
        bins,
    )


def drift_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's count and share in both populations, flagging categories found in only one."""
    return drift.category_shares(
        _load_application_populations(spark, data_dir, texts=APPLICATION_STRING_COLUMNS)
    )


def drift_distance_approx(
    spark: SparkSession, data_dir: str, *, rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate drift for all numeric columns from bounded-size sketches, without sorting either population."""
    historical_df, new_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return approximate_distances(
        historical_df, new_df, APPLICATION_NUMERIC_COLUMNS, rules
    )


def _load_application_populations(
    spark: SparkSession,
    data_dir: str,
    numeric_columns: Sequence[str] = (),
    texts: Sequence[str] = (),
    group_by: Sequence[str] = (),
) -> Populations:
    historical_df, new_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    return Populations.of_tables(
        historical_df, new_df, numeric_columns, texts, group_by
    )


def _compute_discrete_metrics(
    spark: SparkSession, data_dir: str, rules: DriftRules
) -> DataFrame:
    historical_df, new_df = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    candidate_columns = find_low_cardinality_candidates(
        union_all([historical_df, new_df]),
        APPLICATION_NUMERIC_COLUMNS,
        rules.few_values,
    )
    metrics_df = drift.compare_shares(
        Populations.of_tables(
            historical_df, new_df, candidate_columns, APPLICATION_STRING_COLUMNS
        )
    )
    return metrics_df.where(f"NOT {rules.continuous}")


def _significance_columns(p_value: str, rules: DriftRules) -> list[str]:
    return [f"{p_value} AS p_value", f"{rules.is_significant(p_value)} AS drifted"]


def _write_report(
    store: Store, run_id: int, populations: Populations, rules: DriftRules
) -> DataFrame:
    """Write a run's tables. ``verdict`` is written last, so its presence marks the run as complete."""
    checkpointed = populations.checkpoint()

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return store.write_run_table(
            run_id, name, df.withColumnRenamed("column_name", "feature")
        )

    report_df, _ = run_concurrently(
        store.spark,
        lambda: write_table("report", drift.report(checkpointed, rules)),
        lambda: write_table("distributions", drift.compute_histograms(checkpointed)),
    )
    verdict_exprs = {
        "n_features": "count(1)",
        "n_drifted": "count_if(drifted)",
        "drift_share": "max(drift_share)",
        "dataset_drift": "max(dataset_drift)",
    }
    write_table("verdict", aggregate(report_df, [], verdict_exprs))
    return report_df
