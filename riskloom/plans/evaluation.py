"""Jobs that evaluate the three external credit scores as default predictors, as a baseline for trained models.

Each ``scorer`` is evaluated on the labelled applications where its score is finite. Higher scores mean lower risk,
and a score below 0.5 predicts default.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import IS_LABELLED
from riskloom.functions import sql
from riskloom.functions.numeric import share
from riskloom.operators import metrics
from riskloom.operators.metrics import (
    CONFUSION_CELLS,
    DEFAULT_COSTS,
    MisclassificationCosts,
)
from riskloom.operators.reshape import (
    all_slots,
    complete,
    melt_finite,
    replace_slots_with_names,
    unpivot_groups,
)
from riskloom.operators.sketches import approximate_auc
from riskloom.sources.schemas import APPLICATION_NUMERIC_COLUMNS, LABEL_COLUMN
from riskloom.sources.tables import read_table

SCORERS = ("ext_source_1", "ext_source_2", "ext_source_3")
SCORE_THRESHOLD = 0.5


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's confusion matrix, as counts and normalised by true label."""
    cells = {
        cell: {
            LABEL_COLUMN: str(label),
            "prediction": str(prediction),
            "n_rows": cell,
            "share_of_target": share(cell, "tp + fn" if label else "tn + fp"),
        }
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }
    return unpivot_groups(
        _confusion_counts_by_scorer(_load_labelled_scores(spark, data_dir)),
        ["scorer"],
        "cell",
        cells,
    ).drop("cell")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each scorer's precision, recall, F1 and support per class, and their support-weighted averages."""
    return metrics.classification_report(
        _confusion_counts_by_scorer(_load_labelled_scores(spark, data_dir)), ["scorer"]
    )


def fbeta_score(
    spark: SparkSession, data_dir: str, *, betas: Sequence[float] = (0.5, 0.7, 2)
) -> DataFrame:
    """Compute each scorer's F-beta score for defaults; a beta above 1 favours recall over precision."""
    fbeta_exprs = {
        str(beta): {"beta": sql.number(beta), "fbeta": metrics.fbeta(beta)}
        for beta in betas
    }
    fbeta_df = unpivot_groups(
        _confusion_counts_by_scorer(_load_labelled_scores(spark, data_dir)),
        ["*"],
        "name",
        fbeta_exprs,
    )
    return fbeta_df.select("scorer", "beta", "tp", "fp", "fn", "fbeta")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's exact area under the ROC curve, from its scores and from its hard predictions."""
    scores_df = _load_labelled_scores(spark, data_dir)
    auc_df = replace_slots_with_names(
        metrics.roc_auc(scores_df, LABEL_COLUMN, "-value", ["slot"]), SCORERS, "scorer"
    )
    return (
        _confusion_counts_by_scorer(scores_df)
        .join(auc_df, "scorer", "left")
        .selectExpr(
            "scorer",
            "tp + fn AS n_default",
            "tn + fp AS n_repaid",
            "auc AS auc_score",
            f"{metrics.BALANCED_ACCURACY} AS auc_hard",
        )
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the univariate ROC AUC of each numeric application column from bounded-size sketches."""
    labelled_df = read_table(spark, data_dir, "application_train").where(IS_LABELLED)
    return approximate_auc(labelled_df, APPLICATION_NUMERIC_COLUMNS, LABEL_COLUMN).toDF(
        "column_name", "n_default", "n_repaid", "auc"
    )


def business_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Compute each scorer's misclassification cost, along with the grant-all and refuse-all baselines."""
    n_rows = "tp + fp + fn + tn"
    return _confusion_counts_by_scorer(
        _load_labelled_scores(spark, data_dir)
    ).selectExpr(
        "scorer",
        f"{n_rows} AS n_rows",
        "fn",
        "fp",
        f"{prices.cost()} AS cost",
        f"try_divide({prices.cost()}, {n_rows}) AS cost_per_row",
        f"{prices.cost('tp + fn', '0')} AS cost_grant_all",
        f"{prices.cost('0', 'tn + fp')} AS cost_refuse_all",
    )


def cost_threshold(
    spark: SparkSession,
    data_dir: str,
    *,
    prices: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Find the inclusive score cutoff for refusing loans that minimises cost; null if granting all is cheapest."""
    cutoffs_df = metrics.find_min_cost_cutoff(
        _load_labelled_scores(spark, data_dir), LABEL_COLUMN, "value", prices, ["slot"]
    )
    return _include_all_scorers(cutoffs_df, [*CONFUSION_CELLS, "cost"])


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = read_table(spark, data_dir, "application_train").where(IS_LABELLED)
    return melt_finite(labelled_df, SCORERS, [LABEL_COLUMN])


def _confusion_counts_by_scorer(scores_df: DataFrame) -> DataFrame:
    prediction = f"int(value < {sql.number(SCORE_THRESHOLD)})"
    return _include_all_scorers(
        metrics.confusion_counts(scores_df, LABEL_COLUMN, prediction, ["slot"]),
        list(CONFUSION_CELLS),
    )


def _include_all_scorers(
    results_df: DataFrame, zero_fill_columns: Sequence[str]
) -> DataFrame:
    return replace_slots_with_names(
        complete(
            results_df, all_slots(results_df.sparkSession, SCORERS), zero_fill_columns
        ),
        SCORERS,
        "scorer",
    )
