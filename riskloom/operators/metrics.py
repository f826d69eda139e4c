"""Binary classification metrics. Class 1 (loan default) is the positive class, and 0/0 is treated as 0."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.numeric import share
from riskloom.operators.aggregate import aggregate
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import unpivot_groups

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}

# Mean recall over both classes, which equals the ROC AUC of hard predictions. Null if either class is absent.
BALANCED_ACCURACY = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2"


@dataclass(frozen=True)
class MisclassificationCosts:
    """Costs of a false negative (approving a loan that defaults) and a false positive (rejecting a good loan)."""

    missed_default: int = 10
    false_alarm: int = 1

    def cost(self, false_negatives: str = "fn", false_positives: str = "fp") -> str:
        """Return a SQL expression for the total misclassification cost."""
        return f"{self.missed_default} * ({false_negatives}) + {self.false_alarm} * ({false_positives})"


DEFAULT_COSTS = MisclassificationCosts()


def confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group. The metrics below are expressions over these columns."""
    count_exprs = {
        cell: f"count_if({label} = {actual} AND {prediction} = {predicted})"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    }
    return aggregate(df, by, count_exprs)


def fbeta(beta: float) -> str:
    """Return the positive-class F-beta expression, which weights recall ``beta`` times as much as precision."""
    weighted_tp = f"{sql.number(1 + beta**2)} * tp"
    return share(weighted_tp, f"{weighted_tp} + {sql.number(beta**2)} * fn + fp")


def class_metrics(positive: bool) -> dict[str, str]:
    """Return SQL expressions for the ``precision``, ``recall``, ``f1`` and ``support`` of one class."""
    tp, fp, fn = ("tp", "fp", "fn") if positive else ("tn", "fn", "fp")
    return {
        "precision": share(tp, f"{tp} + {fp}"),
        "recall": share(tp, f"{tp} + {fn}"),
        "f1": share(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "support": f"({tp} + {fn})",
    }


def weighted_metrics() -> dict[str, str]:
    """Return SQL expressions for the support-weighted averages of ``class_metrics`` and the total support."""
    per_class = [class_metrics(False), class_metrics(True)]
    support = "tp + fp + fn + tn"
    averages = {
        name: share(
            " + ".join(
                f"{metrics[name]} * {metrics['support']}" for metrics in per_class
            ),
            support,
        )
        for name in ("precision", "recall", "f1")
    }
    return {**averages, "support": support}


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert ``confusion_counts`` output to three metric rows per group: ``class_name`` 0, 1 and ``weighted``."""
    metrics_by_class = {
        "0": class_metrics(False),
        "1": class_metrics(True),
        "weighted": weighted_metrics(),
    }
    return unpivot_groups(counts_df, by, "class_name", metrics_by_class)


def compute_run_metrics(counts_df: DataFrame) -> DataFrame:
    """Extend ``confusion_counts`` output with the metrics used to compare training runs and model versions."""
    weighted = weighted_metrics()
    metrics = {
        "support": weighted.pop("support"),
        **{f"{name}_weighted": expr for name, expr in weighted.items()},
        "f2": fbeta(2),
        "auc_hard": BALANCED_ACCURACY,
    }
    return counts_df.selectExpr("*", *sql.aliased(metrics))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc`` per group: the fraction of positive-negative pairs where the positive scores higher.

    Ties count as half. The AUC is null if either class is absent.
    """
    u_statistic = "sum(positives * (negatives_through - negatives / 2))"
    auc_expr = f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives))"
    return aggregate(
        _cumulative_counts_by_score(df, label, score, by), by, {"auc": auc_expr}
    )


def find_min_cost_cutoff(
    df: DataFrame,
    label: str,
    score: str,
    costs: MisclassificationCosts = DEFAULT_COSTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find the minimum-cost ``cut_off`` per group, where scores at or below it are predicted positive.

    A null cutoff predicts no positives. Ties are broken by the lowest cutoff. The result includes the confusion
    counts at that cutoff and their ``cost``.
    """
    cumulative_df = _cumulative_counts_by_score(df, label, score, by)
    saving = costs.cost("positives_through", "-negatives_through")
    best = f"min(if({saving} > 0, struct(-({saving}), score, positives_through AS tp, negatives_through AS fp), NULL))"
    agg_exprs = {
        "cut_off": f"{best}.score",
        "tp": f"coalesce({best}.tp, 0)",
        "fp": f"coalesce({best}.fp, 0)",
        "fn": f"sum(positives) - coalesce({best}.tp, 0)",
        "tn": f"sum(negatives) - coalesce({best}.fp, 0)",
    }
    return aggregate(cumulative_df, by, agg_exprs).selectExpr(
        "*", f"{costs.cost()} AS cost"
    )


def _cumulative_counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    count_exprs = {
        "positives": f"count_if({label} = 1)",
        "negatives": f"count_if({label} = 0)",
    }
    counts_df = aggregate(
        df.selectExpr(*by, label, f"{score} AS score"), [*by, "score"], count_exprs
    )
    return running_totals(counts_df, by, ["score"], list(count_exprs))
