import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.operators.reshape import create_small_table
from tests.helpers import pairwise_auc, collect_sorted

# Inputs: tp, fp, fn, tn, beta. Expected: weighted precision, recall and F1, F-beta, and AUC of the hard predictions.
KNOWN_RESULTS = [
    (502, 2877, 260, 6361, 2, 0.898844, 0.686300, 0.759542, 0.390540, 0.673681),
    (460, 2665, 302, 6573, 2, 0.894437, 0.703300, 0.771730, 0.372590, 0.657596),
    (6, 14, 756, 9224, 2, 0.876681, 0.923000, 0.887956, 0.009778, 0.503179),
    (43, 82, 137, 1738, 0.7, 0.874469, 0.890500, 0.881442, 0.300516, 0.596917),
    (4764, 53843, 201, 2694, 0.5, 0.862008, 0.121264, 0.095439, 0.099502, 0.503583),
]


def make_scores_df(spark, labels, scores):
    return create_small_table(spark, zip(labels, scores), "label int, score double")


@pytest.mark.parametrize("case", KNOWN_RESULTS)
def test_metrics_for_known_confusion_matrices(spark, case):
    df = make_scores_df(
        spark, *np.repeat(list(metrics.CONFUSION_CELLS.values()), case[:4], axis=0).T
    )
    counts_df = metrics.confusion_counts(df, "label", "score")
    row = (
        metrics.compute_run_metrics(counts_df)
        .selectExpr("*", f"{metrics.fbeta(case[4])} AS fbeta")
        .first()
    )
    actual = (
        row.precision_weighted,
        row.recall_weighted,
        row.f1_weighted,
        row.fbeta,
        row.auc_hard,
    )
    assert actual == pytest.approx(case[5:], abs=1e-6)
    assert metrics.roc_auc(df, "label", "score").first().auc == pytest.approx(
        row.auc_hard
    )


def test_metrics_are_zero_on_empty_input_and_auc_is_null_without_both_classes(spark):
    counts_df = metrics.confusion_counts(
        make_scores_df(spark, [], []), "label", "score"
    )
    assert collect_sorted(metrics.compute_run_metrics(counts_df)) == [
        (0, 0, 0, 0, 0, 0, 0, 0, 0, None)
    ]
    assert (
        metrics.roc_auc(make_scores_df(spark, [1], [0.3]), "label", "score").first().auc
        is None
    )


def test_auc_and_cutoff_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(6)
    scores = np.where(rng.random(2000) < 0.33, 0.4, rng.random(2000).round(2))
    labels = (rng.random(2000) < 0.25 * (1 - scores)).astype(int)
    df = make_scores_df(spark, labels, scores)
    assert metrics.roc_auc(df, "label", "score").first().auc == pytest.approx(
        pairwise_auc(labels, scores)
    )

    costs = [
        (
            10 * labels[scores > cutoff].sum() + (1 - labels)[scores <= cutoff].sum(),
            cutoff,
        )
        for cutoff in set(scores)
    ]
    best = metrics.find_min_cost_cutoff(df, "label", "score").first()
    assert (best.cost, best.cut_off) == min(costs)


def test_min_cost_cutoff_prefers_approving_all_on_tie(spark):
    df = make_scores_df(spark, [0, 1, 0], [0.1, 0.2, 0.3])
    assert collect_sorted(
        metrics.find_min_cost_cutoff(
            df, "label", "score", metrics.MisclassificationCosts(1, 1)
        )
    ) == [(None, 0, 0, 1, 2, 1)]
