"""Test that fitting stays exact when optimised to reduce data passes and memory use."""

import gc
import uuid
from dataclasses import replace

import numpy as np
import pytest
from riskloom.models.examples import TrainingSet
from riskloom.operators import impute_regression
from riskloom.operators.blocks import pack_rows, sum_blocks
from riskloom.operators.scaling import Scaler
from tests.helpers import as_arrays, make_feature_matrix


@pytest.fixture(scope="module")
def table() -> tuple[np.ndarray, np.ndarray]:
    """Generate eight features with twelve distinct values each, and labels that depend on the first two."""
    rng = np.random.default_rng(3)
    values = rng.integers(12, size=(1200, 8)).astype(float)
    return values, (
        values[:, 0] + values[:, 1] + 4 * rng.normal(size=1200) > 14
    ).astype(int)


@pytest.fixture(scope="module")
def examples(spark, table) -> TrainingSet:
    return TrainingSet.of(make_feature_matrix(spark, table[0].tolist(), table[1]))


def record_return_values(monkeypatch, target, name) -> list:
    """Patch a function with a spy and return the list that collects its return values."""
    results, original = [], getattr(target, name)

    def spy(*args):
        results.append(result := original(*args))
        return result

    monkeypatch.setattr(target, name, spy)
    return results


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def get_tree_nodes(classifier) -> list:
    trees = [tree for member in classifier.members for tree in member.trees]
    return [
        np.c_[
            tree.feature, tree.threshold, tree.children, tree.weight, tree.value
        ].tolist()
        for tree in trees
    ]


def test_task_side_standardisation_matches_sql(spark):
    edge_cases = [
        [1.0, None, 5.0, None],
        [float("nan"), 3e12, 5.0, None],
        [float("-inf"), -2.0, 5.0, 1.0],
        [4.0, 0.1, 6.0, 2.0],
    ]
    scaler = Scaler(
        ["x1", "absent", "x0", "x2", "x3"],
        [0.3, 1.0, 2.5, 5.0, None],
        [7.0, 2.0, 1.1, 0.0, None],
    )
    matrix = scaler.transform(make_feature_matrix(spark, edge_cases)).where(
        "sk_id_curr < 4"
    )
    df, to_values = matrix.for_tasks()
    batch = df.toArrow().sort_by("sk_id_curr")["features"].combine_chunks()
    np.testing.assert_array_equal(to_values(batch), as_arrays(matrix)[0])


def test_sum_blocks_excludes_most_worker_objects_from_gc(spark):
    def add_gc_counts(_, totals):
        totals += len(gc.get_objects()), gc.get_freeze_count()

    blocks = pack_rows(spark.range(0, 1, numPartitions=1), 1, len)
    n_tracked, n_frozen = sum_blocks(blocks, add_gc_counts, (2,), int)
    blocks.unpersist()
    assert n_tracked < n_frozen


def test_batched_regression_steps_match_sequential_imputation():
    rng = np.random.default_rng(7)
    values = rng.normal(size=(300, 40))
    missing = rng.random((300, 40)) < 0.3
    steps = []
    expected = values.copy()
    for target in [*range(40), 39, 3, *range(40)]:
        coefficients = rng.normal(size=40) / 10 * (np.arange(40) != target)
        steps.append(
            impute_regression.RegressionStep(target, 0.5, coefficients.tolist())
        )
        expected[missing[:, target], target] = (
            0.5 + expected[missing[:, target]] @ coefficients
        )
    np.testing.assert_allclose(
        impute_regression._apply_steps(values, missing, steps), expected, atol=1e-12
    )
    assert len(impute_regression._batch_steps(steps)) < len(steps) / 10
