import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.features.model_inputs import prepare, split_form
from riskloom.models import examples
from riskloom.models.classifiers import ModelError
from riskloom.models.examples import TrainingSet
from riskloom.models.scoring_model import ScoringModel
from riskloom.operators.matrix import FeatureMatrix
from riskloom.plans import explanation, features, scoring
from riskloom.sources.manifest import Manifest
from riskloom.sources.tables import read_table
from tests.helpers import as_arrays, make_feature_matrix


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().sort_by("sk_id_curr").to_pandas()


def balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def fit_reference_logistic(values, labels, weights, c):
    """Fit an L2-regularised logistic regression with Newton's method and return the intercept and coefficients."""
    design = np.insert(values, 0, 1, axis=1)
    penalty = np.insert(np.ones(values.shape[1]), 0, 0)
    solution = np.zeros(len(penalty))
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ solution))
        gradient = c * design.T @ (weights * (p - labels)) + penalty * solution
        solution -= np.linalg.solve(
            c * design.T * (weights * p * (1 - p)) @ design + np.diag(penalty), gradient
        )
    assert np.abs(gradient).max() < 1e-6
    return solution[0], solution[1:]


def svm_optimality_gap(classifier, matrix, penalty):
    """Return the classifier's class-weighted SVM objective minus that of a converged reference solution."""
    values, labels = as_arrays(matrix)
    weights = balanced_weights(labels)
    design = np.insert(values, 0, 1, axis=1) * (2 * labels - 1)[:, None]
    ridge = np.insert(np.full(values.shape[1], penalty), 0, 0)

    def objective(solution):
        return (
            weights * np.maximum(0, 1 - design @ solution)
        ).mean() + ridge @ solution**2 / 2

    optimum = np.zeros(len(ridge))
    for _ in range(300):
        slack = np.maximum(np.abs(1 - design @ optimum), 1e-7)
        curvature = weights / (2 * slack * len(labels))
        optimum = np.linalg.solve(
            design.T * curvature @ design + np.diag(ridge),
            design.T @ (curvature * (1 + slack)),
        )
    return objective(
        np.array([classifier.intercept, *classifier.coefficients.values()])
    ) - objective(optimum)


def assert_near_optimum(scores, split, c, balanced):
    values, labels = as_arrays(split.training)
    intercept, coefficients = fit_reference_logistic(
        values, labels, balanced_weights(labels) if balanced else 1, c
    )
    expected = 1 / (1 + np.exp(-intercept - as_arrays(split.holdout)[0] @ coefficients))
    assert (np.abs(scores.p_default - expected) <= 0.02).mean() >= 0.99


@pytest.fixture(scope="module")
def form_split(spark, small):
    return split_form(spark, small)


@pytest.fixture(scope="module")
def stored_matrix(spark, small, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("features"))
    features.feature_matrix(spark, small, output_dir)
    return output_dir


@pytest.fixture
def shuffled_once(monkeypatch):
    """Fail the test unless its training data is shuffled and checkpointed exactly once."""
    checkpointed_dfs = []
    original_checkpoint = examples.checkpoint
    monkeypatch.setattr(
        examples,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    yield
    assert [
        df._jdf.queryExecution().sparkPlan().toString().count("Exchange")
        for df in checkpointed_dfs
    ] == [1]


@pytest.fixture(scope="module")
def planted(spark) -> FeatureMatrix:
    """A synthetic matrix with a default rate of about 1 in 8, where only the first feature is predictive."""
    rng = np.random.default_rng(0)
    values = rng.normal(size=(1500, 4))
    return make_feature_matrix(
        spark, values.tolist(), values[:, 0] + 0.5 * rng.normal(size=1500) > 1.3
    )


def test_training_set_rejects_empty_input(planted):
    with pytest.raises(ValueError, match="no labelled rows"):
        TrainingSet.of(planted.where("false"))


def test_linear_attribution(spark, small, form_split):
    ranking = (
        explanation.linear_attribution(spark, small)
        .toArrow()
        .to_pandas()
        .set_index("feature")
    )
    mean_abs_deviations = np.abs(
        as_arrays(form_split.holdout)[0]
        - as_arrays(form_split.training)[0].mean(axis=0)
    ).mean(axis=0)
    np.testing.assert_allclose(
        ranking.mean_abs_gap[form_split.training.names], mean_abs_deviations, atol=1e-12
    )
    np.testing.assert_allclose(
        ranking.importance, ranking.coefficient.abs() * ranking.mean_abs_gap
    )
    assert ranking.sort_values("feature_rank").importance.is_monotonic_decreasing
    assert (ranking.coefficient[["ext_source_2", "ext_source_3"]] < 0).all()


def test_reloaded_model_reproduces_fitted_scores(spark, small, store):
    scores = to_sorted_pandas(scoring.score_saved_model(spark, small, store.location))
    external_scores = to_sorted_pandas(
        read_table(spark, small, "application_test")
    ).ext_source_2
    np.testing.assert_allclose(scores.p_default, scores.p_fitted, atol=1e-9)
    is_finite = np.isfinite(external_scores)
    assert (
        len(scores) == len(external_scores)
        and scores.p_default[is_finite].rank().corr(external_scores[is_finite].rank())
        < -0.3
    )


def test_loading_from_empty_location_raises_model_error(spark, store):
    with pytest.raises(ModelError, match="holds no model"):
        ScoringModel.load(spark, store.location)


def assert_artifacts_cover_features(spark, run_store):
    """Assert that the run's manifest and both importance rankings cover all of the model's features."""
    names = ScoringModel.load(spark, run_store.location).classifier.names
    assert Manifest.read_file(spark, run_store.current("manifest")).names == names
    for artifact, column in [
        ("feature_importances", "importance"),
        ("shap_importances", "shap_importance"),
    ]:
        ranked_features, values = zip(
            *run_store.read_delimited(
                artifact, f"feature string, {column} double"
            ).collect()
        )
        assert (
            sorted(ranked_features) == sorted(names)
            and list(values) == sorted(values, reverse=True)
            and values[0] > 0
        )
