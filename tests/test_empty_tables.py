"""Test that reports return the expected rows and default values for empty input tables."""

import pytest

from riskloom.plans import drift, evaluation, explanation, ingest, monitoring
from tests.helpers import create_data_dir, read_rows, collect_sorted


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    model_tables = {
        name: read_rows(tiny, name) for name in ("feature_manifest", "model_trees")
    }
    return create_data_dir(tmp_path_factory.mktemp("empty"), **model_tables)


@pytest.mark.parametrize(
    "job, n_rows, every_row",
    [
        (ingest.history_coverage, 6, {"n_rows": 0, "max_rows": 0, "top_parent": None}),
        (
            drift.drift_report,
            120,
            {"n_ref": 0, "test_name": None, "drift_share": 0, "dataset_drift": False},
        ),
        (drift.drift_distance_approx, 104, {"n_cur": 0, "score": None}),
        (evaluation.confusion_matrix, 12, {"n_rows": 0, "share_of_target": 0}),
        (evaluation.cost_threshold, 3, {"cut_off": None, "cost": 0}),
        (monitoring.model_version_agreement, 4, {"n_requests": 0, "mean_p_new": None}),
        (explanation.shap_importance, 45, {"importance": 0}),
    ],
)
def test_report_returns_defaults_for_empty_input(spark, empty, job, n_rows, every_row):
    assert (
        collect_sorted(job(spark, empty).select(*every_row))
        == [tuple(every_row.values())] * n_rows
    )
