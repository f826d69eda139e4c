"""End-to-end job tests on small datasets with hand-computed expected results. All requests are synthetic."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from riskloom.plans import (
    drift,
    explanation,
    features,
    monitoring,
    preparation,
    requests,
    scoring,
)
from riskloom.sources.keyed_table import KeyedTable
from tests.helpers import create_data_dir, collect_sorted

FIRST_WEEK = date(2025, 3, 3)
SECOND_WEEK = date(2025, 3, 10)


def make_stump(version, threshold):
    """Build a decision stump that predicts 0.25 for standardised credit up to the threshold and 0.75 above it."""
    root = {
        "feature_name": "amt_credit",
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    nodes = [
        root | {"n_rows": 8, "n_default": 4},
        {"n_rows": 4, "n_default": 1},
        {"n_rows": 4, "n_default": 3},
    ]
    return {"tree_id": version, "model_version": version, "nodes": nodes}


def make_request(request_id, day, body):
    return {
        "request_id": request_id,
        "received_at": datetime(2025, 3, day),
        "body": body,
    }


def make_applications(credit_amounts, first_id, targets=()):
    rows = [
        {"sk_id_curr": first_id + i, "amt_credit": amount}
        for i, amount in enumerate(credit_amounts)
    ]
    return [row | {"target": target} for row, target in zip(rows, targets)] or rows


# Labelled credit amounts have mean 200 and standard deviation 100, so the test amounts standardise to 0, 1 and 0.
TABLES = {
    "application_train": make_applications(
        [100.0, 100.0, 300.0, 300.0, 9000.0], 1, [0, 0, 0, 1, None]
    ),
    "application_test": make_applications([200.0, 300.0, math.nan], 11),
    "feature_manifest": [
        {"feature_name": "amt_credit", "feature_type": "float64", "feature_no": 1},
        {"feature_name": "idle", "feature_type": "float32", "feature_no": 2},
    ],
    "model_trees": [make_stump(1, 5.0), make_stump(2, 0.0)],
    "scoring_requests": [
        *[make_request(1, 3, '{"amt_credit": -1, "idle": 0}')] * 2,
        make_request(2, 9, '{"amt_credit": "1", "idle": 0, "Idle": null}'),
        make_request(3, 10, '{"amt_credit": 1, "idle": 0}'),
        make_request(4, 16, '{"amt_credit": 1.0, "idle": 0}'),
        make_request(5, 17, '{"idle": "no"}'),
        make_request(6, 17, "{'amt_credit': 1}"),
    ],
}


def approx_two_sided_p_value(z):
    return approx(math.erfc(z / math.sqrt(2)), abs=1e-6)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return create_data_dir(tmp_path_factory.mktemp("worked"), **TABLES)


def test_request_field_census(spark, data):
    assert collect_sorted(requests.request_field_census(spark, data)) == [
        ("Idle", False, 1, 4, 1, 0),
        ("amt_credit", True, 4, 1, 0, 4),
        ("idle", True, 5, 0, 0, 4),
    ]


def test_request_drift_weekly(spark, data):
    # The proportion of ones rises from 1/2 to 1; the pooled proportion is 3/4.
    assert collect_sorted(monitoring.request_drift_weekly(spark, data)) == [
        (
            SECOND_WEEK,
            "amt_credit",
            2,
            2,
            "z_test",
            approx_two_sided_p_value(0.5 / math.sqrt(0.75 * 0.25)),
            False,
        ),
        (SECOND_WEEK, "idle", 2, 2, "z_test", 1, False),
    ]


def test_prediction_drift_weekly(spark, data):
    # Half of the probability mass shifts by 0.5, and the first week's standard deviation is 0.25.
    assert collect_sorted(monitoring.prediction_drift_weekly(spark, data)) == [
        (FIRST_WEEK, 2, 1, 0.5, 0, False),
        (SECOND_WEEK, 2, 2, 0.75, approx(1), True),
    ]


def test_rescoring_overwrites_only_the_same_model_version(spark, data, tmp_path, store):
    v1_data_dir = create_data_dir(
        tmp_path / "older", **TABLES | {"model_trees": TABLES["model_trees"][:1]}
    )
    for data_dir in (v1_data_dir, data, data):
        scoring.score_applicants(spark, data_dir, store.location)
    v1_df, v2_df = (
        store.at("decisions").read_table(f"model_version_{n}").drop("decision")
        for n in (1, 2)
    )
    assert collect_sorted(v1_df) == [
        (11, 1, 0.25, 0),
        (12, 1, 0.25, 0),
        (13, 1, 0.25, 0),
    ]
    assert collect_sorted(v2_df) == [
        (11, 2, 0.25, 0),
        (12, 2, 0.75, 1),
        (13, 2, 0.25, 0),
    ]


def test_stored_model_evaluation_persists_metrics_by_version(spark, data, store):
    expected = [
        (1, 0, 0, 1, 3, 4, 9 / 16, 3 / 4, 9 / 14, 0, 1 / 2),
        (2, 1, 1, 0, 2, 4, 7 / 8, 3 / 4, 23 / 30, 5 / 6, 5 / 6),
    ]
    assert collect_sorted(
        scoring.stored_model_evaluation(spark, data, store.location)
    ) == list(map(approx, expected))
    assert collect_sorted(
        KeyedTable(store, "model_metrics", ["model_version"]).read()
    ) == list(map(approx, expected))


def test_model_importance_writes_a_file_per_version(spark, data, store):
    explanation.model_importance(spark, data, store.location)
    for name in ("model_version_1", "model_version_2"):
        importance_df = store.at("feature_importances").read_delimited(
            name, "feature string, importance double"
        )
        assert importance_df.collect() == [("amt_credit", 1), ("idle", 0)]


def test_preprocess_apply(spark, data):
    df = preparation.preprocess_apply(spark, data).where(
        "feature IN ('amt_credit', 'code_gender', 'amt_annuity')"
    )
    assert [value for *_, value in collect_sorted(df)] == [
        None,
        0,
        0,
        None,
        1,
        0,
        None,
        0,
        0,
    ]


def test_drift_new_applicants_persists_with_given_run_id(spark, data, store):
    report_df = drift.drift_new_applicants(spark, data, store.location, run_id=7)
    # The three encoded columns are constant, and a standardised credit of 0 never occurs in the labelled data.
    assert collect_sorted(report_df) == [
        ("amt_credit", 4, 3, "chi_square", 0, True, 0.25, False),
        *(
            (name, 4, 3, "z_test", 1, False, 0.25, False)
            for name in ("code_gender", "flag_own_car", "flag_own_realty")
        ),
    ]
    assert collect_sorted(store.read_runs("verdict")) == [(7, 4, 1, 0.25, False)]


def test_report_sink_stores_runs_without_duplicates(spark, data, store):
    stored_df = drift.report_sink(spark, data, store.location)
    # In run 2, the proportion of large credit amounts is 1/3 for the three non-defaulters and 1 for the one defaulter.
    assert stored_df.count() == 240 and collect_sorted(
        stored_df.where("test_name IS NOT NULL")
    ) == [
        (1, "amt_credit", "chi_square", 0, True, None),
        (
            2,
            "amt_credit",
            "z_test",
            approx_two_sided_p_value(2 / 3 / math.sqrt(0.25 * (1 / 3 + 1))),
            False,
            True,
        ),
    ]


def test_card_status_aggregate_count_is_independent_of_cardinality(spark, tmp_path):
    def compute_stats(name, statuses):
        cards = [
            {"sk_id_curr": applicant_id, "name_contract_status": status}
            for applicant_id, status in statuses
        ]
        return features.card_status_stats(
            spark, create_data_dir(tmp_path / name, credit_card_balance=cards)
        )

    low_cardinality_df = compute_stats(
        "few", [(1, "Open"), (1, "Open"), (1, None), (2, "nan"), (None, "open")]
    )
    assert collect_sorted(low_cardinality_df) == [
        (1, "Open", 0, 1, approx(2 / 3), 2, approx(1 / 3)),
        (1, "nan", 0, 1, approx(1 / 3), 1, approx(1 / 3)),
        (1, "open", 0, 0, 0, 0, 0),
        (2, "Open", 0, 0, 0, 0, None),
        (2, "nan", 1, 1, 1, 1, None),
        (2, "open", 0, 0, 0, 0, None),
    ]
    high_cardinality_df = compute_stats(
        "many", [(1, f"status {number}") for number in range(500)]
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (low_cardinality_df, high_cardinality_df)
    ]
    assert (
        high_cardinality_df.count() == 501
        and plans[0].count("count(") == plans[1].count("count(") == 1
    )
