"""Tests for models loaded from the four ``saved_*`` tables, using hand-computed expected values."""

import math
from pathlib import Path

import pytest

from riskloom.models.classifiers import ModelError
from riskloom.plans import explanation, scoring
from riskloom.sources.schemas import HISTORY_TABLES, SCHEMAS
from tests.helpers import create_data_dir, collect_sorted, write_rows

SHARE_FEATURE = "buro_credit_active_nan_mean"
MODELS = [(1, "logistic", -1.0), (2, "boosted", 0.5), (2**40, "forest", 0.0)]
# Model ID -> (name, mean, standard deviation, coefficient) for each feature.
FEATURES = {
    1: [
        ("code_gender", 0, 1, 0.5),
        ("amt_credit", 100, 50, 1),
        ("occupation_Gone", 0.5, 0.5, 2),
        (SHARE_FEATURE, 0, 0.5, 3),
    ],
    2: [("code_gender", 0, 1, 0), ("amt_credit", 0, 0, 0)],
    2**40: [("occupation_Cook", 0, 1, 0)],
}
CATEGORIES = [
    (1, "application_train", "code_gender", "F", 0),
    (1, "application_train", "code_gender", "M", 4),
    (1, "application_train", "occupation", "Gone", 0),
    (1, "bureau", "credit_active", "nan", 0),
    (2, "application_train", "code_gender", "F", 1),
    (2**40, "application_train", "occupation", "Cook", 0),
]


def make_stump(tree_id, model_id, feature, threshold, left_value, right_value):
    """Build a decision stump with 75% of its weight in the left leaf."""
    root = {
        "feature_name": feature,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
        "weight": 2.0,
    }
    leaves = [
        {"weight": 1.5, "leaf_value": left_value},
        {"weight": 0.5, "leaf_value": right_value},
    ]
    return {"tree_id": tree_id, "model_id": model_id, "nodes": [root, *leaves]}


TABLES = {
    "saved_models": [
        dict(zip(["model_id", "model_kind", "intercept"], model)) for model in MODELS
    ],
    "saved_features": [
        {
            "model_id": model_id,
            "feature_no": i,
            **dict(zip(["feature_name", "mean", "std", "coefficient"], feature)),
        }
        for model_id, features in FEATURES.items()
        for i, feature in enumerate(features)
    ],
    "saved_categories": [
        dict(zip(SCHEMAS["saved_categories"].names[1:], category))
        for category in CATEGORIES
    ],
    "saved_trees": [
        make_stump(1, 2, "code_gender", -1, -1, 3),
        make_stump(2, 2, "amt_credit", 0, -2, 2),
        make_stump(3, 2**40, "occupation_Cook", 0, 0.2, 1),
        make_stump(4, 2**40, "occupation_Cook", 1, 0.4, 0),
    ],
    "application_test": [
        {
            "sk_id_curr": 1,
            "code_gender": "F",
            "amt_credit": 200.0,
            "occupation": "Cook",
        },
        {
            "sk_id_curr": 2,
            "code_gender": "M",
            "amt_credit": math.inf,
            "occupation": "cook",
        },
        {"sk_id_curr": 3, "code_gender": "XNA"},
    ],
    "bureau": [
        {"sk_id_bureau": 1, "sk_id_curr": 1},
        {"sk_id_bureau": 2, "sk_id_curr": 1, "credit_active": "Unlisted"},
    ],
}


def logistic(log_odds):
    return pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.fixture(scope="module")
def without_training_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("saved")
    for name in {*TABLES, *HISTORY_TABLES}:
        write_rows(Path(data_dir, f"{name}.parquet"), name, TABLES.get(name, []))
    return str(data_dir)


def test_each_model_scores_with_its_own_encoding_and_scaling(
    spark, without_training_data, store
):
    decisions_df = scoring.score_with_model(
        spark, without_training_data, store.location
    )
    assert collect_sorted(
        decisions_df.select("model_id", "sk_id_curr", "p_default", "prediction")
    ) == [
        (1, 1, logistic(-1 + 0 + 2 - 2 + 3), 1),
        (1, 2, logistic(-1 + 2 + 0 - 2 + 0), 0),
        (2, 1, logistic(0.5 + 3 - 2), 1),
        (2, 2, logistic(0.5 - 1 - 2), 0),
        (2**40, 1, pytest.approx(0.7), 1),
        (2**40, 2, pytest.approx(0.3), 0),
    ]
    assert collect_sorted(
        store.at("decisions").read_table("model_id_2")
    ) == collect_sorted(decisions_df.where("model_id = 2"))


def test_shap_values_use_output_scale_of_each_model_type(
    spark, without_training_data, store
):
    expected = [
        (1, "amt_credit", 1, 1, -1, 3),
        (1, SHARE_FEATURE, 1.5, 1.5, -1, 2),
        (1, "code_gender", 1, 1, -1, 4),
        (1, "occupation_Gone", 2, -2, -1, 1),
        (2, "amt_credit", 1, -1, -0.5, 2),
        (2, "code_gender", 2, 1, -0.5, 1),
        (2**40, "occupation_Cook", 0.2, 0.15, 0.35, 1),
    ]
    shap_df = explanation.saved_model_shap(spark, without_training_data, store.location)
    assert collect_sorted(shap_df) == list(map(pytest.approx, expected))
    stored_df = store.at("shap_importances").read_delimited(
        "model_id_2", "feature string, shap_importance double"
    )
    assert [row.feature for row in stored_df.collect()] == ["code_gender", "amt_credit"]


@pytest.mark.parametrize(
    "absent, fault",
    [
        ("saved_models", "no stored model"),
        ("saved_features", "preprocessing"),
        ("saved_trees", "no trees"),
    ],
)
def test_incomplete_model_fails_before_scoring(spark, tmp_path, store, absent, fault):
    with pytest.raises(ModelError, match=fault):
        scoring.score_with_model(
            spark,
            create_data_dir(tmp_path / "data", **TABLES | {absent: []}),
            store.location,
        )
    assert not Path(store.location).exists()
