"""Test the predictions and Shapley values of saved forests against brute-force reference implementations."""

import json
import math
import random
from itertools import combinations

import numpy as np
import pytest

from riskloom.models.catalog import ModelCatalog
from riskloom.models.classifiers import ModelError
from riskloom.models.forest import Forest, impurity_importance
from riskloom.plans import explanation, scoring
from riskloom.sources.tables import read_table
from tests.helpers import create_data_dir, make_feature_matrix, collect_sorted

FEATURE_NAMES = ["a", "B", "c (x+y)", "d", "unused"]
MANIFEST = [
    {"feature_name": name, "feature_type": "float64", "feature_no": k}
    for k, name in enumerate(FEATURE_NAMES)
]


def random_tree(rng, max_depth):
    """Generate a random tree in which a path may split on the same feature several times."""
    nodes = []

    def grow(remaining_depth):
        node_index, node = len(nodes), {
            "n_rows": (n := rng.randint(1, 30)),
            "n_default": rng.randint(0, n),
        }
        nodes.append(node)
        if remaining_depth and rng.random() < 0.8:
            left = grow(remaining_depth - 1)
            right = grow(remaining_depth - 1)
            node.update(
                feature_name=rng.choice(FEATURE_NAMES[:4]), threshold=rng.randint(-1, 1)
            )
            node.update(left_node=left, right_node=right)
            node.update(
                {
                    field: nodes[left][field] + nodes[right][field]
                    for field in ("n_rows", "n_default")
                }
            )
        return node_index

    grow(max_depth)
    return nodes


TREES = [
    random_tree(random.Random(seed), depth)
    for seed, depth in [(0, 0), (1, 1), (3, 4), (4, 7)]
]
MODEL = [
    {"tree_id": k, "model_version": 3, "nodes": nodes} for k, nodes in enumerate(TREES)
]
RECORDS = [
    dict(zip(FEATURE_NAMES, row))
    for row in np.random.default_rng(0).integers(-2, 3, (25, 5)).astype(float).tolist()
]


def coalition_value(record, coalition):
    def expected_value(nodes, node_index):
        node = nodes[node_index]
        if "feature_name" not in node:
            return node["n_default"] / node["n_rows"]
        children = node["left_node"], node["right_node"]
        if node["feature_name"] in coalition:
            return expected_value(
                nodes, children[record[node["feature_name"]] > node["threshold"]]
            )
        return (
            sum(
                nodes[child]["n_rows"] * expected_value(nodes, child)
                for child in children
            )
            / node["n_rows"]
        )

    return sum(expected_value(nodes, 0) for nodes in TREES) / len(TREES)


def shapley_value(record, feature):
    other_features = [name for name in FEATURE_NAMES if name != feature]
    return sum(
        (
            coalition_value(record, {*coalition, feature})
            - coalition_value(record, coalition)
        )
        / (len(FEATURE_NAMES) * math.comb(len(other_features), size))
        for size in range(len(FEATURE_NAMES))
        for coalition in combinations(other_features, size)
    )


SHAPLEY_VALUES = np.array(
    [[shapley_value(record, name) for name in FEATURE_NAMES] for record in RECORDS]
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    requests = [
        {"request_id": k, "body": json.dumps(record)}
        for k, record in enumerate(RECORDS)
    ]
    requests += [requests[0], {"request_id": 99, "body": '{"a": 1}'}]
    older_tree = {"tree_id": 50, "model_version": 1, "nodes": TREES[0]}
    data_dir = tmp_path_factory.mktemp("forest")
    return create_data_dir(
        data_dir,
        model_trees=[*MODEL, older_tree],
        feature_manifest=MANIFEST,
        scoring_requests=requests,
    )


@pytest.mark.parametrize("group_nodes, n_groups", [(1000, 1), (4, 3)])
def test_predictions_and_attributions_match_brute_force(
    spark, data, group_nodes, n_groups
):
    catalog = ModelCatalog.at(spark, data)
    forest = Forest.of(catalog.load().classifier.table, group_nodes=group_nodes)
    matrix = make_feature_matrix(
        spark, [record.values() for record in RECORDS], names=FEATURE_NAMES
    )
    rows = sorted(forest.explain(forest.with_probability(matrix)).rows.collect())

    assert (catalog.numbers, len(forest.groups)) == ([1, 3], n_groups)
    assert forest.base_value == pytest.approx(coalition_value({}, set()))
    assert [row.p_default for row in rows] == pytest.approx(
        [coalition_value(record, FEATURE_NAMES) for record in RECORDS]
    )
    np.testing.assert_allclose(
        [row.attributions for row in rows], SHAPLEY_VALUES, atol=1e-13
    )


def test_shap_importance_counts_each_valid_request_once(spark, data, store):
    expected = sorted(
        zip(FEATURE_NAMES, np.abs(SHAPLEY_VALUES).mean(axis=0)),
        key=lambda pair: -pair[1],
    )
    ranking = (
        explanation.shap_importance(spark, data, store.location)
        .orderBy("feature_rank")
        .collect()
    )
    assert [row[:2] for row in ranking] == [
        (name, pytest.approx(value)) for name, value in expected
    ]
    exported_df = store.read_delimited(
        "shap_importances", "feature string, shap_importance double"
    )
    assert [tuple(row) for row in exported_df.collect()] == [row[:2] for row in ranking]


def test_declined_requests_get_top_three_reasons(spark, data):
    expected = [
        (
            request_id,
            rank,
            name,
            record[name],
            *map(
                pytest.approx,
                (
                    value,
                    coalition_value({}, set()),
                    coalition_value(record, FEATURE_NAMES),
                ),
            ),
        )
        for request_id, record in enumerate(RECORDS)
        if coalition_value(record, FEATURE_NAMES) > 0.5
        for rank, (name, value) in enumerate(
            sorted(
                zip(FEATURE_NAMES, SHAPLEY_VALUES[request_id]),
                key=lambda pair: (-round(pair[1], 9), pair[0]),
            )[:3],
            start=1,
        )
    ]
    assert (
        expected
        and collect_sorted(explanation.decision_reasons(spark, data)) == expected
    )


def test_importances_sum_to_one_unless_total_gain_is_zero(spark, data):
    importance_df = impurity_importance(
        read_table(spark, data, "model_trees"), FEATURE_NAMES
    )
    assert collect_sorted(importance_df.groupBy("model_version").sum("importance")) == [
        (1, 0),
        (3, pytest.approx(1)),
    ]


def test_batch_scoring_returns_one_row_per_input_and_quarantines_invalid_requests(
    spark, data, store
):
    assert scoring.score_batch(spark, data, store.location).count() == len(RECORDS) + 2
    rejected_df = store.read_table("quarantine").select(
        "request_id", "body", "missing_fields"
    )
    assert collect_sorted(rejected_df) == [(99, '{"a": 1}', FEATURE_NAMES[1:])]


@pytest.mark.parametrize(
    "model, manifest, fault",
    [([], MANIFEST, "no stored model"), (MODEL, MANIFEST[1:], "lacks: a")],
)
def test_scoring_fails_fast_on_missing_or_incompatible_model(
    spark, tmp_path, store, model, manifest, fault
):
    data_dir = create_data_dir(
        tmp_path / "data", model_trees=model, feature_manifest=manifest
    )
    with pytest.raises(ModelError, match=fault):
        scoring.score_batch(spark, data_dir, store.location)
    assert not store.has("decisions")
