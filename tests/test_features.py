import math

import pytest

from riskloom.features.applicant_matrix import (
    FIXED_FEATURES,
    build_matrix,
    fit_vocabularies,
    load_labelled_matrix,
)
from riskloom.features.applications import IS_LABELLED
from riskloom.operators.aggregate import AggregationSpec, statistic, aggregate_by_key
from riskloom.operators.reshape import create_small_table
from riskloom.plans import features, features_sql
from riskloom.sources.tables import read_tables
from tests.helpers import assert_matches_sql, create_data_dir, collect_sorted

ALL_STATS = ("min", "max", "mean", "sum", "var", "size", "nunique")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_edge_case_groups(spark):
    groups = {
        1: [None, math.nan],
        2: [1, math.inf, 2],
        3: [4],
        4: [0.0, -0.0, 3],
        None: [9],
    }
    df = create_small_table(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    assert collect_sorted(
        aggregate_by_key(
            df, "key", AggregationSpec("s", {"x": ALL_STATS}).expressions()
        )
    ) == [
        (1, None, None, None, 0, None, 2, 0),
        (2, 1, None, None, None, None, 3, 3),
        (3, 4, 4, 4, 4, None, 1, 1),
        (4, 0, 3, 1, 3, 3, 3, 2),
    ]


def test_sum_is_null_for_missing_segment_and_zero_for_all_null_segment(spark):
    df = create_small_table(
        spark, [(1, "a", None), (2, "b", 5)], "key int, status string, x double"
    )
    spec = AggregationSpec("all", {"x": ("sum",)}, {"a": "status = 'a'"})
    assert collect_sorted(aggregate_by_key(df, "key", spec.expressions())) == [
        (1, 0, 0),
        (2, 5, None),
    ]


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="median"):
        statistic("x", "median")


def test_rollup_weights_credits_equally(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path,
        bureau=[
            {"sk_id_bureau": credit_id, "sk_id_curr": 1} for credit_id in (10, 11, 12)
        ],
        bureau_balance=[{"sk_id_bureau": 10, "status": "C"}]
        + [{"sk_id_bureau": 11, "status": "X"}] * 3,
    )
    expected = [
        (1, "buro_status_C_mean_mean", 0.5),
        (1, "buro_status_X_mean_mean", 0.5),
    ]
    assert collect_sorted(features.two_level_rollup(spark, data_dir)) == expected


def test_saved_matrix_includes_categorical_features_and_vocabularies(
    spark, awkward, store
):
    features.feature_matrix(spark, awkward, store.location)
    matrix, vocabularies = load_labelled_matrix(spark, store.location)

    assert len(FIXED_FEATURES) == 418 and matrix.names[:418] == FIXED_FEATURES
    assert vocabularies["bureau_balance"]["status"][-1] == "nan"
    assert_matches_sql(
        matrix.feature_rows("sk_id_curr"), features_sql.FULL_MATRIX, awkward
    )


def test_matrix_plan_has_no_broadcasts_or_extra_shuffles(spark, tiny):
    tables = read_tables(spark, tiny)
    vocabularies = fit_vocabularies(tables)
    plan = physical_plan(build_matrix(tables, vocabularies, IS_LABELLED).rows)
    # One shuffle per history table, plus one each for the applications, the bureau_balance join and the distinct count.
    assert plan.count("Exchange hashpartitioning") == 9
    assert "Broadcast" not in plan and "Python" not in plan

    pruned = build_matrix(
        tables,
        vocabularies,
        IS_LABELLED,
        only={"pos_count", "amt_credit", "no_such_feature"},
    )
    assert pruned.names == ["amt_credit", "pos_count"]
    assert "bureau" not in physical_plan(pruned.rows) and "sk_dpd" not in physical_plan(
        pruned.rows
    )
