import math

import numpy as np
import pytest

from riskloom.operators import categories
from riskloom.operators.cleaning import (
    cast_columns,
    clean_numeric_columns,
    infer_narrowest_types,
)
from riskloom.operators.impute import fill_missing, fit_means, fit_modes
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.preparation import TablePreprocessor
from riskloom.operators.reshape import create_small_table
from riskloom.operators.scaling import Scaler
from riskloom.plans import preparation
from riskloom.runtime import SizeLimitError
from riskloom.sources.manifest import Manifest
from tests.helpers import as_arrays, make_feature_matrix, collect_sorted


def texts(spark, *values):
    return create_small_table(spark, enumerate(values), "id long, c string")


def test_one_hot_includes_missing_indicator_even_without_nulls(spark):
    df = texts(spark, "a", "b", "a")
    vocabulary = categories.fit_vocabulary(df, ["c"], with_missing=True)
    matrix = categories.one_hot_matrix(df, ["id"], vocabulary, with_missing=True)
    assert matrix.names == ["c_a", "c_b", "c_nan"]
    assert collect_sorted(matrix.to_columns(matrix.names)) == [
        (0, 1, 0, 0),
        (1, 0, 1, 0),
        (2, 1, 0, 0),
    ]


def test_saved_categories_are_case_and_whitespace_sensitive(spark, store):
    df = texts(spark, "Clerk", "clerk", "Clerk ", None)
    categories.one_hot_matrix(df, ["id"], categories.fit_vocabulary(df, ["c"])).save(
        store, "m"
    )
    active_df = (
        FeatureMatrix.load(store, "m")[0].feature_rows("id").where("feature_value = 1")
    )
    assert collect_sorted(active_df) == [
        (0, "c_Clerk", 1),
        (1, "c_clerk", 1),
        (2, "c_Clerk ", 1),
    ]


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError, match="categories"):
        categories.fit_vocabulary(texts(spark, "a", "b", "c"), ["c"], limit=2)


@pytest.mark.parametrize("inline_codes", [1000, 1], ids=["in_plan", "joined"])
def test_category_codes_follow_order_of_first_appearance(spark, inline_codes):
    df = texts(spark, "b", None, "a", "b")
    code_table = categories.build_code_table(df, ["c"], ["id"])
    encoded_df = categories.apply_code_table(
        df, "id", ["c"], code_table, inline_codes=inline_codes
    )
    assert collect_sorted(encoded_df) == [(0, 0), (1, -1), (2, 1), (3, 0)]
    assert encoded_df.dtypes == [("id", "bigint"), ("c", "int")]


def test_mode_imputation_breaks_ties_by_smallest_value(spark):
    df = texts(spark, "b", "a", None, None)
    assert collect_sorted(fill_missing(df, fit_modes(df, ["c"]))) == [
        (0, "b", 0),
        (1, "a", 0),
        (2, "a", 1),
        (3, "a", 1),
    ]


def test_imputation_nulls_out_column_without_fitted_mean(spark):
    schema = "x double, y double"
    means = fit_means(
        create_small_table(spark, [(1, None), (3, math.inf)], schema), ["x", "y"]
    )
    assert collect_sorted(
        fill_missing(create_small_table(spark, [(math.nan, 7)], schema), means)
    ) == [(2, None, 1)]


def test_cleaning_counts_changes_and_is_idempotent(spark):
    df = create_small_table(
        spark,
        [(365243, 365243, math.inf, None)],
        "day double, amount double, a double, b double",
    )
    cleaned_df = clean_numeric_columns(df, df.columns, ["day"], upper=100)
    assert collect_sorted(cleaned_df) == [(None, 100, None, None, 2, 1)]
    assert collect_sorted(
        clean_numeric_columns(cleaned_df, df.columns, ["day"], upper=100)
    ) == [(None, 100, None, None, 0, 0)]


def test_narrowest_types_strictly_contain_value_range(spark):
    columns = {
        "fits": ([1, 126], "tinyint"),
        "edge": ([1, 127], "smallint"),
        "low": ([-32768, 0], "int"),
        "huge": ([0, 2.0**62], "bigint"),
        "beyond": ([0, 2.0**63], "float"),
        "gap": ([1, None], "float"),
        "infinite": ([1, math.inf], "double"),
        "vast": ([0.5, -1e39], "double"),
        "empty": ([None, math.nan], "double"),
    }
    df = create_small_table(
        spark,
        zip(*(values for values, _ in columns.values())),
        " double, ".join(columns) + " double",
    )
    types = {
        row.column_name: row.narrow_type for row in infer_narrowest_types(df).collect()
    }
    assert types == {name: expected for name, (_, expected) in columns.items()}
    downcast_df = cast_columns(df, types)
    assert dict(downcast_df.dtypes) == types
    assert collect_sorted(downcast_df.drop("empty")) == collect_sorted(df.drop("empty"))


def test_scaler_uses_population_stddev_after_imputation(spark):
    values = [
        [1, 0, 5e10, None],
        [3, None, 6e10, None],
        [1, 4, None, math.nan],
        [3, None, 7e10, None],
    ]
    matrix = make_feature_matrix(spark, values)
    scaler = Scaler.fit(matrix)
    sqrt2 = math.sqrt(2)
    assert scaler.dropped == ["x3"]
    expected = [[-1, -sqrt2, 0], [1, 0, 0], [-1, sqrt2, 0], [1, 0, 0]]
    np.testing.assert_allclose(as_arrays(scaler.transform(matrix))[0], expected)


def test_scaler_matches_features_by_name(spark):
    scaler = Scaler(["a", "b", "c"], [1.0, 10.0, None], [2.0, 5.0, None]).select(
        ["b", "unknown", "a", "c"]
    )
    assert as_arrays(
        scaler.transform(make_feature_matrix(spark, [[9, 20]], names=["c", "b"]))
    )[0].tolist() == [[2, 0, 0, 0]]


def test_fitting_all_folds_at_once_matches_per_fold_fits(spark):
    rng = np.random.default_rng(1)
    values = [
        (
            k % 3,
            rng.normal(1e6) if k % 5 else None,
            1.0 if k % 3 else None,
            "abcd"[k % 4] * (k % 3),
        )
        for k in range(40)
    ]
    df = create_small_table(spark, values, "fold int, x double, y double, c string")
    for fold, fitted in enumerate(
        TablePreprocessor.fit_outside_folds(df, ["x", "y"], ["c"], "fold", 3)
    ):
        expected = TablePreprocessor.fit(df.where(f"fold != {fold}"), ["x", "y"], ["c"])
        assert (fitted.modes, fitted.vocabulary) == (
            expected.modes,
            expected.vocabulary,
        )
        assert fitted.scaler.means == pytest.approx(expected.scaler.means, rel=1e-12)
        assert fitted.scaler.deviations == pytest.approx(
            expected.scaler.deviations, rel=1e-8
        )


def test_null_category_encodes_as_mode_and_unseen_category_as_zeros(spark):
    preprocessor = TablePreprocessor.fit(texts(spark, "a", "b", "b"), [], ["c"])
    transformed = preprocessor.transform(texts(spark, "a", None, "c"), ["id"])
    assert collect_sorted(transformed.rows) == [(0, [1, 0]), (1, [0, 1]), (2, [0, 0])]


def test_stored_matrix_is_standardised(spark, awkward, store):
    report = preparation.preprocess(spark, awkward, store.location).collect()
    values, _ = as_arrays(FeatureMatrix.load(store, "standardised")[0])

    assert values.shape == (report[0].n_rows, sum(not row.dropped for row in report))
    np.testing.assert_allclose(values.mean(axis=0), 0, atol=1e-9)
    assert set(values.std(axis=0).round(9)) == {0, 1}
    assert set(store.read_document("preparation")["scaler"]["dropped"]) == {
        r.feature for r in report if r.dropped
    }


def test_feature_selection_stores_reduced_matrix_and_manifest(spark, awkward, store):
    ranking = preparation.select_features(spark, awkward, store.location).collect()
    selected = {row.feature for row in ranking if row.selected}
    names = FeatureMatrix.load(store, "selected")[0].names
    assert set(names) == selected
    assert Manifest.read_file(spark, store.current("manifest")) == Manifest.of_features(
        names
    )
