"""Test the distributed imputers against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators.cells import CELL_OVERFLOW_FACTOR, SpatialPartitioner
from riskloom.operators.impute_neighbours import (
    impute_by_neighbour_mean,
    impute_by_neighbour_vote,
)
from riskloom.operators.impute_regression import impute_by_regression
from riskloom.operators.neighbours import find_nearest_neighbours
from riskloom.operators.reshape import create_small_table
from riskloom.operators.space import find_k_nearest
from riskloom.plans.imputation import (
    RELATED_COLUMNS,
    SIMILARITY_COLUMNS,
    impute_iterative,
    impute_iterative_apply,
    impute_knn_apply,
)
from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)
from tests.helpers import read_rows, collect_sorted


def regress_row_by_row(values: np.ndarray, names, sweeps=10) -> np.ndarray:
    missing = ~np.isfinite(values)
    usable_columns = [c for c in range(values.shape[1]) if not missing[:, c].all()]
    imputed = np.where(missing, np.nan, values)
    for column in usable_columns:
        imputed[missing[:, column], column] = np.nanmean(imputed[:, column])
    for target in (
        sorted(usable_columns, key=lambda c: (missing[:, c].sum(), names[c])) * sweeps
    ):
        observed = ~missing[:, target]
        predictors = imputed[:, [c for c in usable_columns if c != target]]
        centred = predictors - predictors[observed].mean(axis=0)
        mean = imputed[observed, target].mean()
        coefficients = np.linalg.lstsq(
            centred[observed], imputed[observed, target] - mean, rcond=1e-11
        )[0]
        imputed[~observed, target] = mean + centred[~observed] @ coefficients
    return imputed


def make_indexed_df(spark, values, names):
    schema = ", ".join(["id long", *(f"{name} double" for name in names)])
    return create_small_table(
        spark, [(k, *row) for k, row in enumerate(values)], schema
    )


def test_regression_on_applications_matches_brute_force(spark, small):
    rows = sorted(
        read_rows(small, "application_train"), key=lambda row: row["sk_id_curr"]
    )
    values = np.array(
        [[row[column] for column in RELATED_COLUMNS] for row in rows], dtype=float
    )
    result = np.array(collect_sorted(impute_iterative(spark, small)), dtype=float)
    np.testing.assert_allclose(
        result[:, 1:-1], regress_row_by_row(values, RELATED_COLUMNS), rtol=1e-8
    )
    np.testing.assert_array_equal(result[:, -1], (~np.isfinite(values)).sum(axis=1))


def test_multi_pass_regression_on_wide_table_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    values = (
        rng.normal(size=(300, 5)) @ rng.normal(size=(5, 30))
        + rng.normal(size=(300, 30))
        + np.arange(30)
    )
    values[rng.random(values.shape) < 0.2] = np.nan
    names = [f"c{index}" for index in range(30)]
    result = np.array(
        collect_sorted(
            impute_by_regression(
                make_indexed_df(spark, values.tolist(), names), names, sweeps=3
            )
        )
    )
    np.testing.assert_allclose(
        result[:, 1:-1], regress_row_by_row(values, names, sweeps=3), rtol=1e-8
    )


def standardised_applications(data_dir, columns):
    """Return train and test rows sorted by ID, their cleaned values, and the training means and standard deviations."""
    train, test = (
        read_rows(data_dir, f"application_{split}") for split in ("train", "test")
    )
    train, test = (
        sorted(rows, key=lambda row: row["sk_id_curr"]) for rows in (train, test)
    )
    values = np.ma.masked_invalid(
        np.array([[row[c] for c in columns] for row in train + test], dtype=float)
    )
    values = values.clip(-1e10, 1e10)
    means = values[: len(train)].mean(axis=0).filled(np.nan)
    return (
        train,
        test,
        values,
        means,
        (values[: len(train)] - means).filled(0).std(axis=0),
    )


def test_saved_ridge_imputer_fills_new_applications(spark, small, store):
    columns = [
        *APPLICATION_NUMERIC_COLUMNS[:14],
        *RELATED_COLUMNS[:3],
        "flag_document_21",
        "nonlivingapartments_medi",
    ]
    train, test, values, means, stddevs = standardised_applications(small, columns)
    missing = values.mask
    is_train = np.arange(len(values)) < len(train)
    z = ((values - means) / np.where(stddevs >= 1e-9, stddevs, np.inf)).filled(0)
    active = np.flatnonzero(stddevs >= 1e-9)
    for target in (
        sorted(active, key=lambda c: (missing[is_train, c].sum(), columns[c])) * 2
    ):
        design = np.insert(z[:, active[active != target]], 0, 1, axis=1)
        observed = is_train & ~missing[:, target]
        penalty = np.diag(np.arange(design.shape[1]) > 0)
        coefficients = np.linalg.solve(
            design[observed].T @ design[observed] + penalty,
            design[observed].T @ z[observed, target],
        )
        z[missing[:, target], target] = design[missing[:, target]] @ coefficients

    result = (
        impute_iterative_apply(spark, small, store.location, columns=columns, sweeps=2)
        .toArrow()
        .to_pandas()
    )
    wide = result.pivot(index="sk_id_curr", columns="feature")
    expected = np.where(missing | np.isnan(means), means + z * stddevs, values.data)[
        ~is_train
    ]
    np.testing.assert_allclose(
        wide.feature_value[columns], expected, rtol=1e-7, atol=1e-7
    )
    np.testing.assert_array_equal(
        wide.imputed[columns], missing[~is_train] & ~np.isnan(means)
    )
    assert store.read_table("filled_applications").count() == len(test)


def test_saved_knn_imputer_fills_new_applications(spark, awkward, store):
    train, test, values, means, stddevs = standardised_applications(
        awkward, SIMILARITY_COLUMNS
    )
    points = ((values - means) / stddevs).filled(0)
    expected = []
    for row, point in zip(test, points[len(train) :]):
        by_distance = (
            ((points[: len(train)] - point) ** 2).sum(axis=1).argsort(kind="stable")
        )
        for column in APPLICATION_STRING_COLUMNS:
            votes = Counter(
                [
                    train[donor][column]
                    for donor in by_distance
                    if train[donor][column] is not None
                ][:5]
            )
            mode = min(votes, key=lambda value: (-votes[value], value))
            is_missing = row[column] is None
            expected.append(
                (
                    row["sk_id_curr"],
                    column,
                    mode if is_missing else row[column],
                    is_missing,
                )
            )
    assert collect_sorted(impute_knn_apply(spark, awkward, store.location)) == sorted(
        expected
    )
    assert store.read_table("filled_applications").count() == len(test)


def test_oversized_cells_are_subdivided_and_knn_stays_exact(spark):
    rng, axes = np.random.default_rng(6), ["x", "y"]
    points = rng.normal(size=(1200, 2))
    queries = rng.normal(size=(60, 2))
    donors_df = make_indexed_df(spark, points.tolist(), axes).selectExpr(
        *axes, "id AS key", "id AS value"
    )
    partitioner, assigned_df = SpatialPartitioner.around(
        donors_df, axes, np.ones(2), per_cell=20, fan_out=6
    )
    cell_sizes = [size for _, size in assigned_df.groupBy("cell").count().collect()]
    assert (
        partitioner.deeper
        and sum(cell_sizes) == len(points)
        and max(cell_sizes) <= CELL_OVERFLOW_FACTOR * 20
    )

    neighbours_df = find_nearest_neighbours(
        make_indexed_df(spark, queries.tolist(), axes),
        donors_df,
        axes,
        [1, 1],
        3,
        20,
        fan_out=6,
    )
    nearest_three = (
        ((queries[:, None] - points) ** 2).sum(axis=2).argsort(axis=1)[:, :3]
    )
    assert collect_sorted(neighbours_df.drop("value")) == sorted(
        (*query, key) for query, keys in zip(queries, nearest_three) for key in keys
    )


def test_regression_with_collinear_constant_and_empty_columns(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 60))
    values = np.column_stack(
        [
            a,
            1000 * a + 5,
            np.full(60, 0.1),
            np.full(60, np.nan),
            a + b,
            b + rng.normal(size=60),
        ]
    )
    values[:9, 4], values[6:20, 5] = np.inf, np.nan
    # These rows break the collinearity of the observed rows, so only the minimum-norm solution matches.
    values[6:9, 1] += 700
    names = list("abcdef")
    result = np.array(
        collect_sorted(
            impute_by_regression(make_indexed_df(spark, values.tolist(), names), names)
        ),
        dtype=float,
    )
    np.testing.assert_allclose(
        result[:, 1:-1], regress_row_by_row(values, names), rtol=1e-6
    )


@pytest.mark.parametrize(
    "values, expected",
    [([], []), ([[None]], [(0, None, 0)]), ([[4], [None]], [(0, 4, 0), (1, 4, 1)])],
)
def test_regression_without_predictors(spark, values, expected):
    assert (
        collect_sorted(
            impute_by_regression(make_indexed_df(spark, values, ["a"]), ["a"])
        )
        == expected
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_points=st.integers(1, 900),
    k=st.integers(1, 7),
    steps=st.sampled_from([1, 4, 999]),
)
def test_knn_within_cell_matches_brute_force(seed, n_points, k, steps):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, steps, (n_points, 3)).astype(float)
    queries = rng.integers(-1, steps + 1, (50, 3)).astype(float)
    scales = rng.choice([0.1, 1, 1], 3)
    distances = (((queries[:, None] - points) * scales) ** 2).sum(axis=2)
    _, neighbour_indices = find_k_nearest(points, queries, scales, k)
    np.testing.assert_array_equal(
        neighbour_indices, distances.argsort(axis=1, kind="stable")[:, :k]
    )


def test_neighbour_means_are_exact_across_cells_with_duplicates_and_outliers(
    spark, many_partitions
):
    rng = np.random.default_rng(5)
    values = np.column_stack(
        [
            rng.random(1500),
            rng.normal(size=1500),
            rng.integers(0, 9, 1500),
            np.full(1500, 3.0),
        ]
    )
    values[::3, 1:3] = 0.25, 4
    values[1:40:3, 1] *= 40
    values[2:60:3, 1] = np.inf
    values[rng.random(1500) < 0.3, 0] = np.nan
    # Create a cluster of distinct query points far from all donors and too large for a single task.
    values[-500:, 0], values[-500:, 1:3] = np.nan, rng.normal(200, size=(500, 2))

    points = np.where(np.isfinite(values[:, 1:3]), values[:, 1:3], np.nan)
    points = np.where(np.isnan(points), np.nanmean(points, axis=0), points)
    donors = np.flatnonzero(~np.isnan(values[:, 0]))
    expected = values[:, 0].copy()
    for query_index in np.flatnonzero(np.isnan(expected)):
        distances = (
            ((points[donors] - points[query_index]) / points.std(axis=0)) ** 2
        ).sum(axis=1)
        expected[query_index] = values[
            donors[distances.argsort(kind="stable")[:5]], 0
        ].mean()

    df = make_indexed_df(spark, values.tolist(), ["score", "x", "y", "constant"])
    result = collect_sorted(
        impute_by_neighbour_mean(
            df, "id", "score", ["x", "y", "constant"], donors_per_cell=16
        )
    )
    np.testing.assert_allclose([score for _, _, score in result], expected)
    assert [imputed for _, imputed, _ in result] == np.isnan(values[:, 0]).tolist()


@pytest.mark.parametrize(
    "values, filled",
    [
        ([[None, 1], [None, 2]], None),
        ([[None, 1], [2, 5], [4, 9]], 3),
        ([[None, None]] + [[k, None] for k in range(9)], 2),
    ],
    ids=["no_donor", "two_donors", "nothing_to_compare"],
)
def test_neighbour_means_with_few_donors(spark, values, filled):
    df = make_indexed_df(spark, values, ["score", "x"])
    assert collect_sorted(impute_by_neighbour_mean(df, "id", "score", ["x"]))[0] == (
        0,
        True,
        filled,
    )


def test_neighbour_votes_are_exact_with_ties_and_skewed_blocking_key(
    spark, many_partitions
):
    rng = np.random.default_rng(8)
    jobs = [None, None, "a", "b", "B"]
    ages = [*range(60), *[30] * 30, None, math.inf]
    people = [
        (
            key,
            rng.choice(jobs),
            rng.choice([None, "x", "y"], p=[0.8, 0.19, 0.01]),
            rng.choice(ages),
        )
        for key in range(600)
    ]

    def brute_force_vote(key, job, block, age):
        if job is not None or age in (None, math.inf):
            return key, job, 0
        donors = [
            (abs(a - age), k, j)
            for k, j, b, a in people
            if j and b == block and a not in (None, math.inf)
        ]
        votes = Counter(job for _, _, job in sorted(donors)[:5])
        return (
            key,
            min(votes, key=lambda job: (-votes[job], job), default=None),
            votes.total(),
        )

    df = create_small_table(
        spark, people, "id long, job string, block string, age double"
    )
    assert collect_sorted(
        impute_by_neighbour_vote(df, "id", "job", "age", ["block"])
    ) == [brute_force_vote(*person) for person in people]
