import math

import numpy as np
import pytest

from riskloom.operators import drift
from riskloom.operators.populations import Populations
from riskloom.operators.reshape import create_small_table
from riskloom.plans import drift as jobs
from riskloom.sources.schemas import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
)
from riskloom.sources.tables import read_table
from tests.helpers import collect_sorted


def numbers(spark, reference, current):
    dfs = (
        create_small_table(spark, zip(values), "x double")
        for values in (reference, current)
    )
    return Populations.of_tables(*dfs, numbers=["x"])


def make_categorical_populations(spark, reference, current):
    dfs = (
        create_small_table(spark, zip(values), "x string")
        for values in (reference, current)
    )
    return Populations.of_tables(*dfs, texts=["x"])


def test_compare_distributions_measures_unit_shift(spark):
    row = drift.compare_distributions(
        numbers(spark, [0, 1, 2, 3, None, math.inf], [1, 2, 3, 4, math.nan])
    ).first()
    assert (row.n_ref, row.n_cur, row.n_distinct, row.distance, row.ks) == (
        4,
        4,
        5,
        1,
        0.25,
    )
    assert row.distance / row.deviation == pytest.approx(0.894427, abs=1e-6)


def test_wasserstein_distance_matches_numpy_across_range_partitions(
    spark, many_partitions
):
    rng = np.random.default_rng(2)
    reference = rng.normal(size=4000)
    current = rng.standard_t(2, size=4000).round(2)
    row = drift.compare_distributions(numbers(spark, reference, current)).first()
    assert row.distance == pytest.approx(
        np.abs(np.sort(reference) - np.sort(current)).mean()
    )
    assert row.deviation == pytest.approx(reference.std())


@pytest.mark.parametrize(
    "reference, current, expected", [("aab", "aaaabb", 0), ("ab", "cd", 0.832555)]
)
def test_jensen_shannon_for_identical_and_disjoint_distributions(
    spark, reference, current, expected
):
    row = drift.compare_shares(
        make_categorical_populations(spark, reference, current)
    ).first()
    assert row.jensen_shannon == pytest.approx(expected, abs=1e-6)


def test_chi_square(spark):
    row = drift.compare_shares(
        make_categorical_populations(spark, "abc" * 20, "abbccc" * 5)
    ).first()
    assert (row.chi_square, row.chi_square_p) == pytest.approx((5, 0.082085))


def test_unseen_category_gives_zero_p_value(spark):
    row = drift.compare_shares(
        make_categorical_populations(spark, "abab", "abcc")
    ).first()
    assert (row.chi_square, row.chi_square_p, row.n_unseen) == (None, 0, 2)


def test_two_proportion_z_test(spark):
    row = drift.compare_shares(
        make_categorical_populations(spark, "ny" * 50, "n" * 30 + "y" * 70)
    ).first()
    assert (row.greatest_value_trend * row.abs_z, row.z_p) == pytest.approx(
        (2.886751, 0.003892)
    )


@pytest.mark.parametrize(
    "n_ref, n_values, expected",
    [
        (1001, 6, "wasserstein"),
        (1001, 5, "jensen_shannon"),
        (1000, 6, "ks"),
        (1000, 3, "chi_square"),
        (1000, 2, "z_test"),
    ],
)
def test_drift_test_selection_at_thresholds(spark, n_ref, n_values, expected):
    counts_df = drift.count_values(
        numbers(spark, [k % n_values for k in range(n_ref)], [0])
    )
    assert counts_df.selectExpr(drift.DEFAULT_RULES.test_name).first()[0] == expected


def test_all_null_population_gives_null_drift_result(spark):
    assert collect_sorted(drift.report(numbers(spark, [1, 2], [None]))) == [
        ("x", 2, 0, None, None, None, 0, False)
    ]


def test_identical_tables_have_no_drift(spark, awkward):
    df = read_table(spark, awkward, "application_train")
    report = drift.report(
        Populations.of_tables(
            df, df, APPLICATION_NUMERIC_COLUMNS, APPLICATION_STRING_COLUMNS
        )
    ).collect()
    assert len(report) == 120 and {
        (row.score, row.drift_share) for row in report if row.test_name
    } == {(1, 0)}


def test_histograms_assign_maximum_to_last_bin_and_constant_to_first(spark):
    assert collect_sorted(drift.compute_histograms(numbers(spark, [0, 3], [3]), 3)) == [
        ("x", 0, 0, 3, 1, 0),
        ("x", 1, 0, 3, 0, 0),
        ("x", 2, 0, 3, 1, 1),
    ]
    assert collect_sorted(drift.compute_histograms(numbers(spark, [5, 5], []))) == [
        ("x", 0, 5, 5, 2, 0)
    ]


def test_compares_per_segment_and_skips_unmatched_segments(spark):
    reference_df = create_small_table(
        spark,
        [("s", "a"), ("t", "a"), ("only", "a"), (None, "a")],
        "segment string, x string",
    )
    current_df = create_small_table(
        spark, [("s", "a"), ("t", "b"), (None, "b")], "segment string, x string"
    )
    metrics_df = drift.compare_shares(
        Populations.of_tables(reference_df, current_df, texts=["x"], by=["segment"])
    )
    assert collect_sorted(metrics_df.select("segment", "n_unseen")) == [
        ("s", 0),
        ("t", 1),
    ]


def test_drift_job_increments_run_id_and_preserves_previous_run(spark, tiny, store):
    report = jobs.drift_job(spark, tiny, store.location).collect()
    first_version = store.run(1).current("report")
    jobs.drift_job(spark, tiny, store.location, seed=1)

    assert store.run(1).current("report") == first_version
    verdicts = collect_sorted(
        store.read_runs("verdict").select("run_id", "n_features", "n_drifted")
    )
    assert [run_id for run_id, _, _ in verdicts] == [1, 2]
    assert verdicts[0] == (1, len(report), sum(row.drifted for row in report))
    counts_df = (
        store.run(1)
        .read_table("distributions")
        .groupBy("feature")
        .sum("n_ref", "n_cur")
    )
    assert collect_sorted(counts_df) == sorted(
        (row.feature, row.n_ref, row.n_cur) for row in report
    )
