"""Compare sketch estimates with exact values, using enough rows that the sketches must discard most of them."""

import numpy as np
import pyarrow as pa
import pytest
from riskloom.plans import drift, evaluation
from tests.helpers import read_rows

N_ROWS = 60_000


@pytest.fixture(scope="module")
def sides():
    rng = np.random.default_rng(4)

    def generate_sample(shift):
        outliers = rng.normal(size=N_ROWS)
        outliers[: 1 + 4 * shift] = 2.5e10 / (1 + 4 * shift)
        return {
            "shifted": rng.normal(0.15 * shift, size=N_ROWS),
            "wider": rng.normal(1e9, 1 + shift, N_ROWS),
            "heavy_tails": rng.standard_cauchy(N_ROWS),
            "outliers": outliers,
            "tied": np.where(
                rng.random(N_ROWS) < 0.6 + 0.1 * shift,
                0,
                rng.exponential(size=N_ROWS).round(1),
            ),
            "gaps": rng.choice([np.nan, np.inf, -0.0, 0.0, 1 + shift], N_ROWS),
            "constant": np.full(N_ROWS, 7.0 + shift),
            "one_sided": np.full(N_ROWS, np.nan if shift else 1.0),
        }

    return generate_sample(0), generate_sample(1)


def finite_sorted(values):
    values = np.array(values, dtype=float)
    return np.sort(values[np.isfinite(values)])


def check_distances(row, reference, current):
    reference = finite_sorted(reference)
    current = finite_sorted(current)
    assert (row.n_ref, row.n_cur) == (len(reference), len(current))
    if not (row.n_ref and row.n_cur):
        assert (row.ks_statistic, row.score, row.drifted) == (None, None, None)
        return
    support = np.union1d(reference, current)
    cdf_diffs = np.abs(
        reference.searchsorted(support, "right") / row.n_ref
        - current.searchsorted(support, "right") / row.n_cur
    )
    score = cdf_diffs[:-1] @ np.diff(support) / max(reference.std(), 0.001)
    assert abs(row.ks_statistic - cdf_diffs.max()) <= 0.01
    assert abs(row.score - score) <= 0.015 + 0.005 * score


def check_auc(row, negatives, positives):
    negatives = finite_sorted(negatives)
    positives = finite_sorted(positives)
    assert row[1:3] == (len(positives), len(negatives))
    if not (len(positives) and len(negatives)):
        assert row.auc is None
        return
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    assert abs(row.auc - doubled_ranks.mean() / 2 / len(negatives)) <= 0.005


def check_profile(row, raw_values):
    values = finite_sorted(raw_values)
    assert (row.n_values, row.n_missing) == (len(values), len(raw_values) - len(values))
    if not len(values):
        assert row.n_distinct == 0 and row.q2 is None and row.mean is None
        return
    assert (row.min_value, row.max_value, row.mean) == pytest.approx(
        (values[0], values[-1], values.mean())
    )
    assert abs(row.n_distinct - len(set(values))) <= max(2, 0.05 * len(set(values)))
    for rank, quartile in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
        assert (
            quartile in values
            and (values < quartile).mean()
            <= rank + 0.01
            <= (values <= quartile).mean() + 0.02
        )


def test_approx_drift_distance_is_within_tolerance(spark, small):
    tables = [
        read_rows(small, name) for name in ("application_train", "application_test")
    ]
    result = drift.drift_distance_approx(spark, small).collect()
    assert len(result) == 104
    for row in result:
        check_distances(
            row,
            *([record[row.column_name] for record in records] for records in tables),
        )


def test_approx_roc_auc_is_within_tolerance(spark, awkward):
    records = read_rows(awkward, "application_train")
    result = evaluation.roc_auc_approx(spark, awkward).collect()
    assert len(result) == 104
    for row in result:
        check_auc(
            row,
            *(
                [
                    record[row.column_name]
                    for record in records
                    if record["target"] == label
                ]
                for label in (0, 1)
            ),
        )
