"""Tests that fitting on a packed matrix avoids per-cell conversion and matches the unpacked result."""

from dataclasses import replace

import numpy as np
import pytest
from riskloom.operators.packed_matrix import PackedMatrix
from riskloom.operators.scaling import Scaler
from tests.helpers import as_arrays, make_feature_matrix


@pytest.fixture(scope="module")
def plain(spark):
    """Synthetic high- and low-cardinality, constant and all-null features, with edge cases in the first column."""
    rng = np.random.default_rng(8)
    values = rng.integers([900, 900, 900, 2, 2, 3, 7, 1], size=(400, 8)) / 7
    rows = [[*row, None] for row in values.tolist()]
    for row, edge_value in zip(
        rows, [None, float("nan"), float("inf"), float("-inf"), 3e12, -0.0] * 3
    ):
        row[0] = edge_value
    return make_feature_matrix(
        spark, rows, values[:, 1] + 200 * values[:, 3] + 30 * rng.normal(size=400) > 90
    )


@pytest.fixture(scope="module")
def packed(plain):
    return PackedMatrix.store(replace(plain, rows=plain.rows.repartition(3)))


def test_packed_matrix_preserves_values_without_array_columns(plain, packed):
    df, to_values = packed.where("sk_id_curr != 7").for_tasks()
    assert "array" not in df.schema.simpleString()
    batch = df.toArrow().sort_by("sk_id_curr")["features"].combine_chunks()
    np.testing.assert_array_equal(
        to_values(batch[2:]), as_arrays(plain.where("sk_id_curr != 7"))[0][2:]
    )
    np.testing.assert_array_equal(as_arrays(packed)[0], as_arrays(plain)[0])


def test_scaler_fits_packed_matrix_without_exploding_cells(plain, packed, monkeypatch):
    expected = Scaler.fit(plain)
    monkeypatch.setattr(PackedMatrix, "cells", None)
    actual = Scaler.fit(packed)
    assert actual.dropped == expected.dropped == ["x8"] and actual.deviations[7] == 0
    assert actual.means[:8] == pytest.approx(expected.means[:8], rel=1e-12)
    assert actual.deviations[:8] == pytest.approx(expected.deviations[:8], rel=1e-12)
    assert Scaler.fit(packed.where("sk_id_curr < 0")).kept == []
