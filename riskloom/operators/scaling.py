"""Cleaning, mean imputation and standardisation of a feature matrix, fitted in one pass."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row

from riskloom.functions import sql
from riskloom.functions.numeric import LOWER_BOUND, UPPER_BOUND, clip, is_finite
from riskloom.operators.aggregate import aggregate
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.packed_matrix import split_batches
from riskloom.operators.reshape import all_slots, complete, slot_name, with_columns

# Smaller standard deviations are floating-point noise, which scaling would amplify into a spurious feature.
MIN_DEVIATION = 1e-9

_MOMENTS = ["n_rows", "n_values", "mean", "variance", "low", "high"]
_POOLED_FEATURES = 128


def feature_moments(matrix: FeatureMatrix, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, mean, variance, min and max of the clipped values per group and ``slot``."""
    cells = matrix.cells(*by).selectExpr(
        *by, "slot", "value AS raw", f"{clip('value')} AS value"
    )
    moments = {
        "n_rows": "count(1)",
        "n_values": "count(value)",
        "n_clipped": "count_if(value != raw)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
        "low": "min(value)",
        "high": "max(value)",
    }
    return aggregate(cells, [*by, "slot"], moments)


@dataclass(frozen=True)
class Scaler:
    """Standardises features by their mean and their population standard deviation after mean imputation.

    Values are clipped, then scaled to ``(value - mean) / std``. Missing values and constant features map to
    exactly 0. Features that were entirely missing during fitting have no statistics and are dropped.
    """

    names: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]

    @classmethod
    def fit(cls, matrix: FeatureMatrix) -> Self:
        """Fit a scaler on all rows."""
        moments = (
            _aggregate_partition_moments(matrix)
            if matrix.is_packed
            else feature_moments(matrix)
        )
        return cls.from_moments(matrix.names, moments.collect())

    @classmethod
    def fit_outside_folds(
        cls, matrix: FeatureMatrix, fold_col: str, n_folds: int
    ) -> list[Self]:
        """Fit one scaler per fold on all other folds, sharing one pass across folds."""
        moments = feature_moments(matrix, [fold_col]).collect()
        return [
            cls.from_moments(matrix.names, (m for m in moments if m[fold_col] != k))
            for k in range(n_folds)
        ]

    @classmethod
    def from_moments(cls, names: Sequence[str], moments: Iterable[Row]) -> Self:
        """Build a scaler by merging ``feature_moments`` rows per feature."""
        partials: list[list[Row]] = [[] for _ in names]
        for row in moments:
            partials[row.slot].append(row)
        stats = [_pool_moments(feature_partials) for feature_partials in partials]
        return cls(list(names), [mean for mean, _ in stats], [std for _, std in stats])

    @property
    def kept(self) -> list[str]:
        """The features that ``transform`` returns."""
        return [name for name, mean in zip(self.names, self.means) if mean is not None]

    @property
    def dropped(self) -> list[str]:
        """The features that were entirely missing during fitting."""
        return [name for name, mean in zip(self.names, self.means) if mean is None]

    def select(self, names: Sequence[str]) -> Self:
        """Return a scaler for exactly these features. Dropped or unseen features always map to 0."""
        fitted = {
            n: (mean, std)
            for n, mean, std in zip(self.names, self.means, self.deviations)
            if mean is not None
        }
        selected = [fitted.get(name, (0.0, 0.0)) for name in names]
        return type(self)(
            list(names), [mean for mean, _ in selected], [std for _, std in selected]
        )

    def transform(self, matrix: FeatureMatrix, *, fill: bool = True) -> FeatureMatrix:
        """Standardise a matrix. Features are matched by name, and absent ones are treated as missing.

        If ``fill`` is false, missing values stay null.
        """
        scaler = self.select(self.kept)
        source_slots = sql.array(map(str, matrix.slots(scaler.names)), "int")
        value = f"get({FEATURES}, source)"
        standardised = (
            scaler.standardised(value)
            if fill
            else f"if({is_finite(value)}, {scaler.standardised(value)}, NULL)"
        )
        df = matrix.with_features(
            f"transform({source_slots}, (source, slot) -> {standardised})", scaler.names
        ).rows
        return (
            _StandardisedMatrix(df, scaler.names, matrix, scaler)
            if fill
            else FeatureMatrix(df, scaler.names)
        )

    def restore(self, standardised: FeatureMatrix) -> FeatureMatrix:
        """Inverse-transform a standardised matrix to its original units."""
        scaler = self.select(standardised.names)
        value = f"{sql.numbers(scaler.means)}[slot] + {sql.numbers(scaler.deviations)}[slot] * z"
        return standardised.with_features(
            f"transform({FEATURES}, (z, slot) -> {value})", scaler.names
        )

    def describe(self, moments: DataFrame) -> DataFrame:
        """Summarise each feature's statistics and z-score range, given the ``feature_moments`` used for fitting."""
        moments = complete(
            moments,
            all_slots(moments.sparkSession, self.names),
            ["n_rows", "n_values", "n_clipped"],
        )
        return moments.selectExpr(
            f"{slot_name(self.names)} AS feature",
            "n_rows",
            "n_rows - n_values AS n_missing",
            "n_clipped",
            f"{sql.numbers(self.means)}[slot] AS mean",
            f"{sql.numbers(self.deviations)}[slot] AS std",
            "n_values = 0 AS dropped",
            f"if(n_values > 0, {self.standardised('low')}, NULL) AS z_min",
            f"if(n_values > 0, {self.standardised('high')}, NULL) AS z_max",
        )

    def to_document(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return {
            "names": self.names,
            "means": self.means,
            "deviations": self.deviations,
            "dropped": self.dropped,
        }

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Load a scaler from the output of ``to_document``."""
        return cls(document["names"], document["means"], document["deviations"])

    def standardised(self, value: str) -> str:
        """Build a SQL expression for the z-score of ``value``, using the statistics of the feature at ``slot``."""
        mean = f"{sql.numbers(self.means)}[slot]"
        std = f"{sql.numbers(self.deviations)}[slot]"
        return f"coalesce(try_divide({clip(value)} - {mean}, {std}), 0D)"


@dataclass(frozen=True)
class _StandardisedMatrix(FeatureMatrix):
    """Standardises values after exploding them, which supports codegen, unlike higher-order array functions."""

    raw: FeatureMatrix
    scaler: Scaler

    @property
    def is_packed(self) -> bool:
        """Whether the values are cheaper to read in Python tasks than in SQL."""
        return self.raw.is_packed

    def where(self, condition: Column | str) -> FeatureMatrix:
        """Filter rows by a condition on the non-feature columns."""
        return replace(
            self, rows=self.rows.where(condition), raw=self.raw.where(condition)
        )

    def for_tasks(self) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
        """Return the raw rows and a function that standardises a batch within a task, matching the SQL results."""
        (df, decode_raw), slots = self.raw.for_tasks(), np.array(
            self.raw.slots(self.names), int
        )
        means = np.array(self.scaler.means, float)
        stds = np.array(self.scaler.deviations, float)
        has_variance = (slots >= 0) & (stds != 0)

        def standardise(batch: pa.Array) -> np.ndarray:
            values = decode_raw(batch).take(slots, axis=1)
            valid_mask = np.isfinite(values) & has_variance
            values.clip(LOWER_BOUND, UPPER_BOUND, out=values)
            values -= means
            values /= np.where(has_variance, stds, 1)
            return np.where(valid_mask, values, 0)

        if self.is_packed:
            return df, standardise
        all_missing = f"array_repeat(double(NULL), {len(self.raw.names)})"
        return (
            with_columns(df, {FEATURES: f"coalesce({FEATURES}, {all_missing})"}),
            standardise,
        )

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the given features without standardising the others."""
        return (
            self.scaler.select(names).transform(self.raw)
            if set(names) <= set(self.names)
            else super().select(names)
        )

    def cells(self, *passthrough: str) -> DataFrame:
        """Unpivot the features into rows of the ``passthrough`` expressions, ``slot`` and ``value``."""
        if not set(self.names) <= set(self.raw.names):
            return super().cells(*passthrough)
        target_slots = sql.array(map(str, self.slots(self.raw.names)), "int")
        cells = with_columns(
            self.raw.cells(*passthrough), {"slot": f"{target_slots}[slot]"}
        ).where("slot >= 0")
        return with_columns(cells, {"value": self.scaler.standardised("value")})


def _aggregate_partition_moments(matrix: FeatureMatrix) -> DataFrame:
    """Compute the ``feature_moments`` a scaler needs by aggregating per partition, then shuffling by feature to merge.

    Values are processed in order with Welford's algorithm. This matches the rounding of the SQL aggregates, so a
    value exactly on a tree's split threshold takes the same branch with either implementation.
    """
    (df, decode), width = matrix.for_tasks(), len(matrix.names)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = _init_accumulator(width)
        for batch in split_batches(batches, width):
            _update_accumulator(acc, decode(batch[FEATURES]))
        yield pa.record_batch(
            {
                "slot": np.arange(width),
                "sums": pa.array(acc.T.tolist(), pa.list_(pa.float64())),
            }
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        partials, slots = partials.sort_by(
            [("task", "ascending"), ("slot", "ascending")]
        ), np.unique(partials["slot"])
        by_task = (
            np.array(partials["sums"].to_pylist())
            .T.reshape(-1, len(partials) // len(slots), len(slots))
            .swapaxes(0, 1)
        )
        n_rows, n_values, total, _, m2, low, high = reduce(
            _merge_accumulators, by_task, _init_accumulator(len(slots))
        )
        moments = [
            n_rows,
            n_values,
            total / n_values.clip(1),
            m2 / n_values.clip(1),
            low,
            high,
        ]
        return pa.table([slots, *moments], ["slot", *_MOMENTS])

    partials_df = df.select(FEATURES).mapInArrow(
        aggregate_partition, "slot long, sums array<double>"
    )
    partials_df = partials_df.selectExpr(
        "*", "spark_partition_id() AS task", f"slot DIV {_POOLED_FEATURES} AS band"
    )
    return partials_df.groupBy("band").applyInArrow(
        merge_partials,
        ", ".join(["slot long", *(f"{name} double" for name in _MOMENTS)]),
    )


def _init_accumulator(width: int) -> np.ndarray:
    """Initialise each feature's row count, value count, sum, mean, sum of squared deviations (M2), min and max."""
    return np.array([0, 0, 0, 0, 0, np.inf, -np.inf])[:, None].repeat(width, axis=1)


def _update_accumulator(acc: np.ndarray, values: np.ndarray) -> None:
    n_rows, n_values, total, mean, m2, low, high = acc
    finite_mask = np.isfinite(values)
    values = np.where(finite_mask, values.clip(LOWER_BOUND, UPPER_BOUND), np.nan)
    low[:], high[:] = np.fmin(low, np.fmin.reduce(values)), np.fmax(
        high, np.fmax.reduce(values)
    )
    values[~finite_mask] = 0
    for row, row_mask in zip(values, finite_mask.astype(float)):
        n_values += row_mask
        total += row
        delta = (row - mean) * row_mask
        delta_n = delta / np.maximum(n_values, 1)
        mean += delta_n
        m2 += delta * (delta - delta_n)
    n_rows += len(values)


def _merge_accumulators(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    (_, n_a, _, mean_a, *_), (_, n_b, _, mean_b, *_) = one, other
    n_rows, n_values, total, _, m2 = one[:5] + other[:5]
    delta = mean_b - mean_a
    delta_n = delta / n_values.clip(1)
    mean = mean_a + delta_n * n_b
    m2 = m2 + delta * delta_n * n_a * n_b
    return np.array(
        [
            n_rows,
            n_values,
            total,
            mean,
            m2,
            np.fmin(one[5], other[5]),
            np.fmax(one[6], other[6]),
        ]
    )


def _pool_moments(partials: Sequence[Row]) -> tuple[float | None, float | None]:
    """Return the mean and standard deviation across groups. Imputed values add to the row count but not to M2."""
    non_empty = [partial for partial in partials if partial.n_values]
    if not non_empty:
        return None, None
    low = min(partial.low for partial in non_empty)
    high = max(partial.high for partial in non_empty)
    if low == high:
        return low, 0.0
    mean = math.fsum(partial.n_values * partial.mean for partial in non_empty) / sum(
        partial.n_values for partial in non_empty
    )
    m2 = math.fsum(
        partial.n_values * (partial.variance + (partial.mean - mean) ** 2)
        for partial in non_empty
    )
    std = math.sqrt(m2 / sum(partial.n_rows for partial in partials))
    return mean, std if std >= MIN_DEVIATION else 0.0
