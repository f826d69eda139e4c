"""Iterative imputation: regress each column on the others in turn and fill its missing values with the predictions.

A naive implementation scans the table once per column per sweep. However, a regression needs only means and
covariances, and its effect on the moments of the imputed rows has a closed form. Each pass therefore computes moments
per missingness pattern of the next few columns, and fits those columns' regressions on these small matrices. A pass
covers as many columns as fit within a fixed size limit; for a dozen columns, one pass covers all sweeps.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.aggregate import aggregate
from riskloom.operators.blocks import (
    CompressedArray,
    cache_blocks,
    pack_rows,
    compute_task_count,
)
from riskloom.operators.matrix import FEATURES, FeatureMatrix, to_numpy
from riskloom.operators.reshape import evaluate_once, with_columns
from riskloom.runtime import distribute_package

# Maximum number of covariance entries collected per pass (32 MB). At least two matrices are always allowed.
MAX_MOMENTS = 4_000_000

# Correlation matrix eigenvalues below this are treated as 0 up to rounding error: the columns are collinear.
_COLLINEARITY_TOLERANCE = 1e-11
_PATTERN_BITS = 62

# Blocks and tasks need many rows per pattern to amortise the cost of updating and sending its covariance matrix.
BLOCK_CELLS = 4_000_000
_MAX_TASK_BLOCKS = 32

# Cells imputed per chunk, sized to stay in the CPU cache across all steps.
_REPLAY_CELLS = 131_072
_MAX_STEPS_PER_BATCH = 16


class RegressionStep(NamedTuple):
    """A linear model that imputes the column at index ``target`` from the rest of the row."""

    target: int
    intercept: float
    slopes: list[float]


@dataclass(frozen=True)
class IterativeImputer:
    """Imputer that initialises missing values to column means, then refines them with a sequence of regressions.

    Columns that were entirely null during fitting are excluded.
    """

    names: Sequence[str]
    means: Sequence[float]
    steps: Sequence[RegressionStep]

    @classmethod
    def fit(
        cls,
        matrix: FeatureMatrix,
        sweeps: int = 10,
        ridge: float = 0.0,
        max_moments: int = MAX_MOMENTS,
    ) -> Self:
        """Fit the imputer on a matrix of finite values and nulls.

        Each sweep processes the columns by ascending null count, breaking ties by name. Each regression minimises the
        squared error on the rows where the column is observed, plus ``ridge`` times the squared slopes.
        """
        distribute_package(matrix.rows.sparkSession)
        agg_exprs = {
            "n_rows": "count(1)",
            "gaps": "count_if(value IS NULL)",
            "mean": "avg(value)",
        }
        column_stats = sorted(
            aggregate(matrix.cells(), ["slot"], agg_exprs)
            .where("mean IS NOT NULL")
            .collect()
        )
        names = [matrix.names[row.slot] for row in column_stats]
        means = [row.mean for row in column_stats]
        null_counts = [row.gaps for row in column_stats]
        schedule = (
            sorted(range(len(names)), key=lambda slot: (null_counts[slot], names[slot]))
            * sweeps
        )
        if not schedule:
            return cls(names, means, [])

        state = _init_state(matrix.select(names), means, column_stats[0].n_rows)
        steps = []
        n_applied = 0
        try:
            while len(steps) < len(schedule):
                if len(steps) - n_applied >= len(names):
                    state, n_applied = _update_state(state, steps[n_applied:]), len(
                        steps
                    )
                targets, tracked = _next_targets(
                    schedule[len(steps) :], null_counts, max_moments // len(names) ** 2
                )
                patterns = _compute_pattern_moments(state, steps[n_applied:], tracked)
                steps += [patterns.regress(target, ridge) for target in targets]
        finally:
            state.unpersist()
        return cls(names, means, steps)

    def transform(self, matrix: FeatureMatrix) -> FeatureMatrix:
        """Select the fitted columns and impute their nulls. Each row is imputed independently."""
        spark = matrix.rows.sparkSession
        distribute_package(spark)
        imputer_bc = spark.sparkContext.broadcast(self)

        @arrow_udf("array<double>")
        def impute_batch(batch: pa.Array) -> pa.Array:
            values = to_numpy(batch, len(imputer_bc.value.names))
            missing = np.isnan(values)
            return _to_arrow(
                _apply_steps(
                    np.where(missing, imputer_bc.value.means, values),
                    missing,
                    imputer_bc.value.steps,
                )
            )

        return matrix.select(self.names).with_column(
            FEATURES, evaluate_once(impute_batch(FEATURES))
        )

    def to_document(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return {"names": self.names, "means": self.means, "steps": self.steps}

    @classmethod
    def from_document(cls, document: dict) -> Self:
        """Restore an imputer from the output of ``to_document``."""
        return cls(
            document["names"],
            document["means"],
            [RegressionStep(*step) for step in document["steps"]],
        )


def impute_by_regression(
    df: DataFrame,
    columns: Sequence[str],
    sweeps: int = 10,
    max_moments: int = MAX_MOMENTS,
) -> DataFrame:
    """Impute null, NaN and infinite values in ``columns`` by least squares, and count them per row as ``n_filled``.

    A column with no finite values stays null.
    """
    cleaned_df = with_columns(
        df, {column: finite_or_null(sql.name(column)) for column in columns}
    )
    matrix = FeatureMatrix.of(
        cleaned_df,
        {column: sql.name(column) for column in columns},
        ["struct(*) AS row"],
    )
    imputer = IterativeImputer.fit(matrix, sweeps, max_moments=max_moments)
    input_exprs = {column: f"row.{sql.name(column)}" for column in df.columns}
    imputed_exprs = {
        column: f"{FEATURES}[{slot}]" for slot, column in enumerate(imputer.names)
    }
    null_flags = sql.array(
        (f"{input_exprs[column]} IS NULL" for column in imputed_exprs), "boolean"
    )
    output_exprs = (
        input_exprs
        | imputed_exprs
        | {"n_filled": f"size(array_remove({null_flags}, false))"}
    )
    return imputer.transform(matrix).rows.selectExpr(*sql.aliased(output_exprs))


@dataclass
class _MissingPatterns:
    """Bitmask, row count and current moments for each missingness pattern in the ``watched`` columns."""

    watched: list[int]
    bits: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def regress(self, target: int, ridge: float) -> RegressionStep:
        """Fit a regression on the rows where ``target`` is observed, and update the moments of the imputed rows."""
        missing = (
            self.bits
            & (1 << self.watched.index(target) if target in self.watched else 0)
            > 0
        )
        n_rows, mean, covariance = _pool_moments(
            self.sizes * ~missing, self.means, self.covariances
        )
        predictors = np.arange(len(mean)) != target
        slopes = np.zeros(len(mean))
        cov_xx = covariance[np.ix_(predictors, predictors)]
        cov_xy = covariance[predictors, target]
        if ridge:
            slopes[predictors] = np.linalg.solve(
                cov_xx + ridge / n_rows * np.eye(len(cov_xx)), cov_xy
            )
        else:
            slopes[predictors] = _solve_min_norm_slopes(
                cov_xx, cov_xy, mean[predictors]
            )
        intercept = mean[target] - slopes @ mean

        imputed_cov = self.covariances[missing] @ slopes
        imputed_cov[:, target] = imputed_cov @ slopes
        self.covariances[missing, target, :] = self.covariances[missing, :, target] = (
            imputed_cov
        )
        self.means[missing, target] = intercept + self.means[missing] @ slopes
        return RegressionStep(target, float(intercept), slopes.tolist())


def _next_targets(
    schedule: Sequence[int], null_counts: Sequence[int], max_patterns: int
) -> tuple[Sequence[int], list[int]]:
    """Return the longest schedule prefix guaranteed to fit the pattern limit, and its columns that contain nulls."""
    tracked, n_patterns = [], 1
    for position, target in enumerate(schedule):
        if null_counts[target] and target not in tracked:
            # A column splits each pattern at most once, and each split requires at least one null.
            n_patterns += min(n_patterns, null_counts[target])
            if n_patterns > max(max_patterns, 2) or len(tracked) == _PATTERN_BITS:
                return schedule[:position], tracked
            tracked.append(target)
    return schedule, tracked


def _init_state(matrix: FeatureMatrix, means: Sequence[float], n_rows: int) -> RDD:
    """Build the initial fit state: cached blocks of mean-imputed values and their missing-value masks."""
    (df, to_values), width = matrix.for_tasks(), len(means)

    def pack(batch: pa.RecordBatch) -> tuple[CompressedArray, CompressedArray]:
        missing = np.isnan(values := to_values(batch[FEATURES]))
        return CompressedArray.of(np.where(missing, means, values)), CompressedArray.of(
            missing
        )

    df = df.select(FEATURES)
    n_tasks = compute_task_count(
        df.sparkSession, n_rows * width, BLOCK_CELLS, _MAX_TASK_BLOCKS * BLOCK_CELLS
    )
    df = (
        df.coalesce(n_tasks)
        if df.rdd.getNumPartitions() >= n_tasks
        else df.repartition(n_tasks)
    )
    return pack_rows(df, math.ceil(BLOCK_CELLS / width), pack)


def _update_state(state: RDD, steps: Sequence[RegressionStep]) -> RDD:
    steps_bc = state.context.broadcast(steps)
    return cache_blocks(
        state.map(
            lambda block: (
                CompressedArray.of(_apply_steps_to_block(block, steps_bc.value)[0]),
                block[1],
            )
        ),
        replacing=state,
    )


def _compute_pattern_moments(
    state: RDD, steps: Sequence[RegressionStep], tracked: list[int]
) -> _MissingPatterns:
    """Compute per-pattern moments after applying ``steps``, aggregating within each partition before merging."""

    def aggregate_partition(
        blocks: Iterable[tuple[CompressedArray, CompressedArray]],
    ) -> Iterator[tuple[int, _Moments]]:
        by_pattern: dict[int, _Moments] = {}
        for values, missing in (
            _apply_steps_to_block(block, steps) for block in blocks
        ):
            bitmasks = missing[:, tracked] @ (1 << np.arange(len(tracked)))
            order = bitmasks.argsort(kind="stable")
            patterns, starts = np.unique(bitmasks[order], return_index=True)
            for pattern, row_indices in zip(
                patterns.tolist(), np.split(order, starts[1:])
            ):
                moments = _Moments.of(values[row_indices])
                by_pattern[pattern] = (
                    by_pattern[pattern].pooled_with(moments)
                    if pattern in by_pattern
                    else moments
                )
        return iter(by_pattern.items())

    moments_rdd = state.mapPartitions(aggregate_partition)
    n_tasks = state.getNumPartitions()
    if n_tasks > 1:
        moments_rdd = moments_rdd.reduceByKey(
            _Moments.pooled_with,
            math.ceil(n_tasks / 4),
            lambda bitmask: hash((bitmask,)),
        )
    bitmasks, moments = zip(*sorted(moments_rdd.collect()))
    moments_rdd.cleanShuffleDependencies()
    return _MissingPatterns(tracked, np.array(bitmasks), *map(np.array, zip(*moments)))


class _Moments(NamedTuple):
    size: float
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        centred = values - (mean := values.mean(axis=0))
        return cls(len(values), mean, centred.T @ centred / len(values))

    def pooled_with(self, other: Self) -> Self:
        size = self.size + other.size
        delta = other.mean - self.mean
        weight = self.size / size
        other_weight = other.size / size
        covariance = (
            weight * self.covariance
            + other_weight * other.covariance
            + np.outer(weight * other_weight * delta, delta)
        )
        return type(self)(size, self.mean + other_weight * delta, covariance)


def _pool_moments(
    sizes: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> _Moments:
    weights = sizes / sizes.sum()
    deltas = means - (mean := weights @ means)
    return _Moments(
        sizes.sum(),
        mean,
        np.tensordot(weights, covariances, 1) + deltas.T * weights @ deltas,
    )


def _apply_steps_to_block(
    block: tuple[CompressedArray, CompressedArray], steps: Sequence[RegressionStep]
) -> tuple[np.ndarray, np.ndarray]:
    values, missing = (compressed.unpack() for compressed in block)
    return _apply_steps(values, missing, steps), missing


def _apply_steps(
    values: np.ndarray, missing: np.ndarray, steps: Sequence[RegressionStep]
) -> np.ndarray:
    has_missing = missing.any(axis=0)
    chunk_size = _REPLAY_CELLS // max(values.shape[1], 1) + 1
    batches = _batch_steps([step for step in steps if has_missing[step.target]])
    for start in range(0, len(values), chunk_size):
        chunk = values[start : start + chunk_size].T
        chunk_missing = missing[start : start + chunk_size].T
        for targets, intercepts, other_slopes, target_slopes in batches:
            partial_preds = intercepts + other_slopes @ chunk
            current = chunk[targets]
            is_missing = chunk_missing[targets]
            for i, slopes in enumerate(target_slopes):
                current[i] = np.where(
                    is_missing[i], partial_preds[i] + slopes @ current, current[i]
                )
            chunk[targets] = current
    return values


def _batch_steps(steps: Sequence[RegressionStep]) -> list[tuple[np.ndarray, ...]]:
    """Batch consecutive steps with distinct targets as (targets, intercepts, non-target slopes, target slopes).

    Non-target columns do not change within a batch, so one matrix product gives their contribution to all predictions.
    """
    groups, batches = [], []
    for step in steps:
        if (
            not groups
            or len(groups[-1]) == _MAX_STEPS_PER_BATCH
            or step.target in groups[-1]
        ):
            groups.append({})
        groups[-1][step.target] = step
    for group in groups:
        targets, intercepts, slopes = map(np.array, zip(*group.values()))
        target_slopes, slopes[:, targets] = slopes.take(targets, axis=1), 0
        batches.append((targets, intercepts[:, None], slopes, target_slopes))
    return batches


def _to_arrow(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def _solve_min_norm_slopes(
    cov_xx: np.ndarray, cov_xy: np.ndarray, mean: np.ndarray
) -> np.ndarray:
    """Solve for the least-squares slopes, returning the minimum-norm solution if they are not unique.

    Rank is determined from the correlation matrix, because column scales differ by many orders of magnitude. The norm
    is measured in the columns' original units.
    """
    stddevs = np.sqrt(np.maximum(np.diag(cov_xx), 0))
    non_constant = stddevs > 1e-12 * np.abs(mean)
    scale = stddevs[non_constant]
    eigenvalues, eigenvectors = np.linalg.eigh(
        cov_xx[np.ix_(non_constant, non_constant)] / np.outer(scale, scale)
    )
    nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    basis = eigenvectors[:, nonzero]
    solution = (
        basis
        @ (basis.T @ (cov_xy[non_constant] / scale) / eigenvalues[nonzero])
        / scale
    )
    null_space, _ = np.linalg.qr(eigenvectors[:, ~nonzero] / scale[:, None])
    slopes = np.zeros(len(mean))
    slopes[non_constant] = solution - null_space @ (null_space.T @ solution)
    return slopes
