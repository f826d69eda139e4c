"""Cross-validate a logistic model using a single packed copy of the unscaled rows.

Each fold's model standardises blocks on the fly with its own statistics and gives the held-out rows zero weight.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskloom.functions.numeric import LOWER_BOUND, UPPER_BOUND, logistic
from riskloom.models.linear_learners import Logistic, solve_together
from riskloom.models.search import Folds
from riskloom.operators.blocks import CompressedArray, pack_rows
from riskloom.operators.matrix import FEATURES, FeatureMatrix, to_numpy
from riskloom.operators.scaling import Scaler
from riskloom.sources.schemas import LABEL_COLUMN

_BLOCK_CELLS = 1_000_000

# Each fold adds its Hessian to every task result, so limit the number of folds and tasks per pass.
_FOLDS_PER_PASS = 10
_TASKS_PER_CORE = 4


def out_of_fold_scores(
    learner: Logistic, folds: Folds, names: Sequence[str], scalers: Sequence[Scaler]
) -> DataFrame:
    """Return each row's non-feature columns and ``p_default`` from the model and scaler fitted without its fold."""
    matrix = FeatureMatrix(folds.rows, names)
    width = len(names)
    views = [
        _TrainingFoldView.of(k, scaler.select(names))
        for k, scaler in enumerate(scalers)
    ]
    train_sets = [folds.fold(matrix, k).training for k in range(len(scalers))]
    solutions = {
        k: [math.inf if 1 in train.sizes else -math.inf] + [0.0] * width
        for k, train in enumerate(train_sets)
    }
    blocks = _pack_raw_blocks(matrix)
    try:
        for fold_ids in batched(
            (k for k, train in enumerate(train_sets) if len(train.sizes) > 1),
            _FOLDS_PER_PASS,
        ):
            solvers = [
                learner.solver(blocks, train_sets[k], views[k]) for k in fold_ids
            ]
            solutions.update(zip(fold_ids, solve_together(blocks, solvers)))
    finally:
        blocks.unpersist()

    @arrow_udf("double")
    def log_odds(features: pa.Array, fold_ids: pa.Array) -> pa.Array:
        margins = np.zeros(len(fold_ids))
        for view in views:
            in_fold = fold_ids.to_numpy() == view.fold
            margins[in_fold] = solutions[view.fold] @ view.design(
                *_clip_and_impute(features.filter(in_fold), width)
            )
        return pa.array(margins)

    scores = matrix.with_column("p_default", log_odds(FEATURES, "fold")).keys()
    return scores.withColumn("p_default", expr(logistic("p_default")))


@dataclass(frozen=True)
class _TrainingFoldView:
    """Builds a block's standardised design matrix and a training mask that excludes the held-out fold."""

    fold: int
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, fold: int, scaler: Scaler) -> Self:
        factors = [1 / std if std else 0 for std in scaler.deviations]
        return cls(
            fold,
            np.array([0.0, *scaler.means])[:, None],
            np.array([1.0, *factors])[:, None],
        )

    def __call__(
        self, values: np.ndarray, present: np.ndarray, fold_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.design(values, present), fold_ids != self.fold

    def design(self, values: np.ndarray, present: np.ndarray) -> np.ndarray:
        design = values - self.means
        design *= present
        design *= self.factors
        return design


def _pack_raw_blocks(matrix: FeatureMatrix) -> RDD:
    width = len(matrix.names)
    n_cores = matrix.rows.sparkSession.sparkContext.defaultParallelism

    def pack_batch(batch: pa.RecordBatch) -> tuple:
        arrays = *_clip_and_impute(batch[FEATURES], width), batch["fold"].to_numpy()
        return batch[LABEL_COLUMN].to_numpy().astype(np.int8), *(
            CompressedArray.of(array, "zstd") for array in arrays
        )

    df = matrix.rows.select(LABEL_COLUMN, "fold", FEATURES).coalesce(
        _TASKS_PER_CORE * n_cores
    )
    return pack_rows(df, math.ceil(_BLOCK_CELLS / (width + 1)), pack_batch)


def _clip_and_impute(features: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-imputed, clipped values (an intercept row, then one row per feature) and a mask of finite inputs."""
    values = np.ones((width + 1, len(features)))
    values[1:] = to_numpy(features, width).T
    present = np.isfinite(values)
    return np.where(present, values, 0).clip(LOWER_BOUND, UPPER_BOUND), present
