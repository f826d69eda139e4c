"""Training sets and the compact cached representations that learners iterate over."""

import math
import threading
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.sampling import class_sizes, class_weight
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import APPLICANT_KEY, LABEL_COLUMN

# Bounds on matrix cells per task. A partition must be small enough to cache in full, but large enough to amortise
# the model-sized result that the task returns after every pass.
MAX_TASK_CELLS = 32_000_000
_MIN_TASK_CELLS = 1_000_000


class SharedCache:
    """A reference-counted cache of one dataset's forms, shared by concurrent fits and unpersisted on the last exit."""

    def __init__(self) -> None:
        self._guard, self._users = threading.Lock(), 0
        self._locks: dict[Hashable, threading.Lock] = {}
        self._made: dict[Hashable, Any] = {}

    def __enter__(self) -> Self:
        with self._guard:
            self._users += 1
        return self

    def __exit__(self, *exc_info: object) -> None:
        with self._guard:
            self._users -= 1
            while self._made and not self._users:
                self._made.popitem()[1].unpersist()

    def get(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the cached entry for ``key``, creating it with ``factory`` on first access."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]


@dataclass(frozen=True)
class TrainingSet:
    """A null-free feature matrix of labelled applicants, with the row count of each class."""

    matrix: FeatureMatrix
    sizes: Mapping[int, int]
    copies: SharedCache = field(
        default_factory=SharedCache, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.sizes:
            raise ValueError("There are no labelled rows to learn from")
        if not set(self.sizes) <= {0, 1}:
            raise ValueError("Every label must be 0 or 1")

    @classmethod
    def of(cls, matrix: FeatureMatrix) -> Self:
        """Build a training set and count the rows per class. No data is copied until a learner requests it."""
        return cls(matrix, class_sizes(matrix.rows, LABEL_COLUMN))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.matrix.rows.sparkSession

    @property
    def names(self) -> Sequence[str]:
        """The feature names, in order."""
        return self.matrix.names

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.sizes.values())

    def class_weights(self, balanced: bool) -> np.ndarray:
        """Return the weights for labels 0 and 1, averaging 1 over rows. ``balanced`` equalises the class totals."""
        if not balanced or len(self.sizes) == 1:
            return np.ones(2)
        return self.n_rows / (2 * np.array([self.sizes[0], self.sizes[1]]))

    def weighted(self, balanced: bool) -> DataFrame:
        """Return a checkpointed copy in MLlib format: ``label``, a ``features`` vector and the class ``weight``."""
        df = repartition_by_applicant(
            self.matrix.rows.select(APPLICANT_KEY, LABEL_COLUMN, FEATURES),
            self.n_rows * len(self.names),
        )
        return df.select(
            col(LABEL_COLUMN).cast("double").alias("label"),
            array_to_vector(FEATURES).alias(FEATURES),
            (class_weight(self.sizes, LABEL_COLUMN) if balanced else lit(1.0)).alias(
                "weight"
            ),
        )


def repartition_by_applicant(rows: DataFrame, n_cells: int) -> DataFrame:
    """Repartition and sort by applicant, then checkpoint. Partitions are even and independent of the input layout."""
    parallelism = min(
        math.ceil(n_cells / _MIN_TASK_CELLS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    n_partitions = max(1, parallelism, math.ceil(n_cells / MAX_TASK_CELLS))
    return checkpoint(
        rows.repartition(n_partitions, APPLICANT_KEY).sortWithinPartitions(
            APPLICANT_KEY
        )
    )
