"""Fitted classifiers that resolve features by name and can score any matrix containing those features."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from riskloom.functions import sql
from riskloom.functions.decisions import prediction
from riskloom.functions.numeric import affine, logistic
from riskloom.operators.matrix import FEATURES, FeatureMatrix

# Rows per scoring batch, sized so that the feature values stay in the CPU cache.
_SCORING_BATCH_ROWS = 512


class ModelError(ValueError):
    """Raised when a stored model is missing or incompatible with the input data."""


class Classifier(ABC):
    """Base class for all model types. ``names`` lists the training features in order."""

    names: Sequence[str]

    @abstractmethod
    def with_probability(
        self, matrix: FeatureMatrix, alias: str = "p_default"
    ) -> FeatureMatrix:
        """Add each row's probability of default."""

    @property
    def features(self) -> Sequence[str]:
        """The features required for scoring."""
        return self.names

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the non-feature columns with ``p_default`` and ``prediction`` added."""
        return (
            self.with_probability(matrix)
            .rows.drop(FEATURES)
            .selectExpr("*", f"{prediction()} AS prediction")
        )

    def slots_in(self, names: Sequence[str]) -> list[int]:
        """Return the index in ``names`` of each required feature. Raise ``ModelError`` if any are missing."""
        index_by_name = {name: index for index, name in enumerate(names)}
        if missing := [name for name in self.features if name not in index_by_name]:
            raise ModelError(
                f"The model needs features that the input lacks: {', '.join(missing)}"
            )
        return [index_by_name[name] for name in self.features]


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A linear model with an intercept and one coefficient per feature."""

    kind: ClassVar[str] = "linear"

    coefficients: dict[str, float]
    intercept: float

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return list(self.coefficients)

    @property
    def base_value(self) -> float:
        """The log odds when every feature is at its standardised mean."""
        return self.intercept

    def with_probability(
        self, matrix: FeatureMatrix, alias: str = "p_default"
    ) -> FeatureMatrix:
        """Add each row's probability, treating the margin as log odds. A null feature array yields null."""
        return matrix.with_column(alias, expr(logistic(self._margin(matrix))))

    def score(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the non-feature columns, ``p_default`` and ``prediction``. Packed matrices are scored in batches."""
        if not matrix.is_packed:
            return super().score(matrix)
        (df, to_values), indices = matrix.for_tasks(), np.array(
            self.slots_in(matrix.names), int
        )
        coefficients = np.array(list(self.coefficients.values()))
        intercept = self.intercept

        @arrow_udf("double")
        def log_odds(batch: pa.Array) -> pa.Array:
            sums = np.empty(len(batch))
            for start in range(0, len(batch), _SCORING_BATCH_ROWS):
                terms = (
                    to_values(batch.slice(start, _SCORING_BATCH_ROWS)).take(
                        indices, axis=1
                    )
                    * coefficients
                )
                # Sum sequentially, as SQL does, so that a row's score does not depend on its batch.
                sums[start : start + _SCORING_BATCH_ROWS] = np.insert(
                    terms, 0, intercept, axis=1
                ).cumsum(axis=1)[:, -1]
            return pa.array(sums, from_pandas=True)

        scores = df.withColumn("p_default", log_odds(FEATURES)).withColumn(
            "p_default", expr(logistic("p_default"))
        )
        return scores.drop(FEATURES).selectExpr("*", f"{prediction()} AS prediction")

    def margins(self, matrix: FeatureMatrix) -> DataFrame:
        """Return the non-feature columns, the linear score as ``margin``, and a ``prediction`` based on its sign."""
        df = matrix.rows.selectExpr("*", f"{self._margin(matrix)} AS margin").drop(
            FEATURES
        )
        return df.selectExpr("*", f"{prediction('margin', 0)} AS prediction")

    def explain(self, matrix: FeatureMatrix) -> FeatureMatrix:
        """Add per-feature Shapley values as ``attributions``. They sum to the log odds minus ``base_value``."""
        self.slots_in(matrix.names)
        coefficients = sql.numbers(map(self.coefficients.get, matrix.names))
        terms = f"zip_with({FEATURES}, {coefficients}, (value, slope) -> coalesce(value * slope, 0D))"
        return matrix.with_column("attributions", expr(terms))

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Return the metadata that ``load`` needs to restore the classifier. No files are written."""
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        """Restore a classifier from the metadata returned by ``save``."""
        return cls(**metadata)

    def _margin(self, matrix: FeatureMatrix) -> str:
        self.slots_in(matrix.names)
        return affine(
            matrix.values_of(self.names),
            sql.numbers(self.coefficients.values()),
            sql.number(self.intercept),
        )
