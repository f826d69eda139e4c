"""A table of named numeric features, stored as one array per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from riskloom.functions import sql
from riskloom.operators.reshape import replace_slots_with_names, with_columns
from riskloom.runtime import materialize
from riskloom.sources import files
from riskloom.sources.store import Store

FEATURES = "features"

_METADATA_FILE = "_features.json"


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame, ``rows``, whose ``features`` column is an array of doubles in the order of ``names``.

    Non-feature columns, such as key and label, pass through every step. Using an array keeps query plans small for any
    number of features, and allows names that would collide as columns, such as ``job_Clerk`` and ``job_clerk``.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        expressions: Mapping[str, str],
        passthrough: Sequence[str] = (),
    ) -> FeatureMatrix:
        """Build a matrix with one feature per named SQL expression."""
        features_expr = sql.array(expressions.values(), "double")
        return cls(
            rows.selectExpr(*passthrough, f"{features_expr} AS {FEATURES}"),
            list(expressions),
        )

    @property
    def is_packed(self) -> bool:
        """Whether the values are packed, making them cheaper to read from Python tasks than from SQL."""
        return False

    def where(self, condition: Column | str) -> FeatureMatrix:
        """Filter rows by a condition on the non-feature columns."""
        return FeatureMatrix(self.rows.where(condition), self.names)

    def with_column(self, name: str, column: Column) -> FeatureMatrix:
        """Add or replace a column in the underlying DataFrame."""
        return FeatureMatrix(self.rows.withColumn(name, column), self.names)

    def with_features(self, features_expr: str, names: Sequence[str]) -> FeatureMatrix:
        """Replace the feature array with a SQL expression computed from the current one."""
        return FeatureMatrix(
            with_columns(self.rows, {FEATURES: _bind_features_once(features_expr)}),
            list(names),
        )

    def slots(self, names: Sequence[str]) -> list[int]:
        """Return the array index of each feature name, or -1 if it is not in the matrix."""
        slot_by_name = {name: slot for slot, name in enumerate(self.names)}
        return [slot_by_name.get(name, -1) for name in names]

    def values_of(self, names: Sequence[str]) -> str:
        """Return a SQL array expression of the given features, in order. Unknown features are null."""
        slots = self.slots(names)
        if slots == list(range(len(self.names))):
            return FEATURES
        if slots == list(range(len(slots))):
            return _bind_features_once(f"slice({FEATURES}, 1, {len(slots)})")
        return _bind_features_once(
            f"transform({sql.array(map(str, slots), 'int')}, slot -> get({FEATURES}, slot))"
        )

    def select(self, names: Sequence[str]) -> FeatureMatrix:
        """Select the given features, in order. Unknown features are null, as in ``values_of``."""
        if list(names) == list(self.names):
            return self
        return FeatureMatrix(
            with_columns(self.rows, {FEATURES: self.values_of(names)}), list(names)
        )

    def cells(self, *passthrough: str) -> DataFrame:
        """Explode to one row per cell, with the ``passthrough`` expressions, ``slot`` and ``value``."""
        return self.rows.selectExpr(
            *passthrough, f"posexplode({FEATURES}) AS (slot, value)"
        )

    def for_tasks(self) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
        """Return the DataFrame for Python tasks and a function that converts a batch of its ``features`` to NumPy."""
        return self.rows, partial(to_numpy, width=len(self.names))

    def feature_rows(self, *passthrough: str) -> DataFrame:
        """Unpivot to the ``passthrough`` columns, ``feature`` and ``feature_value``, keeping nulls."""
        return replace_slots_with_names(
            self.cells(*passthrough).withColumnRenamed("value", "feature_value"),
            self.names,
            "feature",
        )

    def to_columns(self, names: Sequence[str]) -> DataFrame:
        """Return a wide DataFrame with one column for each of the given features."""
        columns = {
            name: f"get({FEATURES}, {slot})"
            for name, slot in zip(names, self.slots(names))
        }
        return with_columns(self.rows, columns).drop(FEATURES)

    def materialize(self) -> FeatureMatrix:
        """Materialize the matrix as Parquet, for jobs that read it several times."""
        return FeatureMatrix(materialize(self.rows), self.names)

    def keys(self) -> DataFrame:
        """Return only the non-feature columns. For a stored matrix, column pruning skips reading the features."""
        return self.rows.drop(FEATURES)

    def save(self, store: Store, name: str, **metadata: Any) -> FeatureMatrix:
        """Replace the stored matrix, including its feature names and any ``metadata``, and return the saved copy."""
        with store.new_version(name) as version_dir:
            self.rows.write.mode("append").parquet(version_dir)
            files.write_json(
                store.spark,
                f"{version_dir}/{_METADATA_FILE}",
                {"names": list(self.names), **metadata},
            )
        return FeatureMatrix(
            store.spark.read.schema(self.rows.schema).parquet(version_dir), self.names
        )

    @classmethod
    def load(cls, store: Store, name: str) -> tuple[FeatureMatrix, dict[str, Any]]:
        """Load a stored matrix and its metadata."""
        version_dir = store.current(name)
        metadata = files.read_json(store.spark, f"{version_dir}/{_METADATA_FILE}")
        return (
            cls(store.spark.read.parquet(version_dir), metadata.pop("names")),
            metadata,
        )


def to_numpy(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a 2D NumPy array, with NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)


def _bind_features_once(expression: str) -> str:
    """Bind the feature array to a lambda variable of the same name.

    Otherwise the optimizer would inline the array's expression into any higher-order function that reads it, and
    re-evaluate it for every element.
    """
    return f"transform(array({FEATURES}), {FEATURES} -> {expression})[0]"
