"""A materialized, binary-packed feature matrix for jobs that compute in Python tasks.

Parquet and Arrow convert arrays element by element on every read, which costs many times more than the fit itself.
This format encodes each row once, as two binary fields that are read without per-element conversion.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from riskloom.operators.blocks import rebatch
from riskloom.operators.matrix import FEATURES, FeatureMatrix, to_numpy
from riskloom.runtime import materialize, distribute_package

# ``kinds`` has one byte per cell: 0 for zero, 1 for the next value in ``numbers`` and 2 for a missing value.
_PACKED_TYPE = "struct<kinds: binary, numbers: binary>"
_KIND_NUMBER = 1
_FILL_VALUES = np.array([0, 0, np.nan])

# Cells per batch, sized to fit in the CPU cache.
_BATCH_CELLS = 125_000


@dataclass(frozen=True)
class PackedMatrix(FeatureMatrix):
    """A matrix packed in ``stored`` for Python tasks. ``rows`` unpacks it for SQL, with null for both null and NaN."""

    stored: DataFrame

    @classmethod
    def store(cls, matrix: FeatureMatrix) -> Self:
        """Pack and materialize a matrix. A null feature array is treated as all features missing."""
        distribute_package(matrix.rows.sparkSession)
        width = len(matrix.names)
        features_index = matrix.rows.columns.index(FEATURES)

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, width):
                yield batch.set_column(
                    features_index, FEATURES, _pack(batch[FEATURES], width)
                )

        @arrow_udf("array<double>")
        def unpack_features(packed: pa.Array) -> pa.Array:
            flat_values = pa.array(_unpack(packed, width).ravel(), from_pandas=True)
            return pa.ListArray.from_arrays(
                np.arange(len(packed) + 1, dtype=np.int32) * width, flat_values
            )

        schema = matrix.rows.withColumn(FEATURES, lit(None).cast(_PACKED_TYPE)).schema
        packed_df = materialize(matrix.rows.mapInArrow(pack_batches, schema))
        return cls(
            packed_df.withColumn(FEATURES, unpack_features(FEATURES)),
            matrix.names,
            packed_df,
        )

    @property
    def is_packed(self) -> bool:
        """Whether the values are packed, making them cheaper to read from Python tasks than from SQL."""
        return True

    def where(self, condition: Column | str) -> FeatureMatrix:
        """Filter rows by a condition on the non-feature columns."""
        return replace(
            self, rows=self.rows.where(condition), stored=self.stored.where(condition)
        )

    def for_tasks(self) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
        """Return the packed DataFrame and a function that unpacks a batch of its ``features`` to NumPy."""
        return self.stored, partial(_unpack, width=len(self.names))


def split_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that each batch fits in the CPU cache."""
    return rebatch(batches, _rows_per_batch(width))


def to_feature_major(
    features: pa.Array, to_values: Callable[[pa.Array], np.ndarray], out: np.ndarray
) -> np.ndarray:
    """Transpose the values into ``out``, one row per feature, converting the input in cache-sized batches."""
    batch_size = _rows_per_batch(len(out))
    for start in range(0, len(features), batch_size):
        out[:, start : start + batch_size] = to_values(
            features.slice(start, batch_size)
        ).T
    return out


def _rows_per_batch(width: int) -> int:
    return math.ceil(_BATCH_CELLS / max(width, 1))


def _pack(arrays: pa.Array, width: int) -> pa.StructArray:
    if arrays.null_count:
        arrays = arrays.fill_null(pa.scalar([None] * width, pa.list_(pa.float64())))
    values = to_numpy(arrays, width)
    # Compare bit patterns to preserve the sign of negative zero.
    kinds = np.add(values.view(np.int64) != 0, np.isnan(values), dtype=np.uint8)
    number_indices = np.flatnonzero(kinds == _KIND_NUMBER)
    row_offsets = np.arange(len(values) + 1) * width
    fields = [
        _to_binary_array(kinds, row_offsets),
        _to_binary_array(
            values.take(number_indices), number_indices.searchsorted(row_offsets)
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["kinds", "numbers"])


def _unpack(packed: pa.StructArray, width: int) -> np.ndarray:
    kinds = _from_binary_array(packed.field("kinds"), np.uint8)
    values = _FILL_VALUES.take(kinds)
    values[np.flatnonzero(kinds == _KIND_NUMBER)] = _from_binary_array(
        packed.field("numbers"), np.float64
    )
    return values.reshape(len(packed), width)


def _to_binary_array(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``row_offsets``."""
    byte_offsets = (row_offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(row_offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values.ravel()))],
    )


def _from_binary_array(binary_array: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of ``_to_binary_array`` into a flat NumPy array."""
    if not len(binary_array):
        return np.empty(0, dtype)
    binary_array = binary_array.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [binary_array.offset, binary_array.offset + len(binary_array)]
    ]
    return np.frombuffer(data[start:end], dtype)
