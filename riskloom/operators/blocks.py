"""Pack rows into compressed blocks for iterative fits that scan a table repeatedly.

Converting a row to Python costs more than the computation in a pass. A block is converted once, uses a fraction of
the space, and is passed to each later task as a single value.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import distribute_package

# Maximum total size of partial sums to collect directly to the driver per pass. Above this, a shuffle reduces them first.
_COLLECTED_BYTES = 64 << 20


class CompressedArray(NamedTuple):
    """A compressed NumPy array."""

    content: bytes
    shape: tuple[int, ...]
    dtype: str
    codec: str

    @classmethod
    def of(cls, values: np.ndarray, codec: str = "lz4") -> Self:
        """Compress an array. ``lz4`` is faster; ``zstd`` has a better compression ratio."""
        content = pa.compress(
            pa.py_buffer(values.ravel().view(np.uint8)), codec, asbytes=True
        )
        return cls(content, values.shape, values.dtype.str, codec)

    def unpack(self) -> np.ndarray:
        """Decompress into a new array."""
        n_bytes = math.prod(self.shape) * np.dtype(self.dtype).itemsize
        return np.frombuffer(
            pa.decompress(self.content, n_bytes, self.codec), self.dtype
        ).reshape(self.shape)


def compute_task_count(
    spark: SparkSession, n_cells: int, min_cells: int, max_cells: int
) -> int:
    """Choose one task per core if each gets ``min_cells``, or more per core to keep tasks within ``max_cells``."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(n_cells / min_cells),
            cores * math.ceil(n_cells / max_cells / cores),
        ),
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``; the last batch may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, remaining))
            batch = batch.slice(len(buffer[-1]))
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
                buffer, remaining = [], batch_size
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def pack_rows(
    df: DataFrame, rows_per_block: int, pack_fn: Callable[[pa.RecordBatch], Any]
) -> RDD:
    """Apply ``pack_fn`` to each batch of ``rows_per_block`` rows in a partition and cache the resulting blocks."""
    distribute_package(df.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, rows_per_block):
            yield pa.record_batch({"block": [pickle.dumps(pack_fn(batch))]})

    return cache_blocks(
        df.mapInArrow(pack_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )
    )


def cache_blocks(blocks: RDD, replacing: RDD | None = None) -> RDD:
    """Persist blocks on the executors until the caller unpersists them.

    If ``replacing`` is given, materialize the new blocks and then unpersist that RDD.
    """
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if replacing is not None:
        blocks.count()
        replacing.unpersist()
    return blocks


def sum_blocks(
    blocks: RDD,
    add_fn: Callable[[Any, np.ndarray], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum over blocks in one pass. ``add_fn(block, totals)`` accumulates in place into a zero-initialised array."""

    def sum_partition(partition: Iterable[Any]) -> Iterator[np.ndarray]:
        _freeze_worker_gc()
        totals = np.zeros(shape, dtype)
        for block in partition:
            add_fn(block, totals)
        yield totals

    partials = blocks.mapPartitions(sum_partition)
    n_bytes = blocks.getNumPartitions() * math.prod(shape) * np.dtype(dtype).itemsize
    if n_bytes <= _COLLECTED_BYTES:
        return sum(
            partial.unpack() for partial in partials.map(CompressedArray.of).collect()
        )
    n_slices = min(
        math.ceil(4 * n_bytes / _COLLECTED_BYTES), blocks.context.defaultParallelism
    )
    slices = partials.flatMap(
        lambda partial: enumerate(np.array_split(partial.ravel(), n_slices))
    )
    summed = slices.reduceByKey(np.add, n_slices, int)
    totals = summed.collectAsMap()
    summed.cleanShuffleDependencies()
    return np.concatenate([totals[index] for index in range(n_slices)]).reshape(shape)


@cache
def _freeze_worker_gc() -> None:
    """Exclude the loaded libraries from garbage collection, once per worker.

    A worker runs GC after every task, and traversing library objects takes longer than a short pass.
    """
    gc.collect()
    gc.freeze()
