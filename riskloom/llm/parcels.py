"""Shuffle per-word corpus entries in batches to avoid the overhead of one Spark row per entry.

Each task packs all its entries for a destination bucket into a single row, with one binary column per field. Spark
shuffles the packed rows by bucket id (the ``address`` column), and the receiving task unpacks them into arrays. More
buckets mean smaller packed rows; the worst case costs one row per entry.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from riskloom.llm import arrays
from riskloom.runtime import get_shuffle_partitions

_BUCKETS_PER_TASK = 32


def compute_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed to bound the size of each and keep all shuffle tasks busy."""
    return max(math.ceil(total_size / bucket_size), get_shuffle_partitions(spark))


def group_by_bucket(df: DataFrame, n_buckets: int) -> GroupedData:
    """Group rows by integer bucket id (``address``), spreading buckets evenly with a bounded number per partition."""
    n_partitions = max(
        math.ceil(n_buckets / _BUCKETS_PER_TASK),
        get_shuffle_partitions(df.sparkSession),
    )
    return df.repartitionById(n_partitions, "address").groupBy("address")


def pack_by_bucket(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per bucket, preserving their order within each bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
    bounds = np.append(starts, len(order))
    columns = {
        name: arrays.to_binary(values[order], bounds) for name, values in fields.items()
    }
    return pa.record_batch({"address": bucket_ids[starts], **columns})


def unpack(packed: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Decode one field of the packed rows into a flat array."""
    return arrays.from_binary(packed[field], dtype)[0]
