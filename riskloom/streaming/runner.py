"""Helpers for reading file streams and starting checkpointed queries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime import is_local_mode
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.store import Store

# State grows with the number of applicants and requests, so use RocksDB to keep it on disk, off the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row received for each key.

    Streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated row would skew a single task. To
    avoid this, exact duplicates are first dropped locally within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if none is given, processes the available data and stops."""
    writer = writer.option("checkpointLocation", store.path(f"progress/{name}"))
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(store.spark):
        return writer.start()


def start_upserts(
    aggregated_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the rows updated in each micro-batch."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(writer, table.store, table.name, interval)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults without overriding user settings.

    A query copies the session config when it starts, so the defaults can be unset afterwards.
    """
    defaults = dict(_STATE_DEFAULTS)
    if is_local_mode(spark):
        # Each micro-batch commits one state store per shuffle partition, and Spark defaults to 200 partitions.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
