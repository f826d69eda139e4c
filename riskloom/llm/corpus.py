"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from riskloom.runtime import materialize, session_setting, get_shuffle_partitions

BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


@contextmanager
def lean_writes(spark: SparkSession) -> Iterator[None]:
    """Let Spark clean up a result's shuffle files as soon as it is written.

    Also limit the size of Arrow batches sent to Python, since several copies of each batch are held off-heap.
    """
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), session_setting(
        spark, _ARROW_BATCH_BYTES_CONF, "7m"
    ):
        yield


def materialize_intermediate(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write an intermediate result to the shared directory with the ``lean_writes`` settings."""
    with lean_writes(df.sparkSession):
        return materialize(df, *partition_by)


def with_join_hint(
    df: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Materialise ``df`` and hint a broadcast join if its row count is small enough, or a shuffle hash join otherwise.

    Intended for joining a few numeric columns to a text table. Both strategies avoid sorting the texts.
    """
    df = materialize_intermediate(df)
    return (
        broadcast(df) if df.count() <= max_broadcast_rows else df.hint("shuffle_hash")
    )


def without(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the single-column ``excluded_df``, using a null-safe anti join."""
    nested_df = docs_df.select(struct("*").alias("row"))
    return nested_df.join(
        with_join_hint(excluded_df.toDF("id")), expr("row.doc_id <=> id"), "anti"
    ).select("row.*")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep the row with the greatest ``content`` values for each ``key``, and drop rows with a null key.

    All keys are shuffled, but full rows only for duplicate keys, of which there are usually none.
    """
    df = df.where(col(key).isNotNull())
    dup_ids_df = (
        df.groupBy(col(key).alias("id")).count().where("count > 1").select("id")
    )
    if dup_ids_df.isEmpty():
        return df
    keyed_df = df.select(col(key).alias("id"), struct("*").alias("row"))
    dup_ids_df = with_join_hint(dup_ids_df)
    max_row = max_by("row", struct(*(col("row")[column] for column in content))).alias(
        "row"
    )
    deduplicated_df = materialize_intermediate(
        keyed_df.join(dup_ids_df, "id", "semi").groupBy("id").agg(max_row)
    )
    return (
        keyed_df.join(dup_ids_df, "id", "anti").union(deduplicated_df).select("row.*")
    )


def total_bytes(docs_df: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one separator byte per text."""
    return docs_df.select(F.sum(octet_length("text") + 1)).first()[0] or 0


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def with_representatives(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the minimum ``id`` and the row count of each ``keys`` group as ``representative`` and ``copies``.

    Both the aggregation and the join back are salted, so a heavily skewed group is spread across all tasks.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64("id"), lit(get_shuffle_partitions(df.sparkSession)))
    )
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        F.min("id").alias("first"), count("*").alias("rows")
    )
    window = Window.partitionBy(*keys)
    totals_df = partials_df.select(
        *keys,
        "_salt",
        F.min("first").over(window).alias("representative"),
        F.sum("rows").over(window).alias("copies"),
    )
    return salted_df.join(totals_df.hint("shuffle_hash"), [*keys, "_salt"]).drop(
        "_salt"
    )
