"""Spark runtime utilities: session setup, shared storage, concurrency and size checks."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single wide feature plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DISTRIBUTION_LOCK = threading.Lock()
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()

Item = TypeVar("Item")
Result = TypeVar("Result")


class SizeLimitError(ValueError):
    """Raised when data that must stay small, such as a vocabulary or a model, exceeds its size limit."""


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines the cluster."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory; it is deleted when the application exits."""
    return files.create_temp_dir(spark, get_shared_dir(spark))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Checkpoint ``rows`` as compressed Parquet, so later reads benefit from column and partition pruning."""
    scratch_dir = create_scratch_dir(rows.sparkSession)
    rows.write.mode("append").parquet(
        scratch_dir, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for the jobs that run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        # If the package is not a directory, it was shipped as a --py-files archive and the workers already have it.
        if package_dir.is_dir() and sc not in _CONTEXTS_WITH_PACKAGE:
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            archive_path = f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}.zip"
            sc.addPyFile(files.write_bytes(spark, archive_path, archive.getvalue()))
            _CONTEXTS_WITH_PACKAGE.add(sc)


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Above ``limit`` rows, raise ``SizeLimitError`` instead of truncating."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitError(f"Found more than {limit:,} {description}")
    return collected


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Ensure a stored table has at least one partition per core before expensive per-row work.

    A table that already has enough partitions, as every large one does, is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``."""
    with ThreadPoolExecutor(max_workers) as pool:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument jobs with ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
