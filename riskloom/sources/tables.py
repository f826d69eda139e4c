"""Read input tables by name from a data directory and validate them against their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import map_concurrently
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES, SchemaError
from riskloom.sources.store import Store

Tables = dict[str, DataFrame]


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, multi_line: bool = False
) -> DataFrame:
    """Read a table from ``<name>.parquet``, ``<name>.csv`` or another job's versioned output ``<name>``.

    Each may be a single file or a directory. ``multi_line`` allows quoted line breaks in CSV.
    """
    path = _find_table_path(Store(spark, data_dir), name)
    if path is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    if path.lower().endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[name], multi_line=multi_line)
    return _conform_to_schema(spark.read.parquet(path), name)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``read_table`` would find the table."""
    return _find_table_path(Store(spark, data_dir), name) is not None


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Read the named tables, defaulting to the eight source tables of the applicant matrix."""
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )


def _find_table_path(store: Store, name: str) -> str | None:
    if files.exists(store.spark, parquet_path := store.path(f"{name}.parquet")):
        return parquet_path
    for entry in files.list_names(store.spark, store.location):
        if entry.lower() == f"{name}.csv":
            return store.path(entry)
    return store.current(name) if store.has(name) else None


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns in schema order, pruning all other columns."""
    expected_dtypes = [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS[name]
    ]
    if df.dtypes == expected_dtypes:
        return df
    actual_columns = {column.lower() for column in df.columns}
    if missing_columns := [
        column for column, _ in expected_dtypes if column not in actual_columns
    ]:
        raise SchemaError(
            f"Table {name} lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in expected_dtypes
        ]
    )
