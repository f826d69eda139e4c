"""Read and write UTF-8 CSV with a header row, per RFC 4180: embedded quotes are doubled and whitespace is kept."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.reshape import with_columns
from riskloom.sources.schemas import SchemaError, number_columns, text_columns

# Manifests and rankings are semicolon-delimited because feature names contain commas.
LIST_SEPARATOR = ";"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, separator: str = ",") -> None:
    """Append ``df`` to a directory of CSV files, writing nulls as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(
        output_dir, mode="append", sep=separator, emptyValue=""
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with the given schema; empty fields and NaN become null.

    Every header must list the schema's columns in order (case-insensitive). A malformed record
    fails the job: for input that is known to be dirty, see ``riskloom.sources.deliveries``.

    Line breaks in quoted fields require ``multi_line``, which prevents Spark from splitting a file across tasks.
    """
    options = {**_CSV_OPTIONS, "sep": separator, "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).columns
    _validate_header(path, header, schema.names)
    df = spark.read.options(**options).csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        positiveInf="inf",
        negativeInf="-inf",
    )
    return blanks_to_null(df)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, since CSV cannot distinguish them from missing values."""
    numeric_exprs = {
        column: nan_to_null(sql.name(column)) for column in number_columns(df.schema)
    }
    string_exprs = {
        column: f"nullif({sql.name(column)}, '')" for column in text_columns(df.schema)
    }
    return with_columns(df, numeric_exprs | string_exprs)


def _validate_header(path: str, header: list[str], schema_columns: list[str]) -> None:
    actual = [name.lower() for name in header]
    expected = [name.lower() for name in schema_columns]
    if actual != expected:
        missing = [name for name in expected if name not in actual]
        unexpected = [name for name in actual if name not in expected]
        reason = (
            f"absent {missing}, unknown {unexpected}"
            if missing or unexpected
            else "the columns are in another order"
        )
        raise SchemaError(f"The header of {path} disagrees with its schema: {reason}")
