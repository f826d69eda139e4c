"""Reshaping DataFrames between wide and long format.

Multi-column operations run in long format, on ``(slot, value)`` rows, where the slot is the column's index in a
list. One small expression then handles any number of columns, and neither the query plan nor the number of jobs
grows with the table's width. Column names are attached last, so shuffles carry an integer instead of a string.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.functions.numeric import is_finite

# Spark limits scan codegen to 100 fields and falls back to sort-based aggregation above 128 sketches per task.
# This batch size stays below both limits, even with two populations.
COLUMNS_PER_SCAN = 60


def melt(
    df: DataFrame,
    columns: Sequence[str],
    passthrough: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of the ``passthrough`` expressions, ``slot`` and ``value``."""
    return union_all(melt_in_parts(df, columns, passthrough, value_type))


def melt_in_parts(
    df: DataFrame,
    columns: Sequence[str],
    passthrough: Sequence[str] = (),
    value_type: str = "double",
) -> Iterator[DataFrame]:
    """Unpivot in batches of ``COLUMNS_PER_SCAN`` columns. With Parquet, each batch reads only its own columns."""
    for start in range(0, len(columns) or 1, COLUMNS_PER_SCAN):
        values = sql.array(
            map(sql.name, columns[start : start + COLUMNS_PER_SCAN]), value_type
        )
        yield df.selectExpr(
            *passthrough, f"posexplode({values}) AS (slot, value)"
        ).withColumn("slot", col("slot") + start)


def melt_finite(
    df: DataFrame, columns: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, dropping null, NaN and infinite values."""
    return melt(df, columns, passthrough).where(is_finite("value"))


def melt_mixed(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Unpivot finite numbers into ``value`` and non-null strings into ``category``. Categorical slots come last."""
    numeric_df = melt_finite(df, numeric_cols, passthrough).withColumn(
        "category", lit(None).cast("string")
    )
    categorical_df = with_columns(
        melt(df, categorical_cols, passthrough, "string").where("value IS NOT NULL"),
        {
            "slot": f"slot + {len(numeric_cols)}",
            "value": "double(NULL)",
            "category": "value",
        },
    )
    if numeric_cols and categorical_cols:
        return numeric_df.union(categorical_df)
    return numeric_df if numeric_cols else categorical_df


def slot_name(columns: Sequence[str]) -> str:
    """Build a SQL expression that maps ``slot`` to its column name."""
    return f"{sql.texts(columns)}[slot]"


def replace_slots_with_names(
    df: DataFrame, columns: Sequence[str], alias: str
) -> DataFrame:
    """Replace ``slot`` with an ``alias`` column holding the matching column name, preserving column order."""
    name_expr = f"{slot_name(columns)} AS {alias}"
    return df.selectExpr(
        *[name_expr if column == "slot" else sql.name(column) for column in df.columns]
    )


def all_slots(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return a DataFrame with one ``slot`` row per column."""
    return spark.range(0, len(columns), numPartitions=1).selectExpr("int(id) AS slot")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def complete(
    df: DataFrame, keys_df: DataFrame, zero_fill_cols: Iterable[str] = ()
) -> DataFrame:
    """Left join ``df`` onto ``keys_df`` so that every key appears, then fill nulls in ``zero_fill_cols`` with 0."""
    return keys_df.join(df, keys_df.columns, "left").fillna(0, list(zero_fill_cols))


def feature_rows(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    detail_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``feature``, ``feature_value`` and ``detail_cols``, keeping nulls."""
    melted_df = melt(df, columns, [*keys, *detail_cols])
    return melted_df.selectExpr(
        *keys,
        f"{slot_name(columns)} AS feature",
        "value AS feature_value",
        *detail_cols,
    )


def unpivot_groups(
    df: DataFrame,
    passthrough: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Return one row per input row and group, with the group name in ``label_col`` and its expressions as columns."""
    columns = list(next(iter(groups.values())))
    values = [
        f"array({', '.join(group[column] for group in groups.values())})"
        for column in columns
    ]
    zipped = f"arrays_zip({sql.texts(groups)}, {', '.join(values)})"
    return df.selectExpr(
        *passthrough, f"inline({zipped}) AS ({sql.names([label_col, *columns])})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, with a leading ``label_col`` that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``DataFrame.withColumns``: replace existing columns in place and append new ones."""
    return df.selectExpr(
        *sql.aliased(
            {**{column: sql.name(column) for column in df.columns}, **expressions}
        )
    )


def evaluate_once(value: Column) -> Column:
    """Wrap a value in a generator so the optimizer cannot inline it into downstream filters and loops."""
    return explode(array(value))


def with_columns_evaluated_once(
    df: DataFrame, expressions: Mapping[str, str]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how often they are referenced.

    Predicate pushdown inlines a projected expression into every filter on its result, which would parse a document
    once per field. The generator acts as an optimizer barrier.
    """
    return df.selectExpr(
        "*", f"inline(array(struct({', '.join(sql.aliased(expressions))})))"
    )
