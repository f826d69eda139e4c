"""Remove sentinel values, clip outliers and downcast numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType

from riskloom.functions import sql
from riskloom.functions.numeric import (
    INFINITY,
    LOWER_BOUND,
    UPPER_BOUND,
    clip,
    finite_or_null,
    sentinel_to_null,
)
from riskloom.operators.aggregate import aggregate
from riskloom.operators.reshape import (
    all_slots,
    complete,
    melt,
    slot_name,
    with_columns,
)

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT_MAX = 3.4028235e38


def clean_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    sentinel_columns: Sequence[str] = (),
    lower: float = LOWER_BOUND,
    upper: float = UPPER_BOUND,
) -> DataFrame:
    """Null out NaN, infinities and, in ``sentinel_columns``, the missing-date sentinel; clip the rest to the bounds.

    Adds per-row counts of nulled values (``n_nulled``) and clipped values (``n_clipped``).
    """
    raw_values = sql.array(map(sql.name, columns), "double")
    uses_sentinel = sql.array(
        (str(column in sentinel_columns) for column in columns), "boolean"
    )
    without_sentinel = f"if({uses_sentinel}[slot], {sentinel_to_null('x')}, x)"
    with_arrays = df.selectExpr("*", f"{raw_values} AS _raw").selectExpr(
        "*",
        f"transform(_raw, (x, slot) -> {clip(without_sentinel, lower, upper)}) AS _clean",
    )
    output_exprs = {
        **{column: f"_clean[{slot}]" for slot, column in enumerate(columns)},
        "n_nulled": "size(filter(_raw, (x, slot) -> x IS NOT NULL AND _clean[slot] IS NULL))",
        "n_clipped": "size(filter(_raw, (x, slot) -> x != _clean[slot]))",
    }
    return with_columns(with_arrays, output_exprs).drop("_raw", "_clean")


def infer_narrowest_types(df: DataFrame) -> DataFrame:
    """Return each numeric ``column_name``, its finite min and max, and the ``narrow_type`` that strictly contains both.

    Integer columns, and columns with a whole number in every row, get an integer type. Others get ``float`` if
    their range allows it; precision loss is not considered.
    """
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    columns = [field.name for field in fields]
    is_whole = f"value = rint(value) AND value >= {sql.number(-(2**63))} AND value < {sql.number(2**63)}"
    agg_exprs = {
        "min_value": f"min({finite_or_null('value')})",
        "max_value": f"max({finite_or_null('value')})",
        "n_not_whole": f"count(1) - count_if({is_whole})",
        "n_infinite": f"count_if(abs(value) = {INFINITY})",
    }
    ranges = aggregate(melt(df, columns), ["slot"], agg_exprs)
    ranges = complete(
        ranges, all_slots(df.sparkSession, columns), ["n_not_whole", "n_infinite"]
    )

    is_integer = sql.array(
        (str(isinstance(field.dataType, IntegralType)) for field in fields), "boolean"
    )
    integer_cases = " ".join(
        f"WHEN min_value > {-(2 ** (bits - 1))} AND max_value < {2 ** (bits - 1) - 1} THEN '{name}'"
        for name, bits in _INTEGER_BITS.items()
    )
    narrow_type = f"""CASE
        WHEN {is_integer}[slot] OR n_not_whole = 0 THEN CASE {integer_cases} ELSE 'bigint' END
        WHEN n_infinite = 0 AND greatest(-min_value, max_value) < {sql.number(_FLOAT_MAX)} THEN 'float'
        ELSE 'double'
    END"""
    return ranges.selectExpr(
        f"{slot_name(columns)} AS column_name",
        "min_value",
        "max_value",
        f"{narrow_type} AS narrow_type",
    )


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types."""
    return with_columns(
        df,
        {
            column: f"CAST({sql.name(column)} AS {dtype})"
            for column, dtype in dtypes.items()
        },
    )
