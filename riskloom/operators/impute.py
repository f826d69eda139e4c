"""Impute missing values with a single fill value per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.aggregate import aggregate
from riskloom.operators.categories import count_categories
from riskloom.operators.reshape import melt_finite, with_columns


def fit_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean of each column's finite values, or ``None`` if it has none."""
    means = dict(
        aggregate(melt_finite(df, columns), ["slot"], {"mean": "avg(value)"}).collect()
    )
    return {column: means.get(slot) for slot, column in enumerate(columns)}


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Compute each string column's mode, or ``None`` if it has no values. Ties go to the smallest value."""
    modes_df = aggregate(
        count_categories(df, columns),
        ["slot"],
        {"mode": "min(struct(-n, value)).value"},
    )
    modes = dict(modes_df.collect())
    return {column: modes.get(slot) for slot, column in enumerate(columns)}


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Replace missing values with their column's fill value, and count them per row as ``n_filled``.

    Null, NaN and infinities are treated as missing. A column whose fill value is ``None`` is set entirely to null.
    """
    dtypes = dict(df.dtypes)
    value_exprs = {
        c: sql.name(c) if dtypes[c] == "string" else finite_or_null(sql.name(c))
        for c in fill_values
    }
    literals = {
        c: sql.text(v) if isinstance(v, str) else sql.number(v)
        for c, v in fill_values.items()
        if v is not None
    }
    fill_exprs = {
        column: f"coalesce({value_exprs[column]}, {value})"
        for column, value in literals.items()
    }
    missing_flags = sql.array(
        (f"{value_exprs[column]} IS NULL" for column in literals), "boolean"
    )
    null_exprs = {
        column: f"CAST(NULL AS {dtypes[column]})"
        for column in fill_values
        if column not in literals
    }
    return with_columns(
        df,
        {
            **null_exprs,
            **fill_exprs,
            "n_filled": f"size(array_remove({missing_flags}, false))",
        },
    )
