"""Exact column-level profiling statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.operators.aggregate import aggregate
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import all_slots, complete, melt_mixed, slot_name


def exact_profile(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, missing rate and mode per ``column_name``, plus range, mean and quartiles for numeric columns.

    Null, NaN and infinite values count as missing. Ties for the mode resolve to the smallest value. Quartiles use
    cumulative counts of distinct values, because Spark's ``percentile`` would collect a whole column in one task.
    """
    columns = [*numeric_cols, *categorical_cols]
    value_cols = ["value", "category"]
    counts = aggregate(
        melt_mixed(df, numeric_cols, categorical_cols),
        ["slot", *value_cols],
        {"n": "count(1)"},
    )
    mode = "min(struct(-n, value, category))"
    metrics = {
        "n_distinct": "count(1)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean": "sum(n * value) / sum(n)",
        "q1": _quantile(0.25),
        "q2": _quantile(0.5),
        "q3": _quantile(0.75),
        "mode_number": f"{mode}.value",
        "mode_text": f"{mode}.category",
    }
    profile = aggregate(
        running_totals(counts, ["slot"], value_cols, ["n"]),
        ["slot"],
        {"n_values": "sum(n)", **metrics},
    )
    n_rows = df.count()
    return complete(
        profile, all_slots(df.sparkSession, columns), ["n_values", "n_distinct"]
    ).selectExpr(
        f"{slot_name(columns)} AS column_name",
        "n_values",
        f"coalesce(try_divide({n_rows} - n_values, {n_rows}), 1D) AS missing_share",
        *metrics,
    )


def _quantile(fraction: float) -> str:
    """Build SQL that linearly interpolates between the sorted values around position ``(n - 1) * fraction``."""
    position = f"((n_total - 1) * {fraction}D)"
    lower, upper = (
        f"min(if(n_through > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"
