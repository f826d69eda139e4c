"""Reference and current populations in the long format used by all drift metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from riskloom.operators.aggregate import aggregate
from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.ordering import top_k_per_group
from riskloom.operators.reshape import (
    all_slots,
    complete,
    melt_finite,
    melt_mixed,
    replace_slots_with_names,
)
from riskloom.runtime import checkpoint, collect_bounded

MAX_PERIODS = 10_000

_SIDES = ["n_ref", "n_cur"]


@dataclass(frozen=True)
class Populations:
    """Per-column value counts for a reference and a current population.

    Each row of ``cells`` holds a numeric ``value`` or a string ``category`` for the column at index ``slot``,
    with its count in the reference (``n_ref``) and current (``n_cur``) populations. Slots index ``numbers``
    followed by ``texts``. Null, NaN and infinite values are excluded.

    If set, ``groups`` holds distinct grouping keys shared with ``cells``, and each group is compared separately.
    """

    cells: DataFrame
    numbers: Sequence[str]
    texts: Sequence[str] = ()
    groups: DataFrame | None = None
    is_counted: bool = False

    @classmethod
    def of_tables(
        cls,
        reference_df: DataFrame,
        current_df: DataFrame,
        numbers: Sequence[str] = (),
        texts: Sequence[str] = (),
        by: Sequence[str] = (),
    ) -> Self:
        """Build populations from two DataFrames. With ``by``, compare the segments present in both."""
        groups = (
            reference_df.select(*by)
            .dropna()
            .distinct()
            .intersect(current_df.select(*by).distinct())
            if by
            else None
        )
        melted_dfs = [
            melt_mixed(
                reference_df, numbers, texts, [*by, "1L AS n_ref", "0L AS n_cur"]
            ),
            melt_mixed(current_df, numbers, texts, [*by, "0L AS n_ref", "1L AS n_cur"]),
        ]
        return cls(melted_dfs[0].union(melted_dfs[1]), numbers, texts, groups)

    @classmethod
    def of_matrix(
        cls, matrix: FeatureMatrix, is_current: str, decimals: int = 6
    ) -> Self:
        """Split a matrix on ``is_current``. Values are rounded so floating-point noise does not make them distinct."""
        cells = matrix.cells(f"bigint({is_current}) AS n_cur").where(
            "value IS NOT NULL"
        )
        rounded = f"rint(value * 1e{decimals}D) / 1e{decimals}D AS value"
        cells = cells.selectExpr(
            "slot", rounded, "string(NULL) AS category", "1 - n_cur AS n_ref", "n_cur"
        )
        return cls(cells, matrix.names)

    @classmethod
    def of_periods(
        cls,
        df: DataFrame,
        period_col: str,
        numbers: Sequence[str],
        texts: Sequence[str] = (),
    ) -> Self:
        """Use a stored table's earliest period as the reference, with one comparison group per later period."""
        periods = sorted(
            collect_bounded(
                df.select(period_col).distinct(), MAX_PERIODS, f"values of {period_col}"
            )
        )
        is_reference = col(period_col).isin([first for (first,) in periods[:1]])
        later_periods = lit([value for (value,) in periods[1:]]).cast(
            f"array<{dict(df.dtypes)[period_col]}>"
        )

        value_cols = ["slot", "value", "category"]
        counts = aggregate(
            melt_mixed(df, numbers, texts, [period_col]),
            [period_col, *value_cols],
            {"n": "count(1)"},
        )
        cells = counts.select(
            *value_cols,
            when(is_reference, col("n")).otherwise(0).alias("n_ref"),
            when(is_reference, 0).otherwise(col("n")).alias("n_cur"),
            explode(
                when(is_reference, later_periods).otherwise(array(period_col))
            ).alias(period_col),
        )
        groups = df.sparkSession.range(0, 1, numPartitions=1).select(
            explode(later_periods).alias(period_col)
        )
        return cls(cells, numbers, texts, groups)

    @property
    def columns(self) -> list[str]:
        """The compared columns, in slot order."""
        return [*self.numbers, *self.texts]

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a comparison."""
        return ["slot"] if self.groups is None else [*self.groups.columns, "slot"]

    def counts(self) -> DataFrame:
        """Aggregate ``cells`` to one row per comparison and distinct value."""
        if self.is_counted:
            return self.cells
        return aggregate(
            self.cells,
            [*self.keys, "value", "category"],
            {column: f"sum({column})" for column in _SIDES},
        )

    def checkpoint(self) -> Self:
        """Checkpoint the value counts so that multiple metrics can reuse them."""
        return (
            self
            if self.is_counted
            else replace(self, cells=checkpoint(self.counts()), is_counted=True)
        )

    def per_column(
        self, metrics_df: DataFrame, zero_fill_cols: Sequence[str]
    ) -> DataFrame:
        """Return metrics for every comparison, including empty ones, with ``column_name`` and ``is_number``."""
        if self.groups is None:
            keys_df = all_slots(self.cells.sparkSession, self.columns)
        else:
            keys_df = self.groups.selectExpr(
                "*", f"explode(sequence(0, {len(self.columns) - 1})) AS slot"
            )
        df = complete(metrics_df, keys_df, zero_fill_cols).withColumn(
            "is_number", col("slot") < len(self.numbers)
        )
        return replace_slots_with_names(df, self.columns, "column_name")


def find_low_cardinality_candidates(
    df: DataFrame, numbers: Sequence[str], max_distinct: int
) -> list[str]:
    """Return all columns with at most ``max_distinct`` distinct values, possibly with a few false positives.

    An approximate count excludes high-cardinality columns, which would dominate the shuffle of an exact count.
    """
    estimates = aggregate(
        melt_finite(df, numbers), ["slot"], {"n": "approx_count_distinct(value)"}
    )
    high_cardinality_slots = {
        row.slot for row in estimates.where(col("n") > 2 * max_distinct + 10).collect()
    }
    return [
        column
        for slot, column in enumerate(numbers)
        if slot not in high_cardinality_slots
    ]


def few_values(
    df: DataFrame, numbers: Sequence[str], max_distinct: int
) -> dict[str, list[float]]:
    """Return the sorted distinct finite values of each column that has between 1 and ``max_distinct`` of them."""
    candidates = find_low_cardinality_candidates(df, numbers, max_distinct)
    distinct_df = top_k_per_group(
        melt_finite(df, candidates).distinct(), ["slot"], ["value"], max_distinct + 1
    )
    slot_values = sorted(
        aggregate(
            distinct_df, ["slot"], {"values": "sort_array(collect_list(value))"}
        ).collect()
    )
    return {
        candidates[slot]: values
        for slot, values in slot_values
        if len(values) <= max_distinct
    }
