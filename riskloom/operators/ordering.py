"""Order-dependent operators: running totals over groups of any size, top-k rows and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from riskloom.functions import sql
from riskloom.operators.aggregate import aggregate
from riskloom.runtime import checkpoint, get_shuffle_partitions

# Sampled bounds produce unevenly sized ranges, so each task gets several. The bounds are sent to every task.
_RANGES_PER_TASK = 8
_MAX_RANGES = 1 << 20


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add exact running totals without requiring a whole group to fit in one task.

    For each column in ``sum_cols``, ``<column>_through`` is its cumulative sum including the current row, and
    ``<column>_total`` is its group total. ``following`` is the first ``order_by`` column of the group's next row.
    The ``by`` columns must not be null, and ``order_by`` must be unique within a group.

    Each row is assigned a range ID by sort order, so a large group spans many ranges. Sums are computed within each
    range and offset by the subtotals of the preceding ranges. The rows are shuffled once, by range.
    """
    ranged_df = _with_range_id(checkpoint(df), [*by, *order_by])
    keys = [*by, "_range"]
    first_order_col = sql.name(order_by[0])
    group_window = f"PARTITION BY {sql.names(by)}" if by else ""
    cross_range_window = f"{group_window} ORDER BY _range"
    in_range_window = f"PARTITION BY {sql.names(keys)} ORDER BY {sql.names(order_by)}"

    subtotal_exprs = {"_first": f"min({first_order_col})"}
    offset_exprs = {"_next_first": f"lead(_first) OVER ({cross_range_window})"}
    output_exprs = {
        "following": f"lead({first_order_col}, 1, _next_first) OVER ({in_range_window})"
    }
    for column in sum_cols:
        subtotal_exprs[column] = f"sum({column})"
        offset_exprs[f"_{column}_before"] = (
            f"sum({column}) OVER ({cross_range_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        offset_exprs[f"_{column}_total"] = f"sum({column}) OVER ({group_window})"
        running_sum = f"sum({column}) OVER ({in_range_window} ROWS UNBOUNDED PRECEDING)"
        output_exprs[f"{column}_through"] = (
            f"coalesce(_{column}_before, 0) + {running_sum}"
        )
        output_exprs[f"{column}_total"] = f"_{column}_total"

    offsets_df = aggregate(ranged_df, keys, subtotal_exprs).selectExpr(
        *map(sql.name, keys), *sql.aliased(offset_exprs)
    )
    # The join keys match the window's partition keys, so the two share one exchange.
    joined_df = ranged_df.join(offsets_df.hint("shuffle_hash"), keys)
    return joined_df.selectExpr(*map(sql.name, df.columns), *sql.aliased(output_exprs))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int = 1
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked by ``order_by``.

    Spark also applies this limit before the shuffle, so a large group sends only k rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= k).drop("_place")


def rank_features(
    scores_df: DataFrame, feature: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``feature_rank``, with 1 for the highest score and ties broken by name. Expects one row per feature."""
    rank_window = Window.partitionBy(*by).orderBy(desc(score), feature)
    return scores_df.withColumn("feature_rank", F.row_number().over(rank_window))


def _with_range_id(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``_range``: the number of range bounds at or before the row's sort key, found by binary search.

    The bounds are a size-limited sample of the rows, checkpointed so that every pass sees the same ranges.
    """
    sort_key = struct(*map(sql.name, columns))
    n_steps = (
        min(_RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_RANGES) - 1
    ).bit_length()
    sample_df = df.select(sort_key.alias("place")).sample(
        min(0.75 * 2**n_steps / max(df.count(), 1), 0.1), seed=0
    )
    bounds = checkpoint(sample_df.agg(sort_array(collect_list("place")))).scalar()
    df = df.withColumns({"_place": sort_key, "_range": lit(0)})
    for stride in (1 << step for step in reversed(range(n_steps))):
        at_or_after_bound = get(bounds, col("_range") + (stride - 1)) <= col("_place")
        df = df.withColumn(
            "_range", col("_range") + when(at_or_after_bound, stride).otherwise(0)
        )
    return df.drop("_place")
