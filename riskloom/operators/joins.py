"""Joins against tables with a unique join key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr
from pyspark.sql.types import NumericType

from riskloom.functions import sql
from riskloom.runtime import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000


def join_aggregates(
    parent_df: DataFrame, aggregate_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join per-key aggregates to the parent table. Unmatched rows get nulls; the row count is preserved.

    The aggregates are already partitioned by the join key, so only the parent table is shuffled. They grow with
    the data and are far wider than their source files, so they are never broadcast.
    """
    for aggregate_df in aggregate_dfs:
        parent_df = parent_df.join(aggregate_df.hint("merge"), key, "left")
    return parent_df


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with one row per key, using null-safe equality.

    The lookup table is broadcast if its estimated size is within ``broadcast_bytes``. Otherwise only its entries for
    the ``hot_keys`` most frequent keys are broadcast, so rows with those keys avoid a shuffle. All other rows are
    shuffled, and none of their keys can account for more than 1/``hot_keys`` of the data.
    """
    lookup_df = checkpoint(lookup_df)
    if _estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return _null_safe_join(rows, broadcast(lookup_df), keys, how)
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("_frequency"))
    hot_keys_df = broadcast(
        checkpoint(
            key_counts_df.orderBy(desc("_frequency")).limit(hot_keys).select(*keys)
        )
    )
    hot_df = _null_safe_join(
        _null_safe_join(rows, hot_keys_df, keys, "semi"),
        broadcast(_null_safe_join(lookup_df, hot_keys_df, keys, "semi")),
        keys,
        how,
    )
    cold_df = _null_safe_join(
        _null_safe_join(rows, hot_keys_df, keys, "anti"),
        lookup_df.hint("merge"),
        keys,
        how,
    )
    return hot_df.unionByName(cold_df)


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    condition = expr(
        " AND ".join(
            f"{sql.name(key)} <=> {alias}" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size as 8 bytes per row and per field, plus the byte length of non-numeric fields as strings."""
    non_numeric_cols = [
        sql.name(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    lengths = [
        f"coalesce(octet_length(string({column})), 0)" for column in non_numeric_cols
    ]
    row_size = " + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths])
    return df.selectExpr(f"coalesce(sum({row_size}), 0)").first()[0]
