"""Exact k-nearest-neighbour joins that avoid an all-pairs comparison.

Both joins keep only the k donors with the smallest keys at each position, and deduplicate the query positions before
searching. Duplicate rows therefore add no search cost, and the result is unchanged.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from riskloom.operators.cells import (
    FAN_OUT,
    SpatialPartitioner,
    shard_cells,
    cogroup_shards,
)
from riskloom.operators.ordering import top_k_per_group, running_totals
from riskloom.operators.space import find_k_nearest
from riskloom.runtime import checkpoint

DONORS_PER_CELL = 2048

# Maximum number of queries per task, as a multiple of the target number of donors per cell.
_QUERIES_PER_DONOR = 16


def find_nearest_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    axes: Sequence[str],
    scales: Sequence[float],
    k: int,
    donors_per_cell: int = DONORS_PER_CELL,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find the ``k`` nearest donors for each distinct query position. Return the ``axes``, ``key`` and ``value``.

    Distance is Euclidean after multiplying each axis by its scale; ties are broken by the smaller ``key``.

    The space is partitioned into cells with a bounded number of donors. Each query first searches its own cell. The
    distance to the k-th nearest donor there bounds the search radius, and all other cells within it are searched next.
    """
    weights = np.array(scales, dtype=float)
    donors = checkpoint(
        top_k_per_group(donors.select(*axes, "key", "value"), axes, ["key"], k)
    )
    partitioner, partitioned_donors = SpatialPartitioner.around(
        donors, axes, weights, max(donors_per_cell, k), fan_out
    )

    def search(cell_queries: DataFrame) -> DataFrame:
        return _search_cells(
            *shard_cells(
                cell_queries, partitioned_donors, _QUERIES_PER_DONOR * donors_per_cell
            ),
            axes,
            weights,
            k
        )

    local_matches = checkpoint(
        search(partitioner.homes(queries.select(*axes).distinct()))
    )
    radius_queries = local_matches.where("reach IS NOT NULL").select(
        *axes, "reach", col("cell").alias("home")
    )
    candidates = local_matches.unionByName(
        search(
            partitioner.within_reach(radius_queries)
            .where("cell != home")
            .select(*axes, "cell")
        )
    )
    return top_k_per_group(candidates, axes, ["distance", "key"], k).select(
        *axes, "key", "value"
    )


def find_nearest_neighbours_1d(
    queries: DataFrame, donors: DataFrame, k: int
) -> DataFrame:
    """Return the ``key`` and ``value`` of the k nearest donors for each distinct query ``block`` and ``position``.

    Only donors in the same non-null block are considered; ties are broken by the smaller ``key``.

    Distinct donor positions are ranked within each block. The k nearest donors must lie within k ranks on either
    side of the query, so an equi-join on the rank finds them.
    """
    position_cols = ["block", "position"]
    flagged = queries.select(
        *position_cols, lit(0).alias("held"), lit(True).alias("sought")
    ).union(donors.select(*position_cols, lit(1), lit(False)))
    positions = flagged.groupBy(*position_cols).agg(
        F.max("held").alias("held"), F.max("sought").alias("sought")
    )
    ranked = checkpoint(running_totals(positions, ["block"], ["position"], ["held"]))

    donor_ranks = ranked.where("held = 1").select(
        *position_cols, col("held_through").alias("stop")
    )
    ranked_donors = top_k_per_group(donors, position_cols, ["key"], k).join(
        donor_ranks.hint("merge"), position_cols
    )
    candidate_rank = explode(
        sequence(col("held_through") - (k - 1), col("held_through") + k)
    ).alias("stop")
    candidates = (
        ranked.where("sought")
        .select(*position_cols, candidate_rank)
        .join(
            ranked_donors.withColumnRenamed("position", "donor_position").hint("merge"),
            ["block", "stop"],
        )
        .withColumn("distance", F.abs(col("position") - col("donor_position")))
    )
    return top_k_per_group(candidates, position_cols, ["distance", "key"], k).select(
        *position_cols, "key", "value"
    )


def _search_cells(
    queries: DataFrame,
    donors: DataFrame,
    axes: Sequence[str],
    weights: np.ndarray,
    k: int,
) -> DataFrame:
    """Find each query's nearest donors in its ``cell``. A query's last row holds its search radius in ``reach``."""

    def search_shard(query_table: pa.Table, donor_table: pa.Table) -> pa.Table:
        donor_table = donor_table.sort_by("key")
        distances = np.zeros((0, k))
        indices = np.zeros((0, k), dtype=int)
        if len(query_table) and len(donor_table):
            donor_points, query_points = (
                np.column_stack(table.select(axes).columns)
                for table in (donor_table, query_table)
            )
            distances, indices = find_k_nearest(donor_points, query_points, weights, k)
        n_queries, n_neighbours = indices.shape
        radii = np.full(indices.shape, np.nan)
        radii[:, -1] = distances[:, -1] if n_neighbours == k else np.inf
        matches = query_table.select([*axes, "cell"]).take(
            np.arange(n_queries).repeat(n_neighbours)
        )
        for column in ("key", "value"):
            matches = matches.append_column(
                column, donor_table[column].take(indices.ravel())
            )
        matches = matches.append_column("distance", pa.array(distances.ravel()))
        return matches.append_column("reach", pa.array(radii.ravel(), from_pandas=True))

    schema_df = donors.selectExpr(
        *axes,
        "cell",
        "key",
        "value",
        "double(NULL) AS distance",
        "double(NULL) AS reach"
    )
    return cogroup_shards(queries, donors, search_shard, schema_df.schema)
