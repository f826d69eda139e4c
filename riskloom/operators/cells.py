"""Spatially partition any number of points into cells with a bounded point count.

The first-level k-d tree is built from a bounded sample and broadcast. Each oversized cell is split again in a separate
task, using a sample of its own points, and those subtrees are stored in a DataFrame. Sampling affects only load
balancing: every point is assigned a cell, and no cell within a point's search radius is ever missed.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, least, lit, pmod, rand, xxhash64
from pyspark.sql.types import StructType

from riskloom.operators.joins import skew_aware_join
from riskloom.operators.space import KDTree, find_cells_within_radius, build_kd_tree
from riskloom.runtime import checkpoint, distribute_package

# Approximate maximum number of child cells per split.
FAN_OUT = 16_384

# A cell is oversized when it exceeds its target point count by this factor.
CELL_OVERFLOW_FACTOR = 4

_SAMPLE_PER_CELL = 16
_POINTS_PER_TASK = 100_000


@dataclass(frozen=True)
class SpatialPartitioner:
    """A broadcast first-level k-d tree, plus a table per deeper level with the ``tree`` of each split ``cell``."""

    axes: Sequence[str]
    scales: np.ndarray
    first_level: Broadcast
    deeper: Sequence[DataFrame] = ()

    @classmethod
    def around(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        scales: np.ndarray,
        per_cell: int,
        fan_out: int = FAN_OUT,
    ) -> tuple[Self, DataFrame]:
        """Fit cells of about ``per_cell`` points; return the partitioner and the points with their ``cell``.

        At most ``per_cell`` points may have the same coordinates.
        """
        spark = points.sparkSession
        n_points = points.count()
        distribute_package(spark)
        sample_size = _SAMPLE_PER_CELL * min(math.ceil(n_points / per_cell), fan_out)
        sample = (
            points.select(*axes)
            .sample(min(1.0, sample_size / max(n_points, 1)), seed=0)
            .limit(2 * sample_size)
            .toArrow()
        )
        tree = build_kd_tree(_coordinates(sample, axes), scales, _SAMPLE_PER_CELL)
        partitioner = cls(axes, scales, spark.sparkContext.broadcast(tree))
        while True:
            assigned = checkpoint(partitioner.homes(points))
            oversized_cells = (
                assigned.groupBy("cell")
                .count()
                .where(col("count") > CELL_OVERFLOW_FACTOR * per_cell)
            )
            if n_points <= CELL_OVERFLOW_FACTOR * per_cell or oversized_cells.isEmpty():
                return partitioner, assigned
            points_to_split = skew_aware_join(
                assigned, oversized_cells, ["cell"], "inner"
            )
            partitioner = replace(
                partitioner,
                deeper=[
                    *partitioner.deeper,
                    partitioner._cut(points_to_split, per_cell, fan_out),
                ],
            )

    def homes(self, points: DataFrame) -> DataFrame:
        """Assign each point to the ``cell`` that contains it."""
        return self.within_reach(points.withColumn("reach", lit(-1.0))).drop("reach")

    def within_reach(self, points: DataFrame) -> DataFrame:
        """Return a row per point and ``cell`` that contains it or is within its squared search radius, ``reach``."""
        axes = self.axes
        scales = self.scales
        first_level = self.first_level
        schema = points.withColumn("cell", lit("")).schema.toNullable()

        def assign_first_level(batch: pa.RecordBatch) -> pa.RecordBatch:
            return _replicate_to_cells(batch, first_level.value, "", axes, scales)

        def assign_child_cells(rows: pa.Table, trees: pa.Table) -> pa.Table:
            tree = json.loads(trees["tree"][0].as_py())
            cell = trees["cell"][0].as_py()
            return _replicate_to_cells(
                rows.drop_columns("cell"), tree, cell, axes, scales
            ).select(schema.names)

        assigned = points.mapInArrow(
            lambda batches: map(assign_first_level, batches), schema
        )
        for trees in self.deeper:
            assigned = checkpoint(
                skew_aware_join(
                    assigned, trees.selectExpr("cell", "true AS _is_cut"), ["cell"]
                )
            )
            sharded = shard_cells(
                assigned.where("_is_cut").drop("_is_cut"), trees, _POINTS_PER_TASK
            )
            assigned = (
                assigned.where("_is_cut IS NULL")
                .drop("_is_cut")
                .unionByName(cogroup_shards(*sharded, assign_child_cells, schema))
            )
        return assigned

    def _cut(self, points: DataFrame, per_cell: int, fan_out: int) -> DataFrame:
        """Build a k-d subtree for each cell. ``points`` must include each cell's point ``count``."""
        axes, scales = self.axes, self.scales

        def build_subtree(sample: pa.Table) -> pa.Table:
            tree = build_kd_tree(_coordinates(sample, axes), scales, _SAMPLE_PER_CELL)
            return pa.table({"cell": sample["cell"][:1], "tree": [json.dumps(tree)]})

        sample_fraction = _SAMPLE_PER_CELL * least(
            lit(1 / per_cell), fan_out / col("count")
        )
        sample = points.where(rand(len(self.deeper)) < sample_fraction).select(
            "cell", *axes
        )
        return checkpoint(
            sample.groupBy("cell").applyInArrow(
                build_subtree, "cell string, tree string"
            )
        )


def shard_cells(
    queries: DataFrame, index_rows: DataFrame, queries_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Salt queries with a bounded-size ``shard`` within their ``cell``, and replicate its index rows to every shard.

    Cells are balanced on the indexed points only, so any number of queries may fall into one cell.
    """
    queries = checkpoint(queries)
    shard_counts = queries.groupBy("cell").agg(
        ceil(count("*") / queries_per_shard).alias("n_shards")
    )
    shard_id = pmod(xxhash64(*queries.columns), col("n_shards"))
    all_shards = shard_counts.selectExpr(
        "cell", "explode(sequence(0, n_shards - 1)) AS shard"
    )
    return (
        skew_aware_join(queries, shard_counts, ["cell"]).select(
            *queries.columns, shard_id.alias("shard")
        ),
        index_rows.join(all_shards.hint("shuffle_hash"), "cell"),
    )


def cogroup_shards(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[..., pa.Table],
    schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames by ``cell`` and ``shard`` and apply ``func`` to each group."""
    # Both sides may share lineage. Re-aliasing the columns avoids ambiguous references.
    left, right = (
        df.toDF(*df.columns).groupBy("cell", "shard") for df in (left_df, right_df)
    )
    return left.cogroup(right).applyInArrow(func, schema.toNullable())


def _coordinates(rows: pa.RecordBatch | pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack(rows.select(axes).columns)


def _replicate_to_cells[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, tree: KDTree, parent_path: str, axes: Sequence[str], scales: np.ndarray
) -> Rows:
    """Replicate each row to every cell of the tree within its search radius. Cells are identified by their path."""
    matches = [
        (0, np.empty(0, int)),
        *find_cells_within_radius(
            tree, _coordinates(rows, axes), scales, rows["reach"].to_numpy()
        ),
    ]
    cell_ids = pa.array(
        np.concatenate([np.full(len(indices), cell) for cell, indices in matches])
    ).cast(pa.string())
    replicated = rows.take(np.concatenate([indices for _, indices in matches]))
    return replicated.append_column(
        "cell", pc.binary_join_element_wise(parent_path, cell_ids, "/")
    )
