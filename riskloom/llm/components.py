"""Compute connected components from the links found in blocks of a similarity matrix.

Instead of emitting every matching pair, a block emits one row per linked member, with its link count and the smallest
id reachable within the block. This preserves counts and connectivity while keeping the output linear in the block's
side length. Cliques, whose members are known to be linked without comparison, produce the same rows from a single
aggregation.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from riskloom.llm import arrays
from riskloom.llm.corpus import materialize_intermediate
from riskloom.operators.joins import skew_aware_join
from riskloom.runtime import distribute_package

LINK_SCHEMA = "id long, reaches long, links long"
EDGES_PER_TASK = 1_000_000


class BlockMembers(NamedTuple):
    """One side of a block: representative ids and the number of identical rows each represents."""

    ids: np.ndarray
    copies: np.ndarray


def summarize_block(
    left: BlockMembers, right: BlockMembers, adjacency: np.ndarray
) -> np.ndarray:
    """Summarise a left-by-right adjacency mask as ``LINK_SCHEMA`` rows. Each link must be marked only once."""
    if not adjacency.any():
        return np.empty((0, 3), np.int64)
    ids, nodes = np.unique(np.concatenate((left.ids, right.ids)), return_inverse=True)
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(
        link_counts,
        nodes,
        np.concatenate((adjacency @ right.copies, left.copies @ adjacency)),
    )
    # Each member's first link connects most of a dense block, leaving few cross-component links to enumerate.
    left_nodes, right_nodes = np.split(nodes, [len(left.ids)])
    first_neighbors = np.concatenate(
        (right_nodes[adjacency.argmax(axis=1)], left_nodes[adjacency.argmax(axis=0)])
    )
    has_link = np.concatenate((adjacency.any(axis=1), adjacency.any(axis=0)))
    roots = _find_component_roots(len(ids), nodes[has_link], first_neighbors[has_link])
    rows, columns = np.nonzero(
        adjacency & (roots[left_nodes, None] != roots[right_nodes])
    )
    roots = _find_component_roots(
        len(ids), roots[left_nodes[rows]], roots[right_nodes[columns]]
    )[roots]
    return np.column_stack((ids, ids[roots], link_counts))[link_counts > 0]


def build_link_batch(summaries: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Concatenate zero or more block summaries into one record batch."""
    rows = np.concatenate([np.empty((0, 3), np.int64), *summaries])
    return pa.record_batch(list(rows.T.copy()), ["id", "reaches", "links"])


def clique_links(df: DataFrame) -> DataFrame:
    """Build ``LINK_SCHEMA`` rows from ``id``, ``copies`` and ``clique``, treating each clique as fully connected."""
    totals_df = df.groupBy("clique").agg(
        F.min("id").alias("reaches"), F.sum("copies").alias("total")
    )
    return skew_aware_join(df, totals_df, ["clique"], "inner").selectExpr(
        "id", "reaches", "total - copies AS links"
    )


def with_components(members_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to rows that have ``representative`` and ``copies`` columns.

    ``links_df`` follows ``LINK_SCHEMA`` and references representative ids. Duplicates count as linked to each other.
    """
    links_df = materialize_intermediate(links_df)
    components_df = connected_components(links_df.select("id", "reaches"))
    linked_df = (
        links_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "id", "left")
    )
    # Materialise first so both sides of the final join are plain shuffles, whose skewed partitions Spark can split.
    linked_df = materialize_intermediate(
        linked_df.withColumnRenamed("id", "representative")
    )
    return members_df.join(linked_df, "representative", "left").select(
        *members_df.columns,
        coalesce("component_id", "representative").alias("component_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component_id`` (the smallest reachable id) for every node except the component roots.

    In each iteration, every task contracts its local edges into stars. Each node then takes its smallest neighbour as
    its parent and all edges are relinked to those parents, halving every path. Iteration stops when only disjoint stars
    remain. No step collects all edges of one node or component, so either can safely span most of the graph.
    """
    distribute_package(edges_df.sparkSession)
    edges_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    while True:
        edges_df = edges_df.where("high != low")
        n_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        edges_df = materialize_intermediate(
            edges_df.repartition(n_partitions, "high", "low").mapInArrow(
                _contract_edges, "high long, low long"
            )
        )
        if _are_disjoint_stars(edges_df):
            return edges_df.toDF("id", "component_id")
        edges_df = materialize_intermediate(_relink_to_parents(edges_df))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack((arrays.column(batch, "high"), arrays.column(batch, "low")))
        for batch in batches
    ]
    if endpoints:
        ids, nodes = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        roots = ids[_find_component_roots(len(ids), *nodes.reshape(2, -1))]
        yield pa.record_batch({"high": ids[ids != roots], "low": roots[ids != roots]})


def _are_disjoint_stars(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(high AS id, 1 AS upward), struct(low AS id, 0 AS upward)))"
    )
    nodes_df = endpoints_df.groupBy("id").agg(
        F.sum("upward").alias("upward"), count("*").alias("degree")
    )
    return nodes_df.where("upward > 0 AND degree > 1").isEmpty()


def _relink_to_parents(edges_df: DataFrame) -> DataFrame:
    parents_df = materialize_intermediate(
        edges_df.groupBy("high").agg(F.min("low").alias("parent"))
    )
    relinked_df = edges_df.join(parents_df, "high").join(
        parents_df.toDF("low", "above"), "low", "left"
    )
    relinked_df = relinked_df.selectExpr(
        "IF(low = parent, high, parent) AS one", "coalesce(above, low) AS other"
    )
    return relinked_df.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using vectorised union-find."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
