"""Deduplicate embeddings by partitioning them with spherical k-means and computing cosine similarity within each cell.

Each label starts as one cell, which k-means splits; oversized cells are split recursively. Centroids are fitted on a
bounded sample of each cell, in a separate task, and every vector is then assigned. A vector's nearest cell is its
primary cell (``home``). It is also replicated to higher-numbered cells whose boundary it is close to, so links across
boundaries are found too, each exactly once. Cells of any size are compared in tiles, which spreads a dense cluster
over many tasks. See A. Abbas et al., "SemDeDup" (2023).

A cell's core consists of its primary vectors within half the threshold angle of the centroid. By the triangle
inequality they form a clique, so they are compared only with the rest of the cell, and the cost of a dense cluster of
near-duplicates is linear in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, count_if, xxhash64

from riskloom.llm import arrays, components, corpus
from riskloom.llm.components import BlockMembers
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.reshape import union_all
from riskloom.runtime import distribute_package, get_shuffle_partitions

THRESHOLD = 0.98

_MIN_TILE_ROWS = 64
_ASSIGNMENT_COLUMNS = ["id", "copies", "embedding", "cell", "home", "core"]
_IS_COMPARABLE = """coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')), false)"""


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors. Only ``reach`` and the cell boundaries affect which links are found.

    A cell of n vectors is split into about sqrt(n) cells, at most ``fan_out``, with centroids fitted on about
    ``sample_rows`` vectors. The offset between two linked vectors across a boundary has a standard deviation of their
    distance divided by sqrt(dimension). Vectors within ``reach`` standard deviations of a boundary are replicated.
    With ``math.inf`` no link is missed.
    """

    fan_out: int = 256
    sample_rows: int = 8192
    iterations: int = 8
    crowded_rows: int = 4096
    tile_rows: int = 1024
    reach: float = 3.0

    def fit(
        self, vectors: np.ndarray, cell_size: int, max_distance: float
    ) -> np.ndarray:
        """Fit unit centroids, dropping any near the centroid of a larger cluster to avoid splitting dense clusters."""
        centroids = vectors[: min(self.fan_out, math.isqrt(cell_size - 1) + 1)]
        for _ in range(self.iterations):
            nearest = (vectors @ centroids.T).argmax(axis=1)
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, vectors)
            norms = np.linalg.norm(sums, axis=1)
            order = np.argsort(-norms, kind="stable")[: np.count_nonzero(norms)]
            centroids = sums[order] / norms[order, None] if len(order) else centroids
        is_close = centroids @ centroids.T > 1 - 2 * max_distance**2 - 1e-9
        keep_mask = np.zeros(len(centroids), bool)
        for i in range(len(centroids)):
            keep_mask[i] = not is_close[i, keep_mask].any()
        return centroids[keep_mask]

    def place(
        self,
        vectors: np.ndarray,
        centroids: np.ndarray,
        max_distance: float,
        primary_in_parent: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Assign vectors to cells, returning the row index, cell index, primary flag and core flag of each assignment.

        A replica in the parent cell goes to all nearby child cells, since its neighbours are not replicated to it.
        """
        cosines = vectors @ centroids.T
        nearest = cosines.argmax(axis=1)
        centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
        margin = max_distance * min(1, self.reach / math.sqrt(vectors.shape[1]))
        near_boundary = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * centroid_distances[nearest] + 1e-12
        )
        rows, cells = np.nonzero(
            near_boundary
            & (np.arange(len(centroids)) >= (nearest * primary_in_parent)[:, None])
        )
        is_primary = primary_in_parent[rows] & (cells == nearest[rows])
        return (
            rows,
            cells,
            is_primary,
            is_primary
            & (cosines[rows, cells] > math.sqrt(1 - max_distance**2 / 4) + 1e-9),
        )


def deduplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and whether it is ``kept`` for its component.

    Rows are linked if they have the same ``label`` and the cosine similarity of their ``embedding``, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest id in the connected component. A row is never
    linked if its label is null, or if its vector is null, empty, zero or has a null or non-finite element. Vectors of
    different dimensions are never linked. Rows are deduplicated by id, keeping the greatest vector, and rows with a
    null id are dropped. Other columns are not read, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and at most at 1")
    distribute_package(vectors.sparkSession)
    rows = vectors.select(col("vec_id").cast("long").alias("id"), "embedding", "label")
    rows = corpus.deduplicate_by_key(rows, "id", ["embedding", "label"])
    comparable = rows.where(_IS_COMPARABLE)
    digests = comparable.selectExpr(
        "id", "xxhash64(label, embedding) AS a", "xxhash64(1, embedding, label) AS b"
    )
    members = corpus.materialize_intermediate(
        corpus.with_representatives(digests, ["a", "b"]).drop("a", "b")
    )
    representatives = comparable.join(
        members.where("id = representative").hint("shuffle_hash"), "id"
    ).selectExpr(
        "id",
        "copies",
        "embedding",
        "to_json(struct(label, size(embedding))) AS cell",
        "true AS home",
        "false AS core",
    )
    rows_per_partition = max(
        members.count() // get_shuffle_partitions(vectors.sparkSession), _MIN_TILE_ROWS
    )
    assignments = union_all(_iter_leaf_cells(representatives, threshold, cells))
    tile_links = _compare_in_tiles(
        assignments, threshold, min(cells.tile_rows, rows_per_partition)
    )
    links = tile_links.union(
        components.clique_links(
            assignments.where("core").selectExpr("id", "copies", "cell AS clique")
        )
    )
    singletons = rows.where(f"NOT {_IS_COMPARABLE}").selectExpr(
        "id", "id AS representative", "1L AS copies"
    )
    clustered = components.with_components(members.unionByName(singletons), links)
    return clustered.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
    )


def _iter_leaf_cells(
    rows: DataFrame, threshold: float, cells: CellConfig
) -> Iterator[DataFrame]:
    """Yield each level's assignments to leaf cells: those small enough, or not halved by the last split."""
    to_split = _with_cell_sizes(corpus.materialize_intermediate(rows))
    while True:
        assignments = _with_cell_sizes(
            corpus.materialize_intermediate(
                _split_cells(to_split, math.sqrt(2 - 2 * threshold), cells)
            )
        )
        should_split = (col("homes") > cells.crowded_rows) & (
            2 * col("homes") <= col("parent_homes")
        )
        yield assignments.where(~should_split)
        to_split = assignments.where(should_split)
        if to_split.isEmpty():
            return


def _with_cell_sizes(assignments: DataFrame) -> DataFrame:
    """Add the per-cell counts ``homes``, ``cores`` and ``rows``, and drop cells with no candidate pairs."""
    sizes = assignments.groupBy("cell").agg(
        count_if("home").alias("homes"),
        count_if("core").alias("cores"),
        count("*").alias("rows"),
    )
    return skew_aware_join(
        assignments, sizes.where("homes > 0 AND rows > 1"), ["cell"], "inner"
    )


def _split_cells(rows: DataFrame, max_distance: float, cells: CellConfig) -> DataFrame:
    def fit_codebook(sample: pa.Table) -> pa.Table:
        centroids = cells.fit(
            _normalize_vectors(sample.sort_by("lot")),
            sample["homes"][0].as_py(),
            max_distance,
        )
        return sample.select(["cell", "homes", "shards"])[:1].append_column(
            "centroids", [[centroids.tobytes()]]
        )

    def assign_cells(shard: pa.Table, codebook: pa.Table) -> pa.Table:
        if not len(shard):
            return shard.select(_ASSIGNMENT_COLUMNS).append_column(
                "parent_homes", codebook["homes"][:0]
            )
        vectors = _normalize_vectors(shard)
        centroids = np.frombuffer(codebook["centroids"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        row_idx, child_idx, is_primary, is_core = cells.place(
            vectors, centroids, max_distance, arrays.column(shard, "home")
        )
        return pa.table(
            {
                **{name: shard[name].take(row_idx) for name in _ASSIGNMENT_COLUMNS[:3]},
                "cell": pc.binary_join_element_wise(
                    codebook["cell"][0], pa.array(child_idx).cast(pa.string()), "/"
                ),
                "home": is_primary,
                "core": is_core,
                "parent_homes": pa.repeat(codebook["homes"][0], len(row_idx)),
            }
        )

    rows = rows.withColumns(
        {"lot": xxhash64("cell", "id"), "shards": ceil(col("rows") / cells.sample_rows)}
    )
    sample = rows.where(f"home AND pmod(lot, homes) < {cells.sample_rows}")
    codebooks = sample.groupBy("cell").applyInArrow(
        fit_codebook, "cell string, homes long, shards long, centroids binary"
    )
    codebooks = codebooks.selectExpr(
        "cell", "explode(sequence(0, shards - 1)) AS shard", "homes", "centroids"
    )
    shards = rows.selectExpr(*_ASSIGNMENT_COLUMNS, "pmod(lot, shards) AS shard")
    schema = (
        shards.select(*_ASSIGNMENT_COLUMNS)
        .schema.toNullable()
        .add("parent_homes", "long")
    )
    return (
        shards.groupBy("cell", "shard")
        .cogroup(codebooks.groupBy("cell", "shard"))
        .applyInArrow(assign_cells, schema)
    )


def _compare_in_tiles(
    assignments: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Hash each cell's non-core and core rows into separate blocks of about ``tile_rows`` and compare them pairwise.

    Pairs of core blocks are skipped.
    """
    non_core_blocks = f"ceil((rows - cores) / {tile_rows})"
    core_blocks = f"ceil(cores / {tile_rows})"
    block_pairs = assignments.where("rows > cores").selectExpr(
        *_ASSIGNMENT_COLUMNS,
        f"IF(core, {non_core_blocks} + pmod(xxhash64(id), {core_blocks}), pmod(xxhash64(id), {non_core_blocks})) AS block",
        f"explode(sequence(0, {non_core_blocks} + IF(core, 0, {core_blocks}) - 1)) AS partner",
    )
    tiles = block_pairs.selectExpr(
        *_ASSIGNMENT_COLUMNS,
        "block",
        "least(block, partner) AS one",
        "greatest(block, partner) AS other",
    )

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        directions = {
            (key[1].as_py(), key[2].as_py()),
            (key[2].as_py(), key[1].as_py()),
        }
        return pa.table(
            components.build_link_batch(
                map(
                    partial(
                        _find_tile_links, tile, _normalize_vectors(tile), threshold
                    ),
                    directions,
                )
            )
        )

    return tiles.groupBy("cell", "one", "other").applyInArrow(
        compare_tile, components.LINK_SCHEMA
    )


def _find_tile_links(
    tile: pa.Table, vectors: np.ndarray, threshold: float, blocks: tuple[int, int]
) -> np.ndarray:
    """Find links from primary rows in the first block to replicas and rows with a greater id in the second."""
    ids, copies, is_primary, block_ids = (
        arrays.column(tile, name) for name in ("id", "copies", "home", "block")
    )
    left = is_primary & (block_ids == blocks[0])
    right = block_ids == blocks[1]
    is_linked = (vectors[left] @ vectors[right].T >= threshold) & (
        ~is_primary[right] | (ids[left, None] < ids[right])
    )
    return components.summarize_block(
        BlockMembers(ids[left], copies[left]),
        BlockMembers(ids[right], copies[right]),
        is_linked,
    )


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
