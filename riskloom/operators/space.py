"""Spatial partitioning into cells with balanced point counts (Bentley's k-d tree), and k-NN search within a cell.

This is the task-local part of the nearest-neighbour join. Distances are squared Euclidean distances,
with each axis multiplied by its scale.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

# A leaf cell ID, or (axis, threshold, left subtree, right subtree). Values at or below the threshold go left.
KDTree = int | tuple

_BLOCK_POINTS = 128
_BLOCK_QUERIES = 8192


def build_kd_tree(points: np.ndarray, scales: np.ndarray, leaf_size: int) -> KDTree:
    """Split at the median of the widest axis until each cell has at most ``leaf_size`` points or only duplicates."""
    cell_ids = count()

    def split(subset: np.ndarray) -> KDTree:
        if len(subset) <= leaf_size or not np.ptp(subset, axis=0).any():
            return next(cell_ids)
        axis = int(
            np.argmax(
                np.where(np.ptp(subset, axis=0) > 0, subset.std(axis=0) * scales, -1)
            )
        )
        coords = subset[:, axis]
        threshold = min(
            float(np.quantile(coords, 0.5, method="lower")),
            float(coords[coords < coords.max()].max()),
        )
        return (
            axis,
            threshold,
            split(subset[coords <= threshold]),
            split(subset[coords > threshold]),
        )

    return split(points)


def find_cells_within_radius(
    tree: KDTree, points: np.ndarray, scales: np.ndarray, squared_radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the indices of the points inside the cell or within their search radius of it."""
    stack = [(tree, np.arange(len(points)), np.zeros_like(points))]
    while stack:
        node, indices, axis_distances = stack.pop()
        if isinstance(node, int):
            yield node, indices
            continue
        axis, threshold, left, right = node
        coords = points[indices, axis]
        for child, inside in ((left, coords <= threshold), (right, coords > threshold)):
            child_distances = axis_distances.copy()
            child_distances[~inside, axis] = (
                (coords[~inside] - threshold) * scales[axis]
            ) ** 2
            in_range = inside | (child_distances.sum(axis=1) <= squared_radii[indices])
            if in_range.any():
                stack.append((child, indices[in_range], child_distances[in_range]))


def assign_cells(tree: KDTree, points: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return the ID of the cell containing each point."""
    cell_ids = np.zeros(len(points), dtype=np.int32)
    for cell_id, indices in find_cells_within_radius(
        tree, points, scales, np.full(len(points), -1.0)
    ):
        cell_ids[indices] = cell_id
    return cell_ids


def find_k_nearest(
    points: np.ndarray, queries: np.ndarray, scales: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points, ordered by distance, then index."""
    k = min(k, len(points))
    distances = np.full((len(queries), k), np.inf)
    indices = np.full((len(queries), k), len(points))
    tree = build_kd_tree(points, scales, _BLOCK_POINTS)
    blocks = dict(
        find_cells_within_radius(tree, points, scales, np.full(len(points), -1.0))
    )

    def update_neighbours(block: np.ndarray, query_indices: np.ndarray) -> None:
        for start in range(0, len(query_indices), _BLOCK_QUERIES):
            batch = query_indices[start : start + _BLOCK_QUERIES]
            block_distances = (
                ((queries[batch, None] - points[block]) * scales) ** 2
            ).sum(axis=2)
            candidate_distances = np.hstack([distances[batch], block_distances])
            candidate_indices = np.hstack(
                [indices[batch], np.broadcast_to(block, block_distances.shape)]
            )
            top_k = np.lexsort((candidate_indices, candidate_distances))[:, :k]
            distances[batch] = np.take_along_axis(candidate_distances, top_k, axis=1)
            indices[batch] = np.take_along_axis(candidate_indices, top_k, axis=1)

    query_cells = assign_cells(tree, queries, scales)
    for cell_id in np.unique(query_cells):
        update_neighbours(blocks[cell_id], np.flatnonzero(query_cells == cell_id))
    for cell_id, query_indices in find_cells_within_radius(
        tree, queries, scales, distances[:, -1]
    ):
        update_neighbours(
            blocks[cell_id], query_indices[query_cells[query_indices] != cell_id]
        )
    return distances, indices
