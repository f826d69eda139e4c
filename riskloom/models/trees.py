"""Vectorised predictions and Shapley values for one decision tree, computed on a batch of rows within a task.

``columns`` holds the batch with shape (n_features, n_rows). Values less than or equal to the threshold go left.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as one array per node property, with the root at index 0.

    A leaf has feature -1 and is its own left and right child. Only leaves have a ``value``. Derived arrays are
    computed lazily and cached once per worker.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    weight: np.ndarray
    value: np.ndarray

    @property
    def expected_value(self) -> float:
        """The mean leaf value, weighted by training weight."""
        return float(self.weight @ self.value / self.weight[0])

    @property
    def depth(self) -> int:
        """The maximum number of splits on a root-to-leaf path."""
        return len(self._splits_by_level)

    def predict(self, columns: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        n_rows = columns.shape[1]
        flat_values = columns.ravel()
        children = self.children.ravel()
        offsets = self.feature.clip(0) * n_rows
        row_indices = np.arange(n_rows)
        nodes = np.zeros(n_rows, dtype=int)
        for _ in self._splits_by_level:
            nodes = children[
                2 * nodes
                + (flat_values[offsets[nodes] + row_indices] > self.threshold[nodes])
            ]
        return self.value[nodes]

    def add_shapley_values(self, columns: np.ndarray, totals: np.ndarray) -> None:
        """Add each feature's exact Shapley value for each row's prediction to ``totals`` in place.

        The value of a feature coalition is the expected prediction when splits on its features follow the row and all
        other splits average both children by training weight (Lundberg, Erion and Lee 2018).

        Let each feature join the coalition with probability t. A Shapley value is then the integral over t of the
        feature's expected marginal contribution (Owen 1972). On the path to a leaf, a feature contributes the factor
        ``t * on_path + (1 - t) * cover``, where ``on_path`` is whether the row satisfies all its splits and ``cover``
        is the fraction of training weight that does. The integrand is thus a polynomial of degree below the number of
        features on a path. Gauss-Legendre quadrature integrates it exactly from a few values of t in one traversal.
        """
        (steps, gains), has_nonzero_leaf = (
            self._quadrature_tables,
            self._leads_to_a_value,
        )
        all_rows = np.ones(columns.shape[1], dtype=bool)

        def traverse(
            node: int, product: np.ndarray | float, path_masks: dict[int, np.ndarray]
        ) -> np.ndarray | float:
            """Return the subtree's contribution to the expected coalition value, for every t and row."""
            feature = self.feature[node]
            if feature < 0:
                return product
            was_on_path = path_masks.get(feature, all_rows)
            goes_right = was_on_path & (columns[feature] > self.threshold[node])
            values = []
            for child, on_path in zip(
                self.children[node], (was_on_path ^ goes_right, goes_right)
            ):
                if has_nonzero_leaf[child]:
                    cases = np.array(
                        [~was_on_path, was_on_path ^ on_path, on_path], dtype=float
                    )
                    values.append(
                        traverse(
                            child,
                            steps[child] @ cases * product,
                            {**path_masks, feature: on_path},
                        )
                    )
                    totals[feature] += np.einsum(
                        "cr,cr->r", gains[child] @ values[-1], cases[1:]
                    )
            return reduce(np.add, values) if values else 0.0

        traverse(0, 1.0, {})

    @cached_property
    def _splits_by_level(self) -> list[np.ndarray]:
        levels, nodes = [], np.zeros(1, dtype=int)
        while len(splits := nodes[self.feature[nodes] >= 0]):
            levels.append(splits)
            nodes = self.children[splits].ravel()
        return levels

    @cached_property
    def _leads_to_a_value(self) -> np.ndarray:
        """Whether each node's subtree has a non-zero leaf. Other subtrees contribute nothing for any row."""
        has_nonzero_leaf = self.value != 0
        for splits in reversed(self._splits_by_level):
            has_nonzero_leaf[splits] = has_nonzero_leaf[self.children[splits]].any(
                axis=1
            )
        return has_nonzero_leaf

    @cached_property
    def _quadrature_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables for the effect of each node's parent split at every quadrature point t.

        A row left the path at an earlier split on the same feature, leaves it at this split, or stays on it. ``steps``
        is the multiplier on the feature's factor in those three cases, times the value at a leaf. ``gains`` covers the
        last two: the change in the feature's marginal contribution per unit of value, times the quadrature weight.
        """
        cover, prev_cover, max_path_features = self._covers()
        points, weights = np.polynomial.legendre.leggauss(
            max(1, (max_path_features + 1) // 2)
        )
        t = (points + 1) / 2
        on_factor = t + (1 - t) * cover
        off_factor = (1 - t) * cover
        prev_on = t + (1 - t) * prev_cover
        prev_off = (1 - t) * prev_cover

        steps = np.stack(
            [off_factor / prev_off, off_factor / prev_on, on_factor / prev_on], axis=2
        )
        steps *= np.where(self.feature < 0, self.value, 1)[:, None, None]
        gains = (
            np.stack([-cover / off_factor, (1 - cover) / on_factor], axis=1)
            - ((1 - prev_cover) / prev_on)[:, None]
        )
        return steps, gains * weights / 2

    def _covers(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each node's feature cover after and before its parent split, and the maximum features on a path."""
        cover, prev_cover = np.ones((2, len(self.feature)))
        parent, n_features = np.zeros((2, len(self.feature)), dtype=int)
        for depth, splits in enumerate(self._splits_by_level):
            # Find the nearest node on the path whose parent splits on the same feature, defaulting to the root.
            nearest, ancestor = np.zeros_like(splits), splits
            for _ in range(depth):
                is_nearest = (nearest == 0) & (
                    self.feature[parent[ancestor]] == self.feature[splits]
                )
                nearest = np.where(is_nearest, ancestor, nearest)
                ancestor = parent[ancestor]
            for child in self.children[splits].T:
                parent[child], n_features[child] = splits, n_features[splits] + (
                    nearest == 0
                )
                prev_cover[child] = cover[nearest]
                cover[child] = cover[nearest] * self.weight[child] / self.weight[splits]
        return cover[:, None], prev_cover[:, None], int(n_features.max())
