"""Tree ensembles represented as a table with one row per tree. All stored tree models use this format."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, zip_with

from riskloom.functions import sql
from riskloom.functions.decisions import prediction
from riskloom.functions.numeric import logistic
from riskloom.models.classifiers import Classifier, ModelError
from riskloom.models.trees import Tree
from riskloom.operators.aggregate import aggregate
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.ordering import rank_features
from riskloom.operators.reshape import complete, evaluate_once, union_all
from riskloom.runtime import checkpoint, collect_bounded, distribute_package

# Maximum nodes per broadcast group. Each takes 48 bytes, and up to ten times that when computing Shapley values.
GROUP_NODES = 500_000
MAX_TREES = 100_000

_TREE_SCHEMA = """tree_id long, nodes array<struct<
    feature_name: string, threshold: double, left_node: int, right_node: int, weight: double, leaf_value: double>>"""

# Rows per SHAP batch, sized so that the arrays along a tree path stay in the CPU cache.
_SHAP_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Forest(Classifier):
    """A tree ensemble. Leaf values are averaged to a probability or, if ``boosted``, added to ``intercept`` as log odds.

    ``base_value`` is the expected output when no feature is known. Outputs and Shapley values are additive over trees,
    so the trees are broadcast in ``groups`` of bounded size and applied in one pass over the data per group.
    """

    kind: ClassVar[str] = "trees"

    table: DataFrame
    names: Sequence[str]
    boosted: bool
    intercept: float
    split_features: Sequence[str]
    base_value: float
    groups: Sequence[Broadcast]
    n_trees: int

    @classmethod
    def of(
        cls,
        trees_df: DataFrame,
        names: Sequence[str] | None = None,
        boosted: bool = False,
        intercept: float = 0.0,
        group_nodes: int = GROUP_NODES,
    ) -> Self:
        """Build a forest from a DataFrame with the ``tree_id`` and ``nodes`` columns of the ``saved_trees`` schema."""
        spark = trees_df.sparkSession
        distribute_package(spark)
        summaries = trees_df.selectExpr(
            "tree_id",
            "size(nodes)",
            "array_distinct(array_compact(nodes.feature_name))",
        )
        summaries = sorted(collect_bounded(summaries, MAX_TREES, "trees in a model"))
        if not summaries:
            raise ModelError("The stored model has no trees")
        features = sorted(
            {name for *_, tree_features in summaries for name in tree_features}
        )
        groups, base_value = [], intercept
        for first_id, last_id in _id_ranges(summaries, group_nodes):
            nodes = (
                trees_df.where(col("tree_id").between(first_id, last_id))
                .toArrow()
                .sort_by("tree_id")["nodes"]
            )
            trees = [_tree(tree.values, features) for tree in nodes]
            base_value += sum(tree.expected_value for tree in trees) / (
                1 if boosted else len(summaries)
            )
            groups.append(spark.sparkContext.broadcast(trees))
        names = features if names is None else list(names)
        return cls(
            trees_df,
            names,
            boosted,
            intercept,
            features,
            base_value,
            groups,
            len(summaries),
        )

    @classmethod
    def of_trees(
        cls,
        spark: SparkSession,
        trees: Sequence[Tree],
        names: Sequence[str],
        boosted: bool,
        group_nodes: int,
    ) -> Self:
        """Build a forest from in-memory trees whose feature indices refer to ``names``."""
        distribute_package(spark)
        used_indices = np.unique(
            np.concatenate(
                [np.unique(tree.feature[tree.feature >= 0]) for tree in trees]
            )
        )
        features = [names[index] for index in used_indices]
        index_map = np.full(len(names) + 1, -1)
        index_map[used_indices] = np.arange(len(used_indices))
        groups, group_dfs = [], []
        for first_id, last_id in _id_ranges(
            [(k, len(tree.feature), None) for k, tree in enumerate(trees)], group_nodes
        ):
            group = [
                replace(tree, feature=index_map[tree.feature])
                for tree in trees[first_id : last_id + 1]
            ]
            groups.append(spark.sparkContext.broadcast(group))
            group_dfs.append(_trees_to_df(spark, groups[-1], first_id, features))
        base_value = sum(tree.expected_value for tree in trees) / (
            1 if boosted else len(trees)
        )
        return cls(
            union_all(group_dfs),
            list(names),
            boosted,
            0.0,
            features,
            base_value,
            groups,
            len(trees),
        )

    @property
    def features(self) -> Sequence[str]:
        """The features used in at least one split."""
        return self.split_features

    def with_probability(
        self, matrix: FeatureMatrix, alias: str = "p_default"
    ) -> FeatureMatrix:
        """Add each row's probability of default. A null feature array yields null."""
        to_columns = partial(
            _extract_feature_columns,
            width=len(matrix.names),
            slots=self.slots_in(matrix.names),
        )
        return self._with_probability(matrix, alias, to_columns)

    def score_in_tasks(self, matrix: FeatureMatrix) -> DataFrame:
        """Like ``score``, but prepare the features in batches inside the tasks that apply the trees."""
        self.slots_in(matrix.names)
        df, to_values = matrix.select(self.features).for_tasks()

        def to_columns(batch: pa.Array) -> np.ndarray:
            return np.ascontiguousarray(to_values(batch.drop_null()).T)

        scores = self._with_probability(
            FeatureMatrix(df, []), "p_default", to_columns
        ).keys()
        return scores.selectExpr("*", f"{prediction()} AS prediction")

    def _with_probability(
        self,
        matrix: FeatureMatrix,
        alias: str,
        to_columns: Callable[[pa.Array], np.ndarray],
    ) -> FeatureMatrix:
        def sum_leaf_values(trees: Broadcast) -> Column:
            @arrow_udf("double")
            def score_trees(batch: pa.Array) -> pa.Array:
                columns = to_columns(batch)
                is_null = batch.is_null().to_numpy(zero_copy_only=False)
                sums = np.zeros(len(batch))
                sums[~is_null] = sum(tree.predict(columns) for tree in trees.value)
                return pa.array(sums, mask=is_null)

            return score_trees(FEATURES)

        summed = self._over_groups(
            matrix, alias, sum_leaf_values, lambda acc, x: acc + x
        )
        output = (
            logistic(f"{alias} + {sql.number(self.intercept)}")
            if self.boosted
            else f"{alias} / {self.n_trees}"
        )
        return summed.with_column(alias, expr(output))

    def explain(self, matrix: FeatureMatrix) -> FeatureMatrix:
        """Add exact per-feature Shapley values as ``attributions``. They sum to the output minus ``base_value``."""
        indices = self.slots_in(matrix.names)
        width = len(matrix.names)
        divisor = 1 if self.boosted else self.n_trees

        def sum_shapley_values(trees: Broadcast) -> Column:
            @arrow_udf("array<double>")
            def explain_trees(batch: pa.Array) -> pa.Array:
                columns = _extract_feature_columns(batch, width, indices)
                totals = np.zeros_like(columns)
                for start in range(0, len(batch), _SHAP_BATCH_ROWS):
                    batch_slice = np.s_[:, start : start + _SHAP_BATCH_ROWS]
                    for tree in trees.value:
                        tree.add_shapley_values(
                            columns[batch_slice], totals[batch_slice]
                        )
                values = np.zeros((len(batch), width))
                values[:, indices] = totals.T / divisor
                return pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * width, values.ravel()
                )

            return explain_trees(FEATURES)

        def add_arrays(left: Column, right: Column) -> Column:
            return zip_with(left, right, lambda x, y: x + y)

        return self._over_groups(matrix, "attributions", sum_shapley_values, add_arrays)

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the trees and return the metadata that ``load`` needs to restore the model."""
        return save_trees(self.table, folder, self.names, self.boosted, self.intercept)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> Self:
        """Restore a forest from the trees and metadata produced by ``save``."""
        return cls.of(spark.read.parquet(f"{folder}/trees"), **metadata)

    def _over_groups(
        self,
        matrix: FeatureMatrix,
        alias: str,
        apply_group: Callable[[Broadcast], Column],
        combine: Callable[[Column, Column], Column],
    ) -> FeatureMatrix:
        """Sum the per-group results. Batch input is checkpointed between groups so a task holds one group at a time."""
        df = matrix.rows.withColumn(alias, evaluate_once(apply_group(self.groups[0])))
        for trees in self.groups[1:]:
            df = df if df.isStreaming else checkpoint(df)
            df = df.withColumn(
                alias, evaluate_once(combine(col(alias), apply_group(trees)))
            )
        return FeatureMatrix(df, matrix.names)


def save_trees(
    trees_df: DataFrame,
    folder: str,
    names: Sequence[str],
    boosted: bool,
    intercept: float = 0.0,
) -> dict:
    """Write the trees to Parquet and return the metadata that ``Forest.load`` needs."""
    trees_df.write.parquet(f"{folder}/trees")
    return {"names": list(names), "boosted": boosted, "intercept": intercept}


def from_counts(model_trees: DataFrame) -> DataFrame:
    """Convert trees with row counts, as in ``model_trees``, to trees whose leaf values are default rates."""
    node_expr = """struct(node.feature_name, node.threshold, node.left_node, node.right_node, double(node.n_rows) AS weight,
        if(node.feature_name IS NULL, node.n_default / node.n_rows, NULL) AS leaf_value)"""
    return model_trees.selectExpr(
        "tree_id", f"transform(nodes, node -> {node_expr}) AS nodes"
    )


def impurity_importance(model_trees: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``importance`` and ``feature_rank`` for each ``model_version`` and ``feature_name``.

    Importance is the feature's share of a tree's decrease in Gini impurity, averaged over the trees with a positive
    decrease. The formula is arranged to give exactly 0 for a split whose children have the same default rate.
    """
    splits_expr = """transform(
        filter(nodes, node -> node.feature_name IS NOT NULL),
        node -> struct(node.feature_name AS feature_name, nodes[node.left_node] AS low, nodes[node.right_node] AS high)
    )"""
    squared_rate_diff = (
        "pow(low.n_default / low.n_rows - high.n_default / high.n_rows, 2)"
    )
    gain_expr = f"sum(2 * {squared_rate_diff} * low.n_rows * high.n_rows / (low.n_rows + high.n_rows))"
    splits_df = model_trees.selectExpr(
        "model_version", "tree_id", f"inline({splits_expr})"
    )
    gains = aggregate(
        splits_df, ["model_version", "tree_id", "feature_name"], {"gain": gain_expr}
    ).where("gain > 0")
    shares = gains.selectExpr(
        "*", "gain / sum(gain) OVER (PARTITION BY model_version, tree_id) AS share"
    )
    totals = aggregate(
        shares, ["model_version", "feature_name"], {"total": "sum(share)"}
    )
    # Each tree's shares sum to 1, so a version's shares sum to its number of trees with positive gain.
    importance_expr = (
        "total / round(sum(total) OVER (PARTITION BY model_version)) AS importance"
    )
    versions = model_trees.select("model_version").distinct()
    all_keys = versions.selectExpr(
        "model_version", f"explode({sql.texts(features)}) AS feature_name"
    )
    scores = complete(
        totals.selectExpr("model_version", "feature_name", importance_expr),
        all_keys,
        ["importance"],
    )
    return rank_features(scores, "feature_name", "importance", ["model_version"])


def _id_ranges(summaries: Sequence[tuple], group_nodes: int) -> list[list[int]]:
    """Group trees into inclusive ID ranges of at most ``group_nodes`` nodes. A larger tree gets its own range."""
    ranges, capacity = [], 0
    for tree_id, n_nodes, _ in summaries:
        if n_nodes > capacity:
            ranges.append([tree_id, tree_id])
            capacity = group_nodes
        ranges[-1][1], capacity = tree_id, capacity - n_nodes
    return ranges


def _tree(nodes: pa.StructArray, features: Sequence[str]) -> Tree:
    def get_field(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    feature = (
        pc.index_in(nodes.field("feature_name"), pa.array(features, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    children = [
        np.where(feature < 0, np.arange(len(nodes)), get_field(side))
        for side in ("left_node", "right_node")
    ]
    value = np.where(feature < 0, get_field("leaf_value"), 0)
    return Tree(
        feature.astype(int),
        get_field("threshold"),
        np.column_stack(children),
        get_field("weight"),
        value,
    )


def _trees_to_df(
    spark: SparkSession, trees: Broadcast, first_id: int, features: Sequence[str]
) -> DataFrame:
    """Convert a broadcast group of trees to a DataFrame with one row per tree. The inverse of ``_tree``."""

    def serialize_trees(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_id, tree in enumerate(trees.value, first_id):
            is_leaf = tree.feature < 0
            fields = {
                "feature_name": pa.array(features, pa.string()).take(
                    pa.array(tree.feature, mask=is_leaf)
                ),
                "threshold": pa.array(tree.threshold, mask=is_leaf),
                "left_node": pa.array(
                    tree.children[:, 0].astype(np.int32), mask=is_leaf
                ),
                "right_node": pa.array(
                    tree.children[:, 1].astype(np.int32), mask=is_leaf
                ),
                "weight": pa.array(tree.weight),
                "leaf_value": pa.array(tree.value, mask=~is_leaf),
            }
            nodes = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            yield pa.record_batch(
                {
                    "tree_id": [tree_id],
                    "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
                }
            )

    return spark.range(0, 1, numPartitions=1).mapInArrow(serialize_trees, _TREE_SCHEMA)


def _extract_feature_columns(
    batch: pa.Array, width: int, slots: Sequence[int]
) -> np.ndarray:
    """Return the selected features as a contiguous (n_features, n_rows) array, skipping null feature arrays."""
    values = batch.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(batch) - batch.null_count, width)[:, slots].T
    )
