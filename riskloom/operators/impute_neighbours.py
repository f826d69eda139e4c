"""K-nearest-neighbour (KNN) imputation from donor rows that have an observed value."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.aggregate import aggregate
from riskloom.operators.joins import join_aggregates, skew_aware_join
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.neighbours import (
    DONORS_PER_CELL,
    find_nearest_neighbours,
    find_nearest_neighbours_1d,
)
from riskloom.operators.reshape import melt, union_all, with_columns
from riskloom.operators.scaling import Scaler
from riskloom.runtime import map_concurrently, materialize
from riskloom.sources import files
from riskloom.sources.store import Store

_METADATA_FILE = "_imputer.json"


@dataclass(frozen=True)
class KNNCategoricalImputer:
    """Impute missing categories by majority vote of the nearest training rows.

    ``donors`` holds a ``key``, the standardised features retained by ``scaler``, and the categorical ``columns``.
    """

    donors: DataFrame
    columns: Sequence[str]
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        feature_columns: Sequence[str],
    ) -> Self:
        """Fit with all rows as donors. Distance is Euclidean over the standardised numeric ``feature_columns``."""
        scaler = Scaler.fit(
            FeatureMatrix.of(df, {name: sql.name(name) for name in feature_columns})
        )
        return cls(
            _to_scaled_coordinates(df, key, columns, scaler), list(columns), scaler
        )

    def save(self, store: Store, name: str) -> None:
        """Save the imputer, replacing any stored under the same name."""
        with store.new_version(name) as path:
            self.donors.write.mode("append").parquet(path)
            metadata = {"columns": self.columns, "scaler": self.scaler.to_document()}
            files.write_json(store.spark, f"{path}/{_METADATA_FILE}", metadata)

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load an imputer written by ``save``."""
        metadata = files.read_json(
            store.spark, f"{store.current(name)}/{_METADATA_FILE}"
        )
        return cls(
            store.read_table(name),
            metadata["columns"],
            Scaler.from_document(metadata["scaler"]),
        )

    def transform(self, df: DataFrame, key: str, k: int = 5) -> DataFrame:
        """Impute nulls and list each row's filled columns in ``imputed``. ``key`` must be unique.

        The ``k`` nearest donors with a non-null value vote. Distance ties are broken by key, and tied votes go to
        the smallest value.
        """
        points = materialize(_to_scaled_coordinates(df, key, self.columns, self.scaler))
        axes = _axis_columns(self.scaler)
        null_counts = points.selectExpr(
            *(f"count_if({sql.name(column)} IS NULL)" for column in self.columns)
        ).first()

        def impute_column(column: str) -> DataFrame:
            name = sql.name(column)
            queries = points.where(f"{name} IS NULL").select("key", *axes)
            donors = self.donors.selectExpr("key", *axes, f"{name} AS value").where(
                "value IS NOT NULL"
            )
            modes = _majority_vote(
                find_nearest_neighbours(queries, donors, axes, [1.0] * len(axes), k),
                axes,
            )
            return skew_aware_join(queries, modes, axes, "inner").selectExpr(
                "key", f"{sql.text(column)} AS name", "value"
            )

        empty_df = points.selectExpr("key", "'' AS name", "'' AS value").limit(0)
        imputations = map_concurrently(
            df.sparkSession,
            impute_column,
            [column for column, n in zip(self.columns, null_counts) if n],
        )
        agg_exprs = {"_fills": "map_from_entries(collect_list(struct(name, value)))"}
        fill_values = aggregate(
            union_all([empty_df, *imputations]), ["key"], agg_exprs
        ).withColumnRenamed("key", key)
        fill_exprs = {
            column: f"coalesce({sql.name(column)}, _fills[{sql.text(column)}])"
            for column in self.columns
        }
        fill_exprs["imputed"] = "sort_array(coalesce(map_keys(_fills), array()))"
        return with_columns(join_aggregates(df, [fill_values], key), fill_exprs).drop(
            "_fills"
        )


def impute_by_neighbour_mean(
    df: DataFrame,
    key: str,
    column: str,
    feature_columns: Sequence[str],
    k: int = 5,
    donors_per_cell: int = DONORS_PER_CELL,
) -> DataFrame:
    """Impute with the mean of the ``k`` nearest donors; return the unique ``key``, ``imputed`` and ``column``.

    Distance is Euclidean over ``feature_columns``, each mean-imputed and divided by its population standard deviation.
    Constant and empty columns are ignored. Null, NaN and infinite values are treated as missing.
    """
    moments = {
        "mean": "avg(value)",
        "deviation": "if(min(value) < max(value), sqrt(var_pop(value) * count(value) / count(1)), 0)",
    }
    melted = melt(df, feature_columns).selectExpr(
        "slot", f"{finite_or_null('value')} AS value"
    )
    feature_stats = sorted(
        aggregate(melted, ["slot"], moments).where("deviation > 0").collect()
    )
    axes = {
        f"axis_{slot}": f"coalesce({finite_or_null(sql.name(feature_columns[slot]))}, {sql.number(mean)})"
        for slot, mean, _ in feature_stats
    } or {"axis": "0D"}
    scales = [1 / stddev for _, _, stddev in feature_stats] or [1.0]

    points = df.selectExpr(
        f"{key} AS key",
        f"{finite_or_null(sql.name(column))} AS value",
        *sql.aliased(axes),
    )
    donors = points.where("value IS NOT NULL")
    queries = points.where("value IS NULL").drop("value")
    neighbours = find_nearest_neighbours(
        queries, donors, list(axes), scales, k, donors_per_cell
    )
    imputed = skew_aware_join(
        queries, aggregate(neighbours, list(axes), {"value": "avg(value)"}), list(axes)
    )
    result = donors.selectExpr("key", "false", "value").union(
        imputed.selectExpr("key", "true", "value")
    )
    return result.toDF(key, "imputed", column)


def impute_by_neighbour_vote(
    df: DataFrame,
    key: str,
    column: str,
    distance_column: str,
    blocking_columns: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Impute nulls by majority vote; return the unique ``key``, the string ``column`` and the vote count ``n_donors``.

    The donors are the ``k`` rows nearest by ``distance_column`` that have a value and match on ``blocking_columns``,
    using null-safe equality. Tied votes go to the smallest value. A row without a finite ``distance_column`` is
    neither imputed nor used as a donor.
    """
    points = df.selectExpr(
        f"{key} AS key",
        f"{sql.name(column)} AS value",
        f"struct({sql.names(blocking_columns) or 0}) AS block",
        f"{finite_or_null(sql.name(distance_column))} AS position",
    )
    join_keys = ["block", "position"]
    observed = points.where("value IS NOT NULL")
    missing = points.where("value IS NULL").drop("value")
    neighbours = find_nearest_neighbours_1d(
        missing.where("position IS NOT NULL"), observed.where("position IS NOT NULL"), k
    )
    imputed = skew_aware_join(
        missing, _majority_vote(neighbours, join_keys), join_keys
    ).selectExpr("key", "value", "coalesce(n_donors, 0)")
    return (
        observed.selectExpr("key", "value", "0")
        .union(imputed)
        .toDF(key, column, "n_donors")
    )


def _majority_vote(neighbours: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    votes = aggregate(neighbours, [*group_keys, "value"], {"n": "count(1)"})
    return aggregate(
        votes,
        group_keys,
        {"value": "min(struct(-n, value)).value", "n_donors": "int(sum(n))"},
    )


def _axis_columns(scaler: Scaler) -> list[str]:
    """Return an axis column name per retained feature. If there are none, all rows lie at 0 on a single axis."""
    return [f"axis_{slot}" for slot in range(max(len(scaler.kept), 1))]


def _to_scaled_coordinates(
    df: DataFrame, key: str, columns: Sequence[str], scaler: Scaler
) -> DataFrame:
    feature_exprs = {name: sql.name(name) for name in scaler.names}
    matrix = scaler.transform(
        FeatureMatrix.of(df, feature_exprs, [f"{key} AS key", *map(sql.name, columns)])
    )
    axes = {
        axis: f"coalesce(get({FEATURES}, {slot}), 0D)"
        for slot, axis in enumerate(_axis_columns(scaler))
    }
    return with_columns(matrix.rows, axes).drop(FEATURES)
