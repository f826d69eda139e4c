"""Per-key statistics computed in a single aggregation.

Every statistic supports partial aggregation, so skewed keys are reduced map-side, before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null, nan_to_null
from riskloom.operators.reshape import unpivot_groups

_SPARK_FUNCTIONS = {"min": "min", "max": "max", "mean": "avg", "var": "var_samp"}


def statistic(column: str, stat: str, where: str | None = None) -> str:
    """Build the aggregate expression for ``min``, ``max``, ``mean``, ``var``, ``sum``, ``size`` or ``nunique``.

    Null and NaN are skipped, except by ``size``, which counts rows. Infinities are included, and a non-finite
    result becomes null. ``var`` is the sample variance. With no values, ``sum`` and ``nunique`` are 0. With
    ``where``, only matching rows are aggregated, and every statistic is null for a key with no matching rows.
    """
    value = nan_to_null(sql.name(column))
    row_marker = "1"
    if where:
        value = f"if({where}, {value}, NULL)"
        row_marker = f"if({where}, 1, NULL)"
    if stat in _SPARK_FUNCTIONS:
        return finite_or_null(f"{_SPARK_FUNCTIONS[stat]}({value})")
    agg_exprs = {
        "sum": finite_or_null(f"coalesce(sum({value}), 0D)"),
        "size": f"count({row_marker})",
        "nunique": f"count(DISTINCT {value})",
    }
    if stat not in agg_exprs:
        raise ValueError(f"Unknown statistic {stat!r} for column {column}")
    return (
        f"if(count({row_marker}) > 0, {agg_exprs[stat]}, NULL)"
        if where
        else agg_exprs[stat]
    )


def aggregate(
    df: DataFrame, by: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Apply ``groupBy(by).agg(...)`` with named SQL expressions."""
    return df.groupBy(*by).agg(*map(expr, sql.aliased(expressions)))


def aggregate_by_key(
    df: DataFrame, key: str, expressions: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-null key, with a column per aggregate expression."""
    return aggregate(df.where(f"{sql.name(key)} IS NOT NULL"), [key], expressions)


@dataclass(frozen=True)
class AggregationSpec:
    """The statistics to compute for each column, over all rows of a key and over filtered segments.

    Features are named ``<prefix>_<column>_<stat>``. ``segments`` maps each segment's prefix to its filter condition.
    ``counted`` adds ``<prefix>_count``.
    """

    prefix: str
    statistics: Mapping[str, Sequence[str]]
    segments: Mapping[str, str] = field(default_factory=dict)
    counted: bool = False

    def expressions(self) -> dict[str, str]:
        """Return the aggregate expressions, keyed by feature name."""
        features = {
            f"{prefix}_{column}_{stat}": statistic(column, stat, where)
            for prefix, where in {self.prefix: None, **self.segments}.items()
            for column, stats in self.statistics.items()
            for stat in stats
        }
        return (
            {**features, f"{self.prefix}_count": "count(1)"}
            if self.counted
            else features
        )

    def by_statistic(self, features: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Unpivot a feature table to one row per key and ``statistic``, with a ``<prefix>_value`` per segment."""
        names = [
            f"{column}_{stat}"
            for column, stats in self.statistics.items()
            for stat in stats
        ]
        prefixes = [self.prefix, *self.segments]
        groups = {
            name: {
                f"{prefix}_value": sql.name(f"{prefix}_{name}") for prefix in prefixes
            }
            for name in names
        }
        return unpivot_groups(features, id_columns, "statistic", groups)
