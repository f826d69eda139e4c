"""Exact drift metrics and statistical tests for all columns of two populations at once.

Every metric is a sum or a maximum over a column's distinct values, so a single aggregation computes them all.
If either population has no values in a column, that column's metrics and drift flag are null.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from riskloom.functions import sql
from riskloom.functions.numeric import share
from riskloom.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from riskloom.operators.aggregate import aggregate
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.ordering import running_totals
from riskloom.operators.populations import Populations
from riskloom.operators.reshape import complete, replace_slots_with_names, with_columns
from riskloom.runtime import checkpoint


@dataclass(frozen=True)
class DriftRules:
    """Rules for selecting each column's test, and the thresholds for detecting drift.

    A numeric column with more than ``few_values`` distinct values is continuous. Above ``large_sample`` reference
    values, a significance test would flag even negligible differences, so a distance is used: Wasserstein for
    continuous columns and Jensen-Shannon otherwise, with drift at or above ``distance_limit``. Smaller samples use
    the Kolmogorov-Smirnov, chi-square or z test, with drift at p-values below ``significance``. A dataset has
    drifted when at least ``dataset_share`` of its tested columns have.
    """

    few_values: int = 5
    large_sample: int = 1000
    distance_limit: float = 0.1
    significance: float = 0.05
    dataset_share: float = 0.5
    min_deviation: float = 0.001

    @property
    def continuous(self) -> str:
        """SQL predicate for whether a column is continuous."""
        return f"(is_number AND n_distinct > {self.few_values})"

    @property
    def test_name(self) -> str:
        """SQL expression that selects a column's drift test."""
        return f"""CASE
            WHEN n_ref = 0 OR n_cur = 0 THEN NULL
            WHEN n_ref > {self.large_sample} THEN if({self.continuous}, 'wasserstein', 'jensen_shannon')
            WHEN {self.continuous} THEN 'ks'
            ELSE if(n_distinct > 2, 'chi_square', 'z_test')
        END"""

    def in_deviations(self, distance: str, stddev: str = "deviation") -> str:
        """Normalise a distance by the reference standard deviation, floored at ``min_deviation``."""
        return f"{distance} / greatest({stddev}, {sql.number(self.min_deviation)})"

    def is_far(self, distance: str) -> str:
        """Build a predicate for a distance at or above the drift threshold."""
        return f"{distance} >= {sql.number(self.distance_limit)}"

    def is_significant(self, p_value: str) -> str:
        """Build a predicate for a p-value below the significance level."""
        return f"{p_value} < {sql.number(self.significance)}"


DEFAULT_RULES = DriftRules()

# A value's relative frequency in the reference, current and pooled populations, and the absolute difference
# between the two empirical CDFs at that value.
_P = "try_divide(n_ref, n_ref_total)"
_Q = "try_divide(n_cur, n_cur_total)"
_POOLED_SHARE = "((n_ref + n_cur) / (n_ref_total + n_cur_total))"
_CDF_DIFF = "abs(try_divide(n_ref_through, n_ref_total) - try_divide(n_cur_through, n_cur_total))"

_COUNT_AGGREGATES = {
    "n_ref": "sum(n_ref)",
    "n_cur": "sum(n_cur)",
    "n_distinct": "count(1)",
    "n_unseen": "sum(if(n_ref = 0, n_cur, 0))",
}

_DIVERGENCE = " + ".join(
    f"if({side} > 0, {side} * ln(2 * {side} / ({_P} + {_Q})), 0)" for side in (_P, _Q)
)

_CATEGORICAL_METRICS = {
    "jensen_shannon": f"sqrt(greatest(sum({_DIVERGENCE}) / 2, 0))",
    "chi_square": f"if(min(n_ref) = 0, NULL, sum(try_divide(pow({_Q} - {_P}, 2), {_P})) * sum(n_cur))",
    # For a binary column, the sum equals (b - a)^2 / (p * (1 - p)), so there is no need to pick a positive class.
    "abs_z": f"sqrt(sum(pow({_Q} - {_P}, 2) / {_POOLED_SHARE}) / (1 / sum(n_ref) + 1 / sum(n_cur)))",
    "greatest_value_trend": f"signum(max_by({_Q} - {_P}, struct(value, category)))",
}

_NUMERIC_METRICS = {
    "distance": f"coalesce(sum({_CDF_DIFF} * (following - value)), 0)",
    "deviation": f"sqrt(sum({_P} * pow(value - try_divide(ref_sum_total, n_ref_total), 2)))",
    "ks": f"max({_CDF_DIFF})",
}

# A category absent from the reference rules out identical distributions, so the chi-square p-value is 0.
_CATEGORICAL_P_VALUES = {
    "chi_square_p": f"if(n_ref > 0 AND n_unseen > 0, 0, round({chi_square_tail('chi_square', 'n_distinct - 1')}, 6))",
    "z_p": f"round({normal_two_sided_tail('abs_z')}, 6)",
}
_KS_P_VALUE = f"round({kolmogorov_tail('ks * sqrt(try_divide(n_ref, n_ref + n_cur) * n_cur)')}, 6)"


def count_values(populations: Populations) -> DataFrame:
    """Count ``n_ref``, ``n_cur``, ``n_distinct`` and ``n_unseen`` (current values not in the reference) per column."""
    return _aggregate_metrics(populations, populations.counts(), {})


def compare_shares(populations: Populations) -> DataFrame:
    """Compute ``count_values`` plus the categorical drift metrics.

    These are ``jensen_shannon`` (Lin 1991; the distance, using natural logarithms), Pearson's ``chi_square`` with
    ``chi_square_p``, and for binary columns the pooled two-proportion z-test, ``abs_z`` with ``z_p``.
    ``greatest_value_trend`` gives the sign for ``abs_z``.
    """
    return with_columns(
        _aggregate_metrics(
            populations, _with_side_totals(populations), _CATEGORICAL_METRICS
        ),
        _CATEGORICAL_P_VALUES,
    )


def compare_distributions(populations: Populations) -> DataFrame:
    """Compute ``compare_shares`` plus the metrics that require sorted numeric values.

    These are the Wasserstein ``distance``, the reference's population standard ``deviation``, and the
    Kolmogorov-Smirnov statistic ``ks`` with its asymptotic p-value ``ks_p``.
    """
    counts = populations.counts().withColumn("ref_sum", col("n_ref") * col("value"))
    cumulative = running_totals(
        counts, populations.keys, ["value", "category"], ["n_ref", "n_cur", "ref_sum"]
    )
    metrics = _aggregate_metrics(
        populations, cumulative, _CATEGORICAL_METRICS | _NUMERIC_METRICS
    )
    return with_columns(metrics, {**_CATEGORICAL_P_VALUES, "ks_p": _KS_P_VALUE})


def report(populations: Populations, rules: DriftRules = DEFAULT_RULES) -> DataFrame:
    """Report sample sizes, ``test_name``, ``score`` and ``drifted`` per column, plus dataset-level drift.

    The score is a distance or a p-value, depending on the test. ``drift_share`` is the fraction of tested columns
    that have drifted, and determines ``dataset_drift``. Both are repeated on every row of a group.
    """
    group_keys = populations.keys[:-1]
    score = f"""CASE test_name
        WHEN 'wasserstein' THEN {rules.in_deviations("distance")}
        WHEN 'jensen_shannon' THEN jensen_shannon
        WHEN 'ks' THEN ks_p
        WHEN 'chi_square' THEN chi_square_p
        WHEN 'z_test' THEN z_p
    END"""
    drifted = f"if(n_ref > {rules.large_sample}, {rules.is_far('score')}, {rules.is_significant('score')})"
    over_clause = (
        f"OVER (PARTITION BY {sql.names(group_keys)})" if group_keys else "OVER ()"
    )
    drift_share = share(
        f"count_if(drifted) {over_clause}", f"count(drifted) {over_clause}"
    )
    return (
        compare_distributions(populations)
        .selectExpr("*", f"{rules.test_name} AS test_name")
        .selectExpr(
            *group_keys,
            "column_name",
            "n_ref",
            "n_cur",
            "test_name",
            f"{score} AS score",
        )
        .selectExpr("*", f"{drifted} AS drifted")
        .selectExpr("*", f"{drift_share} AS drift_share")
        .selectExpr(
            "*", f"drift_share >= {sql.number(rules.dataset_share)} AS dataset_drift"
        )
    )


def category_shares(populations: Populations) -> DataFrame:
    """Return each category's count and share per population, and its ``presence``: ``new``, ``gone`` or ``both``."""
    shares = _with_side_totals(populations).where("category IS NOT NULL")
    shares = shares.selectExpr(
        *populations.keys,
        "category",
        "n_ref",
        "n_cur",
        f"{_P} AS share_ref",
        f"{_Q} AS share_cur",
        "CASE WHEN n_ref = 0 THEN 'new' WHEN n_cur = 0 THEN 'gone' ELSE 'both' END AS presence",
    )
    return replace_slots_with_names(shares, populations.columns, "column_name")


def compute_histograms(populations: Populations, bins: int = 10) -> DataFrame:
    """Count both populations in equal-width bins between each numeric column's min (``lo``) and max (``hi``).

    Empty bins are included. A constant column has only bin 0, and a column with no values produces no rows.
    """
    keys = populations.keys
    values = populations.cells.where("value IS NOT NULL")
    ranges = checkpoint(
        aggregate(values, keys, {"lo": "min(value)", "hi": "max(value)"})
    )
    bin_index = f"if(lo = hi, 0, int(least(floor((value - lo) * {bins} / (hi - lo)), {bins - 1})))"
    binned = _join_per_column(populations, values, ranges).selectExpr(
        "*", f"{bin_index} AS bin"
    )
    counts = aggregate(
        binned,
        [*keys, "bin", "lo", "hi"],
        {"n_ref": "sum(n_ref)", "n_cur": "sum(n_cur)"},
    )
    all_bins = ranges.selectExpr(
        *keys, f"explode(sequence(0, if(lo = hi, 0, {bins - 1}))) AS bin", "lo", "hi"
    )
    return replace_slots_with_names(
        complete(counts, all_bins, ["n_ref", "n_cur"]),
        populations.columns,
        "column_name",
    )


def _aggregate_metrics(
    populations: Populations, df: DataFrame, metrics: Mapping[str, str]
) -> DataFrame:
    guarded = {
        name: f"if(sum(n_ref) > 0 AND sum(n_cur) > 0, {expr}, NULL)"
        for name, expr in metrics.items()
    }
    return populations.per_column(
        aggregate(df, populations.keys, _COUNT_AGGREGATES | guarded),
        list(_COUNT_AGGREGATES),
    )


def _with_side_totals(populations: Populations) -> DataFrame:
    counts = populations.checkpoint().cells
    totals = aggregate(
        counts,
        populations.keys,
        {"n_ref_total": "sum(n_ref)", "n_cur_total": "sum(n_cur)"},
    )
    return _join_per_column(populations, counts, totals)


def _join_per_column(
    populations: Populations, df: DataFrame, summary: DataFrame
) -> DataFrame:
    """Join a per-column summary. Without groups it has one row per column, which is small enough to broadcast."""
    if populations.groups is None:
        return df.join(broadcast(summary), populations.keys)
    return skew_aware_join(
        df,
        summary.join(populations.groups, populations.groups.columns),
        populations.keys,
        "inner",
    )
