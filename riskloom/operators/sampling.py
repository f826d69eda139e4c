"""Deterministic, exact-size splits, cross-validation folds and class balancing.

Rows are ordered by the MD5 digest of a seed and their unique key, so the order is independent of storage layout
and partitioning. No sort is needed: a few counting passes over the key column find the cutoff digests between
splits, and each sampling function returns a column expression that compares against those cutoffs. Full rows are
never shuffled, regardless of the table's width.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, substring, when

from riskloom.functions import sql
from riskloom.runtime import collect_bounded

SEED = 42

_MAX_CLASSES = 100
_MAX_BUCKETS = 1_000_000
_DIGITS_PER_PASS = 3
_DIGEST_DIGITS = 32
_DIGEST_UPPER_BOUND = "g"

# Maps class sizes to the cumulative row counts at which each class is split.
_Quotas = Callable[[Mapping[str, int]], Mapping[str, Sequence[int]]]


def in_sample(
    df: DataFrame,
    key: str,
    fraction: float,
    *,
    label: str | None = None,
    seed: int = SEED,
) -> Column:
    """Flag the first ``ceil(fraction * n)`` of n rows in digest order, stratified by ``label`` if given."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie from 0 to 1, not {fraction}")
    # As a binary float, 0.2 * 15 exceeds 3 and would be rounded up to 4.
    exact_fraction = Fraction(fraction).limit_denominator(10**9)
    return (
        _assign_split(
            df,
            key,
            label,
            f"{seed}:",
            lambda sizes: {
                c: [math.ceil(exact_fraction * n)] for c, n in sizes.items()
            },
        )
        == 0
    )


def fold_number(
    df: DataFrame, key: str, n_folds: int, *, label: str | None = None, seed: int = SEED
) -> Column:
    """Assign a fold from 0 to ``n_folds - 1``. Fold sizes differ by at most 1, per class if ``label`` is given."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")

    def get_quotas(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {
            name: [n * fold // n_folds for fold in range(1, n_folds)]
            for name, n in sizes.items()
        }

    return _assign_split(df, key, label, f"{seed}:{n_folds} folds:", get_quotas)


def in_balanced_sample(
    df: DataFrame, key: str, label: str, *, seed: int = SEED
) -> Column:
    """Flag rows to undersample each class to the minority class size. With fewer than two classes, flag none."""

    def get_quotas(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {name: [min(sizes.values()) if len(sizes) > 1 else 0] for name in sizes}

    return _assign_split(df, key, label, f"{seed}:balance:", get_quotas) == 0


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class."""
    return dict(
        collect_bounded(df.groupBy(label).count(), _MAX_CLASSES, f"classes in {label}")
    )


def class_weight(sizes: Mapping[int, int], label: str) -> Column:
    """Return row weights with a mean of 1 that give every class the same total weight."""
    weight = lit(None).cast("double")
    for value, size in sizes.items():
        weight = when(
            col(label) == value, sum(sizes.values()) / (len(sizes) * size)
        ).otherwise(weight)
    return weight


def _assign_split(
    df: DataFrame, key: str, label: str | None, salt: str, get_quotas: _Quotas
) -> Column:
    """Return each row's split index: the number of cutoffs in its class that are at or below its digest."""
    digest = f"md5(concat({sql.text(salt)}, string({sql.name(key)})))"
    stratum = f"coalesce(string({sql.name(label)}), '')" if label else "''"
    cutoffs = _find_cutoffs(
        df.selectExpr(f"{stratum} AS stratum", f"{digest} AS digest"), get_quotas
    )
    comparisons = [
        f"int({digest} >= map_from_arrays({sql.texts(cutoffs)}, {sql.texts(split_cutoffs)})[{stratum}])"
        for split_cutoffs in zip(*cutoffs.values())
    ]
    return expr(" + ".join(comparisons) or "0")


def _find_cutoffs(digests_df: DataFrame, get_quotas: _Quotas) -> dict[str, list[str]]:
    """For each class and quota, find the cutoff string with exactly that many digests below it.

    Uses radix selection: each pass counts rows per digest prefix, and only prefixes that contain a split boundary
    are recounted with more digits. Each pass reduces the candidate rows by a factor of 4,096.
    """
    prefix_len = _DIGITS_PER_PASS
    buckets = _count_buckets(digests_df, prefix_len)
    quotas = get_quotas(
        {stratum: sum(n for _, n in counts) for (stratum, _), counts in buckets.items()}
    )
    searches = {
        (stratum, quota): ("", quota)
        for stratum, counts in quotas.items()
        for quota in counts
    }
    while True:
        for (stratum, quota), (prefix, remaining) in searches.items():
            if remaining:
                searches[stratum, quota] = _find_quota_bucket(
                    buckets[stratum, prefix], remaining
                )
        unresolved = {prefix for prefix, remaining in searches.values() if remaining}
        if not unresolved or prefix_len >= _DIGEST_DIGITS:
            return {
                stratum: [searches[stratum, quota][0] for quota in counts]
                for stratum, counts in quotas.items()
            }
        candidates_df = digests_df.where(
            substring("digest", 1, prefix_len).isin(sorted(unresolved))
        )
        prefix_len += _DIGITS_PER_PASS
        buckets = _count_buckets(candidates_df, prefix_len)


def _count_buckets(
    digests_df: DataFrame, prefix_len: int
) -> dict[tuple[str, str], list[tuple[str, int]]]:
    """Return sorted ``(prefix, row count)`` pairs, keyed by class and the previous pass's prefix."""
    counts = digests_df.groupBy("stratum", substring("digest", 1, prefix_len)).count()
    buckets = defaultdict(list)
    for stratum, prefix, n in sorted(
        collect_bounded(counts, _MAX_BUCKETS, "digest buckets; is the label a class?")
    ):
        buckets[stratum, prefix[: prefix_len - _DIGITS_PER_PASS]].append((prefix, n))
    return buckets


def _find_quota_bucket(
    buckets: Sequence[tuple[str, int]], remaining: int
) -> tuple[str, int]:
    """Return the prefix of the bucket containing the split boundary, and the row offset within that bucket."""
    for prefix, n in buckets:
        if remaining < n:
            return prefix, remaining
        remaining -= n
    return _DIGEST_UPPER_BOUND, 0
