"""Categorical encoding: ordinal codes, one-hot indicators and category shares. Strings are always compared exactly."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions import sql
from riskloom.operators.aggregate import aggregate
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import melt, replace_slots_with_names, slot_name
from riskloom.runtime import SizeLimitError, collect_bounded

# The categories of each column, in the order of their codes or indicators.
Vocabulary = dict[str, list[str]]

# The category that represents null when missing values are encoded.
MISSING = "nan"

# Every category becomes a feature. Higher cardinality indicates IDs or free text, which is an input error.
MAX_CATEGORIES = 20_000

# Code tables up to this size are inlined in the query plan; larger ones are joined.
INLINE_CODES = 1_000


def count_categories(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per column index (``slot``)."""
    melted = melt(rows, columns, by, "string").where("value IS NOT NULL")
    return aggregate(melted, [*by, "slot", "value"], {"n": "count(1)"})


def fit_vocabulary(
    rows: DataFrame,
    columns: Sequence[str],
    *,
    with_missing: bool = False,
    limit: int = MAX_CATEGORIES,
) -> Vocabulary:
    """Collect each column's distinct values in code point order. ``with_missing`` always adds ``MISSING`` last."""
    entries = collect_bounded(
        count_categories(rows, columns).drop("n"),
        limit,
        f"categories in {', '.join(columns)}",
    )
    vocabulary = _build_vocabulary(columns, sorted(entries))
    if with_missing:
        return {
            column: [*(v for v in values if v != MISSING), MISSING]
            for column, values in vocabulary.items()
        }
    return vocabulary


def fit_codes(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> Vocabulary:
    """Collect each column's distinct values in order of first occurrence, with rows sorted by ``order_by``."""
    first_occurrences = _find_first_occurrences(rows, columns, order_by)
    entries = collect_bounded(
        first_occurrences, MAX_CATEGORIES, f"categories in {', '.join(columns)}"
    )
    return _build_vocabulary(
        columns,
        [
            (row.slot, row.value)
            for row in sorted(entries, key=lambda row: row.first_seen)
        ],
    )


def code(column: str, values: Sequence[str]) -> str:
    """Build an expression for the index of a column's value in ``values``; -1 for null or unseen values."""
    return (
        f"int(coalesce(array_position({sql.texts(values)}, {sql.name(column)}), 0)) - 1"
    )


def build_code_table(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build the ``fit_codes`` mapping as a table of ``column_name``, ``value`` and ``code``, for any cardinality."""
    first_occurrences = _find_first_occurrences(rows, columns, order_by).withColumn(
        "n", lit(1)
    )
    ranked = running_totals(first_occurrences, ["slot"], ["first_seen", "value"], ["n"])
    return ranked.selectExpr(
        f"{slot_name(columns)} AS column_name", "value", "int(n_through - 1) AS code"
    )


def apply_code_table(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    code_table: DataFrame,
    *,
    inline_codes: int = INLINE_CODES,
) -> DataFrame:
    """Return each row's unique ``key`` and encoded ``columns``; values not in ``code_table`` become -1."""
    try:
        entries = collect_bounded(
            code_table.select("code", "column_name", "value"), inline_codes, "codes"
        )
    except SizeLimitError:
        melted = replace_slots_with_names(
            melt(rows, columns, [key], "string"), columns, "column_name"
        )
        pivot_exprs = {
            c: f"coalesce(max(code) FILTER (WHERE column_name = {sql.text(c)}), -1)"
            for c in columns
        }
        return aggregate(
            skew_aware_join(melted, code_table, ["column_name", "value"]),
            [key],
            pivot_exprs,
        )
    code_exprs = {
        c: code(c, [entry.value for entry in sorted(entries) if entry.column_name == c])
        for c in columns
    }
    return rows.selectExpr(key, *sql.aliased(code_exprs))


def is_category(column: str, category: str, *, with_missing: bool = False) -> str:
    """Build a null-safe check that a column equals the category. ``with_missing`` treats null as ``MISSING``."""
    matches = f"{sql.name(column)} <=> {sql.text(category)}"
    return (
        f"({matches} OR {sql.name(column)} IS NULL)"
        if with_missing and category == MISSING
        else f"({matches})"
    )


def indicator_names(vocabulary: Vocabulary) -> list[str]:
    """Return the feature name ``<column>_<category>`` for every category."""
    return [
        f"{column}_{category}"
        for column, categories in vocabulary.items()
        for category in categories
    ]


def indicators(vocabulary: Vocabulary, *, with_missing: bool = False) -> str:
    """Build a one-hot array expression in ``indicator_names`` order. Out-of-vocabulary values encode as all zeros.

    A column's indicators are sliced from a constant array with a single 1, so the expression has the same size
    for any number of categories. ``with_missing`` treats null as ``MISSING``.
    """

    def encode_column(column: str, categories: Sequence[str]) -> str:
        width = len(categories)
        value = (
            f"coalesce({sql.name(column)}, {sql.text(MISSING)})"
            if with_missing
            else sql.name(column)
        )
        template = f"array_insert(array_repeat(0D, {2 * width}), {width + 1}, 1D)"
        position = f"int(coalesce(array_position({sql.texts(categories)}, {value}), 0))"
        return f"slice({template}, {width + 2} - {position}, {width})"

    return sql.concat(
        (
            encode_column(column, values)
            for column, values in vocabulary.items()
            if values
        ),
        "double",
    )


def one_hot_matrix(
    rows: DataFrame,
    id_columns: Sequence[str],
    vocabulary: Vocabulary,
    *,
    with_missing: bool = False,
) -> FeatureMatrix:
    """One-hot encode the rows into a feature matrix using ``indicators``."""
    features = f"{indicators(vocabulary, with_missing=with_missing)} AS {FEATURES}"
    return FeatureMatrix(
        rows.selectExpr(*id_columns, features), indicator_names(vocabulary)
    )


def one_hot_sparse(
    rows: DataFrame, id_columns: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Return sparse ``indicators``: per row and ``column_name``, the active ``slot`` in a vector of size ``width``.

    The slot is null for null inputs and for out-of-vocabulary values; the latter are flagged as ``unseen``.
    """
    columns = list(vocabulary)
    *offsets, width = accumulate(map(len, vocabulary.values()), initial=0)
    position = f"array_position({sql.array(map(sql.texts, vocabulary.values()), 'array<string>')}[slot], value)"
    return melt(rows, columns, id_columns, "string").selectExpr(
        *id_columns,
        f"{slot_name(columns)} AS column_name",
        f"int({sql.array(map(str, offsets), 'int')}[slot] + nullif({position}, 0) - 1) AS slot",
        f"{position} <=> 0 AS unseen",
        f"{width} AS width",
    )


def indicator_statistics(column: str, category: str) -> dict[str, str]:
    """Build aggregates for an indicator's min, max, mean, sum and sample variance, treating null as ``MISSING``.

    All five are derived from one count, so each category adds only one counter to the shuffle.
    """
    return statistics_from_counts(
        f"count(if({is_category(column, category, with_missing=True)}, 1, NULL))",
        "count(1)",
    )


def statistics_from_counts(n_ones: str, n: str) -> dict[str, str]:
    """Build min, max, mean, sum and sample variance expressions for ``n`` indicators of which ``n_ones`` are 1."""
    return {
        "min": f"int({n_ones} = {n})",
        "max": f"int({n_ones} > 0)",
        "mean": f"{n_ones} / {n}",
        "sum": n_ones,
        "var": f"try_divide({n_ones} / {n} * ({n} - {n_ones}), {n} - 1)",
    }


def indicator_aggregates(
    prefix: str, vocabulary: Vocabulary, stats: Sequence[str] = ("mean",)
) -> dict[str, str]:
    """Build aggregates named ``<prefix>_<column>_<category>_<stat>``. An indicator's mean is the category's share."""
    return {
        f"{prefix}_{column}_{category}_{stat}": indicator_statistics(column, category)[
            stat
        ]
        for column, categories in vocabulary.items()
        for category in categories
        for stat in stats
    }


def compute_observed_shares(
    rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Compute the ``share`` of rows in each observed ``category``, per non-null key and ``column_name``.

    This sparse format needs no vocabulary, so it supports any cardinality. Null is treated as ``MISSING``.
    """
    melted = melt(rows.where(col(key).isNotNull()), columns, [key], "string").fillna(
        MISSING, ["value"]
    )
    counts = aggregate(melted, [key, "slot", "value"], {"n": "count(1)"})
    share = col("n") / F.sum("n").over(Window.partitionBy(key, "slot"))
    shares = counts.select(
        key, "slot", col("value").alias("category"), share.alias("share")
    )
    return replace_slots_with_names(shares, columns, "column_name")


def _find_first_occurrences(
    rows: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum ``order_by`` key for each slot and value as ``first_seen``.

    Taking the minimum of a struct requires a sort, so the last ordering column is reduced first by hash aggregation.
    """
    *leading_keys, last_key = order_by
    melted = melt(rows, columns, order_by, "string").where("value IS NOT NULL")
    first_occurrences = aggregate(
        melted, ["slot", "value", *leading_keys], {"first_seen": f"min({last_key})"}
    )
    if not leading_keys:
        return first_occurrences
    return aggregate(
        first_occurrences,
        ["slot", "value"],
        {"first_seen": f"min(struct({', '.join(leading_keys)}, first_seen))"},
    )


def _build_vocabulary(
    columns: Sequence[str], entries: Sequence[tuple[int, str]]
) -> Vocabulary:
    vocabulary: Vocabulary = {column: [] for column in columns}
    for slot, value in entries:
        vocabulary[columns[slot]].append(value)
    return vocabulary
