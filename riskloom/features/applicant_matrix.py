"""Build the applicant feature matrix by joining application features with five sets of history aggregates.

Features with fixed names come first, followed by the categorical features, whose names depend on the
vocabularies. Given the same vocabularies, any set of applicants gets the same features in the same order.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import history
from riskloom.features.applications import (
    LABEL_ENCODED_COLUMNS,
    ONE_HOT_COLUMNS,
    IS_LABELLED,
    RATIOS,
    application_expressions,
    fit_application_codes,
    get_usable_applications,
)
from riskloom.functions import sql
from riskloom.operators.aggregate import AggregationSpec, aggregate_by_key
from riskloom.operators.categories import (
    Vocabulary,
    fit_vocabulary,
    indicator_names,
    indicator_aggregates,
    indicators,
    is_category,
)
from riskloom.operators.joins import join_aggregates
from riskloom.operators.matrix import FEATURES, FeatureMatrix
from riskloom.operators.packed_matrix import PackedMatrix
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_NUMERIC_COLUMNS,
    HISTORY_TABLES,
    LABEL_COLUMN,
    SCHEMAS,
    text_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import Tables, has_table, read_tables

# One vocabulary per history table, plus two for applications: "application_codes" and "application_indicators".
Vocabularies = Mapping[str, Vocabulary]

_MATRIX_NAME = "matrix"
_HISTORY_AGG_SPECS = (
    history.BUREAU,
    history.PREVIOUS,
    history.POS,
    history.INSTALLMENTS,
    history.CARD,
)

FIXED_FEATURES = [
    *LABEL_ENCODED_COLUMNS,
    *APPLICATION_NUMERIC_COLUMNS,
    *RATIOS,
    *(name for spec in _HISTORY_AGG_SPECS for name in spec.expressions()),
]


class _HistoryFeatureGroup(NamedTuple):
    """Input rows, aggregation spec and categorical aggregates for one history table."""

    rows: DataFrame
    summary: AggregationSpec
    categories: Mapping[str, str]


class _PackedFeatures(NamedTuple):
    """Features packed into a single array column before joining."""

    column: str
    array: str
    names: list[str]


def fit_vocabularies(tables: Tables) -> Vocabularies:
    """Collect the categories of every string column in the eight source tables, reading only those columns."""
    applications = get_usable_applications(tables)
    fit_tasks = {
        "application_codes": partial(fit_application_codes, applications),
        "application_indicators": partial(
            fit_vocabulary, applications, ONE_HOT_COLUMNS
        ),
    }
    for name in HISTORY_TABLES:
        if columns := text_columns(SCHEMAS[name]):
            fit_tasks[name] = partial(
                fit_vocabulary, tables[name], columns, with_missing=True
            )
    return dict(
        zip(fit_tasks, run_concurrently(applications.sparkSession, *fit_tasks.values()))
    )


def merge_vocabularies(vocabulary_sets: Iterable[Vocabularies]) -> Vocabularies:
    """Merge vocabularies by taking the union of each column's categories. Inputs may omit tables and columns."""
    merged = {name: {} for name in ("application_indicators", *HISTORY_TABLES)}
    merged |= {
        "application_codes": {column: [] for column in LABEL_ENCODED_COLUMNS},
        "bureau_balance": {"status": []},
    }
    for vocabularies in vocabulary_sets:
        for name, vocabulary in vocabularies.items():
            for column, categories in vocabulary.items():
                merged[name][column] = list(
                    dict.fromkeys([*merged[name].get(column, []), *categories])
                )
    return merged


def build_matrix(
    tables: Tables,
    vocabularies: Vocabularies,
    condition: str,
    only: Collection[str] | None = None,
) -> FeatureMatrix:
    """Build features for usable applications matching ``condition``, keeping ``origin``, applicant key and label.

    Each history table is aggregated once and packed into arrays before the join. Applicants with no rows in
    a table get null for all of its features. No clipping, imputation or scaling is applied.

    If ``only`` is given, only those features are computed, and unused columns and tables are pruned.
    """
    passthrough = ["origin", APPLICANT_KEY, LABEL_COLUMN]
    one_hot = {
        column: [
            category
            for category in categories
            if only is None or f"{column}_{category}" in only
        ]
        for column, categories in vocabularies["application_indicators"].items()
    }
    fixed = [
        _pack_features(
            "form", application_expressions(vocabularies["application_codes"]), only
        )
    ]
    categorical = [
        _PackedFeatures(
            "form_categories", indicators(one_hot), indicator_names(one_hot)
        )
    ]
    applications = (
        get_usable_applications(tables)
        .where(condition)
        .selectExpr(*passthrough, *sql.aliased(_array_expressions(fixed + categorical)))
    )

    aggregates = []
    for group in _build_history_groups(tables, vocabularies):
        fixed.append(
            _pack_features(group.summary.prefix, group.summary.expressions(), only)
        )
        categorical.append(
            _pack_features(f"{group.summary.prefix}_categories", group.categories, only)
        )
        if arrays := _array_expressions([fixed[-1], categorical[-1]]):
            aggregates.append(aggregate_by_key(group.rows, APPLICANT_KEY, arrays))

    blocks = [block for block in fixed + categorical if block.names]
    padded = [
        f"coalesce({block.column}, array_repeat(double(NULL), {len(block.names)}))"
        for block in blocks
    ]
    df = join_aggregates(applications, aggregates, APPLICANT_KEY).selectExpr(
        *passthrough, f"{sql.concat(padded, 'double')} AS {FEATURES}"
    )
    return FeatureMatrix(df, [name for block in blocks for name in block.names])


def compute_matrix(
    tables: Tables,
    condition: str = IS_LABELLED,
    only: Collection[str] | None = None,
    *,
    packed: bool = False,
) -> tuple[FeatureMatrix, Vocabularies]:
    """Fit the vocabularies and materialize the matrix for jobs that read it several times.

    Use ``packed=True`` for model training and scoring, and the default layout for querying feature values in SQL.
    """
    vocabularies = fit_vocabularies(tables)
    matrix = build_matrix(tables, vocabularies, condition, only)
    return PackedMatrix.store(matrix) if packed else matrix.materialize(), vocabularies


def save_labelled_matrix(tables: Tables, store: Store) -> FeatureMatrix:
    """Save the labelled applicant matrix with its vocabularies, and return the persisted copy."""
    vocabularies = fit_vocabularies(tables)
    return build_matrix(tables, vocabularies, IS_LABELLED).save(
        store, _MATRIX_NAME, vocabularies=vocabularies
    )


def load_labelled_matrix(
    spark: SparkSession, data_dir: str, *, packed: bool = False
) -> tuple[FeatureMatrix, Vocabularies]:
    """Compute the labelled applicant matrix and its vocabularies from the source tables in ``data_dir``.

    If the directory has a saved matrix and no source tables, load it instead so that jobs can share one build.
    """
    store = Store(spark, data_dir)
    if has_table(spark, data_dir, "application_train") or not store.has(_MATRIX_NAME):
        return compute_matrix(read_tables(spark, data_dir), packed=packed)
    matrix, metadata = FeatureMatrix.load(store, _MATRIX_NAME)
    return matrix, metadata["vocabularies"]


def _pack_features(
    column: str, expressions: Mapping[str, str], only: Collection[str] | None
) -> _PackedFeatures:
    names = [name for name in expressions if only is None or name in only]
    return _PackedFeatures(
        column, sql.array(map(expressions.get, names), "double"), names
    )


def _array_expressions(blocks: Iterable[_PackedFeatures]) -> dict[str, str]:
    return {block.column: block.array for block in blocks if block.names}


def _build_history_groups(
    tables: Tables, vocabularies: Vocabularies
) -> list[_HistoryFeatureGroup]:
    previous_aggs = indicator_aggregates("prev", vocabularies["previous_application"])
    pos_aggs = indicator_aggregates("pos", vocabularies["pos_cash_balance"])
    card_aggs = indicator_aggregates(
        "cc", vocabularies["credit_card_balance"], history.CARD_STATS
    )
    return [
        _build_bureau_group(tables, vocabularies),
        _HistoryFeatureGroup(
            history.prepare_previous_applications(tables["previous_application"]),
            history.PREVIOUS,
            previous_aggs,
        ),
        _HistoryFeatureGroup(tables["pos_cash_balance"], history.POS, pos_aggs),
        _HistoryFeatureGroup(
            history.prepare_payments(tables["installments_payments"]),
            history.INSTALLMENTS,
            {},
        ),
        _HistoryFeatureGroup(tables["credit_card_balance"], history.CARD, card_aggs),
    ]


def _build_bureau_group(
    tables: Tables, vocabularies: Vocabularies
) -> _HistoryFeatureGroup:
    """Build the bureau group, averaging monthly statuses per credit first so long histories get no extra weight."""
    statuses = {
        f"status_share_{index}": status
        for index, status in enumerate(vocabularies["bureau_balance"]["status"])
    }
    conditions = {
        column: is_category("status", status, with_missing=True)
        for column, status in statuses.items()
    }
    credits = history.prepare_bureau_credits(
        tables["bureau"], tables["bureau_balance"], conditions
    )
    status_aggs = {
        f"buro_status_{status}_mean_mean": f"avg({column})"
        for column, status in statuses.items()
    }
    return _HistoryFeatureGroup(
        credits,
        history.BUREAU,
        indicator_aggregates("buro", vocabularies["bureau"]) | status_aggs,
    )
