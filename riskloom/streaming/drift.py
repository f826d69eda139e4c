"""Streaming drift monitoring for incoming applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import sql
from riskloom.functions.numeric import INFINITY
from riskloom.operators.aggregate import aggregate
from riskloom.operators.drift import DEFAULT_RULES, DriftRules, compare_shares
from riskloom.operators.populations import Populations, few_values
from riskloom.operators.reshape import melt_mixed, union_all
from riskloom.sources.store import Store
from riskloom.streaming.runner import start

REPORT_TABLE = "drift_report"

_VALUE_COLUMNS = ["slot", "value", "category"]


def start_drift_monitor(
    reference_df: DataFrame,
    stream_df: DataFrame,
    numeric_columns: Sequence[str],
    string_columns: Sequence[str],
    store: Store,
    interval: str | None = None,
    rules: DriftRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Compare all rows received so far with the reference, overwriting ``drift_report`` after each micro-batch.

    For each string column and each numeric column with low cardinality in the reference, the report has the
    Jensen-Shannon score and the number of rows whose value is absent from the reference. Reference counts are
    computed and persisted on the first start, then reused on restarts.
    """
    if not store.has("watched_columns"):
        _snapshot_reference(reference_df, numeric_columns, string_columns, store, rules)
    monitored_columns = store.read_document("watched_columns")
    reference_counts = store.read_table("reference_counts")
    numeric_columns, string_columns = (
        list(monitored_columns["numbers"]),
        monitored_columns["texts"],
    )

    # Collapsing a column's unseen numeric values into one bucket keeps the state small without changing the score.
    reference_values = sql.array(
        map(sql.numbers, monitored_columns["numbers"].values()), "array<double>"
    )
    value_expr = f"if(NOT array_contains(get({reference_values}, slot), value), {INFINITY}, value + 0D) AS value"
    melted_df = melt_mixed(stream_df, numeric_columns, string_columns).selectExpr(
        "slot", value_expr, "category"
    )
    counts = aggregate(melted_df, _VALUE_COLUMNS, {"n_cur": "count(1)"})

    def write_report(current_counts: DataFrame, _: int) -> None:
        combined_counts = union_all([current_counts, reference_counts]).fillna(
            0, ["n_ref", "n_cur"]
        )
        report = compare_shares(
            Populations(combined_counts, numeric_columns, string_columns)
        ).selectExpr(
            "column_name",
            "n_ref",
            "n_cur",
            "n_unseen",
            "jensen_shannon AS score",
            f"{rules.is_far('jensen_shannon')} AS drifted",
        )
        store.write_table(REPORT_TABLE, report)

    return start(
        counts.writeStream.outputMode("complete").foreachBatch(write_report),
        store,
        REPORT_TABLE,
        interval,
    )


def _snapshot_reference(
    df: DataFrame,
    numeric_columns: Sequence[str],
    string_columns: Sequence[str],
    store: Store,
    rules: DriftRules,
) -> None:
    distinct_values = few_values(df, numeric_columns, rules.few_values)
    counts = aggregate(
        melt_mixed(df, list(distinct_values), string_columns),
        _VALUE_COLUMNS,
        {"n_ref": "count(1)"},
    )
    store.write_table("reference_counts", counts)
    store.write_document(
        "watched_columns", {"numbers": distinct_values, "texts": list(string_columns)}
    )
