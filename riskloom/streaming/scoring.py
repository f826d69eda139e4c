"""Streaming request scoring. The manifest and model are fixed when the query starts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.decisions import decision_columns
from riskloom.models.request_scorer import RESPONSE_SCHEMA, RequestScorer
from riskloom.operators.aggregate import aggregate, aggregate_by_key
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.requests import REQUEST_KEY
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.store import Store
from riskloom.streaming.runner import start, start_upserts, deduplicate_stream

_RESPONSES_TABLE = "answers"


def start_scoring(
    requests: DataFrame,
    scorer: RequestScorer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless, shuffle-free query that appends a response for each incoming request.

    Rejected requests are quarantined in a separate partition with their body and rejection reasons. Both
    partitions are committed atomically, so they stay consistent if the query is interrupted.
    """
    writer = (
        scorer.answer(requests).writeStream.format("parquet").partitionBy("is_valid")
    )
    return start(
        writer.option("path", store.path(_RESPONSES_TABLE)),
        store,
        _RESPONSES_TABLE,
        interval,
    )


def read_responses(store: Store) -> DataFrame:
    """Read the responses committed by ``start_scoring``. See ``decisions`` and ``quarantine`` in the request scorer."""
    return store.spark.read.schema(RESPONSE_SCHEMA).parquet(
        store.path(_RESPONSES_TABLE)
    )


def decision_counts(store: Store) -> KeyedTable:
    """Return the table of request counts and mean default probability by day and outcome.

    The outcome is ``default``, ``no_default`` or ``rejected``.
    """
    return KeyedTable(store, "decision_counts", ["received_on", "outcome"])


def start_decision_counts(
    requests: DataFrame,
    scorer: RequestScorer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``decision_counts``, deduplicating by request ID so redeliveries are ignored."""
    outcome = "CASE prediction WHEN 1 THEN 'default' WHEN 0 THEN 'no_default' ELSE 'rejected' END AS outcome"
    responses = scorer.answer(requests).selectExpr(
        REQUEST_KEY, "date(received_at) AS received_on", outcome, "p_default"
    )
    table = decision_counts(store)
    metrics = {"n_requests": "count(1)", "mean_p_default": "avg(p_default)"}
    return start_upserts(
        aggregate(deduplicate_stream(responses, [REQUEST_KEY]), table.keys, metrics),
        table,
        interval,
    )


def latest_decisions(store: Store) -> KeyedTable:
    """Return the table of each applicant's latest valid request and its decision. Ties are broken by request ID."""
    return KeyedTable(store, "latest_decisions", [APPLICANT_KEY])


def start_latest_decisions(
    requests: DataFrame,
    scorer: RequestScorer,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``latest_decisions``. A late-arriving request never overwrites a newer one."""
    valid_df = scorer.answer(requests).where("is_valid")
    latest_df = aggregate_by_key(
        valid_df,
        APPLICANT_KEY,
        {"latest": f"max(struct(received_at, {REQUEST_KEY}, p_default))"},
    )
    decisions_df = latest_df.select(APPLICANT_KEY, "latest.*").selectExpr(
        APPLICANT_KEY, REQUEST_KEY, "received_at", *decision_columns()
    )
    return start_upserts(decisions_df, latest_decisions(store), interval)
