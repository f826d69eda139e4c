"""Tests that streaming results match the batch jobs across micro-batches, failures and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.request_scorer import RequestScorer, decisions, quarantine
from riskloom.operators.reshape import create_small_table
from riskloom.plans import features_sql, scoring_sql
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming import drift, payments, scoring
from riskloom.streaming.runner import read_file_stream
from tests.helpers import (
    assert_matches_sql,
    create_data_dir,
    read_rows,
    collect_sorted,
    write_rows,
)


class Inbox:
    """A streaming source directory where each file written becomes one micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_file_stream(spark, str(folder), table, files_per_batch=1)

    def deliver(self, *batches):
        for rows in batches:
            write_rows(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
                self.table,
                rows,
            )


def make_request(request_id, day, applicant_id, risk):
    body = f'{{"risk": {risk}}}'
    return {
        "request_id": request_id,
        "received_at": datetime(2025, 3, day),
        "sk_id_curr": applicant_id,
        "body": body,
    }


@pytest.fixture(scope="module")
def scorer(spark, tmp_path_factory):
    """A scorer that predicts a default probability of 0.25 for ``risk <= 0`` and 0.75 otherwise."""
    root = {
        "feature_name": "risk",
        "threshold": 0,
        "left_node": 1,
        "right_node": 2,
        "n_rows": 8,
        "n_default": 4,
    }
    nodes = [root, {"n_rows": 4, "n_default": 1}, {"n_rows": 4, "n_default": 3}]
    data_dir = create_data_dir(
        tmp_path_factory.mktemp("model"),
        model_trees=[{"tree_id": 1, "model_version": 1, "nodes": nodes}],
        feature_manifest=[
            {"feature_name": "risk", "feature_type": "float64", "feature_no": 1}
        ],
    )
    return RequestScorer.load(spark, data_dir)


def test_scoring_resumes_and_matches_batch_job(spark, awkward, tmp_path, store):
    inbox = Inbox(spark, tmp_path / "inbox", "scoring_requests")
    rows = read_rows(awkward, "scoring_requests")
    for batches in ([rows[:30], rows[30:60]], [], [rows[60:]]):
        inbox.deliver(*batches)
        scoring.start_scoring(
            inbox.stream, RequestScorer.load(spark, awkward), store
        ).awaitTermination()

    responses_df = scoring.read_responses(store)
    assert_matches_sql(decisions(responses_df), scoring_sql.SCORE_BATCH, awkward)
    body_by_id = {row["request_id"]: row["body"] for row in rows}
    rejected = quarantine(responses_df).collect()
    assert rejected and all(
        row.body == body_by_id[row.request_id] and row.outcome != "valid"
        for row in rejected
    )


def test_redelivered_requests_are_deduplicated_after_restart(
    spark, scorer, tmp_path, store
):
    inbox = Inbox(spark, tmp_path / "inbox", "scoring_requests")
    first_batch = [make_request(1, 20, 7, 1), make_request(2, 20, 7, "null")]
    for batch in (
        first_batch,
        [*first_batch, make_request(3, 20, None, 1), make_request(4, 1, 7, 0)],
    ):
        inbox.deliver(batch)
        scoring.start_decision_counts(inbox.stream, scorer, store).awaitTermination()
    counts = [
        (day.day, *rest)
        for day, *rest in collect_sorted(scoring.decision_counts(store).read())
    ]
    assert counts == [
        (1, "no_default", 1, 0.25),
        (20, "default", 2, 0.75),
        (20, "rejected", 1, None),
    ]


def test_late_arriving_request_does_not_overwrite_newer_decision(
    spark, scorer, tmp_path, store
):
    inbox = Inbox(spark, tmp_path / "inbox", "scoring_requests")
    late_batch = [
        make_request(9, 1, 7, 0),
        make_request(3, 10, 8, 1),
        make_request(4, 30, 7, '"?"'),
        make_request(5, 30, None, 1),
    ]
    for batch in ([make_request(1, 10, 7, 1), make_request(2, 10, 8, 0)], late_batch):
        inbox.deliver(batch)
        scoring.start_latest_decisions(inbox.stream, scorer, store).awaitTermination()
    latest_df = (
        scoring.latest_decisions(store)
        .read()
        .select("sk_id_curr", "request_id", "prediction")
    )
    assert collect_sorted(latest_df) == [(7, 1, 1), (8, 3, 1)]


def test_payment_batch_replay_after_crash_is_idempotent(
    spark, awkward, tmp_path, store, monkeypatch
):
    inbox = Inbox(spark, tmp_path / "inbox", "installments_payments")
    rows = read_rows(awkward, "installments_payments")
    inbox.deliver(rows[::3], rows[1::3], rows[2::3])
    original_upsert = KeyedTable.upsert

    def crash_after_second_write(table, updates_df):
        is_second_write = table.exists()
        original_upsert(table, updates_df)
        if is_second_write:
            raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the batch"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_second_write)
        payments.start_repayment_features(inbox.stream, store).awaitTermination()
    payments.start_repayment_features(inbox.stream, store).awaitTermination()

    assert_matches_sql(
        payments.repayment_features(store).read(),
        features_sql.INSTALLMENT_FEATURES,
        awkward,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_drift_monitor_persists_reference_across_restarts(spark, tmp_path, store):
    numeric_columns = ["flag_phone", "amt_credit", "own_car_age"]
    categorical_columns = ["occupation"]
    schema = (
        "flag_phone double, amt_credit double, own_car_age double, occupation string"
    )
    reference_df = create_small_table(
        spark, [(k % 2, k, None, "ab"[k % 2]) for k in range(6)], schema
    )
    inbox = Inbox(spark, tmp_path / "inbox", "application_test")

    def run_monitor(rows, reference_df):
        inbox.deliver(rows)
        drift.start_drift_monitor(
            reference_df, inbox.stream, numeric_columns, categorical_columns, store
        ).awaitTermination()
        return collect_sorted(store.read_table(drift.REPORT_TABLE))

    disjoint_distance = pytest.approx(0.832555, abs=1e-6)
    assert run_monitor([{"flag_phone": 5.0}], reference_df) == [
        ("flag_phone", 6, 1, 1, disjoint_distance, True),
        ("occupation", 6, 0, 0, None, None),
    ]
    assert run_monitor(
        [{"flag_phone": 6.0, "occupation": "a"}, {"occupation": "b"}],
        reference_df.limit(1),
    ) == [
        ("flag_phone", 6, 2, 2, disjoint_distance, True),
        ("occupation", 6, 2, 0, 0, False),
    ]
