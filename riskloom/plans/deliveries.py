"""Ingestion of the credit bureau's CSV deliveries of new and corrected credit records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, desc, explode, lit

from riskloom.features.history import BUREAU, aggregate_bureau
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.ordering import top_k_per_group
from riskloom.operators.reshape import union_all, with_columns
from riskloom.runtime import checkpoint, run_concurrently, ensure_min_partitions
from riskloom.sources.deliveries import parse_lines
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_KEY, CREDIT_KEY, SCHEMAS, number_columns
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table

_CREDIT_COLUMNS = SCHEMAS["bureau"].names


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse CSV lines, writing valid records to the typed ``accepted`` table and invalid ones to ``quarantine``.

    Returns each data line's outcome, with the parsed record if it is ``ok``. Headers and empty lines are skipped.
    """
    accepted_df, rejected_df = _ingest_deliveries(
        spark, data_dir, Store.open(spark, output)
    )
    lines_df = union_all([accepted_df.withColumn("outcome", lit("ok")), rejected_df])
    return lines_df.select("line_id", "outcome", *_CREDIT_COLUMNS)


def bureau_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert accepted records into the stored ``credits`` table, which is initialised from ``bureau``.

    For each credit, the record with the highest ``line_id`` replaces the whole row, regardless of arrival order or
    duplicate deliveries. Returns the table, where ``change_kind`` is ``kept``, ``updated`` or ``inserted``.
    """
    credits_table, changes_df = _get_pending_changes(
        spark, data_dir, Store.open(spark, output), "credits"
    )
    credits_table.upsert(changes_df.drop("former_applicant"))
    return credits_table.read()


def feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh ``bureau_features``, recomputing only the applicants affected by the deliveries.

    A change affects the credit's applicant and, if reassigned, its previous one. Applicants with no remaining credits
    are deleted. Returns one row per applicant and statistic, flagged ``refreshed`` if a delivery recomputed it.
    """
    store = Store.open(spark, output)
    balance_df = read_table(spark, data_dir, "bureau_balance")
    credits_table, changes_df = _get_pending_changes(
        spark, data_dir, store, "summarised_credits"
    )
    existing_df = credits_table.read()
    changes_df = checkpoint(changes_df)
    features_table = KeyedTable(store, "bureau_features", [APPLICANT_KEY])
    if not features_table.exists():
        features_table.replace(
            aggregate_bureau(existing_df, balance_df).withColumn(
                "refreshed", lit(False)
            )
        )

    applicants_df = changes_df.select(
        explode(array(APPLICANT_KEY, "former_applicant")).alias(APPLICANT_KEY)
    )
    affected_keys_df = applicants_df.dropna().distinct()
    updates_df = changes_df.drop("former_applicant")
    unchanged_df = skew_aware_join(
        existing_df, affected_keys_df, [APPLICANT_KEY], "semi"
    ).join(updates_df.select(CREDIT_KEY), CREDIT_KEY, "anti")
    affected_df = checkpoint(unchanged_df.unionByName(updates_df))
    refreshed_df = aggregate_bureau(
        affected_df,
        skew_aware_join(
            balance_df, affected_df.select(CREDIT_KEY), [CREDIT_KEY], "semi"
        ),
    )
    deleted_keys_df = affected_keys_df.join(
        affected_df.select(APPLICANT_KEY).distinct(), APPLICANT_KEY, "anti"
    )

    # Write credits last so that if the run fails earlier, a retry picks up the same pending changes.
    features_table.upsert(
        refreshed_df.withColumn("refreshed", lit(True)), deleted=deleted_keys_df
    )
    credits_table.upsert(updates_df)
    result_df = BUREAU.by_statistic(features_table.read(), [APPLICANT_KEY, "refreshed"])
    return result_df.select(*result_df.drop("refreshed").columns, "refreshed")


def _ingest_deliveries(
    spark: SparkSession, data_dir: str, store: Store
) -> list[DataFrame]:
    lines_df = read_table(spark, data_dir, "bureau_deliveries").where(
        "line_no > 1 AND line_text != ''"
    )
    parsed_df = checkpoint(
        parse_lines(ensure_min_partitions(lines_df), SCHEMAS["bureau"], CREDIT_KEY)
    )
    return run_concurrently(
        spark,
        lambda: store.write_table(
            "accepted",
            parsed_df.where("outcome = 'ok'").select(*_CREDIT_COLUMNS, "line_id"),
        ),
        lambda: store.write_table(
            "quarantine",
            parsed_df.where("outcome != 'ok'").select(*lines_df.columns, "outcome"),
        ),
    )


def _get_pending_changes(
    spark: SparkSession, data_dir: str, store: Store, table_name: str
) -> tuple[KeyedTable, DataFrame]:
    """Return the credits table and the delivered records that are new or newer, with their ``former_applicant``."""
    credits_table = KeyedTable(store, table_name, [CREDIT_KEY])

    def init_credits_table() -> None:
        if not credits_table.exists():
            numeric_exprs = {
                column: nan_to_null(column)
                for column in number_columns(SCHEMAS["bureau"])
            }
            metadata_exprs = {"change_kind": "'kept'", "line_id": "bigint(NULL)"}
            credits_table.replace(
                with_columns(
                    read_table(spark, data_dir, "bureau"),
                    numeric_exprs | metadata_exprs,
                )
            )

    (accepted_df, _), _ = run_concurrently(
        spark, lambda: _ingest_deliveries(spark, data_dir, store), init_credits_table
    )
    latest_df = checkpoint(
        top_k_per_group(accepted_df, [CREDIT_KEY], [desc("line_id")])
    )
    existing_df = skew_aware_join(
        credits_table.read(), latest_df.select(CREDIT_KEY), [CREDIT_KEY], "semi"
    ).selectExpr(
        CREDIT_KEY,
        f"{APPLICANT_KEY} AS former_applicant",
        "change_kind AS former_kind",
        "line_id AS former_line_id",
    )
    changes_df = latest_df.join(existing_df, CREDIT_KEY, "left").where(
        "former_line_id IS NULL OR line_id > former_line_id"
    )
    change_kind = (
        "if(former_kind IN ('kept', 'updated'), 'updated', 'inserted') AS change_kind"
    )
    return credits_table, changes_df.selectExpr(
        *_CREDIT_COLUMNS, change_kind, "line_id", "former_applicant"
    )
