"""Streaming aggregation of payments into repayment features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.history import INSTALLMENTS, prepare_payments
from riskloom.functions.numeric import nan_to_null
from riskloom.operators.aggregate import aggregate_by_key
from riskloom.operators.reshape import union_all
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.store import Store
from riskloom.streaming.runner import start_upserts, deduplicate_stream


def repayment_features(store: Store) -> KeyedTable:
    """Return the table of the applicant matrix's installment features, aggregated over all payments so far."""
    return KeyedTable(store, "repayment_features", [APPLICANT_KEY])


def start_repayment_features(
    payments: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``repayment_features``. State per applicant does not grow with payment count.

    Streaming aggregations do not support distinct counts. Instead, schedule versions are deduplicated per
    applicant, unioned with the payments as separate rows with all other columns null, and then counted.
    """
    # Adding 0 normalizes -0 to 0; the deduplication state would otherwise treat them as different keys.
    versions = payments.selectExpr(
        APPLICANT_KEY, f"{nan_to_null('num_instalment_version')} + 0D AS new_version"
    )
    distinct_versions = deduplicate_stream(versions.dropna(), versions.columns)
    combined_df = union_all(
        [prepare_payments(payments).withColumn("payment", lit(1)), distinct_versions]
    )
    count_exprs = {
        "instal_num_instalment_version_nunique": "count(new_version)",
        "instal_count": "count(payment)",
    }
    features = aggregate_by_key(
        combined_df, APPLICANT_KEY, INSTALLMENTS.expressions() | count_exprs
    )
    return start_upserts(features, repayment_features(store), interval)
