"""Validation and profiling jobs for scoring requests. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions import sql
from riskloom.functions.parsing import parse_decimal
from riskloom.operators.aggregate import aggregate
from riskloom.operators.reshape import unpivot_groups, union_all
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.manifest import Manifest
from riskloom.sources.requests import (
    IS_VALID,
    VALIDATION_COLUMNS,
    REQUEST_KEY,
    deduplicate_requests,
    typed_field_expressions,
    validate,
    with_raw_fields,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table


def validate_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each request against the manifest and write it to the ``valid`` or ``rejected`` table.

    Rejected requests retain their body and the names of the fields that failed validation. Returns each request's
    outcome, its counts of missing and invalid fields, and the first field that failed.
    """
    store = Store.open(spark, output)
    requests = read_table(spark, data_dir, "scoring_requests")
    validated_df = validate(requests, Manifest.read(spark, data_dir)).select(
        *requests.columns, *VALIDATION_COLUMNS, "first_fault"
    )
    validated_df = checkpoint(deduplicate_requests(validated_df))
    saved_dfs = run_concurrently(
        spark,
        lambda: store.write_table("valid", validated_df.where(IS_VALID)),
        lambda: store.write_table("rejected", validated_df.where(f"NOT {IS_VALID}")),
    )
    return union_all(saved_dfs).selectExpr(
        REQUEST_KEY,
        "outcome",
        "array_size(missing_fields) AS n_missing",
        "array_size(bad_fields) AS n_bad",
        "first_fault",
    )


def manifest_conform(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    manifest_file: str | None = None,
) -> DataFrame:
    """Write valid requests to ``typed_requests``, with one column per field in the manifest's order and types.

    The manifest is read from the ``features;type`` file at ``manifest_file`` if given, otherwise from the table in
    ``data_dir``. Column names are case-insensitive, so colliding names get a suffix; ``typed_columns`` maps each
    field to its column. Returns one row per request and field, with the value in the column matching its type.
    """
    manifest = (
        Manifest.read_file(spark, manifest_file)
        if manifest_file
        else Manifest.read(spark, data_dir)
    )
    valid_df = validate(
        read_table(spark, data_dir, "scoring_requests"), manifest
    ).where(IS_VALID)
    store = Store.open(spark, output)
    columns = manifest.column_names(beside=[REQUEST_KEY])
    field_exprs = sql.aliased(
        {
            columns[name]: expr
            for name, expr in typed_field_expressions(manifest).items()
        }
    )
    saved_df = store.write_table(
        "typed_requests",
        deduplicate_requests(valid_df.selectExpr(REQUEST_KEY, *field_exprs)),
    )
    store.write_document("typed_columns", columns)

    typed_nulls = {
        "long_value": "bigint(NULL)",
        "double_value": "double(NULL)",
        "text_value": "string(NULL)",
    }
    unpivot_exprs = {
        field.name: {
            "feature_no": f"{field.number}L",
            **typed_nulls,
            f"{field.kind}_value": sql.name(columns[field.name]),
        }
        for field in manifest.fields
    }
    return unpivot_groups(
        saved_df, [REQUEST_KEY], "feature_name", unpivot_exprs
    ).select(REQUEST_KEY, "feature_no", "feature_name", *typed_nulls)


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request that is a JSON object into one row per top-level field, with values as strings."""
    parsed_df = with_raw_fields(read_table(spark, data_dir, "scoring_requests")).select(
        REQUEST_KEY, "fields"
    )
    return deduplicate_requests(parsed_df).selectExpr(
        REQUEST_KEY, "inline(fields) AS (field_name, field_value)"
    )


def request_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is present, null and numeric, to detect unknown, misspelt and missing fields.

    Covers every request that is a JSON object, valid or not, and every field found in a request or the manifest.
    """
    parsed_df = with_raw_fields(read_table(spark, data_dir, "scoring_requests")).select(
        REQUEST_KEY, "fields"
    )
    parsed_df = checkpoint(deduplicate_requests(parsed_df))
    count_exprs = {
        "n_present": "count(1)",
        "n_null": "count_if(value IS NULL)",
        "n_numeric": f"count({parse_decimal('value')})",
    }
    field_counts = aggregate(
        parsed_df.selectExpr("inline(fields) AS (field_name, value)"),
        ["field_name"],
        count_exprs,
    )
    manifest = read_table(spark, data_dir, "feature_manifest")
    declared_fields = manifest.selectExpr(
        "feature_name AS field_name", "true AS declared"
    )
    return (
        field_counts.join(declared_fields, "field_name", "full")
        .fillna(0, list(count_exprs))
        .select(
            "field_name",
            col("declared").isNotNull().alias("in_manifest"),
            "n_present",
            (parsed_df.count() - col("n_present")).alias("n_absent"),
            "n_null",
            "n_numeric",
        )
    )
