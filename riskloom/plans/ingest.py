"""Jobs that ingest, downcast and subset the eight source tables and check their referential integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.features.applications import union_applications
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.aggregate import aggregate
from riskloom.operators.cleaning import cast_columns, infer_narrowest_types
from riskloom.operators.joins import skew_aware_join
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import (
    all_slots,
    complete,
    melt,
    replace_slots_with_names,
    create_small_table,
    union_with_label,
    unpivot_groups,
    union_all,
)
from riskloom.runtime import checkpoint, map_concurrently
from riskloom.sources.csv_files import blanks_to_null
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    CREDIT_KEY,
    HISTORY_TABLES,
    SOURCE_TABLES,
    text_columns,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import Tables, read_table, read_tables

# History tables that contain the applicant key. bureau_balance has only the credit key.
_APPLICANT_HISTORY = [name for name in HISTORY_TABLES if name != "bureau_balance"]

_ROW_COUNT_COLUMNS = {
    "n_bureau": "bureau",
    "n_bureau_balance": "bureau_balance",
    "n_previous": "previous_application",
    "n_pos": "pos_cash_balance",
    "n_installments": "installments_payments",
    "n_card": "credit_card_balance",
}


def load_sources(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Load the eight sources, usually CSV files with headers, into typed tables and return an ingest report.

    NaN and empty strings become null in every input format. ``output`` can then be used as any other job's
    ``data_dir``. The report has one row per table and column: row count, null count, finite min and max for numeric
    columns, and total character count for string columns.

    Set ``multi_line`` if quoted fields contain line breaks. Each file is then read by a single task, so split the
    input into many files for parallelism.
    """
    store = Store.open(spark, output)

    def load_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name, multi_line=multi_line)
        return _build_ingest_report(store.write_table(name, blanks_to_null(df)))

    return union_with_label(
        dict(zip(SOURCE_TABLES, map_concurrently(spark, load_table, SOURCE_TABLES))),
        "table_name",
    )


def narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the eight sources with each numeric column downcast to the smallest type that strictly contains its range.

    Returns the range and the chosen type per table and column.
    """
    store = Store.open(spark, output)

    def downcast_table(name: str) -> list[tuple]:
        df = read_table(spark, data_dir, name)
        inferred_types = infer_narrowest_types(df).collect()
        store.write_table(
            name,
            cast_columns(
                df, {row.column_name: row.narrow_type for row in inferred_types}
            ),
        )
        return [(name, *row) for row in inferred_types]

    report = [
        row
        for table_report in map_concurrently(spark, downcast_table, SOURCE_TABLES)
        for row in table_report
    ]
    schema = "table_name string, column_name string, min_value double, max_value double, narrow_type string"
    return create_small_table(spark, report, schema)


def head_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    limit: int = 50_000,
) -> DataFrame:
    """Write a debugging subset with the first ``limit`` applications, by applicant key, from each of train and test.

    The subset includes these applicants' full history, so their features match those computed on the full dataset.
    Returns one row per selected application, with its row count in each history table.
    """
    store = Store.open(spark, output)
    tables = read_tables(spark, data_dir)
    applicants_df = union_applications(tables).select(
        "origin", APPLICANT_KEY, lit(1).alias("n")
    )
    ranked_df = running_totals(applicants_df, ["origin"], [APPLICANT_KEY], ["n"])
    selected_df = checkpoint(
        ranked_df.where(col("n_through") <= limit).select("origin", APPLICANT_KEY)
    )
    max_key_by_origin = dict(
        selected_df.groupBy("origin").agg(F.max(APPLICANT_KEY)).collect()
    )
    selected_keys_df = checkpoint(selected_df.select(APPLICANT_KEY).distinct())

    def write_subset(name: str) -> DataFrame:
        if name in _APPLICANT_HISTORY:
            return store.write_table(
                name,
                skew_aware_join(
                    tables[name], selected_keys_df, [APPLICANT_KEY], "semi"
                ),
            )
        max_key = max_key_by_origin.get(name.removeprefix("application_"))
        return store.write_table(
            name, tables[name].where(col(APPLICANT_KEY) <= lit(max_key))
        )

    table_names = [name for name in SOURCE_TABLES if name != "bureau_balance"]
    subsets = dict(zip(table_names, map_concurrently(spark, write_subset, table_names)))
    credit_to_applicant_df = subsets["bureau"].select(CREDIT_KEY, APPLICANT_KEY)
    balances_df = skew_aware_join(
        tables["bureau_balance"],
        credit_to_applicant_df.select(CREDIT_KEY),
        [CREDIT_KEY],
        "semi",
    )
    balances_df = store.write_table("bureau_balance", balances_df)

    partial_counts = {
        name: subsets[name].select(APPLICANT_KEY, lit(1).alias("n"))
        for name in _APPLICANT_HISTORY
    }
    partial_counts["bureau_balance"] = aggregate(
        balances_df, [CREDIT_KEY], {"n": "count(1)"}
    ).join(credit_to_applicant_df, CREDIT_KEY)
    count_aggs = {
        column: f"sum(if(source = '{name}', n, 0))"
        for column, name in _ROW_COUNT_COLUMNS.items()
    }
    totals_df = aggregate(
        union_with_label(partial_counts, "source"), [APPLICANT_KEY], count_aggs
    )
    return (
        selected_df.join(totals_df, APPLICANT_KEY, "left")
        .fillna(0, list(count_aggs))
        .select("origin", APPLICANT_KEY, *count_aggs)
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of the feature join keys, returning one row per history table.

    Counts null-key and orphan rows, both of which the joins silently drop, and parents with at least one child row.
    Also reports the parent with the most rows, breaking ties by smallest key.
    """
    tables = read_tables(spark, data_dir)
    applicant_coverage_df = _compute_coverage(
        union_applications(tables), tables, _APPLICANT_HISTORY, APPLICANT_KEY
    )
    return applicant_coverage_df.union(
        _compute_coverage(tables["bureau"], tables, ["bureau_balance"], CREDIT_KEY)
    )


def _build_ingest_report(df: DataFrame) -> DataFrame:
    string_columns = text_columns(df.schema)
    numeric_columns = [column for column in df.columns if column not in string_columns]
    count_aggs = {"n_rows": "count(1)", "n_null": "count(1) - count(value)"}
    range_aggs = {
        "min_value": f"min({finite_or_null('value')})",
        "max_value": f"max({finite_or_null('value')})",
    }
    length_aggs = {"n_chars": "sum(char_length(value))"}

    def profile_columns(
        columns: Sequence[str],
        value_type: str,
        zero_filled_aggs: dict[str, str],
        nullable_aggs: dict[str, str],
    ) -> DataFrame:
        stats_df = aggregate(
            melt(df, columns, value_type=value_type),
            ["slot"],
            zero_filled_aggs | nullable_aggs,
        )
        return replace_slots_with_names(
            complete(stats_df, all_slots(df.sparkSession, columns), zero_filled_aggs),
            columns,
            "column_name",
        )

    return union_all(
        [
            profile_columns(numeric_columns, "double", count_aggs, range_aggs),
            profile_columns(string_columns, "string", count_aggs | length_aggs, {}),
        ]
    )


def _compute_coverage(
    parent_df: DataFrame, tables: Tables, table_names: Sequence[str], join_key: str
) -> DataFrame:
    """Compute coverage by counting parent and child rows per key in one aggregation, which avoids a skewed join."""
    keys_df = union_with_label(
        {
            "parents": parent_df.select(join_key),
            **{name: tables[name].select(join_key) for name in table_names},
        },
        "source",
    )
    key_counts_df = aggregate(
        keys_df,
        [join_key],
        {name: f"count_if(source = '{name}')" for name in ["parents", *table_names]},
    )
    long_df = unpivot_groups(
        key_counts_df,
        [join_key, "parents > 0 AS is_parent"],
        "table_name",
        {name: {"n": name} for name in table_names},
    )
    count_aggs = {
        "n_rows": "sum(n)",
        "n_null_link": f"sum(if({join_key} IS NULL, n, 0))",
        "n_orphan": f"sum(if({join_key} IS NULL OR is_parent, 0, n))",
        "n_parents": "count_if(is_parent)",
        "n_covered": "count_if(is_parent AND n > 0)",
        "max_rows": "max(if(is_parent, n, 0))",
    }
    top_parent_expr = (
        f"min(if(is_parent AND n > 0, struct(-n, {join_key}), NULL)).{join_key}"
    )
    coverage_df = aggregate(
        long_df, ["table_name"], {**count_aggs, "top_parent": top_parent_expr}
    )
    return complete(
        coverage_df,
        replace_slots_with_names(
            all_slots(parent_df.sparkSession, table_names), table_names, "table_name"
        ),
        count_aggs,
    )
