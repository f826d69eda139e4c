import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.reshape import create_small_table
from riskloom.plans import features, ingest
from riskloom.runtime import session_setting
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES, SchemaError
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table
from tests.helpers import read_rows, collect_sorted


@pytest.mark.parametrize("last", ["plain", "two\nlines"])
def test_csv_round_trip(spark, tmp_path, last):
    schema = "id long, x double, note string"
    lossless_rows = [
        (2**62 + 1, math.inf, ' a, "b" '),
        (-1, -math.inf, "Zoë \\ 𝒳"),
        (3, 0.1 + 0.2, "#NA"),
        (3, None, last),
    ]
    df = create_small_table(spark, [*lossless_rows, (4, math.nan, "")], schema)
    write_csv(df, str(tmp_path))
    expected_df = create_small_table(spark, [*lossless_rows, (4, None, None)], schema)
    assert collect_sorted(
        read_csv(spark, str(tmp_path), df.schema, multi_line="\n" in last)
    ) == collect_sorted(expected_df)


def test_csv_with_unmatched_quote_remains_splittable(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text(
        'sk_id_bureau,months_balance,status\n1,0,5"\n' + "2,-1,C\n" * 20_000
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "40000"):
        df = read_table(spark, str(tmp_path), "bureau_balance")
        assert df.rdd.getNumPartitions() == 4
        assert collect_sorted(df.groupBy("status").count()) == [
            ('5"', 1),
            ("C", 20_000),
        ]


def test_csv_filename_and_header_are_case_insensitive(spark, tmp_path):
    (tmp_path / "Bureau_Balance.csv").write_text(
        "SK_ID_BUREAU,MONTHS_BALANCE,STATUS\r\n1,-2,C\r\n2,inf,\r\n"
    )
    assert collect_sorted(read_table(spark, str(tmp_path), "bureau_balance")) == [
        (1, -2, "C"),
        (2, math.inf, None),
    ]


@pytest.mark.parametrize(
    "header, fault",
    [
        ("sk_id_bureau,month,status", "months_balance"),
        ("status,months_balance,sk_id_bureau", "order"),
    ],
)
def test_invalid_header_raises_descriptive_schema_error(spark, tmp_path, header, fault):
    (tmp_path / "bureau_balance.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(SchemaError, match=fault):
        read_table(spark, str(tmp_path), "bureau_balance")


def test_parquet_sources_are_conformed_to_schema_or_rejected(spark, tmp_path):
    columns = {
        "extra": [0],
        "STATUS": ["C"],
        "months_balance": [-2],
        "sk_id_bureau": [1],
    }
    for name in ("bureau_balance", "pos_cash_balance"):
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert (
        read_table(spark, str(tmp_path), "bureau_balance").schema
        == SCHEMAS["bureau_balance"]
    )
    with pytest.raises(SchemaError, match="sk_id_prev, sk_id_curr, sk_dpd"):
        read_table(spark, str(tmp_path), "pos_cash_balance")
    with pytest.raises(FileNotFoundError, match="no table bureau"):
        read_table(spark, str(tmp_path), "bureau")


def test_table_overwrite_is_atomic(spark, store):
    previous_df = store.write_table("t", spark.range(1))
    store.write_table("t", spark.range(2))
    with pytest.raises(RuntimeError), store.new_version("t") as version_dir:
        spark.range(3).write.mode("append").parquet(version_dir)
        raise RuntimeError("stopped halfway")
    assert (store.read_table("t").count(), previous_df.count()) == (2, 1)
    assert (
        store.write_table("t", spark.range(4)).count()
        == store.read_table("t").count()
        == 4
    )


def test_run_id_sequence_persists_across_restarts(spark, store):
    assert [
        store.next_run_id(),
        store.next_run_id(),
        Store(spark, store.location).next_run_id(),
    ] == [1, 2, 3]


def test_upserts_deletes_and_compaction(spark, store):
    table, expected = KeyedTable(store, "t", ["key"], max_changes=3), {}
    for step in range(6):
        updates = {step % 3: step, 10 + step: step}
        deletes_df = create_small_table(spark, [(9 + step,)], "key int")
        table.upsert(
            create_small_table(
                spark,
                [(value, key) for key, value in updates.items()],
                "value int, key int",
            ),
            deletes_df,
        )
        expected = {
            key: value for key, value in (expected | updates).items() if key != 9 + step
        }
        assert collect_sorted(table.read()) == sorted(
            (value, key) for key, value in expected.items()
        )
    assert [version_dir[-1] for version_dir in store.layers("t")] == ["7", "6", "5"]
    assert [version_dir[-1] for version_dir in store.superseded("t")] == [
        "4",
        "3",
        "2",
        "1",
    ]


def test_small_upserts_avoid_full_rewrite_and_version_listing(
    spark, store, monkeypatch
):
    table = KeyedTable(store, "t", ["id"])
    table.replace(spark.range(200_000).selectExpr("id", "xxhash64(id) | 64 AS value"))
    snapshot_dir = store.current("t")
    with monkeypatch.context() as patch:
        patch.delattr(files, "list_names")
        for step in range(40):
            deletes_df = spark.range(100, 101, numPartitions=1) if step == 1 else None
            table.upsert(
                create_small_table(spark, [(step % 25, step)], "id long, value long"),
                deletes_df,
            )
    assert (
        store.layers("t")[-1] == snapshot_dir
        and len(store.layers("t")) <= table.max_changes
    )
    assert collect_sorted(table.read().where("id < 25")) == sorted(
        {step % 25: step for step in range(40)}.items()
    )
    assert table.read().count() == 199_999 and not set(store.superseded("t")) & set(
        store.layers("t")
    )


def test_debug_subset_keeps_full_histories_and_is_usable_as_data_dir(
    spark, awkward, store
):
    report = ingest.head_rows(spark, awkward, store.location, limit=20).collect()
    for origin in ("train", "test"):
        expected_ids = sorted(
            row["sk_id_curr"] for row in read_rows(awkward, f"application_{origin}")
        )[:20]
        assert (
            sorted(row.sk_id_curr for row in report if row.origin == origin)
            == expected_ids
        )
        assert collect_sorted(
            store.read_table(f"application_{origin}").select("sk_id_curr")
        ) == list(zip(expected_ids))
    assert all(store.read_table(name).schema == SCHEMAS[name] for name in SOURCE_TABLES)

    subset_ids = {row.sk_id_curr for row in report}
    expected = [
        row
        for row in collect_sorted(features.attach_aggregate(spark, awkward))
        if row[1] in subset_ids
    ]
    assert collect_sorted(features.attach_aggregate(spark, store.location)) == expected
