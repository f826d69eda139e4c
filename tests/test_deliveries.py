import pytest
from pyspark.sql.types import StructType

from riskloom.operators.reshape import create_small_table
from riskloom.plans import deliveries, deliveries_sql
from riskloom.sources.deliveries import parse_lines
from riskloom.sources.keyed_table import KeyedTable
from tests.helpers import assert_matches_sql, create_data_dir, collect_sorted

# Synthetic CSV lines, most of them deliberately invalid.
LINES = {
    "1,a,2": ("ok", 1, "a", 2),
    ' +1 , a ," -1.5e1 "': ("ok", 1, " a ", -15),
    '1,"x, ""y""",NA': ("ok", 1, 'x, "y"', None),
    '"1","NaN",""': ("ok", 1, None, None),
    '1,5" nail,': ("ok", 1, '5" nail', None),
    "1,a": ("malformed", None, None, None),
    "1,a,2,": ("malformed", None, None, None),
    '1,"a,2': ("malformed", None, None, None),
    '1,a,2,"': ("malformed", None, None, None),
    '1,"a"b,2': ("malformed", None, None, None),
    "1.0,a,2": ("bad_number", None, None, None),
    "9223372036854775808,a,2": ("bad_number", None, None, None),
    ",a,1e999": ("bad_number", None, None, None),
    "1,a, ": ("bad_number", None, None, None),
    "NA,a,2": ("no_key", None, None, None),
}

BUREAU = [
    {"sk_id_bureau": credit_id, "sk_id_curr": credit_id + 6, "days_credit": -1.0}
    for credit_id in (1, 2, 3)
]


def make_delivery_line(line_id, credit_id, applicant_id, days_credit):
    text = f"{credit_id},{applicant_id},Active,,,{days_credit}" + "," * 10
    return {
        "line_id": line_id,
        "file_name": "delivery.csv",
        "line_no": line_id + 1,
        "line_text": text,
    }


def test_parse_lines_returns_status_and_values(spark):
    lines_df = create_small_table(spark, zip(LINES), "line_text string")
    parsed_df = parse_lines(
        lines_df, StructType.fromDDL("id long, name string, amount double"), "id"
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == LINES


def test_late_delivery_does_not_overwrite_newer_records(spark, tmp_path, store):
    newer_dir = create_data_dir(
        tmp_path / "a",
        bureau=BUREAU,
        bureau_deliveries=[
            make_delivery_line(5, 1, 7, -50),
            make_delivery_line(6, 4, 7, -60),
        ],
    )
    lines = [
        make_delivery_line(1, 1, 7, -10),
        make_delivery_line(2, 2, 8, -20),
        make_delivery_line(3, 3, 9, "soon"),
        make_delivery_line(7, 4, 7, -70),
    ]
    late_dir = create_data_dir(tmp_path / "b", bureau_deliveries=lines)
    deliveries.bureau_upsert(spark, newer_dir, store.location)
    for _ in range(2):
        result = deliveries.bureau_upsert(spark, late_dir, store.location)
        assert collect_sorted(
            result.select("sk_id_bureau", "days_credit", "change_kind", "line_id")
        ) == [
            (1, -50, "updated", 5),
            (2, -20, "updated", 2),
            (3, -1, "kept", None),
            (4, -70, "inserted", 7),
        ]
    assert collect_sorted(store.read_table("quarantine")) == [
        (*lines[2].values(), "bad_number")
    ]


def test_feature_refresh_recovers_from_partial_failure(
    spark, tmp_path, store, monkeypatch
):
    data_dir = create_data_dir(
        tmp_path / "data",
        bureau=BUREAU,
        bureau_deliveries=[make_delivery_line(1, 1, 8, -10)],
    )
    original_upsert = KeyedTable.upsert

    def fail_on_bureau_upsert(table, rows, deleted=None):
        if "sk_id_bureau" in table.keys:
            raise RuntimeError("stopped")
        original_upsert(table, rows, deleted)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "upsert", fail_on_bureau_upsert)
        deliveries.feature_refresh(spark, data_dir, store.location)

    for _ in range(2):
        result = deliveries.feature_refresh(spark, data_dir, store.location)
        assert_matches_sql(result, deliveries_sql.FEATURE_REFRESH, data_dir)
    assert collect_sorted(result.select("sk_id_curr", "refreshed").distinct()) == [
        (8, True),
        (9, False),
    ]
