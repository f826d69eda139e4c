import json
import time
from datetime import datetime

import pytest

from riskloom.functions import sql
from riskloom.operators.reshape import create_small_table
from riskloom.plans import monitoring
from riskloom.plans import requests as jobs
from riskloom.sources.manifest import Field, Manifest
from riskloom.sources.requests import (
    IS_VALID,
    typed_field_expressions,
    validate,
    with_raw_fields,
)
from riskloom.sources.schemas import SchemaError
from tests.helpers import create_data_dir, collect_sorted

MANIFEST = Manifest(
    [Field("x", "float64", 1), Field("X", "int32", 2), Field("a `b`.c", "object", 3)]
)

# All request bodies are synthetic; MALFORMED and INVALID are deliberately broken.
MALFORMED = [
    None,
    "",
    "null",
    "7",
    '[{"x": 1}]',
    "{'x': 1}",
    '{"x": NaN}',
    '{"extra": [Infinity], "x": 1}',
    '{"x": 1',
    '{"x": 1,}',
    '{"x": 01}',
    '{"x": 1} trailing',
    '{"x": 1}}',
    '{"x": 1}]',
    '{"x": 1}, {"x": 2}',
    '{"x": 1}, "content": {"x": 2}',
    '{"extra": "raw\ttab"}',
    '{"extra": "\\q"}',
    '{"x": ' + "[" * 50_000,
]

INVALID = {
    "{}": (["x", "X", "a `b`.c"], []),
    '{"x": 1, "x": null, "X": 2.5, "a `b`.c": ""}': (["x"], ["X"]),
    '{"x": 1e999, "X": 9223372036854775808, "a `b`.c": 0}': ([], ["x", "X"]),
    '{"x": "NaN", "X": true, "A `B`.C": "t"}': (["a `b`.c"], ["x", "X"]),
    '{"x": [1], "X": {"X": 1}, "nested": {"a `b`.c": "t"}}': (["a `b`.c"], ["x", "X"]),
}

VALID = {
    '{"x": 1, "X": 2.0, "a `b`.c": ""}': (1, 2, ""),
    '\n{"a `b`.c": "\\u00e9", "fault": 1,\n "X": "9007199254740993", "x": " -2E-1 "} ': (
        -0.2,
        2**53 + 1,
        "é",
    ),
    '{"x": "bad", "\\u0078": 3, "X": 0, "a `b`.c": [true,{"k":1}]}': (
        3,
        0,
        '[true,{"k":1}]',
    ),
}


def make_requests_df(spark, bodies):
    return create_small_table(spark, zip(bodies), "body string")


def test_body_is_malformed_unless_single_strict_json_object(spark):
    df = make_requests_df(spark, MALFORMED)
    outcomes_df = validate(df, MANIFEST).select(
        "outcome", "missing_fields", "bad_fields", "first_fault"
    )
    assert collect_sorted(outcomes_df) == [("malformed", None, None, None)] * len(
        MALFORMED
    )
    assert with_raw_fields(df).isEmpty()


def test_validation_reports_all_missing_and_invalid_fields(spark):
    rows = validate(make_requests_df(spark, INVALID), MANIFEST).collect()
    assert {row.body: (row.missing_fields, row.bad_fields) for row in rows} == INVALID
    assert {(row.outcome, row.first_fault) for row in rows} == {("invalid", "x")}


def test_valid_requests_are_cast_to_manifest_types(spark):
    typed_exprs = sql.aliased(
        {
            f"field_{i}": expr
            for i, expr in enumerate(typed_field_expressions(MANIFEST).values())
        }
    )
    df = (
        validate(make_requests_df(spark, VALID), MANIFEST)
        .where(IS_VALID)
        .selectExpr("body", *typed_exprs)
    )
    assert {row[0]: row[1:] for row in df.collect()} == VALID


def test_body_is_parsed_once_when_result_is_filtered(spark):
    valid_df = validate(make_requests_df(spark, VALID), MANIFEST).where(IS_VALID)
    assert (
        valid_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_manifest_rejects_duplicate_names():
    with pytest.raises(SchemaError, match="twice"):
        Manifest.of_features(["x", "x"])


def test_json_scan_deduplicates_requests_and_keeps_last_duplicate_key(spark, tmp_path):
    request = {"request_id": 1, "body": '{"a": 1, "b": {"a": 2}, "a": null}'}
    data_dir = create_data_dir(
        tmp_path, scoring_requests=[request, request, {"request_id": 2, "body": "[]"}]
    )
    assert collect_sorted(jobs.json_scan(spark, data_dir)) == [
        (1, "a", None),
        (1, "b", '{"a":2}'),
    ]


def test_manifest_can_be_loaded_from_file(spark, tmp_path, store):
    (tmp_path / "manifest.csv").write_text('features;type\n"z;1";int64\na;object\n')
    data_dir = create_data_dir(
        tmp_path / "data",
        scoring_requests=[{"request_id": 1, "body": '{"a": "t", "z;1": "4"}'}],
    )
    jobs.manifest_conform(
        spark, data_dir, store.location, manifest_file=str(tmp_path / "manifest.csv")
    )
    stored_df = store.read_table("typed_requests")
    assert stored_df.dtypes == [
        ("request_id", "bigint"),
        ("z;1", "bigint"),
        ("a", "string"),
    ]
    assert collect_sorted(stored_df) == [(1, 4, "t")]


def test_rejected_requests_are_stored_with_body_and_reasons(spark, tmp_path, store):
    data_dir = create_data_dir(
        tmp_path / "data",
        feature_manifest=[
            {"feature_name": "x", "feature_type": "float64", "feature_no": 1}
        ],
        scoring_requests=[
            {"request_id": 1, "body": '{"x": 1}'},
            {"request_id": 2, "body": '{"x": "?"}'},
        ],
    )
    jobs.validate_records(spark, data_dir, store.location)
    assert collect_sorted(store.read_table("valid").select("request_id")) == [(1,)]
    assert collect_sorted(
        store.read_table("rejected").select("body", "bad_fields")
    ) == [('{"x": "?"}', ["x"])]


def test_integers_are_validated_and_parsed_without_precision_loss(spark):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "-922337203685477580.8e1": -(2**63),
        "1200e-2": 12,
        "-0.0e-400": 0,
        "4503599627370497.5": None,
        '"1.00000000000000000001"': None,
        "1e-400": None,
        "1e19": None,
    }
    manifest = Manifest([Field("n", "int64", 1)])
    df = validate(
        make_requests_df(spark, [f'{{"n":{literal}}}' for literal in expected]),
        manifest,
    )
    actual = df.selectExpr(
        "body", IS_VALID, typed_field_expressions(manifest)["n"]
    ).collect()
    assert {body[5:-1]: value for body, _, value in actual} == expected
    assert all(is_valid == (value is not None) for _, is_valid, value in actual)


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    literals = [
        "1e999",
        "12345678901234567890.5",
        "-0",
        '[1.50,{"k":"2 \\" 3","e":-1E+2},true]',
    ]
    df = make_requests_df(
        spark, [f'{{"a 1\\\\": "7", "t": {value}}}' for value in literals]
    )
    assert collect_sorted(
        validate(df, Manifest([Field("t", "object", 1)])).selectExpr("texts[0]")
    ) == sorted(zip(literals))
    assert {
        value for _, value in with_raw_fields(df).selectExpr("inline(fields)").collect()
    } == {"7", *literals}


def test_duplicate_key_does_not_slow_parsing_of_large_body(spark):
    body_prefix = json.dumps({f"field {number}": number for number in range(40_000)})[
        :-1
    ]

    def time_parsing(body):
        start_time = time.perf_counter()
        assert with_raw_fields(make_requests_df(spark, [body])).selectExpr(
            "size(fields)"
        ).collect() == [(40_000,)]
        return time.perf_counter() - start_time

    assert (
        time_parsing(body_prefix + ', "field 7": 0}')
        < 3 * time_parsing(body_prefix + "}") + 5
    )


def test_field_names_can_differ_only_by_case_or_collide_with_key_columns(
    spark, tmp_path, store
):
    types = {
        "x": "float64",
        "X": "int64",
        "X_2": "object",
        "request_id": "object",
        "week_start": "float64",
    }
    body = json.dumps(
        {"x": 0.5, "X": 2, "X_2": "b", "request_id": "mine", "week_start": 4}
    )
    data_dir = create_data_dir(
        tmp_path / "data",
        feature_manifest=[
            {"feature_name": name, "feature_type": types[name], "feature_no": k}
            for k, name in enumerate(types)
        ],
        scoring_requests=[
            {"request_id": day, "received_at": datetime(2025, 3, day), "body": body}
            for day in (3, 10)
        ],
    )
    values = collect_sorted(
        jobs.manifest_conform(spark, data_dir, store.location).where("request_id = 3")
    )
    assert {
        name: int_val or float_val or str_val
        for _, _, name, int_val, float_val, str_val in values
    } == json.loads(body)
    columns = ["x", "X_3", "X_2", "request_id_2", "week_start"]
    assert store.read_table("typed_requests").columns == ["request_id", *columns]
    assert store.read_document("typed_columns") == dict(zip(types, columns))
    report_df = monitoring.request_drift_weekly(spark, data_dir).select(
        "feature_name", "n_ref", "n_cur", "drifted"
    )
    assert collect_sorted(report_df) == [(name, 1, 1, False) for name in sorted(types)]
