"""Parse the JSON ``body`` of scoring requests. Parsing uses only projections, so it also works on streams.

A body must be exactly one strict JSON object. Keys are matched exactly (case-sensitive), and duplicate keys
resolve to the last value. A malformed body never fails the job or affects another request.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, MapType, StringType, StructField, StructType

from riskloom.functions import sql
from riskloom.functions.parsing import parse_decimal, parse_integral_decimal
from riskloom.operators.matrix import FEATURES
from riskloom.operators.reshape import with_columns_evaluated_once
from riskloom.runtime import ensure_min_partitions
from riskloom.sources.manifest import Manifest
from riskloom.sources.schemas import SchemaError

REQUEST_KEY = "request_id"
IS_VALID = "outcome = 'valid'"
VALIDATION_COLUMNS = ["outcome", "missing_fields", "bad_fields"]

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"

# Spark would round-trip unquoted numbers through a double, so they are quoted before parsing and prefixed with a marker
# (two Unicode noncharacters) used to restore them afterwards. The pattern skips to the next number outside any string.
_NUMBER_MARKER = "\ufdd0\ufdef"
_NEXT_NUMBER_PATTERN = sql.text(
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'
)
_QUOTED = sql.text(f'$1"{_NUMBER_MARKER}$2"')
_MARKED_NUMBER = sql.text(f'"{_NUMBER_MARKER}([^"]*+)"')


def validate(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add each request's ``outcome``: ``valid``, ``invalid`` or, if the body is not a JSON object, ``malformed``.

    ``missing_fields`` lists absent or null fields, ``bad_fields`` lists those that do not parse as their declared
    type, and ``first_fault`` is the first failing field in manifest order. Numeric strings are accepted as
    numbers, and extra fields are ignored.

    Also adds two arrays in manifest order: ``texts`` holds the raw values and ``features`` the parsed numbers.
    """
    if not manifest.fields:
        raise SchemaError("The manifest has no fields")
    body_schema = StructType(
        [StructField(name, StringType()) for name in manifest.names]
    )
    aliases = [f"f{index}" for index in range(len(manifest.fields))]
    # Spark resolves struct fields case-insensitively, so rename them by position first.
    rename_expr = (
        f"CAST(content AS struct<{', '.join(f'{alias}: string' for alias in aliases)}>)"
    )
    df = with_columns_evaluated_once(
        _with_parsed_body(requests, body_schema), {"_sent": rename_expr}
    )
    raw_values_expr = sql.array((f"_sent.{alias}" for alias in aliases), "string")
    df = with_columns_evaluated_once(
        df,
        {
            "texts": f"if(_sent IS NULL, NULL, {_restore_number_literals(raw_values_expr)})"
        },
    )
    df = with_columns_evaluated_once(
        df, {FEATURES: f"transform(texts, sent -> {parse_decimal('sent')})"}
    )

    null_checks = " ".join(
        f"WHEN '{kind}' THEN {cast_expr} IS NULL"
        for kind, cast_expr in _cast_expressions("slot").items()
    )
    field_kinds = sql.texts(field.kind for field in manifest.fields)
    invalid_indices_expr = f"filter(sequence(0, {len(aliases) - 1}), slot -> CASE {field_kinds}[slot] {null_checks} END)"
    df = with_columns_evaluated_once(
        df, {"_faults": f"if(texts IS NULL, NULL, {invalid_indices_expr})"}
    )

    field_names = sql.texts(manifest.names)
    return df.selectExpr(
        *map(sql.name, requests.columns),
        "CASE WHEN _faults IS NULL THEN 'malformed' WHEN size(_faults) > 0 THEN 'invalid' ELSE 'valid' END AS outcome",
        f"transform(filter(_faults, slot -> texts[slot] IS NULL), slot -> {field_names}[slot]) AS missing_fields",
        f"transform(filter(_faults, slot -> texts[slot] IS NOT NULL), slot -> {field_names}[slot]) AS bad_fields",
        f"{field_names}[get(_faults, 0)] AS first_fault",
        "texts",
        FEATURES,
    )


def typed_field_expressions(manifest: Manifest) -> dict[str, str]:
    """Return SQL expressions that cast each field of a validated request to its manifest type: bigint, double or string."""
    return {
        field.name: _cast_expressions(str(index))[field.kind]
        for index, field in enumerate(manifest.fields)
    }


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request ID. Redeliveries are exact copies, so this is best applied after reducing the row size."""
    return requests.dropDuplicates([REQUEST_KEY])


def with_raw_fields(requests: DataFrame) -> DataFrame:
    """Keep requests that are JSON objects and add their top-level ``fields`` as structs of string ``key`` and ``value``."""
    parsed_df = _with_parsed_body(requests, MapType(StringType(), StringType())).where(
        "content IS NOT NULL"
    )
    sorted_keys_expr = "sort_array(transform(map_keys(content), (key, position) -> struct(key AS key, position AS position)))"
    parsed_df = with_columns_evaluated_once(
        parsed_df,
        {
            "_names": sorted_keys_expr,
            "_values": _restore_number_literals("map_values(content)"),
        },
    )
    deduped_keys_expr = (
        "filter(_names, (name, i) -> NOT name.key <=> get(_names, i + 1).key)"
    )
    fields_expr = f"transform({deduped_keys_expr}, name -> struct(name.key AS key, _values[name.position] AS value)) AS fields"
    return parsed_df.selectExpr(*map(sql.name, requests.columns), fields_expr)


def _restore_number_literals(array_expr: str) -> str:
    """Return SQL that restores the original numeric literals, including nested ones, in an array of parsed values."""
    return f"""transform({array_expr}, sent -> CASE
        WHEN startswith(sent, {sql.text(_NUMBER_MARKER)}) THEN substring(sent, {len(_NUMBER_MARKER) + 1})
        WHEN contains(sent, {sql.text(_NUMBER_MARKER)}) THEN regexp_replace(sent, {_MARKED_NUMBER}, '$1')
        ELSE sent
    END)"""


def _cast_expressions(index: str) -> dict[str, str]:
    """Return the SQL cast expressions for the field at ``index``, keyed by field kind."""
    text_expr = f"texts[{index}]"
    number_expr = f"{FEATURES}[{index}]"
    return {
        "double": number_expr,
        "long": parse_integral_decimal(text_expr, number_expr),
        "text": text_expr,
    }


def _with_parsed_body(requests: DataFrame, object_type: DataType) -> DataFrame:
    """Add the parsed body as ``content``, which is null unless the body is exactly one strict JSON object.

    Spark stops parsing after the first value and would ignore trailing text. The body is therefore parsed twice,
    wrapped in braces and in brackets: whitespace is the only trailing text that is valid in both.
    """
    schema = sql.text(
        StructType().add("content", object_type).add("fault", StringType()).json()
    )
    quote_numbers_expr = f"regexp_replace(body, {_NEXT_NUMBER_PATTERN}, {_QUOTED})"
    parse_expr = f"""from_json('{{"content":' || {quote_numbers_expr} || '}}', {schema}, {_STRICT_JSON_OPTIONS})"""
    is_single_value = "json_array_length('[' || body || ']') = 1"
    df = with_columns_evaluated_once(
        ensure_min_partitions(requests),
        {"_parsed": f"if({is_single_value}, {parse_expr}, NULL)"},
    )
    return df.selectExpr(
        "*", "if(_parsed.fault IS NULL, _parsed.content, NULL) AS content"
    )
