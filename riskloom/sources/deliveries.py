"""Strict parsing of CSV lines from external suppliers, where invalid lines must be quarantined rather than coerced.

Spark's CSV reader accepts unclosed quotes and loose number formats, and does not report why it rejects a line.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from riskloom.functions import sql
from riskloom.functions.parsing import parse_decimal, parse_integer
from riskloom.operators.reshape import with_columns_evaluated_once

# Strings that suppliers use for a missing value.
NULL_MARKERS = ("", "NA", "NaN")

# Matches a field and its trailing comma. Each match is anchored to the previous one, so a malformed field ends matching.
_CSV_FIELD_PATTERN = sql.text(r'\G(?:"(?:[^"]++|"")*+"|(?!")[^,]*+),')


def parse_lines(
    lines: DataFrame, schema: StructType, key: str, text_column: str = "line_text"
) -> DataFrame:
    """Add each line's ``outcome`` and, if that is ``ok``, its parsed fields as the columns of ``schema``.

    The outcome is the first that applies: ``malformed`` for a wrong number of fields or a quote that does not
    close at the end of its field, ``bad_number``, ``no_key``, else ``ok``. Strings are not trimmed.
    """
    raw_fields_expr = (
        f"regexp_extract_all({text_column} || ',', {_CSV_FIELD_PATTERN}, 0)"
    )
    split_df = with_columns_evaluated_once(lines, {"_raw": raw_fields_expr})

    is_well_formed = (
        f"size(_raw) = {len(schema)} AND array_join(_raw, '') = {text_column} || ','"
    )
    unquote_expr = """if(startswith(f, '"'), replace(substr(f, 2, length(f) - 3), '""', '"'), left(f, length(f) - 1))"""
    marker_to_null_expr = f"if(array_contains({sql.texts(NULL_MARKERS)}, f), NULL, f)"
    fields_expr = f"if({is_well_formed}, transform(transform(_raw, f -> {unquote_expr}), f -> {marker_to_null_expr}), NULL)"
    split_df = with_columns_evaluated_once(split_df, {"_fields": fields_expr}).drop(
        "_raw"
    )
    split_df = with_columns_evaluated_once(
        split_df, {"_numbers": f"transform(_fields, f -> {parse_decimal('f')})"}
    )

    cast_exprs = {
        field.name: _cast_field(field.dataType, index)
        for index, field in enumerate(schema)
    }
    has_cast_error = " OR ".join(
        f"(_fields[{index}] IS NOT NULL AND {sql.name(c)} IS NULL)"
        for index, c in enumerate(cast_exprs)
    )
    outcome_expr = f"""CASE
        WHEN _fields IS NULL THEN 'malformed'
        WHEN {has_cast_error} THEN 'bad_number'
        WHEN {sql.name(key)} IS NULL THEN 'no_key'
        ELSE 'ok'
    END"""
    validated_df = with_columns_evaluated_once(split_df, cast_exprs).selectExpr(
        "*", f"{outcome_expr} AS outcome"
    )
    output_exprs = {
        column: f"if(outcome = 'ok', {sql.name(column)}, NULL)" for column in cast_exprs
    }
    return validated_df.selectExpr(
        *map(sql.name, lines.columns), "outcome", *sql.aliased(output_exprs)
    )


def _cast_field(data_type: DataType, index: int) -> str:
    field_expr = f"_fields[{index}]"
    return {
        StringType(): field_expr,
        LongType(): parse_integer(field_expr),
        DoubleType(): f"_numbers[{index}]",
    }[data_type]
