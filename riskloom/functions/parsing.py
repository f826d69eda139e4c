"""Strict parsing of numeric strings. Invalid input returns null instead of raising an error.

A plain cast is too lenient for external input: it accepts ``NaN``, ``Infinity``, ``1d`` and ``0x1p3``.
"""

from riskloom.functions import sql
from riskloom.functions.numeric import finite_or_null

_DECIMAL_PATTERN = sql.text(
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = sql.text(r"\A *+[+-]?[0-9]++ *+\z")
_DECIMAL_PARTS_PATTERN = sql.text(
    r"\A *+([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"
)


def parse_decimal(text: str) -> str:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    return f"if({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a bigint, allowing a sign and surrounding spaces."""
    return f"if({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS bigint), NULL)"


def parse_integral_decimal(text: str, parsed: str) -> str:
    """Parse an integer-valued decimal such as ``2.0`` or ``1e3`` as a bigint, given its ``parse_decimal`` result.

    Doubles can lose fractional digits or round large integers, so validation and conversion use the original digits.
    """
    sign, int_part, frac_part, exponent = (
        f"regexp_extract({text}, {_DECIMAL_PARTS_PATTERN}, {group})"
        for group in range(1, 5)
    )
    digits = f"({int_part} || {frac_part})"
    decimal_position = (
        f"length({int_part}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    trailing_zeros = f"({decimal_position} - length(trim(TRAILING '0' FROM {digits})))"
    return f"""CASE
        WHEN {parsed} IS NULL THEN NULL
        WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS bigint)
        WHEN btrim({digits}, '0') = '' THEN 0L
        WHEN {trailing_zeros} BETWEEN 0 AND 18
            THEN try_cast({sign} || btrim({digits}, '0') || repeat('0', int({trailing_zeros})) AS bigint)
    END"""
