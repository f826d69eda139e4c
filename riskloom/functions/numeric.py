"""Cleaning and arithmetic expressions for doubles. Missing results are always represented as null."""

import math

from riskloom.functions import sql

# The day offset that the source systems use for a missing date.
MISSING_DATE_SENTINEL = 365243.0

# Clipping bounds applied before values are averaged or passed to a model.
LOWER_BOUND = -1e10
UPPER_BOUND = 1e10

INFINITY = sql.number(math.inf)


def nan_to_null(value: str) -> str:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null.

    Modulo infinity preserves finite values and turns the rest into NaN. Unlike a conditional, it references
    the value only once, which halves the generated code for wide aggregations.
    """
    return nan_to_null(f"({value}) % {INFINITY}")


def sentinel_to_null(value: str, sentinel: float = MISSING_DATE_SENTINEL) -> str:
    """Replace the sentinel value and NaN with null."""
    return f"if({value} = {sql.number(sentinel)}, NULL, {nan_to_null(value)})"


def clip(value: str, lower: float = LOWER_BOUND, upper: float = UPPER_BOUND) -> str:
    """Clip finite values to the bounds. Non-finite values become null, so infinity is never clipped to a bound."""
    if lower > upper:
        raise ValueError(f"The lower bound {lower} lies above the upper bound {upper}")
    return f"if({is_finite(value)}, least(greatest({value}, {sql.number(lower)}), {sql.number(upper)}), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without raising on zero: x/0 returns infinity with the sign of x, and 0/0 returns null.

    Infinity is intentional: it makes the group mean undefined, whereas null would silently exclude the row.
    """
    return nan_to_null(
        f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, ({numerator}) / ({denominator}))"
    )


def difference(left: str, right: str) -> str:
    """Subtract ``right`` from ``left``, returning null if the result is undefined."""
    return nan_to_null(f"({left}) - ({right})")


def positive_part(value: str) -> str:
    """Return the value if positive and 0 otherwise, including for null and NaN."""
    return f"greatest({nan_to_null(value)}, 0D)"


def share(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def logistic(log_odds: str) -> str:
    """Convert log odds to a probability with the sigmoid function."""
    return f"1 / (1 + exp(-({log_odds})))"


def affine(values: str, coefficients: str, intercept: str) -> str:
    """Return the dot product of two arrays plus the intercept."""
    return f"aggregate(zip_with({values}, {coefficients}, (x, slope) -> x * slope), {intercept}, (acc, term) -> acc + term)"
