"""Column names and constants as SQL text, safe for any content."""

import math
import re
from collections.abc import Iterable, Mapping

_PLAIN_TEXT = re.compile(r"[\w .,:/+()-]*")


def name(column: str) -> str:
    """A column name, which may hold spaces, dots, backticks or what the parser would take for a variable."""
    quoted = "`" + column.replace("`", "``") + "`"
    if "${" not in quoted:
        return quoted
    escaped = re.sub(r"[\\'{]", r"\\\g<0>", quoted)
    return f"IDENTIFIER('{escaped}')"


def names(columns: Iterable[str]) -> str:
    """A comma-separated list of column names."""
    return ", ".join(map(name, columns))


def text(value: str) -> str:
    """A string constant.

    Text with quotes, backslashes or ``${...}`` is given as bytes, out of reach of the parser's escape rules
    and variable substitution.
    """
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def number(value: float | None) -> str:
    """A double constant that keeps every bit of ``value``."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def array(items: Iterable[str], element_type: str) -> str:
    """An array of expressions that has its type even when it is empty."""
    return f"CAST(array({', '.join(items)}) AS array<{element_type}>)"


def concat(arrays: Iterable[str], element_type: str) -> str:
    """Any number of arrays, end to end."""
    return f"concat({', '.join(arrays) or array([], element_type)})"


def texts(values: Iterable[str]) -> str:
    """A constant array of strings."""
    return array(map(text, values), "string")


def numbers(values: Iterable[float | None]) -> str:
    """A constant array of doubles."""
    return array(map(number, values), "double")


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """A select list that gives each expression its key as name."""
    return [
        f"{expression} AS {name(alias)}" for alias, expression in expressions.items()
    ]
