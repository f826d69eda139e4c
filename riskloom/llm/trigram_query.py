"""Derive the trigrams that a text must contain to match a regular expression.

This follows R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase printable
ASCII. A query may produce false positives, but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as token
from re import _parser as regex_parser

# A subpattern that matches more distinct strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches if all subqueries match."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches if any subquery matches."""

    parts: frozenset["Query"]


type Query = str | AllOf | AnyOf
type _Knowledge = set[str] | Query

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for a pattern. Return ``MATCH_ALL`` if no trigram is required or the syntax is Java-specific."""
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(regex_parser.parse(pattern, re.ASCII)))
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def _all_of(subqueries: Iterable[Query]) -> Query:
    required = frozenset(subqueries) - {MATCH_ALL}
    return next(iter(required)) if len(required) == 1 else AllOf(required)


def _any_of(subqueries: Iterable[Query]) -> Query:
    alternatives = frozenset(subqueries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: _Knowledge) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _Knowledge:
    """Return the exact strings a sequence matches or, if there are too many, a query built from its enumerable runs."""
    exact_strings, required = {""}, []
    for node_info in (_analyze_node(*node) for node in nodes):
        if (
            isinstance(node_info, set)
            and len(exact_strings) * len(node_info) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
        else:
            required += [_as_query(exact_strings), _as_query(node_info)]
            exact_strings = node_info if isinstance(node_info, set) else {""}
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(opcode: int, value: object) -> _Knowledge:
    match opcode:
        case token.LITERAL:
            return _analyze_char_class([(opcode, value)])
        case token.IN:
            if (token.LITERAL, ord("[")) in value:
                raise ValueError("Java may read this as a nested class")
            return _analyze_char_class(value)
        case token.AT | token.ASSERT | token.ASSERT_NOT:
            return {""}
        case token.SUBPATTERN:
            _, flags, _, nodes = value
            return MATCH_ALL if flags & re.UNICODE else _analyze_sequence(nodes)
        case token.BRANCH:
            branches = [_analyze_sequence(nodes) for nodes in value[1]]
            if (
                all(isinstance(branch, set) for branch in branches)
                and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
            ):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case token.MAX_REPEAT | token.MIN_REPEAT | token.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, nodes = value
            if (min_repeats, max_repeats) == (0, 1) and isinstance(
                exact_strings := _analyze_sequence(nodes), set
            ):
                return exact_strings | {""}
            required = _analyze_sequence(list(nodes) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _analyze_char_class(members: Iterable[tuple]) -> _Knowledge:
    chars = set()
    for opcode, value in members:
        if opcode not in (token.LITERAL, token.RANGE):
            return MATCH_ALL
        first, last = value if opcode is token.RANGE else (value, value)
        if first < ord(" ") or last > ord("~"):
            return MATCH_ALL
        chars.update(chr(code).lower() for code in range(first, last + 1))
    return chars if len(chars) <= _MAX_EXACT_STRINGS // 2 else MATCH_ALL
