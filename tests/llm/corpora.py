"""Small synthetic corpora for tests."""

import random
import re

from pyspark.sql import DataFrame

from riskloom.operators.reshape import create_small_table

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ré",
    "tsu",
    "ven",
    "dor",
    "ß",
    "pha",
    "quin",
    "字",
    "el",
]
# Names that the operators also use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "component_id",
    "block",
    "row",
    "id",
    "findings",
    "offset",
    "held_out",
    "label",
    "bit",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "\U0001f600 a b \x00 c d",
    "x" * 70_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def documents(spark, texts, ids=None, partitions: int = 3) -> DataFrame:
    """Build a document DataFrame from ``texts``, with extra columns whose names collide with operator columns."""
    df = create_small_table(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(partitions)


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots
