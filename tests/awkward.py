"""Copy the test tables and inject synthetic edge cases, keeping their primary keys valid."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES

EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    365243.0,
    3e10,
]
EDGE_CASE_STRINGS = [
    None,
    None,
    "nan",
    "",
    "XNA",
    "xna",
    " padded ",
    "it's \\ ${env:HOME}",
    'a`b.c,"d";e',
    "Zoë 𝒳",
]

_TABLES_WITHOUT_PRIMARY_KEY = (
    "bureau_balance",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


def write_edge_case_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    hot_key = rows["application_train"][3]["sk_id_curr"]

    for name in SOURCE_TABLES:
        for row in rows[name]:
            _inject_edge_cases(row, tables[name].schema, hot_key, rng)
    for name in (*_TABLES_WITHOUT_PRIMARY_KEY, "scoring_requests"):
        rows[name] += rng.choices(rows[name][:5], k=len(rows[name]) // 3)
    rows["application_test"][0]["sk_id_curr"] = hot_key

    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )


def _inject_edge_cases(
    row: dict, schema: pa.Schema, hot_key: int, rng: random.Random
) -> None:
    for field in list(schema)[1:]:
        if field.name == "sk_id_curr":
            row[field.name] = rng.choices(
                [row[field.name], hot_key, None, -(2**40)], [60, 34, 3, 3]
            )[0]
        elif rng.random() < 0.03:
            choices = {
                pa.float64(): EDGE_CASE_NUMBERS,
                pa.string(): EDGE_CASE_STRINGS,
            }.get(field.type, [None, 2])
            row[field.name] = rng.choice(choices)
