"""Helpers for building small test inputs and comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.operators.matrix import FeatureMatrix
from riskloom.operators.reshape import create_small_table
from riskloom.sources.schemas import SCHEMAS


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the table's declared schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def create_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Create a data directory with the given rows. All other tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_feature_matrix(spark, values, labels=None, names=None) -> FeatureMatrix:
    """Build a feature matrix with sequential applicant IDs starting at 0."""
    values = [list(row) for row in values]
    labels = [0] * len(values) if labels is None else [int(label) for label in labels]
    schema = "sk_id_curr long, target int, features array<double>"
    df = create_small_table(spark, zip(range(len(values)), labels, values), schema)
    return FeatureMatrix(df, names or [f"x{index}" for index in range(len(values[0]))])


def as_arrays(matrix: FeatureMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels as NumPy arrays, sorted by applicant ID."""
    table = matrix.rows.toArrow().sort_by("sk_id_curr")
    return np.array(table["features"].to_pylist(), dtype=float), np.array(
        table["target"].to_pylist()
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1).mean() / 2
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared with rtol=1e-9, atol=1e-6."""
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert len(actual) == len(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in double_columns:
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-6, equal_nan=True
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        display_columns = list(dict.fromkeys([*exact_columns[:3], name]))
        examples = [
            table.select(display_columns).take(mismatches[:3]).to_pylist()
            for table in (actual, expected)
        ]
        assert not len(
            mismatches
        ), f"{len(mismatches)} rows differ in {name}: {examples[0]} instead of {examples[1]}"
