"""The feature manifest: the names, order and types of the fields required in a scoring request."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.operators.reshape import create_small_table
from riskloom.runtime import collect_bounded
from riskloom.sources.csv_files import LIST_SEPARATOR, read_csv
from riskloom.sources.schemas import SCHEMAS, SchemaError
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table

MAX_FIELDS = 20_000

_FILE_SCHEMA = StructType(
    [StructField("features", StringType()), StructField("type", StringType())]
)


class Field(NamedTuple):
    """A required field of a scoring request."""

    name: str
    declared_type: str
    number: int

    @property
    def kind(self) -> str:
        """``long`` if the declared type starts with "int", ``double`` if it starts with "float", otherwise ``text``."""
        if self.declared_type.startswith("int"):
            return "long"
        return "double" if self.declared_type.startswith("float") else "text"


@dataclass(frozen=True)
class Manifest:
    """An ordered list of the fields required in a scoring request."""

    fields: Sequence[Field]

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.fields):
            raise SchemaError("A manifest must not name a field twice")
        if not all(field.name and field.declared_type for field in self.fields):
            raise SchemaError("Every manifest field needs a name and a type")

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> Self:
        """Load the manifest from the ``feature_manifest`` table in a data or model directory."""
        rows = collect_bounded(
            read_table(spark, directory, "feature_manifest"),
            MAX_FIELDS,
            "manifest fields",
        )
        return cls(
            sorted(
                (Field(*row) for row in rows),
                key=lambda field: (field.number, field.name),
            )
        )

    @classmethod
    def read_file(cls, spark: SparkSession, path: str) -> Self:
        """Load the manifest from a single file with a ``features;type`` header, numbering fields from 1 in line order."""
        lines = read_csv(spark, path, _FILE_SCHEMA, LIST_SEPARATOR, multi_line=True)
        indexed_df = lines.select(monotonically_increasing_id(), "*")
        rows = sorted(collect_bounded(indexed_df, MAX_FIELDS, "manifest fields"))
        return cls(
            [
                Field(row.features, row.type, number)
                for number, row in enumerate(rows, start=1)
            ]
        )

    @classmethod
    def of_features(cls, names: Sequence[str]) -> Self:
        """Build a manifest from a model's feature names, declaring each as ``float64``."""
        return cls(
            [
                Field(name, "float64", number)
                for number, name in enumerate(names, start=1)
            ]
        )

    @property
    def names(self) -> list[str]:
        """The names of all fields."""
        return [field.name for field in self.fields]

    def names_of(self, *kinds: str) -> list[str]:
        """Return the names of the fields of the given kinds."""
        return [field.name for field in self.fields if field.kind in kinds]

    def column_names(self, beside: Sequence[str] = ()) -> dict[str, str]:
        """Map each field to a unique column name not in ``beside``, adding a suffix on case-insensitive collisions."""
        used_names = {name.lower() for name in beside}
        columns = {}
        field_names = {name.lower() for name in self.names}
        for name in self.names:
            suffixed_names = (
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}".lower() not in field_names
            )
            columns[name] = next(
                column
                for column in chain([name], suffixed_names)
                if column.lower() not in used_names
            )
            used_names.add(columns[name].lower())
        return columns

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the manifest as a DataFrame with the schema that ``read`` expects."""
        return create_small_table(
            spark, self.fields, SCHEMAS["feature_manifest"].toDDL()
        )

    def write_file(self, store: Store, name: str) -> None:
        """Write the manifest in the delimited format that ``read_file`` expects."""
        columns = ["feature_name AS features", "feature_type AS type"]
        store.write_delimited(name, self.to_table(store.spark), "feature_no", columns)
