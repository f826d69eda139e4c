"""Versioned storage for job outputs.

Each output is a directory of numbered versions. The latest committed version is the current one::

    <store>/<output>/v000001/
    <store>/<output>/v000002/_COMPLETE

Overwrites are therefore atomic. An interrupted job leaves the previous version current, concurrent readers
are unaffected, and jobs never need to delete data.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import dropwhile
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.runtime import get_shared_dir
from riskloom.sources import csv_files, files

_VERSION, _RUN = "v", "run_"
_CLAIMED = "_CLAIMED"
_COMPLETE = "_COMPLETE"
_BENEATH = "_BENEATH"
_DOCUMENT_FILENAME = "document.json"


@dataclass(frozen=True)
class Store:
    """A store of named tables, JSON documents and numbered runs under one root path."""

    spark: SparkSession
    location: str
    _last_claimed: dict[str, int] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def open(cls, spark: SparkSession, location: str | None = None) -> Self:
        """Open the store at ``location``, defaulting to a new store in the cluster's shared directory."""
        return cls(
            spark, location or f"{get_shared_dir(spark)}/riskloom-{uuid.uuid4().hex}"
        )

    def at(self, name: str) -> Self:
        """Return a nested store rooted at the subdirectory ``name``."""
        return replace(self, location=self.path(name))

    def path(self, name: str) -> str:
        """Return the path of an entry in this store."""
        return f"{self.location.rstrip('/')}/{name}"

    @contextmanager
    def new_version(self, name: str, *, on_top_of: Sequence[str] = ()) -> Iterator[str]:
        """Yield a new version directory for ``name`` and commit it if the block succeeds.

        The version is a delta over the directories in ``on_top_of`` and supersedes all others.
        """
        output = self.at(name)
        folder = output.path(_format_numbered_name(_VERSION, output._claim(_VERSION)))
        if on_top_of:
            files.write_json(
                self.spark, f"{folder}/{_BENEATH}", list(map(number_of, on_top_of))
            )
        yield folder
        files.create_marker(self.spark, f"{folder}/{_COMPLETE}")

    def versions(self, name: str) -> Iterator[str]:
        """Iterate over an output's committed version directories, newest first."""
        output = self.at(name)
        folders = (
            output.path(_format_numbered_name(_VERSION, number))
            for number in output._descending(_VERSION)
        )
        return (
            folder
            for folder in folders
            if files.exists(self.spark, f"{folder}/{_COMPLETE}")
        )

    def has(self, name: str) -> bool:
        """Return whether an output has a committed version."""
        return any(self.versions(name))

    def current(self, name: str) -> str:
        """Return the current version's directory, which any Parquet or CSV reader can open."""
        for folder in self.versions(name):
            return folder
        raise FileNotFoundError(f"{self.location} holds no {name}")

    def layers(self, name: str) -> list[str]:
        """Return the directories that make up an output: any deltas, newest first, then the latest full snapshot."""
        current_dir = self.current(name)
        manifest_path = f"{current_dir}/{_BENEATH}"
        base_versions = (
            files.read_json(self.spark, manifest_path)
            if files.exists(self.spark, manifest_path)
            else []
        )
        return [
            current_dir,
            *(
                self.at(name).path(_format_numbered_name(_VERSION, number))
                for number in base_versions
            ),
        ]

    def superseded(self, name: str) -> list[str]:
        """Return superseded version directories, which a retention job may delete once they have no readers."""
        layers = self.layers(name)
        history = dropwhile(lambda folder: folder != layers[0], self.versions(name))
        return [folder for folder in history if folder not in layers]

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame backed by the written files."""
        with self.new_version(name) as folder:
            df.write.mode("append").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by ``write_table``."""
        return self.spark.read.parquet(self.current(name))

    def write_delimited(
        self, name: str, df: DataFrame, sort_column: str, columns: Sequence[str]
    ) -> None:
        """Overwrite a per-feature list, such as a ranking, as a single ``;``-delimited file with a header."""
        with self.new_version(name) as folder:
            sorted_df = (
                df.repartition(1).sortWithinPartitions(sort_column).selectExpr(*columns)
            )
            csv_files.write_csv(sorted_df, folder, csv_files.LIST_SEPARATOR)

    def read_delimited(self, name: str, schema_ddl: str) -> DataFrame:
        """Read a list written by ``write_delimited``."""
        schema = StructType.fromDDL(schema_ddl)
        return csv_files.read_csv(
            self.spark,
            self.current(name),
            schema,
            csv_files.LIST_SEPARATOR,
            multi_line=True,
        )

    def write_document(self, name: str, content: Any) -> None:
        """Overwrite a JSON document, such as fitted statistics or run parameters."""
        with self.new_version(name) as folder:
            files.write_json(self.spark, f"{folder}/{_DOCUMENT_FILENAME}", content)

    def read_document(self, name: str) -> Any:
        """Read a JSON document written by ``write_document``."""
        return files.read_json(self.spark, f"{self.current(name)}/{_DOCUMENT_FILENAME}")

    def next_run_id(self) -> int:
        """Allocate the next run ID, starting at 1. The run directories act as the counter, so it survives restarts."""
        return self._claim(_RUN)

    def run(self, run_id: int) -> Self:
        """Return the store for the given run."""
        return self.at(_format_numbered_name(_RUN, run_id))

    def write_run_table(self, run_id: int, name: str, df: DataFrame) -> DataFrame:
        """Call ``write_table`` for one run, adding a ``run_id`` column to the stored rows for ``read_runs``."""
        return (
            self.run(run_id)
            .write_table(name, df.selectExpr(f"{run_id} AS run_id", "*"))
            .drop("run_id")
        )

    @property
    def is_run(self) -> bool:
        """Whether this store is rooted at a run directory."""
        return self.location.rstrip("/").endswith(
            _format_numbered_name(_RUN, number_of(self.location) or 0)
        )

    def runs(self) -> list[Self]:
        """Return the stores for all runs, oldest first."""
        return list(map(self.run, self._numbers(_RUN)))

    def read_runs(self, name: str) -> DataFrame:
        """Read the union of a table across all runs that have written it."""
        folders = [run.current(name) for run in self.runs() if run.has(name)]
        if not folders:
            raise FileNotFoundError(f"No run in {self.location} holds {name}")
        return self.spark.read.parquet(*folders)

    def _numbers(self, prefix: str) -> list[int]:
        matches = (
            re.fullmatch(rf"{prefix}(\d+)", name)
            for name in files.list_names(self.spark, self.location)
        )
        return sorted(int(match[1]) for match in matches if match)

    def _descending(self, prefix: str) -> Iterator[int]:
        """Yield the allocated sequence numbers in descending order, or 0 if there are none.

        A writer finds the latest by probing forward from its own last allocation, avoiding a directory listing.
        """
        latest = self._last_claimed.get(self.path(prefix)) or max(
            self._numbers(prefix), default=0
        )
        while files.exists(
            self.spark, self.path(_format_numbered_name(prefix, latest + 1))
        ):
            latest += 1
        yield latest
        yield from (
            number for number in reversed(self._numbers(prefix)) if number < latest
        )

    def _claim(self, prefix: str) -> int:
        number = next(self._descending(prefix)) + 1
        while not files.create_marker(
            self.spark, self.path(f"{_format_numbered_name(prefix, number)}/{_CLAIMED}")
        ):
            number += 1
        self._last_claimed[self.path(prefix)] = number
        return number


def number_of(folder: str) -> int | None:
    """Parse the version or run number from a directory path, or return None if it has none."""
    match = re.search(rf"(?:^|/)(?:{_VERSION}|{_RUN})(\d+)/*$", folder)
    return int(match[1]) if match else None


def _format_numbered_name(prefix: str, number: int) -> str:
    return f"{prefix}{number:06d}"
