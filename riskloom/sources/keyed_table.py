"""Upserts into plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from riskloom.functions import sql
from riskloom.operators.ordering import top_k_per_group
from riskloom.operators.reshape import union_all
from riskloom.sources import files
from riskloom.sources.store import Store, number_of

_COMPACTION_RATIO = 2


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    An upsert writes only the changed rows as a new version, so its cost scales with the change, not the table size.
    Reads apply these delta layers to the latest base snapshot. Once there are ``max_changes`` delta layers, the small
    ones are compacted together; the base snapshot is rewritten only when the deltas reach half its size.
    Upserts are idempotent, so a batch can safely be replayed after a restart.
    """

    store: Store
    name: str
    keys: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.store.has(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.store.write_table(self.name, rows)

    def upsert(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete any keys in ``deleted`` that are not also in ``rows``."""
        if not self.exists():
            self.replace(rows)
            return
        changes = [rows.withColumn("_deleted", lit(False))]
        if deleted is not None:
            changes.append(deleted.select(*self.keys, lit(True).alias("_deleted")))
        self._add_layer(union_all(changes), self.store.layers(self.name))
        if len(layers := self.store.layers(self.name)) > self.max_changes:
            self._merge_newest(layers)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later upserts do not affect the result."""
        *delta_dirs, base_dir = self.store.layers(self.name)
        base_df = self.store.spark.read.parquet(base_dir)
        if not delta_dirs:
            return base_df
        changes = self.store.spark.read.parquet(*delta_dirs)
        unchanged_df = base_df.join(
            changes.select(*self.keys), list(self.keys), "anti"
        ).select(*map(sql.name, base_df.columns))
        return unchanged_df.unionByName(
            self._latest(changes, delta_dirs).where("NOT _deleted").drop("_deleted")
        )

    def _add_layer(self, changes: DataFrame, parent_layers: Sequence[str]) -> None:
        with self.store.new_version(self.name, on_top_of=parent_layers) as version_dir:
            changes.withColumn("_change_no", lit(number_of(version_dir))).write.mode(
                "append"
            ).parquet(version_dir)

    def _latest(self, changes: DataFrame, delta_dirs: Sequence[str]) -> DataFrame:
        latest_df = (
            top_k_per_group(changes, self.keys, [desc("_change_no")])
            if delta_dirs[1:]
            else changes
        )
        return latest_df.drop("_change_no")

    def _merge_newest(self, layers: Sequence[str]) -> None:
        """Compact the two newest layers, adding older ones while each is not much larger than all newer ones combined."""
        sizes = [
            files.size_in_bytes(self.store.spark, layer_dir) for layer_dir in layers
        ]
        num_to_compact = 2
        while num_to_compact < len(layers) and sizes[
            num_to_compact
        ] <= _COMPACTION_RATIO * sum(sizes[:num_to_compact]):
            num_to_compact += 1
        if num_to_compact == len(layers):
            self.replace(self.read())
        else:
            delta_dirs = layers[:num_to_compact]
            self._add_layer(
                self._latest(self.store.spark.read.parquet(*delta_dirs), delta_dirs),
                layers[num_to_compact:],
            )
