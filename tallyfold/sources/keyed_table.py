"""A merge-on-read Parquet table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyfold.operators.versions import latest_per_key, upsert_rows
from tallyfold.small_tables import create_literal_table
from tallyfold.sources.folders import child, list_complete_versions
from tallyfold.sources.output import write_table


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as versioned Parquet directories of changed rows.

    An upsert writes only ``changes/<version>``, and reads return the latest row for each key. A
    version is visible only once its write is committed, so an interrupted upsert has no effect and
    is safe to retry. Every ``snapshot_every`` versions the table is compacted into
    ``snapshots/<version>``, and reads of later versions skip the older directories. To delete a
    key, upsert a tombstone row that matches the SQL predicate ``removed_when``.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    removed_when: str = "false"
    snapshot_every: int = 16

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return list_complete_versions(self.spark, child(self.folder, "changes"))

    def read(self, *, before: int | None = None) -> DataFrame:
        """Return the current table state, or its state prior to version ``before``."""
        return self._merged(self._layers(before))

    def stored_for(self, df: DataFrame, *, before: int) -> DataFrame:
        """Look up the rows for the keys in ``df`` as they were prior to version ``before``.

        Each version is filtered with a semi join first, so only matching rows are merged.
        """
        keys_df = df.select(*self.keys)
        join_keys = list(self.keys)
        return self._merged(
            [layer.join(keys_df, join_keys, "semi") for layer in self._layers(before)]
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` (one row per key) as the given or next version and return the written rows.

        Reusing a version overwrites it, which makes replaying a streaming micro-batch idempotent.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        written_df = write_table(df, self._path("changes", version))
        if len(self._paths(None)) > self.snapshot_every:
            write_table(self.read(), self._path("snapshots", version))
        return written_df

    def _path(self, subdir: str, version: int) -> str:
        return child(self.folder, subdir, str(version))

    def _layers(self, before: int | None) -> list[DataFrame]:
        layers = [
            self.spark.read.schema(self.schema).parquet(path)
            for path in self._paths(before)
        ]
        return layers or [create_literal_table(self.spark, [], self.schema)]

    def _paths(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and all subsequent changes."""
        limit = float("inf") if before is None else before
        snapshots = list_complete_versions(self.spark, child(self.folder, "snapshots"))
        base_version = max(
            (version for version in snapshots if version < limit), default=-1
        )
        changes = [
            self._path("changes", v)
            for v in self.versions()
            if base_version < v < limit
        ]
        return (
            changes
            if base_version < 0
            else [self._path("snapshots", base_version), *changes]
        )

    def _merged(self, layers: list[DataFrame]) -> DataFrame:
        """Upsert the deltas into the base layer, which is far larger and so is not aggregated."""
        df, *deltas = layers
        if len(deltas) > 1:
            versioned = [
                layer.withColumn("_version", lit(n)) for n, layer in enumerate(deltas)
            ]
            union_df = reduce(DataFrame.unionByName, versioned)
            deltas = [latest_per_key(union_df, self.keys, "_version").drop("_version")]
        if deltas:
            df = upsert_rows(df, deltas[0], self.keys)
        return df.filter(~expr(self.removed_when).eqNullSafe(True))
