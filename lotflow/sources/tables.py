"""Parquet-backed state tables with atomic append, upsert, delete and replace.

A table can inherit read-only rows from another location, and stores only the delta of each write.
Creating a working copy therefore copies no data, and an upsert's cost depends only on its own size.
"""

import dataclasses
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from lotflow.operators.joins import distinct_keys, keep_listed
from lotflow.operators.unions import union_all
from lotflow.operators.weighted import difference
from lotflow.schemas import build_schema, quoted
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.tally import Tally
from lotflow.sources.versions import (
    APPEND,
    DELETE,
    SNAPSHOT,
    UPSERT,
    Version,
    VersionedFolder,
    corrections_path,
    versions_since_last_snapshot,
)

# Each upsert since the last snapshot adds read overhead, so compact the table after this many.
UPSERTS_PER_SNAPSHOT = 24

# Write kinds that supersede earlier rows with the same key.
_MERGE_KINDS = (UPSERT, DELETE)


def split_into_layers(versions: Iterable[Version]) -> list[list[Version]]:
    """Start a new layer at each upsert or delete. The first layer has neither and may be empty."""
    layers: list[list[Version]] = [[]]
    for version in versions:
        if version.kind in _MERGE_KINDS:
            layers.append([])
        layers[-1].append(version)
    return layers


@dataclasses.dataclass(frozen=True)
class StateTable:
    """A table stored in a versioned folder. Each write has a `tag` identifying its run or batch.

    Set `logs_corrections` if the table has streaming consumers: non-append writes then also store
    a change log of added and removed rows.
    """

    folder: VersionedFolder
    schema: StructType
    key: Sequence[str] = ()
    inherited: Sequence[Version] = ()
    logs_corrections: bool = False

    def widened(self, **columns: DataType) -> "StateTable":
        """Return the table with additional columns, which are null in rows written without them."""
        return dataclasses.replace(self, schema=build_schema(self.schema, **columns))

    def versions(self, as_of: Version | None = None) -> list[Version]:
        """Return the active versions, oldest first, optionally up to and including `as_of`."""
        versions = versions_since_last_snapshot(
            [*self.inherited, *self.folder.committed()]
        )
        return versions[: versions.index(as_of) + 1] if as_of else versions

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Read the table at its latest version or at `as_of`. Later writes are not visible."""
        return self._merge(split_into_layers(self.versions(as_of)))

    def changes(self, *tags: str) -> DataFrame:
        """Return all rows ever appended or upserted, optionally filtered by `tags`."""
        change_versions = (
            v for v in self.folder.committed() if v.kind in (APPEND, UPSERT)
        )
        return self._scan([v for v in change_versions if not tags or v.tag in tags])

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self.folder.spark, [], self.schema)

    def append(
        self, rows: DataFrame, tag: str, tally: Tally | None = None
    ) -> DataFrame:
        """Append `rows`, matching columns by name, and return the written rows."""
        return self._write(APPEND, rows, tag, tally)

    def upsert(
        self, rows: DataFrame, tag: str, tally: Tally | None = None
    ) -> DataFrame:
        """Upsert `rows`, replacing all rows with matching keys, and return the written rows."""
        return self._write(UPSERT, rows, tag, tally)

    def delete(self, keys: DataFrame, tag: str) -> None:
        """Delete all rows matching `keys`."""
        self._write(DELETE, keys.select(*self.key).to(self.schema), tag)

    def replace(
        self, rows: DataFrame, tag: str, tally: Tally | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._write(SNAPSHOT, rows, tag, tally)

    def compact(self, tag: str) -> None:
        """Rewrite the table as a single snapshot so that readers can skip earlier versions."""
        dataclasses.replace(self, logs_corrections=False).replace(self.read(), tag)

    def _write(
        self, kind: str, rows: DataFrame, tag: str, tally: Tally | None = None
    ) -> DataFrame:
        if kind in _MERGE_KINDS and not self.key:
            raise ValueError(f"The table at {self.folder.path} has no key to {kind} on")
        self._make_room(kind, tag)
        with self.folder.new_version(kind, tag) as path:
            self._save(rows, path, tally)
            if tally:
                tally.save(self.folder.spark, path)
            if self.logs_corrections and kind != APPEND:
                self._corrections(Version(kind, tag, path)).write.parquet(
                    corrections_path(path)
                )
        return self._scan(self.folder.committed()[-1:])

    def _make_room(self, kind: str, tag: str) -> None:
        if (
            kind in _MERGE_KINDS
            and len(split_into_layers(self.versions())) > UPSERTS_PER_SNAPSHOT
        ):
            self.compact(tag)

    def _save(self, rows: DataFrame, path: str, tally: Tally | None) -> None:
        self._own_columns(tally.watch(rows) if tally else rows).to(
            self.schema
        ).write.parquet(path)

    def _corrections(self, pending: Version) -> DataFrame:
        """Compute the row-level changes of a version that is written but not yet committed."""
        current_df = self.read()
        written_df = self._scan([pending])
        if pending.kind in _MERGE_KINDS:
            current_df = keep_listed(current_df, distinct_keys(written_df, *self.key))
        return difference(
            current_df, self.no_rows() if pending.kind == DELETE else written_df
        )

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema.names))

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return self.no_rows()
        # A snapshot may be partitioned into subfolders, so it cannot share a scan with changes.
        snapshot_paths = [
            version.path for version in versions if version.kind == SNAPSHOT
        ]
        change_paths = [
            version.path for version in versions if version.kind != SNAPSHOT
        ]
        return union_all(
            self._own_columns(
                self.folder.spark.read.schema(self.schema).parquet(*paths)
            )
            for paths in (snapshot_paths, change_paths)
            if paths
        )

    def _merge(
        self, layers: Sequence[Sequence[Version]], *base_dfs: DataFrame
    ) -> DataFrame:
        """Merge `base_dfs` and `layers`, dropping rows whose key a later layer supersedes."""
        scans = [(0, df) for df in base_dfs]
        for index, layer in enumerate(layers):
            if data_versions := [
                version for version in layer if version.kind != DELETE
            ]:
                scans.append((index, self._scan(data_versions)))
        last_index = len(layers) - 1
        merged_dfs = [df for index, df in scans if index == last_index]
        if older_dfs := [
            _with_layer_index(df, index) for index, df in scans if index < last_index
        ]:
            override_dfs = [
                _with_layer_index(
                    self._scan([v for v in layer if v.kind in _MERGE_KINDS]), index
                )
                for index, layer in enumerate(layers)
                if index > scans[0][0]
            ]
            merged_dfs.insert(0, self._survivors(union_all(older_dfs), override_dfs))
        return union_all(merged_dfs) if merged_dfs else self.no_rows()

    def _survivors(
        self, older_df: DataFrame, override_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        keys_df = union_all(override_dfs).select(*self.key, "_layer")
        if len(override_dfs) > 1:
            keys_df = keys_df.groupBy(*self.key).agg(F.max("_layer").alias("_layer"))
        key_conditions = [col(f"old.{name}") == col(f"new.{name}") for name in self.key]
        join_conditions = [*key_conditions, col("old._layer") < col("new._layer")]
        return (
            older_df.alias("old")
            .join(keys_df.alias("new"), join_conditions, "left_anti")
            .drop("_layer")
        )


def _with_layer_index(rows: DataFrame, index: int) -> DataFrame:
    return rows.withColumn("_layer", lit(index))
