"""Append in place to an externally managed Parquet table.

External readers list the table's files directly and are unaware of commits. New files are
therefore written and committed in a hidden staging folder, then moved into the table one by one.
An interrupted move is completed the next time the table is opened. Existing files are never
modified or deleted.

Writers select rows based on what is missing from the table, so when two runs overlap, the one
that finishes later fails before committing and can be retried.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotflow.functions.conversions import PARTITION_COLUMN_KEY
from lotflow.schemas import quoted
from lotflow.sources import filesystem
from lotflow.sources.versions import VersionedFolder

_INCOMING_DIR = "_incoming"
_APPEND_TAG = "delivery"


class ConcurrentAppendError(RuntimeError):
    """Raised when another run has appended to the table since it was opened."""


@dataclass
class PlainTable:
    """An optionally partitioned Parquet table. `appends` is the last known commit count."""

    spark: SparkSession
    location: str
    schema: StructType
    appends: int

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "PlainTable":
        """Open the table, completing any interrupted append and merging all file schemas."""
        if filesystem.is_file(spark, location):
            raise ValueError(
                f"{location} is a single file; only a folder can take more rows"
            )
        append_count = _finalize_last_append(spark, location)
        schema = spark.read.parquet(location, mergeSchema=True).schema
        for name in _discover_partition_columns(spark, location):
            schema[name].metadata[PARTITION_COLUMN_KEY] = True
        return cls(spark, location, schema, append_count)

    def read(self) -> DataFrame:
        """Read the rows currently visible to any reader of the folder."""
        return self.spark.read.schema(self.schema).parquet(self.location)

    def appended(self, tag: str) -> DataFrame:
        """Read the rows appended under `tag`, scanning only the table files with that tag."""
        reader = self.spark.read.schema(self.schema).option(
            "pathGlobFilter", f"{tag}-part-*"
        )
        return reader.parquet(self.location)

    def append(self, df: DataFrame, tag: str) -> None:
        """Append `df` by column name. An interrupted append is all-or-nothing after recovery."""
        partition_columns = [
            f.name for f in self.schema if f.metadata.get(PARTITION_COLUMN_KEY)
        ]
        output_df = df.select(*map(quoted, self.schema.names)).to(self.schema)
        if partition_columns:
            output_df = output_df.hint("rebalance", *map(quoted, partition_columns))
        staging_folder = _incoming(self.spark, self.location)
        with staging_folder.new_version(_APPEND_TAG, tag) as path:
            output_df.write.partitionBy(*partition_columns).parquet(path)
            if len(staging_folder.committed()) != self.appends:
                raise ConcurrentAppendError(
                    f"Another run has appended to {self.location}"
                )
        self.appends = _finalize_last_append(self.spark, self.location)


def _incoming(spark: SparkSession, location: str) -> VersionedFolder:
    return VersionedFolder(spark, filesystem.join(location, _INCOMING_DIR))


def _finalize_last_append(spark: SparkSession, location: str) -> int:
    """Move the last commit's remaining staged files into the table and return the commit count."""

    def move_files(source: str, target: str, tag: str) -> None:
        for name in filesystem.list_visible(spark, source):
            path = filesystem.join(source, name)
            if "=" in name:
                filesystem.make_folder(spark, filesystem.join(target, name))
                move_files(path, filesystem.join(target, name), tag)
            else:
                filesystem.rename(spark, path, filesystem.join(target, f"{tag}-{name}"))

    committed_versions = _incoming(spark, location).committed()
    for version in committed_versions[-1:]:
        move_files(version.path, location, version.tag)
    return len(committed_versions)


def _discover_partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Infer partition columns from Hive-style subfolder names, outermost first."""
    for name in filesystem.list_visible(spark, location):
        if "=" in name and not filesystem.is_file(
            spark, path := filesystem.join(location, name)
        ):
            return [
                unquote(name.partition("=")[0]),
                *_discover_partition_columns(spark, path),
            ]
    return []
