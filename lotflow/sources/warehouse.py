"""A single access point for all tables that the jobs read and write."""

import os
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotflow import schemas
from lotflow.sources import filesystem
from lotflow.sources.inputs import InputTables
from lotflow.sources.partitioned import PARTITION_BYTES, PartitionedTable
from lotflow.sources.scratch import create_scratch_folder
from lotflow.sources.tables import StateTable
from lotflow.sources.versions import INPUT_TAG, SNAPSHOT, Version, VersionedFolder

# Partition column of the compacted staging table.
STAGING_PARTITION = "auction_year"


@dataclass(frozen=True)
class Warehouse:
    """Read-only input tables and the directory where jobs store their state tables.

    A state table is initialized from the input of the same name, if any, and otherwise starts
    empty. In a working copy, every table starts from its contents in `original`. `partitions` sets
    the partition count of key-partitioned tables; by default it is derived from the table size.
    """

    inputs: InputTables
    state_dir: str
    original: "Warehouse | None" = None
    partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the inputs."""
        return self.inputs.spark

    def path(self, *names: str) -> str:
        """Return a path under the state directory."""
        return filesystem.join(self.state_dir, *names)

    def table(self, name: str) -> StateTable:
        """Open a state table for reading and writing."""
        schema = schemas.STATE_SCHEMAS[name]
        if name == "decoded":
            schema = schemas.build_schema(
                **dict.fromkeys(["vin", *self.attributes()], schemas.TEXT)
            )
        table_kwargs = dict(
            folder=VersionedFolder(self.spark, self.path(name)),
            schema=schema,
            key=schemas.UPSERT_KEYS.get(name, ()),
            inherited=self._inherited(name),
            logs_corrections=name in schemas.CHANGE_TRACKED_TABLES,
        )
        if partition_by := schemas.PARTITION_KEYS.get(name):
            return self.divide(
                PartitionedTable(**table_kwargs, partition_by=partition_by)
            )
        return StateTable(**table_kwargs)

    def divide(self, table: PartitionedTable) -> PartitionedTable:
        """Return `table` with the configured partition count, or one derived from its size."""
        if self.partitions:
            return replace(table, partitions=self.partitions)
        return replace(table, partition_bytes=PARTITION_BYTES).fitted()

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a state table or feed."""
        return (
            self.table(name).read()
            if name in schemas.STATE_SCHEMAS
            else self.inputs.read(name)
        )

    def staged_from(self, day: date) -> DataFrame:
        """Read lots auctioned on or after `day`, pruning older year partitions if compacted."""
        lots = self.table("staging").widened(**{STAGING_PARTITION: schemas.INT}).read()
        year = col(STAGING_PARTITION)
        recent_lots = lots.filter(year.isNull() | (year >= day.year)).drop(
            STAGING_PARTITION
        )
        return recent_lots.filter(col("auction_date") >= day)

    def attributes(self) -> dict[str, str]:
        """Map each attribute column of `decoded`, including added ones, to its decoder variable."""
        columns_table = self.table("decoded_columns")
        added_columns = (
            columns_table.read().collect() if columns_table.versions() else []
        )
        return schemas.ATTRIBUTES | dict(sorted(added_columns))

    def check_schemas(self, *names: str) -> None:
        """Validate the inputs of the named feeds and state tables against their schemas."""
        self.inputs.check_schemas(
            name
            for name in names
            if name in schemas.FEED_SCHEMAS or self.inputs.provides(name)
        )

    def _inherited(self, name: str) -> list[Version]:
        if self.original:
            return self.original.table(name).versions()
        if self.inputs.provides(name):
            return [Version(SNAPSHOT, INPUT_TAG, self.inputs.path(name))]
        return []


# The source of a predefined query: a directory of Parquet tables, or a warehouse's current state.
Source = str | os.PathLike | Warehouse


def scan_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one table from a source."""
    tables = (
        source
        if isinstance(source, Warehouse)
        else InputTables(spark, os.fspath(source))
    )
    return tables.read(name)


def scan_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables from a source, in the order given."""
    return [scan_table(spark, source, name) for name in names]


def create_working_copy(spark: SparkSession, source: Source) -> Warehouse:
    """Create a warehouse initialized from `source` whose changes last until the application ends."""
    if isinstance(source, Warehouse):
        return Warehouse(
            source.inputs, create_scratch_folder(spark), source, source.partitions
        )
    return Warehouse(
        InputTables(spark, os.fspath(source)), create_scratch_folder(spark)
    )
