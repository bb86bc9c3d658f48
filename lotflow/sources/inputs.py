"""Input tables: Parquet files or folders, read with their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from lotflow import schemas
from lotflow.sources import filesystem

# Feeds that take far longer to parse than to read.
_HTML_FEEDS = ("index_pages", "listing_pages")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


@dataclass(frozen=True)
class InputTables:
    """Reader for input tables at `folder/NAME.parquet`, with path overrides in `locations`."""

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    files_per_batch: int = 1000

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return self.locations.get(name) or filesystem.join(
            self.folder, f"{name}.parquet"
        )

    def provides(self, name: str) -> bool:
        """Check whether the table has a configured location or exists in the folder."""
        return name in self.locations or filesystem.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )
        return repartition_if_small(df) if name in _HTML_FEEDS else df

    def stream(
        self, name: str, path: str | None = None, **extra_cols: DataType
    ) -> DataFrame:
        """Read a table as a file stream, optionally overriding `path` and adding `extra_cols`."""
        path = path or self.path(name)
        if filesystem.is_file(self.spark, path):
            # The file stream source rejects a single-file path but accepts a glob that matches it.
            parent, slash, file_name = path.rpartition("/")
            path = f"{parent}{slash}{{{file_name}}}"
        reader = self.spark.readStream.schema(
            schemas.build_schema(schemas.TABLE_SCHEMAS[name], **extra_cols)
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def check_schemas(self, names: Iterable[str]) -> None:
        """Validate that each table has every declared column with the declared type.

        A scan with a declared schema would silently read a missing column as nulls.
        """
        with ThreadPoolExecutor() as pool:
            errors = [
                error for result in pool.map(self._problems, names) for error in result
            ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        stored = dict(self.spark.read.parquet(self.path(name)).dtypes)
        declared = {
            column.name: column.dataType.simpleString()
            for column in schemas.TABLE_SCHEMAS[name]
        }
        return [
            f"{name}.{column} is {stored.get(column, 'absent')}, expected {dtype}"
            for column, dtype in declared.items()
            if stored.get(column) != dtype
        ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it has so few partitions that most cores would be idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it is planned in the JVM without a Python task."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
