"""Maintenance jobs for the `staging` table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, year, zeroifnull

from lotflow.catalog.volume import vehicle_sketches
from lotflow.clock import run_tag
from lotflow.operators.weighted import WEIGHT
from lotflow.schemas import LONG, STATE_SCHEMAS
from lotflow.sources.versions import SNAPSHOT, corrections_path
from lotflow.sources.warehouse import STAGING_PARTITION, Warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count does not reconcile with the original."""


def compact_staging(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Deduplicate `staging`, storing each distinct row's occurrence count in `copies`.

    The new version is partitioned by year and sorted by date. It is committed only if its `copies`
    total matches the previous version's. Streaming readers see removed duplicates as retractions.
    """
    table = warehouse.table("staging").widened(copies=LONG)
    original = table.read().fillna({"copies": 1})
    compacted = (
        original.groupBy(*STATE_SCHEMAS["staging"].names)
        .agg(F.sum("copies").alias("copies"))
        .withColumn(STAGING_PARTITION, year("auction_date"))
        .orderBy(STAGING_PARTITION, "auction_date", "url", "lot_number", "vin")
    )
    with table.folder.new_version(SNAPSHOT, run_tag(run_time)) as path:
        compacted.write.partitionBy(STAGING_PARTITION).parquet(path)
        expected = _total_copies(original)
        written = _total_copies(warehouse.spark.read.schema(table.schema).parquet(path))
        if written != expected:
            raise RowCountMismatchError(
                f"The compacted table stands for {written} rows, not {expected}"
            )
        retractions = original.groupBy(*STATE_SCHEMAS["staging"].names).agg(
            (1 - count("*")).alias(WEIGHT)
        )
        retractions.filter(col(WEIGHT) < 0).write.parquet(corrections_path(path))
    return table.read()


def _total_copies(lots: DataFrame) -> int:
    return lots.agg(zeroifnull(F.sum("copies"))).first()[0]


def store_vehicle_sketches(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Rebuild `vehicle_sketches`, used to estimate distinct vehicle counts for any period."""
    sketches = vehicle_sketches(warehouse.read("staging"))
    return warehouse.table("vehicle_sketches").replace(sketches, run_tag(run_time))
