"""Helpers for running streaming queries with a `foreachBatch` sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotflow.sources.partitioned import PartitionedTable
from lotflow.sources.scratch import scratch_scope
from lotflow.sources.versions import VersionedFolder
from lotflow.sources.warehouse import Warehouse


def batch_tag(stream_name: str, batch_id: int) -> str:
    """Return the tag for the table versions written by a micro-batch."""
    return f"{stream_name}_{batch_id}"


def checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the stream `name`."""
    return warehouse.path("checkpoints", name)


def open_stream_table(
    warehouse: Warehouse,
    name: str,
    schema: StructType,
    partition_by: str,
    key: Sequence[str] = (),
) -> PartitionedTable:
    """Open the private state table where the stream `name` stores the rows it has processed."""
    folder = VersionedFolder(
        warehouse.spark, checkpoint_path(warehouse, f"{name}_seen")
    )
    return warehouse.divide(
        PartitionedTable(folder, schema, key, partition_by=[partition_by])
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the stream `name`, or resume it from its checkpoint in the warehouse.

    With a trigger `interval` such as '1 minute', the query runs until stopped; without one, it
    processes the available files and terminates. The last batch may be replayed after a restart,
    so `write_batch` must be idempotent.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path(warehouse, name))
        .trigger(**trigger)
        .start()
    )
