"""Change data capture (CDC) for state tables: streams of inserted and deleted rows.

Appends are read directly, with weight 1. Any other write to a change-tracked table logs the rows it
inserts and deletes as corrections, which are read with their own weights. A running stream
therefore handles reloads, redecodes and compactions like any other input.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, assert_true, col, explode

from lotflow.operators.weighted import WEIGHT, with_weight
from lotflow.schemas import LONG
from lotflow.sources import filesystem
from lotflow.sources.versions import (
    INITIAL_VERSION_NUMBER,
    SNAPSHOT,
    Version,
    VersionedFolder,
)
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import checkpoint_path


def read_change_stream(warehouse: Warehouse, table: str, stream_name: str) -> DataFrame:
    """Stream a table's rows as of the stream's first start, followed by all later changes."""
    return _read_changes_from_start(
        warehouse, table, checkpoint_path(warehouse, f"{stream_name}_start")
    )


def read_append_stream(
    warehouse: Warehouse, table: str, name_prefix: str
) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of an append-only stream that fails if rows are deleted.

    The name changes when the table is rewritten, so the next run uses a new checkpoint and starts
    from the table's contents at that time.
    """
    last_rewrite = warehouse.table(table).folder.last_rewrite()
    name = f"{name_prefix}_since{last_rewrite.number if last_rewrite else INITIAL_VERSION_NUMBER}"
    append_only_check = assert_true(
        col(WEIGHT) > 0, f"{table} has lost rows; restart the stream"
    )
    copies = array_repeat(append_only_check.isNull(), col(WEIGHT).cast("int"))
    inserts = read_change_stream(warehouse, table, name).withColumn(
        WEIGHT, explode(copies)
    )
    return name, inserts.drop(WEIGHT)


def read_external_changes(
    warehouse: Warehouse, table: str, stream_name: str
) -> DataFrame:
    """Stream all changes to a table, excluding the appends made by `stream_name` itself."""
    local_changes = _read_changes_after(
        warehouse, table, INITIAL_VERSION_NUMBER, except_by=stream_name
    )
    if warehouse.original:
        return read_external_changes(warehouse.original, table, stream_name).union(
            local_changes
        )
    return local_changes


def _read_changes_from_start(
    warehouse: Warehouse, table: str, start_dir: str
) -> DataFrame:
    start_version = _get_or_create_start_version(warehouse, table, start_dir)
    changes = _read_changes_after(warehouse, table, start_version.tag)
    if start_version.tag != INITIAL_VERSION_NUMBER:
        return with_weight(warehouse.inputs.stream(table, start_version.path), 1).union(
            changes
        )
    if warehouse.original:
        inherited = _read_changes_from_start(
            warehouse.original, table, filesystem.join(start_dir, "original")
        )
        return inherited.union(changes)
    if warehouse.inputs.provides(table):
        return with_weight(warehouse.inputs.stream(table), 1).union(changes)
    return changes


def _get_or_create_start_version(
    warehouse: Warehouse, table_name: str, start_dir: str
) -> Version:
    """Return the stream's starting version, creating it on the first run.

    Its tag is the number of the last write it includes. Versions older than a rewrite may have
    expired, so a new stream on a rewritten table starts from a snapshot as of the last rewrite.
    """
    start_folder = VersionedFolder(warehouse.spark, start_dir)
    if not start_folder.committed():
        table = warehouse.table(table_name)
        last_rewrite = table.folder.last_rewrite()
        with start_folder.new_version(
            SNAPSHOT, last_rewrite.number if last_rewrite else INITIAL_VERSION_NUMBER
        ) as path:
            if last_rewrite:
                table.read(as_of=last_rewrite).write.parquet(path)
    return start_folder.committed()[0]


def _read_changes_after(
    warehouse: Warehouse, table: str, version_number: str, except_by: str | None = None
) -> DataFrame:
    folder = warehouse.table(table).folder
    # Listing the commits makes files visible if their writer stopped right after committing.
    folder.committed()
    appends = warehouse.inputs.stream(table, folder.appends_after(version_number))
    if except_by:
        appends = appends.filter(~col("_metadata.file_path").contains(f"-{except_by}_"))
    corrections = warehouse.inputs.stream(
        table, folder.corrections_after(version_number), **{WEIGHT: LONG}
    )
    return with_weight(appends, 1).union(corrections)
