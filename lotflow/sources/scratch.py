"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lotflow.sources.filesystem import TemporaryFolder, total_bytes

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_CURRENT_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    Only local-mode sessions may leave it unset and fall back to the system's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the `scratch_scope` or application exits."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit."""
    with ExitStack() as scope:
        scope.callback(_CURRENT_SCOPE.reset, _CURRENT_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` once to a scratch table and return a scan of that table.

    This truncates the lineage and gives the planner accurate size statistics, so a small result
    is broadcast when joined to a large table, while a large one falls back to a shuffle join.
    """
    return _materialize_to_folder(rows, _create_temp_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    folder = _create_temp_folder(spark)
    with scratch_scope():
        return _materialize_to_folder(compute(), folder)


def exceeds_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether `df` is a materialized table larger than the broadcast join threshold."""
    spark = df.sparkSession
    folder = _MATERIALIZED_FOLDERS.get(df)
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return folder is not None and total_bytes(spark, folder.path) > threshold


def discard(df: DataFrame) -> None:
    """Delete a materialized table that will not be read again. No-op for other DataFrames."""
    if folder := _MATERIALIZED_FOLDERS.pop(df, None):
        folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if scope := _CURRENT_SCOPE.get():
        scope.callback(folder.discard)
    return folder


def _materialize_to_folder(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df
