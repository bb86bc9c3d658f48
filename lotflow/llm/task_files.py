"""Direct file I/O from Spark tasks, for formats that Spark has no writer for."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lotflow.sources import filesystem


def require_empty_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the qualified URI of `folder`, which must be new or empty to avoid overwriting data."""
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    return filesystem.qualify_uri(spark, folder)


def partition_file_name(suffix: str) -> str:
    """Return a file name that is stable across task attempts and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success. Only one attempt's output is kept."""
    fs, path = FileSystem.from_uri(filesystem.to_arrow_uri(uri))
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".attempt-{uuid.uuid4().hex}")
    fs.create_dir(folder)
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            yield output
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.move(temp_path, path)
    finally:
        if fs.get_file_info(temp_path).type == FileType.File:
            fs.delete_file(temp_path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    fs, path = FileSystem.from_uri(filesystem.to_arrow_uri(uri))
    return fs.open_input_file(path)
