"""A Spark data source that writes a single text file from parallel tasks.

Each row is a text chunk with its byte offset. On a mounted file system, tasks write their chunks
directly into one hidden staging file at those offsets, so no single process handles all the data.
Other stores do not support random-access writes, so each contiguous byte range is written to a
part file, and the commit concatenates the parts through a small buffer.

The commit validates that the chunks are contiguous, then replaces the previous file with a single
rename. Task retries are idempotent: they write the same bytes at the same offsets.
"""

import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from lotflow.operators.ordering import with_row_number
from lotflow.sources import filesystem

_MERGED_FILE = "whole"


def write_single_file(chunks_df: DataFrame, path: str, in_place: bool = True) -> None:
    """Overwrite the file at `path` with (`offset`, `text`) chunks. Fastest when sorted by offset.

    If `in_place` is False, part files are written and concatenated even on a mounted file system.
    """
    spark = chunks_df.sparkSession
    spark.dataSource.register(SingleFileDataSource)
    writer = (
        chunks_df.select("offset", "text")
        .write.format(SingleFileDataSource.name())
        .mode("overwrite")
    )
    # Spark resolves the format through the thread's active session, which new threads lack.
    getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    writer.save(
        filesystem.to_arrow_uri(filesystem.qualify_uri(spark, path)), in_place=in_place
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file in splits and return each `line` with its 1-based `line_no`."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("value").alias("line"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    return with_row_number(lines_df, ["split", "place"], "line_no").select(
        "line_no", "line"
    )


class SingleFileDataSource(DataSource):
    """The sink used by `write_single_file`. Supports the `path` and `in_place` options."""

    @classmethod
    def name(cls) -> str:
        return "single_file"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if not overwrite:
            raise ValueError("A single file can only be replaced as a whole")
        fs, path = FileSystem.from_uri(self.options["path"])
        in_place = (
            isinstance(fs, LocalFileSystem) and self.options.get("in_place") != "false"
        )
        staging_dir = posixpath.join(
            posixpath.dirname(path), f".draft-{uuid.uuid4().hex}"
        )
        return _ChunkWriter(fs, path, staging_dir, in_place)


@dataclass
class _ChunkCommitMessage(WriterCommitMessage):
    """The contiguous byte ranges written by a task, each as [offset, size, staging file name]."""

    runs: list[list]


@dataclass(frozen=True)
class _ChunkWriter(DataSourceArrowWriter):
    system: FileSystem
    path: str
    draft: str
    in_place: bool

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _ChunkCommitMessage:
        byte_ranges, end_offset = [], None
        with ExitStack() as stack:
            for batch in iterator:
                for offset, text in zip(batch["offset"].to_pylist(), batch["text"]):
                    if offset != end_offset:
                        stack.close()
                        name = _MERGED_FILE if self.in_place else uuid.uuid4().hex
                        output = stack.enter_context(self._open(name, offset))
                        byte_ranges.append([offset, 0, name])
                    bytes_written = output.write(text.as_buffer())
                    byte_ranges[-1][1] += bytes_written
                    end_offset = offset + bytes_written
        return _ChunkCommitMessage(byte_ranges)

    def commit(self, messages: Sequence[_ChunkCommitMessage]) -> None:
        byte_ranges = sorted(
            byte_range for message in messages for byte_range in message.runs
        )
        expected_offsets = accumulate((size for _, size, _ in byte_ranges), initial=0)
        if any(
            offset != start
            for (offset, _, _), start in zip(byte_ranges, expected_offsets)
        ):
            raise ValueError(f"The pieces of {self.path} overlap or leave a gap")
        with self._open(_MERGED_FILE, 0) as merged_file:
            for name in (name for _, _, name in byte_ranges if name != _MERGED_FILE):
                with self.system.open_input_stream(
                    posixpath.join(self.draft, name)
                ) as part_file:
                    shutil.copyfileobj(part_file, merged_file, 8 << 20)
        self.system.move(posixpath.join(self.draft, _MERGED_FILE), self.path)
        self._discard_draft()

    def abort(self, messages: Sequence[_ChunkCommitMessage | None]) -> None:
        self._discard_draft()

    def _open(self, name: str, offset: int) -> BinaryIO:
        self.system.create_dir(self.draft)
        path = posixpath.join(self.draft, name)
        if not self.in_place:
            return self.system.open_output_stream(path, buffer_size=1 << 20)
        shared_file = os.fdopen(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
        shared_file.seek(offset)
        return shared_file

    def _discard_draft(self) -> None:
        if self.system.get_file_info(self.draft).type == FileType.Directory:
            self.system.delete_dir(self.draft)
