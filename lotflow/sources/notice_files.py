"""Read and write notices stored as individual PDF files.

URLs are not safe file names, so each file is named after the hash of its URL. A manifest table in
the same folder maps file names back to URLs.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, sha2

from lotflow.schemas import TEXT, build_schema
from lotflow.sources import filesystem

_MANIFEST_FOLDER = "_manifest"
_MANIFEST_SCHEMA = build_schema(url=TEXT, file=TEXT)


def save_notice_files(notices_df: DataFrame, folder: str) -> None:
    """Write each (`url`, `content`) row to a file in the shared `folder` from the executors.

    Files are written under a temporary name and renamed when complete, so task retries are safe.
    """
    folder_uri = filesystem.to_arrow_uri(
        filesystem.qualify_uri(notices_df.sparkSession, folder)
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        fs.create_dir(root)
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                temp_path = filesystem.join(root, f"_{uuid.uuid4().hex}")
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, filesystem.join(root, name))
            yield batch.select(_MANIFEST_SCHEMA.names)

    files_df = notices_df.withColumn("file", concat(sha2("url", 256), lit(".pdf")))
    manifest_df = files_df.mapInArrow(write_batches, _MANIFEST_SCHEMA)
    manifest_df.write.mode("append").parquet(_manifest_path(folder))


def read_notice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read PDFs as (`file`, `content`) rows, with `file` relative to `folder`."""
    reader = spark.read.format("binaryFile")
    df = reader.options(pathGlobFilter="*.{pdf,PDF}", recursiveFileLookup=True).load(
        folder
    )
    root = unquote(urlsplit(filesystem.qualify_uri(spark, folder)).path)
    relative_path = regexp_extract("path", rf"(?s)\Q{root}\E/(.*)", 1)
    return df.select(relative_path.alias("file"), "content")


def attach_urls(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace the `file` column with `url` from the folder's manifest. `content` is not required.

    Files missing from the manifest use their path as the URL. Spark's scan skips empty files, so
    those listed in the manifest are added as null-filled rows to ensure they also get an outcome.
    """
    spark = files_df.sparkSession
    if not filesystem.exists(spark, _manifest_path(folder)):
        return files_df.withColumnRenamed("file", "url")
    manifest_df = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(folder)).distinct()
    )
    joined_df = files_df.join(manifest_df, "file", "left").withColumn(
        "url", coalesce("url", "file")
    )
    empty_files_df = manifest_df.join(files_df.select("file"), "file", "left_anti")
    return joined_df.unionByName(empty_files_df, allowMissingColumns=True).drop("file")


def _manifest_path(folder: str) -> str:
    return filesystem.join(folder, _MANIFEST_FOLDER, "files")
