"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(uri: str) -> str:
    """Convert Hadoop's `s3a` and `s3n` URI schemes to the `s3` scheme used by PyArrow."""
    return re.sub("^s3[an]:", "s3:", uri)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether `path` exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible(spark: SparkSession, folder: str) -> list[str]:
    """List entry names, excluding the `_`- and `.`-prefixed ones that table readers ignore."""
    return [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files at or under `path`, which may be a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    overwrite = False
    with closing(fs.create(hadoop_path, overwrite)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return `None` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    overwrite = False
    fs.create(hadoop_path, overwrite).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, tolerating the same rename by a concurrent process."""
    fs, source = _resolve_path(spark, path)
    target = _resolve_path(spark, new_path)[1]
    with suppress(Py4JJavaError):
        fs.rename(source, target)
    if fs.exists(source) or not fs.exists(target):
        raise OSError(f"Could not rename {path} to {new_path}")


class TemporaryFolder:
    """A uniquely named folder in `parent`, deleted on `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, f"lotflow-{uuid.uuid4().hex}")
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        recursive = True
        self._system.delete(self._location, recursive)
        self._system.cancelDeleteOnExit(self._location)
