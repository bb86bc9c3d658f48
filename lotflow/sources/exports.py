"""Versioned JSON Lines exports of the catalogue.

Each export is a new version of the folder that supersedes all earlier ones, so publishing is
atomic: readers see either the previous catalogue or the new one. An incremental export contains
only the date partitions that changed, plus a `_days` manifest with the path of every partition.
"""

from collections.abc import Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit, replace, trim, url_decode

from lotflow.schemas import AUCTION_KEY, TEXT, build_schema
from lotflow.sources import filesystem
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.tally import Tally
from lotflow.sources.versions import SNAPSHOT, UPSERT, VersionedFolder

_DAY_COLUMN = "auction_date"
_DAYS_MANIFEST = "_days"


def export_json(documents: DataFrame, export_dir: str, tag: str) -> str:
    """Publish the JSON strings in `document`, preserving row order, and return the export path."""
    spark = documents.sparkSession
    folder = VersionedFolder(spark, export_dir)
    metrics = Tally(lots=F.sum("lots"), documents=count("*"))
    with folder.new_version(SNAPSHOT, tag) as path:
        metrics.watch(documents).select("document").write.text(path)
        metrics.save(spark, path)
        _rename_txt_to_json(spark, path)
    return folder.latest()


def export_days(
    documents: DataFrame,
    days: Collection[date],
    previous: str | None,
    export_dir: str,
    tag: str,
) -> str:
    """Publish `documents` for the given `days`, reusing the `previous` export's other partitions.

    Reused partitions are neither read nor rewritten. A day in `days` with no documents is removed.
    """
    spark = documents.sparkSession
    folder = VersionedFolder(spark, export_dir)
    replaced = {f"{_DAY_COLUMN}={day}" for day in days}
    existing = {
        line.rpartition("/")[2]: line
        for line in _read_day_folders(spark, previous) or ()
    }
    day_paths = {day: line for day, line in existing.items() if day not in replaced}
    sorted_df = documents.sortWithinPartitions(
        _DAY_COLUMN, *map(asc_nulls_last, AUCTION_KEY[1:])
    )
    with folder.new_version(UPSERT if day_paths else SNAPSHOT, tag) as path:
        sorted_df.select(_DAY_COLUMN, "document").write.partitionBy(_DAY_COLUMN).text(
            path
        )
        for day in filesystem.list_visible(spark, path):
            _rename_txt_to_json(spark, filesystem.join(path, day))
            day_paths[day] = filesystem.join(path.rpartition("/")[2], day)
        manifest = "".join(f"{day_paths[day]}\n" for day in sorted(day_paths))
        filesystem.write_text(spark, filesystem.join(path, _DAYS_MANIFEST), manifest)
    return folder.latest()


def _rename_txt_to_json(spark: SparkSession, folder: str) -> None:
    for name in filesystem.list_names(spark, folder):
        if name.endswith(".txt"):
            file = filesystem.join(folder, name)
            filesystem.rename(spark, file, f"{file.removesuffix('.txt')}.json")


def _read_day_folders(spark: SparkSession, path: str | None) -> list[str] | None:
    """Return partition paths relative to the export root, or `None` if there is no manifest."""
    manifest = path and filesystem.read_text(
        spark, filesystem.join(path, _DAYS_MANIFEST)
    )
    return None if manifest is None else manifest.splitlines()


def find_published_folder(
    spark: SparkSession, export_dir: str, tag: str | None = None
) -> str | None:
    """Return the latest export's path, optionally filtered by `tag`, or `None` if not found."""
    return VersionedFolder(spark, export_dir).latest(tag)


def read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export or JSON folder as one raw (`file`, `document`) row per non-blank line."""
    days = _read_day_folders(spark, folder)
    paths = (
        [folder]
        if days is None
        else [filesystem.join(folder, "..", day) for day in days]
    )
    if not paths:
        return create_literal_df(spark, [], build_schema(file=TEXT, document=TEXT))
    lines = spark.read.text(paths).filter(trim("value") != "")
    return lines.select(_file_name(), "value").toDF("file", "document")


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one (`file`, `text`) row."""
    texts = spark.read.text(folder, wholetext=True)
    files = texts.select(_file_name(), "value").toDF("file", "text")
    # Spark scans skip zero-byte files, so add them back from the input file listing.
    empty_rows = ((unquote(uri.rpartition("/")[2]), "") for uri in files.inputFiles())
    scanned = (
        spark.read.format("binaryFile").load(folder).select(_file_name().alias("file"))
    )
    return files.union(
        create_literal_df(spark, empty_rows, files.schema).join(
            scanned, "file", "left_anti"
        )
    )


def _file_name() -> Column:
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
