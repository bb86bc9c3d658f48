"""Incremental exact deduplication against a persistent index of text digests."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    replace,
    sha2,
    struct,
    unhex,
)

from lotflow.llm.corpus import documents, max_partition_bytes
from lotflow.operators.joins import lookup_join
from lotflow.sources import filesystem
from lotflow.sources.scratch import materialize, materialize_result

_BUCKET_COUNT_FOLDER = "_buckets"
# Commit markers in this folder record the run count at the end of each completed load.
_COMMITTED_FOLDER = "_settled"
_ENTRY_BYTES = 48
# Above this many runs, sort them all together instead of merge-joining each one separately.
_MAX_SORTED_RUNS = 16
# Without this setting, Spark re-sorts a bucket even if it is a single sorted file.
_BUCKETED_SCAN_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 text with all ASCII whitespace removed."""
    for whitespace_char in " \t\n\v\f\r":
        text = replace(text, lit(whitespace_char))
    return unhex(sha2(text, 256))


def estimate_num_buckets(spark: SparkSession, n_texts: int) -> int:
    """Estimate the bucket count for an index of `n_texts` so that each bucket fits one task."""
    min_buckets = math.ceil(n_texts * _ENTRY_BYTES / max_partition_bytes(spark))
    return max(min_buckets, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed Parquet table that maps each digest to its canonical document.

    Each append writes a sorted run: one file per bucket, ordered by digest. An incoming batch is
    shuffled to match the buckets, sorted once and merge-joined against each run in turn; the index
    itself is never shuffled or rewritten. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    table: str
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> "DigestIndex":
        """Open or create the index in `folder`. It persists across Spark applications.

        A new index uses `buckets` buckets, defaulting to the session's shuffle partition count. An
        existing index keeps its original bucket count. Also configures the session to use the sort
        order of bucketed tables.
        """
        bucket_count_dir = filesystem.join(folder, _BUCKET_COUNT_FOLDER)
        if markers := filesystem.list_names(spark, bucket_count_dir):
            buckets = int(markers[0])
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            filesystem.create_marker(
                spark, filesystem.join(bucket_count_dir, str(buckets))
            )
        location = unquote(filesystem.qualify_uri(spark, folder))
        table = f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}_{buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, n_chars INT) "
            "USING parquet PARTITIONED BY (run INT) "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION :location",
            {"location": location},
        )
        spark.catalog.recoverPartitions(table)
        spark.conf.set(_BUCKETED_SCAN_ORDERING_CONF, "true")
        return cls(spark, folder, table, buckets)

    def close(self) -> None:
        """Drop the table from the catalog. The data files remain, so the index can be reopened."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def entries(self) -> DataFrame:
        """Return each indexed `digest` with the `keep_id` and `n_chars` from its latest `run`."""
        latest_cols = (
            max_by(name, "run").alias(name) for name in ("keep_id", "n_chars", "run")
        )
        return self.spark.table(self.table).groupBy("digest").agg(*latest_cols)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return self._without_match(df, lit(True))

    def deduplicate(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Flag duplicates in a load of documents and add its new texts to the index.

        Texts are duplicates if they are equal ignoring ASCII whitespace. Null, empty and blank
        texts form one group, and long texts are hashed in full. A text from an earlier load keeps
        its canonical document. For a new text, the document with the most characters is kept, with
        ties broken by smallest id.

        The load is split into `batches` id ranges, which limits how much is sorted at once without
        affecting the result. For each batch, an anti-join retains only new texts and higher-ranked
        duplicates. Loads are therefore idempotent: a rerun, even after a failure, returns the same
        result and appends nothing twice.

        Returns one row per document with `keep_id`, `group_size` (the number of documents in this
        load with the same digest, including itself), `kept` and `digest`. Rows with a null id are
        dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns an
        empty result.
        """
        if batches < 1:
            raise ValueError("A load is at least one batch")

        def compute() -> DataFrame:
            text, doc_id = col("text"), col("doc_id")
            digests = materialize(
                documents(docs).select(
                    doc_id,
                    text_digest(text).alias("digest"),
                    length(text).alias("n_chars"),
                )
            )
            bounds = digests.approxQuantile(
                "doc_id", [i / batches for i in range(batches)], 0.01
            )[1:]
            for lower, upper in pairwise([-math.inf, *bounds, math.inf]):
                self._admit(digests.filter((doc_id > lower) & (doc_id <= upper)))
            self._settle()
            group_sizes = digests.groupBy("digest").agg(count("*").alias("group_size"))
            resolved = lookup_join(digests, self._with_keepers(group_sizes), "digest")
            is_kept = doc_id == col("keep_id")
            return resolved.select(
                doc_id, "keep_id", "group_size", is_kept.alias("kept"), "digest"
            )

        return materialize_result(self.spark, compute)

    def copy_to(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to `folder` as a single run, to compact it or change its bucket count."""
        target_index = DigestIndex.open(self.spark, folder, buckets or self.buckets)
        target_index._append(target_index.unseen(self.entries()))
        target_index._settle()
        return target_index

    def _admit(self, batch: DataFrame) -> None:
        """Append the top-ranked document for each digest in the batch.

        Skips digests whose existing entry is already committed or ranks at least as high.
        """
        best_doc = F.min(
            struct(-col("n_chars"), col("doc_id").alias("keep_id"), "n_chars")
        )
        candidates = batch.groupBy("digest").agg(best_doc.alias("best"))
        indexed_doc = struct(
            -col("indexed.n_chars"), "indexed.keep_id", "indexed.n_chars"
        )
        keep_existing = (col("indexed.run") < self._settled_runs()) | (
            indexed_doc <= col("best")
        )
        self._append(
            self._without_match(candidates, keep_existing).select("digest", "best.*")
        )

    def _append(self, entries: DataFrame) -> None:
        run_id = lit(len(self._run_names()))
        entries.select("digest", "keep_id", "n_chars", run_id).write.insertInto(
            self.table
        )

    def _without_match(self, df: DataFrame, condition: Column) -> DataFrame:
        df = df.repartition(self.buckets, "digest").alias("batch")
        join_condition = (col("batch.digest") == col("indexed.digest")) & condition
        for run in self._runs():
            df = df.join(run.alias("indexed"), join_condition, "left_anti")
        return df

    def _with_keepers(self, df: DataFrame) -> DataFrame:
        df = df.repartition(self.buckets, "digest").withColumn("keep_id", lit(None))
        for run in self._runs():
            updates = run.select("digest", col("keep_id").alias("later"))
            latest_id = coalesce("later", "keep_id")
            df = (
                df.join(updates, "digest", "left")
                .withColumn("keep_id", latest_id)
                .drop("later")
            )
        return df

    def _runs(self) -> list[DataFrame]:
        n_runs = len(self._run_names())
        index_df = self.spark.table(self.table)
        if n_runs > _MAX_SORTED_RUNS:
            return [self.entries().hint("merge")]
        return [
            index_df.filter(col("run") == run_id).hint("merge")
            for run_id in range(n_runs)
        ]

    def _run_names(self) -> list[str]:
        return filesystem.list_visible(self.spark, self.folder)

    def _settled_runs(self) -> int:
        markers = filesystem.list_visible(
            self.spark, filesystem.join(self.folder, _COMMITTED_FOLDER)
        )
        return max(map(int, markers), default=0)

    def _settle(self) -> None:
        if (n_runs := len(self._run_names())) > self._settled_runs():
            marker_path = filesystem.join(self.folder, _COMMITTED_FOLDER, str(n_runs))
            filesystem.create_marker(self.spark, marker_path)
