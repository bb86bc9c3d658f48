"""Helpers for document tables: normalisation, partition sizing and filtering."""

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    struct,
    to_json,
)

from lotflow.operators.bloom import BloomFilter
from lotflow.operators.joins import BROADCAST_ROWS, deduplicate_by_key
from lotflow.sources.scratch import materialize

# Per-row overhead on top of the text, so that large numbers of empty texts are partitioned too.
_ROW_BYTES = 64


def documents(docs: DataFrame) -> DataFrame:
    """Return one non-null (`doc_id`, `text`) row per id, keeping the text that sorts last."""
    text = coalesce(col("text").cast("string"), lit(""))
    normalised_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )
    return deduplicate_by_key(
        normalised_df.dropna(subset="doc_id"), "doc_id", col("text")
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes an empty string."""
    lowered = coalesce(text, lit(""))
    for letter in string.ascii_uppercase:
        lowered = replace(lowered, lit(letter), lit(letter.lower()))
    return lowered


def drop_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and drop the documents in `rejected_df`, keeping all columns."""
    valid_df = docs.filter(col("doc_id").isNotNull())
    sort_key = struct("text", to_json(struct("*")))
    deduped_df = deduplicate_by_key(valid_df, "doc_id", sort_key)
    rejected_ids = broadcast_if_small(rejected_df.select("doc_id"))
    return deduped_df.join(
        rejected_ids, deduped_df["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def broadcast_if_small(numbers: DataFrame) -> DataFrame:
    """Materialize and count a table of integers, adding a broadcast hint if it is small enough."""
    materialized_df = materialize(numbers)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `rows` to the integer keys in `keys_df` without shuffling `rows`.

    A small key set is broadcast directly. A large one is broadcast as a Bloom filter, so the
    result may contain false positives.
    """
    distinct_keys = materialize(keys_df.distinct())
    if distinct_keys.count() > BROADCAST_ROWS:
        return BloomFilter.of(distinct_keys).passed(rows)
    return rows.join(broadcast(distinct_keys), distinct_keys.columns, "left_semi")


def max_partition_bytes(spark: SparkSession) -> int:
    """How much input the session gives one task: `spark.sql.files.maxPartitionBytes`."""
    return spark._jconf.filesMaxPartitionBytes()


def estimate_num_partitions(docs: DataFrame, target_bytes: int) -> int:
    """Estimate the partition count for about `target_bytes` of text each, at least one per core."""
    total_bytes = (
        docs.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / target_bytes),
    )
