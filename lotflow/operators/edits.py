"""Fuzzy matching within edit distance 1 using an equi-join instead of pairwise comparison.

An edit key is a string with a gap: the gap position and the surrounding characters. A string
matches a key if it has zero or one characters in the gap. Two strings are within one insertion,
deletion or substitution of each other if and only if they match a common key.

Keys are 128-bit hashes, so their total size is linear, not quadratic, in the string length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    lit,
    overlay,
    sequence,
    struct,
    when,
    xxhash64,
)

# Sentinel gap position for the key of an unmodified string.
_NO_DELETION = 0


def _key(gap: Column, remainder: Column) -> Column:
    return struct(
        xxhash64(gap, remainder).alias("high"), xxhash64(remainder, gap).alias("low")
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at `position`, or return `text` unchanged if it is out of range."""
    return when(position == _NO_DELETION, text).otherwise(
        overlay(text, lit(""), position, 1)
    )


def with_edit_keys(df: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Explode each row into one row per edit key of `text_col`, stored in `output_col`."""
    text, gap = col(text_col), col("_gap")
    deletion_key = when(gap <= length(text), _key(gap, _delete_char_at(text, gap)))
    return (
        df.withColumn("_gap", explode(sequence(lit(1), length(text) + 1)))
        .select(
            *df.columns, explode(array(deletion_key, _key(gap, text))).alias(output_col)
        )
        .filter(col(output_col).isNotNull())
    )


def join_within_one_edit(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Return the distinct probe and target row pairs whose strings are at most one edit apart.

    Adds a `distance` column. A key matches at most one target per letter of the alphabet, so the
    target side has no hot keys. Targets generate a third as many keys and should be the larger side.
    """
    probe = col(probe_col)
    target = col(target_col)
    gap = col("_gap")
    substitution_key = _key(gap, _delete_char_at(probe, gap))
    deletion_key = _key(gap, probe)
    insertion_key = _key(lit(_NO_DELETION), _delete_char_at(probe, gap))
    keyed_probes = probes.withColumn(
        "_gap", explode(sequence(lit(_NO_DELETION), length(probe) + 1))
    ).select(
        *probes.columns,
        explode(array(substitution_key, deletion_key, insertion_key)).alias("_key")
    )
    keyed_targets = targets.withColumn(
        "_gap", explode(sequence(lit(_NO_DELETION), length(target)))
    ).select(*targets.columns, _key(gap, _delete_char_at(target, gap)).alias("_key"))
    # Size estimates ignore the explode, so force a shuffle hash join to prevent a broadcast.
    pairs = (
        keyed_probes.hint("shuffle_hash")
        .join(keyed_targets, "_key")
        .drop("_key")
        .distinct()
    )
    return pairs.withColumn("distance", (probe != target).cast("int"))
