"""Exact Jaccard set similarity self-join using prefix filtering.

With members ordered by ascending frequency, two similar sets must share one of their first few
members (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only those
prefixes are joined, so a very frequent member does not pair up all of its sets. Each candidate
pair is then verified against the full sets. Identical sets are deduplicated to one representative.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lotflow.functions.numbers import meets_fraction
from lotflow.operators.joins import keep_listed, lookup_join, spread_join
from lotflow.operators.ordering import with_row_number
from lotflow.sources.scratch import materialize


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    member_col: str,
    threshold: Fraction,
    min_shared: int = 1,
) -> DataFrame:
    """Return pairs (`set_a` < `set_b`, `shared`, `similarity`) of near-duplicate sets.

    A pair needs at least `min_shared` common members and a Jaccard similarity >= `threshold`.
    """
    members = materialize(
        df.select(set_col, member_col).toDF("set", "member").distinct()
    )
    sets = materialize(_group_identical_sets(members).filter(col("size") >= min_shared))
    representatives = sets.filter(col("set") == col("original"))
    ranked = _rank_shared_members(
        lookup_join(members, representatives.select("set", "size"), "set", "inner"),
        threshold,
    )
    self_pairs = representatives.filter(col("copies") > 1).select(
        "set", "set", "size", "size"
    )
    shared, union = col("shared"), col("union")
    similar_pairs = materialize(
        _count_overlaps(materialize(_candidate_pairs(ranked, threshold)), ranked)
        .unionByName(self_pairs.toDF("small", "large", "shared", "union"))
        .filter((shared >= min_shared) & meets_fraction(shared, threshold, union))
    )
    return (
        _expand_to_duplicate_sets(similar_pairs, sets)
        .withColumn("similarity", shared / union)
        .drop("union")
    )


def _group_identical_sets(members: DataFrame) -> DataFrame:
    """Return each set's `size`, number of identical `copies` and their minimum ID as `original`."""
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (0, 1)]
    sets = members.groupBy("set").agg(
        count("*").alias("size"), struct(*hashes).alias("hash")
    )
    distinct_sets = sets.groupBy("size", "hash").agg(
        F.min("set").alias("original"), count("*").alias("copies")
    )
    return lookup_join(sets, distinct_sets, ["size", "hash"], "inner").drop("hash")


def _rank_shared_members(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Rank shared members by frequency, keeping only sets with enough of them to reach `threshold`.

    `size` is the size of the full set; `remaining` counts this member and all more frequent ones.
    """
    frequencies = (
        members.groupBy("member").agg(count("*").alias("sets")).filter(col("sets") > 1)
    )
    shared = lookup_join(members, frequencies, "member", "inner")
    numbered = with_row_number(shared, ["set", "sets", "member"], "number")
    eligible = (
        numbered.groupBy("set", "size")
        .agg(F.max("number").alias("last"), count("*").alias("sharable"))
        .filter(meets_fraction(col("sharable"), threshold, col("size")))
    )
    remaining = (col("last") - col("number") + 1).alias("remaining")
    ranked = lookup_join(numbered, eligible.select("set", "last"), "set", "inner")
    return materialize(ranked.select("set", "member", "size", remaining))


def _candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of sets that pass the prefix and size filters for `threshold`."""

    def select_prefixes(side: str, min_overlap: Fraction) -> DataFrame:
        prefixes = ranked.filter(
            meets_fraction(col("remaining"), min_overlap, col("size"))
        )
        return prefixes.select("member", "set", "size").toDF(
            "member", side, f"{side}_size"
        )

    # To match a set at least as large, the overlap must cover this fraction of the smaller set.
    small_min_overlap = 2 * threshold / (1 + threshold)
    return (
        spread_join(
            select_prefixes("small", small_min_overlap),
            select_prefixes("large", threshold),
            "member",
        )
        .filter(struct("small_size", "small") < struct("large_size", "large"))
        .filter(meets_fraction(col("small_size"), threshold, col("large_size")))
        .drop("member")
        .distinct()
    )


def _count_overlaps(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Compute the intersection size (`shared`) and union size (`union`) of each pair."""
    pair_members = spread_join(
        pairs, ranked.select(col("set").alias("small"), "member"), "small"
    )
    union = col("small_size") + col("large_size") - col("shared")
    return (
        keep_listed(pair_members, ranked.select(col("set").alias("large"), "member"))
        .groupBy(*pairs.columns)
        .agg(count("*").alias("shared"))
        .select("small", "large", "shared", union.alias("union"))
    )


def _expand_to_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    set_mapping = sets.select("original", "set")
    small_expanded = spread_join(pairs, set_mapping.toDF("small", "one"), "small")
    return (
        spread_join(small_expanded, set_mapping.toDF("large", "other"), "large")
        .filter((col("small") != col("large")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("set_a"),
            greatest("one", "other").alias("set_b"),
            "shared",
            "union",
        )
    )
