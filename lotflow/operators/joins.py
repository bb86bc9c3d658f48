"""Skew-tolerant joins that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lotflow.operators.bloom import SMALL_FILTER_BLOCKS, BloomFilter
from lotflow.operators.unions import union_merge_schemas
from lotflow.sources.scratch import materialize, exceeds_broadcast_threshold

# Maximum number of narrow rows (a few integers each) to broadcast: tens of megabytes.
BROADCAST_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A plain join to a table that
    was just aggregated by the same key breaks the first condition, and a subsequent aggregation
    breaks the second. Null-safe equality partitions differently from both, so here the split is
    always possible. Spark still broadcasts `table` if it turns out to be small.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    if not match_nulls:
        table = table.dropna(subset=list(aliases))
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def keep_listed(
    rows: DataFrame, keys: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Left semi-join `rows` to the distinct `keys` on all columns of `keys`."""
    return lookup_join(rows, keys, keys.columns, "left_semi", match_nulls)


def anti_join(rows: DataFrame, keys: DataFrame, match_nulls: bool = False) -> DataFrame:
    """Left anti-join `rows` to the distinct `keys` on all columns of `keys`."""
    return lookup_join(rows, keys, keys.columns, "left_anti", match_nulls)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` for `keep_listed` with the materialized `keys`, keeping every match.

    If `keys` is too large to broadcast, the join would shuffle all rows, however few match. In
    that case a Bloom filter drops most non-matching rows before the shuffle.
    """
    return (
        BloomFilter.of(keys, SMALL_FILTER_BLOCKS).passed(rows)
        if exceeds_broadcast_threshold(keys)
        else rows
    )


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Null-safe `anti_join` for wide rows and a large materialized key set.

    A Bloom filter of `keys` identifies most non-matching rows without a shuffle. Its false
    positives are found from the key columns alone, and a second filter selects their rows.
    Only those few rows are shuffled.
    """
    bloom_filter = BloomFilter.of(keys)
    candidate_keys = bloom_filter.passed(rows.select(keys.columns)).distinct()
    false_positives = materialize(anti_join(candidate_keys, keys, match_nulls=True))
    false_positive_rows = keep_listed(
        BloomFilter.of(false_positives).passed(rows), false_positives, match_nulls=True
    )
    return bloom_filter.stopped(rows).union(false_positive_rows)


def distinct_keys(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of `columns`, deduplicating map-side before the shuffle."""
    return rows.select(*columns).distinct()


def filter_to_matching_keys(
    table: DataFrame, reference: DataFrame, *columns: str
) -> DataFrame:
    """Return the rows of a large `table` that match a row of `reference` on `columns`.

    The reference keys are materialized first. If there are few, the table is filtered without a
    shuffle. Otherwise only the matching rows and a few false positives are shuffled.
    """
    keys = materialize(distinct_keys(reference, *columns))
    return keep_listed(prefilter_by_keys(table, keys), keys)


def spread_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = 100
) -> DataFrame:
    """Inner join with salting for keys that have many rows on both sides.

    AQE splits a join by input size and cannot anticipate a many-to-many row explosion. A key with
    more than `block_rows` rows on the right is therefore salted into blocks on both sides, and
    each pair of blocks is joined independently. All other keys use a regular join.
    """

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(on).agg(ceil(count("*") / block_rows).alias(output_col))

    hot_keys = count_blocks(right, "_right_blocks").filter(col("_right_blocks") > 1)
    if hot_keys.isEmpty():
        return left.join(right, on)
    block_counts = materialize(hot_keys.join(count_blocks(left, "_left_blocks"), on))
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [on, "_left", "_right"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        salt = pmod(xxhash64(monotonically_increasing_id()), f"{salt_col}_blocks")
        salted = materialize(
            lookup_join(df, block_counts, on, "inner").withColumn(salt_col, salt)
        )
        other_salts = explode(sequence(lit(0), col(f"{other_salt_col}_blocks") - 1))
        replicated = salted.repartition(num_partitions).withColumn(
            other_salt_col, other_salts
        )
        return replicated.drop("_left_blocks", "_right_blocks").repartition(
            num_partitions, *salted_key
        )

    salted_join = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), salted_key
    )
    regular_join = left.join(anti_join(right, block_counts.select(on)), on)
    return regular_join.unionByName(salted_join.drop("_left", "_right"))


def deduplicate_by_key(
    rows: DataFrame, key: str, preference: Column | None = None
) -> DataFrame:
    """Keep one row per key: the one with the highest `preference`, or any if none is given.

    Intended for wide rows with few duplicates. Duplicate keys are found from the key column
    alone, and only the rows that pass a Bloom filter of those keys are aggregated.
    """
    duplicate_keys = (
        rows.groupBy(key).agg(count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    if duplicate_keys.isEmpty():
        return rows
    bloom_filter = BloomFilter.of(materialize(duplicate_keys.select(key)))
    # Wrap each row in a struct to avoid name collisions with the Bloom filter's columns.
    rank = lit(0) if preference is None else preference
    wrapped = rows.select(key, struct("*").alias("_row"), rank.alias("_rank"))
    deduplicated = (
        bloom_filter.passed(wrapped)
        .groupBy(key)
        .agg(max_by("_row", "_rank").alias("_row"))
    )
    return (
        bloom_filter.stopped(wrapped)
        .select("_row.*")
        .union(deduplicated.select("_row.*"))
    )


def asof_join_before_day(
    rows: DataFrame,
    day: str,
    events: DataFrame,
    event_day: Column,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add to each row the `values` of its key's latest event strictly before the row's `day`.

    `values` must begin with the columns that order events in time. Both sides are first aggregated
    to one row per key and day, so the number of days bounds the window size even for hot keys.
    """
    timeline = union_merge_schemas(
        [
            events.select(*keys, event_day.alias(day), struct(*values).alias("_event")),
            rows.select(*keys, day),
        ]
    )
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_events = (
        timeline.groupBy(*keys, day)
        .agg(F.max("_event").alias("_event"))
        .withColumn("_event", F.max("_event").over(prior_days))
        .select(*keys, day, "_event.*")
    )
    return lookup_join(rows, latest_events, [*keys, day])
