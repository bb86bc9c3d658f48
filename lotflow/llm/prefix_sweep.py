"""A sort-merge range join that matches keys to their prefixes, written in Spark expressions.

All keys with a given prefix form an interval in sort order, and any two such intervals are nested or
disjoint. Points and intervals are therefore sorted together, and a sweep-line pass tracks the open
intervals on a stack: each is pushed at its lower bound and popped at the first key past its end.

The sorted rows are split into fixed-size ranges (the `stretch` column) regardless of key. Each range
is swept independently, seeded with the intervals that are open at its first key. Neither side needs
to be broadcast, and the join tolerates skew: one key or interval may cover any fraction of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from lotflow.operators.joins import lookup_join
from lotflow.operators.ordering import with_sort_sequence
from lotflow.operators.unions import union_merge_schemas
from lotflow.sources.scratch import materialize

ROWS_PER_RANGE = 256

# This byte never occurs in valid UTF-8, so it sorts after anything that can follow a prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
# Each partition's sort sequence starts at a multiple of this value.
_PARTITION_STRIDE = 1 << 33


def join_prefix_rules(
    points: DataFrame, rules: DataFrame, rows_per_stretch: int = ROWS_PER_RANGE
) -> DataFrame:
    """Join `points` (`key`, `point`) to the `rules` (`key`, `rule`) whose key is a prefix of theirs.

    Keys must be non-null strings, and rule keys must be unique. Returns each matched `point` with a
    `stack` of its matching rules, ordered from the shortest prefix to the longest.
    """
    binary_key = col("key").cast("binary")
    intervals = rules.select(
        binary_key.alias("low"),
        concat(binary_key, lit(_UPPER_BOUND_SUFFIX)).alias("high"),
        "rule",
    )
    combined = union_merge_schemas(
        [intervals, points.select(binary_key.alias("low"), "point")]
    )
    is_point = col("high").isNull()
    sort_position = col("place")
    events = materialize(
        with_sort_sequence(combined, ["low", is_point, "point"], "place").withColumn(
            "stretch",
            sort_position - sort_position % _PARTITION_STRIDE % rows_per_stretch,
        )
    )
    open_intervals = _find_open_intervals(
        events.filter(sort_position == col("stretch")), intervals
    )
    event = struct("low", is_point.alias("is_point"), "high", "rule", "point")
    events_by_range = (
        union_merge_schemas([events, open_intervals])
        .groupBy("stretch")
        .agg(sort_array(collect_list(event)).alias("events"))
    )
    return events_by_range.select(inline(_sweep_events(col("events")))).filter(
        size("stack") > 0
    )


def _find_open_intervals(range_starts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the intervals that start before each range's first row and contain that row's key."""
    key_length = octet_length("low")
    length_rows = intervals.select(key_length).distinct().collect()
    prefix_lengths = lit([length for (length,) in length_rows]).cast("array<int>")
    max_length = when(col("high").isNull(), key_length).otherwise(key_length - 1)
    exploded = range_starts.withColumn(
        "cut", explode(F.filter(prefix_lengths, lambda length: length <= max_length))
    )
    prefixes = exploded.select("stretch", substring("low", 1, col("cut")).alias("low"))
    return lookup_join(prefixes, intervals, "low", "inner")


def _sweep_events(events: Column) -> Column:
    """Sweep the sorted events and return each `point` with the `stack` of rules open at its key."""

    def build_match(event: Column, stack: Column) -> Column:
        return struct(event["point"].alias("point"), stack["rule"].alias("stack"))

    def build_state(stack: Column, matches: Column) -> Column:
        return struct(stack.alias("stack"), matches.alias("found"))

    def process_event(acc: Column, event: Column) -> Column:
        open_intervals = F.filter(
            acc["stack"], lambda interval: event["low"] < interval["high"]
        )
        point_state = build_state(
            open_intervals,
            concat(acc["found"], array(build_match(event, open_intervals))),
        )
        interval_state = build_state(concat(open_intervals, array(event)), acc["found"])
        return when(event["is_point"], point_state).otherwise(interval_state)

    empty_events = F.slice(events, 1, 0)
    initial_state = build_state(
        empty_events,
        transform(empty_events, lambda event: build_match(event, empty_events)),
    )
    return aggregate(events, initial_state, process_event)["found"]
