"""Detect benchmark contamination in training documents by searching their positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from lotflow.functions.arrays import bind_once
from lotflow.llm.positional_index import PositionalIndex, words
from lotflow.sources.scratch import materialize


def build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows of `window` words for each benchmark item.

    A shorter item yields a single window, and an item with no words yields none.
    """

    def build_windows(tokens):
        starts = sequence(lit(1), greatest(size(tokens) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(tokens, start, window))

    return (
        benchmark.dropna(subset="item_id")
        .select(
            col("item_id").cast("string").alias("item_id"),
            explode(bind_once(words(col("text").cast("string")), build_windows)).alias(
                "words"
            ),
        )
        .filter(size("words") > 0)
        .distinct()
        .withColumn("phrase_id", xxhash64(array_join("words", " ")))
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document is covered by benchmark windows.

    `benchmark` must have `item_id` and `text`. Items with a null id or no words are dropped, rows
    sharing an id are treated as one item, and other columns are ignored. `slop` is the number of
    positions by which a window's words may be displaced and still match.

    Returns one row per document with `n_words`, `n_hit` (the number of words covered by any match),
    `item_ids` (the matching items, sorted as strings) and `contaminated` (true if `n_hit` is
    positive and at least `min_percent` percent of `n_words`). A document with no words is never
    contaminated.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    windows = materialize(build_benchmark_windows(benchmark, window))
    phrases = windows.select("phrase_id", "words").distinct()
    matches = materialize(index.search(phrases, slop))

    phrase_sizes = phrases.select("phrase_id", size("words").alias("size"))
    spans = (
        matches.join(phrase_sizes, "phrase_id")
        .groupBy("doc_id", "start")
        .agg(F.max(col("start") + col("size")).alias("end"))
    )
    doc_lengths = materialize(index.lengths())
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = least("end", "n_words") - greatest("start", prev_max_end, lit(0))
    hit_counts = (
        spans.join(doc_lengths, "doc_id")
        .withColumn("added", greatest(newly_covered, lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("added").alias("n_hit"))
    )
    matched_items = (
        matches.select("doc_id", "phrase_id")
        .distinct()
        .join(windows.select("phrase_id", "item_id"), "phrase_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = zeroifnull(col("n_hit"))
    return doc_lengths.join(
        hit_counts.join(matched_items, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
