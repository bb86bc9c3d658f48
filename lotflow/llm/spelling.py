"""Group spelling variants by mapping each word to a more frequent word at edit distance 1.

Two such words first differ at one position and match before and after the edit. The vocabulary is
therefore bucketed by position range, with the words in a bucket matching outside that range. Each
similar pair falls in exactly one bucket, where a letter bitset index finds it. Oversized buckets
have their range halved repeatedly, so even a prefix or suffix shared by a third of all words causes
no task skew. Tasks emit only counts and best matches, never the pairs themselves.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    left,
    lit,
    pmod,
    regexp_extract_all,
    right,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from lotflow.functions.numbers import integer_divide
from lotflow.llm.batches import call_and_release_memory
from lotflow.llm.corpus import documents, lower_ascii
from lotflow.llm.letter_bitsets import LetterBitsets
from lotflow.operators.joins import anti_join, keep_listed, lookup_join
from lotflow.operators.unions import union_all
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import discard, materialize, materialize_result

# ASCII letters, plus the Latin-1 block that contains the accented letters.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Maximum positions compared per bucket, and target number of letters per partition.
_MAX_RANGE_WIDTH = 1024
_LETTERS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class SpellingRules:
    """Word length and count thresholds, and the minimum frequency ratio of a form to its variant.

    `bucket_words` limits how many words are compared with each other and does not affect results.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    bucket_words: int = 8192

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a letter, and a form must be commoner than its variant"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one row (`doc_id`, `word`) per maximal run of at least `min_length` `letters`.

    A to Z are lowercased. Texts are never truncated, and null or empty texts yield no words. Rows
    with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input gives empty output.
    """
    pattern = lit(f"[{letters}]{{{min_length},}}")
    words = regexp_extract_all(lower_ascii(col("text")), pattern, 0)
    return repartition_if_small(documents(docs)).select(
        "doc_id", explode(words).alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Count each `word` and group the words that meet the length and count thresholds.

    Words are similar if they differ by one inserted, deleted or replaced code point. A word's
    `form` is its most frequent similar word (the smallest on ties) if that is at least
    `rules.dominance` times as frequent, and null otherwise. Following forms transitively gives its
    `root`. Returns `word`, `form`, `root`, the word's count `n`, its number of similar words
    `n_near`, and the form's count `form_n`.

    Words may be of any length. Duplicate rows are all counted, null and empty words are dropped,
    other columns are ignored, and empty input gives empty output.
    """

    def compute() -> DataFrame:
        word = col("word").cast("string")
        long_words = occurrences.filter(F.length(word) >= rules.min_length)
        word_counts = long_words.groupBy(word.alias("word")).agg(count("*").alias("n"))
        vocabulary = materialize(word_counts.filter(col("n") >= rules.min_count))
        has_dominant_match = -col("best.rarity") >= rules.dominance * col("n")
        with_forms = materialize(
            vocabulary.join(
                _find_similar_words(vocabulary, rules), "word", "left"
            ).select(
                "word",
                when(has_dominant_match, col("best.partner")).alias("form"),
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(has_dominant_match, -col("best.rarity")).alias("form_n"),
            )
        )
        with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
        root = coalesce("root", "word").alias("root")
        return with_roots.select("word", "form", root, "n", "n_near", "form_n")

    return materialize_result(occurrences.sparkSession, compute)


def _find_similar_words(vocabulary: DataFrame, rules: SpellingRules) -> DataFrame:
    """Return each word that has similar words, with their count `n_near` and the `best` match."""
    parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
    n_letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    n_partitions = max(parallelism, math.ceil(n_letters / _LETTERS_PER_PARTITION))
    low, length = col("low"), F.length("word")
    members = _assign_buckets(vocabulary, rules).select(
        "word",
        "n",
        "bucket",
        (col("high") - low).alias("span"),
        substring("word", low + 1, length - low - _suffix_length()).alias("middle"),
        (length > col("shorter")).alias("is_longer"),
        pmod(xxhash64("bucket"), lit(n_partitions)).cast("int").alias("share"),
    )
    matches = (
        members.repartitionById(n_partitions, col("share"))
        .groupBy("share")
        .applyInArrow(
            lambda table: call_and_release_memory(_compare_within_buckets, table),
            "word string, n_near long, rarity long, partner string",
        )
    )
    best_match = F.min(struct("rarity", "partner")).alias("best")
    return matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best_match)


def _assign_buckets(vocabulary: DataFrame, rules: SpellingRules) -> DataFrame:
    """Return one row per word and `bucket` in which it may have matches.

    A bucket covers the pairs whose shorter word has `shorter` letters and whose first difference
    is in the range [`low`, `high`). The size of a single-position bucket is bounded by the alphabet.
    """
    length = F.length("word")
    span = col("high") - col("low")
    pending = (
        vocabulary.withColumn("shorter", explode(array(length, length - 1)))
        .filter(col("shorter") >= rules.min_length)
        .withColumns({"low": lit(0), "high": col("shorter") + 1})
    )
    finalized = []
    while True:
        members = _split_buckets(pending)
        max_size = (
            when(span > _MAX_RANGE_WIDTH, 1).otherwise(rules.bucket_words).alias("most")
        )
        bucket_sizes = members.filter(span > 1).groupBy("bucket", max_size).count()
        oversized = materialize(
            bucket_sizes.filter(col("count") > col("most")).select("bucket")
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        finalized.append(anti_join(members, oversized))
        pending = materialize(keep_listed(members, oversized).drop("bucket"))


def _split_buckets(members: DataFrame) -> DataFrame:
    """Halve each row's position range and assign the row to a bucket for each half."""
    low, high = col("low"), col("high")
    midpoint = integer_divide(low + high, 2).cast("int")
    halves = array(
        struct(low, midpoint.alias("high")), struct(midpoint.alias("low"), high)
    )
    shared_affixes = concat(left("word", low), right("word", _suffix_length()))
    exploded = members.select("word", "n", "shorter", inline(halves))
    return exploded.withColumn(
        "bucket", concat_ws(" ", "shorter", low, high, shared_affixes)
    )


def _suffix_length() -> Column:
    return greatest(col("shorter") - col("high"), lit(0))


def _compare_within_buckets(members: pa.Table) -> pa.Table:
    """Find similar words within complete buckets.

    Words are sorted by descending frequency, so a word's first match is also its best.
    """
    bucket_ids = (
        members["bucket"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    ranked = (
        members.append_column("number", [bucket_ids])
        .append_column("rarity", pc.negate(members["n"]))
        .filter(np.bincount(bucket_ids)[bucket_ids] > 1)
        .sort_by([(name, "ascending") for name in ("span", "number", "rarity", "word")])
    )
    counts, match_idx = np.zeros((2, len(ranked)), np.int64)
    span_groups = np.unique(
        ranked["span"].to_numpy(), return_index=True, return_counts=True
    )
    for span, offset, size in zip(*span_groups):
        rows = ranked.slice(offset, size)
        bucket_sizes = np.unique(rows["number"].to_numpy(), return_counts=True)[1]
        index = LetterBitsets(rows["middle"].combine_chunks(), span)
        matches = index.near_words(bucket_sizes, rows["is_longer"].to_numpy())
        counts[offset:][:size], match_idx[offset:][:size] = (
            matches.counts,
            offset + matches.firsts,
        )
    best_matches = ranked.select(["rarity", "word"]).take(match_idx[counts > 0])
    words = ranked["word"].filter(counts > 0)
    return pa.table(
        [words, counts[counts > 0], *best_matches.columns],
        ["word", "n_near", "rarity", "partner"],
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, doubling the hops on each iteration."""
    links = with_forms.dropna(subset="form").select("word", col("form").alias("root"))
    while True:
        next_hops = links.select("word", "root").toDF("root", "further")
        joined = lookup_join(links.select("word", "root"), next_hops, "root")
        next_links = materialize(joined.withColumn("root", coalesce("further", "root")))
        discard(links)
        if next_links.dropna(subset="further").isEmpty():
            return next_links.drop("further")
        links = next_links
