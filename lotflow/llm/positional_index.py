"""A positional inverted index of a corpus, built and searched using only DataFrame operations.

The index is a Parquet table of postings (`term`, `doc_id`, `position`). Documents are hash
partitioned into segments, and each task sorts and writes the postings of one segment. Building
therefore never shuffles postings, and frequent words cause no skew. A search first filters down to
the posting lists it needs and shuffles only those. A term is the 64-bit hash of a word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    col,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from lotflow.llm.corpus import (
    broadcast_if_small,
    estimate_num_partitions,
    documents,
    lower_ascii,
    prefilter_by_keys,
    max_partition_bytes,
)
from lotflow.operators.joins import lookup_join
from lotflow.sources.scratch import materialize

_POSTINGS_SCHEMA = "term long, doc_id long, position int"
# A word is a run of any characters except ASCII controls, spaces, punctuation and uppercase letters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_OF_TEXT = ""
# Number of a phrase's rarest terms to intersect before reading the posting lists of common terms.
_LEADING_TERMS = 2
# Sorting postings takes about 12x the size of their text, so segments are smaller than input splits.
_SEGMENTS_PER_SPLIT = 3


def words(text: Column) -> Column:
    """Tokenize a text into words, lowercasing ASCII letters only. A null text has no words."""
    return regexp_extract_all(lower_ascii(text), lit(_WORD_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of the positions of each word in each document."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index all words of all documents and write the index to a new `folder`.

        A null or empty text is indexed as a document with zero words. Rows with a null id are
        dropped, rows are deduplicated by id, and other columns are ignored.
        """
        corpus = documents(docs)
        n_segments = estimate_num_partitions(
            corpus, max_partition_bytes(docs.sparkSession) // _SEGMENTS_PER_SPLIT
        )
        segments = corpus.repartition(n_segments, "doc_id")
        words_with_sentinel = array_append(words(col("text")), _END_OF_TEXT)
        word_positions = segments.select(
            "doc_id", posexplode(words_with_sentinel).alias("position", "word")
        )
        postings = word_positions.select(
            xxhash64("word").alias("term"), "doc_id", "position"
        )
        postings.sortWithinPartitions("term").write.parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Open an existing index."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(folder))

    def lengths(self) -> DataFrame:
        """Return the word count, `n_words`, for each `doc_id`."""
        sentinels = self.postings.filter(col("term") == xxhash64(lit(_END_OF_TEXT)))
        return sentinels.select("doc_id", col("position").cast("long").alias("n_words"))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for `phrases`, given as rows with a unique integer `phrase_id` and a `words` array.

        Each occurrence of a phrase's rarest word anchors the expected positions of the other words.
        It is a match if every word is within `slop` positions of its expected position. Returns one
        row (`phrase_id`, `doc_id`, `start`, `displacement`) per match, where `start` is the implied
        start of the phrase and `displacement` is the total distance of its words from their expected
        positions, or 0 for an exact match. Empty phrases match nothing.
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative")
        ranked_terms = self._rarest_first(phrases)
        rank = col("rank")
        rare_postings = materialize(
            self._lists_of(ranked_terms.filter(rank <= _LEADING_TERMS))
        )
        anchor_terms = broadcast_if_small(ranked_terms.filter(rank == 1).drop("rank"))
        matches = rare_postings.join(anchor_terms, "term").select(
            "phrase_id",
            "doc_id",
            (col("position") - col("offset")).alias("start"),
            lit(0).cast("long").alias("displacement"),
        )
        leading_terms = ranked_terms.filter(rank.between(2, _LEADING_TERMS))
        matches = materialize(_intersect(matches, leading_terms, rare_postings, slop))
        # Common terms have long posting lists, so prefilter them to the remaining candidate documents.
        common_terms = ranked_terms.filter(rank > _LEADING_TERMS)
        common_postings = prefilter_by_keys(
            self._lists_of(common_terms), matches.select("doc_id")
        )
        return _intersect(matches, common_terms, common_postings, slop)

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return prefilter_by_keys(self.postings, terms.select("term"))

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms with their `offset` and 1-based `rank` by ascending frequency."""
        word_offsets = phrases.select(
            "phrase_id", posexplode("words").alias("offset", "word")
        )
        terms = word_offsets.select(
            "phrase_id", "offset", xxhash64("word").alias("term")
        ).distinct()
        frequencies = self._lists_of(terms).groupBy("term").count()
        window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = lookup_join(terms, frequencies, "term").withColumn(
            "rank", row_number().over(window)
        )
        return materialize(ranked.drop("count"))


def _intersect(
    matches: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep matches whose phrase `terms`, if any, are all within `slop` of their expected positions.

    Postings are joined on term, document and position, which avoids skewed join keys.
    """
    match_cols = matches.columns
    required_terms = matches.join(
        broadcast_if_small(terms.drop("rank")), "phrase_id", "left"
    )
    candidates = required_terms.withColumn(
        "shift", explode(sequence(lit(-slop), lit(slop)))
    )
    probed = candidates.withColumn(
        "position", col("start") + col("offset") + col("shift")
    ).join(
        postings.withColumn("found", lit(True)),
        ["term", "doc_id", "position"],
        "left",
    )
    distances = probed.withColumn("distance", when(col("found"), F.abs("shift")))
    if slop:
        distances = distances.groupBy(*match_cols, "offset").agg(
            F.min("distance").alias("distance")
        )
    return (
        distances.groupBy(*match_cols)
        .agg(
            (count("offset") == count("distance")).alias("complete"),
            zeroifnull(F.sum("distance")).alias("distance"),
        )
        .filter("complete")
        .withColumn("displacement", col("displacement") + col("distance"))
        .select(match_cols)
    )
