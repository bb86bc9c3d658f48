"""Batch BM25 document ranking over an index of bit-sliced Bloom signatures.

The index is a Parquet table with one row per segment of documents, built partition by partition
without a shuffle. A search broadcasts the queries to all segments in bounded chunks. Within a
segment, the signatures give an upper bound on each document's score, and every document that could
still reach the top k is rescored from its exact term frequencies. The ranking is therefore exact,
and a task emits only its top documents, regardless of duplicates or common terms. A task keeps only
a few segments in memory at a time, regardless of its partition size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    row_number,
    size,
    spark_partition_id,
)

from lotflow.llm.batches import rebatch_by_text_size, call_and_release_memory
from lotflow.llm.corpus import documents
from lotflow.llm.positional_index import words
from lotflow.llm.segment_search import SEGMENT_COLUMNS, Bm25, TopKRanker, Segment
from lotflow.operators.ordering import with_preceding_sum
from lotflow.operators.unions import union_all
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import materialize

_SEGMENT_BYTES = 4 << 20
_SEGMENT_DOCS = 4096
# Writers and readers buffer a whole row group, and each row here is megabytes in size. By default,
# Parquet first checks the group size after 100 rows and retains min/max statistics until file close.
_INDEX_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": _SEGMENT_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.column.statistics.enabled": False,
}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Number of query terms evaluated against a segment at once. Each query counts as at least
# _MIN_QUERY_TERMS terms, which also bounds the number of queries per batch.
_QUERY_TERMS_PER_BATCH = 1 << 14
_MIN_QUERY_TERMS = 64
# Per-task top-k results are first merged within this many groups to limit the fan-in per query.
_MERGE_GROUPS = 1024


@dataclass(frozen=True)
class SignatureIndex:
    """Bloom signatures and term frequencies of a corpus, tokenized by `positional_index.words`."""

    segments: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "SignatureIndex":
        """Index all terms of all documents and write the index to a new `folder`.

        Texts are never truncated. Documents without terms, such as null or empty texts, never match
        and are excluded from corpus statistics. Rows with a null id are dropped, rows are
        deduplicated by id, and other columns are ignored. Empty input produces an empty index.
        """

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, _SEGMENT_BYTES):
                for start in range(0, len(batch), _SEGMENT_DOCS):
                    yield Segment.of(batch.slice(start, _SEGMENT_DOCS)).as_row()

        segments = repartition_if_small(documents(docs)).mapInArrow(
            build_segments, SEGMENT_COLUMNS
        )
        with _limit_arrow_batch_size(docs.sparkSession):
            segments.filter(size("doc_ids") > 0).write.options(
                **_INDEX_WRITE_OPTIONS
            ).parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, *folders: str) -> "SignatureIndex":
        """Open existing indexes over disjoint sets of documents as a single corpus."""
        return cls(spark.read.schema(SEGMENT_COLUMNS).parquet(*folders))

    def search(
        self,
        items: DataFrame,
        k: int = 50,
        k1: float = 2.0,
        b: float = 0.5,
        terms_per_scan: int = 1 << 20,
    ) -> DataFrame:
        """Return the top `k` documents for each of the `items` (`item_id`, `text`).

        Returns `item_id`, a 1-based `rank`, `doc_id` and `score`. The score is BM25 over the item's
        distinct terms, scaled by 1e9 and without the `k1` + 1 factor. `k1` is rounded to one decimal
        place and `b` to two. Only positive scores are ranked, with ties broken by ascending `doc_id`.

        Items with a null id or no indexed terms produce no rows. Rows sharing an id are merged into
        one item with the union of their terms, and other columns are ignored. The index is scanned
        once per `terms_per_scan` terms; a broadcast exceeds that limit only to keep an item whole.
        """
        if k < 1 or k1 < 0 or not 0 <= b <= 1:
            raise ValueError(
                "k must be positive, k1 not negative, and b between 0 and 1"
            )
        doc_lengths = self.segments.select(explode("lengths").alias("length"))
        n_docs, n_terms = doc_lengths.agg(count("*"), F.sum("length")).first()
        bm25 = Bm25(n_docs, n_terms, round(10 * k1), round(100 * b))

        queries = _assign_query_ids(items)
        max_query_id = queries.agg(F.max("query")).first()[0] or 0
        query_chunks = (
            queries.filter(col("query").between(start, start + terms_per_scan - 1))
            for start in range(0, max_query_id + 1, terms_per_scan)
        )
        ranked = union_all(
            self._rank(self._weigh(chunk, n_docs), bm25, k) for chunk in query_chunks
        )
        return ranked.join(queries, "query").select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weigh(self, queries: DataFrame, n_docs: int) -> pa.Table:
        """Return the query terms that occur in the corpus, each with its corpus-wide IDF `weight`."""
        query_terms = queries.select("query", explode("terms").alias("term"))
        doc_frequencies = inline(arrays_zip("terms", "holders")).alias(
            "term", "holders"
        )
        idf = log((2 * n_docs + 2) / (2 * F.sum("holders") + 1))
        weights = (
            self.segments.select(doc_frequencies)
            .join(broadcast(query_terms.select("term")), "term", "left_semi")
            .groupBy("term")
            .agg(floor(1000 * idf).alias("weight"))
        )
        return query_terms.join(weights, "term").toArrow().sort_by("query")

    def _rank(self, weighted_terms: pa.Table, bm25: Bm25, k: int) -> DataFrame:
        """Scan all segments for the weighted queries and materialize the top `k` hits per query."""
        batch_ids = weighted_terms["query"].to_numpy() // _QUERY_TERMS_PER_BATCH
        query_batches = [
            weighted_terms.filter(batch_ids == batch_id)
            for batch_id in np.unique(batch_ids)
        ]
        broadcast_queries = self.segments.sparkSession.sparkContext.broadcast(
            query_batches
        )

        def rank_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rankers = [
                TopKRanker(query_batch, bm25, k)
                for query_batch in broadcast_queries.value
            ]
            for batch in batches:
                for segment in map(Segment.from_row, batch.to_struct_array()):
                    for ranker in rankers:
                        call_and_release_memory(ranker.search, segment)
            yield from (ranker.hits() for ranker in rankers)

        hits = self.segments.drop("holders").mapInArrow(
            rank_partition, "query long, doc_id long, score long"
        )
        grouped = hits.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        top_hits = _top_k_hits(
            _top_k_hits(grouped, k, "query", "group"), k, "query"
        ).drop("group")
        with _limit_arrow_batch_size(top_hits.sparkSession):
            ranked = materialize(top_hits)
        broadcast_queries.unpersist()
        return ranked


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about one segment, since each is copied several times off-heap."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, _SEGMENT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def _assign_query_ids(items: DataFrame) -> DataFrame:
    """Collect each item's distinct `terms`; its `query` id is the sum of preceding term counts."""
    queries = (
        items.dropna(subset="item_id")
        .select("item_id", explode(words(col("text").cast("string"))).alias("term"))
        .groupBy("item_id")
        .agg(collect_set("term").alias("terms"))
    )
    padded_term_count = greatest(size("terms"), lit(_MIN_QUERY_TERMS))
    return materialize(
        with_preceding_sum(queries, ["item_id"], padded_term_count, "query")
    )


def _top_k_hits(hits: DataFrame, k: int, *keys: Column | str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(desc("score"), "doc_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)
