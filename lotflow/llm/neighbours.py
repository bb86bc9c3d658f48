"""Nearest-neighbour search over labelled examples by cosine similarity of TF-IDF vectors.

A term's weight in a text is (1 + ln tf) * (1 + ln((1 + N) / (1 + df))), where df is its document
frequency (`holders`) among all N documents of the corpus. Discriminative stems are further boosted
by 1 + log2(1 + G); without this, the nearest examples would just share a topic. No term is pruned.

The example index is a single file read by every task, so texts are searched within their own
partitions. Out-of-vocabulary terms, which occur in no example, affect only a vector's norm. Their
number grows with the corpus, so their weights are looked up with a join.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log,
    rint,
    sqrt,
    transform,
    zeroifnull,
)

from lotflow.llm.batches import (
    to_list_array,
    rebatch_by_text_size,
    call_and_release_memory,
)
from lotflow.llm.block_max import DECIMALS, BlockMaxIndex, Vectors
from lotflow.llm.task_files import create_file, open_file
from lotflow.llm.terms import (
    BATCH_BYTES,
    RankedStems,
    count_document_frequencies,
    telling_stems,
)
from lotflow.operators.joins import lookup_join
from lotflow.operators.unions import union_merge_schemas
from lotflow.sources.filesystem import qualify_uri, join
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import (
    materialize,
    materialize_result,
    releasing_shuffles,
    create_scratch_folder,
)

# Search tasks also hold the index in memory, so they use smaller batches than term-counting tasks.
_SEARCH_BATCH_BYTES = BATCH_BYTES // 2
_SEARCH_RESULT_SCHEMA = (
    "doc_id long, nearest array<struct<doc_id: long, label: int, similarity: double>>, "
    "known_square double, others array<struct<term: long, count: long>>"
)


class Vocabulary(NamedTuple):
    """The examples' `terms` in ascending order, with their `weights` for a single occurrence."""

    stems: RankedStems
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, stems: RankedStems, idf_table: pa.Table) -> "Vocabulary":
        """Build a vocabulary from a table with one (`term`, `idf`) row per term."""
        terms, idf = (column.to_numpy() for column in idf_table.sort_by("term").columns)
        statistics = pd.Series(stems.statistics, stems.hashes(), float).reindex(
            terms, fill_value=0
        )
        return cls(stems, terms, idf * (1 + np.log2(1 + statistics.to_numpy())))

    def vectors(self, texts: pa.Array) -> tuple[Vectors, Vectors]:
        """Return in-vocabulary weights by term id, and out-of-vocabulary counts by term hash."""
        hashes, counts = self.stems.bags(texts)
        # Look up the hashes in sorted order for better CPU cache locality in the binary search.
        sort_order = np.argsort(hashes)
        term_ids = np.empty(len(hashes), np.int32)
        term_ids[sort_order] = np.searchsorted(self.terms, hashes[sort_order])
        is_known = (np.append(self.terms, 0)[term_ids] == hashes)[counts.terms]
        known = counts.keep(is_known)
        oov = counts.keep(~is_known)
        known_ids = term_ids[known.terms]
        weights = (1 + np.log(known.weights)) * self.weights[known_ids]
        return Vectors(known_ids, weights, known.lengths), oov._replace(
            terms=hashes[oov.terms]
        )


class IndexedExamples(NamedTuple):
    """The in-memory example index: `ids` in ascending order, their `labels` and their vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vocabulary: Vocabulary
    index: BlockMaxIndex

    @classmethod
    def of(cls, examples: pa.Table, vocabulary: Vocabulary) -> "IndexedExamples":
        """Build the index from (`doc_id`, `text`, `label`) rows, which must be sorted by id."""
        text_batches = (
            batch["text"]
            for batch in rebatch_by_text_size(examples.to_batches(), BATCH_BYTES)
        )
        vectors = Vectors.join(vocabulary.vectors(batch)[0] for batch in text_batches)
        norms = np.where(vectors.lengths > 0, np.sqrt(vectors.squares()), 1)
        index = BlockMaxIndex(vectors, len(vocabulary.terms), scales=1 / norms)
        return cls(
            examples["doc_id"].to_numpy(),
            examples["label"].to_numpy(),
            vocabulary,
            index,
        )

    @staticmethod
    def load(uri: str) -> "IndexedExamples":
        """Load an index written by `save`."""
        with open_file(uri) as source:
            return cloudpickle.load(io.BufferedReader(source))

    def save(self, uri: str) -> None:
        """Serialize the index with cloudpickle, so executors without the package can load it."""
        with create_file(uri) as output:
            cloudpickle.dump(self, output)

    def search(self, docs: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return `_SEARCH_RESULT_SCHEMA` rows. Similarities ignore out-of-vocabulary terms."""
        known, oov = self.vocabulary.vectors(docs["text"])
        row_indices, similarities, _ = self.index.nearest(known.normalised(), k)
        is_match = similarities > 0
        nearest = pa.StructArray.from_arrays(
            [
                self.ids[row_indices[is_match]],
                self.labels[row_indices[is_match]],
                similarities[is_match],
            ],
            ["doc_id", "label", "similarity"],
        )
        oov_counts = pa.StructArray.from_arrays(
            [oov.terms, oov.weights], ["term", "count"]
        )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "nearest": to_list_array(nearest, is_match.sum(axis=1)),
                "known_square": known.squares(),
                "others": to_list_array(oov_counts, oov.lengths),
            }
        )


@dataclass(frozen=True)
class ExampleSearch:
    """An example index stored at `uri`, with document frequencies over `n_docs` documents.

    Terms missing from `holders` default to a document frequency of 1.
    """

    uri: str
    holders: DataFrame
    n_docs: int

    @classmethod
    def build(cls, docs: DataFrame, examples: DataFrame) -> "ExampleSearch":
        """Count document frequencies in `docs` and index `examples`, which must fit in one task."""
        spark = docs.sparkSession
        stems = telling_stems(examples)
        with releasing_shuffles(spark):
            doc_frequencies = materialize(
                count_document_frequencies(docs, stems).filter(col("holders") > 1)
            )
        uri = qualify_uri(spark, join(create_scratch_folder(spark), "examples"))
        search = cls(uri, doc_frequencies, docs.count())
        term_idfs = search._with_idf(
            count_document_frequencies(examples, stems).select("term")
        )

        def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            vocabulary = Vocabulary.of(stems, table.select(["term", "idf"]).drop_null())
            table = (
                table.select(["doc_id", "text", "label"]).drop_null().sort_by("doc_id")
            )
            IndexedExamples.of(table, vocabulary).save(uri)
            return iter(())

        # Add a placeholder row of nulls so the task receives a batch even without examples.
        index_input = union_merge_schemas(
            [examples, term_idfs, spark.range(1)]
        ).repartition(1)
        index_input.mapInArrow(
            lambda batches: call_and_release_memory(build_index, batches), "id long"
        ).collect()
        return search

    def nearest(self, docs: DataFrame, k: int) -> DataFrame:
        """Return the `k` `nearest` examples with positive similarity per `doc_id`; ties break by id."""
        spark, uri = docs.sparkSession, self.uri

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            examples = IndexedExamples.load(uri)
            return (
                examples.search(batch, k)
                for batch in rebatch_by_text_size(batches, _SEARCH_BATCH_BYTES)
            )

        def compute() -> DataFrame:
            results = materialize(
                repartition_if_small(docs).mapInArrow(
                    search_partition, _SEARCH_RESULT_SCHEMA
                )
            )
            oov_terms = self._with_idf(results.select("doc_id", inline("others")))
            weight = (1 + log("count")) * col("idf")
            known_sq_norm = col("known_square")
            oov_sq_norms = oov_terms.groupBy("doc_id").agg(
                F.sum(weight**2).alias("other_square")
            )
            norm_ratio = sqrt(
                known_sq_norm / (known_sq_norm + zeroifnull("other_square"))
            )

            def rescale_similarity(example: Column) -> Column:
                similarity = (
                    rint(example["similarity"] * norm_ratio * 10**DECIMALS)
                    / 10**DECIMALS
                )
                return example.withField("similarity", similarity)

            joined = results.join(oov_sq_norms, "doc_id", "left")
            return joined.select(
                "doc_id", transform("nearest", rescale_similarity).alias("nearest")
            )

        with releasing_shuffles(spark):
            return materialize_result(spark, compute)

    def _with_idf(self, terms: DataFrame) -> DataFrame:
        idf = 1 + log((1 + self.n_docs) / (1 + coalesce("holders", lit(1))))
        return lookup_join(terms, self.holders, "term").select(
            *terms.columns, idf.alias("idf")
        )
