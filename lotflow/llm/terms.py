"""Bag-of-words counts over all words of a text, and selection of class-discriminative stems.

A word is a lowercased run of letters and digits. Its stems are its proper prefixes of three to
seven letters, which group inflected forms in any language. A word with a discriminative stem is
counted under that stem. Any other word is its own term. Terms are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, when

from lotflow.llm.batches import (
    Words,
    lengths_to_offsets,
    hash_words,
    ranges,
    rebatch_by_text_size,
)
from lotflow.llm.block_max import Vectors
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import materialize, scratch_scope

STEM_LENGTHS = range(3, 8)
BATCH_BYTES = 4 << 20
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


class TermCounts(NamedTuple):
    """Per-text term `counts`, where each term id is an index into `hashes`."""

    hashes: np.ndarray
    counts: Vectors


class RankedStems(NamedTuple):
    """Whole words and stems (ending in `*`), sorted by descending likelihood-ratio `statistics`."""

    names: list[str]
    statistics: list[float]

    def hashes(self) -> np.ndarray:
        """Return the term hash of each stem."""
        return hash_words(pa.array(self.names, pa.string())).view(np.int64)

    def bags(self, texts: pa.Array) -> TermCounts:
        """Count the words of each text, mapping each word to its highest-ranked stem, if any."""
        chunks, words, chunk_idx = _tokenize_distinct_chunks(texts)
        terms = hash_words(words).view(np.int64)
        names = pa.array(self.names, pa.string())
        is_candidate = pc.is_in(_shortest_stem(words), _shortest_stem(names)).to_numpy(
            zero_copy_only=False
        )
        forms, word_idx = _with_stems(
            words.filter(is_candidate), np.flatnonzero(is_candidate)
        )
        best_rank = np.full(len(words), len(names))
        np.minimum.at(
            best_rank,
            word_idx,
            pc.index_in(forms, names).fill_null(len(names)).to_numpy(),
        )
        terms[best_rank < len(names)] = self.hashes()[best_rank[best_rank < len(names)]]
        term_ids, hashes = pd.factorize(terms)
        return TermCounts(hashes, _build_count_vectors(chunks, chunk_idx, term_ids))


@scratch_scope()
def telling_stems(examples: DataFrame) -> RankedStems:
    """Select the words and stems in the examples' `text` that predict their `label` of 0 or 1.

    A candidate is selected if its likelihood-ratio statistic G exceeds twice the log of the number
    of candidates. That is roughly the maximum expected by chance, assuming no duplicate examples.
    """

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            chunks, words, chunk_idx = _tokenize_distinct_chunks(batch["text"])
            forms, chunk_idx = _with_stems(words, chunk_idx)
            encoded = forms.dictionary_encode()
            names = encoded.dictionary
            vectors = _build_count_vectors(
                chunks, chunk_idx, encoded.indices.to_numpy()
            )
            is_positive = batch["label"].to_numpy()[vectors.owners()] == 1
            yield pa.record_batch(
                {
                    "name": names,
                    "ones": np.bincount(
                        vectors.terms[is_positive], minlength=len(names)
                    ),
                    "zeros": np.bincount(
                        vectors.terms[~is_positive], minlength=len(names)
                    ),
                }
            )

    partial_counts = repartition_if_small(examples).mapInArrow(
        count_by_label, "name string, ones long, zeros long"
    )
    totals = materialize(
        partial_counts.groupBy("name").agg(
            F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
        )
    )
    class_sizes = dict(examples.groupBy("label").count().collect())
    n_pos, n_neg = col("ones"), col("zeros")
    total_pos = lit(class_sizes.get(1, 0))
    total_neg = lit(class_sizes.get(0, 0))
    split_loglik = _log_likelihood(n_pos, n_neg) + _log_likelihood(
        total_pos - n_pos, total_neg - n_neg
    )
    g_stat = F.round(2 * (split_loglik - _log_likelihood(total_pos, total_neg)), 6)
    significant = (
        totals.filter(g_stat > 2 * math.log(max(totals.count(), 2)))
        .select("name", g_stat)
        .collect()
    )
    return _prune_redundant_stems(dict(significant))


def count_document_frequencies(docs: DataFrame, stems: RankedStems) -> DataFrame:
    """Return each `term` with its document frequency (`holders`), pre-aggregated per batch."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            hashes, counts = stems.bags(batch["text"])
            yield pa.record_batch(
                {"term": hashes, "holders": np.bincount(counts.terms)}
            )

    partial_counts = repartition_if_small(docs.select("text")).mapInArrow(
        count_terms, "term long, holders long"
    )
    return partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))


def _prune_redundant_stems(statistics: dict[str, float]) -> RankedStems:
    """Rank the stems, dropping any that is outranked by a longer stem or word it is a prefix of."""

    def rank_key(name: str) -> tuple:
        return statistics.get(name, 0), name.endswith("*"), name

    pairs = (
        (f"{name[:length]}*", name) for name in statistics for length in STEM_LENGTHS
    )
    redundant = {stem for stem, name in pairs if rank_key(stem) < rank_key(name)}
    names = sorted(statistics.keys() - redundant, key=rank_key, reverse=True)
    return RankedStems(names, [statistics[name] for name in names])


def _log_likelihood(n_pos: Column, n_neg: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts under their empirical rates."""
    parts = (
        when(n > 0, n * log(n / (n_pos + n_neg))).otherwise(0.0) for n in (n_pos, n_neg)
    )
    return sum(parts)


def _tokenize_distinct_chunks(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Split texts into whitespace-delimited chunks and tokenize each distinct chunk.

    Returns the chunks, the words, and the index of the distinct chunk that each word came from.
    """
    chunks = Words.split(texts)
    lowercased = pc.utf8_lower(chunks.distinct.cast(pa.string()))
    tokens = pc.split_pattern_regex(lowercased, _WORD_SEPARATOR_PATTERN)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    chunk_idx = pc.list_parent_indices(tokens).to_numpy()
    return chunks, tokens.flatten().filter(is_word), chunk_idx[is_word]


def _build_count_vectors(
    chunks: Words, chunk_idx: np.ndarray, term_ids: np.ndarray
) -> Vectors:
    """Build per-text term count vectors, where chunk `chunk_idx[i]` contains term `term_ids[i]`."""
    terms_per_chunk = np.bincount(chunk_idx, minlength=len(chunks.distinct))
    lengths = terms_per_chunk[chunks.codes]
    terms = term_ids[np.argsort(chunk_idx)][
        ranges(lengths_to_offsets(terms_per_chunk)[chunks.codes], lengths)
    ]
    doc_term_keys = np.repeat(chunks.owners(), lengths) << 32 | terms
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    sizes = np.bincount(doc_term_keys >> 32, minlength=len(chunks.lengths))
    return Vectors(doc_term_keys & 0xFFFFFFFF, counts, sizes)


def _shortest_stem(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, STEM_LENGTHS[0])


def _with_stems(words: pa.Array, parent_idx: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the words followed by their stems, along with the parent index of each."""
    word_lengths = pc.utf8_length(words).to_numpy()
    forms, form_parents = [words], [parent_idx]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(word_lengths > length), 0, length)
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
        form_parents.append(parent_idx[word_lengths > length])
    return pa.concat_arrays(forms), np.concatenate(form_parents)
