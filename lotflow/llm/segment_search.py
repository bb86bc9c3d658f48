"""Task-level logic for one segment of a signature index: building it and ranking its documents."""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotflow.llm.batches import (
    Words,
    lengths_to_offsets,
    split_by_weight,
    to_list_array,
    ranges,
)
from lotflow.llm.signatures import TermFrequencies, Signatures

SEGMENT_COLUMNS = (
    "doc_ids array<long>, lengths array<long>, widths array<long>, slices binary, "
    "terms array<string>, holders array<int>, bag_sizes array<long>, bags binary"
)

# Every non-alphanumeric ASCII character is a term delimiter.
_DELIMITERS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _DELIMITERS + string.ascii_uppercase.encode(),
    b" " * len(_DELIMITERS) + string.ascii_lowercase.encode(),
)
# Number of (query, document, term) triples processed per chunk.
_MAX_TRIPLES = 1 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    The corpus has `n_terms` terms in `n_docs` documents. `k1` is in tenths, `b` in percent.
    """

    n_docs: int
    n_terms: int
    k1: int
    b: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the half-saturation term frequency for each document length, in thousandths."""
        length_ratios = lengths.astype(object) * (self.b * self.n_docs) // self.n_terms
        return self.k1 * (100 - self.b + length_ratios.astype(np.int64))

    @staticmethod
    def effect(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths. Non-decreasing in `counts`."""
        return 10**9 * counts // (1000 * counts + damping)


class Segment(NamedTuple):
    """Signatures and term frequencies (sorted by document and term) of non-empty documents."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    signatures: Signatures
    terms: pa.Array
    bags: TermFrequencies

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> "Segment":
        """Build a segment from a batch with `doc_id` and `text` columns."""
        words = Words.split(_normalize_texts(docs["text"]))
        has_terms = words.lengths > 0
        words = words._replace(lengths=words.lengths[has_terms])
        doc_term_keys, counts = np.unique(
            words.owners() << 32 | words.codes, return_counts=True
        )
        term_freqs = TermFrequencies(
            doc_term_keys >> 32, doc_term_keys & 0xFFFFFFFF, counts
        )
        signatures = Signatures.of(
            term_freqs, words.distinct_hashes(), len(words.lengths)
        )
        doc_ids = docs["doc_id"].to_numpy()[has_terms]
        return cls(
            doc_ids,
            words.lengths,
            signatures,
            words.distinct.cast(pa.string()),
            term_freqs,
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize the segment to a single row with the `SEGMENT_COLUMNS` schema."""

        def wrap_in_list(values: np.ndarray | pa.Array) -> pa.Array:
            return to_list_array(values, np.array([len(values)]))

        doc_freqs = np.bincount(self.bags.terms, minlength=len(self.terms))
        return pa.record_batch(
            {
                "doc_ids": wrap_in_list(self.doc_ids),
                "lengths": wrap_in_list(self.lengths),
                "widths": wrap_in_list(self.signatures.widths),
                "slices": [self.signatures.slices],
                "terms": wrap_in_list(self.terms),
                "holders": wrap_in_list(doc_freqs.astype(np.int32)),
                "bag_sizes": wrap_in_list(np.bincount(self.bags.docs)),
                "bags": [np.array(self.bags[1:], "<u4").tobytes()],
            }
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Segment":
        """Deserialize a segment from a row produced by `as_row`."""
        doc_ids, lengths, widths, bag_sizes = (
            row[name].values.to_numpy()
            for name in ("doc_ids", "lengths", "widths", "bag_sizes")
        )
        entries = (
            np.frombuffer(row["bags"].as_buffer(), "<u4")
            .reshape(2, -1)
            .astype(np.int64)
        )
        term_freqs = TermFrequencies(
            np.repeat(np.arange(len(doc_ids)), bag_sizes), *entries
        )
        signatures = Signatures(widths, row["slices"].as_py())
        return cls(doc_ids, lengths, signatures, row["terms"].values, term_freqs)


class TopKRanker:
    """Maintains the running top `k` documents for each query across searched segments."""

    def __init__(self, queries: pa.Table, bm25: Bm25, k: int):
        """`queries` has a row (`query`, `term`, `weight`) per distinct term, sorted by query."""
        self._numbers, query_lengths = np.unique(
            queries["query"].to_numpy(), return_counts=True
        )
        encoded = queries["term"].combine_chunks().dictionary_encode()
        self._terms = Words(
            encoded.dictionary, encoded.indices.to_numpy(), query_lengths
        )
        self._hashes = self._terms.distinct_hashes()
        self._weights = queries["weight"].to_numpy()
        self._bm25 = bm25
        self._k = k
        # Empty slots have score 0 and the minimum id, so only a positive score can replace them.
        self._scores = np.zeros((len(query_lengths), k), np.int64)
        self._ids = np.full((len(query_lengths), k), np.iinfo(np.int64).min)

    def search(self, segment: Segment) -> int:
        """Update the top k from a segment and return the number of query-document pairs rescored.

        Each query's highest upper bounds are rescored first to raise the pruning threshold.
        """
        damping = self._bm25.damping(segment.lengths)
        bounds = self._upper_bounds(segment, damping)
        n_rescored = 0
        kth = max(bounds.shape[1] - self._k, 0)
        is_top_bound = bounds >= np.partition(bounds, kth)[:, kth, None]
        local_terms = (
            pc.index_in(self._terms.distinct, segment.terms).fill_null(-1).to_numpy()
        )
        for pass_mask in (is_top_bound, ~is_top_bound):
            is_candidate = self._beats_last(
                np.arange(len(bounds))[:, None], bounds, segment.doc_ids
            )
            queries, docs = np.nonzero(pass_mask & is_candidate)
            scores = self._exact_scores(
                segment.bags, local_terms, damping, queries, docs
            )
            self._admit(queries, scores, segment.doc_ids[docs])
            n_rescored += len(docs)
        return n_rescored

    def hits(self) -> pa.RecordBatch:
        """Return one row (`query`, `doc_id`, `score`) per filled top-k slot."""
        is_filled = self._scores > 0
        queries = np.repeat(self._numbers, is_filled.sum(axis=1))
        return pa.record_batch(
            {
                "query": queries,
                "doc_id": self._ids[is_filled],
                "score": self._scores[is_filled],
            }
        )

    def _upper_bounds(self, segment: Segment, damping: np.ndarray) -> np.ndarray:
        """Compute an upper bound on each query-document score from the signature slices."""
        query_freqs = np.bincount(self._terms.codes)
        term_order = np.argsort(self._terms.codes)
        term_offsets = lengths_to_offsets(query_freqs)
        n_docs = len(segment.doc_ids)
        row_offsets = self._terms.owners()[term_order] * n_docs
        weights = self._weights[term_order]
        bounds = np.zeros(len(self._numbers) * n_docs, np.int64)
        for docs, terms, max_counts in segment.signatures.ceilings(
            self._hashes, segment.lengths
        ):
            tf_scores = Bm25.effect(max_counts, damping[docs])
            for chunk in split_by_weight(query_freqs[terms], _MAX_TRIPLES):
                repeats = query_freqs[terms[chunk]]
                entries = ranges(term_offsets[terms[chunk]], repeats)
                flat_idx = row_offsets[entries] + np.repeat(docs[chunk], repeats)
                np.add.at(
                    bounds,
                    flat_idx,
                    weights[entries] * np.repeat(tf_scores[chunk], repeats),
                )
        return bounds.reshape(-1, n_docs)

    def _exact_scores(
        self,
        term_freqs: TermFrequencies,
        local_terms: np.ndarray,
        damping: np.ndarray,
        queries: np.ndarray,
        docs: np.ndarray,
    ) -> np.ndarray:
        """Score each query-document pair using the document's exact term frequencies."""
        keys = term_freqs.docs << 32 | term_freqs.terms
        offsets = lengths_to_offsets(self._terms.lengths)
        query_lengths = self._terms.lengths[queries]
        scores = np.zeros(len(queries), np.int64)
        for chunk in split_by_weight(query_lengths, _MAX_TRIPLES):
            entries = ranges(offsets[queries[chunk]], query_lengths[chunk])
            doc_idx = np.repeat(docs[chunk], query_lengths[chunk])
            lookup_keys = doc_idx << 32 | local_terms[self._terms.codes[entries]]
            idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            tf_scores = Bm25.effect(term_freqs.counts[idx], damping[doc_idx]) * (
                keys[idx] == lookup_keys
            )
            starts = lengths_to_offsets(query_lengths[chunk])[:-1]
            scores[chunk] = np.add.reduceat(self._weights[entries] * tf_scores, starts)
        return scores

    def _beats_last(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self._scores[queries, -1]
        kth_id = self._ids[queries, -1]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def _admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        qualifies = self._beats_last(queries, scores, ids)
        queries = np.append(
            np.repeat(np.arange(len(self._numbers)), self._k), queries[qualifies]
        )
        scores = np.append(self._scores, scores[qualifies])
        ids = np.append(self._ids, ids[qualifies])
        slots = lengths_to_offsets(np.bincount(queries))[:-1, None] + np.arange(self._k)
        top_k_idx = np.lexsort((ids, -scores, queries))[slots]
        self._scores, self._ids = scores[top_k_idx], ids[top_k_idx]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and replace delimiters with spaces.

    Translating bytewise is safe because multi-byte UTF-8 characters contain no ASCII bytes.
    """
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE)),
    ]
    return pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
