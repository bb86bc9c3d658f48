"""Bit-sliced Bloom signatures that give an upper bound on a term's frequency in each document.

Based on Goodwin et al., "BitFunnel: Revisiting Signatures for Search" (2017). A document's
signature is a Bloom filter of its terms. Signatures of equal width are stored transposed, as one
slice per bit with one position per document, so ANDing a term's slices tests all documents at once.

A term is inserted under a separate key for each frequency tier that its count exceeds. Bloom
filters have no false negatives, so the first missing tier is an upper bound on the count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotflow.llm.batches import mix_hashes

# A term is inserted once for each of these thresholds that its count exceeds.
TIERS = (0, 1, 2, 4, 8, 16)
_BITS_PER_KEY = 12
_SLICES_PER_KEY = 4
_MIN_WIDTH = 64


class TermFrequencies(NamedTuple):
    """Sparse term frequencies as parallel arrays of document index, term index and count."""

    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class Signatures(NamedTuple):
    """Per-document signature `widths`, and the bit `slices` concatenated in order of width."""

    widths: np.ndarray
    slices: bytes

    @classmethod
    def of(
        cls, bags: TermFrequencies, term_hashes: np.ndarray, n_docs: int
    ) -> "Signatures":
        """Build a signature per document, sized to the smallest power of two that fits its keys."""
        n_keys = np.bincount(bags.docs, np.searchsorted(TIERS, bags.counts), n_docs)
        widths = 1 << np.ceil(
            np.log2(np.maximum(n_keys * _BITS_PER_KEY, _MIN_WIDTH))
        ).astype(int)
        width_order = np.argsort(widths, kind="stable")
        bit_offsets = np.empty(n_docs, np.int64)
        bit_offsets[width_order] = np.cumsum(widths[width_order]) - widths[width_order]

        bits = np.zeros(widths.sum(), bool)
        for tier in TIERS:
            bags = TermFrequencies(*(column[bags.counts > tier] for column in bags))
            slice_indices = _compute_slice_indices(term_hashes[bags.terms], tier)
            bits[bit_offsets[bags.docs] + (slice_indices & (widths[bags.docs] - 1))] = (
                True
            )
        slices = []
        for width, docs in _group_by_width(widths):
            signatures = bits[bit_offsets[docs[0]] :][: len(docs) * width].reshape(
                -1, width
            )
            slices.append(np.packbits(signatures.T, axis=1).tobytes())
        return cls(widths, b"".join(slices))

    def ceilings(
        self, term_hashes: np.ndarray, lengths: np.ndarray
    ) -> Iterator[TermFrequencies]:
        """For each width, yield candidate document-term pairs with upper bounds on their counts.

        `lengths` are the document lengths in terms, which bound counts above the last tier.
        """
        probes = [_compute_slice_indices(term_hashes, tier) for tier in TIERS]
        caps = np.array([*TIERS, lengths.max()])
        remaining = np.frombuffer(self.slices, np.uint8)
        for width, docs in _group_by_width(self.widths):
            group_bytes, remaining = np.split(remaining, [width * -(-len(docs) // 8)])
            slices = group_bytes.reshape(width, -1)
            matches = [
                np.bitwise_and.reduce(slices[indices & (width - 1)])
                for indices in probes
            ]
            terms, byte_idx = np.nonzero(matches[0])
            cumulative_matches = np.bitwise_and.accumulate(
                [tier[terms, byte_idx] for tier in matches]
            )
            n_matched_tiers = np.unpackbits(cumulative_matches, axis=1).sum(
                axis=0, dtype=np.uint8
            )
            bit_idx = np.flatnonzero(n_matched_tiers)
            candidate_docs = docs[byte_idx[bit_idx // 8] * 8 + bit_idx % 8]
            max_counts = np.minimum(
                caps[n_matched_tiers[bit_idx]], lengths[candidate_docs]
            )
            yield TermFrequencies(candidate_docs, terms[bit_idx // 8], max_counts)


def _group_by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (width, np.flatnonzero(widths == width)) for width in np.unique(widths).tolist()
    )


def _compute_slice_indices(term_hashes: np.ndarray, tier: int) -> np.ndarray:
    """Compute a column of slice indices per term by double hashing. Callers mask them to a width."""
    keys = mix_hashes(mix_hashes(term_hashes + np.uint64(tier))).view(np.int64)
    return keys + np.arange(_SLICES_PER_KEY)[:, None] * (keys >> 32 | 1)
