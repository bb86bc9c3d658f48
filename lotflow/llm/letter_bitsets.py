"""Find words at edit distance 1, comparing 64 at a time with a bit-sliced index.

For each position and letter, a bitset records which words have that letter at that position. A
query word is scanned once from left to right while tracking two kinds of candidate sets: words that
match exactly so far, and words that match with one edit. An insertion or deletion shifts the rest
of a word by one, so those sets continue with the bitsets of the next or previous position.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lotflow.llm.batches import lengths_to_offsets, split_by_weight, ranges

_BITS_PER_LANE = 64
# Number of (query word, 64-bit candidate lane) pairs processed per chunk.
_LANES = 1 << 16
_ONE = np.uint64(1)


class WordMatches(NamedTuple):
    """The match count for each word, and the index of its first match if it has any."""

    counts: np.ndarray
    firsts: np.ndarray


class LetterBitsets:
    """A bit-sliced index of words with at most `span` + 1 letters.

    The end of a word is indexed as an additional letter.
    """

    def __init__(self, words: pa.Array, span: int):
        positions = np.arange(span + 2)
        code_points = np.array(words.to_pylist(), f"U{len(positions)}").view(np.uint32)
        is_letter = positions < pc.utf8_length(words).to_numpy()[:, None]
        codes, alphabet = pd.factorize(code_points + is_letter.reshape(-1))
        self._span = span
        self._size = -(-len(words) // _BITS_PER_LANE)
        # Start offset of the letter's bitset, indexed by position and word.
        self._starts = (
            np.ascontiguousarray(codes.reshape(len(words), -1).T) * self._size
        )
        self._bitsets = [self._pack(offsets, len(alphabet)) for offsets in self._starts]

    def near_words(
        self, bucket_sizes: np.ndarray, is_longer: np.ndarray
    ) -> WordMatches:
        """Find each word's matches within its bucket.

        A bucket is a contiguous range of words with two consecutive lengths. Two words match if
        their edit distance is 1 and they first differ before position `span`. Pairs in which both
        words have the longer length are skipped.
        """
        ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        starts = ends - np.repeat(bucket_sizes, bucket_sizes)
        lane_counts = (ends - 1) // _BITS_PER_LANE - starts // _BITS_PER_LANE + 1
        shorter_mask = self._pack(is_longer * self._size, 2)
        result = WordMatches(
            np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        )
        for chunk in split_by_weight(lane_counts, _LANES):
            word_ids = np.repeat(np.arange(chunk.start, chunk.stop), lane_counts[chunk])
            lane_ids = ranges(starts[chunk] // _BITS_PER_LANE, lane_counts[chunk])
            bit_offsets = lane_ids * _BITS_PER_LANE
            candidates = _low_bit_masks(ends[word_ids] - bit_offsets) & ~_low_bit_masks(
                starts[word_ids] - bit_offsets
            )
            candidates = np.where(
                is_longer[word_ids], candidates & shorter_mask[lane_ids], candidates
            )
            matches = self._one_off(word_ids, lane_ids, candidates)
            first_match = np.where(
                matches > 0,
                bit_offsets + np.bitwise_count(~matches & (matches - _ONE)),
                len(ends),
            )
            offsets = lengths_to_offsets(lane_counts[chunk])[:-1]
            result.counts[chunk] = np.add.reduceat(
                np.bitwise_count(matches), offsets, dtype=np.int64
            )
            result.firsts[chunk] = np.minimum.reduceat(first_match, offsets)
        return result

    def _one_off(
        self, word_ids: np.ndarray, lane_ids: np.ndarray, exact: np.ndarray
    ) -> np.ndarray:
        """Return, per (word, lane) pair, a bitmask of the candidates in `exact` one edit away."""
        substituted = inserted = deleted = np.zeros_like(exact)
        for position in range(self._span + 1):
            bitset_idx = self._starts[position][word_ids] + lane_ids
            prev_bits, curr_bits, next_bits = (
                self._bitsets[position + shift][bitset_idx] for shift in (-1, 0, 1)
            )
            first_mismatch = (
                exact & ~curr_bits if position < self._span else np.uint64(0)
            )
            substituted = substituted & curr_bits | first_mismatch
            inserted = (inserted | first_mismatch) & next_bits
            deleted = deleted & prev_bits | first_mismatch
            exact = exact & curr_bits
        return substituted | inserted | deleted

    def _pack(self, offsets: np.ndarray, n_bitsets: int) -> np.ndarray:
        """Build `n_bitsets` concatenated bitsets, setting each word's bit in the one at its offset."""
        word_ids = np.arange(len(offsets))
        bitsets = np.zeros(n_bitsets * self._size, np.uint64)
        np.add.at(
            bitsets,
            offsets + word_ids // _BITS_PER_LANE,
            _ONE << (word_ids % _BITS_PER_LANE).astype(np.uint64),
        )
        return bitsets


def _low_bit_masks(bit_counts: np.ndarray) -> np.ndarray:
    masks = np.array(
        [(1 << n_bits) - 1 for n_bits in range(_BITS_PER_LANE + 1)], np.uint64
    )
    return masks.take(bit_counts, mode="clip")
