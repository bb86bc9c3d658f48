"""Seed-and-extend matching that grows repeated windows into maximal exact repeats.

Positions are word offsets into the concatenated documents of a block. Source documents are stored
in other blocks, so their words are fetched in fixed-size pages.
"""

from typing import NamedTuple

import numpy as np

from lotflow.llm.batches import ranges

PAGE_WORDS = 16


class RepeatSpans(NamedTuple):
    """Word spans [`starts`, `ends`) that also occur in `sources`, at position + `shifts`."""

    starts: np.ndarray
    ends: np.ndarray
    sources: np.ndarray
    shifts: np.ndarray


class SourcePages(NamedTuple):
    """Pages to fetch from `sources`.

    `offsets` maps each seed's block positions to positions in the concatenated pages.
    """

    sources: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


class Seeds(NamedTuple):
    """Confirmed repeats (`known`) that may be extended within the bounds [`lows`, `highs`)."""

    known: RepeatSpans
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def chain(
        cls, windows: RepeatSpans, is_doc_start: np.ndarray, limits: np.ndarray
    ) -> "Seeds":
        """Merge consecutive `windows` that are also consecutive in the same source into seeds.

        A window's source is the earliest document containing it, and its entry in `limits` is an
        upper bound on where that source ends. Within that bound, a seed can extend only through
        adjacent windows whose source is no later than its own.
        """
        starts, ends, sources, shifts = windows
        adjacent = (starts == np.roll(starts, 1) + 1) & ~is_doc_start
        aligned = (
            adjacent & (sources == np.roll(sources, 1)) & (shifts == np.roll(shifts, 1))
        )
        first_idx = np.flatnonzero(~aligned)
        last_idx = np.flatnonzero(~np.roll(aligned, -1))
        spans = RepeatSpans(
            starts[first_idx], ends[last_idx], sources[first_idx], shifts[first_idx]
        )
        left = _find_run_starts(spans.sources, adjacent[first_idx])
        right = _find_run_starts(
            spans.sources[::-1], np.roll(adjacent[first_idx], -1)[::-1]
        )[::-1]
        lows = np.maximum(spans.starts[left], -spans.shifts)
        highs = np.minimum(spans.ends[::-1][right], limits[last_idx])
        return cls(spans, lows, highs)

    def pages(self) -> SourcePages:
        """Return the distinct pages needed to extend the seeds, sorted by source and page number."""
        spans = self.known
        sources, source_codes = np.unique(spans.sources, return_inverse=True)
        first_page = (self.lows + spans.shifts) // PAGE_WORDS
        last_page = (self.highs + spans.shifts - 1) // PAGE_WORDS
        start_keys = source_codes << 32 | first_page
        end_keys = source_codes << 32 | last_page + 1
        extendable = np.flatnonzero(
            (self.lows < spans.starts) | (self.highs > spans.ends)
        )
        order = extendable[np.argsort(start_keys[extendable])]
        running_max_end = np.maximum.accumulate(end_keys[order])
        disjoint_starts = np.maximum(
            start_keys[order], np.append(0, running_max_end)[:-1]
        )
        page_keys = ranges(disjoint_starts, running_max_end - disjoint_starts)
        offsets = (
            np.searchsorted(page_keys, start_keys) - first_page
        ) * PAGE_WORDS + spans.shifts
        return SourcePages(sources[page_keys >> 32], page_keys & 0xFFFFFFFF, offsets)

    def extend(self, words: np.ndarray, page_words: np.ndarray) -> RepeatSpans:
        """Extend each seed in both directions while the block's `words` match `page_words`.

        `page_words` holds the concatenated words fetched for `pages()`. The returned spans cover
        all seeds, and none is contained in another.
        """
        starts, ends, seed_indices = [], [], []
        seed_rows = np.column_stack(
            [*self.known[:2], self.lows, self.highs, self.pages().offsets]
        )
        for seed_idx, (start, end, low, high, offset) in enumerate(seed_rows.tolist()):
            if ends and end <= ends[-1]:
                continue
            if low < start:
                left_context = page_words[low + offset : start + offset]
                start -= _common_prefix_length(
                    words[low:start][::-1], left_context[::-1]
                )
            if end < high:
                end += _common_prefix_length(
                    words[end:high], page_words[end + offset : high + offset]
                )
            while starts and start <= starts[-1]:
                del starts[-1], ends[-1], seed_indices[-1]
            starts.append(start)
            ends.append(end)
            seed_indices.append(seed_idx)
        starts, ends, seed_indices = np.array([starts, ends, seed_indices], np.int64)
        return RepeatSpans(
            starts,
            ends,
            self.known.sources[seed_indices],
            self.known.shifts[seed_indices],
        )


def _find_run_starts(sources: np.ndarray, is_adjacent: np.ndarray) -> np.ndarray:
    """For each seed, find the start of the contiguous run ending at it that has no later source."""
    sources = sources.tolist()
    is_adjacent = is_adjacent.tolist()
    run_starts = []
    for start, source in enumerate(sources):
        while is_adjacent[start] and sources[start - 1] <= source:
            start = run_starts[start - 1]
        run_starts.append(start)
    return np.array(run_starts, np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, using exponential search to stop soon after a mismatch."""
    size = PAGE_WORDS
    while not (mismatches := left[:size] != right[:size]).any():
        if size >= len(left):
            return len(left)
        size *= 4
    return int(mismatches.argmax())
