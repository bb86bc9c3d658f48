"""Remove substrings that already occur in an earlier document, using fixed-block anchors.

Each document is split into non-overlapping anchors of half a window, so any window-length passage
contains a complete anchor. Anchors are indexed by hash and probed with the n-gram at every position
of every document. Only hits are extended, in two steps, which avoids pairing up all documents that
share a common passage. First, a hit is expanded to every full window that may occur in another
document, and the earliest occurrence of each window is looked up. The match is then extended along
that source document for as long as the words are equal.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotflow.llm.batches import (
    Words,
    lengths_to_offsets,
    to_list_array,
    hash_ngrams,
    mix_hashes,
)
from lotflow.llm.blocks import Blocks, Exchange, sum_by_key
from lotflow.llm.corpus import documents
from lotflow.llm.extension import PAGE_WORDS, RepeatSpans, Seeds

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long, source_start: long>>, "
    "kept_text string"
)
# Probe keys can be short because a hash collision only costs a failed extension.
_PROBE_DTYPE = [("key", "<u4"), ("is_anchor", "?"), ("documents", "u1")]
# Probe outcomes: in one document only, in several documents, or in several and also an anchor.
_LONE, _SHARED, _HIT = range(3)
# Location of a window. Its document ends fewer than 2 ** `rest_bits` words after `start`.
_LOCATION_DTYPE = [("doc_id", "<i8"), ("start", "<i4"), ("rest_bits", "u1")]
_WINDOW_DTYPE = [("key", "<u8"), *_LOCATION_DTYPE]
_PAGE_CONTENT_DTYPE = [("is_offer", "?"), ("words", "<u4", PAGE_WORDS)]
_PAGE_DTYPE = [("doc_id", "<i8"), ("number", "<i4"), *_PAGE_CONTENT_DTYPE]
_SEED_DTYPE = [(name, "<i8") for name in (*RepeatSpans._fields, "lows", "highs")]


def remove_duplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization: windows by fingerprints
    of more than 64 bits, and the remaining words of a repeat by 32-bit hashes. Windows are matched
    against the original input, and repeats within a single document are ignored.

    Returns, per document, `n_words`, `n_removed`, `kept_text` (the remaining words joined by single
    spaces) and the `repeats` covering the removed words. Each repeat has a zero-based `start` and a
    `length` in words, and is a maximal match at `source_start` in the document `source_id`.
    Repeats may overlap, but none is contained in another.

    Nothing is removed from null, empty or short texts, and long texts are never truncated. Among
    identical texts, the one with the smallest id is kept intact. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    exchanges = [
        Exchange(partial(_probe, window), _PROBE_DTYPE, _find_hits, "u1"),
        Exchange(
            partial(_fingerprint_windows, window),
            _WINDOW_DTYPE,
            _find_first_occurrences,
            _LOCATION_DTYPE,
        ),
        Exchange(
            partial(_exchange_pages, window),
            _PAGE_DTYPE,
            _serve_page_requests,
            _PAGE_CONTENT_DTYPE,
            note=_SEED_DTYPE,
        ),
    ]
    return Blocks.deal(documents(docs)).run(
        exchanges, _remove_repeat_spans, _RESULT_SCHEMA
    )


class _Probes(NamedTuple):
    """The anchor-length n-grams of a block, with their end positions and hash keys."""

    words: Words
    hashes: np.ndarray
    positions: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    key_numbers: np.ndarray


def _anchor_length(window: int) -> int:
    return (window + 1) // 2


def _build_probes(window: int, docs: pa.Table) -> _Probes:
    words = Words.split(docs["text"])
    hashes = words.hashes()
    positions = words.positions()
    anchor_length = _anchor_length(window)
    ends = np.flatnonzero(positions >= anchor_length - 1)
    ngram_hashes = hash_ngrams(hashes, words.lengths, anchor_length)[ends]
    return _Probes(
        words, hashes, positions, ends, *np.unique(ngram_hashes, return_inverse=True)
    )


def _probe(window: int, docs: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Emit the block's distinct n-grams with an anchor flag and a document count capped at 2."""
    probes = _build_probes(window, docs)
    is_anchor = np.zeros(len(probes.keys), bool)
    is_aligned = (probes.positions[probes.ends] + 1) % _anchor_length(window) == 0
    is_anchor[probes.key_numbers[is_aligned]] = True

    doc_idx = probes.words.owners()[probes.ends]
    any_doc_by_key = np.empty(len(probes.keys), np.int64)
    any_doc_by_key[probes.key_numbers] = doc_idx
    doc_counts = np.ones(len(probes.keys), np.uint8)
    doc_counts[probes.key_numbers[doc_idx != any_doc_by_key[probes.key_numbers]]] = 2
    return probes.keys, [probes.keys.astype(np.uint32), is_anchor, doc_counts]


def _find_hits(probes: np.ndarray) -> np.ndarray:
    """Classify probes. A hit is an anchor that also occurs in another document, at any position."""
    anchor_counts, doc_counts = sum_by_key(
        probes["key"], probes["is_anchor"], probes["documents"]
    )
    return np.select([doc_counts < 2, anchor_counts == 0], [_LONE, _SHARED], _HIT)


def _expand_hits_to_windows(
    window: int, probes: _Probes, hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last word index and hash of each full window with a hit and only shared probes."""
    size = len(probes.hashes)
    span = window - _anchor_length(window) + 1
    hit_ends, unique_ends = (
        probes.ends[hits[probes.key_numbers] == kind] for kind in (_HIT, _LONE)
    )
    has_hit, has_unique = (
        _coverage_mask(ends, ends + span, size) for ends in (hit_ends, unique_ends)
    )
    ends = np.flatnonzero(has_hit & ~has_unique & (probes.positions >= window - 1))
    return ends, hash_ngrams(probes.hashes, probes.words.lengths, window)[ends]


def _fingerprint_windows(
    window: int, docs: pa.Table, hits: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Emit each distinct candidate window with a second hash and its first location in the block."""
    probes = _build_probes(window, docs)
    ends, window_hashes = _expand_hits_to_windows(window, probes, hits)
    partition_keys, first_idx = np.unique(window_hashes, return_index=True)
    words, ends = probes.words, ends[first_idx]
    keys = hash_ngrams(probes.hashes.byteswap(), words.lengths, window)[ends]
    doc_idx = words.owners()[ends]
    starts = probes.positions[ends] - window + 1
    rest_bits = np.frexp(words.lengths[doc_idx] - starts)[1]
    return partition_keys, [keys, docs["doc_id"].to_numpy()[doc_idx], starts, rest_bits]


def _find_first_occurrences(windows: np.ndarray) -> np.ndarray:
    group_ids = pd.factorize(windows["key"])[0]
    earliest_idx = pd.Series(windows["doc_id"]).groupby(group_ids).idxmin().to_numpy()
    return windows.take(earliest_idx[group_ids])[[name for name, _ in _LOCATION_DTYPE]]


def _word_fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Truncate word hashes to 32 bits, reserving 0 for words that are absent or not published."""
    return np.maximum(hashes.astype(np.uint32), 1)


def _page_partition_keys(doc_ids: np.ndarray, page_numbers: np.ndarray) -> np.ndarray:
    return mix_hashes(
        mix_hashes(doc_ids.astype(np.uint64)) + page_numbers.astype(np.uint64)
    )


def _exchange_pages(
    window: int, docs: pa.Table, hits: np.ndarray, earliest: np.ndarray
) -> tuple:
    """Record the block's seeds, request their source pages, and publish its own source pages."""
    probes = _build_probes(window, docs)
    doc_idx = probes.words.owners()
    block_ids = docs["doc_id"].to_numpy()
    positions = probes.positions
    ends, window_hashes = _expand_hits_to_windows(window, probes, hits)
    starts = ends - window + 1
    sources = earliest.take(np.unique(window_hashes, return_inverse=True)[1])
    is_duplicate = sources["doc_id"] < block_ids[doc_idx[starts]]
    dup_starts = starts[is_duplicate]
    sources = sources[is_duplicate]
    windows = RepeatSpans(
        dup_starts,
        dup_starts + window,
        sources["doc_id"],
        sources["start"] - dup_starts,
    )
    seeds = Seeds.chain(
        windows,
        positions[dup_starts] == 0,
        dup_starts + (np.int64(1) << sources["rest_bits"]),
    )

    # Repeats consist of candidate windows, so a source only publishes the words inside those.
    published_starts = starts[np.isin(doc_idx[starts], doc_idx[starts[~is_duplicate]])]
    published_idx = np.flatnonzero(
        _coverage_mask(published_starts, published_starts + window, len(doc_idx))
    )
    page_offsets = positions[published_idx] % PAGE_WORDS
    page_starts, page_idx = np.unique(published_idx - page_offsets, return_inverse=True)

    requested = seeds.pages()
    doc_ids = np.append(block_ids[doc_idx[page_starts]], requested.sources)
    page_numbers = np.append(positions[page_starts] // PAGE_WORDS, requested.numbers)
    words = np.zeros((len(page_numbers), PAGE_WORDS), np.uint32)
    words[page_idx, page_offsets] = _word_fingerprints(probes.hashes[published_idx])
    order = np.argsort(
        partition_keys := _page_partition_keys(doc_ids, page_numbers), kind="stable"
    )
    seed_records = np.rec.fromarrays(
        [*seeds.known, seeds.lows, seeds.highs], dtype=_SEED_DTYPE
    )
    return (
        partition_keys[order],
        [doc_ids[order], page_numbers[order], order < len(page_starts), words[order]],
        seed_records,
    )


def _serve_page_requests(pages: np.ndarray) -> np.ndarray:
    """Return the words of each requested page, with 0 for words that were not published."""
    keys = pd.DataFrame({name: pages[name] for name in ("doc_id", "number")})
    group_ids = keys.groupby(["doc_id", "number"]).ngroup().to_numpy()
    is_offer = pages["is_offer"]
    published = np.zeros_like(pages["words"])
    published[group_ids[is_offer]] = pages["words"][is_offer]
    return np.rec.fromarrays(
        [is_offer, published[group_ids] * ~is_offer[:, None]], dtype=_PAGE_CONTENT_DTYPE
    )


def _remove_repeat_spans(
    docs: pa.Table, notes: np.ndarray, handed: np.ndarray
) -> pa.Table:
    *span_fields, lows, highs = (notes[name] for name, _ in _SEED_DTYPE)
    seeds = Seeds(RepeatSpans(*span_fields), lows, highs)
    words = Words.split(docs["text"])
    requested = seeds.pages()
    doc_offsets = lengths_to_offsets(words.lengths)
    request_order = np.argsort(
        _page_partition_keys(requested.sources, requested.numbers), kind="stable"
    )
    source_pages = handed["words"][~handed["is_offer"]][np.argsort(request_order)]
    starts, ends, sources, shifts = seeds.extend(
        _word_fingerprints(words.hashes()), source_pages.reshape(-1)
    )

    is_removed = _coverage_mask(starts, ends, len(words.codes))
    doc_idx = words.owners()[starts]
    n_removed = np.diff(lengths_to_offsets(is_removed)[doc_offsets])
    repeats = pa.StructArray.from_arrays(
        [starts - doc_offsets[doc_idx], ends - starts, sources, starts + shifts],
        ["start", "length", "source_id", "source_start"],
    )
    kept_words = words.distinct.cast(pa.string()).take(words.codes[~is_removed])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.lengths,
            "n_removed": n_removed,
            "repeats": to_list_array(
                repeats, np.bincount(doc_idx, minlength=len(docs))
            ),
            "kept_text": pc.binary_join(
                to_list_array(kept_words, words.lengths - n_removed), " "
            ),
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mark which of `size` positions fall in any range. No two ranges may share a start or end."""
    deltas = np.zeros(ends.max(initial=size) + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0
