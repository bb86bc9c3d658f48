"""Pack documents into fixed-length training sequences with best-two-fit bin packing.

Based on Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Pieces of equal
length are interchangeable, so bins are planned from a histogram of lengths, whose size depends only
on the capacity. The packing is therefore global and independent of how the corpus is partitioned.
Each piece is then assigned a slot based on its rank in a distributed sort.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pandas_udf,
    sort_array,
    struct,
    transform,
)

from lotflow.llm.batches import lengths_to_offsets, ranges
from lotflow.llm.corpus import documents
from lotflow.llm.tokenizing import DocumentEncoder, pack_token_ids
from lotflow.operators.ordering import with_row_number
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class PackingPattern(NamedTuple):
    """A bin layout as piece counts by length, and the number of bins that use it."""

    pieces: Counter
    bins: int


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize the documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, a 0-based `piece` index, its `start` offset in the document, `length`, and
    `ids` as 32-bit little-endian integers. A null or empty text yields one piece containing the end
    token. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_lengths in encoder.encode(batches):
            piece_counts = -(-doc_lengths // capacity)
            piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                np.repeat(doc_lengths, piece_counts) - piece_indices * capacity,
                capacity,
            )
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(doc_ids, piece_counts),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": pack_token_ids(token_ids, piece_lengths),
                }
            )

    return repartition_if_small(documents(docs)).mapInArrow(
        split_partition, _PIECE_SCHEMA
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to the rows of `split_into_pieces`.

    Only `doc_id`, `piece` and `length` are required; other columns are preserved but excluded from
    the sort. Pieces of equal length are assigned slots in ascending order of `doc_id` and `piece`.
    """
    materialized = materialize(pieces)
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    slot_ranges = _build_slot_ranges(plan_bins(histogram, capacity))
    range_starts = lengths_to_offsets(
        (slot_ranges["per_bin"] * slot_ranges["bins"]).to_numpy()
    )

    @pandas_udf("sequence_id long, offset long")
    def assign_slot(ranks: pd.Series) -> pd.DataFrame:
        range_indices = (
            np.searchsorted(range_starts, ranks.to_numpy(), side="right") - 1
        )
        slot_range = slot_ranges.iloc[range_indices].reset_index(drop=True)
        bin_index, slot_index = divmod(
            ranks.to_numpy() - range_starts[range_indices], slot_range["per_bin"]
        )
        offset = slot_range["offset"] + slot_index * slot_range["length"]
        return pd.DataFrame(
            {"sequence_id": slot_range["first_bin"] + bin_index, "offset": offset}
        )

    sort_cols = ["length", "doc_id", "piece"]
    ranked = with_row_number(materialized.select(sort_cols), sort_cols, "rank")
    slots = ranked.withColumn("slot", assign_slot(col("rank") - 1)).select(
        "doc_id", "piece", "slot.*"
    )
    return materialized.drop("sequence_id", "offset").join(slots, ["doc_id", "piece"])


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return each sequence's ordered `pieces`, for attention masks, and their concatenated `ids`.

    Other columns are ignored. Empty input produces no rows.
    """
    fields = ("offset", "length", "doc_id", "piece")
    sorted_pieces = sort_array(collect_list(struct(*fields, "ids")))
    piece_metadata = transform(sorted_pieces, lambda piece: piece.dropFields("ids"))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return assigned_pieces.groupBy("sequence_id").agg(
        piece_metadata.alias("pieces"), token_ids.alias("ids")
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack `histogram[length]` pieces of each length, reusing each pattern as often as possible."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    patterns = []
    while remaining_counts.any():
        pieces = Counter(_fill_bin(remaining_counts, capacity))
        repeats = min(
            int(remaining_counts[length]) // count for length, count in pieces.items()
        )
        remaining_counts[list(pieces)] -= repeats * np.array(list(pieces.values()))
        patterns.append(PackingPattern(pieces, 1 + repeats))
    return patterns


def _fill_bin(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    """Fill a bin largest first, then swap its smallest piece for a pair while that reduces waste."""
    packed_lengths, free_space = [], capacity
    while len(candidates := np.flatnonzero(remaining_counts[: free_space + 1])):
        length = int(candidates[-1])
        count = min(free_space // length, int(remaining_counts[length]))
        packed_lengths += [length] * count
        remaining_counts[length] -= count
        free_space -= count * length
    while free_space:
        smallest = min(packed_lengths)
        pair = _find_best_fit_pair(remaining_counts, free_space + smallest)
        if sum(pair) <= smallest:
            break
        packed_lengths.remove(smallest)
        packed_lengths += pair
        remaining_counts[smallest] += 1
        np.subtract.at(remaining_counts, pair, 1)
        free_space -= sum(pair) - smallest
    return packed_lengths


def _find_best_fit_pair(remaining_counts: np.ndarray, free_space: int) -> list[int]:
    """Return the best-fitting pair of lengths. Ties favour the most even pair, to save small pieces."""
    lengths = np.flatnonzero(remaining_counts[:free_space])
    smaller = lengths[2 * lengths <= free_space]
    larger = lengths[np.searchsorted(lengths, free_space - smaller, side="right") - 1]
    is_available = (larger > smaller) | (remaining_counts[smaller] > 1)
    smaller = smaller[is_available]
    larger = larger[is_available]
    if not len(smaller):
        return []
    best_index = np.lexsort((smaller, smaller + larger))[-1]
    return [int(larger[best_index]), int(smaller[best_index])]


def _build_slot_ranges(patterns: list[PackingPattern]) -> pd.DataFrame:
    """Return the slot range for each pattern and piece length, sorted by ascending length."""
    slot_ranges, first_bin = [], 0
    for pieces, bins in patterns:
        offset = 0
        for length, per_bin in sorted(pieces.items(), reverse=True):
            slot_ranges.append((length, first_bin, bins, per_bin, offset))
            offset += length * per_bin
        first_bin += bins
    column_names = ["length", "first_bin", "bins", "per_bin", "offset"]
    return pd.DataFrame(sorted(slot_ranges), columns=column_names, dtype=np.int64)
