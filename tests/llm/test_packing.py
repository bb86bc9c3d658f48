"""Compare histogram-based best-two-fit packing with a per-piece reference and verify the output."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.llm.packing import (
    build_sequences,
    split_into_pieces,
    assign_sequences,
    plan_bins,
)
from lotflow.llm.tokenizing import DocumentEncoder
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_overlapping_corpus,
)


def get_planned_bins(lengths, capacity):
    patterns = plan_bins(Counter(lengths), capacity)
    return [
        sorted(pieces.elements())
        for pieces, num_bins in patterns
        for _ in range(num_bins)
    ]


def reference_first_bin(lengths, capacity):
    packed, remaining = [], []
    for length in sorted(lengths, reverse=True):
        (packed if sum(packed) + length <= capacity else remaining).append(length)
    while True:
        smallest = min(packed)
        available_capacity = capacity - sum(packed) + smallest
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if smallest < sum(pair) <= available_capacity
        ]
        if not pairs:
            return sorted(packed)
        packed.remove(smallest)
        for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
            remaining.remove(length)
            packed.append(length)
        remaining.append(smallest)


def test_swapping_one_piece_for_two_reduces_bin_count():
    # Greedy packing alone needs three bins: 5 + 4, 3 + 3 + 3 and 2.
    assert get_planned_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=40))
def test_plan_covers_all_pieces_and_matches_reference(lengths):
    remaining = Counter(lengths)
    for pieces, num_bins in plan_bins(Counter(lengths), 40):
        assert sorted(pieces.elements()) == reference_first_bin(
            remaining.elements(), 40
        )
        remaining.subtract(
            {length: count * num_bins for length, count in pieces.items()}
        )
    assert not any(remaining.values())


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    patterns = plan_bins(histogram, 512)
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        len(patterns) < 2000
        and sum(num_bins for _, num_bins in patterns) < 1.001 * total_tokens / 512
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 10"):
        plan_bins({11: 1}, 10)


@pytest.fixture
def check_packing(spark, tokenizer_file, token_ids):
    def assert_valid_packing(docs_df, texts, capacity):
        pieces_df = split_into_pieces(
            docs_df, DocumentEncoder(spark, tokenizer_file, end_id=0), capacity
        )
        sequences = sorted(
            build_sequences(assign_sequences(pieces_df, capacity)).collect()
        )
        ids_by_piece = {}
        for sequence in sequences:
            ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
            for piece in sequence.pieces:
                assert (
                    piece.offset == offset
                    and (piece.doc_id, piece.piece) not in ids_by_piece
                )
                ids_by_piece[piece.doc_id, piece.piece] = ids[
                    offset : offset + piece.length
                ]
                offset += piece.length
            assert offset == len(ids) <= capacity
        ids_by_doc = {doc_id: [*token_ids(text), 0] for doc_id, text in texts.items()}
        assert ids_by_piece == {
            (doc_id, start // capacity): ids[start : start + capacity]
            for doc_id, ids in ids_by_doc.items()
            for start in range(0, len(ids), capacity)
        }
        bins = get_planned_bins(map(len, ids_by_piece.values()), capacity)
        assert [sequence.sequence_id for sequence in sequences] == list(
            range(len(bins))
        )

    return assert_valid_packing


def test_packed_sequences_preserve_all_documents(frame, check_packing, small_tasks):
    texts = make_overlapping_corpus(seed=2) | {1: "a " * 99, 2: "a " * 100}
    texts |= dict.fromkeys(range(10, 400), "the same")
    check_packing(frame(texts.items()), texts, capacity=100)


def test_handles_edge_case_rows_and_empty_input(frame, check_packing):
    check_packing(
        frame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA), EDGE_CASE_DOCUMENTS, capacity=2048
    )
    check_packing(frame([]), {}, capacity=2048)


def test_passes_through_extra_columns_despite_name_collisions(frame):
    schema = (
        "doc_id long, piece int, length long, rank string, slot string, offset string"
    )
    (row,) = assign_sequences(frame([(1, 0, 5, "r", "s", "o")], schema), 8).collect()
    assert row == (1, 0, 5, "r", "s", 0, 0)
