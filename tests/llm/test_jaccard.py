"""Compare Jaccard clustering by block matrix multiplication with an all-pairs reference."""

from fractions import Fraction
from functools import partial
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.llm.jaccard import cluster_by_jaccard, count_overlaps
from lotflow.operators.joins import spread_join
from tests.llm import corpora


def reference_jaccard_groups(texts, n=5, threshold=Fraction(4, 5)):
    shingles = {}
    for doc_id, text in texts.items():
        words = corpora.split(corpora.lower_ascii(text))
        starts = range(max(len(words) - n + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + n]) for start in starts}
    degrees, clusters = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            degrees[a] += 1
            degrees[b] += 1
            if b not in clusters[a]:
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sorted(
        (key, len(shingles[key]), min(clusters[key]), degrees[key]) for key in shingles
    )


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("n, threshold", [(5, "4/5"), (2, "1/2"), (1, "1")])
def test_clustering_with_small_blocks_matches_reference(
    frame, small_tasks, n, threshold
):
    texts = corpora.make_overlapping_corpus(seed=n)
    threshold = Fraction(threshold)
    result_df = cluster_by_jaccard(
        frame(texts.items()), n, float(threshold), block_entries=3000
    )
    assert sorted(result_df.collect()) == reference_jaccard_groups(texts, n, threshold)


def test_threshold_is_inclusive_and_clustering_is_transitive(frame):
    # Documents 1 and 2 share 16 of 20 shingles; 2 and 3 share 20 of 25; 3 and 4 are just below the threshold.
    texts = {
        4: make_word_sequence(0, 36),
        3: make_word_sequence(0, 29),
        2: make_word_sequence(0, 24),
        1: make_word_sequence(0, 20),
    }
    texts |= {5: "Short one", 6: "short\nONE", 7: "short one too", 8: "É", 9: "é"}
    actual = sorted(cluster_by_jaccard(frame(texts.items())).collect())
    assert actual[:4] == [(1, 16, 1, 1), (2, 20, 1, 2), (3, 25, 1, 1), (4, 32, 4, 0)]
    assert actual[4:] == [
        (5, 1, 5, 1),
        (6, 1, 5, 1),
        (7, 1, 7, 0),
        (8, 1, 8, 0),
        (9, 1, 9, 0),
    ]


@pytest.mark.parametrize("blocks_per_task", [100, 2])
def test_handles_large_clusters_of_exact_and_near_duplicates(
    frame, small_tasks, monkeypatch, blocks_per_task
):
    patched_join = partial(spread_join, block_rows=blocks_per_task)
    monkeypatch.setattr("lotflow.llm.jaccard.spread_join", patched_join)
    texts = {}
    for doc_id in range(450):
        words = make_word_sequence(0, 70).split()
        if doc_id % 3:
            words[doc_id % 70] = f"own{doc_id % 200}"
        texts[doc_id] = " ".join(words)
    # These documents share the same shingles, but too few to reach the similarity threshold.
    texts |= {500 + i: f"{make_word_sequence(100, 112)} a{i} b{i}" for i in range(5)}
    result_df = cluster_by_jaccard(frame(texts.items()), block_entries=20_000)
    assert sorted(result_df.collect()) == reference_jaccard_groups(texts)


def test_handles_edge_case_rows_and_empty_input(frame):
    actual = cluster_by_jaccard(
        frame(corpora.EDGE_CASE_ROWS, corpora.EDGE_CASE_SCHEMA)
    ).collect()
    assert sorted(actual) == reference_jaccard_groups(corpora.EDGE_CASE_DOCUMENTS)
    assert cluster_by_jaccard(frame([])).collect() == []


@settings(deadline=None, max_examples=25)
@given(st.randoms(use_true_random=True), st.integers(1, 60), st.integers(1, 60))
def test_counts_overlaps_across_sparse_and_dense_columns(rng, left_count, right_count):
    def make_random_set():
        return {rng.randrange(rng.choice([5, 900])) for _ in range(20)}

    left, right = (
        [make_random_set() for _ in range(count)] for count in (left_count, right_count)
    )
    actual = count_overlaps(*(pa.array(map(list, side)) for side in (left, right)))
    assert actual.tolist() == [[len(a & b) for b in right] for a in left]
