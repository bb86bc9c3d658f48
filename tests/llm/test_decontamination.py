"""Compare positional index search with a brute-force scan of every document."""

import re

import pytest

from lotflow.llm import corpus, positional_index
from lotflow.llm.decontamination import measure_contamination
from lotflow.llm.positional_index import PositionalIndex
from tests.llm import corpora

ITEMS_SCHEMA = "item_id string, text string, words string, phrase_id string"
PHRASES_SCHEMA = "phrase_id long, words array<string>"


@pytest.fixture
def index_of(tmp_path_factory):
    return lambda docs_df: PositionalIndex.build(
        docs_df, str(tmp_path_factory.mktemp("index") / "new")
    )


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpora.lower_ascii(text))


def reference_overlap(texts, items, window=13):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def reference_near_matches(texts, phrases, slop):
    documents = {doc_id: split_words(text) for doc_id, text in texts.items()}
    for phrase_id, phrase in phrases:
        counts = [
            sum(words.count(word) for words in documents.values()) for word in phrase
        ]
        rarest_index = counts.index(min(counts))
        for doc_id, words in documents.items():
            starts = [
                [
                    position - offset
                    for position, word in enumerate(words)
                    if word == term
                ]
                for offset, term in enumerate(phrase)
            ]
            for start in starts[rarest_index] if all(starts) else []:
                distances = [
                    min(abs(start - term_start) for term_start in term_starts)
                    for term_starts in starts
                ]
                if max(distances) <= slop:
                    yield phrase_id, doc_id, start, sum(distances)


@pytest.mark.parametrize("broadcast_rows", [corpus.BROADCAST_ROWS, 0])
def test_finds_all_matching_ngrams(
    frame, index_of, many_partitions, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast_rows)
    texts = corpora.make_overlapping_corpus(seed=4)
    items = [
        (str(i), ", ".join(split_words(text)[3 : 4 + i % 25]).replace("a", "A"))
        for i, text in enumerate(list(texts.values())[::3])
    ]
    actual = measure_contamination(
        index_of(frame(texts.items())), frame(items, ITEMS_SCHEMA)
    ).collect()
    assert sorted(actual) == list(reference_overlap(texts, items))
    assert {row.contaminated for row in actual} == {False, True}


def test_filters_postings_before_shuffle_when_keys_exceed_broadcast_limit(
    frame, index_of, many_partitions, shuffled_columns, monkeypatch
):
    calls = []
    original_intersect = positional_index._intersect

    def spy_intersect(matches, terms, postings, slop):
        calls.append((shuffled_columns(postings), postings.count()))
        return original_intersect(matches, terms, postings, slop)

    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(positional_index, "_intersect", spy_intersect)
    index = index_of(frame((n, f"the a{n} of b{n} and so on") for n in range(500)))
    result_df = index.search(frame([(1, ["the", "a7", "of", "b7"])], PHRASES_SCHEMA))
    assert result_df.collect() == [(1, 7, 0, 0)] and calls == [([], 2), ([], 2)]


@pytest.mark.parametrize("slop", [0, 2])
def test_proximity_search_matches_reference(frame, index_of, slop):
    texts = corpora.make_overlapping_corpus(seed=5, count=40) | {
        1: "a x b",
        2: "b a",
        3: "a x x x b a b",
    }
    phrases = [["a", "b"], ["a0", "a0", "a1", "é0"], ["a1"], ["a1", "absent", "a0"], []]
    phrases = list(enumerate(phrases))
    actual = (
        index_of(frame(texts.items()))
        .search(frame(phrases, PHRASES_SCHEMA), slop)
        .collect()
    )
    assert sorted(actual) == sorted(reference_near_matches(texts, phrases[:-1], slop))
    assert any(row.displacement for row in actual) == bool(slop)


def test_handles_edge_cases_and_exact_contamination_threshold(frame, index_of):
    boundary_docs = {10: "rare" + " filler" * 19, 11: "rare" + " filler" * 20}
    index = index_of(
        frame(
            [*corpora.EDGE_CASE_ROWS, *boundary_docs.items()], corpora.EDGE_CASE_SCHEMA
        )
    )
    items = [
        ("9", "Rare!"),
        ("10", "rare"),
        ("a", "the same"),
        ("a", "the same"),
        ("a", "ZEBRA"),
    ]
    items += [("long", corpora.LONG_TEXT[:900]), ("none", None), ("blank", "?!")]
    actual = sorted(
        measure_contamination(
            index, frame([*items, (None, "wins", "x", "y")], ITEMS_SCHEMA)
        ).collect()
    )
    assert actual == list(
        reference_overlap(corpora.EDGE_CASE_DOCUMENTS | boundary_docs, items)
    )
    assert actual[-3:-1] == [
        (10, 20, 1, ["10", "9"], True),
        (11, 21, 1, ["10", "9"], False),
    ]


def test_handles_empty_corpus_or_benchmark(frame, index_of):
    assert (
        measure_contamination(
            index_of(frame([])), frame([("a", "b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    uncontaminated_df = measure_contamination(
        index_of(frame([(1, "b")])), frame([], ITEMS_SCHEMA)
    )
    assert uncontaminated_df.collect() == [(1, 1, 0, [], False)]
