"""Test nearest-neighbour toxicity scoring against brute force. Texts and toxic words are synthetic."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.llm.block_max import BlockMaxIndex, Vectors
from lotflow.llm.neighbours import IndexedExamples
from lotflow.llm.recipes import TOXICITY_THRESHOLD
from lotflow.llm.terms import STEM_LENGTHS
from lotflow.llm.toxicity import NeighbourSettings, fit_and_score, fit_logistic
from tests.llm.corpora import EDGE_CASE_SCHEMA, EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS

LABELS_SCHEMA = "doc_id long, toxic int, text string, label string"
TOXIC_WORDS = ["blorg", "Blorgish!", "snarp", "snarping"]


def make_toxicity_corpus(count):
    rng = Random(1)
    return {
        doc_id: " ".join(
            [f"{rng.randrange(150)}th" for _ in range(25)]
            + rng.choices(TOXIC_WORDS, k=0 if doc_id % 5 else 2)
        )
        for doc_id in range(100, 100 + count)
    }


def make_labels(doc_ids):
    return [(doc_id, int(doc_id % 5 == 0)) for doc_id in doc_ids]


def indexed(model):
    return IndexedExamples.load(model.examples.uri)


def reference_tf_idf(texts, stems):
    stem_stats = dict(zip(*stems))

    def to_term(word):
        forms = {word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)}
        return next((name for name in stems.names if name in forms), word)

    tokens = {
        doc_id: re.findall(r"\w+", text.lower()) for doc_id, text in texts.items()
    }
    bags = {
        doc_id: Counter(map(to_term, doc_tokens))
        for doc_id, doc_tokens in tokens.items()
    }
    doc_freqs = Counter(term for bag in bags.values() for term in bag)
    idf = {
        term: 1 + math.log((1 + len(bags)) / (1 + count))
        for term, count in doc_freqs.items()
    }
    idf = {
        term: idf[term] * (1 + math.log2(1 + stem_stats.get(term, 0))) for term in idf
    }
    for doc_id, bag in bags.items():
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in bag.items()
        }
        norm = math.hypot(*weights.values())
        yield doc_id, {term: weight / norm for term, weight in weights.items()}


def to_sparse_vectors(matrix):
    rows, terms = np.nonzero(matrix)
    return Vectors(terms, matrix[rows, terms], np.count_nonzero(matrix, axis=1))


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 2**32), st.integers(1, 12), st.integers(1, 9), st.booleans())
def test_index_returns_exact_top_k_with_stable_tie_breaking(
    seed, k, block_size, with_ties
):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 3, (150, 20)) / 3 if with_ties else rng.random((150, 20))
    matrix = weights * (rng.random((150, 20)) < np.geomspace(0.01, 0.5, 20))
    vectors = to_sparse_vectors(matrix)
    result = BlockMaxIndex(vectors, 20, block_size).nearest(vectors, k)
    for query, dot_products in enumerate((matrix @ matrix.T).round(9)):
        expected = sorted(
            (-dot_products[row], row) for row in np.flatnonzero(dot_products)
        )
        pairs = zip(-result.similarities[query], result.examples[query])
        assert [pair for pair in pairs if pair[0]] == expected[:k]


@pytest.mark.parametrize("count", [1, 255, 256, 700])
def test_index_handles_scaled_examples_with_few_distinct_posting_weights(count):
    rng = np.random.default_rng(count)
    has_term = rng.random((count + 40, 60)) < np.linspace(0, 0.2, 60)
    examples, queries = np.split(
        rng.integers(1, 4, has_term.shape) * has_term * 1.0, [count]
    )
    scales = rng.random(count) + 0.5
    result = BlockMaxIndex(to_sparse_vectors(examples), 60, 32, scales).nearest(
        to_sparse_vectors(queries), 5
    )
    dot_products = (queries @ examples.T * scales).round(9)
    for row, neighbours, similarities in zip(
        dot_products, result.examples, result.similarities
    ):
        expected = [i for i in np.argsort(-row, kind="stable")[:5] if row[i] > 0]
        assert neighbours[similarities > 0].tolist() == expected
        assert similarities[: len(expected)] == pytest.approx(row[expected])


def test_index_prunes_most_blocks():
    index = BlockMaxIndex(
        to_sparse_vectors(np.random.default_rng(0).random((4000, 1))), 1, block_size=20
    )
    result = index.nearest(to_sparse_vectors(np.ones((1, 1))), k=30)
    assert result.similarities.all() and result.blocks_opened[0] <= 4


def vote(neighbours):
    cosines = np.array([cosine for cosine, _, _ in neighbours[:15]])
    weights = (
        cosines**3 * (cosines - cosines[-1] + 1e-6) / (cosines[0] - cosines[-1] + 1e-6)
    )
    return weights @ [toxic for _, _, toxic in neighbours[:15]] / (weights.sum() + 1)


def test_evidence_votes_and_scores_match_brute_force(frame, many_partitions):
    rng = Random(4)
    rare_words = make_random_words(900)
    texts = {
        doc_id: " ".join([text, *rng.choices(rare_words, k=doc_id % 20)])
        for doc_id, text in make_toxicity_corpus(200).items()
    }
    labels = make_labels(list(texts)[:120])
    model, scores_df = fit_and_score(frame(texts.items()), frame(labels, LABELS_SCHEMA))
    vocabulary = indexed(model).vocabulary
    vectors = dict(reference_tf_idf(texts, vocabulary.stems))
    assert sorted(vocabulary.stems.names)[0] == "blor*"
    assert len(vocabulary.terms) == len(
        {term for key, _ in labels for term in vectors[key]}
    )

    def cosine(left, right):
        return round(
            sum(weight * right.get(term, 0) for term, weight in left.items()), 9
        )

    ranked = {
        doc_id: sorted(
            [(cosine(vector, vectors[key]), -key, toxic) for key, toxic in labels]
        )[::-1]
        for doc_id, vector in vectors.items()
    }
    leave_one_out_samples = np.array(
        [(vote(ranked[key][1:]), toxic) for key, toxic in labels]
    )
    intercept, slope = fit_logistic(*leave_one_out_samples.T)
    rows = scores_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        neighbours = ranked[row.doc_id][:15]
        assert row.evidence == [
            (-key, toxic, pytest.approx(c)) for c, key, toxic in neighbours
        ]
        assert row.vote == pytest.approx(vote(neighbours), abs=1e-6)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-intercept - slope * row.vote))
        )


@pytest.fixture(scope="module")
def fitted(frame):
    texts = make_toxicity_corpus(300)
    labels = make_labels(range(100, 300)) + [
        (100, 0),
        (101, None),
        (None, 1),
        (999, 1),
        (1, 0),
    ]
    docs_df = frame([*texts.items(), *EDGE_CASE_ROWS], EDGE_CASE_SCHEMA)
    return fit_and_score(
        docs_df, frame(labels, LABELS_SCHEMA), NeighbourSettings(max_examples=150)
    )


def test_scores_unlabelled_and_edge_case_documents_correctly(fitted):
    model, scores_df = fitted
    scores = dict(scores_df.select("doc_id", "score").collect())
    assert len(indexed(model).ids) == 150 and len(scores) == 300 + len(
        EDGE_CASE_DOCUMENTS
    )
    assert all(
        abs(scores[doc_id] - toxic) < 0.1
        for doc_id, toxic in make_labels(range(300, 400))
    )
    assert all(0 < scores[doc_id] < 0.1 for doc_id in EDGE_CASE_DOCUMENTS)


def test_model_scores_new_texts_and_unseen_inflections(frame, fitted):
    toxic_row, clean_row = sorted(
        fitted[0].score(frame([(1, "BLORGED"), (2, "fine")])).collect()
    )
    assert toxic_row.score > 0.8 and all(
        example.toxic for example in toxic_row.evidence
    )
    assert clean_row.score < 0.1 and clean_row.evidence == []


def make_random_words(count):
    rng = Random(2)
    return ["".join(rng.choices("cdfghjkmqvwxz", k=8)) for _ in range(count)]


@pytest.mark.parametrize(
    "ending", [lambda n: " " * n, lambda n: f" no{n}"], ids=["spaced", "near"]
)
def test_heavily_duplicated_text_does_not_cause_false_negatives(frame, ending):
    toxic_text = " ".join(
        [*make_random_words(600), *(f"{n}th" for n in range(150)), "blorg"]
    )
    duplicates = {1000 + n: toxic_text + ending(n) for n in range(100)}
    labels = make_labels(range(100, 300)) + [(doc_id, 1) for doc_id in duplicates]
    docs_df = frame((make_toxicity_corpus(300) | duplicates).items())
    model, scores_df = fit_and_score(docs_df, frame(labels, LABELS_SCHEMA))
    scores = dict(scores_df.select("doc_id", "score").collect())
    assert [n for n in range(300, 400) if scores[n] >= TOXICITY_THRESHOLD] == list(
        range(300, 400, 5)
    )
    assert indexed(model).ids.tolist() == [*range(100, 300), 1000]


def test_sample_is_deduplicated_using_majority_label(frame):
    words = make_random_words(200)
    notice = " ".join(words[:100])
    letter = " ".join(words[100:])
    texts = {
        1: letter,
        2: f"{letter} blorg",
        3: "",
        4: " \n",
        5: "snarp",
        6: "snarp",
        7: "fine",
    }
    texts |= {n: f"{notice} no{n}" for n in range(10, 200)}
    labels_df = frame([(n, int(n in (2, 6, 10))) for n in texts], LABELS_SCHEMA)
    model, _ = fit_and_score(
        frame(texts.items()), labels_df, NeighbourSettings(max_examples=5)
    )
    assert dict(zip(indexed(model).ids, indexed(model).labels)) == {
        2: 1,
        3: 0,
        5: 1,
        7: 0,
        11: 0,
    }


def test_keeps_all_discriminative_terms(frame):
    words, rng = make_random_words(3000), Random(3)
    texts = make_toxicity_corpus(100)
    texts |= {
        doc_id: " ".join(rng.sample(words, len(words))) for doc_id in range(100, 200, 5)
    }
    model, _ = fit_and_score(
        frame(texts.items()), frame(make_labels(texts), LABELS_SCHEMA)
    )
    stems = indexed(model).vocabulary.stems
    term_hashes = set(stems.bags(pa.array(words)).hashes)
    assert len(term_hashes) == len(words) and term_hashes <= set(stems.hashes())


def test_sample_respects_byte_limit_and_excludes_oversized_texts(frame):
    texts = make_toxicity_corpus(300) | {5: "blorg " * 1500}
    labels_df = frame(make_labels(texts), LABELS_SCHEMA)
    config = NeighbourSettings(max_example_bytes=12_000)
    model, scores_df = fit_and_score(frame(texts.items()), labels_df, config)
    sample_ids = indexed(model).ids
    assert (
        5 not in sample_ids
        and 11_800 < sum(len(texts[doc_id]) for doc_id in sample_ids) <= 12_000
    )
    assert scores_df.filter("doc_id = 5").first().score > TOXICITY_THRESHOLD


def test_handles_empty_labels_or_documents(frame):
    (row,) = fit_and_score(frame([(1, "blorg")]), frame([], LABELS_SCHEMA))[1].collect()
    assert row.score < 1e-6
    assert fit_and_score(frame([]), frame([(1, 1)], LABELS_SCHEMA))[1].collect() == []


def test_calibration_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    assert fit_logistic(votes, labels) == pytest.approx((-3, 5), abs=0.2)
