"""Compare distributed cross-entropy scoring with two leave-one-out reference models."""

import math
from collections import Counter

import pytest

from lotflow.llm.cross_entropy import ModelSettings, cross_entropy_difference
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_overlapping_corpus,
    split,
)

START, END, UNKNOWN = " start", " end", " unknown"


class Model:
    def __init__(self, texts, settings, vocabulary_size, size=None):
        self.settings = settings
        self.vocabulary_size = vocabulary_size
        self.counts = Counter(
            ngram
            for tokens in texts
            for ngrams in self.grams(tokens)
            for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.counts.elements())
        self.scale = 1 if size is None else size / max(self.contexts[()], 1)

    def grams(self, tokens):
        order = self.settings.order
        padded = (START,) * order + tuple(tokens)
        for end in range(order + 1, len(padded) + 1):
            yield [padded[end - n : end] for n in range(1, order + 1)]

    def losses(self, tokens):
        for ngrams in self.grams(tokens):
            probability = 1 / self.vocabulary_size
            prior_weight = self.vocabulary_size
            for ngram in ngrams:
                ngram_count = self.counts[ngram]
                context_count = self.contexts[ngram[:-1]]
                probability = self.scale * ngram_count + prior_weight * probability
                probability /= self.scale * context_count + prior_weight
                prior_weight = self.settings.prior_weight
            yield -math.log2(probability)


def reference_cross_entropy(texts, target_ids, settings):
    words = {doc_id: split(text.lower()) for doc_id, text in texts.items()}
    word_counts = Counter(word for doc_id in target_ids for word in words[doc_id])
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_count
    }
    tokens = {
        key: [w if w in vocabulary else UNKNOWN for w in words[key]] + [END]
        for key in words
    }
    for doc_id, doc_tokens in tokens.items():
        target_model = Model(
            [tokens[key] for key in target_ids if key != doc_id],
            settings,
            len(vocabulary) + 2,
        )
        other_docs = [tokens[key] for key in tokens if key != doc_id]
        general_model = Model(
            other_docs, settings, len(vocabulary) + 2, size=target_model.contexts[()]
        )
        yield doc_id, doc_tokens.count(UNKNOWN), list(
            target_model.losses(doc_tokens)
        ), list(general_model.losses(doc_tokens))


def check(result_df, texts, target_ids, settings):
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, unknown_count, target_losses, general_losses in reference_cross_entropy(
        texts, target_ids, settings
    ):
        row = rows_by_id[doc_id]
        assert row[1:4] == (doc_id in target_ids, len(target_losses), unknown_count)
        assert row.target_entropy == pytest.approx(
            sum(target_losses) / len(target_losses)
        )
        assert row.score == pytest.approx(
            (sum(target_losses) - sum(general_losses)) / len(target_losses), abs=1e-9
        )
        per_token = zip(
            row.loss_differences, target_losses, general_losses, strict=True
        )
        assert max(abs(difference - a + b) for difference, a, b in per_token) < 1e-9


@pytest.mark.parametrize(
    "settings", [ModelSettings(1), ModelSettings(), ModelSettings(3, 1, 2.0)]
)
def test_token_losses_match_leave_one_out_models(frame, small_tasks, settings):
    texts = make_overlapping_corpus(seed=3, count=50)
    target_ids = list(texts)[::3]
    target_df = frame(zip(target_ids), "doc_id long")
    result_df = cross_entropy_difference(
        frame(texts.items()), target_df, settings, per_token=True
    )
    check(result_df, texts, target_ids, settings)


def test_handles_edge_case_rows_and_target_ids(frame):
    target_df = frame(zip([2, 6, 6, None, 999]), "doc_id long")
    result_df = cross_entropy_difference(
        frame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA), target_df, per_token=True
    )
    check(result_df, EDGE_CASE_DOCUMENTS, [2, 6], ModelSettings())


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(frame):
    empty_df = frame([])
    single_doc_df = frame([(1, "some words")])
    assert [
        row.score for row in cross_entropy_difference(single_doc_df, empty_df).collect()
    ] == [0]
    assert cross_entropy_difference(empty_df, single_doc_df).collect() == []
