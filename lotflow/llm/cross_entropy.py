"""Score documents by how much better a target model predicts them than a background model.

Implements the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language
Model Training Data" (2010). Both n-gram models use the same vocabulary, order and smoothing, and
the background counts are scaled to the size of the target. Counts are aggregated over the full
corpus and stay distributed; neither model is ever collected on a single node.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotflow.llm.batches import Words, lengths_to_offsets, to_list_array, hash_ngrams
from lotflow.llm.blocks import Blocks, Exchange, sum_by_key
from lotflow.llm.corpus import documents

_RESULT_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long, "
    "target_entropy double, background_entropy double, score double"
)
_WORD_DTYPE = [("key", "<u8"), ("target", "<u4")]
_MEMBERSHIP_DTYPE = [("is_known", "?"), ("counts_here", "?")]
_NGRAM_DTYPE = [("key", "<u8"), ("target", "<u4"), ("others", "<u4")]
_COUNTS_DTYPE = [("target", "<i8"), ("others", "<i8")]

# Sentinel hashes for the unknown-word and end-of-text tokens, and the reserved key used to sum
# the vocabulary size across blocks.
_UNKNOWN, _END, _VOCABULARY_SIZE = 1, 2, 3


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters shared by the target and background models.

    The vocabulary consists of the words that occur at least `min_count` times in the target, plus
    unknown-word and end-of-text tokens. Unigrams use add-one smoothing. Higher-order n-grams have
    probability (count + `prior_weight` * lower-order probability) / (context count +
    `prior_weight`).
    """

    order: int = 2
    min_count: int = 2
    prior_weight: float = 1000.0

    def __post_init__(self):
        if self.order < 1 or self.min_count < 1 or self.prior_weight <= 0:
            raise ValueError(
                "The order, the least count and the prior weight must be positive"
            )


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    settings: ModelSettings = ModelSettings(),
    per_token: bool = False,
) -> DataFrame:
    """Score each document against the target set in `target_ids`. Lower means more similar.

    The background model is trained on all documents. Texts are lowercased, split on ASCII
    whitespace and terminated with an end-of-text token. Scoring is leave-one-out: a document's own
    n-grams are subtracted from both models.

    Returns `in_target`, `n_tokens`, `n_unknown`, both entropies in bits per token, and `score`
    (target minus background). With `per_token`, also returns each token's contribution as
    `loss_differences`. A null or empty text is scored on its end-of-text token. If there is no
    other target document, the models are identical and the score is 0. Null ids and unmatched
    target ids are dropped, rows are deduplicated by `doc_id`, and other columns are ignored.
    """
    # Union the target ids in as marker rows, which land in the same blocks as their documents.
    # This avoids joining the texts.
    target_markers = target_ids.select(col("doc_id").cast("long")).dropna().distinct()
    rows = documents(docs).unionByName(target_markers, allowMissingColumns=True)
    exchanges = [
        Exchange(
            _count_words,
            _WORD_DTYPE,
            partial(_select_vocabulary, settings),
            _MEMBERSHIP_DTYPE,
        ),
        Exchange(
            partial(_count_ngrams, settings),
            _NGRAM_DTYPE,
            _sum_ngram_counts,
            _COUNTS_DTYPE,
        ),
    ]
    schema = (
        f"{_RESULT_SCHEMA}, loss_differences array<double>"
        if per_token
        else _RESULT_SCHEMA
    )
    return Blocks.deal(rows).run(
        exchanges, partial(_score_block, settings, per_token), schema
    )


class _TokenizedBlock:
    """The tokenized documents of one block. Rows with null text are target markers."""

    def __init__(self, rows: pa.Table):
        docs = rows.filter(pc.is_valid(rows["text"]))
        target_ids = rows["doc_id"].filter(pc.is_null(rows["text"]))
        self.ids = docs["doc_id"].to_numpy()
        self.in_target = np.isin(self.ids, target_ids.to_numpy())
        self.words = Words.split(pc.utf8_lower(docs["text"]))
        self.keys, key_indices = np.unique(
            self.words.distinct_hashes(), return_inverse=True
        )
        self.key_numbers = key_indices[self.words.codes]


class _BlockNgrams:
    """A block's distinct n-grams and, per order from 0, the index of the one ending at each token."""

    def __init__(self, texts: _TokenizedBlock, membership: np.ndarray, order: int):
        token_keys = np.where(membership["is_known"], texts.keys, np.uint64(_UNKNOWN))
        self.tokens = np.insert(
            token_keys[texts.key_numbers], np.cumsum(texts.words.lengths), _END
        )
        self.lengths = texts.words.lengths + 1
        self.owners = np.repeat(np.arange(len(self.lengths)), self.lengths)
        per_order = [
            np.unique(hash_ngrams(self.tokens, self.lengths, n), return_inverse=True)
            for n in range(1, order + 1)
        ]
        reserved_keys = np.array([0, _VOCABULARY_SIZE], np.uint64)
        self.keys = np.sort(
            np.concatenate([reserved_keys, *(keys for keys, _ in per_order)])
        )
        self.by_order = [np.zeros(len(self.tokens), np.int64)]
        self.by_order += [
            np.searchsorted(self.keys, keys)[indices] for keys, indices in per_order
        ]
        self.size_entry = np.searchsorted(self.keys, np.uint64(_VOCABULARY_SIZE))

    def own_counts(self, order: int) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        if order == 0:
            return self.lengths[self.owners]
        doc_ngram_keys = self.owners * len(self.keys) + self.by_order[order]
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]


def _count_words(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    texts = _TokenizedBlock(rows)
    target_indices = texts.key_numbers[np.repeat(texts.in_target, texts.words.lengths)]
    return texts.keys, [
        texts.keys,
        np.bincount(target_indices, minlength=len(texts.keys)),
    ]


def _select_vocabulary(settings: ModelSettings, words: np.ndarray) -> np.ndarray:
    """Flag in-vocabulary words, and pick one block per word to count it in the vocabulary size."""
    is_known = sum_by_key(words["key"], words["target"])[0] >= settings.min_count
    is_first = np.zeros(len(words), bool)
    is_first[np.unique(words["key"], return_index=True)[1]] = True
    return np.rec.fromarrays([is_known, is_known & is_first], dtype=_MEMBERSHIP_DTYPE)


def _count_ngrams(
    settings: ModelSettings, rows: pa.Table, membership: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    texts = _TokenizedBlock(rows)
    ngrams = _BlockNgrams(texts, membership, settings.order)
    in_target = texts.in_target[ngrams.owners]
    target_counts, other_counts = (
        sum(
            np.bincount(indices[mask], minlength=len(ngrams.keys))
            for indices in ngrams.by_order
        )
        for mask in (in_target, ~in_target)
    )
    target_counts[ngrams.size_entry] = membership["counts_here"].sum()
    return ngrams.keys, [ngrams.keys, target_counts, other_counts]


def _sum_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    totals = sum_by_key(ngrams["key"], ngrams["target"], ngrams["others"])
    return np.rec.fromarrays(totals, dtype=_COUNTS_DTYPE)


def _score_block(
    settings: ModelSettings,
    per_token: bool,
    rows: pa.Table,
    membership: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    texts = _TokenizedBlock(rows)
    ngrams = _BlockNgrams(texts, membership, settings.order)
    in_target = texts.in_target[ngrams.owners]
    target_counts, background_counts = [], []
    for order, indices in enumerate(ngrams.by_order):
        doc_counts = ngrams.own_counts(order)
        corpus_counts = counts[indices]
        target_counts.append(corpus_counts["target"] - doc_counts * in_target)
        background_counts.append(
            corpus_counts["target"] + corpus_counts["others"] - doc_counts
        )
    scale = target_counts[0] / np.maximum(background_counts[0], 1)

    vocabulary_size = counts["target"][ngrams.size_entry] + len((_UNKNOWN, _END))
    loss_fn = partial(
        _compute_token_losses, ngrams.lengths, vocabulary_size, settings.prior_weight
    )
    target_loss = loss_fn(target_counts)
    background_loss = loss_fn([c * scale for c in background_counts])

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(ngrams.owners, values, len(texts.ids))

    differences = target_loss - background_loss
    result = {
        "doc_id": texts.ids,
        "in_target": texts.in_target,
        "n_tokens": ngrams.lengths,
        "n_unknown": sum_per_doc(ngrams.tokens == _UNKNOWN).astype(np.int64),
        "target_entropy": sum_per_doc(target_loss) / ngrams.lengths,
        "background_entropy": sum_per_doc(background_loss) / ngrams.lengths,
        "score": sum_per_doc(differences) / ngrams.lengths,
    }
    if per_token:
        result["loss_differences"] = to_list_array(differences, ngrams.lengths)
    return pa.table(result)


def _compute_token_losses(
    lengths: np.ndarray,
    vocabulary_size: int,
    prior_weight: float,
    counts: list[np.ndarray],
) -> np.ndarray:
    """Compute each token's loss in bits from the per-order counts of the n-grams ending at it."""
    offsets = lengths_to_offsets(lengths)
    probability = (counts[1] + 1) / (counts[0] + vocabulary_size)
    for order in range(2, len(counts)):
        context_counts = np.roll(counts[order - 1], 1)
        # The start-of-text context occurs once per text, so reuse the end-of-text token's count.
        context_counts[offsets[:-1]] = counts[1][offsets[1:] - 1]
        probability = (counts[order] + prior_weight * probability) / (
            context_counts + prior_weight
        )
    return -np.log2(probability)
