"""Tokenize text inside Spark tasks using the Hugging Face `tokenizers` library."""

import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lotflow.llm.batches import (
    Words,
    lengths_to_offsets,
    to_list_array,
    rebatch_by_text_size,
)

# Capacity of each worker's word-to-token-IDs cache. An entry takes about 30 bytes.
_MAX_CACHED_WORDS = 1_500_000
_TEXTS_PER_CALL = 64
# Covers every kind of ASCII whitespace, between letters, digits, punctuation and a combining accent.
_PROBE_TEXT = (
    " The cat\tsat,\non 12  34\r\n's mats.\v-\f\N{COMBINING ACUTE ACCENT}e é\n\n"
)
# A plain word consists of Latin-1 letters and an optional trailing punctuation mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_TRAILING_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_TRAILING_PUNCTUATION}]?)")


class EncodedBatch(NamedTuple):
    """A batch of documents with their concatenated token IDs and per-document token counts."""

    doc_ids: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` by `lengths` and pack each sequence as a binary value of little-endian uint32."""
    offsets = pa.array(4 * lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


class DocumentEncoder:
    """Encodes documents without truncation or special tokens, and appends `end_id` to each.

    The tokenizer file is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})
        self._end_id = end_id

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a task's batches of `doc_id` and `text`, a few megabytes at a time."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._per_worker.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = CachingTokenizer(worker_state["definition"])
        for batch in rebatch_by_text_size(batches):
            ids, lengths = worker_state["tokenizer"].encode(batch["text"])
            terminated_ids = np.insert(ids, np.cumsum(lengths), self._end_id)
            yield EncodedBatch(
                batch["doc_id"].to_numpy().copy(), terminated_ids, lengths + 1
            )


class CachingTokenizer:
    """Wraps a tokenizer to produce identical token IDs with as few calls to it as possible.

    If a probe shows that the tokenizer ignores whitespace, token IDs are cached per word. If it
    also normalizes plain words character by character and splits off trailing punctuation,
    uncached plain words go directly to its model, which skips two thirds of the library's work.
    """

    def __init__(self, definition: str, capacity: int = _MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._endings = {
            suffix: self._ids_of(suffix) for suffix in ["", *_TRAILING_PUNCTUATION]
        }
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        plain_words = [
            word + suffix for word in (_LETTERS, "The", "a") for suffix in self._endings
        ]
        probe = " ".join([_PROBE_TEXT, *plain_words, *added_tokens])
        ids_per_word = [self._ids_of(word) for word in probe.split()]
        self.by_word = self._ids_of(probe) == [
            token for ids in ids_per_word for token in ids
        ]
        self.direct = ids_per_word == [
            self._ids_directly(word) for word in probe.split()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(encoding.ids, np.uint32)
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts.slice(start, _TEXTS_PER_CALL).to_pylist(),
                add_special_tokens=False,
            )
        ]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        ids_per_word = self._look_up(words.distinct.cast(pa.string())).take(words.codes)
        text_offsets = ids_per_word.offsets.to_numpy()[
            lengths_to_offsets(words.lengths)
        ]
        return ids_per_word.flatten().to_numpy(), np.diff(text_offsets).astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct `words`, encoding any cache misses.

        Entries are never evicted, since the words seen first tend to be the most frequent.
        """
        positions = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays(
            [self._ids, self._encode_each(uncached_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])[: self._capacity]
        self._ids = ids[: self._capacity]
        return ids.take(cache_indices)

    def _encode_each(self, words: list[str]) -> pa.ListArray:
        ids, offsets = array("I"), array("q", [0])
        for word_ids in map(self._ids_directly if self.direct else self._ids_of, words):
            ids.fromlist(word_ids)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), np.diff(offsets))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_directly(self, word: str) -> list[int]:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._ids_of(word)
        tokens = self._model.tokenize(match[1].translate(self._spellings))
        return [token.id for token in tokens] + self._endings[match[2]]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        if pre_tokenizer is None:
            return text
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
