"""Batch-level text utilities: size-bounded rebatching, word tokenization and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Result = TypeVar("Result")

# 2^64 divided by the golden ratio: an odd multiplier that mixes each input bit into higher bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    ).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in batches of about `max_bytes` of `text`. A single text is never split."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Return unused memory to the OS, since workers are long-lived and other stages need it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def call_and_release_memory(func: Callable[..., Result], *args) -> Result:
    """Call `func(*args)`, release unused memory, and return the result."""
    result = func(*args)
    release_memory()
    return result


class Words(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as `codes` into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Tokenize on ASCII whitespace: space, and tab through carriage return."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().dictionary_encode()
        lengths = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_word], lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return ranges(np.zeros_like(self.lengths), self.lengths)

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return hash_words(self.distinct)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence."""
        return self.distinct_hashes()[self.codes]


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Remix 64-bit hashes so that both the high and the low bits depend on the whole input."""
    multiplied = hashes * _HASH_MULTIPLIER
    return multiplied ^ multiplied >> np.uint64(32)


def hash_ngrams(hashes: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Return a hash of the n-gram ending at each word.

    `lengths` holds the word count of each text. An n-gram that would start before its text is
    padded, so it only matches an identical prefix of another text.
    """
    text_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    ngram_hashes = hashes
    for width in range(2, n + 1):
        ngram_hashes = np.roll(ngram_hashes, 1)
        ngram_hashes[text_starts] = width
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += hashes
    return ngram_hashes
