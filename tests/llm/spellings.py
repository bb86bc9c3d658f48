"""Brute-force reference for spelling groups that enumerates every single edit of every word."""

import re

from tests.llm.corpora import lower_ascii


def runs(text):
    return re.findall("[A-Za-z\u00c0-\u00ff]+", lower_ascii(text))


def reference_spelling_corrections(
    counts, min_length=5, min_count=3, min_count_ratio=2
):
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(vocab))]

    def find_neighbours(word):
        splits = [
            (word[:pos], word[pos + gap :])
            for pos in range(len(word) + 1)
            for gap in (0, 1)
        ]
        candidates = {
            prefix + letter + suffix for prefix, suffix in splits for letter in letters
        }
        return [other for other in candidates if other in vocab and other != word]

    neighbours = {word: find_neighbours(word) for word in vocab}
    corrections = {}
    for word, word_neighbours in neighbours.items():
        best = min(
            word_neighbours, key=lambda other: (-vocab[other], other), default=None
        )
        corrections[word] = (
            best if best and vocab[best] >= min_count_ratio * vocab[word] else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(corrections[word]),
        )
        for word, n in vocab.items()
    ]
