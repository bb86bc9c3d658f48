"""Synthetic documents and basic tokenization helpers for the brute-force reference checks."""

import re
from random import Random

WHITESPACE = " \t\n\v\f\r"
LONG_TEXT = " ".join(f"w{number * 7919 % 30_011}" for number in range(40_000))

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "block",
    "terms",
    "label",
    "digest",
    "position",
    "word",
    "score",
    "_row",
    "_part",
)
EDGE_CASE_SCHEMA = ", ".join(
    ["doc_id long, text string", *(f"{name} string" for name in CONFLICTING_COLUMNS)]
)
# The documents expected from EDGE_CASE_ROWS after deduplication and null handling.
EDGE_CASE_DOCUMENTS = {
    -(2**63): "",
    1: "",
    2: " \t\r\n",
    3: "twice the same row",
    4: "zebra wins",
    5: "nul\x00 sep\x1cfile no\xa0break É 😀",
    6: LONG_TEXT,
    2**63 - 1: LONG_TEXT,
}
EDGE_CASE_ROWS = [
    (doc_id, text, *[text and "x"] * len(CONFLICTING_COLUMNS))
    for doc_id, text in [
        *(EDGE_CASE_DOCUMENTS | {-(2**63): None}).items(),
        (3, "twice the same row"),
        (4, "aardvark loses"),
        (4, None),
        (None, "no id"),
        (None, None),
    ]
]


def split(text):
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_overlapping_corpus(seed, count=120):
    """Generate texts with sparse random IDs, mostly copies, edits, excerpts or splices of others."""
    rng, texts = Random(seed), []

    def generate_words(length):
        vocab_size = rng.choice([2, 6, 500])
        return [
            f"{rng.choice('aaaAé')}{rng.randrange(vocab_size)}" for _ in range(length)
        ]

    for _ in range(count):
        words = list(rng.choice(texts)) if rng.random() < len(texts) / 30 - 0.3 else []
        words = words or generate_words(rng.choice([0, 2, 5, 12, 13, 14, 40, 90, 150]))
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(words))
            source_words = rng.choice(texts or [[]])
            insertion = rng.choice(
                [[], generate_words(1), source_words[pos : pos + rng.randint(5, 20)]]
            )
            words[pos : pos + rng.randrange(3)] = insertion
        texts.append(words)
    doc_ids = rng.sample(range(-1000, 10**12), count)
    documents = (
        "".join(word + rng.choice([*WHITESPACE, "  "]) for word in words)
        for words in texts
    )
    return dict(zip(doc_ids, documents))
