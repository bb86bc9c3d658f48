"""Tests for the exchange between blocks and buckets, with and without relay stages."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotflow.llm.batches import Words
from lotflow.llm.blocks import Blocks, Exchange, sum_by_key

TEXTS = {n: " ".join(f"w{n * step % 997}" for step in range(300)) for n in range(64)}


def compute_corpus_counts(frame, n_blocks, fan_out):
    """Return the corpus-wide count of each distinct word in each block."""

    def build_requests(docs):
        keys, counts = np.unique(Words.split(docs["text"]).hashes(), return_counts=True)
        return keys, [keys, counts]

    def sum_counts(requests):
        return sum_by_key(requests["key"], requests["count"])[0]

    def build_output(docs, totals):
        words = Words.split(docs["text"])
        words_in_request_order = words.distinct.take(
            np.argsort(words.distinct_hashes())
        )
        return pa.table({"word": words_in_request_order, "total": totals})

    df = frame(TEXTS.items()).withColumn(
        "block", (col("doc_id") % n_blocks).cast("int")
    )
    exchange = Exchange(
        build_requests, [("key", "<u8"), ("count", "<u4")], sum_counts, "<i8"
    )
    return Blocks(df, n_blocks, 3, fan_out).run(
        [exchange], build_output, "word string, total long"
    )


@pytest.mark.parametrize("fan_out", [3, 7, 2048])
def test_responses_preserve_request_order(frame, fan_out):
    expected = Counter(" ".join(TEXTS.values()).split())
    assert set(compute_corpus_counts(frame, 23, fan_out).collect()) == set(
        expected.items()
    )


def test_shuffle_row_count_scales_linearly_with_block_count(frame, monkeypatch):
    shuffle_inputs = []
    original_grouped = Blocks._grouped

    def grouped_spy(self, df, number):
        shuffle_inputs.append(df)
        return original_grouped(self, df, number)

    monkeypatch.setattr(Blocks, "_grouped", grouped_spy)
    compute_corpus_counts(frame, n_blocks=64, fan_out=8)
    assert max(df.count() for df in shuffle_inputs) <= 64 * 8
