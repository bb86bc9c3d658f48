"""Tests for parity with the tokenizers library, block compression and token file round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotflow.llm.batches import lengths_to_offsets
from lotflow.llm.pfor import pack, unpack
from lotflow.llm.task_files import create_file
from lotflow.llm.token_files import TokenFile, read_token_files, write_token_files
from lotflow.llm.tokenizing import CachingTokenizer, DocumentEncoder
from tests.builders import Stop
from tests.llm.corpora import (
    EDGE_CASE_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    WHITESPACE,
    make_overlapping_corpus,
)

COMBINING_CHARS = [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT BELOW}",
    "\N{DEVANAGARI LETTER QA}",
]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE,
    *COMBINING_CHARS,
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    *"eJÉΣİ.,",
    "<|endoftext|>",
    "12",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module")
def forgetful(tokenizer_file):
    return CachingTokenizer(
        Path(tokenizer_file).read_text(encoding="utf-8"), capacity=40
    )


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_file):
    return DocumentEncoder(spark, tokenizer_file, end_id=1)


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(forgetful, token_ids, texts):
    ids, lengths = forgetful.encode(pa.array(texts))
    assert forgetful.by_word and forgetful.direct
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, lengths.cumsum()[:-1])
    ] == [token_ids(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_file):
    tokenizer_json = (
        Path(tokenizer_file).with_name("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    text = "two  spaces\n\nand lines "
    ids, _ = CachingTokenizer(tokenizer_json).encode(pa.array([text, ""]))
    assert ids.tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 700), st.integers(0, 32), st.integers(0, 100)
)
def test_pfor_blocks_round_trip(seed, count, bit_width, percentile):
    rng = np.random.default_rng(seed)
    bit_widths = np.where(
        rng.random(count) < 0.9, bit_width, rng.integers(0, 33, count)
    )
    values = rng.integers(0, 2**bit_widths).astype(np.uint32)
    data, block_sizes = pack(values, percentile)
    assert (
        unpack(data, lengths_to_offsets(block_sizes)[:-1])[:count].tolist()
        == values.tolist()
    )


def test_base_value_and_outlier_do_not_increase_bit_width():
    values = 40_000 + np.arange(128) % 8
    values[5] += 1 << 20
    header_bytes = 7
    slot_bytes = 128 * 3 // 8
    exception_bytes = 1 + 3
    assert pack(values)[1].tolist() == [header_bytes + slot_bytes + exception_bytes]
    assert pack(values, percentile=100)[1].tolist() == [header_bytes + 128 * 21 // 8]


def assert_round_trip(spark, output_dir, texts, token_ids):
    expected, start = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*token_ids(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected


def test_token_files_are_ordered_and_support_random_access(
    spark, frame, encoder, token_ids, small_tasks, tmp_path
):
    texts = make_overlapping_corpus(seed=1)
    output_dir = tmp_path / "token files"
    write_token_files(frame(texts.items()), str(output_dir), encoder)
    assert_round_trip(spark, output_dir, texts, token_ids)

    files = [
        TokenFile(pa.OSFile(str(path))) for path in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(files) > 2 and [
        doc_id for file in files for doc_id in file.doc_ids
    ] == sorted(texts)
    stream = [
        token for doc_id in files[0].doc_ids for token in [*token_ids(texts[doc_id]), 1]
    ]
    for start, end in [(0, 0), (127, 129), (128, 256), (300, len(stream))]:
        assert files[0].read(start, end).tolist() == stream[start:end]
    with pytest.raises(FileExistsError):
        write_token_files(frame([]), str(output_dir), encoder)


def test_handles_edge_case_rows_and_empty_input(
    spark, frame, encoder, token_ids, tmp_path
):
    write_token_files(
        frame(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA), str(tmp_path / "odd"), encoder
    )
    assert_round_trip(spark, tmp_path / "odd", EDGE_CASE_DOCUMENTS, token_ids)
    assert write_token_files(frame([]), str(tmp_path / "none"), encoder).isEmpty()
    assert_round_trip(spark, tmp_path / "none", {}, token_ids)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_file_creation_is_atomic_and_idempotent(tmp_path):
    target_path = tmp_path / "part"
    with pytest.raises(Stop), create_file(target_path.as_uri()) as output:
        output.write(b"half")
        raise Stop
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file(target_path.as_uri()) as output:
            output.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
