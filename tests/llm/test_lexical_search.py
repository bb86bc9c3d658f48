"""Compare ranked search with brute-force BM25 scoring of every item-document pair."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotflow.llm import lexical_search, signatures
from lotflow.llm.batches import Words
from lotflow.llm.lexical_search import SignatureIndex
from lotflow.llm.segment_search import Bm25, TopKRanker, Segment
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    make_overlapping_corpus,
    lower_ascii,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_bm25_search(docs, items, k=50, k1=20, b=50):
    term_freqs_by_doc = {
        doc_id: Counter(terms(text)) for doc_id, text in docs.items() if terms(text)
    }
    num_docs = len(term_freqs_by_doc)
    total_terms = sum(term_freqs.total() for term_freqs in term_freqs_by_doc.values())
    doc_freqs = Counter(
        term for term_freqs in term_freqs_by_doc.values() for term in term_freqs
    )

    def score(query_terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * num_docs // total_terms
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    rows = []
    for item_id, text in items.items():
        scored = sorted(
            (-score(set(terms(text)), term_freqs), doc_id)
            for doc_id, term_freqs in term_freqs_by_doc.items()
        )
        ranked = enumerate(scored[:k], start=1)
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in ranked
            if neg_score
        ]
    return rows


def make_segment(texts):
    return Segment.of(pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts}))


@pytest.fixture
def index_of(frame, tmp_path_factory):
    def build_index(rows, *schema_args):
        index_dir = tmp_path_factory.mktemp("index") / "new"
        return SignatureIndex.build(frame(rows, *schema_args), str(index_dir))

    return build_index


@pytest.mark.parametrize(("k", "k1", "b"), [(50, 20, 50), (3, 12, 75), (1, 0, 100)])
def test_ranks_and_scores_match_reference(
    index_of, frame, small_tasks, monkeypatch, k, k1, b
):
    monkeypatch.setattr(lexical_search, "_SEGMENT_DOCS", 17)
    docs = make_overlapping_corpus(k, count=300)
    items = make_overlapping_corpus(k + 1, count=25)
    result_df = index_of(docs.items()).search(
        frame(items.items(), ITEMS_SCHEMA), k, k1 / 10, b / 100
    )
    assert_rows_equal(result_df, reference_bm25_search(docs, items, k, k1, b))


def test_searches_items_in_batches_across_multiple_indexes(spark, frame, tmp_path):
    docs = make_overlapping_corpus(5)
    items = make_overlapping_corpus(6, count=400)
    index_dirs = [str(tmp_path / name) for name in "ab"]
    for offset, index_dir in enumerate(index_dirs):
        SignatureIndex.build(frame(list(docs.items())[offset::2]), index_dir)
    combined_index = SignatureIndex.open(spark, *index_dirs)
    result_df = combined_index.search(
        frame(items.items(), ITEMS_SCHEMA), k=4, terms_per_scan=20_000
    )
    assert_rows_equal(result_df, reference_bm25_search(docs, items, k=4))


def test_breaks_ties_among_duplicates_by_smallest_doc_id(index_of, frame, small_tasks):
    doc_ids = Random(1).sample(range(10**9), 9000)
    docs = {
        doc_id: "the same text" if doc_id % 3 else f"other {doc_id}"
        for doc_id in doc_ids
    }
    result_df = index_of(docs.items()).search(frame([(1, "Same!")], ITEMS_SCHEMA))
    assert [row.doc_id for row in sorted(result_df.collect())] == sorted(
        i for i in doc_ids if i % 3
    )[:50]


def test_arrow_batch_and_row_group_sizes_are_bounded(
    spark, frame, tmp_path, monkeypatch
):
    text_expr = "concat_ws(' ', transform(sequence(1, 100), n -> sha2(concat(id, ':', n), 512)), id)"
    docs_df = spark.range(4000, numPartitions=2).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    max_bytes = 3 * lexical_search._SEGMENT_BYTES
    original_map_in_arrow = type(docs_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > max_bytes:
                raise ValueError(f"Python was sent a batch of {batch.nbytes} bytes")
            yield batch

    def map_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_size_check)
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    result_df = SignatureIndex.build(docs_df, str(tmp_path / "index")).search(
        frame([(1, "3999")], ITEMS_SCHEMA)
    )
    assert_rows_equal(result_df.select("item_id", "rank", "doc_id"), [(1, 1, 3999)])
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )
    file_metadata = map(pq.read_metadata, tmp_path.glob("index/*.parquet"))
    row_groups = [
        metadata.row_group(i)
        for metadata in file_metadata
        for i in range(metadata.num_row_groups)
    ]
    sizes = [row_group.total_byte_size for row_group in row_groups]
    assert max(sizes) < max_bytes < sum(sizes) / 4
    columns = (
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    )
    assert not any(column.is_stats_set for column in columns)


def test_handles_edge_case_documents_and_items(index_of, frame):
    items = {
        1: "ZEBRA,aardvark_row",
        2: "no\xa0break É 😀 nul",
        3: "é sep\x1c",
        4: LONG_TEXT,
    }
    rows = [
        *items.items(),
        (1, "twice"),
        (1, "twice"),
        (5, None),
        (6, "?!"),
        (7, "absent"),
    ]
    items_df = frame(
        [(*row, "x") for row in [*rows, (None, "zebra")]],
        f"{ITEMS_SCHEMA}, query string",
    )
    result_df = index_of(EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).search(items_df)
    assert_rows_equal(
        result_df,
        reference_bm25_search(EDGE_CASE_DOCUMENTS, items | {1: f"{items[1]} twice"}),
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, ".")],) * 2]
)
def test_input_without_terms_returns_no_rows(index_of, frame, docs, items):
    result_df = index_of(docs).search(frame(items, ITEMS_SCHEMA))
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and result_df.isEmpty()
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 60), st.integers(1, 40), min_size=1), min_size=1
    )
)
def test_saturated_signatures_never_underestimate_term_frequency(term_freqs_by_doc):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(signatures, "_BITS_PER_KEY", 3)
        segment = make_segment(
            [
                "".join(f"t{t} " * n for t, n in term_freqs.items())
                for term_freqs in term_freqs_by_doc
            ]
        )
    upper_bounds = np.zeros((len(term_freqs_by_doc), len(segment.terms)), int)
    hashes = Words(segment.terms, None, None).distinct_hashes()
    for doc_indices, term_indices, max_counts in segment.signatures.ceilings(
        hashes, segment.lengths
    ):
        upper_bounds[doc_indices, term_indices] = max_counts
    assert (
        upper_bounds[segment.bags.docs, segment.bags.terms] >= segment.bags.counts
    ).all()


def test_score_bounds_prune_most_documents_before_rescoring():
    rng = np.random.default_rng(1)
    segment = make_segment(
        [" ".join(map(str, rng.zipf(1.2, 200))) for _ in range(2000)]
    )
    query_terms = [1, 2, 30, 400, 500]
    query = pa.table(
        {"query": [0] * 5, "term": list(map(str, query_terms)), "weight": query_terms}
    )
    ranker = TopKRanker(query, Bm25(2000, 400_000, 20, 50), k=10)
    assert 10 <= ranker.search(segment) < 60
