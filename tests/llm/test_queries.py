"""Validate the built-in queries on realistic tables against reference SQL or held-out labels."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from lotflow import definitions
from lotflow.llm import queries
from tests.comparing import SPARK_TYPES, assert_rows_equal

QUERIES_WITH_DEFINITIONS = (
    "archived_pages",
    "benchmark_overlap",
    "exact_duplicates",
    "near_duplicates",
    "ranked_documents",
    "repeated_passages",
    "url_verdicts",
)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def get_labeled_holdout(result_df, data_dir):
    labeled_pdf = result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert labeled_pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labeled_pdf.doc_id
    ]
    return labeled_pdf[labeled_pdf.held_out]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def sample_ids(sample_dir, token_ids):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    return dict(zip(docs_pdf.doc_id, map(token_ids, docs_pdf.text)))


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, sample_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(definitions.build_sql(name))
    result_df = getattr(queries, name)(spark, sample_dir)
    expected_types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(result_df, expected.fetchall())


def test_token_stream_matches_reference_tokenizer(spark, sample_dir, sample_ids):
    expected, start = [], 0
    for doc_id, ids in sample_ids.items():
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 1])))
        start += len(ids) + 1
    assert_rows_equal(queries.token_stream(spark, sample_dir), expected)


def test_packing_uses_near_optimal_sequence_count(spark, sample_dir, sample_ids):
    result_pdf = queries.packed_sequences(spark, sample_dir).toPandas()
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := [*ids, 0][start:][:2048]),
            checksum(piece),
        )
        for doc_id, ids in sample_ids.items()
        for start in range(0, len(ids) + 1, 2048)
    ]
    assert_rows_equal(result_pdf.iloc[:, :5].values.tolist(), expected)
    sequence_lengths = result_pdf.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) < sequence_lengths.sum() / 2048 + 2
    )


def test_predicts_toxicity_for_held_out_documents(spark, large_dir):
    holdout_pdf = get_labeled_holdout(
        queries.toxicity_scores(spark, large_dir), large_dir
    )
    assert roc_auc(holdout_pdf.score, holdout_pdf.toxic) > 0.95
    assert (holdout_pdf.predicted == holdout_pdf.toxic).mean() > 0.96
    assert holdout_pdf.score.mean() == pytest.approx(holdout_pdf.toxic.mean(), abs=0.02)


def test_high_quality_held_out_documents_score_lower(spark, large_dir):
    holdout_pdf = get_labeled_holdout(
        queries.quality_scores(spark, large_dir), large_dir
    )
    assert (
        roc_auc(-holdout_pdf.score, holdout_pdf.quality) > 0.9
        and not holdout_pdf.in_target.any()
    )
