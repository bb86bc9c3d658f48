"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_SCHEMA, EDGE_CASE_DOCUMENTS, EDGE_CASE_ROWS

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, TOXIC = range(100, 200), range(200, 240)
EXACT_COPY = 300
NEAR_COPY = 301
QUOTING = 302
BARELY_QUOTING = 303
DROPPED_IDS_BY_STAGE = {
    "toxicity": {*TOXIC},
    "exact_dedup": {EXACT_COPY, -(2**63), 1, 2**63 - 1},
    "ngram_jaccard_join": {EXACT_COPY, NEAR_COPY, 2**63 - 1},
    "benchmark_decontamination": {QUOTING},
    "best_fit_packing": set(),
}


def make_random_text(seed, num_words=60):
    rng = Random(seed)
    return " ".join(f"{rng.randrange(5000)}th" for _ in range(num_words))


TEXTS = {
    **{doc_id: make_random_text(doc_id) for doc_id in CLEAN},
    **{doc_id: f"{make_random_text(doc_id)} blorg" for doc_id in TOXIC},
    EXACT_COPY: make_random_text(100).replace(" ", "\n"),
    NEAR_COPY: f"{make_random_text(101)} more",
    QUOTING: f"{make_random_text(1)} {make_random_text(0, 13)}",
    BARELY_QUOTING: f"{make_random_text(2, 300)} {make_random_text(0, 13)}",
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(120, 230)]
    for table_name, df in {
        "documents": frame(
            [*TEXTS.items(), *EDGE_CASE_ROWS],
            f"{EDGE_CASE_SCHEMA}, `a.b` map<int, int>",
        ),
        "labels": frame(labels, "doc_id long, toxic int"),
        "benchmark": frame(
            [("item", make_random_text(0, 30))], "item_id string, text string"
        ),
    }.items():
        df.write.parquet(str(corpus_dir / f"{table_name}.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


@pytest.fixture(scope="module")
def results(spark, docs, folder):
    """Return futures for the end-to-end run and for each stage on full and empty input."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {"run": pool.submit(corpus_pipeline.run, spark, folder)} | {
            name: [
                pool.submit(stage, spark, df, folder) for df in (docs, docs.limit(0))
            ]
            for name, stage in STAGES.items()
        }


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_drops_expected_documents_and_preserves_schema(
    results, docs, name
):
    filtered_df = results[name][0].result()
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row
        for row in (TEXTS | EDGE_CASE_DOCUMENTS).items()
        if row[0] not in DROPPED_IDS_BY_STAGE[name]
    ]
    assert sorted(
        (row.doc_id, row.text or "") for row in filtered_df.collect()
    ) == sorted(expected)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(results, name):
    full_df, empty_df = (future.result() for future in results[name])
    assert empty_df.collect() == [] and empty_df.dtypes == full_df.dtypes


def test_packing_stage_includes_all_documents(results):
    packed_rows = results["best_fit_packing"][0].result().collect()
    assert {row.doc_id for row in packed_rows} == {*TEXTS, *EDGE_CASE_DOCUMENTS}


def test_pipeline_packs_only_documents_passing_all_filters(results):
    packed_ids = {row.doc_id for row in results["run"].result().collect()}
    assert packed_ids == {*TEXTS, *EDGE_CASE_DOCUMENTS}.difference(
        *DROPPED_IDS_BY_STAGE.values()
    )
