"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Filter stages return one row per retained `doc_id` and preserve all input columns, regardless of
their names. Every stage treats null text as empty, drops rows with a null id, deduplicates by id
(keeping the row with the greatest text value), and returns no rows for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotflow.llm import recipes
from lotflow.llm.corpus import drop_documents
from lotflow.llm.jaccard import cluster_by_jaccard
from lotflow.llm.packing import build_sequences
from lotflow.session import build_session
from lotflow.sources.scratch import discard, materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest neighbors in `labels`.

    All documents are kept if there are no labels.
    """
    scores = recipes.classify_toxicity(
        docs, recipes.read_table(spark, sf_dir, "labels")
    )
    return drop_documents(docs, scores.filter(col("predicted") == 1))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, including blank texts.

    Keeps the longest text, breaking ties by smallest id.
    """
    return drop_documents(
        docs, recipes.detect_exact_duplicates(docs).filter(~col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Each blank text is its own cluster."""
    clusters = cluster_by_jaccard(docs)
    return drop_documents(docs, clusters.filter(col("component_id") != col("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that overlap `benchmark`."""
    overlap = recipes.detect_contamination(
        docs, recipes.read_table(spark, sf_dir, "benchmark")
    )
    return drop_documents(docs, overlap.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and assigned sequence.

    An empty text produces only the end-of-text token.
    """
    return recipes.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = recipes.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        discard(docs)
        docs = stage_output
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    packed_chunks = run(build_session("corpus-pipeline"), args.tables)
    build_sequences(packed_chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
