"""Queries that run the operators with production settings over a folder of Parquet tables.

The input tables are `documents`, `labels`, `benchmark` and `pages`. Files and indexes are written to
scratch space, and large values such as texts and token ids are returned as digests.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, sha2, size

from lotflow.llm import cross_entropy, jaccard, recipes, substrings, token_files, warc
from lotflow.llm.recipes import read_table
from lotflow.llm.url_filter import apply_url_rules
from lotflow.schemas import TEXT, build_schema
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import create_scratch_folder


def token_stream(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    output_dir = create_scratch_folder(spark)
    encoder = recipes.load_word_encoder(spark, recipes.STREAM_END_ID, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_dir, encoder
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples that support it."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return recipes.classify_toxicity(docs, labels)


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    docs = read_table(spark, folder, "documents")
    return recipes.pack_documents(docs, with_ids=False, tokenizer_dir=tokenizer_dir)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back each record's metadata."""
    output_dir = create_scratch_folder(spark)
    captures = warc.pages_to_captures(
        read_table(spark, folder, "pages"), datetime.now(UTC)
    )
    warc.write_archives(captures, output_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, with_payloads=False)
    )
    digest = warc.base32_digest(col("payload_sha1")).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    dedup_results = recipes.detect_exact_duplicates(
        read_table(spark, folder, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the cleaned text's digest."""
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents by cross-entropy difference against high-quality examples. Lower is better."""
    labels = read_table(spark, folder, "labels")
    high_quality_labels = labels.filter((col("quality") == 1) & ~recipes.is_held_out())
    scores = cross_entropy.cross_entropy_difference(
        read_table(spark, folder, "documents"), high_quality_labels
    )
    return scores.withColumn("held_out", recipes.is_held_out())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return recipes.detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of 0.8 or more on 5-word shingles."""
    return jaccard.cluster_by_jaccard(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return recipes.rank_documents(docs, benchmark)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow or block verdict and matching rule. Unmatched pages are allowed."""
    rules = create_literal_df(
        spark, recipes.URL_RULES, build_schema(host=TEXT, path=TEXT, verdict=TEXT)
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)
