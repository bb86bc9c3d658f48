"""Production settings shared by the predefined queries and the corpus pipeline."""

import os
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, to_json

from lotflow.llm import packing, toxicity
from lotflow.llm.decontamination import measure_contamination
from lotflow.llm.digest_index import DigestIndex, estimate_num_buckets
from lotflow.llm.lexical_search import SignatureIndex
from lotflow.llm.positional_index import PositionalIndex
from lotflow.llm.tokenizing import DocumentEncoder
from lotflow.sources.filesystem import join
from lotflow.sources.scratch import materialize_result, create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STREAM_END_ID = 1
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
DIGEST_BATCHES = 4
# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at `folder/name.parquet`."""
    return spark.read.parquet(join(os.fspath(folder), f"{name}.parquet"))


def load_word_encoder(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None
) -> DocumentEncoder:
    """Load the production tokenizer from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return DocumentEncoder(spark, os.path.join(folder, TOKENIZER_FILE), end_id)


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set, used only for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `held_out`, `score`, `predicted` (1 for toxic) and JSON `evidence` for each document."""
    _, scores = toxicity.fit_and_score(docs, labels.filter(~is_held_out()))
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def detect_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` with a new digest index, checking each batch against all earlier ones."""
    spark = docs.sparkSession
    n_buckets = estimate_num_buckets(spark, docs.count())
    with closing(
        DigestIndex.open(spark, create_scratch_folder(spark), n_buckets)
    ) as index:
        return index.deduplicate(docs, DIGEST_BATCHES)


def detect_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Measure benchmark contamination in `docs` using a temporary positional index."""
    spark = docs.sparkSession

    def compute() -> DataFrame:
        index = PositionalIndex.build(
            docs, join(create_scratch_folder(spark), "postings")
        )
        return measure_contamination(index, benchmark)

    return materialize_result(spark, compute)


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Rank `docs` by BM25 for each of the `items` using a temporary signature index."""
    spark = docs.sparkSession

    def compute() -> DataFrame:
        return SignatureIndex.build(
            docs, join(create_scratch_folder(spark), "signatures")
        ).search(items)

    return materialize_result(spark, compute)


def pack_documents(
    docs: DataFrame, with_ids: bool, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's checksum, sequence and offset, plus its token `ids` if `with_ids` is set."""
    encoder = load_word_encoder(docs.sparkSession, SEQUENCE_END_ID, tokenizer_dir)
    pieces = packing.split_into_pieces(docs, encoder, SEQUENCE_TOKENS)
    checksummed_pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if not with_ids:
        return packing.assign_sequences(checksummed_pieces.drop("ids"), SEQUENCE_TOKENS)
    assigned_pieces = packing.assign_sequences(checksummed_pieces, SEQUENCE_TOKENS)
    return assigned_pieces.select(*assigned_pieces.drop("ids").columns, "ids")
