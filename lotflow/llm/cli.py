"""CLI for the text operators. Each command reads Parquet or WARC and writes a new directory."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lotflow.llm import chat, packing, recipes, toxicity, warc
from lotflow.llm.cross_entropy import ModelSettings, cross_entropy_difference
from lotflow.llm.digest_index import DigestIndex
from lotflow.llm.jaccard import cluster_by_jaccard
from lotflow.llm.lexical_search import SignatureIndex
from lotflow.llm.spelling import SpellingRules, group_spelling_variants, extract_words
from lotflow.llm.substrings import remove_duplicate_substrings
from lotflow.llm.token_files import write_token_files
from lotflow.llm.tokenizing import DocumentEncoder
from lotflow.llm.url_filter import ALLOW, apply_url_rules
from lotflow.session import build_session


def score_toxicity(documents: DataFrame, labels: DataFrame, output: str) -> None:
    """Score each document's toxicity by a k-nearest-neighbour vote over labelled examples."""
    toxicity.fit_and_score(documents, labels)[1].write.parquet(output)


def score_likeness(
    documents: DataFrame, target: DataFrame, output: str, order: int = 2
) -> None:
    """Score each document by cross-entropy difference against the doc_ids in the target table."""
    cross_entropy_difference(documents, target, ModelSettings(order)).write.parquet(
        output
    )


def find_copies(
    documents: DataFrame, index: str, output: str, batches: int = 1
) -> None:
    """Deduplicate documents against a digest index (created if missing) and add them to it."""
    digest_index = DigestIndex.open(documents.sparkSession, index)
    digest_index.deduplicate(documents, batches).write.parquet(output)


def find_near_copies(
    documents: DataFrame, output: str, n: int = 5, threshold: float = 0.8
) -> None:
    """Cluster near-duplicate documents by the Jaccard similarity of their word n-grams."""
    cluster_by_jaccard(documents, n, threshold).write.parquet(output)


def find_contamination(documents: DataFrame, benchmark: DataFrame, output: str) -> None:
    """Measure how much of each document overlaps with a benchmark."""
    recipes.detect_contamination(documents, benchmark).write.parquet(output)


def find_spellings(
    documents: DataFrame,
    output: str,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> None:
    """Map each word to a more frequent spelling at edit distance 1."""
    rules = SpellingRules(min_length, min_count, dominance)
    group_spelling_variants(extract_words(documents, min_length), rules).write.parquet(
        output
    )


def index_terms(documents: DataFrame, index: str) -> None:
    """Build the Bloom signature index used by the search command."""
    SignatureIndex.build(documents, index)


def search(
    items: DataFrame,
    index: str,
    output: str,
    top: int = 50,
    k1: float = 2.0,
    b: float = 0.5,
) -> None:
    """Rank the indexed documents by BM25, using each item's text as the query."""
    SignatureIndex.open(items.sparkSession, index).search(
        items, top, k1, b
    ).write.parquet(output)


def filter_urls(
    pages: DataFrame, rules: DataFrame, output: str, default: str = ALLOW
) -> None:
    """Allow or block each page by the longest rule (host, path, verdict) that matches its URL."""
    apply_url_rules(pages, rules, default).write.parquet(output)


def cut_repeats(documents: DataFrame, output: str, window: int = 13) -> None:
    """Remove duplicate substrings that already occur in an earlier document."""
    remove_duplicate_substrings(documents, window).write.parquet(output)


def format_chats(turns: DataFrame, output: str) -> None:
    """Format each conversation for training and compute its loss spans."""
    chat.format_conversations(turns).write.parquet(output)


def pack(
    documents: DataFrame,
    tokenizer: str,
    output: str,
    length: int = 2048,
    end_id: int = 0,
) -> None:
    """Pack the documents' token ids into sequences."""
    encoder = DocumentEncoder(documents.sparkSession, tokenizer, end_id)
    assigned_df = packing.assign_sequences(
        packing.split_into_pieces(documents, encoder, length), length
    )
    packing.build_sequences(assigned_df).write.parquet(output)


def write_tokens(
    documents: DataFrame, tokenizer: str, output: str, end_id: int = 1
) -> None:
    """Write the documents' token ids as one compressed stream."""
    write_token_files(
        documents, output, DocumentEncoder(documents.sparkSession, tokenizer, end_id)
    )


def archive_pages(pages: DataFrame, output: str, min_revisit_bytes: int = 0) -> None:
    """Write pages as WARC archives with deduplicated payloads."""
    warc.write_archives(
        warc.pages_to_captures(pages, datetime.now(UTC)), output, min_revisit_bytes
    )


def rewrite_archives(archives: str, output: str, min_revisit_bytes: int = 0) -> None:
    """Copy the response and revisit records of WARC archives, deduplicating payloads."""
    captures = warc.read_archives(SparkSession.active(), archives)
    warc.write_archives(captures, output, min_revisit_bytes)


COMMANDS = (
    score_toxicity,
    score_likeness,
    find_copies,
    find_near_copies,
    find_contamination,
    find_spellings,
    index_terms,
    search,
    filter_urls,
    cut_repeats,
    format_chats,
    pack,
    write_tokens,
    archive_pages,
    rewrite_archives,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a subcommand for each of `COMMANDS`. Parameters with a default become options."""
    parser = argparse.ArgumentParser(
        prog="lotflow.llm", description="Training text on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for param in inspect.signature(command).parameters.values():
            if param.default is param.empty:
                type_label = (
                    "Parquet table" if param.annotation is DataFrame else "path"
                )
                subparser.add_argument(param.name, help=type_label)
            else:
                flag = f"--{param.name.replace('_', '-')}"
                help_text = f"default: {param.default}"
                subparser.add_argument(
                    flag, type=param.annotation, default=param.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. The process exits with a non-zero status on any failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session()
    for name, annotation in inspect.get_annotations(command).items():
        if annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    command(**options)
