"""Tests for the CLI, using two synthetic documents."""

import pytest

from lotflow.llm import warc
from lotflow.llm.cli import COMMANDS, build_parser, main


@pytest.fixture
def table_at(frame, tmp_path):
    def write_table(schema):
        frame([(1, "a b c"), (2, "a b c")], schema).write.parquet(
            str(tmp_path / "table")
        )
        return str(tmp_path / "table")

    return write_table


def test_passes_options_to_operator(spark, table_at, tmp_path):
    output_path = str(tmp_path / "cut")
    main(
        [
            "cut-repeats",
            table_at("doc_id long, text string"),
            output_path,
            "--window",
            "3",
        ]
    )
    assert [
        row.n_removed for row in sorted(spark.read.parquet(output_path).collect())
    ] == [0, 3]


def test_writes_then_deduplicates_archives(spark, table_at, tmp_path):
    pages_path = table_at("page_id long, html string, url string")
    original_dir = str(tmp_path / "full")
    deduplicated_dir = str(tmp_path / "lean")
    main(["archive-pages", pages_path, original_dir, "--min-revisit-bytes", "100"])
    main(["rewrite-archives", original_dir, deduplicated_dir])
    for archive_dir, second_record_type in [
        (original_dir, "response"),
        (deduplicated_dir, "revisit"),
    ]:
        records = sorted(warc.read_archives(spark, archive_dir).collect())
        assert [record.record_type for record in records] == [
            "response",
            second_record_type,
        ]


def test_help_lists_all_commands():
    assert all(
        command.__name__.replace("_", "-") in build_parser().format_help()
        for command in COMMANDS
    )
