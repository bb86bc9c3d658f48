"""Tests for writing and reading deduplicated WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from lotflow.llm import warc
from lotflow.llm.warc_records import format_record, parse_records, sha1_base32
from lotflow.operators import joins
from tests.llm.corpora import LONG_TEXT

PAGES_SCHEMA = "page_id long, url string, html string, original string, payload string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


@pytest.fixture
def archive(frame, tmp_path):
    def write_pages(pages, **options):
        archive_dir = tmp_path / "web archives"
        captures_df = warc.pages_to_captures(
            frame(pages, PAGES_SCHEMA), datetime(2025, 1, 2, 3, 4, 5)
        )
        warc.write_archives(captures_df, str(archive_dir), **options)
        return archive_dir

    return write_pages


def read_resolved_records(spark, archive_dir):
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(archive_dir)))
    return sorted(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ).collect()
    )


def iter_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(data)
            data = decompressor.unused_data


def test_duplicates_become_revisits_of_min_page_id_across_files(
    spark, archive, small_tasks
):
    html_by_id = {
        key: "hot" if key % 3 else f"page {key % 60}" for key in range(300, 0, -1)
    }
    archive_dir = archive(
        [(key, f"https://example.com/{key}", html) for key, html in html_by_id.items()]
    )
    min_ids = {html: key for key, html in html_by_id.items()}
    assert read_resolved_records(spark, archive_dir) == [
        (
            key,
            *(
                ("response", None)
                if min_ids[html] == key
                else ("revisit", min_ids[html])
            ),
            len(html),
        )
        for key, html in sorted(html_by_id.items())
    ]


def test_avoids_shuffling_most_payloads_when_half_are_duplicates(
    spark, archive, many_partitions, shuffled_columns, monkeypatch
):
    shuffles = []
    join_counts = []
    original_materialize = warc.materialize
    original_join = joins.keep_listed

    def materialize_spy(df):
        shuffles.extend(shuffled_columns(df))
        return original_materialize(df)

    def join_spy(df, *args, **kwargs):
        join_counts.append(df.count())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(warc, "materialize", materialize_spy)
    monkeypatch.setattr(joins, "keep_listed", join_spy)
    archive_dir = archive([(key, "u", f"page {key % 1000}") for key in range(2000)])
    # Only one shuffle carries payloads, and only for the few Bloom filter false positives.
    assert (
        sum("payload#" in columns for columns in shuffles) == 1
        and sum(join_counts) < 10
    )
    assert [row.refers_to for row in read_resolved_records(spark, archive_dir)] == [
        *[None] * 1000,
        *range(1000),
    ]


def test_each_record_is_a_gzip_member_with_standard_headers(archive):
    archive_dir = archive(
        [(1, "https://example.com/a", "same"), (2, "https://example.com/b", "same")]
    )
    records = {}
    for member in iter_gzip_members(archive_dir):
        ((fields, block),) = parse_records(io.BytesIO(member))
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            block + b"\r\n\r\n"
        )
        assert fields["warc-block-digest"] == f"sha1:{sha1_base32(block)}"
        records[fields["warc-type"]] = fields, block
    (response, response_block), (revisit, http_headers) = (
        records["response"],
        records["revisit"],
    )
    assert response_block == http_headers + b"same" and http_headers.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert revisit["warc-refers-to-target-uri"] == "https://example.com/a"
    assert (
        revisit["warc-refers-to-date"]
        == response["warc-date"]
        == "2025-01-02T03:04:05Z"
    )
    assert revisit["warc-payload-digest"] == response["warc-payload-digest"]
    assert revisit["warc-profile"].endswith("identical-payload-digest")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, archive):
    pages = [(key, "u", html) for key, html in enumerate(["abc", "abc", "abé", "abé"])]
    record_types = [
        row.record_type
        for row in read_resolved_records(spark, archive(pages, min_revisit_bytes=4))
    ]
    assert record_types == ["response", "response", "response", "revisit"]


def test_handles_edge_case_rows(spark, archive):
    pages = [
        (1, None, None),
        (2, "u\r\nPage-ID: 9", ""),
        (3, "u", WARC_LIKE_PAYLOAD, "x", "y"),
    ]
    pages += [(4, "u", LONG_TEXT)] * 2 + [
        (5, "u", "a"),
        (5, "u", "b"),
        (None, "u", "no id"),
    ]
    archive_dir = archive(pages)
    assert read_resolved_records(spark, archive_dir)[:2] == [
        (1, "response", None, 0),
        (2, "revisit", 1, 0),
    ]
    records_df = warc.read_archives(spark, str(archive_dir))
    digest = warc.base32_digest(col("payload_sha1")).alias("digest")
    rows = sorted(records_df.select("page_id", "url", "payload", digest).collect())
    payloads = [b"", b"", WARC_LIKE_PAYLOAD.encode(), LONG_TEXT.encode(), b"b"]
    assert [row.payload or b"" for row in rows] == payloads
    assert [row.digest.encode() for row in rows] == [
        base64.b32encode(hashlib.sha1(payload).digest()) for payload in payloads
    ]
    assert [row.url for row in rows[:2]] == ["urn:page:1", "u%0D%0APage-ID: 9"]


def test_handles_empty_input(spark, archive):
    assert read_resolved_records(spark, archive([])) == []


def test_rewriting_third_party_archives_deduplicates_payloads(spark, tmp_path):
    def make_record(name, record_type, block, payload=b""):
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<urn:x:{name}>",
            "WARC-Target-URI": name,
        }
        digest = f"sha1:{hashlib.sha1(payload).hexdigest()}"
        return format_record(fields | {"WARC-Payload-Digest": digest}, block)

    input_dir = tmp_path / "old"
    output_dir = str(tmp_path / "new")
    http_headers = b"HTTP/1.0 200 OK\r\n\r\n"
    input_dir.mkdir()
    duplicates = [
        make_record(name, "response", http_headers + b"body") for name in "ab"
    ]
    revisits = make_record("c", "revisit", http_headers, b"body") + make_record(
        "d", "revisit", http_headers, b"elsewhere"
    )
    (input_dir / "1.warc").write_bytes(
        make_record("r", "request", b"GET /") + duplicates[0]
    )
    (input_dir / "2.warc.gz").write_bytes(gzip.compress(duplicates[1] + revisits))
    warc.write_archives(warc.read_archives(spark, str(input_dir)), output_dir)

    rows = {
        row.url: row
        for row in warc.resolve_revisits(
            warc.read_archives(spark, output_dir)
        ).collect()
    }
    original, duplicate = sorted([rows["a"], rows["b"]])
    assert len(rows) == 4 and original.record_type == "response"
    assert duplicate.refers_to == rows["c"].refers_to == original.page_id
    assert (rows["d"].record_type, rows["d"].refers_to) == ("revisit", None)


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        format_record({"WARC-Type": "response"}, b"x" * 50)[:-20]
    )
    with pytest.raises(PythonException, match="cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()
