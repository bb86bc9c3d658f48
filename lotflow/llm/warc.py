"""Read and write WARC archives, storing each payload once and duplicates as revisit records.

Only headers are grouped by payload digest, using partial aggregation, so a heavily duplicated
payload does not cause skew. Revisits are written from those headers, and responses from the
partitions that already hold their payloads. Tasks stream archives one record at a time.

Captures follow `CAPTURE_SCHEMA` whether they come from pages or from archives, so
`write_archives(read_archives(spark, old), new)` deduplicates an existing collection.
"""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    format_string,
    lit,
    lpad,
    octet_length,
    struct,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from lotflow.llm.task_files import (
    create_file,
    require_empty_folder_uri,
    open_file,
    partition_file_name,
)
from lotflow.llm.warc_records import (
    CorruptArchiveError,
    format_record,
    parse_records,
    record_id,
)
from lotflow.operators.joins import bloom_anti_join, lookup_join, deduplicate_by_key
from lotflow.operators.unions import union_merge_schemas
from lotflow.schemas import LONG, TEXT, build_schema
from lotflow.sources.filesystem import create_marker, join
from lotflow.sources.scratch import materialize

CAPTURE_SCHEMA = build_schema(
    page_id=LONG,
    url=TEXT,
    date=TEXT,
    record_type=TEXT,
    payload_sha1=BinaryType(),
    payload_bytes=LONG,
    http_head=BinaryType(),
    payload=BinaryType(),
)

# The WARC 1.1 profile URI for a revisit whose payload is identical to that of another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 8 << 20


def pages_to_captures(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Convert each page (`page_id`, `url`, `html`) to a response with a UTF-8 HTML payload.

    Null HTML becomes an empty payload, and a null URL defaults to `urn:page:<page_id>`. A naive
    `captured_at` is interpreted as UTC. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payload_size = octet_length(payload).cast("long")
    return pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce("url", concat(lit("urn:page:"), "page_id")).alias("url"),
        lit(_format_warc_date(captured_at)).alias("date"),
        lit("response").alias("record_type"),
        unhex(F.sha1(payload)).alias("payload_sha1"),
        payload_size.alias("payload_bytes"),
        format_string(_HTTP_HEADER_TEMPLATE, payload_size)
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures_df: DataFrame, folder: str, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write gzipped archives to a new `folder`, and return each `file` with its `n_records`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the response with the smallest
    `page_id` is kept and all other captures become revisits of it. A revisit with no matching
    response is written without a reference. All records get new IDs and digests, and a `_SUCCESS`
    marker is written last. Rows with a null ID are dropped, and rows are deduplicated by ID,
    keeping the greatest payload. Payloads are never split across records. Empty input writes only
    `_SUCCESS`.
    """
    spark = captures_df.sparkSession
    uri = require_empty_folder_uri(spark, folder)
    written_at = _format_warc_date(datetime.now(UTC))
    valid_df = captures_df.select(CAPTURE_SCHEMA.names).dropna(subset="page_id")
    deduplicated_df = deduplicate_by_key(
        valid_df, "page_id", struct("payload", "url", "date")
    )

    headers_df = materialize(deduplicated_df.drop("payload"))
    is_revisit = (col("record_type") == "revisit") | (
        (col("page_id") != col("original.page_id"))
        & (col("payload_bytes") >= min_revisit_bytes)
    )
    revisits_df = materialize(_join_original_responses(headers_df).filter(is_revisit))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if first_row := next(rows, None):
            name = partition_file_name(".warc.gz")
            n_records = _write_archive(uri, name, written_at, chain([first_row], rows))
            yield pa.RecordBatch.from_pylist([{"file": name, "n_records": n_records}])

    records_df = union_merge_schemas(
        [bloom_anti_join(deduplicated_df, revisits_df.select("page_id")), revisits_df]
    )
    files_df = materialize(
        records_df.mapInArrow(write_partition, "file string, n_records long")
    )
    create_marker(spark, join(folder, "_SUCCESS"))
    return files_df


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the responses and revisits from all `.warc` and `.warc.gz` files under `folder`.

    A response's digest and size are computed from its payload. Records written by other tools get
    a hash of their record ID as `page_id`. A corrupt archive fails the job.
    """
    schema = to_arrow_schema(CAPTURE_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            for capture in _read_archive(uri):
                rows.append(capture if with_payloads else capture | {"payload": None})
                batch_bytes += 1024 + (capture["payload_bytes"] or 0)
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.format("binaryFile").load(folder).select("_metadata.file_path")
    return files_df.mapInArrow(read_partition, CAPTURE_SCHEMA)


def resolve_revisits(captures_df: DataFrame) -> DataFrame:
    """Return all capture headers, joining each revisit to its original response by payload digest.

    A revisit gets that response's `payload_bytes`, and its `page_id` as `refers_to`. If several
    responses match, the one with the smallest ID is used. If none match, both columns are null.
    """
    headers_df = materialize(
        captures_df.select(CAPTURE_SCHEMA.names).drop("payload", "http_head")
    )
    original = when(col("record_type") == "revisit", col("original"))
    resolved_cols = {
        "payload_bytes": coalesce("payload_bytes", original["payload_bytes"]),
        "refers_to": original["page_id"],
    }
    return (
        _join_original_responses(headers_df).withColumns(resolved_cols).drop("original")
    )


def base32_digest(sha1: Column) -> Column:
    """Encode a 20-byte SHA-1 digest in Base32, as used in WARC headers."""
    hex_chunks = (F.hex(substring(sha1, start, 5)) for start in range(1, 20, 5))
    digits = concat(*(lpad(conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks))
    return translate(digits, _DIGITS, _BASE32)


def _format_warc_date(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%Y-%m-%dT%H:%M:%SZ}"


def _join_original_responses(headers_df: DataFrame) -> DataFrame:
    original = F.min(struct("page_id", "url", "date", "payload_bytes")).alias(
        "original"
    )
    responses_df = headers_df.filter(col("record_type") == "response")
    return lookup_join(
        headers_df, responses_df.groupBy("payload_sha1").agg(original), "payload_sha1"
    )


def _write_archive(
    folder: str, name: str, written_at: str, captures: Iterable[dict]
) -> int:
    """Write a `warcinfo` record followed by the captures, each as a separate gzip member."""
    collection = f"{folder}?{written_at}"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(collection, name),
        "WARC-Date": written_at,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    n_records = 0
    with create_file(join(folder, name)) as output:
        output.write(
            gzip.compress(
                format_record(warcinfo_fields, b"software: lotflow\r\n"), mtime=0
            )
        )
        for capture in captures:
            output.write(
                gzip.compress(_format_capture(collection, capture), 3, mtime=0)
            )
            n_records += 1
    return n_records


def _format_capture(collection: str, capture: dict) -> bytes:
    original = capture["original"]
    digest = capture["payload_sha1"]
    record_type = "revisit" if original else capture["record_type"]
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id(collection, capture["page_id"]),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Payload-Digest": digest and f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = capture["http_head"] or b""
    if record_type == "response":
        return format_record(fields, http_head + capture["payload"])
    fields["WARC-Profile"] = _REVISIT_PROFILE
    if original:
        fields["WARC-Refers-To"] = record_id(collection, original["page_id"])
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    return format_record(fields, http_head)


def _read_archive(uri: str) -> Iterator[dict]:
    with open_file(uri) as source:
        stream = (
            pa.CompressedInputStream(source, "gzip") if uri.endswith(".gz") else source
        )
        try:
            for fields, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                if fields.get("warc-type") in ("response", "revisit"):
                    yield _parse_capture(fields, block)
        except (OSError, CorruptArchiveError) as error:
            raise CorruptArchiveError(f"{uri}: {error}") from error


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    if fields["warc-type"] == "revisit":
        http_head, payload = block, None
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        is_http = block.startswith(b"HTTP/")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        http_head = block[: len(block) - len(payload)]
        digest = hashlib.sha1(payload).digest()
    fallback_id = xxhash.xxh64_intdigest(fields["warc-record-id"].encode()) >> 1
    return {
        "page_id": int(fields.get("page-id", fallback_id)),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "payload_sha1": digest,
        "payload_bytes": None if payload is None else len(payload),
        "http_head": http_head,
        "payload": payload,
    }


def _parse_sha1_digest(labelled_digest: str) -> bytes | None:
    """Decode a Base32 or hex SHA-1 digest to bytes. Return `None` for any other algorithm."""
    algorithm, _, encoded = labelled_digest.upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return base64.b32decode(encoded) if len(encoded) == 32 else bytes.fromhex(encoded)
