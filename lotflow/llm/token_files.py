"""Store a corpus as a single token ID stream in compressed, random-access files.

The output folder contains `part-*.tokens` files in ascending `doc_id` order and a `_manifest`
Parquet table with each file's offset in the stream. The manifest is written last and serves as
the commit marker. Each file contains patched frame-of-reference (PFOR) blocks, followed by an
index and footer of little-endian 64-bit integers:

    the byte offset of each block, plus the end offset of the last block
    the ID of each document
    the token offset of each document, plus the end offset of the last document
    the block count, the document count, and the 8-byte magic number `PFORTOK1`
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotflow.llm.batches import lengths_to_offsets, split_by_weight
from lotflow.llm.corpus import estimate_num_partitions, documents, max_partition_bytes
from lotflow.llm.pfor import BLOCK_SIZE, pack, unpack
from lotflow.llm.task_files import (
    create_file,
    require_empty_folder_uri,
    open_file,
    partition_file_name,
)
from lotflow.llm.tokenizing import DocumentEncoder, EncodedBatch, pack_token_ids
from lotflow.schemas import LONG, TEXT, build_schema
from lotflow.sources.filesystem import qualify_uri, join
from lotflow.sources.inputs import create_literal_df

_MAGIC = b"PFORTOK1"
_FOOTER = "<qq8s"
_MANIFEST_FOLDER = "_manifest"
_FILE_STATS_SCHEMA = build_schema(
    file=TEXT, n_documents=LONG, n_tokens=LONG, n_bytes=LONG
)
_MANIFEST_SCHEMA = build_schema(_FILE_STATS_SCHEMA, start=LONG)
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs_df: DataFrame, folder: str, encoder: DocumentEncoder, percentile: float = 90
) -> DataFrame:
    """Tokenize all documents, write them to a new `folder`, and return the manifest.

    Each block is packed at the bit width that fits `percentile` percent of its token IDs. Null or
    empty text is encoded as just the end-of-document token, and empty input produces an empty
    manifest. Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are
    ignored.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("A percentile lies between 0 and 100")
    spark = docs_df.sparkSession
    uri = require_empty_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = encoder.encode(batches)
        if first_batch := next(encoded_batches, None):
            file_name = partition_file_name(".tokens")
            with create_file(join(uri, file_name)) as output:
                stats = _write_file(
                    output, chain([first_batch], encoded_batches), percentile
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    corpus_df = documents(docs_df)
    partitioned_df = corpus_df.repartitionByRange(
        estimate_num_partitions(corpus_df, max_partition_bytes(spark)), "doc_id"
    )
    stats_df = partitioned_df.sortWithinPartitions("doc_id").mapInArrow(
        write_partition, _FILE_STATS_SCHEMA
    )
    entries, token_offset = [], 0
    for file_stats in sorted(stats_df.collect()):
        entries.append((*file_stats, token_offset))
        token_offset += file_stats.n_tokens
    manifest_df = create_literal_df(spark, entries, _MANIFEST_SCHEMA)
    manifest_df.coalesce(1).write.parquet(join(folder, _MANIFEST_FOLDER))
    return manifest_df


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's stream offset (`start`), `n_tokens` and `ids` (little-endian uint32)."""
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(join(uri, entry["file"])) as source:
                token_file = TokenFile(source)
                lengths = np.diff(token_file.bounds)
                for doc_slice in split_by_weight(lengths, _TOKENS_PER_READ):
                    ids = token_file.read(
                        token_file.bounds[doc_slice.start],
                        token_file.bounds[doc_slice.stop],
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": token_file.doc_ids[doc_slice],
                            "start": entry["start"] + token_file.bounds[doc_slice],
                            "n_tokens": lengths[doc_slice],
                            "ids": pack_token_ids(ids, lengths[doc_slice]),
                        }
                    )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join(folder, _MANIFEST_FOLDER)
    )
    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file.

    Document `doc_ids[i]` spans the token offsets from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, source: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER)
        footer_offset = max(source.size() - footer_size, 0)
        footer = source.read_at(footer_size, footer_offset)
        if len(footer) < footer_size or not footer.endswith(_MAGIC):
            raise ValueError("Not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER, footer)
        section_ends = np.cumsum([n_blocks + 1, n_documents, n_documents + 1])
        index = np.frombuffer(
            source.read_at(8 * section_ends[-1], footer_offset - 8 * section_ends[-1]),
            "<i8",
        )
        self._offsets, self.doc_ids, self.bounds = np.split(index, section_ends[:-1])
        self._source = source

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in `[start, end)`, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"The file has no tokens {start} to {end}")
        offsets = self._offsets[
            start // BLOCK_SIZE : (end + BLOCK_SIZE - 1) // BLOCK_SIZE + 1
        ]
        data = np.frombuffer(
            self._source.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return unpack(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]


def _write_file(
    output: pa.NativeFile, batches: Iterable[EncodedBatch], percentile: float
) -> dict[str, int]:
    doc_ids, lengths, block_sizes = [], [], []

    def write_blocks(ids: np.ndarray) -> None:
        data, sizes = pack(ids, percentile)
        output.write(data)
        block_sizes.append(sizes)

    pending = np.empty(0, np.uint32)
    for batch in batches:
        doc_ids.append(batch.doc_ids)
        lengths.append(batch.lengths)
        pending = np.concatenate([pending, batch.ids])
        full_blocks, pending = np.split(
            pending, [len(pending) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    offsets, bounds = (
        lengths_to_offsets(np.concatenate(sizes)) for sizes in (block_sizes, lengths)
    )
    output.write(np.concatenate([offsets, *doc_ids, bounds]).astype("<i8"))
    output.write(struct.pack(_FOOTER, len(offsets) - 1, len(bounds) - 1, _MAGIC))
    return {
        "n_documents": len(bounds) - 1,
        "n_tokens": int(bounds[-1]),
        "n_bytes": output.tell(),
    }
