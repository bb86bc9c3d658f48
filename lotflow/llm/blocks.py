"""Corpus-wide n-gram statistics without creating a Spark row per word.

Documents are hash-partitioned into blocks by id. Each block emits its distinct keys once, so even
a key that occurs in every document costs one entry per block. Entries are shuffled to buckets by
key and aggregated there, and the results are shuffled back to the block in request order. Entries
carry no document ids or positions, and the texts are shuffled only once across all exchanges.

Entries are batched into compressed packets, one per Spark row. If every block sent a packet to
every bucket, a large corpus would still need about one row per entry. At that scale packets are
routed through relays, which caps a block's fan-out at the number of packets its text can fill.
Each relay adds one shuffle of the entries. With default sizes, no relay is needed up to 128 GB of
text, and one is enough up to 512 TB.

A block holds a quarter of `spark.sql.files.maxPartitionBytes` of text, and a task needs about 30
times that in Python memory. Every step depends only on the rows of its group, so task retries are
deterministic.
"""

import itertools
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from lotflow.llm.batches import lengths_to_offsets, call_and_release_memory
from lotflow.llm.corpus import estimate_num_partitions, max_partition_bytes
from lotflow.operators.unions import union_all

# A packet holds the keys of at least this much text, unless the minimum fan-out applies.
_TEXT_BYTES_PER_PACKET = 8 << 10
_MIN_FAN_OUT = 32

_PACKET_SCHEMA = "sender int, receiver int, entries long, data binary"
_ADDRESS_DTYPE = np.dtype("<i4")
# Sentinel `sender` value for packets that carry a block's own state.
_NO_RECEIVER = -1
_BLOCKS_PER_TASK = 4


class Exchange(NamedTuple):
    """One request-response round trip between the blocks and the buckets.

    `ask` takes a block's documents and its responses from earlier exchanges. It returns sorted
    64-bit hashes, which determine the buckets, and the request columns (dtype `question`) for each
    hash. `answer` takes all requests in a bucket and returns one response (dtype `reply`) for each.

    If `note` is set, `ask` also returns state records of that dtype. Later steps receive that
    state instead of the block's earlier responses, which then need not be shuffled again.
    """

    ask: Callable[..., tuple]
    question: DTypeLike
    answer: Callable[[np.ndarray], np.ndarray]
    reply: DTypeLike
    note: DTypeLike | None = None


@dataclass(frozen=True)
class Blocks:
    """Documents partitioned into `count` blocks, which are distributed over `tasks` tasks.

    Each block, relay or bucket sends at most `fan_out` packets per hop.
    """

    rows: DataFrame
    count: int
    tasks: int
    fan_out: int

    @classmethod
    def deal(cls, docs: DataFrame) -> "Blocks":
        """Hash-partition rows with `doc_id` and `text` evenly into blocks of bounded size."""
        spark = docs.sparkSession
        block_bytes = max_partition_bytes(spark) // _BLOCKS_PER_TASK
        n_blocks = estimate_num_partitions(docs, block_bytes)
        n_tasks = max(
            spark.sparkContext.defaultParallelism, -(-n_blocks // _BLOCKS_PER_TASK)
        )
        block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int")
        fan_out = max(block_bytes // _TEXT_BYTES_PER_PACKET, _MIN_FAN_OUT)
        return cls(docs.withColumn("block", block_id), n_blocks, n_tasks, fan_out)

    def run(
        self,
        exchanges: Sequence[Exchange],
        finalize: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run the exchanges, then apply `finalize` to each block's documents and responses."""
        response_dfs: list[DataFrame] = []
        dtypes: list[DTypeLike] = []
        grid = _Grid.spanning(self.count, self.fan_out)
        relay_digits = range(grid.digits - 1)
        for exchange in exchanges:
            request_df = self._visit(
                partial(grid.ask, exchange), response_dfs, dtypes, _PACKET_SCHEMA
            )
            request_hops = (
                partial(grid.relay, digit, exchange.question)
                for digit in reversed(relay_digits)
            )
            response_hops = (
                partial(grid.relay, digit + 1, exchange.reply) for digit in relay_digits
            )
            response_df = self._pass_on(
                request_df,
                [*request_hops, partial(grid.answer, exchange), *response_hops],
            )
            if exchange.note:
                response_dfs, dtypes = [], [exchange.note]
            step_index = when(col("sender") == _NO_RECEIVER, 0).otherwise(len(dtypes))
            response_dfs = [*response_dfs, response_df.withColumn("step", step_index)]
            dtypes = [*dtypes, exchange.reply]
        return self._visit(finalize, response_dfs, dtypes, schema)

    def _pass_on(self, packets: DataFrame, handlers: Iterable[Callable]) -> DataFrame:
        for handler in handlers:
            packets = self._grouped(packets, "receiver").applyInArrow(
                _with_state_passthrough(handler), _PACKET_SCHEMA
            )
        return packets

    def _visit(
        self,
        func: Callable[..., pa.Table],
        response_dfs: Sequence[DataFrame],
        dtypes: Sequence[DTypeLike],
        schema: str,
    ) -> DataFrame:
        def apply_with_responses(docs: pa.Table, packets: pa.Table) -> pa.Table:
            responses = (
                _decode_packets(
                    packets.filter(packets["step"].to_numpy() == step_index), dtype
                )[1]
                for step_index, dtype in enumerate(dtypes)
            )
            return call_and_release_memory(func, docs.sort_by("doc_id"), *responses)

        grouped_docs = self._grouped(self.rows, "block")
        if not response_dfs:
            return grouped_docs.applyInArrow(
                lambda docs: call_and_release_memory(func, docs.sort_by("doc_id")),
                schema,
            )
        grouped_packets = self._grouped(union_all(response_dfs), "receiver")
        return grouped_docs.cogroup(grouped_packets).applyInArrow(
            apply_with_responses, schema
        )

    def _grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to tasks round-robin. Hashing would give some tasks 3x the average load."""
        return df.repartitionById(self.tasks, col(id_col)).groupBy(id_col)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Sum each column by key and return the group total for every entry."""
    group_ids = pd.factorize(keys)[0]
    return [
        np.bincount(group_ids, column).astype(np.int64)[group_ids] for column in columns
    ]


def _with_state_passthrough(
    handler: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    def wrapper(packets: pa.Table) -> pa.Table:
        is_state = packets["sender"].to_numpy() == _NO_RECEIVER
        processed = (
            []
            if is_state.all()
            else [call_and_release_memory(handler, packets.filter(~is_state))]
        )
        return pa.concat_tables(
            [packets.filter(is_state), *processed], promote_options="permissive"
        )

    return wrapper


class _Grid(NamedTuple):
    """Routing topology in which block, relay and bucket ids have `digits` digits in base `base`.

    Every entry has an address, initially its bucket id. Each hop swaps one digit of the address
    with the same digit of the sender's id. An entry therefore reaches its bucket with its source
    block as the address, and the same hops in reverse route it back. All hops preserve entry order.
    """

    base: int
    digits: int

    @classmethod
    def spanning(cls, n_blocks: int, fan_out: int) -> "_Grid":
        digits = next(n for n in itertools.count(1) if fan_out**n >= n_blocks)
        return cls(
            next(base for base in itertools.count(1) if base**digits >= n_blocks),
            digits,
        )

    def ask(
        self, exchange: Exchange, docs: pa.Table, *responses: np.ndarray
    ) -> pa.Table:
        hashes, columns, *states = exchange.ask(docs, *responses)
        buckets = (hashes >> np.uint64(32)) * np.uint64(
            self.base**self.digits
        ) >> np.uint64(32)
        requests = np.rec.fromarrays(columns, dtype=exchange.question)
        block_id = docs["block"][0].as_py()
        request_packets = self._send(
            self.digits - 1, block_id, buckets.astype(_ADDRESS_DTYPE), requests
        )
        state_packets = [
            _encode_packets(
                _NO_RECEIVER, [block_id], [len(s)], np.zeros(len(s), _ADDRESS_DTYPE), s
            )
            for s in states
        ]
        return pa.concat_tables([request_packets, *state_packets])

    def relay(self, digit: int, dtype: DTypeLike, packets: pa.Table) -> pa.Table:
        return self._send(
            digit, packets["receiver"][0].as_py(), *_decode_packets(packets, dtype)
        )

    def answer(self, exchange: Exchange, packets: pa.Table) -> pa.Table:
        block_ids, requests = _decode_packets(packets, exchange.question)
        responses = exchange.answer(requests).astype(exchange.reply)
        return self._send(0, packets["receiver"][0].as_py(), block_ids, responses)

    def _send(
        self, digit: int, sender: int, addresses: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        stride = self.base**digit
        src_digit = sender // stride % self.base
        dst_digits = addresses // stride % self.base
        order = np.argsort(
            dst_digits.astype(np.min_scalar_type(self.base)), kind="stable"
        )
        counts = np.bincount(dst_digits)
        new_addresses = addresses + (src_digit - dst_digits) * stride
        used_digits = np.flatnonzero(counts)
        receivers = sender + (used_digits - src_digit) * stride
        return _encode_packets(
            sender,
            receivers,
            counts[used_digits],
            new_addresses.take(order),
            records.take(order),
        )


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.frombuffer(values, np.uint8).reshape(-1, values.itemsize)


def _encode_packets(
    sender: int, receivers: Sequence, entry_counts: Sequence, *columns: np.ndarray
) -> pa.Table:
    """Encode one compressed packet per receiver, byte-shuffled so that zero bytes compress away."""
    codec = pa.Codec("zstd")
    matrices = list(map(_as_byte_matrix, columns))
    row_slices = itertools.starmap(
        slice, itertools.pairwise(lengths_to_offsets(entry_counts))
    )
    payloads = (
        b"".join(matrix[rows].T.tobytes() for matrix in matrices) for rows in row_slices
    )
    return pa.table(
        {
            "sender": np.full(len(receivers), sender, np.int32),
            "receiver": np.array(receivers, np.int32),
            "entries": entry_counts,
            "data": pa.array(
                [codec.compress(data, asbytes=True) for data in payloads], pa.binary()
            ),
        }
    )


def _decode_packets(
    packets: pa.Table, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into addresses and records, ordered by sender."""
    codec = pa.Codec("zstd")
    packets = packets.sort_by("sender")
    offsets = lengths_to_offsets(packets["entries"].to_numpy())
    addresses = np.empty(offsets[-1], _ADDRESS_DTYPE)
    records = np.empty(offsets[-1], dtype)
    address_bytes = _as_byte_matrix(addresses)
    record_bytes = _as_byte_matrix(records)
    address_width = addresses.itemsize
    entry_width = addresses.itemsize + records.itemsize
    for start, end, data in zip(offsets, offsets[1:], packets["data"]):
        payload = codec.decompress(data.as_buffer(), (end - start) * entry_width)
        matrix = np.frombuffer(payload, np.uint8).reshape(entry_width, -1).T
        address_bytes[start:end], record_bytes[start:end] = (
            matrix[:, :address_width],
            matrix[:, address_width:],
        )
    return addresses, records
