"""Pair streamed prices and mileages by position, buffering unmatched fields in keyed state.

Each key covers one segment, a range of positions within a search. This spreads even a very long
result list across tasks and bounds the state per key. A batch reads and writes state only for the
keys it contains. Completed pairs are evicted, and a key is removed once it has no pending fields.

Accessing a key's state costs far more than pairing its fields, so each batch first assembles its
segments in bulk. Fully paired segments then bypass the state store.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    from_json,
    inline,
    least,
    lit,
    nullif,
    pmod,
    shiftright,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lotflow.functions.numbers import band_start
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed
from lotflow.operators.per_batch import deduplicate_within_batch
from lotflow.prices.scrapes import with_price_and_mileage
from lotflow.schemas import SCRAPE_KEY, SCRAPE_FIELDS
from lotflow.sources.scratch import materialize

POSITIONS_PER_KEY = 4096

# Marks a non-numeric value. It is still buffered so that its counterpart does not stay pending.
_NULL_SENTINEL = -1
# Replaces the search in the grouping key of fully paired segments. These keys hold no state.
_PASSTHROUGH_KEY = ""
_BUCKETS_PER_TASK = 32
# Larger buckets are merged in chunks. Pairs split across chunks are matched in the stateful step.
_PORTION_BYTES = 32 << 20
_SEGMENT_SCHEMA = (
    "search string, first long, slots array<long>, numbers array<long>, paired boolean"
)


def pair_listing_fields(listing_fields: DataFrame) -> DataFrame:
    """Pair streamed prices and mileages into offers, emitting each in the batch that completes it."""
    parsed = with_price_and_mileage(
        listing_fields.filter(col("field").isin("price", "mileage"))
    )
    position = col("pos").cast("long")
    slot_values = parsed.dropna(subset="pos").select(
        *SCRAPE_KEY,
        band_start(position, POSITIONS_PER_KEY).alias("first"),
        (2 * position + (col("field") == "mileage").cast("long")).alias("slots"),
        coalesce("price", "mileage", lit(_NULL_SENTINEL)).alias("numbers"),
    )
    search_key = to_json(array(*(col(name).cast("string") for name in SCRAPE_KEY)))
    num_partitions = int(
        listing_fields.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64("search", "first"), lit(num_partitions * _BUCKETS_PER_TASK))
    segments = (
        deduplicate_within_batch(slot_values, gather=("slots", "numbers"))
        .select(search_key.alias("search"), "first", "slots", "numbers")
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInArrow(_merge_segment_fragments, _SEGMENT_SCHEMA)
    )
    state_key = {
        "scrape": when(col("paired"), _PASSTHROUGH_KEY).otherwise(col("search")),
        "first": when(col("paired"), bucket).otherwise(col("first")),
    }
    grouped = segments.withColumns(state_key).drop("paired").groupBy(*state_key)
    matched = grouped.applyInPandasWithState(
        _meet,
        outputStructType="scrape string, prices array<long>, mileages array<long>",
        stateStructType="slots array<long>, numbers array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    scrapes = matched.select(*_parse_scrape_key("scrape"), "prices", "mileages")
    pairs = inline(arrays_zip("prices", "mileages")).alias("price", "mileage")
    return scrapes.select(*SCRAPE_KEY, pairs).filter(
        least("price", "mileage") != _NULL_SENTINEL
    )


def read_pending_fields(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read pending fields from the state store: scrape key, `field`, `pos` and nullable `number`."""
    state = (
        spark.read.format("statestore")
        .load(checkpoint)
        .select("key.*", "value.groupState.*")
    )
    slot_values = inline(arrays_zip("slots", "numbers")).alias("slot", "number")
    return state.select("scrape", slot_values).select(
        *_parse_scrape_key("scrape"),
        when(col("slot") % 2 == 0, "price").otherwise("mileage").alias("field"),
        shiftright("slot", 1).cast("int").alias("pos"),
        nullif("number", lit(_NULL_SENTINEL)).alias("number"),
    )


def filter_unmatched_fields(pending: DataFrame, listing_fields: DataFrame) -> DataFrame:
    """Return the rows from `read_pending_fields` that have no counterpart in `listing_fields`.

    A field that first arrived unmatched stays in state if it is redelivered in a fully paired
    segment.
    """
    position_keys = materialize(distinct_keys(pending, *SCRAPE_KEY, "pos"))
    field = col("field")
    other_field = when(field == "price", "mileage").when(field == "mileage", "price")
    matched = keep_listed(listing_fields, position_keys, match_nulls=True).withColumn(
        "field", other_field
    )
    return anti_join(
        pending, distinct_keys(matched, *SCRAPE_KEY, "field", "pos"), match_nulls=True
    )


def _merge_segment_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's fragments into segments, one chunk at a time."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        if chunk_bytes >= _PORTION_BYTES:
            yield _build_segments(pa.Table.from_batches(chunk))
            chunk, chunk_bytes = [], 0
        chunk.append(batch)
        chunk_bytes += batch.nbytes
    yield _build_segments(pa.Table.from_batches(chunk))


def _build_segments(pieces: pa.Table) -> pa.RecordBatch:
    """Build one row per segment, with its slots sorted and deduplicated.

    `paired` is true if every position in the segment has both a price and a mileage slot.
    """
    searches, start_positions, slots, numbers = (
        pieces[name].combine_chunks()
        for name in ("search", "first", "slots", "numbers")
    )
    row_indices = pc.list_parent_indices(slots).to_numpy()
    slots = slots.flatten().to_numpy()
    search_ids = searches.dictionary_encode().indices.to_numpy()[row_indices]
    order = np.lexsort((slots, search_ids))
    order = order[_find_run_ends(search_ids[order], slots[order])]
    row_indices = row_indices[order]
    search_ids = search_ids[order]
    slots = slots[order]
    end_indices = _find_run_ends(search_ids, start_positions.to_numpy()[row_indices])
    offsets = np.append(0, end_indices + 1)
    position_counts = np.diff(
        np.searchsorted(_find_run_ends(search_ids, slots >> 1), offsets)
    )
    return pa.record_batch(
        {
            "search": searches.take(row_indices[end_indices]),
            "first": start_positions.take(row_indices[end_indices]),
            "slots": pa.ListArray.from_arrays(offsets, slots),
            "numbers": pa.ListArray.from_arrays(offsets, numbers.flatten().take(order)),
            "paired": 2 * position_counts == np.diff(offsets),
        }
    )


def _find_run_ends(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the last index of each run of identical (group ID, value) pairs."""
    return np.flatnonzero(
        np.append((np.diff(group_ids) != 0) | (np.diff(values) != 0), True)
    )


def _meet(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Match each price (even slot) to its mileage (next slot), keeping unmatched fields in state."""
    if key[0] == _PASSTHROUGH_KEY:
        yield from map(_split_prices_and_mileages, batches)
        return
    pending = dict(zip(*state.get)) if state.exists else {}
    for batch in batches:
        for slots, numbers in zip(batch["slots"], batch["numbers"]):
            pending.update(zip(slots.tolist(), numbers.tolist()))
    matched_slots = [slot for slot in pending if slot % 2 == 0 and slot + 1 in pending]
    prices = [pending.pop(slot) for slot in matched_slots]
    mileages = [pending.pop(slot + 1) for slot in matched_slots]
    if pending:
        state.update((list(pending), list(pending.values())))
    elif state.exists:
        state.remove()
    if matched_slots:
        yield pd.DataFrame(
            {"scrape": [key[0]], "prices": [prices], "mileages": [mileages]}
        )


def _split_prices_and_mileages(paired: pd.DataFrame) -> pd.DataFrame:
    prices, mileages = (
        [values[offset::2].tolist() for values in paired["numbers"]]
        for offset in (0, 1)
    )
    return pd.DataFrame(
        {"scrape": paired["search"], "prices": prices, "mileages": mileages}
    )


def _parse_scrape_key(key: str) -> list[Column]:
    key_parts = from_json(key, "array<string>")
    return [
        key_parts[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(SCRAPE_FIELDS)
    ]
