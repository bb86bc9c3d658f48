"""Streaming upserts into the two price tables. A batch reads only the partitions for its keys."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotflow.prices.merging import newer_aggregates, newer_observations
from lotflow.prices.pages import page_numbers, page_statistics
from lotflow.schemas import LONG
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.scratch import materialize
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import batch_tag, checkpoint_path, start_stream
from lotflow.streaming.pairing import (
    pair_listing_fields,
    read_pending_fields,
    filter_unmatched_fields,
)

_PAIRING_STREAM = "pair_offers"


def update_price_aggregates(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream `listing_pages` and upsert the statistics of the latest page for each key.

    Output rows include `scrape_id` as a tiebreaker across batches.
    """
    name = "update_price_aggregates"
    aggregates = warehouse.table("price_aggregates").widened(scrape_id=LONG)

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        stats = materialize(page_statistics(page_numbers(repartition_if_small(pages))))
        table = aggregates.fitted()
        table.upsert(
            newer_aggregates(stats, table.read_matching(stats)),
            batch_tag(name, batch_id),
        )

    page_stream = warehouse.inputs.stream("listing_pages")
    return start_stream(warehouse, name, page_stream, write_batch, interval)


def update_price_observations(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream `listing_fields` and upsert each offer once both its price and mileage have arrived.

    Most pairs arrive together and need no state. An unmatched field stays in Spark's state store
    with no timeout, and adds no per-batch cost until more data arrives for its search.
    """
    observations = warehouse.table("price_observations")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs = materialize(batch_df)
        table = observations.fitted()
        updates = newer_observations(pairs, table.read_matching(pairs))
        table.upsert(updates, batch_tag(_PAIRING_STREAM, batch_id))

    offers = pair_listing_fields(warehouse.inputs.stream("listing_fields"))
    return start_stream(warehouse, _PAIRING_STREAM, offers, write_batch, interval)


def get_unpaired_texts(warehouse: Warehouse) -> DataFrame:
    """The prices and mileages for which `update_price_observations` still awaits a partner."""
    pending = read_pending_fields(
        warehouse.spark, checkpoint_path(warehouse, _PAIRING_STREAM)
    )
    return filter_unmatched_fields(pending, warehouse.read("listing_fields"))
