"""Streaming jobs that process lots as they are staged, corrected and withdrawn."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lotflow.catalog.documents import group_to_columnar
from lotflow.catalog.listing import (
    LOT_COLUMNS,
    build_catalog_rows,
    filter_upcoming_lots,
)
from lotflow.operators.joins import distinct_keys, anti_join, filter_to_matching_keys
from lotflow.operators.unions import union_merge_schemas
from lotflow.operators.weighted import WEIGHT, expand_changes
from lotflow.plans.decode import decode_vins
from lotflow.schemas import DATE, build_schema
from lotflow.sources.exports import export_days, find_published_folder
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import materialize
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import batch_tag, start_stream, open_stream_table
from lotflow.streaming.changes import read_external_changes, read_change_stream
from lotflow.vehicles.decoding import find_undecoded_vins
from lotflow.vehicles.history import (
    EPISODE_GAP_DAYS,
    filter_valid_vin_lots,
    relisting_episodes,
)


def decode_staged_lots(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Stream `staging` changes and decode each VIN when a load or correction first adds it."""
    name = "decode_arrivals"

    def write_batch(lots: DataFrame, batch_id: int) -> None:
        _decode_new_vins(warehouse, lots, batch_tag(name, batch_id))

    lot_changes = read_change_stream(warehouse, "staging", name).select("vin", WEIGHT)
    return start_stream(warehouse, name, lot_changes, write_batch, interval)


def _decode_new_vins(warehouse: Warehouse, changes: DataFrame, tag: str) -> None:
    inserts = changes.filter(col(WEIGHT) > 0)
    already_decoded = filter_to_matching_keys(warehouse.read("decoded"), inserts, "vin")
    decode_vins(warehouse, find_undecoded_vins(inserts, already_decoded), tag)


def publish_catalog(
    warehouse: Warehouse,
    export_dir: str,
    run_time: datetime,
    interval: str | None = None,
    decode: bool = False,
) -> StreamingQuery:
    """Stream `staging` and `decoded` changes and publish the catalog after each micro-batch.

    The output matches the batch export. If `decode` is set, the VINs of incoming lots are decoded
    first. The export is incremental: an auction date is rebuilt only if it had lots inserted or
    deleted, or if another job decoded or corrected its vehicles. All dates are rebuilt if the
    previous export is missing or belongs to a different run date.
    """
    name = "decode_and_publish" if decode else "publish_days"
    lot_changes = read_change_stream(warehouse, "staging", name).select(
        *LOT_COLUMNS, WEIGHT
    )
    changed_vins = read_external_changes(warehouse, "decoded", name).select("vin")
    state_table = open_stream_table(
        warehouse, name, lot_changes.schema, partition_by="auction_date"
    )
    export_name = f"{name}_{run_time:%Y%m%d}"
    is_lot = col(WEIGHT).isNotNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(name, batch_id)
        changes = materialize(batch_df)
        upcoming_changes = filter_upcoming_lots(changes, run_time)
        state = state_table.fitted()
        if decode:
            _decode_new_vins(warehouse, changes, tag)
        if not state.folder.latest(tag):
            state.append(upcoming_changes, tag)

        previous_export = find_published_folder(
            warehouse.spark, export_dir, batch_tag(export_name, batch_id - 1)
        )
        affected_days = _days(upcoming_changes if previous_export else state.read())
        if previous_export and not changes.filter(~is_lot).isEmpty():
            affected_days |= _days(
                filter_to_matching_keys(state.read(), changes.filter(~is_lot), "vin")
            )
        days_df = create_literal_df(
            warehouse.spark,
            [(day,) for day in affected_days],
            build_schema(auction_date=DATE),
        )
        current_lots = materialize(expand_changes(state.read_matching(days_df)))
        decoded = materialize(
            filter_to_matching_keys(warehouse.read("decoded"), current_lots, "vin")
        )
        documents = group_to_columnar(
            build_catalog_rows(current_lots, decoded, run_time)
        )
        export_days(
            documents,
            affected_days,
            previous_export,
            export_dir,
            batch_tag(export_name, batch_id),
        )

    all_changes = union_merge_schemas(
        [
            lot_changes if decode else filter_upcoming_lots(lot_changes, run_time),
            changed_vins,
        ]
    )
    return start_stream(warehouse, name, all_changes, write_batch, interval)


def _days(lots: DataFrame) -> set[date]:
    date_rows = distinct_keys(lots, "auction_date").collect()
    return {day for (day,) in date_rows}


def track_relisting_episodes(
    warehouse: Warehouse, interval: str | None = None, gap_days: int = EPISODE_GAP_DAYS
) -> StreamingQuery:
    """Stream `staging` changes and sessionize each VIN's auction dates into `relisting_episodes`.

    The state is the lot count per VIN and date. When a count changes, all episodes for that VIN
    are replaced, so a late-arriving date can merge two episodes and a withdrawn lot can split one.
    """
    name = "track_episodes"
    lot_changes = filter_valid_vin_lots(read_change_stream(warehouse, "staging", name))
    counts = lot_changes.groupBy("vin", "auction_date").agg(F.sum(WEIGHT).alias("lots"))
    state_table = open_stream_table(
        warehouse, name, counts.schema, "vin", key=["vin", "auction_date"]
    )
    episodes = warehouse.table("relisting_episodes")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = batch_tag(name, batch_id)
        is_listed = col("lots") > 0
        state = state_table.fitted()
        updated_counts = state.upsert(batch_df, tag)
        if not batch_id:
            episodes.replace(
                relisting_episodes(updated_counts.filter(is_listed), gap_days), tag
            )
            return
        appearances = state.read_matching(updated_counts).filter(is_listed)
        upserted = episodes.upsert(relisting_episodes(appearances, gap_days), tag)
        delisted = anti_join(
            updated_counts.filter(~is_listed), distinct_keys(upserted, "vin")
        )
        if not delisted.isEmpty():
            episodes.delete(delisted, tag)

    return start_stream(
        warehouse, name, counts, write_batch, interval, output_mode="update"
    )
