"""Daily pipeline: ingest, decode, export and price refresh."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from lotflow.catalog.listing import filter_upcoming_lots
from lotflow.clock import run_tag
from lotflow.functions.listings import SEARCH_URL
from lotflow.functions.notice_urls import SITE_ROOT
from lotflow.operators.joins import lookup_join
from lotflow.plans.decode import decode_vehicles
from lotflow.plans.export import export_catalog
from lotflow.plans.ingest import ingest_notices
from lotflow.plans.prices import refresh_prices
from lotflow.plans.reading import read_pending_notices
from lotflow.plans.run_log import RunLog
from lotflow.schemas import AUCTION_KEY, PRICE_KEY
from lotflow.sources.pdf import PdfReader
from lotflow.sources.warehouse import Warehouse
from lotflow.vehicles.decoding import vehicle_keys

DAILY_TABLES = (
    "index_pages",
    "responses",
    "doc_pages",
    "doc_rows",
    "vin_attributes",
    "listing_pages",
    "ledger",
    "staging",
    "decoded",
    "price_aggregates",
    "price_observations",
)


def daily_run(
    warehouse: Warehouse,
    export_dir: str,
    run_time: datetime,
    lots_per_page: int | None = None,
    site_root: str = SITE_ROOT,
    search_url: str = SEARCH_URL,
    reader: PdfReader | None = None,
) -> DataFrame:
    """Run the four stages in order and return a report on every upcoming auction.

    If a PDF `reader` is given, unparsed downloads are parsed before ingestion.
    Each completed stage records its row counts in `run_log`.

    A stage failure aborts the remaining stages. Each stage derives its pending work from the
    tables, so a run can be resumed by calling this again with the same `run_time`.
    """
    warehouse.check_schemas(*DAILY_TABLES)
    if reader:
        read_pending_notices(warehouse, run_time, reader)
    log = RunLog(warehouse, run_time)
    ingest_notices(warehouse, run_time, site_root)
    log.ingested()
    decode_vehicles(warehouse, run_time)
    log.decoded()
    export_catalog(warehouse, export_dir, run_time, lots_per_page)
    log.exported(export_dir)
    refresh_prices(warehouse, run_time, search_url=search_url)
    log.priced()
    return auction_report(warehouse, run_time)


def auction_report(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return each upcoming auction's lot count, market value and changes made by this run.

    Changes are read from the table versions tagged with `run_time`, so they span any restarts.
    """

    def read_flagged_changes(table_name: str, flag_col: str) -> DataFrame:
        return (
            warehouse.table(table_name)
            .changes(run_tag(run_time))
            .withColumn(flag_col, lit(True))
        )

    def count_lots_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lots")).otherwise(0))

    new_lots = filter_upcoming_lots(read_flagged_changes("staging", "new"), run_time)
    lot_counts = (
        warehouse.staged_from(run_time.date())
        .withColumn("new", lit(False))
        .unionByName(new_lots)
        .groupBy(*AUCTION_KEY, "vin")
        .agg(count_if(~col("new")).alias("lots"), count_if("new").alias("new_lots"))
    )
    newly_decoded = read_flagged_changes("decoded", "newly_decoded").select(
        "vin", "newly_decoded"
    )
    vehicles = vehicle_keys(warehouse.read("decoded")).join(
        newly_decoded, "vin", "left"
    )
    refreshed = read_flagged_changes("price_aggregates", "refreshed").select(
        *PRICE_KEY, "refreshed"
    )
    prices = warehouse.read("price_aggregates").join(refreshed, list(PRICE_KEY), "left")
    return (
        lookup_join(lookup_join(lot_counts, vehicles, "vin"), prices, PRICE_KEY)
        .groupBy(*AUCTION_KEY)
        .agg(
            F.sum("lots").alias("lots"),
            F.sum("new_lots").alias("new_lots"),
            count_lots_where(col("newly_decoded")).alias("newly_decoded_lots"),
            count_lots_where(col("median_price").isNotNull()).alias("priced_lots"),
            count_lots_where(col("refreshed")).alias("refreshed_lots"),
            F.sum(col("lots") * col("median_price")).alias("market_value"),
        )
    )
