"""Streaming jobs that discover notices, ingest them and monitor ingestion failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, window
from pyspark.sql.streaming import StreamingQuery

from lotflow.functions.notice_urls import SITE_ROOT
from lotflow.notices.links import new_urls
from lotflow.notices.outcomes import is_loaded
from lotflow.operators.joins import distinct_keys, filter_to_matching_keys
from lotflow.operators.per_batch import deduplicate_within_batch
from lotflow.plans.ingest import attempt_notices
from lotflow.sources.scratch import materialize
from lotflow.sources.warehouse import Warehouse
from lotflow.streaming.batches import batch_tag, start_stream
from lotflow.streaming.changes import read_append_stream


def queue_new_urls(
    warehouse: Warehouse, interval: str | None = None, site_root: str = SITE_ROOT
) -> StreamingQuery:
    """Stream `index_pages` and add each notice URL not in the ledger to `download_queue` once."""
    name = "queue_new_urls"
    queue = warehouse.table("download_queue")

    def write_batch(pages: DataFrame, batch_id: int) -> None:
        known_urls = (
            warehouse.read("ledger")
            .select("url")
            .unionByName(queue.read().select("url"))
        )
        queue.append(new_urls(pages, known_urls, site_root), batch_tag(name, batch_id))

    page_stream = warehouse.inputs.stream("index_pages")
    return start_stream(warehouse, name, page_stream, write_batch, interval)


def ingest_responses(
    warehouse: Warehouse, interval: str | None = None, site_root: str = SITE_ROOT
) -> StreamingQuery:
    """Stream `responses` and ingest each new notice when its download arrives.

    A notice is eligible if the index pages link to it when the stream starts, or if
    `queue_new_urls` adds it later. Attempts are recorded in the ledger, so duplicate responses
    are ignored.
    """
    name = "ingest_responses"
    unprocessed_urls = new_urls(
        warehouse.read("index_pages"), warehouse.read("ledger"), site_root
    )
    initial_urls = materialize(unprocessed_urls)

    def write_batch(responses: DataFrame, batch_id: int) -> None:
        eligible_urls = initial_urls.unionByName(warehouse.read("download_queue"))
        previous_attempts = filter_to_matching_keys(
            warehouse.read("ledger"), responses, "url"
        )
        attempts = (
            responses.groupBy("url")
            .agg(F.min("fetched_at").alias("process_time"))
            .join(eligible_urls, "url", "left_semi")
            .join(distinct_keys(previous_attempts, "url"), "url", "left_anti")
        )
        attempt_notices(warehouse, attempts, responses, batch_tag(name, batch_id))

    response_metadata = warehouse.inputs.stream("responses").drop("content")
    return start_stream(warehouse, name, response_metadata, write_batch, interval)


def watch_ledger_health(
    warehouse: Warehouse, interval: str | None = None, window_days: int = 7
) -> StreamingQuery:
    """Stream `ledger` and maintain the failure rate per sliding window in `ledger_health`.

    Each batch upserts running totals only for the windows it affects. Retractions are not
    supported: deleting ledger rows fails the stream, and a restart recomputes all totals.
    """
    name, attempts = read_append_stream(warehouse, "ledger", "watch_ledger_health")
    health_table = warehouse.table("ledger_health")
    window_stats = (
        deduplicate_within_batch(attempts)
        .dropDuplicates()
        .groupBy(window("process_time", f"{window_days} days", "1 day"))
        .agg(count("*").alias("attempts"), count_if(~is_loaded()).alias("failures"))
        .withColumn("window_start", to_date("window.start"))
        .withColumn("failure_rate", col("failures") / col("attempts"))
    )

    def write_batch(updated_windows: DataFrame, batch_id: int) -> None:
        write = health_table.upsert if batch_id else health_table.replace
        write(updated_windows, batch_tag(name, batch_id))

    return start_stream(
        warehouse, name, window_stats, write_batch, interval, output_mode="update"
    )
