"""Extract and track notice links from the offices' index pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType

from lotflow.functions.notice_urls import SITE_ROOT, absolute_url
from lotflow.operators.joins import distinct_keys, lookup_join
from lotflow.operators.ordering import with_row_number
from lotflow.operators.per_batch import parse_column
from lotflow.schemas import TEXT
from lotflow.sources.html import NOTICE_BLOCK_CLASS, block_links

NOTICE_SUFFIX = ".pdf"


def with_links(
    pages: DataFrame, css_class: str = NOTICE_BLOCK_CLASS, suffix: str = NOTICE_SUFFIX
) -> DataFrame:
    """Replace `html` with `links`, the ordered document links in the page's notice block."""

    def parse_links(html: str) -> list[str]:
        return [href for href in block_links(html, css_class) if href.endswith(suffix)]

    return parse_column(pages, "html", parse_links, "links", ArrayType(TEXT))


def extract_document_links(
    index_pages: DataFrame,
    css_class: str = NOTICE_BLOCK_CLASS,
    suffix: str = NOTICE_SUFFIX,
) -> DataFrame:
    """Return one row per document link on each page, numbered from 1. Duplicates are kept."""
    pages = with_links(index_pages.select("page_id", "html"), css_class, suffix)
    links = pages.select("page_id", posexplode("links").alias("link_no", "href"))
    return links.withColumn("link_no", col("link_no") + 1)


def new_urls(
    index_pages: DataFrame, known_urls: DataFrame, site_root: str = SITE_ROOT
) -> DataFrame:
    """Return linked URLs not in `known_urls`, each with the first `page_id` that links to it."""
    linked_urls = (
        extract_document_links(index_pages)
        .groupBy(absolute_url(col("href"), site_root).alias("url"))
        .agg(F.min("page_id").alias("page_id"))
    )
    return linked_urls.join(distinct_keys(known_urls, "url"), "url", "left_anti")


def link_lifetimes(index_pages: DataFrame) -> DataFrame:
    """Return when each link was first and last seen on its page, and whether it is still listed.

    `spells` counts runs of consecutive snapshots containing the link. A snapshot with no links is
    treated as an outage and does not end a run.
    """
    pages = index_pages.select(
        col("url").alias("page_url"), "fetched_at", "page_id", "html"
    )
    snapshots = with_row_number(
        with_links(pages).filter(size("links") > 0),
        ["page_url", "fetched_at", "page_id"],
        "turn",
    )
    last_snapshots = snapshots.groupBy("page_url").agg(F.max("turn").alias("last_turn"))
    # Gaps and islands: each occurrence also emits a marker row for the next snapshot number.
    # A snapshot number with a marker but no occurrence ends a run.
    link_presence = (
        snapshots.withColumn("href", explode(array_distinct("links")))
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("page_url", "href", (col("turn") + col("ahead")).alias("turn"))
        .agg(F.max(when(col("ahead") == 0, col("fetched_at"))).alias("seen"))
    )
    lifetimes = link_presence.groupBy("page_url", "href").agg(
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
        count("seen").alias("snapshots"),
        count_if(col("seen").isNull()).alias("spells"),
        F.max("turn").alias("end_turn"),
    )
    return (
        lookup_join(lifetimes, last_snapshots, "page_url")
        .withColumn("still_listed", col("end_turn") > col("last_turn"))
        .drop("end_turn", "last_turn")
    )
