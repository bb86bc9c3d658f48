"""Data quality checks for loaded notices, and recovery of values the text fallback misses."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    inline,
    lit,
    posexplode_outer,
    size,
    split_part,
    struct,
    upper,
    when,
)

from lotflow.functions.attributes import SENTINEL
from lotflow.functions.text import tokens
from lotflow.functions.vins import is_valid_vin
from lotflow.notices import lots
from lotflow.notices.outcomes import is_loaded
from lotflow.operators.bloom import SMALL_FILTER_BLOCKS, BloomFilter
from lotflow.operators.joins import distinct_keys, anti_join, keep_listed, lookup_join
from lotflow.operators.set_similarity import find_similar_sets
from lotflow.schemas import LOT_SCHEMA
from lotflow.sources.scratch import materialize

_INFERRED_FIELDS = (
    "lot_number",
    "model_year",
    "license_plate",
    "state",
    "lienholder_name",
)


def reconcile_ledger(ledger: DataFrame, staging: DataFrame) -> DataFrame:
    """Reconcile the ledger against staging, returning counts and a `finding` for each URL."""
    ledger_summary = ledger.groupBy("url").agg(
        count("*").alias("attempts"),
        count_if(is_loaded()).alias("loads"),
        F.max(struct("process_time", "status"))["status"].alias("last_status"),
    )
    staged_counts = staging.groupBy("url").agg(count("*").alias("lots"))
    count_cols = ["attempts", "loads", "lots"]
    finding = (
        when(col("attempts") == 0, "unrecorded")
        .when((col("loads") == 0) & (col("lots") > 0), "failed_with_lots")
        .when(col("loads") == 0, "failed")
        .when(col("lots") == 0, "loaded_without_lots")
        .when(col("loads") > 1, "loaded_twice")
        .otherwise("ok")
    )
    joined_df = ledger_summary.join(staged_counts, "url", "full").fillna(0, count_cols)
    return joined_df.select("url", *count_cols, "last_status", finding.alias("finding"))


def amended_notice_changes(
    staging: DataFrame, doc_rows: DataFrame, doc_pages: DataFrame
) -> DataFrame:
    """Return the vehicles added, removed or changed in each notice since it was staged.

    Only notices that are both staged and parsed can differ, so a Bloom filter prunes the rest at
    scan time.
    """
    parsed_urls = distinct_keys(
        doc_rows.select("url").union(doc_pages.select("url")), "url"
    )
    common_urls = materialize(distinct_keys(staging, "url").join(parsed_urls, "url"))
    url_filter = BloomFilter.of(common_urls, SMALL_FILTER_BLOCKS)
    staging, doc_rows, doc_pages = map(
        url_filter.passed, (staging, doc_rows, doc_pages)
    )

    table_urls = lots.usable_table_urls(doc_rows)
    current_lots = lots.read_lots(
        keep_listed(doc_rows, table_urls), anti_join(doc_pages, table_urls)
    )
    staged_lots = staging.select(*current_lots.columns, lit(True).alias("staged"))
    versions = (
        staged_lots.unionByName(current_lots.withColumn("staged", lit(False)))
        .groupBy("url", *LOT_SCHEMA.names)
        .agg(bool_or("staged").alias("then"), bool_or(~col("staged")).alias("now"))
    )
    vehicles = materialize(
        versions.groupBy("url", "vin").agg(
            count_if("then").alias("staged_versions"),
            count_if("now").alias("current_versions"),
            bool_or(col("then") != col("now")).alias("differs"),
        )
    )
    staged_count = col("staged_versions")
    current_count = col("current_versions")
    has_both_versions = (F.max(staged_count) > 0) & (F.max(current_count) > 0)
    comparable_urls = (
        vehicles.groupBy("url").agg(has_both_versions.alias("both")).filter("both")
    )
    change_type = (
        when(staged_count == 0, "added")
        .when(current_count == 0, "removed")
        .otherwise("changed")
    )
    changed_df = keep_listed(vehicles.filter("differs"), comparable_urls.select("url"))
    return changed_df.select(
        "url", "vin", change_type.alias("change"), staged_count, current_count
    )


def fallback_parser_accuracy(doc_rows: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Measure the text fallback's accuracy per field, using each notice's table as ground truth."""
    ground_truth = lots.table_lots(
        keep_listed(doc_rows, lots.usable_table_urls(doc_rows))
    )
    first_line = F.min(struct("page_no", "line_index", *_INFERRED_FIELDS))
    fallback_lots = (
        lots.extract_text_lots(doc_pages)
        .groupBy("url", "vin")
        .agg(first_line.alias("guess"))
    )
    is_matched = col("guess").isNotNull()

    def score_field(field: str) -> Column:
        parsed_value = col("guess")[field]
        is_correct = parsed_value.eqNullSafe(col(field))
        return struct(
            lit(field).alias("field"),
            count("*").alias("table_lots"),
            count_if(is_matched).alias("matched"),
            count_if(is_matched & is_correct).alias("agreeing"),
            count_if(is_matched & ~is_correct & parsed_value.isNull()).alias("missed"),
            count_if(~is_correct & parsed_value.isNotNull()).alias("wrong"),
        )

    scores = array(*map(score_field, _INFERRED_FIELDS)).alias("scores")
    return (
        lookup_join(ground_truth, fallback_lots, ["url", "vin"])
        .agg(scores)
        .select(inline("scores"))
    )


def recover_text_makes(
    doc_rows: DataFrame, doc_pages: DataFrame, decoded: DataFrame
) -> DataFrame:
    """Recover each text-parsed lot's make: the earliest, then longest, known make before its VIN.

    Token n-grams of each make length are matched with an equi-join, so the cost does not grow with
    the number of makes.
    """
    make_tokens = tokens(upper("make"))
    makes = materialize(
        distinct_keys(decoded, "make")
        .filter((col("make") != SENTINEL) & (size(make_tokens) > 0))
        .groupBy(make_tokens.alias("phrase"))
        .agg(F.min("make").alias("make"))
    )
    ngram_lengths = makes.agg(collect_set(size("phrase"))).scalar()

    lot_key = ["url", "line_no", "vin"]
    before_vin = split_part("line", "vin", lit(1))
    start, length = col("start"), col("length")
    ngrams = (
        lots.extract_numbered_text_lots(
            anti_join(doc_pages, lots.usable_table_urls(doc_rows))
        )
        .select(*lot_key, tokens(upper(before_vin)).alias("tokens"))
        .withColumn("length", explode_outer(ngram_lengths))
        .select("*", posexplode_outer("tokens").alias("start", "token"))
        .select(*lot_key, start, F.slice("tokens", start + 1, length).alias("phrase"))
    )
    ranked_match = when(col("make").isNotNull(), struct(start, -size("phrase"), "make"))
    return (
        lookup_join(ngrams, makes, "phrase")
        .groupBy(*lot_key)
        .agg(F.min(ranked_match)["make"].alias("make"))
    )


def reissued_notices(
    staging: DataFrame, min_similarity: Fraction = Fraction(4, 5), min_shared: int = 3
) -> DataFrame:
    """Find postponed or reissued sales: all notice pairs with near-identical sets of valid VINs."""
    valid_lots = staging.filter(is_valid_vin(col("vin")))
    pairs = find_similar_sets(valid_lots, "url", "vin", min_similarity, min_shared)
    return pairs.withColumnsRenamed({"set_a": "url_a", "set_b": "url_b"})
