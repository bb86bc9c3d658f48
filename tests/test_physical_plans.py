"""Test physical plans for column pruning, predicate pushdown, shuffle counts and skew handling."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from lotflow.catalog.listing import catalog_sort_keys, build_catalog_rows
from lotflow.notices.audits import reissued_notices
from lotflow.notices.responses import accepted_bodies
from lotflow.operators.joins import lookup_join
from lotflow.plans import ingest
from lotflow.ready_made import get_all_queries
from lotflow.sources.inputs import repartition_if_small
from lotflow.sources.notice_files import save_notice_files
from lotflow.sources.scratch import materialize
from tests.builders import RUN_TIME, lot, make_pdf, response, make_valid_vin


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(get_all_queries()[name](spark, sample_dir))


def test_response_validation_prunes_content_column(query_plan):
    assert "content:binary" not in query_plan("validate_responses")


def test_auction_date_filter_is_pushed_down(query_plan):
    pushed_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", query_plan("priced_catalog")
    )
    assert any(
        "GreaterThanOrEqual(auction_date,2025-06-16)" in filters
        for filters in pushed_filters
    )


def test_pairing_and_deduplication_share_one_shuffle(query_plan):
    plan = query_plan("pair_price_mileage")
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_top_lots_applies_partial_limit_before_shuffle(query_plan):
    assert re.search(r"WindowGroupLimit .* Partial", query_plan("top_lots_per_auction"))


@pytest.mark.parametrize("name", ["new_urls", "extract_pdf_cells"])
def test_each_document_is_parsed_once(query_plan, name):
    assert query_plan(name).count("MapInArrow") == 1


def test_scan_with_enough_partitions_is_not_shuffled(spark, plan_of):
    assert "Exchange" not in plan_of(
        repartition_if_small(spark.range(100, numPartitions=64))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_between_aggregations_uses_skew_join(
    spark, plan_of, configure, many_partitions, how
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    even_keys_df = df.filter(col("key") % 2 == 0).groupBy("key").count()
    joined_df = lookup_join(df, even_keys_df, "key", how).groupBy("key").max()
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_duplicate_lots_are_distributed_across_sort_tasks(
    warehouse_over, many_partitions
):
    warehouse = warehouse_over(staging=[lot("a")] * 7000, decoded=[{"vin": "a"}])
    catalog_df = build_catalog_rows(
        warehouse.read("staging"), warehouse.read("decoded"), RUN_TIME
    )
    tasks_df = catalog_df.orderBy(*catalog_sort_keys()).select(
        spark_partition_id().alias("task")
    )
    assert max(size for _, size in tasks_df.groupBy("task").count().collect()) < 2000


def max_task_share(rows):
    rows_per_task = Counter(row.task for row in rows)
    return max(rows_per_task.values()) / len(rows)


def test_vin_skewed_in_both_tables_is_joined_across_tasks(table, many_partitions):
    lots_df = table(
        "staging", [lot("NO VIN", lot_number=n) for n in range(450)] + [lot("a")]
    )
    decoded_df = table("decoded", [{"vin": "NO VIN"}] * 450 + [{"vin": "a"}])
    catalog_df = build_catalog_rows(lots_df, decoded_df, RUN_TIME)
    rows = catalog_df.select("copy_id", spark_partition_id().alias("task")).collect()
    assert len(rows) == len({row.copy_id for row in rows}) == 450 * 450 + 1
    assert max_task_share(rows) < 0.4


def test_identical_notices_are_paired_across_tasks(table, many_partitions):
    urls = [f"{number:03d}" for number in range(450)]
    lots_df = table(
        "staging", [lot(make_valid_vin(n), url=url) for url in urls for n in (1, 2, 3)]
    )
    rows = reissued_notices(lots_df).withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(urls, 2))
    assert max_task_share(rows) < 0.4


def test_only_bodies_of_duplicate_urls_are_shuffled(
    warehouse_over, shuffled_columns, plan_of
):
    downloads = [response(url, content=b"body") for url in "abc"]
    unique_df = warehouse_over(responses=downloads).read("responses")
    assert not shuffled_columns(accepted_bodies(unique_df))
    bodies_df = accepted_bodies(
        warehouse_over(responses=downloads + downloads[:1]).read("responses")
    )
    assert sorted(row.url for row in bodies_df.collect()) == ["a", "b", "c"]
    unshuffled_branch = (
        r"Union\s+:- \S+ Project .*\s+: +\+- \S+ BroadcastHashJoin .* LeftAnti"
    )
    assert re.search(unshuffled_branch, plan_of(bodies_df))


def test_files_are_parsed_before_any_shuffle(
    warehouse_over, table, tmp_path, shuffled_columns, monkeypatch, many_partitions
):
    save_notice_files(
        table("responses", [response("a", content=make_pdf([]))]), str(tmp_path)
    )
    materialized = []
    monkeypatch.setattr(
        ingest, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    ingest.ingest_notice_files(warehouse_over(), str(tmp_path), RUN_TIME)
    assert materialized[0].columns == [
        "file",
        "texts",
        "table",
    ] and not shuffled_columns(materialized[0])
