"""Tests for the Bloom filter semi-join and the jobs that use it to select documents and pages."""

import pytest
from pyspark.sql.functions import format_string, lit, upper

from lotflow.notices.audits import amended_notice_changes
from lotflow.operators.bloom import BloomFilter
from lotflow.operators.joins import (
    bloom_anti_join,
    filter_to_matching_keys,
    deduplicate_by_key,
    prefilter_by_keys,
)
from lotflow.plans import reading
from lotflow.sources.pdf import read_plain_pdf
from lotflow.sources.scratch import materialize
from lotflow.vehicles.decoding import lookup_vin_attributes
from tests.builders import HEADER, lot, make_pdf, response, draw_text
from tests.comparing import assert_rows_equal
from tests.shuffles import count_shuffled_rows


def make_urls(spark, *bounds):
    return spark.range(*bounds).select(
        format_string("/notice-%d.pdf", "id").alias("url")
    )


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = make_urls(spark, 50_000)
    absent_df = make_urls(spark, 50_000, 150_000)
    bloom = BloomFilter.of(keys_df)
    assert bloom.stopped(keys_df).isEmpty()
    false_positives = bloom.passed(absent_df).count()
    assert (
        false_positives < 200
        and false_positives + bloom.stopped(absent_df).count() == 100_000
    )


def test_saturated_filter_respects_max_blocks_without_false_negatives(spark):
    bloom = BloomFilter.of(make_urls(spark, 5000), max_blocks=10)
    assert (
        bloom.blocks.count() == 10
        and bloom.passed(make_urls(spark, 5000)).count() == 5000
    )


def test_filter_handles_null_keys_narrower_types_and_empty_key_sets(spark):
    keys_df = spark.sql("SELECT * FROM VALUES (1L, 'a'), (2L, NULL) AS t(number, name)")
    df = spark.sql(
        "SELECT * FROM VALUES (NULL, 2), ('a', 1), ('a', 2) AS t(name, number)"
    )
    assert_rows_equal(BloomFilter.of(keys_df).passed(df), [(None, 2), ("a", 1)])
    assert BloomFilter.of(keys_df.limit(0)).passed(df).isEmpty()


def test_anti_join_is_exact_despite_false_positives(spark, monkeypatch):
    monkeypatch.setattr("lotflow.operators.bloom._BITS_PER_KEY", 4)
    df = (
        make_urls(spark, 3000)
        .union(make_urls(spark, 1500, 2500))
        .withColumn("body", upper("url"))
    )
    assert BloomFilter.of(make_urls(spark, 2000)).passed(df).count() > 2600
    assert_rows_equal(
        bloom_anti_join(df, make_urls(spark, 2000)), df.filter("url LIKE '%-2___.pdf'")
    )


def test_parses_pending_bodies_without_shuffling_content(
    spark, table, shuffled_columns, many_partitions, monkeypatch
):
    parse_count = spark.sparkContext.accumulator(0)
    body = make_pdf([draw_text(1, 1, "x")])

    def reader_spy(content):
        parse_count.add(1)
        return read_plain_pdf(content)

    responses_df = table(
        "responses", [response(f"/notice-{n}.pdf", content=body) for n in range(1000)]
    )
    # Undersize the filter to produce false positives that the exact join must remove.
    monkeypatch.setattr("lotflow.operators.bloom._BITS_PER_KEY", 7)
    parsed_df = reading.parse_bodies_for_urls(
        responses_df.select("url", "content"), make_urls(spark, 200), reader_spy
    )
    assert not [
        columns for columns in shuffled_columns(parsed_df) if "content" in columns
    ]
    expected_df = make_urls(spark, 200).withColumn("texts", lit(["x"]))
    assert_rows_equal(
        [(row.url, row.texts) for row in parsed_df.collect()], expected_df
    )
    assert 200 < parse_count.value < 300


def test_deduplication_avoids_sort_merge_join_with_auto_broadcast_off(
    spark, many_partitions, capsys
):
    df = (
        make_urls(spark, 3000)
        .union(make_urls(spark, 100))
        .withColumn("body", lit("wide"))
    )
    deduplicated_df = deduplicate_by_key(df, "url")
    assert_rows_equal(deduplicated_df.select("url"), make_urls(spark, 3000))
    deduplicated_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_non_broadcast_vin_lookup_avoids_shuffling_all_attributes(
    table, many_partitions
):
    attributes_df = table(
        "vin_attributes", [(f"v{n // 5}", n % 5, "Make", "Ka") for n in range(5000)]
    )
    vins_df = materialize(
        attributes_df.filter("vin LIKE 'v1_'").select("vin").distinct()
    )
    for matched_df in (
        lookup_vin_attributes(vins_df, attributes_df),
        filter_to_matching_keys(attributes_df, vins_df, "vin"),
    ):
        assert_rows_equal(matched_df, attributes_df.filter("vin LIKE 'v1_'"))
        assert count_shuffled_rows(matched_df) < 100


def test_skips_prefilter_when_keys_can_be_broadcast(spark):
    df = make_urls(spark, 1000)
    assert prefilter_by_keys(df, materialize(make_urls(spark, 10))) is df


def test_semi_join_is_exact_with_false_positives_nulls_duplicates_or_no_keys(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr("lotflow.operators.bloom._BITS_PER_KEY", 2)
    null_df = spark.sql("SELECT CAST(NULL AS STRING) AS url")
    df = make_urls(spark, 3000).union(null_df)
    keys_df = make_urls(spark, 1000).union(null_df)
    matched_df = filter_to_matching_keys(df.union(df), keys_df.union(keys_df), "url")
    assert_rows_equal(matched_df, make_urls(spark, 1000).union(make_urls(spark, 1000)))
    assert filter_to_matching_keys(df, keys_df.limit(0), "url").isEmpty()


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_compares_only_notices_both_staged_and_parsed(
    table, monkeypatch, filter_is_full
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("lotflow.notices.audits.materialize", materialize_spy)
    if filter_is_full:
        monkeypatch.setattr(BloomFilter, "passed", lambda self, df: df)
    staged_rows = [
        lot("OLD", url=url)
        for url in ["both", None, *(f"staged{n}" for n in range(100))]
    ]
    parsed_rows = [
        (url, row_no, cells)
        for url in ["both", None, *(f"read{n}" for n in range(100))]
        for row_no, cells in enumerate(
            [HEADER, ["1", "2015", "Ka", "P", "NY", "NEW", None]]
        )
    ]
    changes_df = amended_notice_changes(
        table("staging", staged_rows * 2),
        table("doc_rows", parsed_rows * 2),
        table("doc_pages", []),
    )
    assert_rows_equal(
        changes_df, [("both", "OLD", "removed", 1, 0), ("both", "NEW", "added", 0, 1)]
    )
    assert filter_is_full or max(df.count() for df in materialized_dfs) < 10
