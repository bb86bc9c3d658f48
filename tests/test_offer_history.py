"""Tests for price/mileage pairing and turnover on synthetic scrapes: edge cases and shuffle size."""

import random
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from lotflow.prices import trends
from lotflow.prices.scrapes import pivot_by_position, with_price_and_mileage
from lotflow.schemas import SCRAPE_KEY
from lotflow.sources.scratch import materialize
from tests.builders import PRICE_KEY, RUN_TIME, scrape
from tests.comparing import assert_rows_equal
from tests.shuffles import count_shuffled_rows


def test_pairing_shuffles_far_fewer_rows_than_offer_count(ask):
    field_rows = scrape(1, RUN_TIME, range(400), range(400))
    pairs_df = ask("pair_price_mileage", listing_fields=field_rows * 2)
    assert_rows_equal(
        pairs_df.select("pos", "price", "mileage"), [(n, n, n) for n in range(400)]
    )
    assert 0 < count_shuffled_rows(pairs_df) <= 100


def test_pivot_returns_one_row_per_position_for_edge_case_inputs(table):
    positions = [None, -(2**31), -9, -1, 0, 7, 8, 1000, 2**31 - 1]
    field_values = [
        ("price", "$5"),
        ("price", "$7"),
        ("mileage", "9"),
        ("mileage", None),
        (None, "1"),
    ]
    scrape_keys = [
        (1, *PRICE_KEY, RUN_TIME),
        (1, None, *PRICE_KEY[1:], RUN_TIME),
        (None, *PRICE_KEY, None),
    ]
    field_rows = [
        (*scrape_key, field, pos, text)
        for scrape_key in scrape_keys
        for index, pos in enumerate(positions)
        for field, text in field_values[index % len(field_values) :]
    ]
    parsed_df = with_price_and_mileage(table("listing_fields", field_rows * 2))
    expected_df = parsed_df.groupBy(*SCRAPE_KEY, "pos").agg(
        F.max("price").alias("price"), F.max("mileage").alias("mileage")
    )
    assert pivot_by_position(parsed_df).dtypes == expected_df.dtypes
    assert_rows_equal(pivot_by_position(parsed_df), expected_df)
    assert pivot_by_position(parsed_df.limit(0)).isEmpty()


def test_turnover_matches_set_operations_on_long_history_with_duplicates(
    table, many_partitions
):
    def get_min_prices(offers):
        return {mileage: price for price, mileage in sorted(offers, reverse=True)}

    randrange = random.Random(1).randrange
    history = [
        [(randrange(4), randrange(3)) for _ in range(1 + randrange(8))]
        for _ in range(200)
    ]
    field_rows = [
        row
        for n, offers in enumerate(history)
        for row in scrape(n, RUN_TIME, *zip(*offers))
    ]
    expected = []
    for n, (previous, current) in enumerate(pairwise(map(set, history)), 1):
        reduced_count = sum(
            price < get_min_prices(previous).get(mileage, price)
            for mileage, price in get_min_prices(current).items()
        )
        counts = map(len, (current & previous, current - previous, previous - current))
        expected.append((n, *PRICE_KEY, RUN_TIME, n - 1, *counts, reduced_count))
    assert_rows_equal(
        trends.offer_turnover(table("listing_fields", field_rows * 2)), expected
    )


def test_turnover_counts_no_offers_for_scrape_with_null_id_or_timestamp(table):
    field_rows = scrape(1, None, [5], [1]) + scrape(None, RUN_TIME, [5], [1])
    field_rows += scrape(2, RUN_TIME, [5, None], [1, 2]) + scrape(3, RUN_TIME, [4], [1])
    next_day = RUN_TIME + timedelta(days=1)
    field_rows += scrape(None, next_day, [4], [1])
    field_rows += [(scrape_id, None, *rest) for scrape_id, _, *rest in field_rows]
    actual_df = trends.offer_turnover(table("listing_fields", field_rows))
    expected = [
        (2, *PRICE_KEY, RUN_TIME, None, 0, 1, 0, 0),
        (3, *PRICE_KEY, RUN_TIME, 2, 0, 1, 1, 1),
        (None, *PRICE_KEY, next_day, 3, 0, 0, 1, 0),
    ]
    assert_rows_equal(actual_df, expected)
    assert trends.offer_turnover(table("listing_fields", [])).isEmpty()


def test_diffing_consecutive_scrapes_shuffles_each_offer_about_once(spark, monkeypatch):
    shuffle_counts = []

    def record_shuffle_and_materialize(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(trends, "materialize", record_shuffle_and_materialize)
    select_exprs = ["id div 200 + 1 AS turn", "id % 7 AS price", "id % 200 AS mileage"]
    record_shuffle_and_materialize(
        trends._diff_consecutive_scrapes(spark.range(20_000).selectExpr(*select_exprs))
    )
    assert sum(shuffle_counts) < 25_000
