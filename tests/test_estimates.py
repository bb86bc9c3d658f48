"""Tests of sketches and fitted models against independently computed exact results."""

from datetime import date, datetime

import numpy as np
import pytest

from lotflow.catalog.volume import estimate_distinct_vehicles
from lotflow.models.price_index import market_price_index
from lotflow.plans import maintenance
from lotflow.ready_made import get_all_queries
from tests.builders import RUN_TIME, lot
from tests.comparing import assert_rows_equal

QUERIES = get_all_queries()

# Count and mean log of the plausible prices per key and month. Keys and months are indexed from 0.
MONTHLY_LOG_PRICES_SQL = """
SELECT dense_rank() OVER (ORDER BY make, model, year) - 1 AS key_no,
       dense_rank() OVER (ORDER BY month) - 1 AS month_no,
       count(*) AS prices, avg(ln(price)) AS mean_log_price
FROM asking_prices
WHERE price BETWEEN 500 AND 500000
GROUP BY make, model, year, month
"""


@pytest.fixture(params=["sample", "odd"])
def case(request, spark):
    """Return a function that runs a query by name, and a DuckDB reference with the same tables."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    reference_db = request.getfixturevalue(request.param)
    return (lambda name: QUERIES[name](spark, data_dir).collect()), reference_db


def test_stored_sketches_can_be_merged_over_any_period(warehouse_over):
    vins_by_month = {1: ["a", ""], 2: ["a", "b"], 3: ["c"]}
    staged_lots = [
        lot(vin, auction_date=date(2025, m, 9))
        for m, vins in vins_by_month.items()
        for vin in vins
    ]
    warehouse = warehouse_over(staging=staged_lots)
    maintenance.store_vehicle_sketches(warehouse, RUN_TIME)
    jan_feb_df = warehouse.read("vehicle_sketches").filter("month < DATE '2025-03-01'")
    assert_rows_equal(
        estimate_distinct_vehicles(jan_feb_df).filter("level = 'total'"),
        [("total", None, None, 4, 3)],
    )


def test_price_index_links_months_by_shared_keys_and_is_null_for_disconnected_months(
    table,
):
    observations = [("a", 1, 1000), ("a", 2, 1100), ("b", 2, 9000), ("b", 4, 4500)]
    observations += [("apart", 3, 700), ("apart", 5, 800)]
    field_rows = [
        (
            scrape_id,
            "Ka",
            model,
            "2015",
            datetime(2025, month, 5),
            "price",
            0,
            f"${price}",
        )
        for scrape_id, (model, month, price) in enumerate(observations)
    ]
    monthly_metrics = enumerate(
        [(1, 100.0), (2, 110.0), (1, None), (1, 55.0), (1, None)], start=1
    )
    expected = [(date(2025, month, 1), *metrics) for month, metrics in monthly_metrics]
    assert_rows_equal(market_price_index(table("listing_fields", field_rows)), expected)
