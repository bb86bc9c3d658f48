"""Tests for the predictive models: holdout accuracy and absence of data leakage."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotflow.models import queries, relisting, valuation, volume_forecast
from lotflow.sources.warehouse import scan_table, scan_tables
from tests.builders import lot, make_valid_vin
from tests.comparing import assert_rows_equal

SPLIT_TIME = datetime(2025, 4, 1)
FIRST_MONDAY = date(2025, 3, 24)

# Holdout offer count and median relative error of a baseline that predicts the median training
# price for each make and year.
OFFER_PRICE_BASELINE_SQL = """
SELECT count(*) AS offers, median(abs(coalesce(peers, overall) - price) / price) AS median_error
FROM (SELECT *, if(last_updated < TIMESTAMP '2025-04-01', price, NULL) AS known,
             median(known) OVER (PARTITION BY make, year) AS peers,
             median(known) OVER () AS overall
      FROM plausible_offers)
WHERE known IS NULL
"""
# Keys eligible for market segmentation, with their features before standardization.
SEGMENT_POINTS_SQL = """
SELECT make, model, year, ln(median_price) AS log_price, median_mileage, year::DOUBLE AS year_number
FROM price_aggregates
WHERE median_price > 0 AND isfinite(median_price) AND isfinite(median_mileage)
  AND year SIMILAR TO '[0-9]{4}'
"""
# Distinct lots per borough and week, with null boroughs coalesced to an empty string.
WEEKLY_LOTS_SQL = """
SELECT coalesce(borough, '') AS borough, date_trunc('week', auction_date) AS week, count(*) AS lots
FROM (SELECT DISTINCT * FROM staging)
GROUP BY ALL
"""
# Accuracy of a baseline that predicts the most frequent training value per 8-character VIN prefix.
PREFIX_BASELINE_SQL = """
WITH known AS (
    SELECT left(vin, 8) AS prefix, {attribute} AS value, right(vin, 1) IN ('0', '1') AS held_out
    FROM (SELECT DISTINCT * FROM decoded)
    WHERE length(vin) = 17 AND {attribute} NOT IN ('', 'Not Applicable')
), commonest AS (
    SELECT prefix, first(value ORDER BY vins DESC, value) AS guess
    FROM (SELECT prefix, value, count(*) AS vins FROM known WHERE NOT held_out
          GROUP BY GROUPING SETS ((prefix, value), (value)))
    GROUP BY prefix
)
SELECT avg((value = coalesce(guess, (SELECT guess FROM commonest WHERE prefix IS NULL)))::INTEGER)
FROM known LEFT JOIN commonest USING (prefix)
WHERE held_out
"""


def median_error(predicted, actual):
    return np.median(np.abs(predicted - actual) / actual)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def assert_finite_and_positive(rows, column):
    values = [row[column] for row in rows]
    assert values and all(0 < value < math.inf for value in values)


def test_holdout_offer_prices_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    offers_df = scan_table(spark, odd_dir, "price_observations").filter(
        "price BETWEEN 500 AND 9000"
    )
    is_holdout = col("last_updated") >= lit("2025-04-01").cast("timestamp_ntz")
    perturbed_df = offers_df.withColumn(
        "price", col("price") * when(is_holdout, 3).otherwise(1)
    )
    original_predictions, perturbed_predictions = (
        valuation.backtest_offer_model(df, SPLIT_TIME, str(tmp_path))
        .drop("price")
        .collect()
        for df in (offers_df, perturbed_df)
    )
    assert_finite_and_positive(original_predictions, "predicted_price")
    assert_rows_equal(original_predictions, perturbed_predictions)


def test_saved_model_scores_unseen_vehicles(spark, sample_dir, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        valuation.score_offers(table("price_observations", []), str(tmp_path))
    valuation.train_offer_model(
        scan_table(spark, sample_dir, "price_observations"), str(tmp_path)
    )
    unseen_offers = [
        ("New", "New", year, 1, 10**9, SPLIT_TIME)
        for year in ("Not Applicable", "0000", "9999")
    ]
    scored_df = valuation.score_offers(
        table("price_observations", unseen_offers), str(tmp_path)
    )
    assert_finite_and_positive(scored_df.collect(), "predicted_price")


@pytest.mark.parametrize(
    ("older", "predicted"), [([], None), ([700], 700.0), ([700, 700], 700.0)]
)
def test_offer_model_handles_empty_or_tiny_training_set(
    table, tmp_path, older, predicted
):
    training_rows = [
        ("Ka", "One", "2015", price, n, datetime(2024, 1, 1))
        for n, price in enumerate(older)
    ]
    offers_df = table(
        "price_observations",
        [*training_rows, ("Kb", "Two", "2020", 900, 5, SPLIT_TIME)],
    )
    scored_df = valuation.backtest_offer_model(offers_df, SPLIT_TIME, str(tmp_path))
    assert_rows_equal(scored_df.select("predicted_price"), [(predicted,)])


def test_holdout_aggregates_do_not_leak_into_estimates(spark, odd_dir):
    decoded_df, aggregates_df = scan_tables(
        spark, odd_dir, "decoded", "price_aggregates"
    )
    factor = when(col("year") == "2015", 7).otherwise(1)
    perturbed_df = aggregates_df.withColumn(
        "median_price", col("median_price") * factor
    )
    original_estimates, perturbed_estimates = (
        valuation.estimate_unpriced_vehicles(decoded_df, df)
        .drop("median_price")
        .collect()
        for df in (aggregates_df, perturbed_df)
    )
    assert_finite_and_positive(original_estimates, "estimated_price")
    assert_rows_equal(original_estimates, perturbed_estimates)


def test_attributes_are_predicted_from_training_vins_only(spark, warehouse_over):
    make_by_vin = {
        "A" * 16 + "2": "Ka",
        "A" * 16 + "0": "Secret",
        "B" * 17: "",
        "short": None,
    }
    warehouse = warehouse_over(
        decoded=[{"vin": vin, "make": make} for vin, make in make_by_vin.items()]
    )
    predictions_df = queries.predict_vin_attributes(spark, warehouse).drop("vin")
    expected_makes = [
        ("make", "holdout", "Secret", "Ka"),
        ("make", "missing", None, "Ka"),
    ]
    assert_rows_equal(
        predictions_df, expected_makes + [("body_class", "missing", None, None)] * 3
    )


def test_future_lots_do_not_leak_into_relisting_probability(spark, sample_dir):
    staging_df, decoded_df = scan_tables(spark, sample_dir, "staging", "decoded")
    split_dates = date(2024, 7, 1), date(2024, 10, 1), date(2024, 12, 1)
    full_predictions, truncated_predictions = (
        relisting.predict_relisting(lots_df, decoded_df, *split_dates)
        .drop("relisted")
        .collect()
        for lots_df in (
            staging_df,
            staging_df.filter(col("auction_date") <= split_dates[-1]),
        )
    )
    assert full_predictions
    assert_rows_equal(full_predictions, truncated_predictions)


@pytest.mark.parametrize(("older", "chance"), [([], None), ([date(2023, 1, 1)], 0.0)])
def test_relisting_model_handles_empty_or_single_class_training_set(
    spark, warehouse_over, older, chance
):
    staged_lots = [
        lot(make_valid_vin(1), auction_date=day) for day in [*older, date(2025, 1, 1)]
    ]
    predictions_df = queries.predict_relisting(
        spark, warehouse_over(staging=staged_lots)
    )
    assert_rows_equal(predictions_df.select("probability"), [(chance,)])


def test_relisting_prediction_works_after_session_uses_observation(spark, sample_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    predictions = queries.predict_relisting(spark, sample_dir).collect()
    assert predictions and all(0 < row.probability < 1 for row in predictions)


@pytest.mark.parametrize("medians", [[900.0], [900.0, 900.0], [900.0, 900.0, 5000.0]])
def test_assigns_one_segment_per_distinct_point_when_fewer_points_than_segments(
    spark, warehouse_over, medians
):
    points = [(median, 7.0) for median in medians]
    points += [
        (0.0, 7.0),
        (math.nan, 7.0),
        (math.inf, 7.0),
        (9.0, math.nan),
        (9.0, None),
    ]
    aggregate_rows = [
        ("Ka", str(index), "2015", 9, 1, price, 9, 1, mileage)
        for index, (price, mileage) in enumerate(points)
    ]
    assignments = queries.market_segments(
        spark, warehouse_over(price_aggregates=aggregate_rows)
    ).collect()
    assert len(assignments) == len(medians)
    assert len({row.segment for row in assignments}) == len(set(medians))


def test_holdout_weeks_do_not_leak_into_forecast(spark, sample_dir):
    staging_df = scan_table(spark, sample_dir, "staging")
    full_forecast, truncated_forecast = (
        volume_forecast.forecast_auction_volume(lots_df, FIRST_MONDAY)
        .drop("actual_lots")
        .collect()
        for lots_df in (
            staging_df,
            staging_df.filter(col("auction_date") < FIRST_MONDAY),
        )
    )
    assert full_forecast and all(row.forecast_lots >= 0 for row in full_forecast)
    assert_rows_equal(full_forecast, truncated_forecast)


def test_forecast_captures_trend_without_overfitting_noise(table):
    rng = Random(5)
    weekly_counts = {
        "steady": {week: rng.randint(90, 110) for week in range(-52, 12)},
        "late": {week: rng.randint(90, 110) for week in range(-6, 12)},
        "one sale": {-1: 120},
        "growing": {week: 160 + week + rng.randint(-5, 5) for week in range(-150, 12)},
        "long closed": {-200: 50},
    }
    lots = [
        lot(
            str(index),
            borough=borough,
            auction_date=FIRST_MONDAY + timedelta(weeks=week),
        )
        for borough, counts in weekly_counts.items()
        for week, count in counts.items()
        for index in range(count)
    ]
    forecast_pd = volume_forecast.forecast_auction_volume(
        table("staging", lots), FIRST_MONDAY
    ).toPandas()
    max_error_ratios = {
        "steady": 1.25,
        "late": 0.1,
        "one sale": 1,
        "growing": 0.6,
        "long closed": 1,
    }
    for borough, max_ratio in max_error_ratios.items():
        rows = forecast_pd[forecast_pd.borough == borough]
        baseline = (
            sum(weekly_counts[borough].get(week, 0) for week in range(-12, 0)) / 12
        )
        squared_error = ((rows.forecast_lots - rows.actual_lots) ** 2).sum()
        assert (
            len(rows) == 12
            and squared_error <= max_ratio * ((baseline - rows.actual_lots) ** 2).sum()
        ), borough
