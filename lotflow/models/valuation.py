"""Predict prices for individual offers and for unpriced vehicle keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, to_date, unix_date, when, zeroifnull

from lotflow.clock import timestamp_ntz_literal
from lotflow.functions.listings import is_plausible_offer
from lotflow.functions.text import parse_four_digit_year
from lotflow.models.log_price import LogPriceModel
from lotflow.prices.valuation import keys_with_model_year
from lotflow.schemas import OFFER_KEY, PRICE_KEY

# Prices vary widely between a make's models, but little between model years after detrending.
_KEY_SHRINKAGE = {"make": 1.0, "model": 0.02}
_OFFER_SHRINKAGE = _KEY_SHRINKAGE | {"year": 0.5}
_OFFER_FEATURES = ("mileage", "model_year", "undated", "day_seen")


def _with_offer_features(offers: DataFrame) -> DataFrame:
    year = parse_four_digit_year(col("year"))
    return offers.withColumns(
        {
            "model_year": zeroifnull(year - 2000),
            "undated": year.isNull().cast("int"),
            "day_seen": unix_date(to_date("last_updated")),
        }
    )


def train_offer_model(observations: DataFrame, model_dir: str) -> None:
    """Train the offer price model on the plausible `observations` and save it to `model_dir`."""
    offers = _with_offer_features(observations.filter(is_plausible_offer()))
    LogPriceModel.fit(offers, "price", _OFFER_FEATURES, _OFFER_SHRINKAGE).save(
        model_dir
    )


def score_offers(offers: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_price`. Requires the price key, `mileage` and `last_updated` columns."""
    model = LogPriceModel.load(offers.sparkSession, model_dir)
    scored_df = model.predict(_with_offer_features(offers), "predicted_price")
    return scored_df.select(*offers.columns, "predicted_price")


def backtest_offer_model(
    observations: DataFrame, split_time: datetime, model_dir: str
) -> DataFrame:
    """Train on offers last seen before `split_time` and score the plausible later ones."""
    is_training = col("last_updated") < timestamp_ntz_literal(split_time)
    train_offer_model(observations.filter(is_training), model_dir)
    test_df = observations.filter(~is_training & is_plausible_offer())
    return score_offers(test_df, model_dir).select(*OFFER_KEY, "predicted_price")


def estimate_unpriced_vehicles(
    decoded: DataFrame, price_aggregates: DataFrame, holdout_every: int = 5
) -> DataFrame:
    """Estimate the median price of unpriced vehicle keys.

    For evaluation, model years divisible by `holdout_every` are held out of training and are
    also estimated.
    """
    price = col("median_price")
    year = col("year_number")
    is_positive = (price > 0) & ~isnan(price)
    is_held_out = year % holdout_every == 0
    priced_df = price_aggregates.withColumn(
        "year_number", parse_four_digit_year(col("year"))
    )
    train_df = priced_df.filter(is_positive & (price < float("inf")) & ~is_held_out)
    model = LogPriceModel.fit(train_df, "median_price", ["year_number"], _KEY_SHRINKAGE)

    role = when(price.isNull(), "unpriced").when(is_positive & is_held_out, "holdout")
    targets = (
        keys_with_model_year(decoded, price_aggregates)
        .withColumn("role", role)
        .dropna(subset="role")
    )
    estimates = model.predict(targets, "estimated_price")
    return estimates.select(*PRICE_KEY, "role", "median_price", "estimated_price")
