"""Predict the probability that an auctioned vehicle is relisted within a fixed horizon."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    year,
)

from lotflow.functions.text import parse_four_digit_year, has_alphanumeric
from lotflow.operators.joins import distinct_keys
from lotflow.sources.scratch import materialize
from lotflow.vehicles.history import filter_valid_vin_lots, over_vin_date_window

HORIZON_DAYS = 90

_FEATURES = ("has_lien", "earlier_visits", "back_soon", "age", "age_unknown")
_MAX_AGE = 40


def build_relisting_examples(
    staging: DataFrame, decoded: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one example per VIN and auction date. Only the `relisted` label uses future data."""
    auction_date = col("auction_date")

    def is_within_horizon(later: Column, earlier: Column) -> Column:
        return coalesce(datediff(later, earlier) <= horizon_days, lit(False))

    age = year(auction_date) - parse_four_digit_year(col("model_year"))
    return (
        filter_valid_vin_lots(staging)
        .groupBy("vin", auction_date)
        .agg(bool_or(has_alphanumeric(col("lienholder_name"))).alias("has_lien"))
        .join(distinct_keys(decoded, "vin", "model_year"), "vin", "left")
        .select(
            "vin",
            auction_date,
            "has_lien",
            is_within_horizon(
                over_vin_date_window(lead(auction_date)), auction_date
            ).alias("relisted"),
            is_within_horizon(
                auction_date, over_vin_date_window(lag(auction_date))
            ).alias("back_soon"),
            log(over_vin_date_window(row_number())).alias("earlier_visits"),
            least(greatest(age, lit(0)), lit(_MAX_AGE)).alias("age"),
            age.isNull().alias("age_unknown"),
        )
    )


def predict_relisting(
    staging: DataFrame,
    decoded: DataFrame,
    train_before: date,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Fit a logistic regression on data before `train_before` and score `start_date` to `end_date`."""
    examples = materialize(build_relisting_examples(staging, decoded))
    train_df = examples.filter(col("auction_date") < train_before)
    test_df = examples.filter(col("auction_date").between(start_date, end_date))
    probability = lit(None).cast("double")
    if not train_df.isEmpty():
        labelled_df = train_df.withColumn("label", col("relisted").cast("double"))
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            assembler.transform(labelled_df)
        )
        # Score with column expressions: the model references its SparkSession, which cannot be
        # serialized to tasks once the session has collected observed metrics.
        feature_weights = zip(_FEATURES, model.coefficients.toArray().tolist())
        log_odds = sum(
            col(name).cast("double") * weight for name, weight in feature_weights
        )
        probability = 1 / (1 + exp(-(log_odds + model.intercept)))
    return test_df.select(
        "vin", "auction_date", "has_lien", "relisted", probability.alias("probability")
    )
