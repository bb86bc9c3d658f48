"""Market segments: clusters of vehicle keys with similar price, mileage and year."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, stddev_pop, struct

from lotflow.functions.text import parse_four_digit_year
from lotflow.schemas import PRICE_KEY

_FEATURES = ("log_price", "median_mileage", "year_number")
# K-means has converged when no centroid moves more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 300


def market_segments(
    price_aggregates: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign a `segment` to each key with finite features, using k-means on their z-scores."""
    features_df = price_aggregates.withColumns(
        {
            "log_price": log("median_price"),
            "year_number": parse_four_digit_year(col("year")),
        }
    )
    for name in _FEATURES:
        features_df = features_df.filter(F.abs(name) < float("inf"))
    feature_stats = features_df.agg(*map(_scaling_stats, _FEATURES)).first()
    z_scores = [
        (col(name) - stats["mean"]) / stats["deviation"]
        for name, stats in zip(_FEATURES, feature_stats)
        if stats["varies"]
    ]
    if not z_scores:
        return features_df.select(*PRICE_KEY, lit(0).alias("segment"))
    vectors_df = features_df.select(
        *PRICE_KEY, array_to_vector(array(*z_scores)).alias("features")
    )
    # The default solver fails if there are fewer distinct points than segments.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        solver="row",
    )
    clustered_df = kmeans.fit(vectors_df).transform(vectors_df)
    return clustered_df.select(*PRICE_KEY, col("prediction").alias("segment"))


def _scaling_stats(name: str) -> Column:
    return struct(
        avg(name).alias("mean"),
        stddev_pop(name).alias("deviation"),
        (F.min(name) < F.max(name)).alias("varies"),
    )
