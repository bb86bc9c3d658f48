"""Auction volume by month and borough, with subtotals and a grand total."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    xxhash64,
)

from lotflow.operators.joins import distinct_keys
from lotflow.operators.unions import union_merge_schemas
from lotflow.schemas import AUCTION_KEY

# Sketches have 2 ** 14 registers, giving a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14

_GROUPING_LEVELS = ["month_borough", "month", "borough", "total"]


def _with_month(staging: DataFrame) -> DataFrame:
    return staging.withColumn("month", trunc("auction_date", "month"))


def _aggregate_all_levels(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate over a cube of month and borough, labeling each grouping set in `level`."""
    level = lit(_GROUPING_LEVELS)[grouping_id().cast("int")].alias("level")
    cube = df.cube("month", "borough").agg(level, *aggregates)
    return cube.select("level", *cube.drop("level").columns)


def auction_volume_rollup(staging: DataFrame) -> DataFrame:
    """Compute exact counts of auctions, notices, distinct lots and vehicles at all four levels.

    Each metric is first reduced to its own grain, so the cube only expands those smaller
    tables.
    """
    auctions = _with_month(
        staging.distinct().groupBy(*AUCTION_KEY).agg(count("*").alias("lots"))
    )
    cubes = [
        _aggregate_all_levels(
            auctions, count("*").alias("auctions"), F.sum("lots").alias("lots")
        )
    ]
    for name, column in {"notices": "url", "vehicles": "vin"}.items():
        distinct_values = distinct_keys(
            _with_month(staging), "month", "borough", column
        )
        cubes.append(
            _aggregate_all_levels(distinct_values, count_distinct(column).alias(name))
        )
    counts = [
        F.max(name).alias(name) for name in ("auctions", "notices", "lots", "vehicles")
    ]
    return union_merge_schemas(cubes).groupBy("level", "month", "borough").agg(*counts)


def vehicle_sketches(
    staging: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count `lots` and build a mergeable HyperLogLog `sketch` of VINs per month and borough."""
    # Hash the VIN first, because the sketch would otherwise ignore empty VINs.
    sketch = hll_sketch_agg(xxhash64("vin"), precision)
    grouped = _with_month(staging).groupBy("month", "borough")
    return grouped.agg(count("*").alias("lots"), sketch.alias("sketch"))


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Merge any stored sketches into lot counts and distinct vehicle estimates at all four levels."""
    vehicle_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return _aggregate_all_levels(
        sketches, F.sum("lots").alias("lots"), vehicle_estimate.alias("vehicles")
    )
