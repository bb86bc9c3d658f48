"""Forecast weekly lots per borough with a moving average, plus a trend if it backtests better."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    regr_slope,
    sequence,
    struct,
    when,
)

from lotflow.operators.joins import lookup_join

_LEVEL_WEEKS = 12
_TREND_DAMPING = 0.5
# The trend needs this many weeks of history, and a squared error below this ratio of the baseline's.
_MIN_TREND_WEEKS = 26
_MAX_ERROR_RATIO = 0.9
# A new borough is averaged over only its own history once it has this many weeks, all with lots.
_WARMUP_WEEKS = 4


def forecast_auction_volume(
    staging: DataFrame, first_monday: date, horizon_weeks: int = 12
) -> DataFrame:
    """Forecast `horizon_weeks` weeks from `first_monday`, alongside the actual distinct lot counts.

    The forecast uses only the weeks from the borough's first lot up to `first_monday`. Weeks without
    lots count as zero. A rolling-origin backtest, run from each past week with and without the
    trend, determines whether the trend is applied.
    """
    week = col("week")
    past_lots = when(col("week") < 0, col("actual_lots"))
    # Each borough has one row per calendar week, which bounds the window partition size.
    borough_window = Window.partitionBy("borough")
    expanding_window = borough_window.orderBy("week").rowsBetween(
        Window.unboundedPreceding, 0
    )
    trailing_window = expanding_window.rowsBetween(1 - _LEVEL_WEEKS, 0)
    horizon_window = expanding_window.rowsBetween(1, horizon_weeks)

    is_warmed_up = (F.min(past_lots).over(trailing_window) > 0) & (
        count(past_lots).over(trailing_window) >= _WARMUP_WEEKS
    )
    divisor = when(is_warmed_up, count(past_lots).over(trailing_window)).otherwise(
        _LEVEL_WEEKS
    )
    slope = _TREND_DAMPING * regr_slope(past_lots, week).over(expanding_window)
    fitted_df = _count_weekly_lots(staging, first_monday, horizon_weeks).withColumns(
        {
            "level": F.sum(past_lots).over(trailing_window) / divisor,
            "slope": when(
                count(past_lots).over(expanding_window) >= _MIN_TREND_WEEKS, slope
            ),
            "outcome": when(
                week + horizon_weeks < 0, avg(past_lots).over(horizon_window)
            ),
        }
    )

    baseline_error = when(col("slope").isNotNull(), col("outcome") - col("level"))
    trend_error = baseline_error - col("slope") * (_LEVEL_WEEKS + horizon_weeks) / 2
    use_trend = F.sum(trend_error**2).over(borough_window) < _MAX_ERROR_RATIO * F.sum(
        baseline_error**2
    ).over(borough_window)
    latest_fit = F.max(when(week == -1, struct("level", "slope"))).over(borough_window)
    trend = when(
        use_trend, latest_fit["slope"] * (week + (_LEVEL_WEEKS + 1) / 2)
    ).otherwise(0)
    forecasts = fitted_df.withColumn(
        "forecast_lots", greatest(latest_fit["level"] + trend, lit(0.0))
    )
    week_start = date_add(lit(first_monday), week * 7).alias("week_start")
    return forecasts.filter(week >= 0).select(
        "borough", week_start, "actual_lots", "forecast_lots"
    )


def _count_weekly_lots(
    staging: DataFrame, first_monday: date, horizon_weeks: int
) -> DataFrame:
    """Count `actual_lots` for every `week` since a borough's first. Week 0 starts on `first_monday`."""
    week_offset = floor(datediff("auction_date", lit(first_monday)) / 7).cast("int")
    by_week = staging.distinct().groupBy("borough", week_offset.alias("week"))
    counts = by_week.agg(count("*").alias("actual_lots"))
    first_weeks = (
        counts.groupBy("borough")
        .agg(F.min("week").alias("first"))
        .filter(col("first") < 0)
    )
    all_weeks = explode(sequence("first", lit(horizon_weeks - 1))).alias("week")
    calendar = first_weeks.select("borough", all_weeks)
    return lookup_join(calendar, counts, ["borough", "week"], match_nulls=True).fillna(
        0
    )
