"""A hierarchical price model with a market-wide trend and effects for make, model and so on.

    log price = linear trend in numeric features + make effect + model effect + ...

Effects are stored as lookup tables and joined rather than broadcast as coefficients, so the model
scales to one effect per vehicle key. A category not seen in training has an effect of zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from lotflow.operators.joins import lookup_join
from lotflow.schemas import DOUBLE, TEXT, build_schema
from lotflow.sources import filesystem
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.scratch import materialize
from lotflow.sources.versions import SNAPSHOT, VersionedFolder

# Just enough regularisation to keep the normal equations solvable with collinear features.
_RIDGE_PENALTY = 1e-6
_MEDIAN_ACCURACY = 200


class Trend(NamedTuple):
    """The market-wide linear component of a model, with the log-price range seen in training."""

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float | None
    lowest: float | None
    highest: float | None
    levels: Sequence[str]

    def log_price(self) -> Column:
        """Return the log price predicted by the trend, or null if the training set was empty."""
        terms = (
            col(name) * weight for name, weight in zip(self.features, self.coefficients)
        )
        return sum(terms, lit(self.intercept).cast("double"))


_TREND_SCHEMA = build_schema(
    features=ArrayType(TEXT),
    coefficients=ArrayType(DOUBLE),
    intercept=DOUBLE,
    lowest=DOUBLE,
    highest=DOUBLE,
    levels=ArrayType(TEXT),
)


@dataclass(frozen=True)
class LogPriceModel:
    """A fitted trend and one effects table for each level of the hierarchy."""

    trend: Trend
    effects: Sequence[DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        price_col: str,
        features: Sequence[str],
        shrinkage: Mapping[str, float],
    ) -> "LogPriceModel":
        """Fit the model. Rows must have a positive `price_col` and non-null `features`.

        `shrinkage` maps each level's string column, coarsest first, to its prior weight: the number
        of well-sampled leaf groups at which an effect is shrunk halfway to zero.
        """
        levels = list(shrinkage)
        training_df = df.select(*levels, *features, log(price_col).alias("label"))
        trend = _fit_trend(training_df, features, levels)
        # The median is robust to outlier prices, and the capped weight prevents one frequently
        # searched key from dominating the effect for its make.
        residual = percentile_approx(
            col("label") - trend.log_price(), 0.5, _MEDIAN_ACCURACY
        )
        weight = count("*") / (count("*") + 1)
        residuals_df = materialize(
            training_df.groupBy(*levels).agg(
                residual.alias("residual"), weight.alias("weight")
            )
        )
        effects = []
        for depth, level in enumerate(levels, start=1):
            total_weight = F.sum("weight") + shrinkage[level]
            effect = F.sum(col("weight") * col("residual")) / total_weight
            effects.append(
                residuals_df.groupBy(*levels[:depth]).agg(effect.alias("effect"))
            )
            joined_df = lookup_join(residuals_df, effects[-1], levels[:depth])
            updated_residual = col("residual") - col("effect")
            residuals_df = joined_df.withColumn("residual", updated_residual).drop(
                "effect"
            )
        return cls(trend, effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted price as `output_col`, clipped to the range of the training prices."""
        scored_df = df.withColumn(output_col, self.trend.log_price())
        for depth, effects_df in enumerate(self.effects, start=1):
            joined_df = lookup_join(scored_df, effects_df, self.trend.levels[:depth])
            scored_df = joined_df.withColumn(
                output_col, col(output_col) + zeroifnull("effect")
            ).drop("effect")
        lower_bound = lit(self.trend.lowest)
        upper_bound = lit(self.trend.highest)
        return scored_df.withColumn(
            output_col, exp(least(greatest(col(output_col), lower_bound), upper_bound))
        )

    def save(self, model_dir: str) -> None:
        """Save the model as a new version in `model_dir`."""
        spark = self.effects[0].sparkSession
        with VersionedFolder(spark, model_dir).new_version(SNAPSHOT, "model") as path:
            create_literal_df(spark, [self.trend], _TREND_SCHEMA).write.parquet(
                filesystem.join(path, "trend")
            )
            for level, effects_df in zip(self.trend.levels, self.effects):
                effects_df.write.parquet(filesystem.join(path, "effects", level))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogPriceModel":
        """Load the latest model version from `model_dir`."""
        path = VersionedFolder(spark, model_dir).latest()
        if path is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}")
        trend = Trend(
            *spark.read.schema(_TREND_SCHEMA)
            .parquet(filesystem.join(path, "trend"))
            .first()
        )
        effects = []
        for depth, level in enumerate(trend.levels, start=1):
            schema = build_schema(
                **dict.fromkeys(trend.levels[:depth], TEXT), effect=DOUBLE
            )
            effects_path = filesystem.join(path, "effects", level)
            effects.append(spark.read.schema(schema).parquet(effects_path))
        return cls(trend, effects)


def _fit_trend(
    training_df: DataFrame, features: Sequence[str], levels: Sequence[str]
) -> Trend:
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return Trend([], [], min_label, min_label, max_label, levels)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training_df)
    lr_model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        assembled_df
    )
    coefficients = lr_model.coefficients.toArray().tolist()
    return Trend(
        list(features), coefficients, lr_model.intercept, min_label, max_label, levels
    )
