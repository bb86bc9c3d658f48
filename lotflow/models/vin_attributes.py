"""Predict vehicle attributes from VIN prefixes.

A VIN encodes the manufacturer followed by the model line, so VINs with a long common prefix belong
to the same kind of vehicle. The model predicts the most frequent value among the training VINs
with the longest matching prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    left,
    lit,
    max_by,
    right,
    struct,
    when,
)

from lotflow.functions.attributes import blank_or_sentinel_to_null
from lotflow.functions.vins import VIN_LENGTH
from lotflow.operators.joins import distinct_keys, lookup_join

_PREFIX_LENGTHS = (0, 2, 3, 5, 7, 8)
_HOLDOUT_SUFFIXES = ("0", "1")


def _explode_prefixes(vin: Column) -> Column:
    return explode(array(*[left(vin, lit(length)) for length in _PREFIX_LENGTHS]))


def learn_rules(examples: DataFrame) -> DataFrame:
    """Return the most frequent `actual` as `predicted`, per `attribute` and `vin` prefix (`stem`)."""
    longest_prefix = left("vin", lit(max(_PREFIX_LENGTHS))).alias("stem")
    return (
        examples.groupBy("attribute", longest_prefix, "actual")
        .agg(count("*").alias("votes"))
        .withColumn("stem", _explode_prefixes(col("stem")))
        .groupBy("attribute", "stem", "actual")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("attribute", "stem")
        .agg(F.min(struct(-col("votes"), "actual"))["actual"].alias("predicted"))
    )


def apply_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted` by longest prefix match. Expects distinct rows with `vin` and `attribute`."""
    matches = lookup_join(
        targets.withColumn("stem", _explode_prefixes(col("vin"))),
        rules,
        ["attribute", "stem"],
    )
    match_length = when(col("predicted").isNotNull(), F.length("stem"))
    prediction = max_by("predicted", match_length).alias("predicted")
    return matches.groupBy(*targets.columns).agg(prediction)


def predict_vin_attributes(
    decoded: DataFrame, attributes: Sequence[str] = ("make", "body_class")
) -> DataFrame:
    """Predict missing values of `attributes`, plus a holdout of about 20% of the known values."""
    role = (
        when(col("actual").isNull(), "missing")
        .when(right("vin", lit(1)).isin(*_HOLDOUT_SUFFIXES), "holdout")
        .otherwise("training")
    )
    unpivoted_df = (
        distinct_keys(decoded.filter(F.length("vin") == VIN_LENGTH), "vin", *attributes)
        .unpivot("vin", list(attributes), "attribute", "actual")
        .withColumn("actual", blank_or_sentinel_to_null(col("actual")))
        .select("vin", "attribute", role.alias("role"), "actual")
    )
    is_training = col("role") == "training"
    return apply_rules(
        unpivoted_df.filter(~is_training), learn_rules(unpivoted_df.filter(is_training))
    )
