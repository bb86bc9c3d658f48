"""Data quality checks for staged VINs, which are ingested exactly as printed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    upper,
    when,
)

from lotflow.functions import vins
from lotflow.functions.attributes import SENTINEL
from lotflow.operators.edits import join_within_one_edit
from lotflow.operators.joins import distinct_keys, lookup_join


def validate_vins(staging: DataFrame) -> DataFrame:
    """Return each distinct VIN with its lot count, validation result and expected check digit."""
    vin = col("vin")
    return (
        staging.groupBy(vin)
        .agg(count("*").alias("lots"))
        .withColumn("verdict", vins.vin_verdict(vin))
        .withColumn("expected_digit", vins.expected_check_digit(vin))
    )


def vin_typo_candidates(staging: DataFrame) -> DataFrame:
    """Match each invalid VIN, after cleaning, to all valid staged VINs within edit distance 1."""
    validated = distinct_keys(staging, "vin").withColumn(
        "valid", vins.is_valid_vin(col("vin"))
    )
    valid_vins = validated.filter("valid").select(col("vin").alias("candidate_vin"))
    invalid_vins = (
        validated.filter(~col("valid"))
        .select("vin", vins.clean_vin(col("vin")).alias("cleaned"))
        .filter(F.abs(length("cleaned") - vins.VIN_LENGTH) <= 1)
    )
    # A VIN has only a few hundred possible single-edit neighbours, which bounds the window size.
    candidate_count = count("*").over(Window.partitionBy("vin"))
    pairs = join_within_one_edit(invalid_vins, "cleaned", valid_vins, "candidate_vin")
    return pairs.select(
        "vin", "candidate_vin", "distance", candidate_count.alias("candidates")
    )


def notice_decoder_mismatches(staging: DataFrame, decoded: DataFrame) -> DataFrame:
    """Find notice years and makes that differ from the decoded VIN. Makes match by prefix."""
    reference = decoded.select(
        "vin", struct("model_year", "make").alias("decoded")
    ).distinct()
    expected = col("decoded")

    def build_mismatch(field: str, is_match: Column) -> Column:
        mismatch = struct(
            lit(field).alias("field"),
            col(field).cast("string").alias("notice_value"),
            expected[field].alias("decoded_value"),
        )
        return when(~is_match & (expected[field] != SENTINEL), mismatch)

    mismatches = array(
        build_mismatch(
            "model_year", expected["model_year"] == col("model_year").cast("string")
        ),
        build_mismatch("make", upper(expected["make"]).startswith(upper("make"))),
    )
    joined = lookup_join(staging, reference, "vin", "inner")
    return joined.select("url", "vin", inline(array_compact(mismatches))).distinct()
