"""Pivot the decoder's long-format (variable, value) rows into one wide row per VIN."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    substring,
    when,
)

from lotflow.functions.attributes import SENTINEL, fill_sentinel, sentinel_to_null
from lotflow.operators.joins import distinct_keys, keep_listed, prefilter_by_keys
from lotflow.operators.unions import union_merge_schemas
from lotflow.schemas import ATTRIBUTES


def find_undecoded_vins(lots: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the distinct VINs in `lots` that have no decoded row."""
    return distinct_keys(lots, "vin").join(
        distinct_keys(decoded, "vin"), "vin", "left_anti"
    )


def deduplicate_attributes(vin_attributes: DataFrame) -> DataFrame:
    """Keep the first value by `ord` for each VIN and variable, even if that value is null."""
    return vin_attributes.groupBy("vin", "variable").agg(
        min_by("value", "ord").alias("value")
    )


def lookup_vin_attributes(vins: DataFrame, vin_attributes: DataFrame) -> DataFrame:
    """Look up the decoder rows for distinct `vins` with one join instead of a call per VIN."""
    return keep_listed(prefilter_by_keys(vin_attributes, vins), vins)


def pivot_attributes(
    vin_attributes: DataFrame, attributes: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Pivot to one row per VIN, using each attribute's first value or the sentinel if missing.

    Each task partially aggregates to one row per VIN before the single shuffle.
    """
    return vin_attributes.groupBy("vin").agg(
        *_first_value_aggregates(col("variable"), attributes)
    )


def build_decoded_and_audit_rows(
    vins: DataFrame,
    vin_attributes: DataFrame,
    attributes: Mapping[str, str] = ATTRIBUTES,
    name_limit: int | None = None,
) -> DataFrame:
    """Build the wide rows and audit rows for `vins` in a single pass over `vin_attributes`.

    Each VIN gets a wide row with a null `variable` and the attribute columns. Unknown VINs get one
    too, with `is_known` false, so they are not requested again. Each unmapped variable gets an
    audit row with its `value`. If `name_limit` is set, variable names are truncated to that length
    before being matched to attributes.
    """
    variable = col("variable")
    match_name = variable if name_limit is None else substring(variable, 1, name_limit)
    is_unmapped = ~match_name.isin(*attributes.values()) & (variable != "vin")
    wide_key = lit(None).cast("string")
    group_keys = explode(
        when(is_unmapped, array(wide_key, variable)).otherwise(array(wide_key))
    )
    value = fill_sentinel(min_by("value", "ord")).alias("value")
    is_known = (count("ord") > 0).alias("is_known")
    groups = (
        union_merge_schemas([vin_attributes, vins])
        .withColumn("place", group_keys)
        .groupBy("vin", "place")
    )
    aggregated = groups.agg(
        value, is_known, *_first_value_aggregates(match_name, attributes)
    )
    return aggregated.withColumnRenamed("place", "variable")


def _first_value_aggregates(
    variable: Column, attributes: Mapping[str, str]
) -> list[Column]:
    return [
        fill_sentinel(
            min_by("value", when(variable == variable_name, col("ord")))
        ).alias(name)
        for name, variable_name in attributes.items()
    ]


def dropped_attributes(
    vin_attributes: DataFrame, attributes: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """Return the first values of unmapped variables, which are stored only in the audit table."""
    unmapped = vin_attributes.filter(~col("variable").isin("vin", *attributes.values()))
    return deduplicate_attributes(unmapped).withColumn(
        "value", fill_sentinel(col("value"))
    )


def detect_schema_drift(
    vin_attributes: DataFrame, attributes: Mapping[str, str] = ATTRIBUTES
) -> DataFrame:
    """For each unmapped variable, count the VINs that list it and those that have a value."""
    vins_with_value = count_if(col("value") != SENTINEL).alias("vins_with_value")
    dropped = dropped_attributes(vin_attributes, attributes)
    return dropped.groupBy("variable").agg(count("*").alias("vins"), vins_with_value)


def find_outdated_vehicles(
    decoded: DataFrame,
    vin_attributes: DataFrame,
    attributes: Mapping[str, str] = ATTRIBUTES,
) -> DataFrame:
    """Return (`vin`, `old`, `new`) for VINs whose stored attributes differ from the decoder's.

    Null and the sentinel compare as equal. A VIN the decoder no longer returns is not outdated.
    """
    stored = decoded.select("vin", struct(*attributes).alias("old")).distinct()
    latest = pivot_attributes(vin_attributes, attributes)
    joined = stored.join(latest.select("vin", struct(*attributes).alias("new")), "vin")
    return joined.filter(
        array_contains(array(*map(_attribute_differs, attributes)), True)
    )


def get_attribute_changes(outdated: DataFrame) -> DataFrame:
    """Return one row per filled, cleared or changed attribute from `find_outdated_vehicles`."""
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            _normalized_attribute("old", name).alias("old_value"),
            _normalized_attribute("new", name).alias("new_value"),
        )
        for name in outdated.select("old.*").columns
    ]
    old, new = col("old_value"), col("new_value")
    change_type = (
        when(old.isNull(), "filled").when(new.isNull(), "cleared").otherwise("changed")
    )
    unpivoted = outdated.select("vin", inline(array(*comparisons)))
    return unpivoted.filter(~old.eqNullSafe(new)).withColumn("change", change_type)


def apply_attribute_corrections(outdated: DataFrame) -> DataFrame:
    """Build decoded rows from `find_outdated_vehicles`, replacing only the values that differ."""
    columns = [
        when(_attribute_differs(name), col("new")[name])
        .otherwise(col("old")[name])
        .alias(name)
        for name in outdated.select("old.*").columns
    ]
    return outdated.select("vin", *columns)


def _normalized_attribute(struct_name: str, name: str) -> Column:
    return sentinel_to_null(col(struct_name)[name])


def _attribute_differs(name: str) -> Column:
    return ~_normalized_attribute("old", name).eqNullSafe(
        _normalized_attribute("new", name)
    )


def vehicle_keys(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded VIN with its price key (`make`, `model`, `year`) as stored."""
    return decoded.select(
        "vin", "make", "model", col("model_year").alias("year")
    ).distinct()
