"""Store unmapped decoder variables as one VARIANT object per VIN.

With a column per variable, plans, files and catalogs grow with the number of variables. Storing the
names as data lets the same few expressions read and write any number of them, and SQL can still
select one by name: `variables:['Door Count']::int`.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    struct,
    to_variant_object,
    try_element_at,
    variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from lotflow.functions.attributes import SENTINEL, fill_sentinel
from lotflow.operators.joins import lookup_join
from lotflow.operators.unions import union_merge_schemas

# A VIN with more variables than this is split across several objects of about this size.
VARIABLES_PER_OBJECT = 10_000

_VARIABLES_MAP_TYPE = "map<string, string>"


def pack_variables(
    vins: DataFrame, values: DataFrame, variables_per_object: int = VARIABLES_PER_OBJECT
) -> DataFrame:
    """Pack one (`vin`, `variable`, `value`) row per VIN and variable into (`vin`, `variables`).

    Every VIN in `vins` gets an object, possibly empty, to record that it has been looked up.
    """
    object_count = ceil(count("*") / variables_per_object).alias("objects")
    oversized_vins = values.groupBy("vin").agg(object_count).filter(col("objects") > 1)
    bucket = pmod(xxhash64("variable"), "objects")
    bucketed = union_merge_schemas(
        [lookup_join(values, oversized_vins, "vin").withColumn("part", bucket), vins]
    )
    entry = when(col("variable").isNotNull(), struct("variable", "value"))
    packed = to_variant_object(map_from_entries(collect_list(entry))).alias("variables")
    return (
        bucketed.groupBy("vin", zeroifnull("part"))
        .agg(packed)
        .select("vin", "variables")
    )


def unpack_variables(packed: DataFrame) -> DataFrame:
    """Explode the output of `pack_variables` back into (`vin`, `variable`, `value`) rows."""
    entries = explode(col("variables").cast(_VARIABLES_MAP_TYPE))
    return packed.select("vin", entries.alias("variable", "value"))


def with_variables(
    vehicles: DataFrame, packed: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add the variables named in `columns` to `vehicles` as regular columns.

    A VIN that lacks a variable gets the sentinel; a VIN with no object at all gets null.
    """
    aggregates = (
        fill_sentinel(F.max(_extract_variable(variable))).alias(name)
        for name, variable in columns.items()
    )
    return lookup_join(vehicles, packed.groupBy("vin").agg(*aggregates), "vin")


def profile_variables(vehicles: DataFrame, packed: DataFrame) -> DataFrame:
    """Profile every `variable` in one pass, as `profile_columns` would after `with_variables`."""
    packed_vin_count = packed.select("vin").distinct().count()
    value = col("value")
    has_value = col("value") != SENTINEL
    value_rows = F.sum(when(has_value, col("count")).otherwise(0))
    value_counts = unpack_variables(packed).groupBy("variable", value).count()
    return value_counts.groupBy("variable").agg(
        lit(vehicles.count() - packed_vin_count).cast("long").alias("null_rows"),
        (packed_vin_count - value_rows).alias("sentinel_rows"),
        value_rows.alias("value_rows"),
        count_if(has_value).alias("distinct_values"),
    )


def _extract_variable(variable: str) -> Column:
    """Extract by VARIANT path to avoid unpacking; use a map for names a path cannot express."""
    if re.fullmatch('[^"?]+', variable):
        return variant_get("variables", f'$["{variable}"]', "string")
    return try_element_at(col("variables").cast(_VARIABLES_MAP_TYPE), lit(variable))
