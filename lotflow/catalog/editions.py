"""Diff two published versions of the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from lotflow.schemas import AUCTION_KEY, CATALOG_RECORD_SCHEMA


def diff_catalog_versions(old_lots: DataFrame, new_lots: DataFrame) -> DataFrame:
    """Return the vehicles that were `added`, `withdrawn` or `changed` in each auction.

    Each distinct lot record is one version of a vehicle; `old_versions` and `new_versions` count
    them in each catalog. Row order and duplicates are ignored. The version sets are compared with
    two aggregations and are never collected, so a VIN can have any number of lots.
    """
    in_old, in_new = col("in_old"), col("in_new")
    columns = [*AUCTION_KEY, *CATALOG_RECORD_SCHEMA.names]
    all_lots = old_lots.select(*columns, lit(False).alias("is_new")).union(
        new_lots.select(*columns, lit(True))
    )
    versions = all_lots.groupBy(*columns).agg(
        bool_or(~col("is_new")).alias("in_old"), bool_or("is_new").alias("in_new")
    )
    change_type = when(~bool_or(in_old), "added").when(~bool_or(in_new), "withdrawn")
    vehicles = versions.groupBy(*AUCTION_KEY, "vin").agg(
        change_type.when(bool_or(in_old != in_new), "changed").alias("change"),
        count_if(in_old).alias("old_versions"),
        count_if(in_new).alias("new_versions"),
    )
    return vehicles.dropna(subset="change")
