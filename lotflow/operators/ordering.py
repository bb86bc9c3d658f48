"""Row numbers and running totals that avoid moving a whole table or group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from lotflow.operators.joins import lookup_join
from lotflow.sources.scratch import materialize

POSITIONS_PER_BLOCK = 4096


def with_sort_sequence(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add IDs that increase with `order_by`: consecutive within partitions, with gaps between.

    The gaps depend on range partition sampling, so use the result once or materialize it.
    """
    return df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by `order_by`.

    The rows are range-sorted and materialized, then each partition's numbers are offset by the
    sizes of the preceding partitions. Only one row per partition is collected to the driver.
    """
    sequenced = with_sort_sequence(df, order_by, output_col)
    sorted_df = materialize(sequenced.withColumn("_part", spark_partition_id()))
    partition_stats = sorted_df.groupBy("_part").agg(F.min(output_col), count("*"))
    offsets, next_number = {}, 1
    for partition, first_id, row_count in sorted(partition_stats.collect()):
        offsets[partition] = next_number - first_id
        next_number += row_count
    offset_array = lit(
        [offsets.get(partition, 0) for partition in range(max(offsets, default=0) + 1)]
    )
    return sorted_df.select(
        *df.columns, (col(output_col) + offset_array[col("_part")]).alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of `value` over all preceding rows. `order_by` must have no ties.

    The rows are range-sorted and materialized. Only one total per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_part", spark_partition_id())
    )
    partition_totals = dict(sorted_df.groupBy("_part").agg(F.sum(value)).collect())
    offsets = [0]
    for partition in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition, 0))
    running_sum = F.sum(value).over(Window.partitionBy("_part").orderBy(*order_by))
    total = lit(offsets)[col("_part")] + running_sum - value
    return sorted_df.select(*df.columns, total.alias(output_col))


def with_preceding_sum_by_key(
    df: DataFrame, key: str, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of `value_col` over the rows with the same key and a lower position.

    `position_col` holds integers that are unique within a key. Windows run within blocks of
    positions and over the block totals, so a hot key is distributed across tasks.
    """
    with_blocks = df.withColumn(
        "_block", floor(col(position_col) / POSITIONS_PER_BLOCK)
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = (
        with_blocks.groupBy(key, "_block")
        .agg(F.sum(value_col).alias("_carry"))
        .withColumn(
            "_carry", F.sum("_carry").over(preceding.partitionBy(key).orderBy("_block"))
        )
        .dropna(subset="_carry")
    )
    sum_in_block = F.sum(value_col).over(
        preceding.partitionBy(key, "_block").orderBy(position_col)
    )
    joined = lookup_join(
        with_blocks.withColumn(output_col, sum_in_block), block_offsets, [key, "_block"]
    )
    total = zeroifnull(col(output_col)) + zeroifnull(col("_carry"))
    return joined.select(*df.columns, total.alias(output_col))
