"""Table changes as rows with a `weight`: the number of copies inserted or, if negative, deleted.

Weights are additive, so the resulting table does not depend on change order or batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

WEIGHT = "weight"

# Maximum number of copies of one row that a task generates.
_COPIES_PER_RUN = 100_000


def with_weight(df: DataFrame, weight: int) -> DataFrame:
    """Convert every row to a change with the given weight."""
    return df.withColumn(WEIGHT, lit(weight).cast("long"))


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum the weights of each distinct row and drop rows whose net weight is zero."""
    summed = changes.groupBy(*changes.drop(WEIGHT).columns).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return summed.filter(col(WEIGHT) != 0)


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changes that transform `before` into `after`."""
    return net_changes(with_weight(before, -1).unionByName(with_weight(after, 1)))


def expand_changes(
    changes: DataFrame, copies_per_run: int = _COPIES_PER_RUN
) -> DataFrame:
    """Return the rows produced by applying `changes` to an empty table, including duplicates.

    A row whose delete arrived before its insert is omitted. Large weights are split across tasks.
    """
    columns = changes.drop(WEIGHT).columns
    weight = col(WEIGHT)
    run_starts = explode(sequence(lit(0), weight - 1, lit(copies_per_run)))
    runs = net_changes(changes).filter(weight > 0).withColumn("_first", run_starts)
    run_length = least(weight - col("_first"), lit(copies_per_run)).cast("int")
    repartitioned = runs.repartition(*columns, "_first")
    return repartitioned.withColumn(
        "_copy", explode(array_repeat(lit(0), run_length))
    ).select(columns)
