"""Separation of groups that fit in one task from skewed groups that need distributed processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from lotflow.operators.joins import anti_join, keep_listed
from lotflow.sources.scratch import materialize

# Maximum number of rows from one group that a task may hold in memory.
LIGHT_GROUP_ROWS = 100_000

GroupTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HeavyGroups:
    """The keys of a table's oversized groups. `keys` is `None` if the check found none."""

    keys: DataFrame | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows: int = LIGHT_GROUP_ROWS
    ) -> "HeavyGroups":
        """Find the groups with more than `max_rows` rows, scanning only the key columns."""
        group_sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
        heavy_keys = materialize(
            group_sizes.filter(col("_size") > max_rows).select(*keys)
        )
        return cls(None if heavy_keys.isEmpty() else heavy_keys)

    def apply(
        self, df: DataFrame, light: GroupTransform, heavy: GroupTransform
    ) -> DataFrame:
        """Apply `heavy` to the oversized groups and `light` to the rest, then union the results."""
        if self.keys is None:
            return light(df)
        light_rows = anti_join(df, self.keys, match_nulls=True)
        heavy_rows = keep_listed(df, self.keys, match_nulls=True)
        return light(light_rows).unionByName(heavy(heavy_rows))
