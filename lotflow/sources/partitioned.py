"""State tables hash-partitioned on a subset of their key columns to allow partition pruning.

Each write creates one subfolder per non-empty partition, and each partition has its own version
history. Lookups scan only the partitions containing their keys, reads join only the partitions
with upserts, and compaction rewrites only the partitions with long histories. The partition count
can scale with table size, so the cost of these operations stays bounded as the table grows.
"""

import dataclasses
import re
from collections.abc import Collection, Sequence
from itertools import chain, zip_longest
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lotflow.operators.joins import distinct_keys, keep_listed
from lotflow.operators.unions import union_all
from lotflow.sources import filesystem
from lotflow.sources.scratch import materialize
from lotflow.sources.tables import StateTable, split_into_layers
from lotflow.sources.tally import Tally
from lotflow.sources.versions import COMPACTION, INPUT_TAG, SNAPSHOT, Version

PARTITION_BYTES = 256 << 20
# A partition with more versions than this is compacted before the next write.
WRITES_PER_FOLD = 24

_PARTITION_PREFIX = "part_of_"
# Grow the partition count by this factor when needed, so that repartitioning is rare.
_GROWTH_FACTOR = 4
# Keys are hash-distributed, so a small sample's median represents all but skewed partitions.
_SAMPLED_PARTITIONS = 5

_PartitionHistories = dict[int, list[Version]]


@dataclasses.dataclass(frozen=True)
class PartitionedTable(StateTable):
    """A state table with `partitions` hash partitions on the key columns in `partition_by`.

    Rows written unpartitioned or with a different partition count are filtered by hash on read
    until their partition or the whole table is compacted, so the count can change at any time.
    """

    partition_by: Sequence[str] = ()
    partitions: int = 1
    partition_bytes: int | None = None
    _listings: dict[str, list[str]] = dataclasses.field(
        default_factory=dict, compare=False
    )

    def fitted(self) -> "PartitionedTable":
        """Return the table with its last written partition count, grown to fit `partition_bytes`.

        The estimate uses file sizes only. If `partition_bytes` is unset, the count is unchanged.
        """
        if self.partition_bytes is None:
            return self
        non_empty_versions = (v for v in reversed(self.versions()) if self._names_in(v))
        num_partitions = next(map(self._division_of, non_empty_versions), None) or 1
        table_bytes = dataclasses.replace(
            self, partitions=num_partitions
        )._estimate_bytes()
        while table_bytes > num_partitions * self.partition_bytes:
            num_partitions *= _GROWTH_FACTOR
        return dataclasses.replace(self, partitions=num_partitions)

    def read(self, as_of: Version | None = None) -> DataFrame:
        """Read the table at its latest version or at `as_of`. Later writes are not visible."""
        return self._read_partitions(range(self.partitions), as_of)

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the rows matching `lookup_df` on `partition_by`, scanning only their partitions."""
        keys_df = materialize(distinct_keys(lookup_df, *self.partition_by))
        if self.partitions == 1:
            return keep_listed(self.read(), keys_df)
        partition_id_rows = keys_df.select(self._partition()).distinct().collect()
        return keep_listed(
            self._read_partitions([row[0] for row in partition_id_rows]), keys_df
        )

    @property
    def _folder_column(self) -> str:
        return f"{_PARTITION_PREFIX}{self.partitions}"

    def _partition(self) -> Column:
        key_columns = (
            col(name).cast(self.schema[name].dataType) for name in self.partition_by
        )
        return pmod(xxhash64(*key_columns), lit(self.partitions))

    def _names_in(self, version: Version) -> list[str]:
        """List a non-input version's files or subfolders. Cached, as versions are immutable."""
        if version.tag != INPUT_TAG and version.path not in self._listings:
            self._listings[version.path] = filesystem.list_visible(
                self.folder.spark, version.path
            )
        return self._listings.get(version.path, [])

    def _division_of(self, version: Version) -> int | None:
        """Return the partition count a version was written with, or None if unpartitioned."""
        match = re.match(
            rf"{_PARTITION_PREFIX}(\d+)=", min(self._names_in(version), default="")
        )
        return int(match[1]) if match else None

    def _estimate_bytes(self, as_of: Version | None = None) -> float:
        """Estimate the total size of active files from the median of a sample of partitions."""
        base_versions, histories = self._histories(as_of)

        def sum_bytes(versions: list[Version]) -> int:
            return sum(
                filesystem.total_bytes(self.folder.spark, v.path) for v in versions
            )

        if base_versions and (num_partitions := self._division_of(base_versions[-1])):
            base_bytes = dataclasses.replace(
                self, partitions=num_partitions
            )._estimate_bytes(base_versions[-1])
        else:
            base_bytes = sum_bytes(base_versions)
        return median(
            sum_bytes(history) * self.partitions
            + base_bytes * all(v.kind != COMPACTION for v in history)
            for history in list(histories.values())[:_SAMPLED_PARTITIONS]
        )

    def _histories(
        self, as_of: Version | None = None
    ) -> tuple[list[Version], _PartitionHistories]:
        """Return versions predating the current partitioning and each partition's history since."""
        versions = self.versions(as_of)
        prefix = f"{self._folder_column}="
        histories: _PartitionHistories = {
            number: [] for number in range(self.partitions)
        }
        uncompacted = set(histories)
        while versions and uncompacted and versions[-1].tag != INPUT_TAG:
            kind, tag, path = versions[-1]
            names = self._names_in(versions[-1])
            if not all(name.startswith(prefix) for name in names):
                break
            written_partitions = uncompacted & {
                int(name.removeprefix(prefix)) for name in names
            }
            for number in written_partitions:
                partition_path = filesystem.join(path, f"{prefix}{number}")
                histories[number].insert(0, Version(kind, tag, partition_path))
            if versions.pop().kind == COMPACTION:
                uncompacted -= written_partitions
        return versions, histories

    def _read_partitions(
        self, numbers: Collection[int], as_of: Version | None = None
    ) -> DataFrame:
        base_versions, histories = self._histories(as_of)
        layers = {number: split_into_layers(histories[number]) for number in numbers}

        def merge_partitions(group: list[int]) -> DataFrame:
            # Each key belongs to one partition, so layers at the same index can share a scan.
            aligned_layers = zip_longest(
                *(layers[number] for number in group), fillvalue=[]
            )
            combined_layers = [
                list(chain(*layer_group)) for layer_group in aligned_layers
            ]
            uncompacted = [
                n for n in group if all(v.kind != COMPACTION for v in histories[n])
            ]
            if not (base_versions and uncompacted):
                return self._merge(combined_layers)
            base_df = self._read_earlier(base_versions)
            if len(uncompacted) < self.partitions:
                base_df = base_df.filter(self._partition().isin(uncompacted))
            return self._merge(combined_layers, base_df)

        single_layer = [number for number in numbers if len(layers[number]) == 1]
        multi_layer = [number for number in numbers if len(layers[number]) > 1]
        merged_dfs = [
            merge_partitions(group) for group in (single_layer, multi_layer) if group
        ]
        return union_all(merged_dfs) if merged_dfs else self.no_rows()

    def _read_earlier(self, versions: Sequence[Version]) -> DataFrame:
        """Read as of the last of `versions`, which is unpartitioned or partitioned differently."""
        if num_partitions := self._division_of(versions[-1]):
            return dataclasses.replace(self, partitions=num_partitions).read(
                as_of=versions[-1]
            )
        return self._merge(split_into_layers(versions))

    def _make_room(self, kind: str, tag: str) -> None:
        if (
            kind not in (SNAPSHOT, COMPACTION)
            and len(self.versions()) > WRITES_PER_FOLD
        ):
            histories = self._histories()[1].items()
            if to_compact := [
                n for n, history in histories if len(history) > WRITES_PER_FOLD
            ]:
                self._write(
                    COMPACTION, self._read_partitions(to_compact), f"before_{tag}"
                )

    def _save(self, rows: DataFrame, path: str, tally: Tally | None) -> None:
        # Rebalance to avoid small files while still splitting skewed partitions across tasks.
        partition_columns = {self._folder_column: self._partition()}
        rebalanced_df = rows.withColumns(partition_columns).hint(
            "rebalance", self._folder_column
        )
        output_df = self._own_columns(
            tally.watch(rebalanced_df) if tally else rebalanced_df
        ).to(self.schema)
        output_df.withColumns(partition_columns).write.partitionBy(
            self._folder_column
        ).parquet(path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        input_versions = [version for version in versions if version.tag == INPUT_TAG]
        scans = (
            [StateTable._scan(self, input_versions)]
            if input_versions or not versions
            else []
        )
        if paths := [version.path for version in versions if version.tag != INPUT_TAG]:
            reader = self.folder.spark.read.schema(self.schema)
            scans.append(reader.parquet(*paths, recursiveFileLookup=True))
        return union_all(scans)
