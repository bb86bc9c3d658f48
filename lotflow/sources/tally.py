"""Collect row count metrics during a write and store them with the written version."""

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotflow.sources import filesystem
from lotflow.sources.versions import VersionedFolder

_COUNTS_FILE = "_counts"


class Tally:
    """Named aggregate metrics computed by a write's own tasks, without an extra Spark job.

    Metrics are saved in the new version before its commit, so they commit atomically with the
    data. Counts from `upstream` tallies are included: these belong to writes that a restart would
    repeat, so they are valid only once this write is committed.
    """

    def __init__(self, *upstream: "Tally", **metrics: Column):
        self._earlier = upstream
        self._measures = metrics
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Observe metrics on `df`. Write the result directly: a later sort would scan it twice."""
        metrics = (metric.alias(name) for name, metric in self._measures.items())
        return df.observe(self._observation, *metrics)

    def counts(self) -> dict[str, int]:
        """Return the counts. Available only after the observed DataFrame has been written."""
        upstream_counts = {
            name: count
            for tally in self._earlier
            for name, count in tally.counts().items()
        }
        return upstream_counts | {
            name: count or 0 for name, count in self._observation.get.items()
        }

    def save(self, spark: SparkSession, version_path: str) -> None:
        """Write the counts as JSON alongside the version's data files."""
        path = filesystem.join(version_path, _COUNTS_FILE)
        filesystem.write_text(spark, path, json.dumps(self.counts()))


def read_saved_counts(folder: VersionedFolder, tag: str) -> list[dict[str, int]]:
    """Return the counts saved with versions committed under `tag`, oldest first."""
    paths = (version.path for version in folder.committed() if version.tag == tag)
    payloads = (
        filesystem.read_text(folder.spark, filesystem.join(p, _COUNTS_FILE))
        for p in paths
    )
    return [json.loads(payload) for payload in payloads if payload]
