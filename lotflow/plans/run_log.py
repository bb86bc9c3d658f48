"""Log the input, output and rejected row counts for each stage of a run.

This module does not count rows. Stages collect metrics as they write and commit them with the
data, so the log stays consistent with the tables across any number of restarts.
"""

from datetime import datetime

from lotflow.clock import run_tag
from lotflow.sources.inputs import create_literal_df
from lotflow.sources.tally import read_saved_counts
from lotflow.sources.versions import VersionedFolder
from lotflow.sources.warehouse import Warehouse


class RunLog:
    """Writes one run's metrics to `run_log`. Call each stage's method after the stage completes."""

    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._warehouse = warehouse
        self._run_time = run_time
        self._tag = run_tag(run_time)

    def ingested(self) -> None:
        """Log the counts of attempted `notices`, `failed` notices and staged `lots`."""
        attempt_counts = self._totals("ledger", "notices", "failed")
        self._write("ingest", attempt_counts | self._totals("staging", "lots"))

    def decoded(self) -> None:
        """Log the counts of decoded `vins`, VINs `unknown` to the decoder and `dropped` values."""
        self._write("decode", self._totals("decoded", "vins", "unknown", "dropped"))

    def exported(self, export_dir: str) -> None:
        """Log the `lots` and `documents` counts of the run's latest export."""
        export_folder = VersionedFolder(self._warehouse.spark, export_dir)
        self._write("export", read_saved_counts(export_folder, self._tag)[-1])

    def priced(self) -> None:
        """Log the counts of `due` and `unpriced` keys, `aggregates` and `observations`."""
        written_counts = self._totals("price_aggregates", "aggregates", "observations")
        # Unpriced keys stay due and are counted again on every attempt, so use only the last count.
        unpriced = self._attempts("price_aggregates")[-1]["unpriced"]
        due = unpriced + written_counts["aggregates"]
        self._write("prices", {"due": due, "unpriced": unpriced} | written_counts)

    def _attempts(self, table: str) -> list[dict[str, int]]:
        folder = VersionedFolder(self._warehouse.spark, self._warehouse.path(table))
        return read_saved_counts(folder, self._tag)

    def _totals(self, table: str, *metrics: str) -> dict[str, int]:
        attempts = self._attempts(table)
        return {
            metric: sum(counts[metric] for counts in attempts) for metric in metrics
        }

    def _write(self, stage: str, counts: dict[str, int]) -> None:
        log_table = self._warehouse.table("run_log")
        tag = f"{stage}_{self._tag}"
        entries = [
            (self._run_time, stage, metric, count) for metric, count in counts.items()
        ]
        write = (
            log_table.upsert
            if log_table.folder.latest(tag) or log_table.inherited
            else log_table.append
        )
        write(
            create_literal_df(
                self._warehouse.spark, entries, log_table.schema
            ).coalesce(1),
            tag,
        )
