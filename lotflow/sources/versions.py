"""Atomic, versioned writes on plain folders.

Each write goes to a new numbered subfolder and is committed by creating an empty marker with the
same name in `_committed`. An interrupted run leaves an uncommitted folder that readers ignore.
Nothing is overwritten or deleted. Assumes a single writer at a time.

Streaming readers discover files by name and cannot check commit markers. The data they consume
(appends, and the corrections for other writes) is therefore staged under a hidden name and renamed
only after the commit. The first process to find committed data still hidden completes the rename.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from lotflow.sources import filesystem

APPEND = "append"
UPSERT = "upsert"
DELETE = "delete"
SNAPSHOT = "snapshot"
# A snapshot of a subset of the partitions.
COMPACTION = "fold"

# Tag for rows that a table inherits from the input data.
INPUT_TAG = "input"
# Sentinel version number that sorts before all written versions.
INITIAL_VERSION_NUMBER = "0" * 10

_COMMIT_MARKERS_DIR = "_committed"
_HIDDEN_PREFIX = "_"
_CORRECTIONS_SUFFIX = ".corrections"
_VERSION_NAME_RE = re.compile(r"(?P<number>\d{10})-(?P<kind>[a-z]+)-(?P<tag>\w+)")

_log = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed write: its operation kind, run or batch tag, and storage path."""

    kind: str
    tag: str
    path: str

    @property
    def number(self) -> str:
        """The version's ten-digit sequence number within its folder."""
        return self.path.rpartition("/")[2].partition("-")[0]


def versions_since_last_snapshot(versions: list[Version]) -> list[Version]:
    """Return the active versions: the latest snapshot and all versions after it."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.kind == SNAPSHOT
    ]
    return versions[max(snapshot_indices, default=0) :]


def corrections_path(version_path: str) -> str:
    """Return the staging path for a pending version's change log of added and removed rows."""
    folder, _, name = version_path.rpartition("/")
    return filesystem.join(folder, _HIDDEN_PREFIX + name + _CORRECTIONS_SUFFIX)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of sequentially numbered versions."""

    spark: SparkSession
    path: str

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = filesystem.list_names(
            self.spark, filesystem.join(self.path, _COMMIT_MARKERS_DIR)
        )
        matches = [match for match in map(_VERSION_NAME_RE.fullmatch, markers) if match]
        if matches:
            self._reveal(matches[-1].group(), matches[-1]["kind"])
        return [
            Version(
                match["kind"], match["tag"], filesystem.join(self.path, match.group())
            )
            for match in matches
        ]

    def last_rewrite(self) -> Version | None:
        """Return the latest committed non-append version, or None."""
        return next((v for v in reversed(self.committed()) if v.kind != APPEND), None)

    def appends_after(self, version_number: str) -> str:
        """Return a glob for all committed appends after `version_number`, including future ones."""
        return f"{self._numbers_after(version_number)}*-{APPEND}-*"

    def corrections_after(self, version_number: str) -> str:
        """Return a glob for the corrections of all non-append commits after `version_number`."""
        return f"{self._numbers_after(version_number)}*{_CORRECTIONS_SUFFIX}"

    def latest(self, tag: str | None = None) -> str | None:
        """Return the latest committed version's path, optionally filtered by `tag`, or None."""
        paths = [
            version.path for version in self.committed() if tag in (None, version.tag)
        ]
        return paths[-1] if paths else None

    @contextmanager
    def new_version(self, kind: str, tag: str) -> Iterator[str]:
        """Yield the path for the next version, and commit it if the block exits without error."""
        # Listing commits finishes any pending rename, so only the latest commit can be hidden.
        self.committed()
        folders = filesystem.list_names(self.spark, self.path)
        matches = (
            _VERSION_NAME_RE.fullmatch(folder.removeprefix(_HIDDEN_PREFIX))
            for folder in folders
        )
        next_number = 1 + max(
            (int(match["number"]) for match in matches if match), default=0
        )
        name = f"{next_number:010d}-{kind}-{tag}"
        if not _VERSION_NAME_RE.fullmatch(name):
            raise ValueError(
                f"A tag may hold only letters, digits and underscores: {tag!r}"
            )
        yield filesystem.join(
            self.path, _HIDDEN_PREFIX + name if kind == APPEND else name
        )
        filesystem.create_marker(
            self.spark, filesystem.join(self.path, _COMMIT_MARKERS_DIR, name)
        )
        self._reveal(name, kind)
        _log.info("Committed %s", filesystem.join(self.path, name))

    def _numbers_after(self, digits: str) -> str:
        prefix_globs = (
            f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
        )
        return filesystem.join(self.path, f"{{{','.join(prefix_globs)}}}")

    def _reveal(self, version_name: str, kind: str) -> None:
        name = version_name if kind == APPEND else version_name + _CORRECTIONS_SUFFIX
        staging_path = filesystem.join(self.path, _HIDDEN_PREFIX + name)
        if filesystem.exists(self.spark, staging_path):
            filesystem.rename(
                self.spark, staging_path, filesystem.join(self.path, name)
            )
