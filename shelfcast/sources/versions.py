"""Versioned output directories for replacing multiple tables atomically."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfcast.sources import files
from shelfcast.sources.tables import require_replaceable

_SLOT_NAMES = ("even", "odd")
_VERSION_MARKER_PREFIX = "_version_"


@dataclass(frozen=True)
class VersionedFolder:
    """A directory that alternates writes between two slots.

    Each new version is written to the inactive slot and committed by creating a version marker,
    so a failed write leaves the previous version intact. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        version = self._latest()
        return self._slot(version) if version else None

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the inactive slot's path and commit the new version if the block succeeds."""
        require_replaceable(self.spark, self.path, _SLOT_NAMES)
        version = self._latest() + 1
        yield self._slot(version)
        files.create_marker(
            self.spark, f"{self.path}/{_VERSION_MARKER_PREFIX}{version}"
        )
        files.create_marker(self.spark, f"{self.path}/_SUCCESS")

    def _latest(self) -> int:
        names = files.list_entry_names(self.spark, self.path)
        versions = [
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in names
            if name.startswith(_VERSION_MARKER_PREFIX)
        ]
        return max(versions, default=0)

    def _slot(self, version: int) -> str:
        return f"{self.path}/{_SLOT_NAMES[version % 2]}"
