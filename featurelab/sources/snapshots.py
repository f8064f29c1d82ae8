"""Versioned snapshots under a root directory, used for checkpoints and mutable tables.

Each write attempt uses its own directory and writes a completion marker last. Readers only see
directories with a marker, so an interrupted write leaves the previous snapshot current, and
data is never overwritten in place. Concurrent writers to the same root are not supported.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from featurelab.sources.storage import (
    OwnedFolder,
    join,
    list_names,
    read_text,
    write_marker,
)

COMPLETION_MARKER = "_COMPLETE"
SNAPSHOT_FOLDER_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")


class Snapshot(NamedTuple):
    """A committed snapshot's version number, directory path and metadata (`notes`)."""

    number: int
    path: str
    notes: dict[str, Any]


class SnapshotStore:
    """Read and publish versioned snapshots under `root`.

    If `keep` is set, publishing retains only the last `keep` snapshots published by this
    instance. Snapshots from other runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None) -> None:
        self.spark = spark
        self.root = str(root)
        self._keep = keep
        self._published: deque[OwnedFolder] = deque()

    def newest_first(self) -> Iterator[Snapshot]:
        """Yield committed snapshots in descending version order, reading markers lazily."""
        matches = filter(
            None,
            map(SNAPSHOT_FOLDER_PATTERN.fullmatch, list_names(self.spark, self.root)),
        )
        for match in sorted(matches, key=lambda match: int(match[1]), reverse=True):
            path = join(self.root, match[0])
            marker_json = read_text(self.spark, join(path, COMPLETION_MARKER))
            if marker_json is not None:
                yield Snapshot(int(match[1]), path, json.loads(marker_json))

    def latest(self) -> Snapshot | None:
        return next(self.newest_first(), None)

    def publish_next(self, **notes: Any) -> AbstractContextManager[str]:
        """Call `publish` with the next version number, starting at 0."""
        latest = self.latest()
        return self.publish(latest.number + 1 if latest else 0, **notes)

    @contextmanager
    def publish(self, number: int, **notes: Any) -> Iterator[str]:
        """Yield a new directory path and commit it as snapshot `number` if the block succeeds."""
        folder = OwnedFolder(self.spark, self.root, f"v{number:08d}")
        yield folder.path
        write_marker(
            self.spark, join(folder.path, COMPLETION_MARKER), json.dumps(notes)
        )
        if self._keep is not None:
            self._published.append(folder)
            while len(self._published) > self._keep:
                self._published.popleft().remove()
