"""Atomic directory writes using commit markers.

Each write goes to a new directory and then creates an empty marker file of the same name in
``_commits``. Readers only follow markers, so partial writes are never visible and the previous
state stays readable. No rename is needed, so this is also safe on object stores. Only one job
may write to a path at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playmill.sources.files import Folder

_COMMIT_MARKER_DIR = "_commits"


@dataclass(frozen=True)
class Commit:
    """A committed directory covering write sequence numbers ``first`` through ``last``."""

    first: int
    last: int
    folder: str
    marker: str


class CommitLog:
    """Tracks the committed directories under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path.rstrip("/")
        self._markers = Folder(spark, f"{self._path}/{_COMMIT_MARKER_DIR}")

    def finished(self) -> list[Commit]:
        """Return all commits by ascending ``last``; on a tie, the wider range sorts later."""
        commits = map(self._from_name, self._markers.names())
        return sorted(commits, key=lambda commit: (commit.last, -commit.first))

    def publish(
        self, first: int, last: int, write_fn: Callable[[str], object]
    ) -> Commit:
        """Call ``write_fn`` with a new directory path, then commit that directory."""
        name = f"{first:010d}-{last:010d}-{uuid.uuid4().hex[:12]}"
        commit = self._from_name(name)
        write_fn(commit.folder)
        self._markers.touch(name)
        return commit

    def once(self, write_fn: Callable[[str], object]) -> str:
        """Return the first committed directory, calling ``write_fn`` only if none exists."""
        commits = self.finished()
        return (commits[0] if commits else self.publish(0, 0, write_fn)).folder

    def renew(self, write_fn: Callable[[str], object]) -> str:
        """Write a new commit that supersedes all earlier ones and return its directory."""
        last = max((commit.last for commit in self.finished()), default=-1)
        return self.publish(0, last + 1, write_fn).folder

    def _from_name(self, name: str) -> Commit:
        first, last, _ = name.split("-")
        marker = f"{self._path}/{_COMMIT_MARKER_DIR}/{name}"
        return Commit(int(first), int(last), f"{self._path}/{name}", marker)
