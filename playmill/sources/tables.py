"""Result tables with overwrite, append and upsert operations, idempotent per write number."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.operators.lookup import Dimension, attach
from playmill.sources.commits import Commit, CommitLog
from playmill.sources.files import Folder

# Compact this many folders of the same generation into one, unless any is already large.
FOLDERS_PER_MERGE = 16
LARGE_FOLDER_BYTES = 2**30

# JSON repeats the field names in every row, so it compresses well even at the fastest level.
WRITE_OPTIONS = {"json": {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}}

_DESCRIPTION = "_table.json"
_WRITE_NUMBER = "_write"
_KEY = "_key"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeRule:
    """Defines how to merge rows that share the same ``keys`` across writes.

    The ``summed`` columns are summed. All other columns come from the row with the highest
    ``latest_by`` values, or from the latest write if ``latest_by`` is empty.
    """

    keys: Sequence[str]
    summed: Sequence[str] = ()
    latest_by: Sequence[str] = ()

    def apply(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` into one row per key."""
        other_cols = [
            name for name in rows.columns if name not in (*self.keys, *self.summed)
        ]
        recency = F.struct(*self.latest_by) if self.latest_by else F.col(_WRITE_NUMBER)
        merged_df = rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.summed),
            *(F.max_by(name, recency).alias(name) for name in other_cols),
        )
        return merged_df.select(*rows.columns)

    def update(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert ``changes`` into ``stored`` using :meth:`apply`.

        If the changed keys can be broadcast, unmatched ``stored`` rows are not shuffled.
        """
        join_key = F.struct(*self.keys)
        changed_keys = Dimension.of_keys(changes.withColumn(_KEY, join_key), _KEY)
        if not changed_keys.fits_broadcast:
            return self.apply(stored.union(changes))
        matched_df, unmatched_df = (
            attach(stored.withColumn(_KEY, join_key), changed_keys, how=how).select(
                *stored.columns
            )
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.union(self.apply(matched_df.union(changes)))


class Table:
    """A table at ``path`` with atomic writes.

    With a merge ``rule``, an append is a merge-on-read upsert that writes only the incoming rows;
    keys must be unique within each write. The schema and rule are stored with the data, so a
    reader needs only the path.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule | None = None,
        format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._rule = rule
        self._format = format
        self._commits = CommitLog(spark, path)
        # The writer caches the active commits to avoid listing folders for every batch.
        self._written: list[Commit] | None = None

    @property
    def next_number(self) -> int:
        active_commits = self._current()
        return active_commits[-1].last + 1 if active_commits else 0

    def has(self, number: int) -> bool:
        """Return whether the write with this number, or a later one, has been committed."""
        return number < self.next_number

    def exists(self) -> bool:
        return self.has(0)

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot."""
        return [commit.folder for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return the folders and commit markers of overwritten or compacted writes.

        They are safe to delete, even during a write, once readers of older snapshots have finished.
        """
        commits = self._commits.finished()
        active_commits = set(_get_active_commits(commits))
        return [
            path
            for c in commits
            if c not in active_commits
            for path in (c.folder, c.marker)
        ]

    def read(self, since: int = 0) -> DataFrame:
        """Read the current snapshot; later writes do not change the returned DataFrame.

        Folders that contain only writes numbered below ``since`` are skipped.
        """
        commits = [commit for commit in self._current() if commit.last >= since]
        if not commits:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self._read(commits).drop(_WRITE_NUMBER)

    def last_appended(self) -> DataFrame:
        """Return the rows from the latest append."""
        appends = [
            commit for commit in self._commits.finished() if commit.first == commit.last
        ]
        return self._read(appends[-1:]).drop(_WRITE_NUMBER)

    def append(self, rows: DataFrame, number: int | None = None) -> "Table":
        """Append ``rows``, unless write ``number`` or a later one is committed."""
        number = self.next_number if number is None else number
        if not self.has(number):
            prior_commits = self._current()
            self._written = [
                *prior_commits,
                self._write(self._stamp(rows, number), number, number),
            ]
            self._merge_small_folders()
        return self

    def replace(
        self,
        rows: DataFrame,
        number: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Overwrite the table, unless write ``number`` or a later one is committed."""
        number = self.next_number if number is None else number
        if not self.has(number):
            self._written = [
                self._write(self._stamp(rows, number), 0, number, partition_by)
            ]
        return self

    def compact(self) -> "Table":
        """Compact all folders into one, so that readers of a keyed table need not merge rows."""
        if len(active_commits := self._current()) > 1:
            self._rule = self._description(active_commits)[1]
            self._written = [
                self._write(self._read(active_commits), 0, active_commits[-1].last)
            ]
        return self

    def _current(self) -> list[Commit]:
        return (
            _get_active_commits(self._commits.finished())
            if self._written is None
            else self._written
        )

    def _stamp(self, rows: DataFrame, number: int) -> DataFrame:
        return (
            rows.withColumn(_WRITE_NUMBER, F.lit(number).cast("bigint"))
            if self._rule
            else rows
        )

    def _write(
        self, rows: DataFrame, first: int, last: int, partition_by: Sequence[str] = ()
    ) -> Commit:
        metadata = {
            "schema": rows.schema.jsonValue(),
            "rule": self._rule and asdict(self._rule),
        }

        def write_files(folder: str) -> None:
            options = WRITE_OPTIONS.get(self._format, {})
            rows.write.save(
                folder, self._format, partitionBy=list(partition_by), **options
            )
            Folder(self.spark, folder).write_json(_DESCRIPTION, metadata)

        return self._commits.publish(first, last, write_files)

    def _description(
        self, commits: Sequence[Commit]
    ) -> tuple[StructType, MergeRule | None]:
        meta = Folder(self.spark, commits[-1].folder).read_json(_DESCRIPTION)
        return StructType.fromJson(meta["schema"]), meta["rule"] and MergeRule(
            **meta["rule"]
        )

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        schema, rule = self._description(commits)

        def read_commits(selected_commits: Sequence[Commit]) -> DataFrame:
            folders = [commit.folder for commit in selected_commits]
            return self.spark.read.load(folders, self._format, schema).select(
                *schema.names
            )

        if not rule or len(commits) == 1:
            return read_commits(commits)
        if rule.keys and self._is_large(commits[0]):
            return rule.update(read_commits(commits[:1]), read_commits(commits[1:]))
        return rule.apply(read_commits(commits))

    def _merge_small_folders(self) -> None:
        """Compact small folders. Large ones are skipped to bound the cost of a write."""
        while len(self._written) >= FOLDERS_PER_MERGE:
            commits = self._written[-FOLDERS_PER_MERGE:]
            first, last = commits[0].first, commits[-1].last
            spans_generations = (
                commits[0].last - first + 1
            ) * FOLDERS_PER_MERGE > last - first + 1
            if spans_generations or any(map(self._is_large, commits)):
                return
            compacted_commit = self._write(self._read(commits), first, last)
            self._written = [*self._written[:-FOLDERS_PER_MERGE], compacted_commit]

    def _is_large(self, commit: Commit) -> bool:
        return Folder(self.spark, commit.folder).size_bytes() >= LARGE_FOLDER_BYTES


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits not superseded by a later overwrite or compaction."""
    active_commits: list[Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.last < active_commits[-1].first:
            active_commits.append(commit)
    return active_commits[::-1]


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    table = Table(rows.sparkSession, path).replace(rows, partition_by=partition_by)
    logger.info("wrote %s", path)
    return table.read()
