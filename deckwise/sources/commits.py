"""Crash-safe Parquet tables with atomic, idempotent commits.

Each change is a regular Spark write to a new numbered subdirectory, a *commit*, which becomes
visible only after Spark writes its ``_SUCCESS`` marker. Readers never see partial writes, and no
files are overwritten or deleted. Each commit has a label that acts as an idempotency key, so jobs
and micro-batches are safe to retry. Concurrent writers to the same table are not supported.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from deckwise.functions.expressions import empty_dataframe
from deckwise.sources.filesystem import glob_paths, qualify_path, read_parquet

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_DIR_PATTERN = re.compile(
    rf".*/commit=([0-9]+)-(change|whole|[0-9]+)-[0-9a-f]+-({_LABEL_PATTERN})"
)
_COMPACTION_LABEL_PREFIX = "compaction-"


@dataclass(frozen=True)
class Commit:
    """A completed write that supersedes all earlier commits numbered ``since`` or higher."""

    path: str
    number: int
    since: int
    label: str

    @property
    def is_compaction(self) -> bool:
        """Whether this commit only rewrites rows from earlier commits."""
        return self.label.startswith(_COMPACTION_LABEL_PREFIX)


def list_commits(spark: SparkSession, path: str) -> list[Commit]:
    """Return the completed commits of the table at ``path``, oldest first."""
    return [
        _parse_commit_path(marker)
        for marker in glob_paths(spark, path, "commit=*/_SUCCESS")
    ]


def _parse_commit_path(path: str) -> Commit:
    commit_dir, number, mode, label = _COMMIT_DIR_PATTERN.match(path).group(0, 1, 2, 3)
    return Commit(
        commit_dir,
        int(number),
        int({"change": number, "whole": 0}.get(mode, mode)),
        label,
    )


class CommitTable:
    """A table that supports atomic appends and full overwrites.

    Filters on ``partition_by`` columns benefit from partition pruning, and filters on ``sort_by``
    columns from row group skipping. Recent commits are compacted once the table has
    ``compact_after`` live commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.compact_after = compact_after

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list_commits(self.spark, self.path)

    def live_commits(self) -> list[Commit]:
        """Return the commits in the current snapshot. Superseded commits are never read again."""
        live_commits = []
        for commit in reversed(self.commits()):
            if not live_commits or commit.number < live_commits[-1].since:
                live_commits.append(commit)
        return live_commits[::-1]

    def has(self, label: str) -> bool:
        """Return whether any completed commit has this label."""
        return any(commit.label == label for commit in self.commits())

    def add(self, df: DataFrame, label: str | None = None) -> Commit:
        """Append rows, unless ``label`` has already been committed."""
        if len(live_commits := self.live_commits()) >= self.compact_after:
            self._merge(live_commits)
        return self._commit(df, label, "change")

    def replace(self, df: DataFrame, label: str | None = None) -> Commit:
        """Overwrite the entire table, unless ``label`` has already been committed."""
        return self._commit(df, label, "whole")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        return self.read_commits(self.live_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by the given commits."""
        return self._scan([commit.path for commit in commits]).drop("commit")

    def read_label(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self.read_commits(
            [commit for commit in self.commits() if commit.label == label]
        )

    def compact(self) -> None:
        """Rewrite the table as a single commit."""
        self.replace(
            self._stored_rows(), f"{_COMPACTION_LABEL_PREFIX}{len(self.commits())}"
        )

    def _stored_rows(self) -> DataFrame:
        return self.read_commits(self.live_commits())

    def _merge(self, live_commits: list[Commit]) -> None:
        """Run a tiered compaction, so each row is rewritten O(log n) times.

        Older commits are skipped if they cover more writes than all later commits combined.
        """
        latest_number = live_commits[-1].number
        while (
            len(live_commits) > 2
            and live_commits[0].number - live_commits[0].since
            > latest_number - live_commits[0].number
        ):
            live_commits = live_commits[1:]
        self._commit(
            self.read_commits(live_commits),
            f"{_COMPACTION_LABEL_PREFIX}{latest_number}",
            str(live_commits[0].since),
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, commit STRING"
        if not paths:
            return empty_dataframe(self.spark, schema)
        return read_parquet(self.spark, schema, *paths, basePath=self.path)

    def _commit(self, df: DataFrame, label: str | None, mode: str) -> Commit:
        attempt_id = uuid.uuid4().hex[:12]
        label = attempt_id if label is None else label
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        for commit in commits:
            if commit.label == label:
                return commit
        number = commits[-1].number + 1 if commits else 1
        commit_dir = f"{self.path}/commit={number:010d}-{mode}-{attempt_id}-{label}"
        if self.partition_by:
            df = self._spread(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(commit_dir)
        return _parse_commit_path(commit_dir)


class PartitionOverwriteTable(CommitTable):
    """A table with dynamic partition overwrite: a commit replaces only the partitions it writes."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        super().__init__(spark, path, schema, [partition_col])

    def partition_folders(self) -> list[str]:
        """Return the directory holding the latest version of each partition."""
        latest_dirs = {}
        for commit in self.live_commits():
            for partition_dir in glob_paths(
                self.spark, commit.path, f"{self.partition_by[0]}=*"
            ):
                latest_dirs[partition_dir.rpartition("/")[2]] = partition_dir
        return list(latest_dirs.values())

    def read(self) -> DataFrame:
        return self._scan(self.partition_folders()).drop("commit")

    def _stored_rows(self) -> DataFrame:
        return self.read()

    def _merge(self, live_commits: list[Commit]) -> None:
        """Skip compaction, since only the latest version of each partition is ever read."""


class UpsertTable(CommitTable):
    """A merge-on-read table with one row per key, where commits store only changed rows.

    Reads select the latest row for each key. To keep reads cheap, the table is compacted once it
    has ``compact_after`` live commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key_cols: Sequence[str],
        sort_by: Sequence[str] = (),
        compact_after: int = 32,
    ):
        super().__init__(
            spark, path, f"{schema}, removed BOOLEAN", (), sort_by, compact_after
        )
        self.keys = list(key_cols)

    def upsert(
        self, df: DataFrame, label: str, removed_keys: DataFrame | None = None
    ) -> Commit:
        """Upsert rows and delete ``removed_keys`` in a single atomic commit."""
        df = df.withColumn("removed", lit(False))
        if removed_keys is not None:
            tombstones_df = removed_keys.withColumn("removed", lit(True))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        return self.add(df, label)

    def _stored_rows(self) -> DataFrame:
        return self.read().withColumn("removed", lit(False))

    def _merge(self, live_commits: list[Commit]) -> None:
        self.compact()

    def read(self, among: Column | None = None) -> DataFrame:
        """Read the latest row for each key, optionally filtered by the predicate ``among``.

        The predicate is pushed down to the scan, so it must be monotonic: once true for a key, it
        must be true for all later versions of that key.
        """
        versions_df = self._scan([commit.path for commit in self.live_commits()])
        if among is not None:
            versions_df = versions_df.filter(among | col("removed"))
        latest_first_window = Window.partitionBy(*self.keys).orderBy(desc("commit"))
        return (
            versions_df.withColumn("age", row_number().over(latest_first_window))
            .filter("age = 1 AND removed IS NOT TRUE")
            .drop("age", "removed", "commit")
        )


def is_commit_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains commit directories rather than plain files."""
    return bool(glob_paths(spark, path, "commit=*"))


def read_current_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet, or the current snapshot if ``path`` is a :class:`CommitTable`."""
    if is_commit_table(spark, path):
        return CommitTable(spark, path, schema).read()
    return read_parquet(spark, schema, path)
