"""Parquet result tables with exactly-once append, overwrite and upsert."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticklane.sources import files
from ticklane.sources.commits import (
    COMMIT_COLUMN,
    Commit,
    ConcurrentWriteError,
    CommitMode,
    TransactionalOutput,
)

TIME_PARTITION_COLUMN = "time_slot"

_SCHEMA_FILE = "_schema.json"
_PARTITION_INDEX_DIR = "_slots"
_TOMBSTONE_COLUMN = "is_removed"


@dataclass(frozen=True)
class Table(TransactionalOutput):
    """A transactional Parquet table, optionally partitioned by one column.

    A write is skipped if its ``tag`` is already committed, which makes replayed micro-batches
    and repeated loads idempotent. Writes return True if committed and False if skipped.
    """

    partition: str | None = None

    def append(self, df: DataFrame, tag: str | None = None) -> bool:
        """Append rows, creating the table on the first write."""
        return self._write_once(df, CommitMode.APPEND, tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> bool:
        """Overwrite the table with ``df``.

        ``df`` may be derived from the table itself. If rows were added since it was read,
        ``ConcurrentWriteError`` is raised, because the overwrite would lose them.
        """
        return self._write_once(df, CommitMode.REPLACE, tag)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits are not visible in the returned DataFrame."""
        return self.scan(self.live_commits()).drop(COMMIT_COLUMN)

    def read_before(self, tag: str) -> DataFrame | None:
        """Read the snapshot preceding the tagged write, or return None if the table did not exist yet."""
        commits = self.live_commits(self.tagged(tag))
        return self.scan(commits).drop(COMMIT_COLUMN) if commits else None

    def live_commits(self, before: Commit | None = None) -> list[Commit]:
        """Return commits from the last overwrite onward, oldest first, as of now or just ``before`` a commit."""
        return _commits_since_last(
            CommitMode.REPLACE,
            (commit for commit in self.newest_first() if not before or commit < before),
        )

    def scan(
        self, commits: Sequence[Commit], folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the live data in ``commits``, or only the given ``folders``, including each row's commit name."""
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema_json = files.read_text(
            self.spark, f"{commits[-1].folder}/{_SCHEMA_FILE}"
        )
        schema = StructType.fromJson(json.loads(schema_json)).add(
            COMMIT_COLUMN, "string"
        )
        folders = self.live_folders(commits) if folders is None else folders
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(files.escape_glob, folders)).select(*schema.names)

    def live_folders(self, commits: Sequence[Commit]) -> list[str]:
        """Return the data directories of ``commits`` that no later commit in the sequence has overwritten."""
        folders_by_commit = self._data_folders(commits)
        live_paths: list[str] = []
        replaced_partitions: set[str] = set()
        for commit in reversed(commits):
            folders = {
                folder.rsplit("/", 1)[1]: folder
                for folder in folders_by_commit[commit.folder]
            }
            live_paths += [
                folder
                for name, folder in folders.items()
                if name not in replaced_partitions
            ]
            if commit.mode is CommitMode.REPLACE:
                break
            if commit.mode is CommitMode.REPLACE_PARTITIONS:
                replaced_partitions.update(folders)
        return live_paths

    def superseded_folders(self) -> list[str]:
        """Return data directories that no new reader or replayed write needs, so a retention policy may delete them."""
        commits = self.commits()
        prior_commits = [
            commit for commit in commits if commit.number < commits[-1].number
        ]
        in_use = {*self.live_folders(commits), *self.live_folders(prior_commits)}
        folders_by_commit = self._data_folders(prior_commits)
        return [
            folder
            for commit in prior_commits
            for folder in folders_by_commit[commit.folder]
            if folder not in in_use
        ]

    def write_files(
        self, df: DataFrame, folder: str, max_records_per_file: int = 0
    ) -> None:
        """Write the data files and schema to an open commit's directory."""
        writer = df.write.option("maxRecordsPerFile", max_records_per_file)
        writer.parquet(folder, partitionBy=self.partition)
        files.create_text(self.spark, f"{folder}/{_SCHEMA_FILE}", df.schema.json())

    def _write_once(self, df: DataFrame, mode: CommitMode, tag: str | None) -> bool:
        if tag and self.tagged(tag):
            return False
        with self.commit(mode, tag) as folder:
            self.write_files(df, folder)
            if mode is CommitMode.REPLACE:
                self._check_nothing_is_hidden_by(df)
        return True

    def _check_nothing_is_hidden_by(self, df: DataFrame) -> None:
        if not self.exists():
            return
        input_commit_names = set(
            re.findall(
                rf"/{COMMIT_COLUMN}=([^/]+)/", " ".join(files.get_input_files(df))
            )
        )
        unread_commits = []
        for commit in self.newest_first() if input_commit_names else ():
            if commit.name in input_commit_names:
                if unread_commits and self.live_folders(sorted(unread_commits)):
                    raise ConcurrentWriteError(
                        f"{self.path} has gained rows since it was read; run the job again"
                    )
                return
            if commit.revision == 0:
                unread_commits.append(commit)

    def _data_folders(self, commits: Sequence[Commit]) -> Mapping[str, list[str]]:
        """Map each commit directory to the directories containing its data files."""
        if self.partition is None and all(
            commit.mode is not CommitMode.REPLACE_PARTITIONS for commit in commits
        ):
            return {commit.folder: [commit.folder] for commit in commits}
        folders_by_commit = defaultdict(list)
        for folder in files.glob(self.spark, self.path, f"{COMMIT_COLUMN}=*/*=*"):
            folders_by_commit[folder.rsplit("/", 1)[0]].append(folder)
        return folders_by_commit


@dataclass(frozen=True)
class TimePartitionedTable(Table):
    """An append-only table partitioned by ``TIME_PARTITION_COLUMN``, a day or hour number.

    Each partition has an index of the commits that wrote to it, so a stream can read and compact
    the partitions affected by a batch at a cost independent of the total table size.
    """

    partition: str | None = TIME_PARTITION_COLUMN

    def scan_slots(
        self, partitions: Iterable[int], before: Commit | None = None
    ) -> DataFrame | None:
        """Read partitions with each row's commit name, as of now or ``before`` a commit. Return None if empty."""
        entries = sorted(
            (commit, partition)
            for partition in set(partitions)
            for commit in self._slot_commits(partition, before)
        )
        folders = [
            f"{commit.folder}/{TIME_PARTITION_COLUMN}={partition}"
            for commit, partition in entries
        ]
        return (
            self.scan([commit for commit, _ in entries], folders) if entries else None
        )

    def fold(
        self, max_commits: int, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact each partition written by the latest commit that has more than ``max_commits`` live commits."""
        latest = self.latest()
        to_compact = [
            partition
            for partition in self._slots_of(latest)
            if len(self._slot_commits(partition)) > max_commits
        ]
        if to_compact:
            with self.commit(CommitMode.REPLACE_PARTITIONS, rewriting=latest) as folder:
                self.write_files(
                    merge(self.scan_slots(to_compact)).drop(COMMIT_COLUMN), folder
                )

    def write_files(
        self, df: DataFrame, folder: str, max_records_per_file: int = 0
    ) -> None:
        super().write_files(
            df.hint("rebalance", TIME_PARTITION_COLUMN), folder, max_records_per_file
        )

    def _prepare(self, commit: Commit) -> None:
        for partition in self._slots_of(commit):
            files.create_text(
                self.spark,
                f"{self.path}/{_PARTITION_INDEX_DIR}/{partition}/{commit.label}",
            )

    def _slots_of(self, commit: Commit) -> list[int]:
        return [
            int(folder.rsplit("=", 1)[1])
            for folder in files.glob(
                self.spark, commit.folder, f"{TIME_PARTITION_COLUMN}=*"
            )
        ]

    def _slot_commits(
        self, partition: int, before: Commit | None = None
    ) -> list[Commit]:
        indexed_commits = map(
            Commit.from_label,
            reversed(
                files.glob(
                    self.spark, self.path, f"{_PARTITION_INDEX_DIR}/{partition}/[0-9]*"
                )
            ),
        )
        prior_commits = (
            commit for commit in indexed_commits if not before or commit < before
        )
        return _commits_since_last(
            CommitMode.REPLACE_PARTITIONS,
            (
                commit
                for commit in prior_commits
                if files.is_file(self.spark, commit.marker)
            ),
        )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts write only the changed rows, and reads return the latest version of each key. Once there
    are more than ``fold_after`` upserts, they are compacted to keep reads fast. For a table that grows
    over time, pass ``slot``, a time partition expression whose value must never change for a given key.
    The table is then compacted, and can be read, per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int | None = 30,
        slot: Column | None = None,
    ):
        self.changes = (
            Table(spark, path) if slot is None else TimePartitionedTable(spark, path)
        )
        self.keys = list(keys)
        self.fold_after = fold_after
        self.slot = slot

    def upsert(
        self, df: DataFrame, tag: str | None = None, removed: DataFrame | None = None
    ) -> bool:
        """Upsert rows and delete the ``removed`` keys in a single commit. Each key must appear only once."""
        changes_df = self._as_changes(df)
        if removed is not None:
            tombstones_df = self._as_changes(
                removed.select(*self.keys), is_removed=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        written = self.changes.append(changes_df, tag)
        if self.fold_after:
            self.fold(self.fold_after)
        return written

    def fold(self, max_commits: int = 1) -> None:
        """Compact the partitions written by the last upsert, or the whole table if it is unpartitioned."""
        if self.slot is not None:
            self.changes.fold(
                max_commits, lambda df: self._as_changes(self._current(df))
            )
        elif len(commits := self.changes.live_commits()) > max_commits:
            with self.changes.commit(
                CommitMode.REPLACE, rewriting=commits[-1]
            ) as folder:
                self.changes.write_files(self._as_changes(self._read(commits)), folder)

    def read(self) -> DataFrame:
        """Read the current row for each key. Filters on key columns are pushed down to the file scan."""
        return self._read(self.changes.live_commits())

    def read_before(self, tag: str) -> DataFrame | None:
        """Read the snapshot preceding the tagged write, or return None if the table did not exist yet."""
        commits = self.changes.live_commits(self.changes.tagged(tag))
        return self._read(commits) if commits else None

    def read_slots(
        self, partitions: Iterable[int], before: str | None = None
    ) -> DataFrame | None:
        """Read partitions as of now, or just prior to the write tagged ``before``. Return None if none exist."""
        df = self.changes.scan_slots(
            partitions, self.changes.tagged(before) if before else None
        )
        return None if df is None else self._current(df)

    def read_with_outcome(self) -> DataFrame:
        """Read the current rows with the last upsert's ``outcome`` for each: ``inserted``, ``updated`` or ``kept``."""
        last_upsert = next(
            commit for commit in self.changes.newest_first() if commit.revision == 0
        )
        df = self.changes.scan([*self.changes.live_commits(last_upsert), last_upsert])
        is_latest = F.col(COMMIT_COLUMN) == last_upsert.name
        outcome = (
            F.when(F.bool_and(is_latest), "inserted")
            .when(F.bool_or(is_latest), "updated")
            .otherwise("kept")
        )
        return (
            self._newest(df, outcome.alias("outcome"))
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN, TIME_PARTITION_COLUMN)
        )

    def _as_changes(self, df: DataFrame, is_removed: bool = False) -> DataFrame:
        # Store the key column names in the schema metadata so readers can discover them.
        changes_df = df.select(
            "*",
            F.lit(is_removed).alias(_TOMBSTONE_COLUMN, metadata={"keys": self.keys}),
        )
        return (
            changes_df
            if self.slot is None
            else changes_df.withColumn(TIME_PARTITION_COLUMN, self.slot)
        )

    def _newest(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        values = F.struct(*df.drop(COMMIT_COLUMN, *self.keys).columns)
        latest_df = df.groupBy(*self.keys).agg(
            F.max_by(values, COMMIT_COLUMN).alias("_newest"), *aggregates
        )
        return latest_df.select("*", "_newest.*").drop("_newest")

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        return self._current(self.changes.scan(commits), has_versions=len(commits) > 1)

    def _current(self, df: DataFrame, has_versions: bool = True) -> DataFrame:
        columns = df.drop(
            COMMIT_COLUMN, _TOMBSTONE_COLUMN, TIME_PARTITION_COLUMN
        ).columns
        return (
            (self._newest(df) if has_versions else df)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*columns)
        )


def collect_partition_values(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct values of a time partition expression, one per day or hour in ``df``."""
    return [value for (value,) in df.select(partition_expr).distinct().collect()]


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows at ``path``, detecting whether it is a ``Table`` or a ``KeyedTable``."""
    df = Table(spark, path).read()
    keys = (
        df.schema[_TOMBSTONE_COLUMN].metadata.get("keys")
        if _TOMBSTONE_COLUMN in df.columns
        else None
    )
    return KeyedTable(spark, path, keys).read() if keys else df


def union_existing(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping None inputs (tables that do not exist yet)."""
    result_df, *other_dfs = (df for df in dfs if df is not None)
    for other_df in other_dfs:
        result_df = result_df.unionByName(other_df, allowMissingColumns=True)
    return result_df


def _commits_since_last(
    mode: CommitMode, newest_first: Iterable[Commit]
) -> list[Commit]:
    """Return the last commit with the given mode and all later commits, oldest first."""
    commits = []
    for commit in newest_first:
        commits.append(commit)
        if commit.mode is mode:
            break
    return commits[::-1]
