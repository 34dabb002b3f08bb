"""Parquet tables with idempotent writes, so a sink can retry after a crash without duplicates.

Every write has a label, is staged in a hidden directory and is committed by a single rename, so
it is atomic and applied at most once. The same rename can supersede earlier commits. Like a
streaming checkpoint, this requires a file system with atomic renames and a single writer per
table.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spinledger.operators.frames import create_empty_df, latest_by_key
from spinledger.operators.joins import semi_join_keys
from spinledger.schema import DEAD_LETTER_SCHEMA, POSITION_COLUMNS
from spinledger.sources.base import CATCH_UP, Batching
from spinledger.sources.files import FileSource, parquet_writer
from spinledger.sources.storage import Location
from spinledger.workspace import register_owned_folder, remove_if_owned, unique_name

MAX_COMMITS = 32

# Bucket ids wrap around to limit the directories per commit. Daily buckets repeat once a year.
NUM_BUCKETS = 366

_METADATA_FILE = "_note.json"
_LABELS_FILE = "_labels.json"
_MERGED, _SEED = "merged", "seed"

# A job only retries its most recent writes, so compaction only needs to retain the latest labels.
_MAX_RETAINED_LABELS = 256


@dataclass(frozen=True)
class Commit:
    """A committed write containing the rows of commits `first` through `last`.

    Its directory is named `<sequence>-<label>`, or `<sequence>.<first>.<last>-<label>` if it
    supersedes other commits.
    """

    sequence: int
    first: int
    last: int
    label: str
    folder: Location

    @classmethod
    def named(cls, root: Location, name: str) -> Commit:
        """Parse a commit from its directory name under the table root."""
        prefix, label = name.split("-", 1)
        sequence, *replaced_range = map(int, prefix.split("."))
        return cls(
            sequence, *(replaced_range or [sequence, sequence]), label, root / name
        )

    @property
    def run(self) -> str:
        """The run id from a label of the form `<run>.<batch>`."""
        return self.label.split(".")[0]

    def replaces(self, other: Commit) -> bool:
        """Return whether this commit covers the range of `other` and is either wider or newer."""
        is_wider = (self.first, self.last) != (other.first, other.last)
        covers_other = self.first <= other.first and other.last <= self.last
        return covers_other and (is_wider or self.sequence > other.sequence)


def get_bucket_ids(df: DataFrame, bucket_col: Column) -> set[int]:
    """Return the distinct bucket ids for the values of `bucket_col` in `df`."""
    return {
        bucket
        for (bucket,) in df.select(F.pmod(bucket_col, NUM_BUCKETS)).distinct().collect()
    }


class AppendTable:
    """A table made up of labelled commits.

    With `most_writes`, recent commits are compacted whenever the commit count exceeds that limit.
    An older commit is only included once the newer ones add up to its size, so each row is
    rewritten a logarithmic number of times. Superseded commits created by this run are deleted
    after `reader_grace`.

    With `shelve_by`, an integer expression such as a day number, rows are partitioned into buckets
    that reads can prune.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        most_writes: int | None = None,
        shelve_by: Column | None = None,
        reader_grace: timedelta = timedelta(0),
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._most_writes = most_writes
        self._reader_grace = reader_grace
        self._subfolders = (
            {} if shelve_by is None else {"shelf": F.pmod(shelve_by, NUM_BUCKETS)}
        )
        self._commit_lock = threading.Lock()

    def _listed(self) -> list[tuple[Commit, Commit | None]]:
        """List every commit on disk, paired with the first commit that supersedes it, if any."""
        commits = [Commit.named(self.root, name) for name in self.root.names()]
        compactions = [commit for commit in commits if commit.first != commit.sequence]
        return [
            (c, next((new for new in compactions if new.replaces(c)), None))
            for c in commits
        ]

    def writes(self) -> list[Commit]:
        """Return the active commits, oldest data first."""
        return sorted(
            (c for c, successor in self._listed() if not successor),
            key=lambda c: c.last,
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, for a retention policy to delete."""
        return [commit.folder.path for commit, successor in self._listed() if successor]

    def holds(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in _labels(self.writes())

    def next_sequence(self) -> int:
        """Return the sequence number of the next commit."""
        return max((commit.sequence for commit, _ in self._listed()), default=0) + 1

    def append(
        self, df: DataFrame, label: str, note: Mapping[str, Any] | None = None
    ) -> bool:
        """Append `df` with a small metadata `note`, unless `label` is already committed."""
        existing_commits = self.writes()
        if label in _labels(existing_commits):
            return False
        self._commit(df, label, note)
        if self._most_writes and len(existing_commits) >= self._most_writes:
            self.merge(_select_commits_to_compact(self.writes()))
        elif self._reader_grace:
            self.tidy()
        return True

    def replace(
        self,
        commits: Sequence[Commit],
        df: DataFrame,
        label: str,
        note: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace consecutive commits with `df`, keeping their metadata by default."""
        self._commit(df, label, note or _read_latest_metadata(commits) or None, commits)
        self.tidy()

    def merge(self, commits: Sequence[Commit], keep: Column | None = None) -> None:
        """Compact consecutive commits into one, optionally filtering rows by `keep`."""
        run_ids = {commit.run for commit in commits}
        df = self._merged(commits)
        label = f"{run_ids.pop() if len(run_ids) == 1 else 'several'}.{_MERGED}"
        self.replace(commits, df if keep is None else df.where(keep), label)

    def tidy(self) -> None:
        """Delete this run's commits that were superseded at least `reader_grace` ago."""
        superseded = [(old, new) for old, new in self._listed() if new]
        grace = self._reader_grace
        for commit in [
            old for old, new in superseded if not grace or new.folder.age() >= grace
        ]:
            remove_if_owned(commit.folder)

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows to retain when compacting `commits`."""
        return self.read(commits)

    def _commit(
        self,
        df: DataFrame,
        label: str,
        note: Mapping[str, Any] | None,
        replaced: Sequence[Commit] = (),
    ) -> None:
        staging_dir = self.root / "_drafts" / unique_name("write")
        output_df = df.select(*self.columns).withColumns(self._subfolders)
        parquet_writer(output_df).partitionBy(*self._subfolders).save(staging_dir.path)
        if note is not None:
            (staging_dir / _METADATA_FILE).write_text(json.dumps(note))
        if replaced:
            (staging_dir / _LABELS_FILE).write_text(
                json.dumps(_labels(replaced)[-_MAX_RETAINED_LABELS:])
            )
        self._before_commit(staging_dir, label)
        span = f".{replaced[0].first}.{replaced[-1].last}" if replaced else ""
        with self._commit_lock:
            staging_dir.rename_to(
                commit_dir := self.root / f"{self.next_sequence():010d}{span}-{label}"
            )
        register_owned_folder(commit_dir)

    def _before_commit(self, staging_dir: Location, label: str) -> None:
        """Hook for subclasses, called while the staged write is not yet visible to readers."""

    def last_note(self) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict if there is none."""
        return _read_latest_metadata(self.writes())

    def read(
        self,
        commits: Sequence[Commit] | None = None,
        shelves: Collection[int] | None = None,
    ) -> DataFrame:
        """Read `commits` (default: all active ones), optionally only the buckets in `shelves`."""
        folders = [
            commit.folder for commit in (self.writes() if commits is None else commits)
        ]
        if shelves is not None:
            bucket_dirs = {f"shelf={bucket}" for bucket in shelves}
            folders = [
                d / name for d in folders for name in d.names() if name in bucket_dirs
            ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(folder.path for folder in folders))

    def files(self) -> FileSource:
        """Return a file source over the table. Compaction causes rows to be emitted again."""
        self.root.make_folder()
        return FileSource(self.spark, self.root.path, self.schema)

    def stream(self, batching: Batching = CATCH_UP) -> DataFrame:
        """Read the table as a stream, in commit order."""
        return self.files().stream(batching)


def _labels(commits: Sequence[Commit]) -> list[str]:
    labels = []
    for commit in commits:
        if commit.first != commit.sequence:
            labels += json.loads((commit.folder / _LABELS_FILE).read_text())
        labels.append(commit.label)
    return labels


def _read_latest_metadata(commits: Sequence[Commit]) -> dict[str, Any]:
    metadata_files = (commit.folder / _METADATA_FILE for commit in reversed(commits))
    return next(
        (json.loads(file.read_text()) for file in metadata_files if file.exists()), {}
    )


def _select_commits_to_compact(commits: Sequence[Commit]) -> Sequence[Commit]:
    """Select the trailing commits to compact, always including at least the last two.

    The selection starts at the oldest commit that is no larger than all newer ones combined.
    """
    sizes = [commit.folder.size() for commit in commits]
    start_indices = (
        i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
    )
    return commits[next(start_indices, -2) :]


class _ChangeTable(AppendTable):
    """A changelog of upserts and deletes. Compaction keeps the latest change per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str],
        is_spent: Callable[[], Column] = lambda: F.lit(False),
        **options: Any,
    ):
        super().__init__(
            spark, path, f"{schema}, _deleted boolean, _write bigint", **options
        )
        self._key = key
        self._version = version
        self._is_spent = is_spent

    def latest(self, changes_df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest change per key in `changes_df`, whose rows come from `commits`."""
        is_deduplicated = all(
            commit.label.endswith((_MERGED, _SEED)) for commit in commits
        )
        if len(commits) <= 1 and (is_deduplicated or not self._version):
            return changes_df
        return latest_by_key(changes_df, self._key, [*self._version, "_write"])

    def _merged(self, commits: Sequence[Commit]) -> DataFrame:
        """Deduplicate, keeping tombstones that may override an older commit or a late upsert."""
        latest_df = self.latest(self.read(commits), commits)
        if commits[0].first > 1:
            return latest_df
        is_live = ~self._is_spent().eqNullSafe(True)
        return latest_df.where(
            F.when(F.col("_deleted"), bool(self._version)).otherwise(is_live)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Write cost is proportional to the changed rows: changes are appended, and readers resolve the
    latest row per key, by highest `version` and then by commit order. Changes are compacted as in
    `AppendTable`, whose `options` also apply. `shelve_by` must depend only on the key. The
    `is_spent` option returns a predicate for expired rows, which any full compaction drops.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        most_writes: int = MAX_COMMITS,
        **options: Any,
    ):
        self._changes = _ChangeTable(
            spark, path, schema, key, version, most_writes=most_writes, **options
        )

    def holds(self, label: str) -> bool:
        """Return whether a change with this label has been committed."""
        return self._changes.holds(label)

    def last_note(self) -> dict[str, Any]:
        """Return the metadata of the latest commit that has any."""
        return self._changes.last_note()

    def upsert(
        self,
        df: DataFrame,
        label: str,
        delete_if: Column | None = None,
        note: Mapping[str, Any] | None = None,
    ) -> bool:
        """Upsert or delete rows once per `label`. Without a version, `df` must have unique keys."""
        is_delete = F.lit(False) if delete_if is None else delete_if
        sequence = F.lit(self._changes.next_sequence()).cast("bigint")
        changes_df = df.withColumns({"_deleted": is_delete, "_write": sequence})
        return self._changes.append(changes_df, label, note)

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, one per key, if the table has no commits."""
        if not self._changes.writes():
            self.upsert(df, _SEED)

    def compact(self, keep: Column | None = None) -> None:
        """Compact all committed changes, optionally filtering rows by `keep`.

        Changes committed during compaction are preserved.
        """
        if commits := self._changes.writes():
            self._changes.merge(
                commits, None if keep is None else F.col("_deleted") | keep
            )

    def clear(self) -> None:
        """Remove all rows, including tombstones."""
        if commits := self._changes.writes():
            self._changes.merge(commits, keep=F.lit(False))

    def read(
        self, only: DataFrame | None = None, shelves: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined with `only` on key columns."""
        commits = self._changes.writes()
        changes_df = self._changes.read(commits, shelves)
        if commits and only is not None:
            changes_df = semi_join_keys(changes_df, only)
        latest_df = self._changes.latest(changes_df, commits)
        return latest_df.where(~F.col("_deleted")).drop("_deleted", "_write")

    def superseded(self) -> list[str]:
        """Return the paths of superseded commits, for a retention policy to delete."""
        return self._changes.superseded()

    def tidy(self) -> None:
        """Delete this run's superseded commits whose grace period has elapsed."""
        self._changes.tidy()


class DeadLetters(AppendTable):
    """Rows rejected by a job, stored unchanged with a rejection `reason`.

    Rows are deduplicated across runs on the `identity` columns, so each is stored once even if
    the job is rerun from the start with a new checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = DEAD_LETTER_SCHEMA,
        identity: Sequence[str] = POSITION_COLUMNS,
    ):
        super().__init__(spark, path, schema, MAX_COMMITS)
        self.identity = list(identity)

    def append(
        self, df: DataFrame, label: str, note: Mapping[str, Any] | None = None
    ) -> bool:
        """Append the rows that no other run has stored.

        Labels have the form `<run>.<batch>`. A single run is assumed never to see a row twice.
        """
        other_run_commits = [c for c in self.writes() if c.run != label.split(".")[0]]
        if other_run_commits:
            df = df.join(self.read(other_run_commits), self.identity, "left_anti")
        return super().append(df, label, note)
