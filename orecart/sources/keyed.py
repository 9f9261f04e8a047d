"""A merge-on-read Parquet table that supports upserts by key.

An upsert writes only the changed rows to a new delta folder, followed by a small commit file.
Readers merge the latest base snapshot with subsequent deltas. Nothing is modified in place, so
updates are atomic even if a job is interrupted. Large folders are range-partitioned by key,
so an update reads only the files that may contain its keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructType

from orecart.errors import MissingSnapshot
from orecart.operators.compare import semi_join, anti_join
from orecart.operators.latest import latest_per_key
from orecart.schemas import extend_schema
from orecart.session import create_local_df, union_by_name
from orecart.sources.files import FileSystem
from orecart.sources.ranged import RangeFilter, prune_files, write_with_range_index

REMOVED = "_removed"
_VERSION = "_version"

# Compaction rewrites the base snapshot only once the deltas reach this fraction of its size.
REWRITE_SHARE = 0.25

# Session config key for the target file size, which sets the granularity of file pruning.
FILE_BYTES = "orecart.keyedFileBytes"
DEFAULT_FILE_BYTES = 16 << 20


class Commit(NamedTuple):
    """A table version: the ``base`` snapshot with the deltas in ``changes`` applied.

    ``ranged`` lists the versions whose folders have a range index.
    """

    version: int
    base: int
    changes: list[int]
    batch: int
    schema: dict
    ranged: Sequence[int] = ()


class KeyedTable:
    """A single-writer table with one row per value of ``keys``. Key comparison is null-safe.

    Args:
        fold_after: Number of delta folders that triggers compaction, to keep reads cheap.
        ordered_by: Columns used to sort and index large folders. Defaults to the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int = 16,
        ordered_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fold_after = fold_after
        self.ordered_by = list(dict.fromkeys([*ordered_by, *keys]))
        self._files = FileSystem(spark, path)
        self._last_seen: Commit | None = None

    def head(self) -> Commit | None:
        """Return the latest complete commit, or None if the table does not exist yet."""
        head = self._last_seen
        if head is None:
            commits = map(
                self._files.read_json,
                self._files.last_matches(f"{self.path}/commits/*.json"),
            )
            head = next((Commit(**commit) for commit in commits if commit), None)
        while head and (
            next_commit := self._files.read_json(self._commit_path(head.version + 1))
        ):
            head = Commit(**next_commit)
        self._last_seen = head
        return head

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        head = self.head()
        return head is not None and batch_id <= head.batch

    def read(
        self,
        default_schema: StructType | str | None = None,
        near: RangeFilter | None = None,
    ) -> DataFrame:
        """Read the table as of its latest commit. Later updates do not affect the result.

        Args:
            default_schema: If the table does not exist, return an empty DataFrame with this schema instead of raising.
            near: Range filter used to prune files. Rows that do not match it may still be returned.
        """
        head = self.head()
        if head:
            return self._read(head, near)
        if default_schema is None:
            raise MissingSnapshot(f"nothing has been stored at {self.path}")
        return create_local_df(self.spark, [], default_schema)

    def rows_for(
        self, keys_df: DataFrame, default_schema: StructType | str | None = None
    ) -> DataFrame:
        """Return the rows of :meth:`read` whose key is in ``keys_df``, which must have one row per key.

        Rows are filtered by key before deltas are merged, so a typical batch shuffles only the matching rows.
        """
        head = self.head()
        if head is None:
            return self.read(default_schema)
        leading_key = next(name for name in self.ordered_by if name in self.keys)
        paths = self._paths(
            head,
            [head.base, *head.changes],
            RangeFilter(keys_df.select(leading_key), leading_key),
        )
        base_df = self._scan(paths.pop(head.base), StructType.fromJson(head.schema))
        if not head.changes:
            return semi_join(base_df, keys_df, self.keys)
        changes_df = self._scan(
            [path for delta_paths in paths.values() for path in delta_paths],
            _changes_schema(head),
        )
        return _drop_tombstones(
            self._newest(
                semi_join(union_by_name([base_df, changes_df]), keys_df, self.keys)
            )
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``df`` and record ``batch_id`` as the last applied batch."""
        head = self.head()
        version = head.version + 1 if head else 0
        self._commit(
            df,
            Commit(
                version,
                version,
                [],
                -1 if batch_id is None else batch_id,
                df.schema.jsonValue(),
            ),
        )

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or replace rows atomically. The first call creates the table and sets its schema.

        Args:
            changes_df: At most one row per key. A true value in the optional ``_removed`` column
                deletes the key.
            batch_id: A monotonically increasing ID, such as a streaming micro-batch ID. The update
                is skipped if its ID is at or below the last one applied.
        """
        head = self.head()
        if head is None:
            self.replace(_drop_tombstones(changes_df), batch_id)
            return
        if batch_id is not None:
            if batch_id <= head.batch:
                return
            head = head._replace(batch=batch_id)

        version = head.version + 1
        delta_df = changes_df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromJson(head.schema)
            ),
            (
                col(REMOVED)
                if REMOVED in changes_df.columns
                else lit(False).alias(REMOVED)
            ),
            lit(version).cast("long").alias(_VERSION),
        )
        head = head._replace(version=version, changes=[*head.changes, version])
        self._commit(delta_df, head)
        if len(head.changes) >= self.fold_after:
            self._fold(head)

    def superseded_folders(self) -> list[str]:
        """Return folders the latest commit no longer references. They can be deleted once older readers finish."""
        head = self.head()
        if head is None:
            return []
        active_folders = {
            self._files.qualified(self._folder(head, version))
            for version in (head.base, *head.changes)
        }
        older_folders = (
            folder
            for folder in self._files.glob(f"{self.path}/rows/*")
            if folder < max(active_folders)
        )
        return [folder for folder in older_folders if folder not in active_folders]

    def _fold(self, head: Commit) -> None:
        """Compact the deltas into a single delta if they are small, or into a new base snapshot otherwise."""
        version = head.version + 1
        delta_bytes = sum(
            self._files.size(self._folder(head, delta_version))
            for delta_version in head.changes
        )
        if delta_bytes < REWRITE_SHARE * self._files.size(
            self._folder(head, head.base)
        ):
            self._commit(
                self._newest(self._changes(head)),
                head._replace(version=version, changes=[version]),
            )
        else:
            self._commit(
                self._read(head),
                head._replace(version=version, base=version, changes=[]),
            )

    def _folder(self, commit: Commit, version: int) -> str:
        return f"{self.path}/rows/{version:012d}{'-ranged' if version in commit.ranged else ''}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _commit(self, df: DataFrame, commit: Commit) -> None:
        # Write unsorted first to measure the size and to keep range partitioning from computing the input twice.
        unsorted_path = self._folder(commit, commit.version)
        self._files.claim(unsorted_path)
        df.write.parquet(unsorted_path, mode="overwrite", compression="snappy")
        num_files = self._files.size(unsorted_path) // int(
            self.spark.conf.get(FILE_BYTES, str(DEFAULT_FILE_BYTES))
        )
        if num_files > 1:
            indexed_versions = [
                version
                for version in commit.ranged
                if version in (commit.base, *commit.changes)
            ]
            commit = commit._replace(ranged=[*indexed_versions, commit.version])
            unsorted_df = self._scan([unsorted_path], df.schema)
            write_with_range_index(
                unsorted_df,
                self._folder(commit, commit.version),
                self.ordered_by,
                num_files,
            )
            self._files.remove_own(unsorted_path)
        self._files.write_json(self._commit_path(commit.version), commit._asdict())

    def _paths(
        self, head: Commit, versions: Sequence[int], near: RangeFilter | None
    ) -> dict[int, list[str]]:
        """Return the paths to scan for each version, pruning files where a range index exists."""
        folders = {version: self._folder(head, version) for version in versions}
        indexed_folders = [
            folders[version] for version in versions if version in head.ranged
        ]
        matching_files = (
            prune_files(indexed_folders, near) if near and indexed_folders else {}
        )
        return {
            version: matching_files.get(folder, [folder])
            for version, folder in folders.items()
        }

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _changes(self, head: Commit) -> DataFrame:
        return self._scan(
            [self._folder(head, version) for version in head.changes],
            _changes_schema(head),
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, [_VERSION])

    def _read(self, head: Commit, near: RangeFilter | None = None) -> DataFrame:
        base_df = self._scan(
            self._paths(head, [head.base], near)[head.base],
            StructType.fromJson(head.schema),
        )
        if not head.changes:
            return base_df
        # Deltas cannot be pruned: a change outside the filter range may replace a row inside it.
        changes_df = self._changes(head)
        latest_df = self._newest(changes_df) if len(head.changes) > 1 else changes_df
        return anti_join(base_df, changes_df, self.keys).unionByName(
            _drop_tombstones(latest_df)
        )


def _changes_schema(head: Commit) -> StructType:
    return extend_schema(
        StructType.fromJson(head.schema),
        **{REMOVED: BooleanType(), _VERSION: LongType()},
    )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    """Filter out tombstone rows and drop the change-tracking columns."""
    if REMOVED not in changes_df.columns:
        return changes_df
    return changes_df.filter(~col(REMOVED).eqNullSafe(True)).drop(REMOVED, _VERSION)
