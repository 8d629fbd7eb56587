"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs.

Each batch is written to a new subfolder and is committed only once Spark's `_SUCCESS` marker
exists. An interrupted write therefore has no effect, and a replayed batch is detected by its ID.
Files are never rewritten or deleted. Concurrent writers are not supported.

Each file is sorted by the table's `sorted_by` columns, so a filter on them skips most of its pages.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    max_by,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from patronlens.operators.joins import prefilter_by_join_keys
from patronlens.sources.filesystem import any_path_matches, iter_matching_paths
from patronlens.workspace import materialize, generate_unique_name

_ROWS = "rows"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_MERGED = "merged"


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str


class _BatchTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.sorted_by = list(sorted_by)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table's rows."""

    def read_for(self, batch_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows matching a batch on `join_keys`, or a superset unless the batch is small.

        If the leading sort column is a join key, only the batch's range of that column is scanned.
        """
        df = self.read()
        if self.is_new():
            return df
        if self.sorted_by and self.sorted_by[0] in join_keys:
            sort_col = col(self.sorted_by[0])
            bounds = batch_df.agg(F.min(sort_col), F.max(sort_col)).first()
            df = df.filter(sort_col.between(*bounds) | sort_col.isNull())
        return prefilter_by_join_keys(df, batch_df, join_keys)

    def holds(self, batch_id: str | int) -> bool:
        """Return whether the batch has been committed."""
        return any(self._commits(_validate_batch_id(batch_id)))

    def is_new(self) -> bool:
        """Return whether the table has no commits yet."""
        return not any(self._commits())

    def _commits(
        self, batch_pattern: str = "*", kind_pattern: str = "*"
    ) -> Iterator[_Commit]:
        """Yield completed commits, newest first, checking their `_SUCCESS` markers lazily."""
        pattern = f"{self.location}/*~{kind_pattern}~*~{batch_pattern}"
        for folder in iter_matching_paths(self.spark, pattern):
            if any_path_matches(self.spark, f"{folder}/_SUCCESS"):
                commit_no, kind, _attempt, _batch_id = folder.rpartition("/")[2].split(
                    "~"
                )
                yield _Commit(int(commit_no), kind, folder)

    def _next_number(self) -> int:
        return next((commit.number + 1 for commit in self._commits()), 1)

    def _write(
        self, df: DataFrame, commit_no: int, kind: str, batch_id: str | int
    ) -> None:
        folder = f"{self.location}/{commit_no:010d}~{kind}~{generate_unique_name('try')}~{_validate_batch_id(batch_id)}"
        df = df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(folder)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*folders)
        # limit(0) tells the optimizer that the relation is empty, so it eliminates joins to it.
        return df if folders else df.limit(0)


class AppendTable(_BatchTable):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        markers = iter_matching_paths(self.spark, f"{self.location}/*~*/_SUCCESS")
        return self._scan(
            [marker.removesuffix("/_SUCCESS") for marker in markers], self.schema
        )

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Return the rows of one committed batch."""
        return self._scan(
            [commit.folder for commit in self._commits(_validate_batch_id(batch_id))],
            self.schema,
        )

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        """Append `df`, unless the batch has already been committed."""
        if not self.holds(batch_id):
            self._write(df.to(self.schema), self._next_number(), _ROWS, batch_id)


class KeyedTable(_BatchTable):
    """A merge-on-read table with one row per key (null-safe), sorted by key by default.

    A batch stores only its changed rows, and readers apply these to the latest snapshot. After
    `changes_per_merge` such batches, the next one compacts them, which bounds the number of folders
    per read. The snapshot is rewritten only once rereading the changes has cost about as much as a
    rewrite, so a large table that receives small batches is rarely rewritten.

    If the key includes a date column, `day` may name it. Only days written by multiple batches can
    contain superseded rows, so all other days are then read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
        changes_per_merge: int = 20,
        sorted_by: Sequence[str] = (),
        day: str | None = None,
    ):
        super().__init__(spark, location, schema, sorted_by or key)
        if day is not None and day not in key:
            raise ValueError(f"The day {day} must be a part of the key.")
        self.key = list(key)
        self.changes_per_merge = changes_per_merge
        self.day = day

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._read(self._since_last_snapshot())

    def on_stored_days(self, batch_df: DataFrame) -> Column:
        """Build a predicate for batch rows whose `day` was written before; other rows are new."""
        if self.is_new():
            return lit(False)
        existing_df = self._scan(self._since_last_snapshot(), self.schema)
        return self._on_days(
            self._days(existing_df.filter(self._on_days(self._days(batch_df))))
        )

    def upsert(
        self, df: DataFrame, batch_id: str | int, removed: DataFrame | None = None
    ) -> None:
        """Upsert `df`, which must have one row per key, unless the batch is already committed.

        Keys in `removed` are deleted unless they also appear in `df`.
        """
        if self.holds(batch_id):
            return
        folders = self._since_last_snapshot()
        commit_no = self._next_number()
        df = df.to(self.schema)
        if not folders:
            self._write(df, commit_no, _SNAPSHOT, batch_id)
            return
        changes = df.withColumn("_present", lit(True))
        if removed is not None:
            tombstones = removed.select(*self.key, lit(False).alias("_present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_commit", lit(commit_no).cast("bigint"))
        if len(folders) > self.changes_per_merge:
            self._merge(
                self._changes(folders[1:]).unionByName(changes), commit_no, batch_id
            )
        else:
            self._write(changes, commit_no, _CHANGES, batch_id)

    def _merge(self, changes: DataFrame, commit_no: int, batch_id: str | int) -> None:
        """Compact all `changes` since the latest snapshot into one folder or a new snapshot."""
        snapshot_commit = self._latest_snapshot()
        changes = materialize(self._newest(changes))
        snapshot = self._scan([snapshot_commit.folder], self.schema)
        if changes.count() * (commit_no - snapshot_commit.number) < snapshot.count():
            self._write(changes, commit_no, _MERGED, batch_id)
        else:
            self._write(
                self._overlay(snapshot, changes), commit_no, _SNAPSHOT, batch_id
            )

    def _latest_snapshot(self) -> _Commit:
        return next(self._commits(kind_pattern=_SNAPSHOT))

    def _since_last_snapshot(self) -> list[str]:
        """Return the latest snapshot's folder, followed by the change folders to apply to it."""
        folders = []
        for commit in self._commits():
            folders.insert(0, commit.folder)
            if commit.kind == _MERGED:
                return [self._latest_snapshot().folder, *folders]
            if commit.kind == _SNAPSHOT:
                break
        return folders

    def _read(self, folders: Sequence[str]) -> DataFrame:
        snapshot = self._scan(folders[:1], self.schema)
        if not folders[1:]:
            return snapshot
        changes = self._changes(folders[1:])
        if self.day is None:
            return self._overlay(snapshot, changes)
        needs_merge = self._on_days(self._shared_days(snapshot, changes))
        merged_df = self._overlay(
            snapshot.filter(needs_merge), changes.filter(needs_merge)
        )
        unmerged_df = snapshot.unionByName(
            changes.filter("_present").drop("_present", "_commit")
        )
        return unmerged_df.filter(~needs_merge).unionByName(merged_df)

    def _shared_days(self, snapshot: DataFrame, changes: DataFrame) -> set[int | None]:
        """Return the days written by more than one batch."""
        by_day = changes.groupBy(unix_date(self.day))
        multi_commit_by_day = dict(
            by_day.agg(F.min("_commit") < F.max("_commit")).collect()
        )
        multi_commit_days = {
            day for day, is_multi in multi_commit_by_day.items() if is_multi
        }
        return multi_commit_days | self._days(
            snapshot.filter(self._on_days(multi_commit_by_day))
        )

    def _days(self, df: DataFrame) -> set[int | None]:
        """Collect the distinct epoch days; the date range bounds them, regardless of row count."""
        return {day for [day] in df.select(unix_date(self.day)).distinct().collect()}

    def _on_days(self, epoch_days: Collection[int | None]) -> Column:
        """Build a predicate for these days that is pushed down to the scan and is never null."""
        day = col(self.day)
        is_listed = day.isin(
            [date_from_unix_date(lit(n)) for n in epoch_days if n is not None]
        )
        return (
            (day.isNull() | is_listed)
            if None in epoch_days
            else (day.isNotNull() & is_listed)
        )

    def _changes(self, folders: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_present", "boolean")
            .add("_commit", "long")
        )
        return self._scan(folders, schema)

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_change = max_by(struct(*changes.columns), struct("_commit", "_present"))
        return (
            changes.groupBy(*self.key).agg(latest_change.alias("_row")).select("_row.*")
        )

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        upserts = self._newest(changes).filter("_present").drop("_present", "_commit")
        changed_keys = changes.select(
            *(col(name).alias(f"_{name}") for name in self.key)
        )
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        unchanged_df = snapshot.join(changed_keys, join_condition, "left_anti")
        return unchanged_df.unionByName(upserts)


def _validate_batch_id(batch_id: str | int) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(batch_id)):
        raise ValueError(
            f"The batch name {batch_id!r} must be letters, digits, '_', '.' and '-'."
        )
    return str(batch_id)
