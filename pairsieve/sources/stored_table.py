"""Merge-on-read Parquet tables with upserts by key, and their export for other tools."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructType

from pairsieve.operators.skew import Lookup
from pairsieve.settings import require_positive
from pairsieve.sources import folders
from pairsieve.sources.outputs import Version, VersionedDirectory, write_table
from pairsieve.sources.sorted_files import SortedFiles

SNAPSHOT_LABEL = "snapshot"
MERGE_LABEL = "merge"
# Labels a compacted merge, which supersedes all earlier merges starting at the version number after the prefix.
COMPACTION_PREFIX = "fold-from-"
METADATA_FILE = "_TABLE"

# Minimum number of merges to compact.
FOLDED_AT_ONCE = 4
# Write a new snapshot once the merges total both this fraction of the last snapshot's size and TINY_BYTES.
SNAPSHOT_THRESHOLD_RATIO = 0.25
TINY_BYTES = 2**20


class SupersededVersion(NamedTuple):
    """The path and size in bytes of an obsolete version, and the time ``since`` which it has been superseded."""

    path: str
    size: int
    since: datetime


class StoredTable:
    """A table stored as numbered versions: a snapshot plus the merges written after it.

    A merge writes only the changed keys and replaces all of their rows, so it is idempotent. Merges of similar size
    are compacted, which keeps their number logarithmic, and the snapshot is rewritten only when they reach a fraction
    of its size. Maintenance cost is therefore proportional to the merged data, not to the table. Snapshots and
    compacted merges are sorted by key, so ``read_for`` opens only those of their files that cover the requested keys.

    Only versions written by this instance are ever deleted: those older than its last ``keep_snapshots`` snapshots,
    and merges compacted more than ``keep_folded_seconds`` ago. ``keep_snapshots=None`` retains everything.
    ``superseded`` lists the obsolete versions left by earlier runs.

    ``exported_if`` optionally names a boolean column. Rows where it is false are internal and are not exported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        keep_snapshots: int | None = 2,
        keep_folded_seconds: float = 6 * 3600,
        exported_if: str | None = None,
    ):
        if keep_snapshots is not None:
            require_positive("keep_snapshots", keep_snapshots)
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.keep_snapshots = keep_snapshots
        self.keep_folded_seconds = keep_folded_seconds
        self.exported_if = exported_if
        self._versions = VersionedDirectory(spark, path)
        self._written: list[Version] = []
        self._folded_at: dict[Version, float] = {}
        self._schema: StructType | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StoredTable:
        """Open the existing table at ``path`` using the metadata in its latest snapshot."""
        snapshot, _ = cls(spark, path)._versions_in_use()
        return cls(
            spark,
            path,
            **json.loads(
                folders.read_text_file(spark, f"{snapshot.path}/{METADATA_FILE}")
            ),
        )

    def exists(self) -> bool:
        return any(self._versions.finished())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        metadata_json = json.dumps({"key": self.key, "exported_if": self.exported_if})

        def write_metadata(version_path: str) -> None:
            folders.write_text_file(
                self.spark, f"{version_path}/{METADATA_FILE}", metadata_json
            )
            self._record_ranges(version_path, df.schema)

        snapshot_df = df.orderBy(*self.key) if self.key else df
        self._written.append(
            self._versions.write(
                snapshot_df.write.format("parquet"), SNAPSHOT_LABEL, write_metadata
            )
        )
        self._schema = df.schema
        self._expire()

    def merge(self, df: DataFrame, delete: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all rows of its keys, and delete the keys that appear only in ``delete``."""
        if not self.key:
            raise ValueError(f"merging into {self.path} needs a key")
        if not self.exists():
            self.replace(df)
            return
        changes_df = df.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones_df = delete.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._written.append(
            self._versions.write(changes_df.write.format("parquet"), MERGE_LABEL)
        )
        while self._compact():
            self._expire()

    def read(self) -> DataFrame:
        """Return the current rows. The result is isolated from later writes as long as its versions are retained."""
        return self._read()

    def read_for(self, keys: Lookup, column: str) -> DataFrame:
        """Read the table as input for ``keys.select_from``. Only rows whose ``column`` is in ``keys`` are reliable.

        Spark does not push a join below the one that applies the merges. Broadcastable keys are therefore applied
        directly to the scans, so the other rows in the opened files are never shuffled.
        """
        return self._read(keys, column)

    def superseded(self) -> list[SupersededVersion]:
        """List the versions that new reads no longer need, from any run, oldest first. Nothing is deleted.

        A restarted job leaves the versions from its earlier runs behind. The table's owner can delete each one once
        all reads that began before its ``since`` have ended. Writes that may still be in progress are never listed.
        """
        results, candidates = [], []
        for version in reversed(self._versions.started()):
            is_finished = self._versions.is_finished(version)
            if is_finished:
                first_covered = (
                    0
                    if version.label == SNAPSHOT_LABEL
                    else _first_version_number(version)
                )
                since = self._versions.finished_at(version)
                while candidates and (
                    candidates[-1][0].number >= first_covered or not candidates[-1][1]
                ):
                    earlier, _ = candidates.pop()
                    results.append(
                        (
                            earlier,
                            SupersededVersion(
                                earlier.path,
                                folders.get_total_bytes(self.spark, earlier.path),
                                since,
                            ),
                        )
                    )
            candidates.append((version, is_finished))
        return [superseded for _, superseded in sorted(results)]

    def _read(self, keys: Lookup | None = None, column: str | None = None) -> DataFrame:
        snapshot, merges = self._versions_in_use()
        pruning_keys = keys if [column] == self.key[:1] else None
        snapshot_df = self._scan(snapshot, self._schema_of(snapshot), pruning_keys)
        if not merges:
            return snapshot_df
        changes_df = self._changes(snapshot, merges, pruning_keys)
        if keys and keys.is_broadcast:
            snapshot_df = keys.select_from(snapshot_df, column, column).select(
                snapshot_df.columns
            )
            # Filter changes only on key columns: an update to a non-key column must still override the old row.
            changes_df = (
                keys.select_from(changes_df, column, column)
                if column in self.key
                else changes_df
            )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        return (
            self._newest(changes_df, merges)
            .filter(~col("_deleted"))
            .select(snapshot_df.columns)
            .unionByName(unchanged_df)
        )

    def _scan(
        self, version: Version, schema: StructType, keys: Lookup | None
    ) -> DataFrame:
        paths = (
            self._sorted_files(version.path).paths_for(keys) if keys else [version.path]
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _sorted_files(self, version_path: str) -> SortedFiles:
        return SortedFiles(self.spark, version_path, f"`{self.key[0]}`")

    def _record_ranges(self, version_path: str, schema: StructType) -> None:
        if self.key and schema[self.key[0]].dataType == LongType():
            self._sorted_files(version_path).record_ranges()

    def _compact(self) -> bool:
        """Write a new snapshot or a compacted merge if one is due, and return whether anything was written."""
        snapshot, merges = self._versions_in_use()
        if len(merges) < FOLDED_AT_ONCE:
            return False
        snapshot_bytes, *merge_sizes = (
            folders.get_total_bytes(self.spark, version.path)
            for version in (snapshot, *merges)
        )
        if sum(merge_sizes) >= max(
            SNAPSHOT_THRESHOLD_RATIO * snapshot_bytes, TINY_BYTES
        ):
            self.replace(self.read())
            return True
        to_compact = merges[: count_merges_to_compact(merge_sizes)]
        if len(to_compact) < FOLDED_AT_ONCE:
            return False
        compacted_df = self._newest(
            self._changes(snapshot, to_compact), to_compact
        ).orderBy(*self.key)
        label = f"{COMPACTION_PREFIX}{_first_version_number(to_compact[-1])}"
        record_ranges = partial(self._record_ranges, schema=compacted_df.schema)
        self._written.append(
            self._versions.write(
                compacted_df.write.format("parquet"), label, record_ranges
            )
        )
        self._folded_at |= dict.fromkeys(
            set(to_compact) & set(self._written), time.monotonic()
        )
        return True

    def _changes(
        self, snapshot: Version, merges: list[Version], keys: Lookup | None = None
    ) -> DataFrame:
        if not self.key:
            raise ValueError(
                f"reading {self.path} needs the key that it was merged on; use StoredTable.open"
            )
        schema = StructType(list(self._schema_of(snapshot))).add("_deleted", "boolean")
        merge_dfs = (
            self._scan(merge, schema, keys).withColumn("_version", lit(merge.number))
            for merge in merges
        )
        return reduce(DataFrame.union, merge_dfs)

    def _newest(self, changes_df: DataFrame, merges: list[Version]) -> DataFrame:
        if len(merges) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self.key))
            changes_df = changes_df.withColumn("_last", latest_version).filter(
                "_version = _last"
            )
        return changes_df.drop("_version", "_last")

    def _schema_of(self, snapshot: Version) -> StructType:
        self._schema = self._schema or self.spark.read.parquet(snapshot.path).schema
        return self._schema

    def _versions_in_use(self) -> tuple[Version, list[Version]]:
        """Return the latest snapshot and the later merges that no compaction has superseded, newest first."""
        merges = []
        for version in self._versions.started():
            if (
                merges
                and version.number >= _first_version_number(merges[-1])
                or not self._versions.is_finished(version)
            ):
                continue
            if version.label == SNAPSHOT_LABEL:
                return version, merges
            merges.append(version)
        raise FileNotFoundError(f"{self.path} holds no finished table")

    def _expire(self) -> None:
        if self.keep_snapshots is None:
            return
        retained_snapshots = [
            version for version in self._written if version.label == SNAPSHOT_LABEL
        ][-self.keep_snapshots :]
        oldest_retained = (
            retained_snapshots[0].number
            if len(retained_snapshots) == self.keep_snapshots
            else 0
        )
        now = time.monotonic()
        for version in list(self._written):
            if (
                version.number < oldest_retained
                or now - self._folded_at.get(version, now) > self.keep_folded_seconds
            ):
                self._versions.remove(version)
                self._written.remove(version)
                self._folded_at.pop(version, None)


def count_merges_to_compact(sizes: Sequence[int]) -> int:
    """Count the newest merges to compact, stopping before the first that is over twice all newer ones combined."""
    return next(
        (i for i in range(1, len(sizes)) if sizes[i] > 2 * sum(sizes[:i])), len(sizes)
    )


def _first_version_number(merge: Version) -> int:
    return (
        int(merge.label.removeprefix(COMPACTION_PREFIX))
        if merge.label.startswith(COMPACTION_PREFIX)
        else merge.number
    )


def export_table(spark: SparkSession, table_path: str, output_path: str) -> None:
    """Export the current rows of a stored table as plain Parquet, replacing the previous export.

    The table is only read, so the job that maintains it can keep running. An interrupted export is never committed.
    """
    table = StoredTable.open(spark, table_path)
    df, flag_col = table.read(), table.exported_if
    write_table(
        df.filter(col(flag_col)).drop(flag_col) if flag_col else df, output_path
    )
