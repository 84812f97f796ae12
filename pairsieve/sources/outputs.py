"""Output directories that any tool can read, replaced in full so that partial writes never appear committed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pairsieve.sources import folders

FINISHED_MARKER = "_FINISHED"
# Commit markers that flag a directory as complete: this library's own, and Spark's, which other tools check for.
_MARKERS = (FINISHED_MARKER, "_SUCCESS")
_BACKUP_PREFIX = "parked-"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]{6,})(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of numbered versions on any Hadoop file system. Supports only one writer at a time.

    Each write goes to a new subdirectory and is committed by adding a marker file that contains the version name.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        writer: DataFrameWriter | MLWriter,
        label: str = "",
        audit: Callable[[str], None] | None = None,
        after: int = 0,
    ) -> Version:
        """Save a new version with ``writer``, numbered higher than both ``after`` and all existing versions."""
        number = max([after, *(version.number for version in self.started())]) + 1
        name = f"v{number:06d}" + (f"-{label}" if label else "")
        version = self.named(name)
        writer.save(version.path)
        if audit:
            audit(version.path)
        folders.write_text_file(self.spark, f"{version.path}/{FINISHED_MARKER}", name)
        return version

    def named(self, name: str) -> Version:
        number, label = _VERSION_NAME_PATTERN.fullmatch(name).groups("")
        return Version(int(number), label, f"{self.folder}/{name}")

    def started(self) -> list[Version]:
        """Return all versions, committed or not, newest first."""
        names = filter(
            _VERSION_NAME_PATTERN.fullmatch, folders.list_names(self.spark, self.folder)
        )
        return sorted(map(self.named, names), reverse=True)

    def is_finished(self, version: Version) -> bool:
        return folders.exists(self.spark, f"{version.path}/{FINISHED_MARKER}")

    def finished_at(self, version: Version) -> datetime:
        return folders.get_modification_time(
            self.spark, f"{version.path}/{FINISHED_MARKER}"
        )

    def finished(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return filter(self.is_finished, self.started())

    def remove(self, version: Version) -> None:
        """Delete a version returned by ``write``."""
        folders.remove(self.spark, version.path)


@dataclass(frozen=True)
class OutputDirectory:
    """A directory that contains exactly the files of the last committed write, readable by any tool.

    Each write is staged as a new version in the sidecar directory (see ``get_sidecar_dir``). After the commit, the
    previous output is archived there and the new version takes its place. Nothing is deleted, and a path that
    contains anything other than a previous output is rejected.

    With atomic renames, an interrupted write leaves the previous output or, during a brief window, no directory, but
    never partial output. Where a rename is a copy, as on object stores, partial output can be visible, but never with
    a commit marker: the markers are backed up in the sidecar directory while the files move, and are restored last.
    Leftover marker backups also identify partial files as belonging to this output. In that case the library's
    readers reject the directory, and the next write archives it.

    Attributes:
        label: Suffix for the names of the versions written by this instance.
        audit: Called with a version's path before it is committed; raising rejects the version.
    """

    spark: SparkSession
    path: str
    label: str = ""
    audit: Callable[[str], None] | None = None

    def publish(self, writer: DataFrameWriter | MLWriter) -> None:
        """Save a new version with ``writer`` and make it the current output."""
        spark = self.spark
        sidecar_dir = self._versions.folder
        current = self.current()
        stale_markers = self._parked_markers()
        if not current and not stale_markers and folders.list_names(spark, self.path):
            raise FileExistsError(
                f"{self.path} holds files that are no earlier output; choose another path"
            )
        version = self._versions.write(
            writer, self.label, self.audit, after=current.number if current else 0
        )
        if folders.exists(spark, self.path):
            is_archive_path_free = current and not folders.exists(spark, current.path)
            self._move(
                self.path,
                (
                    current.path
                    if is_archive_path_free
                    else f"{sidecar_dir}/set-aside-{uuid.uuid4().hex}"
                ),
            )
        self._move(version.path, self.path)
        for name in stale_markers:
            folders.rename(
                spark, f"{sidecar_dir}/{name}", f"{sidecar_dir}/set-aside-{name}"
            )

    def current(self) -> Version | None:
        """Return the published version, if any. Its ``path`` is where it will be archived once it is replaced."""
        marker_path = f"{self.path}/{FINISHED_MARKER}"
        if not folders.exists(self.spark, marker_path):
            return None
        return self._versions.named(folders.read_text_file(self.spark, marker_path))

    def is_changing(self) -> bool:
        """Return whether a write is moving files in or out, or was interrupted while doing so."""
        return bool(self._parked_markers()) and not self.current()

    def started(self) -> list[Version]:
        """Return the current version and all archived or uncommitted ones, newest first."""
        return sorted(
            filter(None, [self.current(), *self._versions.started()]), reverse=True
        )

    @property
    def _versions(self) -> VersionedDirectory:
        return VersionedDirectory(self.spark, get_sidecar_dir(self.path))

    def _parked_markers(self) -> list[str]:
        return [
            name
            for name in folders.list_names(self.spark, self._versions.folder)
            if name.startswith(_BACKUP_PREFIX)
        ]

    def _move(self, source_dir: str, target_dir: str) -> None:
        spark = self.spark
        backup_prefix = f"{self._versions.folder}/{_BACKUP_PREFIX}{uuid.uuid4().hex}"
        markers = [
            marker
            for marker in _MARKERS
            if folders.exists(spark, f"{source_dir}/{marker}")
        ]
        for marker in markers:
            folders.rename(spark, f"{source_dir}/{marker}", f"{backup_prefix}{marker}")
        folders.rename(spark, source_dir, target_dir)
        for marker in reversed(markers):
            folders.rename(spark, f"{backup_prefix}{marker}", f"{target_dir}/{marker}")


def require_complete_output(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is an output directory that may be incomplete."""
    if OutputDirectory(spark, path).is_changing():
        raise OSError(
            f"{path} is being replaced, or that was stopped midway; write it again"
        )


def get_sidecar_dir(path: str) -> str:
    """Return the directory for an output's other versions and rejected input: ``out/index`` -> ``out/_index.side``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark ignores a directory with a leading underscore only if its name has no equals sign.
    return f"{parent}{separator}_{name.replace('=', '%3D')}.side"


def as_output(spark: SparkSession, target: str | OutputDirectory) -> OutputDirectory:
    return (
        target
        if isinstance(target, OutputDirectory)
        else OutputDirectory(spark, target)
    )


def write_table(df: DataFrame, target: str | OutputDirectory) -> DataFrame:
    """Replace the Parquet table at ``target`` with ``df``, and return a DataFrame that reads the written files."""
    output = as_output(df.sparkSession, target)
    output.publish(df.write.format("parquet"))
    return df.sparkSession.read.schema(df.schema).parquet(output.path)
