"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not cover."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names. A file lists only its own name, and a missing path gives an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since one Py4J call per entry would be slow for large directories.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [entry.rpartition("/")[2] for entry in listing.split("\0") if entry]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000,
        timezone.utc,
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.writeUTF(text)
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def rename(spark: SparkSession, old: str, new: str) -> None:
    """Move a file or directory to a path that does not exist yet. On object stores this is a file-by-file copy."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, old
    ), _resolve_hadoop_path(spark, new)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"cannot rename {old} to {new}")


def remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
