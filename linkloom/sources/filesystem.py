"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from linkloom.errors import InputError

# Matches the entries Spark writes to an output directory: markers, checksums, data files and partition directories.
SPARK_OUTPUT_NAME = re.compile(r"_|\..*\.crc$|part-|(?P<partition>\w+=)")


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return _get_status_paths(spark, fs.globStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else None
    return [path.rpartition("/")[2] for path in _get_status_paths(spark, statuses)]


def signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return the size, file count and modification time of a file or directory, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise InputError if overwriting `path` would delete anything other than previous Spark job output."""
    if is_file(spark, path):
        raise InputError(f"{path} is not the output of a job, so it is not replaced")
    for name in list_directory(spark, path):
        if not (match := SPARK_OUTPUT_NAME.match(name)):
            raise InputError(
                f"{path}/{name} is not the output of a job, so it is not replaced"
            )
        if match["partition"]:
            require_safe_to_overwrite(spark, f"{path}/{name}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_status_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the paths in a FileStatus array, fetched as one string to avoid a JVM round trip per path."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )
