"""File utilities for any Hadoop-compatible file system that Spark is configured for."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def require_new_path(spark: SparkSession, path: str) -> None:
    """Refuse an output folder that already exists."""
    if exists(spark, path):
        raise FileExistsError(f"the output folder already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files under a path or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    fs, destination_path = resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(f"cannot move {source} onto {destination}")
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def archive_path(spark: SparkSession, path: str, folder: str) -> None:
    """Move any output left at ``path`` by an interrupted run into ``folder`` for inspection."""
    if exists(spark, path):
        move(spark, path, f"{folder}/{posixpath.basename(path)}-{uuid.uuid4().hex}")


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON file atomically."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
