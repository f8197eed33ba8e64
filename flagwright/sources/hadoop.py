"""File system helpers that use the Spark session's Hadoop configuration."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within one file system. `new_path` must not already exist."""
    (file_system, source), (_, target) = resolve_path(spark, path), resolve_path(
        spark, new_path
    )
    if not (
        file_system.mkdirs(target.getParent()) and file_system.rename(source, target)
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return a file's size in bytes, or None if there is no such file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else None
    )


def read_small_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Return a file's content. The file must exist and be no larger than `max_bytes`."""
    size = file_size(spark, path)
    if size is None:
        raise FileNotFoundError(f"No such file: {path}")
    if size > max_bytes:
        raise OSError(f"{path} is larger than {max_bytes} bytes")
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
