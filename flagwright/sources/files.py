"""List, read, write and copy individual files in Spark tasks.

Spark's writers generate their own file names, and its readers silently skip empty and hidden files.
When names matter or every file must be accounted for, tasks use Arrow's file systems instead
(local or mounted, HDFS, S3, GCS, Azure). All operations are idempotent, so tasks are safe to retry.
"""

from __future__ import annotations

import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from flagwright.scaling import estimate_task_count
from flagwright.sources import hadoop
from flagwright.sources.tables import local_table, union_by_name
from flagwright.workspace import materialize, new_scratch_folder, scratch_scope

_URI = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(.*)", re.DOTALL)
_PART_FILE = re.compile(r"(?:^|/)part-(\d+)-[0-9a-f-]{36}[.-]c(\d+)[^/]*$")
_FOLDERS_PER_TASK = 200
_BATCH_ROWS, _BATCH_BYTES = 10_000, 16 << 20


class Folder:
    """A folder on shared storage, serializable for use in tasks. All paths are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.uri = hadoop.qualify_path(spark, path).rstrip("/")
        scheme, authority, uri_path = _URI.fullmatch(self.uri).groups()
        if scheme == "file":
            self._storage, base_path = LocalFileSystem(), ""
        else:
            self._storage, base_path = FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{authority or ''}/"
            )
        self._root = base_path.rstrip("/") + uri_path

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._storage.get_file_info(self._root).type == FileType.Directory

    def has_file(self, path: str) -> bool:
        """Return whether a file exists at `path`."""
        return self._storage.get_file_info(self._full(path)).is_file

    def entries(self, path: str = "") -> list[tuple[str, bool]]:
        """Return sorted `(path, is_file)` pairs for a subfolder's direct children; empty if it does not exist."""
        return sorted((name, size is not None) for name, size in self.sizes(path))

    def sizes(self, path: str = "") -> Iterator[tuple[str, int | None]]:
        """Yield `(path, size)` for each direct child of a subfolder. The size is None for directories."""
        for info in self._storage.get_file_info(
            FileSelector(self._full(path), allow_not_found=True)
        ):
            if info.type in (FileType.File, FileType.Directory):
                yield info.path[len(self._root) + 1 :], (
                    info.size if info.is_file else None
                )

    def part_files(self, path: str = "") -> list[str]:
        """Return the non-empty Spark part files in a subfolder, in row order."""
        matches = (_PART_FILE.search(name) for name, size in self.sizes(path) if size)
        return [
            match.string
            for match in sorted(
                filter(None, matches), key=lambda match: (int(match[1]), int(match[2]))
            )
        ]

    def read(self, path: str) -> bytes | None:
        """Return a file's content, or None if it does not exist."""
        try:
            with self.open(path) as file:
                return file.read()
        except OSError:
            if self.has_file(path):
                raise
            return None

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self._storage.open_input_file(self._full(path))

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a file for writing. It is created or replaced only when the `with` block exits."""
        with self._draft(path) as temp_path, self._storage.open_output_stream(
            temp_path, compression=None
        ) as stream:
            yield stream

    def write(self, path: str, content: bytes) -> None:
        """Write a file atomically."""
        with self.create(path) as stream:
            stream.write(content)

    def copy_from(self, source: Folder, source_path: str, path: str) -> None:
        """Copy a file into this folder, using a native copy if both folders are on the same file system."""
        if self._storage.equals(source._storage):
            with self._draft(path) as temp_path:
                self._storage.copy_file(source._full(source_path), temp_path)
        else:
            with source.open(source_path) as reader, self.create(path) as writer:
                shutil.copyfileobj(reader, writer, 8 << 20)

    def take_from(self, staging: Folder, source_path: str, path: str) -> None:
        """Hard-link a staged file into this folder if both are on the same mounted volume, otherwise copy it."""
        if self._storage.type_name == staging._storage.type_name == "local":
            with suppress(OSError), self._draft(path) as temp_path:
                os.link(staging._full(source_path), temp_path)
                return
        self.copy_from(staging, source_path, path)

    @contextmanager
    def _draft(self, path: str) -> Iterator[str]:
        target = self._full(path)
        if self._storage.type_name not in ("local", "hdfs"):
            # Object stores expose an object only once it is complete, so no temporary file is needed.
            yield target
            return
        parent = posixpath.dirname(target)
        self._storage.create_dir(parent)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        try:
            yield temp_path
            self._storage.move(temp_path, target)
        finally:
            with suppress(OSError):
                self._storage.delete_file(temp_path)

    def _full(self, path: str) -> str:
        if not is_safe_relative_path(path):
            raise ValueError(f"{path!r} leads out of {self.uri}")
        return posixpath.normpath(f"{self._root}/{path}")


def is_safe_relative_path(path: str) -> bool:
    """Return whether a relative path is free of `..` segments that could allow path traversal."""
    return ".." not in path.split("/")


@contextmanager
def staging_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder for staging files, in its own `scratch_scope`."""
    with scratch_scope(spark):
        yield Folder(spark, new_scratch_folder(spark, "staging"))


def list_files(
    spark: SparkSession, folder: Folder, recursive: bool = True
) -> DataFrame:
    """Return the `file_path` and `length` of every file in a folder, including subfolders if `recursive`.

    The tree is listed breadth-first, one folder at a time, so no single task has to list an entire subtree.
    """
    if not folder.exists():
        raise FileNotFoundError(f"No such folder: {folder.uri}")
    level_df = local_table(spark, [("",)], "file_path string")
    file_dfs = []
    is_file = F.col("length").isNotNull()
    while True:
        entries_df = materialize(
            flat_map_rows(level_df, folder.sizes, "file_path string, length bigint")
        )
        file_dfs.append(entries_df.where(is_file))
        subfolders_df = entries_df.where(~is_file).select("file_path")
        if not (recursive and (num_subfolders := subfolders_df.count())):
            return union_by_name(file_dfs)
        level_df = subfolders_df.repartition(
            estimate_task_count(spark, num_subfolders, _FOLDERS_PER_TASK)
        )


def read_files(listing_df: DataFrame, folder: Folder) -> DataFrame:
    """Read each `file_path` into a binary `content` column, which is null if the file does not exist."""
    path_index = listing_df.columns.index("file_path")

    def read_content(*row: object) -> Iterator[tuple]:
        yield *row, (
            folder.read(row[path_index])
            if is_safe_relative_path(row[path_index])
            else None
        )

    return flat_map_rows(
        listing_df,
        read_content,
        StructType([*listing_df.schema, StructField("content", BinaryType())]),
    )


def write_files(
    files_df: DataFrame, folder: Folder, path_column: str = "file_path"
) -> DataFrame:
    """Write each row's non-null binary `content` to its path, and return all rows without that column."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in arrow_batches_to_rows(
                [batch.select([path_column, "content"])]
            ):
                if content is not None:
                    folder.write(path, content)
            yield batch.drop_columns("content")

    return materialize(
        files_df.mapInArrow(write_partition, files_df.drop("content").schema)
    )


def copy_files(
    spark: SparkSession,
    source: Folder,
    target: Folder,
    paths: Sequence[tuple[str, str]],
) -> None:
    """Copy each `(source path, target path)` pair byte for byte."""
    if paths:
        foreach_row(
            local_table(spark, paths, "source string, target string"),
            partial(target.copy_from, source),
        )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each row's values and flatten the results. Intended for rows that each represent a file."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_arrow_batches(
            (result for row in arrow_batches_to_rows(batches) for result in func(*row)),
            output_schema,
        )

    return df.mapInArrow(map_partition, output_schema)


def foreach_row(df: DataFrame, func: Callable[..., None]) -> None:
    """Call `func` with each row's values on the executors, blocking until all tasks finish."""
    flat_map_rows(df, lambda *row: func(*row) or (), "done boolean").write.format(
        "noop"
    ).mode("append").save()


def arrow_batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as Python tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_arrow_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to Arrow batches, flushing on row count or string and binary size to keep them small."""
    arrow_schema = to_arrow_schema(schema)
    buffer = []
    buffer_size = 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if buffer_size >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
