"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from flagwright.session import defaults
from flagwright.sources import hadoop

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPED_SCRATCH_FOLDERS: ContextVar[list[str]] = ContextVar("scratch folders")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under `spark.checkpoint.dir`.

    Only a local session may leave that setting unset; it then gets a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = f"file://{_get_process_temp_dir().name}"
    folder = f"{root.rstrip('/')}/flagwright/{prefix}-{uuid.uuid4().hex}"
    _SCOPED_SCRATCH_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `new_scratch_folder` allocated within this block.

    DataFrames built inside the block may depend on those folders, so they must not be used after it exits.
    """
    scoped_folders: list[str] = []
    token = _SCOPED_SCRATCH_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_FOLDERS.reset(token)
        for folder in scoped_folders:
            file_system, path = hadoop.resolve_path(spark, folder)
            file_system.delete(path, True)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for later joins. The upstream
    shuffle files are never read again, so Spark is configured to clean them up immediately. Pass a `folder`
    from an earlier `new_scratch_folder` call to let the table outlive the `scratch_scope` it is computed in.
    """
    spark = rows.sparkSession
    path = folder or new_scratch_folder(spark, "table")
    with defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="flagwright-", ignore_cleanup_errors=True)
