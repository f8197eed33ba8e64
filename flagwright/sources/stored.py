"""Parquet tables with atomic commits, on any file system or object store.

Each commit is a regular Spark write to a new, numbered directory under the table path:

    commit=00000001-all/                 full snapshot of the table
    commit=00000011-fold1from00000002/   compaction of the small commits from number 2 onwards
    commit=00000012-add-20250301/        rows appended with the label 20250301
    _superseded/                         overwritten, compacted or incomplete commits

A commit becomes visible once its directory has a `_SUCCESS` marker, so a job that fails midway leaves the
table unchanged. Labels make retries idempotent: a write is skipped if its label is already committed.
Superseded commits are archived under `_superseded`, which Parquet readers ignore, so any tool that reads the
table directory sees the current rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flagwright.scaling import prepend_key_hash
from flagwright.session import defaults
from flagwright.sources import hadoop
from flagwright.sources.tables import empty_table

# Maximum number of commits per compaction level for frequently written tables.
COMPACTION_THRESHOLD = 7

_COMMIT_FOLDER = re.compile(
    r".*/commit=(\d{8})-(all|add|fold(\d+)from(\d{8}))(?:-([^/]+))?"
)


class Commit(NamedTuple):
    """A commit that covers commit numbers `first` through `number`, at compaction level `level`."""

    folder: str
    number: int
    first: int
    level: float
    label: str | None


class StoredTable:
    """A table that supports appends and full overwrites.

    With a `schema`, rows are conformed to it on write and the table can be read before its first commit. With
    `max_commits`, compaction is tiered: once a level exceeds that many commits, they are merged into one at the
    next level. Both the number of directories to read and the write amplification then grow logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        max_commits: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = self._home = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = tuple(partition_by)
        self.max_commits = max_commits

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame is valid until its commits are overwritten or compacted."""
        return self.read_commits(self.commits())

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        quarantine: StoredTable | None = None,
    ) -> None:
        """Append rows, unless `label` has already been committed.

        With a `quarantine`, `df` must have a `rejection` struct column. Where it is not null, its fields are written
        to the quarantine table instead. `df` is evaluated only once, and the quarantine is committed first.
        """
        self._commit(df, "add", label, quarantine)
        while self.max_commits and len(tier := self._newest_tier()) > self.max_commits:
            compacted_df = self.read_commits(tier).hint("rebalance", *self.partition_by)
            self._commit(
                compacted_df, f"fold{tier[0].level + 1}from{tier[0].first:08d}"
            )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        quarantine: StoredTable | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from it. See `append` for the other arguments."""
        self._commit(df, "all", label, quarantine)

    def holds(self, label: str) -> bool:
        """Return whether a commit with this label has ever completed."""
        is_current = any(
            commit.label == label and self._is_complete(commit)
            for commit in self._list()
        )
        return is_current or hadoop.exists(self.spark, self._shelf(label))

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        active: list[Commit] = []
        for commit in reversed(self._list()):
            if (not active or commit.number < active[-1].first) and self._is_complete(
                commit
            ):
                active.append(commit)
        return active[::-1]

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        return self._with_commit(commits).drop("commit")

    def superseded(self) -> list[str]:
        """List superseded commit directories. Their data files may be deleted, but their parents record the labels."""
        return hadoop.glob_paths(self.spark, self._home, "_superseded/*/commit=*")

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        label: str | None = None,
        quarantine: StoredTable | None = None,
    ) -> None:
        if not (label and self.holds(label)):
            number = 1 + max((commit.number for commit in self._list()), default=0)
            commit_dir = f"{self._home}/commit={number:08d}-{kind}" + (
                f"-{quote(label, safe='')}" if label else ""
            )
            if quarantine:
                write_rejected = (
                    quarantine.replace if kind == "all" else quarantine.append
                )
                self._write_split(
                    df,
                    commit_dir,
                    lambda rejected_df: write_rejected(rejected_df, label),
                )
            else:
                self._write(df, commit_dir)
        self._shelve_superseded()

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        df = df.select(*self.schema.names).to(self.schema) if self.schema else df
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*self.partition_by).parquet(commit_dir)

    def _write_split(
        self,
        df: DataFrame,
        commit_dir: str,
        write_rejected: Callable[[DataFrame], None],
    ) -> None:
        """Stage valid and rejected rows as separate partitions in one job, then commit the valid partition."""
        columns = [
            df[field.name].cast(field.dataType)
            for field in self.schema or df.drop("rejection").schema
        ]
        tagged_df = df.select(
            *columns, "rejection", F.col("rejection").isNotNull().alias("rejected")
        )
        staging_dir = f"{self._home}/_incoming-{uuid.uuid4().hex}"
        try:
            with defaults(
                self.spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
            ):
                tagged_df.write.partitionBy("rejected", *self.partition_by).parquet(
                    staging_dir
                )
            staged_df = self.spark.read.schema(tagged_df.schema).parquet(
                hadoop.escape_glob(staging_dir)
            )
            write_rejected(staged_df.filter("rejected").select("rejection.*"))
            if hadoop.exists(self.spark, f"{staging_dir}/rejected=false"):
                hadoop.rename(self.spark, f"{staging_dir}/rejected=false", commit_dir)
                hadoop.touch(self.spark, f"{commit_dir}/_SUCCESS")
            else:
                self._write(df.drop("rejection").limit(0), commit_dir)
        finally:
            file_system, staging_path = hadoop.resolve_path(self.spark, staging_dir)
            file_system.delete(staging_path, True)

    def _shelve_superseded(self) -> None:
        for commit in set(self._list()) - set(self.commits()):
            archive_dir = self._shelf(
                commit.label if self._is_complete(commit) else None
            )
            hadoop.rename(
                self.spark,
                commit.folder,
                f"{archive_dir}/{commit.folder.rpartition('/')[2]}",
            )

    def _shelf(self, label: str | None) -> str:
        return f"{self._home}/_superseded/" + (
            f"label-{quote(label, safe='')}" if label else "other"
        )

    def _list(self) -> list[Commit]:
        commits = []
        for commit_dir in hadoop.glob_paths(self.spark, self._home, "commit=*"):
            if match := _COMMIT_FOLDER.fullmatch(commit_dir):
                number, kind, level, first, label = match.groups()
                first_and_level = (
                    (0, math.inf)
                    if kind == "all"
                    else (int(first or number), int(level or 0))
                )
                commits.append(
                    Commit(
                        commit_dir,
                        int(number),
                        *first_and_level,
                        label and unquote(label),
                    )
                )
        return commits

    def _is_complete(self, commit: Commit) -> bool:
        return hadoop.exists(self.spark, f"{commit.folder}/_SUCCESS")

    def _newest_tier(self) -> list[Commit]:
        commits = self.commits()
        return list(
            takewhile(
                lambda commit: commit.level == commits[-1].level, reversed(commits)
            )
        )[::-1]

    def _with_commit(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            if not self.schema:
                raise FileNotFoundError(f"Nothing is stored at {self.path}")
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self._home)
        commit_dirs = [hadoop.escape_glob(commit.folder) for commit in commits]
        if not self.schema:
            return reader.parquet(*commit_dirs).drop("rejection")
        schema = StructType([*self.schema, StructField("commit", StringType())])
        return reader.schema(schema).parquet(*commit_dirs).select(*schema.names)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest version of each key. Commits are stored under `_versions` to hide them from plain
    Parquet readers, which would also return stale versions. Partition columns must be a subset of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        max_commits: int = COMPACTION_THRESHOLD,
    ) -> None:
        super().__init__(spark, path, schema, partition_by, max_commits)
        self._home = f"{path}/_versions"
        self.keys = tuple(keys)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in `keys_df` with a null-safe match."""
        return self.read_commits(self.commits(), keys_df)

    def read_commits(
        self, commits: Sequence[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key within the given commits."""
        df = self._with_commit(commits)
        if keys_df is not None:
            join_key = F.struct(*self.keys)
            df = df.join(
                keys_df.select(join_key.alias("wanted")),
                join_key == F.col("wanted"),
                "left_semi",
            )
        if len(commits) > 1:
            latest_first = Window.partitionBy(*prepend_key_hash(self.keys)).orderBy(
                F.desc("commit")
            )
            # Each key has few versions, so deduplicating before the shuffle would only add a second sort.
            df = df.repartition(*self.keys)
            df = df.withColumn("commit", F.row_number().over(latest_first)).filter(
                F.col("commit") == 1
            )
        return df.drop("commit")

    def versions(self) -> DataFrame:
        """Return all stored row versions without a shuffle. The highest `commit` per key is the current version."""
        commits = self.commits()
        df = self._with_commit(commits)
        return df if commits else df.withColumn("commit", F.lit(None).cast("string"))

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or update rows. `df` must have at most one row per key."""
        self.append(df, label)
