"""Incrementally maintain the list of newly flagged cases from a stream of snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagwright.operators.runs import CASE_KEY, RUN_KEY, get_latest_runs, rows_in_runs
from flagwright.scaling import broadcast_if_small, collect_if_small
from flagwright.sources.stored import KeyedTable, StoredTable
from flagwright.streaming.job import StreamJob, build_batch_writer
from flagwright.workspace import materialize


class NewCaseList(KeyedTable):
    """Cases that appear in a vendor's latest run but not in its previous run, with their `flag_rows` counts.

    The underlying table has one row per case and run, partitioned by run date, and `runs` tracks each vendor's two
    latest runs. A merge reads only those runs' partitions, re-evaluates only the incoming cases unless the vendor's
    runs have advanced, and writes only the changed rows, so its cost does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """
            vendor_id string, case_id string, process_datetime timestamp_ntz, flag_rows bigint, is_new boolean,
            run_date date"""
        super().__init__(
            spark,
            path,
            [*CASE_KEY, "process_datetime", "run_date"],
            schema,
            ["run_date"],
        )
        self.runs = StoredTable(
            spark, f"{path}/_runs", "vendor_id string, process_datetime timestamp_ntz"
        )

    def read(self) -> DataFrame:
        """Return the current list of newly flagged cases."""
        return (
            self._on_dates_of(self.runs.read())
            .filter("is_new")
            .drop("is_new", "run_date")
        )

    def merge(self, flags_df: DataFrame, label: str) -> None:
        """Merge snapshot rows, retracting entries invalidated by late-arriving rows or a newer run."""
        run_time = F.col("process_datetime")
        case_key = F.struct(*CASE_KEY)
        batch_counts = materialize(
            rows_in_runs(flags_df)
            .groupBy(*CASE_KEY, run_time)
            .agg(F.count("*").alias("added"))
        )
        stored_runs = self.runs.read()
        runs = materialize(
            get_latest_runs(stored_runs.union(batch_counts.select(*RUN_KEY)))
        )
        advanced = (
            runs.join(stored_runs, RUN_KEY, "left_anti")
            .groupBy("vendor_id")
            .agg(F.lit(True).alias("advanced"))
        )
        batch_keys = batch_counts.select(case_key.alias("touched")).distinct()
        existing_df = (
            self._on_dates_of(stored_runs.join(batch_counts, "vendor_id", "left_semi"))
            .join(broadcast_if_small(advanced), "vendor_id", "left")
            .join(batch_keys, case_key == F.col("touched"), "left")
            .filter(F.col("advanced") | F.col("touched").isNotNull())
        )
        in_previous_run = F.bool_or(run_time == F.col("previous_run")).over(
            Window.partitionBy(*CASE_KEY)
        )
        updates_df = (
            existing_df.unionByName(
                batch_counts.join(runs, RUN_KEY, "left_semi"), allowMissingColumns=True
            )
            .groupBy(*CASE_KEY, run_time)
            .agg(
                F.max("flag_rows").alias("had"),
                F.max("added").alias("added"),
                F.max("is_new").alias("was_new"),
            )
            .join(
                runs.filter(run_time == F.col("latest_run")).drop("process_datetime"),
                "vendor_id",
            )
            .withColumn(
                "is_new",
                (run_time == F.col("latest_run"))
                & (F.col("case_id").isNull() | ~in_previous_run),
            )
            .filter(F.col("added").isNotNull() | (F.col("is_new") != F.col("was_new")))
            .withColumns(
                {
                    "flag_rows": F.zeroifnull("had") + F.zeroifnull("added"),
                    "run_date": run_time.cast("date"),
                }
            )
        )
        self.upsert(updates_df, label)
        self.runs.replace(runs, label)

    def _on_dates_of(self, runs: DataFrame) -> DataFrame:
        """Read the date partitions of these runs, or the whole table if there are too many dates to collect."""
        df = super().read()
        dates = collect_if_small(
            runs.select(F.col("process_datetime").cast("date")).distinct()
        )
        return (
            df
            if dates is None
            else df.filter(F.col("run_date").isin(dates.column(0).to_pylist()))
        )


def newly_flagged(history: DataFrame, output: str) -> StreamJob:
    """Build a job that updates the list of newly flagged cases after each micro-batch of snapshot rows."""
    cases = NewCaseList(history.sparkSession, f"{output}/table")
    writer = build_batch_writer(
        history.select(*CASE_KEY, "process_datetime"), cases.runs, cases.merge
    )
    return StreamJob(output, {"flags": writer}, cases)
