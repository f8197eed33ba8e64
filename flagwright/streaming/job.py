"""Shared utilities for streaming jobs.

No job sets a watermark, because late-arriving rows must never be dropped. Each micro-batch is committed
with its own label, so writes are idempotent when Spark replays a batch after a restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flagwright.session import batched_listing, defaults
from flagwright.sources.stored import StoredTable
from flagwright.workspace import scratch_scope

BatchWriter = Callable[[DataFrame, str], None]

# State is never evicted, so use RocksDB to let it grow beyond the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. Its tables and checkpoints are stored under `output` and must be kept together."""

    output: str
    writers: Mapping[str, DataStreamWriter]
    table: StoredTable
    quarantine: StoredTable | None = None

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries or resume from checkpoints. `trigger` is passed to Spark and defaults to one minute."""
        with defaults(self.table.spark, _STATE_SETTINGS):
            return [
                writer.trigger(**(trigger or {"processingTime": "1 minute"}))
                .option("checkpointLocation", f"{self.output}/checkpoints/{name}")
                .start()
                for name, writer in self.writers.items()
            ]

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""
        return self.table.read()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the result."""
        with batched_listing(self.table.spark):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.read()


def build_batch_writer(
    stream: DataFrame, table: StoredTable, write_batch: BatchWriter
) -> DataStreamWriter:
    """Build a writer that calls `write_batch(batch_df, label)` for each micro-batch not yet committed to `table`.

    `batch_df` holds the new or updated rows. As its last step, `write_batch` must commit to `table` with that label.
    """

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.holds(label):
            # A replayed batch must still be evaluated so that Spark commits its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                write_batch(batch_df, label)

    return stream.writeStream.outputMode("update").foreachBatch(write_once)


def build_trigger_writers(
    spark: SparkSession, callback: Callable[[], None]
) -> dict[str, DataStreamWriter]:
    """Build the writers for a job that calls `callback` once per trigger and tracks its own progress.

    The rate source only acts as a timer. It has no progress to recover, so it uses a fresh checkpoint location.
    """

    def on_trigger(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            callback()

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return {
        f"clock-{uuid.uuid4().hex}": rate_stream.writeStream.foreachBatch(on_trigger)
    }


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily duplicated row
    does not cause skew. A row is new as long as all of its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
