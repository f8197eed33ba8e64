"""A table of case status periods across all channels, updated to account for late-arriving reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flagwright.operators.channels import (
    deduplicate_reports,
    build_status_periods,
    filter_valid_reports,
)
from flagwright.operators.runs import CASE_KEY
from flagwright.scaling import prepend_key_hash
from flagwright.session import defaults
from flagwright.skew import HotKeys
from flagwright.sources.stored import COMPACTION_THRESHOLD, KeyedTable, StoredTable
from flagwright.workspace import materialize, scratch_scope

_REPORT_SCHEMA = """
    vendor_id string, case_id string, instant timestamp_ntz, update_id bigint, case_status string, channel string"""
_PERIOD_SCHEMA = """
    vendor_id string, case_id string, period_no int, case_status string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, channel string"""
# Every step writes its result to a table, so its shuffle files are never reused.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class StatusTimeline:
    """Status periods and the deduplicated reports they are built from, one per case and timestamp.

    The reports must be retained because a late-arriving report can split a period built from several of them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.periods = KeyedTable(
            spark, f"{path}/periods", [*CASE_KEY, "period_no"], _PERIOD_SCHEMA
        )
        self.reports = KeyedTable(
            spark, f"{path}/reports", [*CASE_KEY, "instant"], _REPORT_SCHEMA
        )
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            f"{_REPORT_SCHEMA}, origin string, reason string",
            max_commits=COMPACTION_THRESHOLD,
        )

    def merge(self, batch: DataFrame, is_stored: bool = False) -> None:
        """Merge reports from any channel, in any order. Replaying a batch is idempotent, even after an interruption.

        Periods are recomputed for at most as many cases as the batch has new reports, and only changes are written.
        The batch is materialized once to a scratch table unless `is_stored` is true.
        """
        with scratch_scope(self.spark), defaults(self.spark, _SHUFFLE_CLEANUP_SETTINGS):
            batch = batch if is_stored else materialize(batch)
            invalid_reports = batch.filter(F.col("reason").isNotNull())
            rejected, n_rejected = _materialize_and_count(
                invalid_reports.subtract(self.quarantine.read())
            )
            if n_rejected:
                self.quarantine.append(rejected)

            incoming = filter_valid_reports(batch)
            if self.reports.commits() or self.periods.commits():
                self._ensure_periods()
                self._correct(incoming)
            elif not incoming.isEmpty():
                # Every report in the initial load is new, so write directly to the table.
                self.reports.upsert(deduplicate_reports(incoming))
                self._ensure_periods()

    def read(self) -> DataFrame:
        """Return one row per period."""
        return self.periods.read().filter(F.col("case_status").isNotNull())

    def _ensure_periods(self) -> None:
        """Build periods from the stored reports if none exist yet. This also recovers an interrupted initial load."""
        if not self.periods.commits():
            reports = self.reports.read()
            self.periods.upsert(build_status_periods(reports, _find_hot_cases(reports)))

    def _correct(self, incoming: DataFrame) -> None:
        """Merge an incremental batch. Reports are written last so that a retry after a failure still sees them as new."""
        case_hashes, n_cases = _materialize_case_hashes(incoming)
        deduped, n_new_reports = _materialize_and_count(
            deduplicate_reports(self._with_known(incoming, case_hashes)), "not is_known"
        )
        if not n_new_reports:
            return
        new_reports = deduped.filter(~F.col("is_known"))
        hot_cases = _find_hot_cases(deduped)
        if n_new_reports < n_cases:
            # The batch largely repeats earlier ones, so it is worth filtering to the cases with new reports.
            case_hashes, _ = _materialize_case_hashes(new_reports)
            deduped = _filter_by_case_hashes(deduped, case_hashes)
        self.periods.upsert(
            self._changed_periods(build_status_periods(deduped, hot_cases), case_hashes)
        )
        self.reports.upsert(new_reports)

    def _with_known(self, incoming: DataFrame, case_hashes: DataFrame) -> DataFrame:
        """Union the incoming reports with all stored reports for `case_hashes`, marking the stored ones `is_known`."""
        # Superseded versions need no filtering: deduplication ranks them below the current version again.
        existing = _filter_by_case_hashes(
            self.reports.versions().drop("commit"), case_hashes
        )
        return incoming.withColumn("is_known", F.lit(False)).unionByName(
            existing.withColumn("is_known", F.lit(True))
        )

    def _changed_periods(self, periods: DataFrame, case_hashes: DataFrame) -> DataFrame:
        """Return the recomputed `periods` for `case_hashes` that differ from the stored ones.

        A period number freed by merging adjacent periods is returned as a tombstone with a null status.
        """
        keys = self.periods.keys
        period = F.when(
            F.col("case_status").isNotNull(),
            F.struct("case_status", "valid_from", "valid_to", "channel"),
        )
        before = F.max_by(period, "commit")
        after = F.max(F.when(F.col("commit").isNull(), period))
        return (
            periods.unionByName(
                _filter_by_case_hashes(self.periods.versions(), case_hashes),
                allowMissingColumns=True,
            )
            # Each key has few rows, so partial aggregation before the shuffle would only add a second sort.
            .repartition(*keys)
            .groupBy(*prepend_key_hash(keys))
            .agg(before.alias("before"), after.alias("after"))
            .filter(~F.col("after").eqNullSafe(F.col("before")))
            .select(*keys, "after.*")
        )


def _materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` to a scratch table and count those matching `condition` during the write."""
    observation = Observation()
    return (
        materialize(
            rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
        ),
        observation.get["rows"],
    )


def _find_hot_cases(reports: DataFrame) -> HotKeys:
    """Find hot case keys from a 1% sample of a table holding the output of `deduplicate_reports`.

    The rows are hash-partitioned by case and timestamp, so each file is a representative sample and only every
    100th file needs to be read.
    """
    sample = reports.filter(F.col("_metadata.file_name").rlike(r"^part-\d*00-"))
    return HotKeys.find(
        sample, CASE_KEY, sample_share=min(len(reports.inputFiles()) / 100, 1.0)
    )


def _materialize_case_hashes(reports: DataFrame) -> tuple[DataFrame, int]:
    return _materialize_and_count(
        reports.select(F.xxhash64(*CASE_KEY).alias("case_hash")).distinct()
    )


def _filter_by_case_hashes(rows: DataFrame, case_hashes: DataFrame) -> DataFrame:
    """Keep rows whose case hash is in `case_hashes`. A hash collision only causes a harmless recomputation."""
    return rows.join(
        case_hashes, F.xxhash64(*CASE_KEY) == F.col("case_hash"), "left_semi"
    )
