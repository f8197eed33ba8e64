"""Normalize and reconcile case statuses from three channels: the update feed, CSV deliveries and XML messages.

Each channel is mapped to a common *report* schema: a case key, an `instant`, a trimmed and uppercased `case_status`,
and the `channel`. Reports missing any of these get a rejection `reason` and are excluded. Among reports with the same
case, instant and channel, the highest `update_id` takes precedence, or the greatest status if there are no IDs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.text import normalize_id
from flagwright.operators.deliveries import DELIVERY_COLUMNS
from flagwright.operators.ordered import with_preceding
from flagwright.operators.runs import CASE_KEY
from flagwright.operators.typed_times import with_parsed_timestamps
from flagwright.operators.xml_structure import (
    CASE_MESSAGE_FIELDS,
    CASE_MESSAGE_NAMES,
    extract_message_cases,
)
from flagwright.scaling import prepend_key_hash
from flagwright.skew import HotKeys
from flagwright.sources.xml_elements import read_elements
from flagwright.workspace import materialize

CHANNELS = ("feed", "csv", "xml")


def feed_reports(updates: DataFrame) -> DataFrame:
    """Extract status reports from the update feed."""
    return _normalize_reports(
        with_parsed_timestamps(updates, "status_time_text"),
        "feed",
        F.col("update_id"),
        F.col("update_id"),
    )


def parse_csv_reports(records: DataFrame) -> DataFrame:
    """Parse status reports from CSV delivery records.

    Columns are resolved by name if the header has all required columns, and by position otherwise.
    """
    required_cols = (*CASE_KEY, "case_status", "status_time")
    has_required_cols = F.size(F.array_except(F.lit(list(required_cols)), "names")) == 0
    file_fault = F.col("fault") if "fault" in records.columns else F.lit(None)
    named_records = records.filter(
        F.col("cells").isNotNull() | file_fault.isNotNull()
    ).withColumn(
        "names",
        F.when(has_required_cols, F.col("names")).otherwise(
            F.lit(list(DELIVERY_COLUMNS))
        ),
    )
    cells = {
        name: F.get("cells", F.array_position("names", name).cast("int") - 1)
        for name in required_cols
    }
    fault = F.coalesce(file_fault, F.when(F.size("cells") != F.size("names"), "ragged"))
    return _normalize_reports(
        with_parsed_timestamps(named_records.withColumns(cells), "status_time"),
        "csv",
        F.col("file_path"),
        fault=fault,
    )


def xml_reports(documents: DataFrame) -> DataFrame:
    """Extract status reports from the XML documents that are case messages."""
    files = documents.select("doc_id", "file_path", "content")
    cases = extract_message_cases(
        read_elements(files, CASE_MESSAGE_FIELDS, CASE_MESSAGE_NAMES)
    )
    fault = F.when(F.col("error").isNotNull(), "unreadable")
    return _normalize_reports(
        cases.withColumnRenamed("status_utc", "instant"),
        "xml",
        F.col("file_path"),
        fault=fault,
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have no rejection `reason`."""
    return reports.filter(F.col("reason").isNull()).drop("origin", "reason")


def find_status_conflicts(reports: DataFrame) -> DataFrame:
    """Return the cases whose latest status differs between channels, along with the most recently updated channel."""
    channel = F.col("channel")
    report = F.struct("instant", "update_id", "case_status")
    latest_statuses = {
        f"{name}_status": F.max(F.when(channel == name, report))["case_status"]
        for name in CHANNELS
    }
    return (
        filter_valid_reports(reports)
        .groupBy(*CASE_KEY)
        .agg(
            *(status.alias(column) for column, status in latest_statuses.items()),
            F.max_by(channel, F.struct("instant", _channel_precedence())).alias(
                "newest_source"
            ),
            F.max("instant").alias("newest_utc"),
        )
        .filter(
            F.array_min(F.array(*latest_statuses))
            != F.array_max(F.array(*latest_statuses))
        )
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports to one per case and instant, preferring the feed, then CSV, then XML.

    Extra columns are preserved and act as the final tiebreaker: the duplicate with the greatest values is kept.
    """
    key_cols = [*CASE_KEY, "instant"]
    tiebreak_cols = ["update_id", "case_status", "channel"]
    top_report = F.max(
        F.struct(
            _channel_precedence(),
            *tiebreak_cols,
            *reports.drop(*key_cols, *tiebreak_cols).columns,
        )
    ).alias("best")
    return (
        reports.groupBy(*prepend_key_hash(key_cols))
        .agg(top_report)
        .select(*key_cols, "best.*")
        .drop("precedence")
    )


def build_status_periods(
    deduped_reports: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Collapse each case's consecutive same-status reports into numbered periods, each valid until the next starts.

    Expects the output of `deduplicate_reports`. Non-skewed cases need one shuffle and one sort. Cases in `hot_keys`,
    which are detected automatically if not provided, are distributed across many tasks.
    """
    events = deduped_reports.select(
        *CASE_KEY, F.col("instant").alias("valid_from"), "case_status", "channel"
    )
    hot_keys = hot_keys or HotKeys.find(events, CASE_KEY)
    # Store the hash as a column so that both window operations share one sort, with the hash as its leading key.
    case_window = Window.partitionBy("case_hash", *CASE_KEY).orderBy("valid_from")
    periods = (
        events.filter(~hot_keys.holds_row())
        .withColumn("case_hash", F.xxhash64(*CASE_KEY))
        .withColumn("preceding", F.lag("case_status").over(case_window))
        .filter(_is_period_start())
        .withColumns(
            {
                "period_no": F.row_number().over(case_window),
                "valid_to": F.lead("valid_from").over(case_window),
            }
        )
        .select(
            *CASE_KEY, "period_no", "case_status", "valid_from", "valid_to", "channel"
        )
    )
    return (
        periods.unionByName(
            _build_skewed_periods(events.filter(hot_keys.holds_row()), hot_keys)
        )
        if hot_keys.shares
        else periods
    )


def _is_period_start() -> Column:
    return ~F.col("preceding").eqNullSafe(F.col("case_status"))


def _build_skewed_periods(events: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Number periods within each month and add a cumulative offset, so no task processes all of a case's periods."""
    period_starts = with_preceding(
        events, hot_keys, ["valid_from"], F.col("case_status")
    ).filter(_is_period_start())
    period_starts = materialize(
        period_starts.withColumn(
            "month", F.trunc(F.col("valid_from").cast("date"), "month")
        )
    )

    case_window = Window.partitionBy(*CASE_KEY).orderBy("month")
    case_month_window = Window.partitionBy(*CASE_KEY, "month").orderBy("valid_from")
    monthly_stats = (
        period_starts.groupBy(*CASE_KEY, "month")
        .agg(F.count("*").alias("periods"), F.min("valid_from").alias("first"))
        .withColumn("earlier", F.sum("periods").over(case_window) - F.col("periods"))
        .withColumn("next_first", F.lead("first").over(case_window))
    )
    return period_starts.join(monthly_stats, [*CASE_KEY, "month"]).select(
        *CASE_KEY,
        (F.col("earlier") + F.row_number().over(case_month_window))
        .cast("int")
        .alias("period_no"),
        "case_status",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(case_month_window), "next_first").alias(
            "valid_to"
        ),
        "channel",
    )


def _normalize_reports(
    df: DataFrame,
    channel: str,
    origin: Column,
    update_id: Column | None = None,
    fault: Column | None = None,
) -> DataFrame:
    status = normalize_id(F.col("case_status"))
    validation_error = (
        F.when(
            normalize_id(F.col("vendor_id")).isNull()
            | normalize_id(F.col("case_id")).isNull(),
            "no_case",
        )
        .when(status.isNull(), "no_status")
        .when(F.col("instant").isNull(), "bad_time")
    )
    return df.select(
        *CASE_KEY,
        "instant",
        F.lit(update_id).cast("bigint").alias("update_id"),
        status.alias("case_status"),
        F.lit(channel).alias("channel"),
        origin.cast("string").alias("origin"),
        F.coalesce(F.lit(fault), validation_error).alias("reason"),
    )


def _channel_precedence() -> Column:
    return (-F.array_position(F.lit(list(CHANNELS)), F.col("channel"))).alias(
        "precedence"
    )
