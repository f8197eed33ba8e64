"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from flagwright.functions.times import INDIA, PACIFIC
from flagwright.operators import channels
from flagwright.operators.vendors import route_results
from flagwright.plans import (
    backfill,
    count_history,
    csv_intake,
    database_extract,
    flag_history,
    time_intake,
    xml_intake,
)
from flagwright.plans.outputs import Loaded, store
from flagwright.plans.reports import (
    ReportRun,
    configured_paths,
    conventional_paths,
    publish_reports,
)
from flagwright.plans.status_timeline import StatusTimeline
from flagwright.plans.weekly_cycle import WeeklyCycle
from flagwright.plans.workbooks import WorkbookRun, publish_workbooks
from flagwright.queries import (
    files,
    flags,
    logs,
    predictions,
    reports,
    results,
    updates,
)
from flagwright.scaling import salted_sort
from flagwright.session import build_session
from flagwright.sources.csv_folder import CsvFolder, write_csv
from flagwright.sources.database import database_tables
from flagwright.sources.reports import ReportStore
from flagwright.sources.settings import Settings
from flagwright.sources.stored import StoredTable
from flagwright.sources.tables import TableOpener, parquet_tables, read_stream
from flagwright.streaming import files as file_streams
from flagwright.streaming import flags as flag_streams
from flagwright.streaming import results as result_streams
from flagwright.streaming import updates as update_streams
from flagwright.workspace import scratch_scope

log = logging.getLogger(__name__)

FAILED, SOME_REFUSED = 1, 3

QUERIES = {
    name: query
    for module in (reports, results, flags, logs, updates, files, predictions)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job to its builder and the source type of each input directory.
STREAMS = {
    "rule-counts": (result_streams.rule_counts, ["qc_results"]),
    "weekly-counts": (result_streams.weekly_counts, ["qc_results"]),
    "exception-feed": (result_streams.exception_feed, ["qc_results"]),
    "newly-flagged": (flag_streams.newly_flagged, ["flagged_history"]),
    "case-statuses": (update_streams.case_statuses, ["case_updates"]),
    "time-rejects": (update_streams.time_reject_monitor, ["case_updates"]),
    "follow-ups": (update_streams.failure_follow_ups, ["qc_results", "case_updates"]),
    "csv": (file_streams.csv_consolidation, ["csv"]),
    "xml": (file_streams.xml_outlines, ["xml_files"]),
}

_OPTIONS = {
    "--settings": {"required": True, "help": "the JSON settings file"},
    "--tables": {
        "required": True,
        "help": "a folder of <name>.parquet tables, a JDBC URL, or 'catalog'",
    },
    "--history-table": {
        "default": "flagged_history",
        "help": "the name of the flag history among the tables",
    },
    "--env": {"required": True, "help": "the environment, as the settings name it"},
    "--batch": {"required": True, "help": "the batch id"},
    "--vendor": {
        "action": "append",
        "help": "a vendor to include; all configured vendors by default",
    },
    "--bucket": {
        "help": "a URI, absolute path or S3 bucket name, in place of the bucket in the settings"
    },
    "--by-convention": {
        "action": "store_true",
        "help": "use conventional paths instead of configured ones",
    },
    "--resume": {
        "action": "store_true",
        "help": "leave the reports of this batch that are already published",
    },
    "--state": {
        "required": True,
        "help": "the folder of the stored history, logs and registers",
    },
    "--log-database": {
        "help": "the JDBC URL of the count logs; without it they lie in the state folder"
    },
    "--log-tables": {
        "nargs": 2,
        "default": count_history.LOG_NAMES,
        "help": "the rule log and the weekly log there",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "runs before this UTC time are archived",
    },
    "--run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the time of the run, in UTC",
    },
    "--run-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day of the run",
    },
    "--columns": {
        "nargs": "+",
        "help": "the expected columns; those of the first file by default",
    },
    "--column": {"required": True, "help": "the column of typed times"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the moment to measure from; the present by default",
    },
    "--zone": {"default": PACIFIC, "help": "the zone in which the times were typed"},
    "--now-zone": {"default": INDIA, "help": "the zone from which they are seen"},
    "--output": {
        "help": "a new Parquet folder for the result; without it the first rows are shown"
    },
    "--once": {
        "action": "store_true",
        "help": "stop when everything that has arrived is processed",
    },
    "input": {"help": "where the input lies"},
    "output": {"help": "where the output goes"},
    "url": {"help": "the JDBC URL of the database"},
    "table": {"help": "the name of the result table"},
    "bucket": {
        "help": "the URI, absolute path or S3 bucket name under which the reports lie"
    },
    "location": {"help": "a report path or outbound path, relative to the bucket"},
    "position": {"type": int, "help": "the section, counted from 1"},
    "channel": {
        "choices": channels.CHANNELS,
        "help": "a Parquet table of updates or of XML files, or a CSV folder",
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": STREAMS},
    "folders": {
        "nargs": "+",
        "help": "the folder to watch; for follow-ups, that of results and that of updates",
    },
}


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build, store and publish the vendors' QC reports."""
    open_table = _get_table_opener(spark, args.tables)
    run = publish_reports(
        spark,
        args.settings,
        open_table,
        open_table(args.history_table),
        args.env,
        args.batch,
        vendor_ids=args.vendor,
        store=ReportStore.named(spark, args.bucket) if args.bucket else None,
        paths=conventional_paths if args.by_convention else configured_paths,
        resume=args.resume,
    )
    return _print_run_summary(run)


def workbooks(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build, store and publish the vendors' QC reports as spreadsheet workbooks."""
    open_table = _get_table_opener(spark, args.tables)
    report_store = ReportStore.named(spark, args.bucket) if args.bucket else None
    history = open_table(args.history_table)
    run = publish_workbooks(
        spark,
        args.settings,
        open_table,
        history,
        args.env,
        args.batch,
        vendor_ids=args.vendor,
        store=report_store,
    )
    return _print_run_summary(run, ".xlsx")


def weekly_cycle(spark: SparkSession, args: argparse.Namespace) -> int:
    """Snapshot the failures, log the counts and publish the reports. Idempotent."""
    cycle = WeeklyCycle(
        args.settings,
        _get_table_opener(spark, args.tables),
        flag_history.history_table(spark, f"{args.state}/history"),
        _open_count_logs(spark, args),
        ReportStore.named(spark, args.bucket) if args.bucket else None,
    )
    return _print_run_summary(cycle.run(args.env, args.batch, args.run_time))


def backfill_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill reports for every batch in a result table and publish the latest for each vendor."""
    report_store = ReportStore.named(spark, args.bucket)
    backfill.publish_batches(
        report_store,
        backfill.store_batch_reports(spark.read.parquet(args.input), report_store),
    )


def export_section(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one section of a stored report as CSV for use in a spreadsheet."""
    section = ReportStore.named(spark, args.bucket).read_section(
        args.location, args.position
    )
    write_csv(salted_sort(section, ["qc_rule_no"]), args.output)


def record_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one run's counts per rule to both history logs."""
    vendors = Settings.from_file(spark, args.settings).select(args.vendor)
    routed = route_results(spark, vendors, _get_table_opener(spark, args.tables))
    count_history.record_history(
        routed, _open_count_logs(spark, args), args.batch, args.run_day
    )


def recount_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute and overwrite the logged counts for the batches in a result table."""
    rule_log = count_history.CountLogs.at(spark, args.state).rule_log
    count_history.recount_batches(spark.read.parquet(args.input), rule_log)


def extract_failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the failed rows from a database table."""
    database_extract.extract_failures(spark, args.url, args.table, args.output)


def load_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw flag snapshots and save them as the history table."""
    _print_load_summary(
        flag_history.load_history(
            spark.read.parquet(args.input), f"{args.state}/history"
        )
    )


def archive_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old runs from the history table to its archive, and compact the rest."""
    history, archive = (
        flag_history.history_table(spark, f"{args.state}/{name}")
        for name in ("history", "archive")
    )
    flag_history.archive_old_runs(history, archive, args.cutoff)


def merge_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of flag history into the register of all cases ever flagged."""
    flag_history.FlagRegister(spark, f"{args.state}/register").merge(
        spark.read.parquet(args.input)
    )


def consolidate_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Union a directory of CSV files by column position."""
    _, rejects = csv_intake.consolidate_csv(
        spark, args.input, args.output, args.columns
    )
    print(f"{rejects.read().count()} records set aside in {rejects.path}")


def load_statuses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a directory of incoming CSV files into the current case status table."""
    statuses = csv_intake.StatusTable(spark, f"{args.state}/statuses")
    statuses.load_deliveries(args.input)
    _print_load_summary(Loaded(statuses.table, statuses.quarantine))


def merge_timeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge status updates from one channel into the case status timeline table."""
    if args.channel == "csv":
        status_reports = channels.parse_csv_reports(CsvFolder(spark, args.input).read())
    else:
        parse_reports = (
            channels.feed_reports if args.channel == "feed" else channels.xml_reports
        )
        status_reports = parse_reports(spark.read.parquet(args.input))
    StatusTimeline(spark, f"{args.state}/timeline").merge(status_reports)


def age_times(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and store the age of each manually entered timestamp in a Parquet table."""
    df = spark.read.parquet(args.input)
    quarantine = StoredTable(spark, f"{args.output}/quarantine")
    ages_df = time_intake.compute_timestamp_ages(
        df, args.column, quarantine.path, args.now, args.zone, args.now_zone
    )
    _print_load_summary(Loaded(store(ages_df, f"{args.output}/table"), quarantine))


def outline_xml(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the outline lines of the XML files in a directory tree."""
    _print_load_summary(
        xml_intake.store_folder_outlines(spark, args.input, args.output)
    )


def render_pdfs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Render a PDF outline next to each XML file in a directory tree."""
    _print_load_summary(xml_intake.render_folder_pdfs(spark, args.input, args.output))


def load_job_steps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract and store job steps from a Parquet table of exported XML job definitions."""
    _print_load_summary(
        xml_intake.load_job_steps(spark.read.parquet(args.input), args.output)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a directory of input tables."""
    result = QUERIES[args.query](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    build_job, source_types = STREAMS[args.stream]
    if len(args.folders) != len(source_types):
        raise ValueError(
            f"{args.stream} needs one folder for each of: {', '.join(source_types)}"
        )
    inputs = [
        (
            CsvFolder(spark, folder)
            if source_type == "csv"
            else read_stream(spark, folder, source_type)
        )
        for folder, source_type in zip(args.folders, source_types)
    ]
    job = build_job(*inputs, args.output)
    if args.once:
        job.catch_up()
    else:
        job.start()
        spark.streams.awaitAnyTermination()


_COMMANDS: dict[Callable, str] = {
    report: "--settings --tables --history-table --env --batch --vendor --bucket --by-convention --resume",
    workbooks: "--settings --tables --history-table --env --batch --vendor --bucket",
    weekly_cycle: "--settings --tables --state --env --batch --run-time --bucket --log-database --log-tables",
    backfill_reports: "input bucket",
    export_section: "bucket location position output",
    record_history: "--settings --tables --state --batch --run-day --vendor --log-database --log-tables",
    recount_batches: "input --state",
    extract_failures: "url table output",
    load_history: "input --state",
    archive_history: "--state --cutoff",
    merge_register: "input --state",
    consolidate_csv: "input output --columns",
    load_statuses: "input --state",
    merge_timeline: "channel input --state",
    age_times: "input output --column --now --zone --now-zone",
    outline_xml: "input output",
    render_pdfs: "input output",
    load_job_steps: "input output",
    query: "query input --output",
    stream: "stream folders output --once",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code: 0 on success, 1 for invalid input, or 3 if any vendor was rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = spark or build_session(args.master)
    try:
        with scratch_scope(spark):
            return args.command(spark, args) or 0
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flagwright", description="Quality-control reporting on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave unset under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _get_table_opener(spark: SparkSession, source: str) -> TableOpener:
    if source == "catalog":
        return spark.table
    return (
        database_tables(spark, source)
        if source.startswith("jdbc:")
        else parquet_tables(spark, source)
    )


def _open_count_logs(
    spark: SparkSession, args: argparse.Namespace
) -> count_history.CountLogs:
    if args.log_database:
        return count_history.CountLogs.in_database(
            spark, args.log_database, args.log_tables
        )
    return count_history.CountLogs.at(spark, args.state)


def _print_run_summary(run: ReportRun | WorkbookRun, extension: str = "") -> int:
    for vendor_id, destination in run.published.items():
        print(
            f"{vendor_id}\t{run.store.bucket.uri}/{destination.outbound_path}{extension}"
        )
    return SOME_REFUSED if run.refused else 0


def _print_load_summary(load_result: Loaded) -> None:
    print(f"{load_result.table.read().count()} rows in {load_result.table.path}")
    print(
        f"{load_result.quarantine.read().count()} rows set aside in {load_result.quarantine.path}"
    )
