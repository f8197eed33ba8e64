"""Extract element trees, path profiles, message cases and job steps from XML documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagwright.functions.times import PACIFIC, parse_local_timestamp, to_instant
from flagwright.operators.outlines import filter_readable
from flagwright.skew import HotKeys, salted_join
from flagwright.sources.xml_elements import read_elements

CASE_MESSAGE_FIELDS = ("open_seq", "parent_seq", "depth", "tag", "text")
CASE_MESSAGE_NAMES = (
    ("caseMessage",),
    ("vendor", "case"),
    ("caseId", "patientId", "status", "statusTime"),
)
JOB_STEP_FIELDS = ("open_seq", "path", "text", "attributes")


def build_element_index(documents: DataFrame) -> DataFrame:
    """Build an outline index listing each element with its parent, descendant count and page range."""
    fields = [
        "open_seq",
        "close_seq",
        "parent_seq",
        "sibling_no",
        "tag",
        "descendants",
        "first_page",
        "last_page",
    ]
    return filter_readable(read_elements(documents.select("doc_id", "content"), fields))


def profile_paths(documents: DataFrame) -> DataFrame:
    """Profile each element path: its frequency and counts of the content that an outline shows or omits."""
    fields = ["path", "text", "has_later_text", "attributes"]
    return (
        filter_readable(read_elements(documents.select("doc_id", "content"), fields))
        .groupBy("path")
        .agg(
            F.count("*").alias("elements"),
            F.count_distinct("doc_id").alias("documents"),
            F.count_if(F.col("text") != "").alias("with_text"),
            F.count_if("has_later_text").alias("with_later_text"),
            F.count_if(F.size("attributes") > 0).alias("with_attributes"),
        )
    )


def extract_message_cases(elements: DataFrame) -> DataFrame:
    """Extract one typed row per `case` in each `caseMessage`, from elements read with `CASE_MESSAGE_FIELDS`.

    Tags match in any namespace. Each field comes from the first direct child with that name and is null
    if blank. An unreadable document yields one row with its `error`. Other document columns are passed
    through. Only the elements in `CASE_MESSAGE_NAMES` are used.
    """
    doc_columns = elements.drop(*CASE_MESSAGE_FIELDS).columns
    is_unreadable = F.col("error").isNotNull()
    tag_name = F.substring_index("tag", "}", -1)
    depth = F.col("depth")

    def extract_field(field_depth: int, local_name: str) -> Column:
        position = F.when(
            (depth == field_depth) & (tag_name == local_name), F.col("open_seq")
        )
        return F.nullif(F.min_by("text", position), F.lit(""))

    is_record = ((depth == 0) & (tag_name == "caseMessage")) | (
        (depth == 1) & (tag_name == "case")
    )
    is_field = ((depth == 1) & (tag_name == "vendor")) | (
        (depth == 2) & tag_name.isin(*CASE_MESSAGE_NAMES[2])
    )
    records = (
        elements.filter(is_record | is_field | is_unreadable)
        .groupBy(
            *doc_columns,
            F.when(is_record, F.col("open_seq"))
            .otherwise(F.col("parent_seq"))
            .alias("seq"),
        )
        .agg(
            F.bool_or(is_record).alias("is_record"),
            extract_field(1, "vendor").alias("vendor"),
            extract_field(2, "caseId").alias("case_id"),
            extract_field(2, "patientId").alias("patient_id"),
            extract_field(2, "status").alias("case_status"),
            extract_field(2, "statusTime").alias("status_time"),
        )
        .filter(F.col("is_record") | is_unreadable)
    )
    # The first record of a case message is the root element (seq 0); the rest are its cases.
    doc_window = Window.partitionBy("doc_id").orderBy("seq")
    return (
        records.select(
            *doc_columns,
            (F.row_number().over(doc_window) - 1).alias("case_no"),
            F.first("vendor").over(doc_window).alias("vendor_id"),
            "case_id",
            "patient_id",
            "case_status",
            to_instant(parse_local_timestamp(F.col("status_time")), PACIFIC).alias(
                "status_utc"
            ),
            F.first("seq").over(doc_window).alias("first_seq"),
        )
        .filter(((F.col("first_seq") == 0) & (F.col("case_no") > 0)) | is_unreadable)
        .drop("first_seq")
    )


def filter_step_elements(elements: DataFrame) -> DataFrame:
    """Keep the rows that `extract_job_steps` needs: roots, steps, step fields and errors.

    `elements` must be read with `JOB_STEP_FIELDS`. `part` is the path relative to the root, without namespaces.
    """
    subpath = F.regexp_replace(
        F.regexp_replace("path", r"\{[^}]*\}", ""), r"\A/[^/]*", ""
    )
    paths = [
        "",
        *(
            f"/steps/step{suffix}"
            for suffix in ("", "/name", "/kind", "/script", "/settings/setting")
        ),
    ]
    return (
        elements.withColumn("part", subpath)
        .drop("path")
        .filter(F.col("part").isin(paths) | F.col("error").isNotNull())
    )


def extract_job_steps(elements: DataFrame) -> DataFrame:
    """Extract one row per step of each exported job, from `filter_step_elements` output with `job` and `revision`.

    A step is `enabled` unless that attribute is `no`, and its `settings` are formatted as `name=value`.
    `is_current` marks the job's highest well-formed revision, counting revisions that have no steps.
    """
    subpath = F.col("part")
    attributes = F.col("attributes")

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.min_by(
                "text", F.when(subpath == f"/steps/step/{name}", F.col("open_seq"))
            ),
            F.lit(""),
        )

    is_step = subpath == "/steps/step"
    entry = F.concat_ws(
        "=", *(F.coalesce(attributes[name], F.lit("")) for name in ("name", "value"))
    )
    setting = F.when(
        subpath == "/steps/step/settings/setting",
        F.struct("open_seq", entry.alias("entry")),
    )
    max_revisions = (
        filter_readable(elements)
        .filter(subpath == "")
        .groupBy("job")
        .agg(F.max("revision").alias("newest"))
    )
    steps = (
        filter_readable(elements)
        .filter(subpath != "")
        .withColumn(
            "step_no",
            F.count_if(is_step)
            .over(Window.partitionBy("doc_id").orderBy("open_seq"))
            .cast("int"),
        )
        .groupBy("doc_id", "step_no", "job", "revision")
        .agg(
            extract_field("name").alias("step_name"),
            extract_field("kind").alias("step_kind"),
            (~F.bool_or(is_step & attributes["enabled"].eqNullSafe("no"))).alias(
                "enabled"
            ),
            extract_field("script").alias("script"),
            F.sort_array(F.collect_list(setting))["entry"].alias("settings"),
        )
    )
    joined = salted_join(steps, max_revisions, HotKeys.find(elements, ["job"]))
    is_current = (F.col("revision") == F.col("newest")).alias("is_current")
    return joined.select(*steps.columns[:4], is_current, *steps.columns[4:])
