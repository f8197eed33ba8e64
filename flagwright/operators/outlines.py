"""Build and compare printable outlines of XML documents.

An outline lists each element's opening tag, text lines, children and closing tag in depth-first
order. Attributes and tail text (text following a child element) are omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.functions.paths import sibling_path
from flagwright.functions.text import split_lines
from flagwright.operators.ordered import with_preceding
from flagwright.skew import HotKeys, salted_join
from flagwright.sources.xml_elements import (
    LINES_PER_PAGE,
    MISSING_FILE_ERROR,
    read_elements,
)
from flagwright.workspace import materialize

# Letter-size page layout, in points.
PAGE_WIDTH, PAGE_HEIGHT = 612, 792
MARGIN, INDENT, LINE_HEIGHT = 50, 20, 14

LINE_SCHEMA = "doc_id bigint, seq int, depth int, kind string, line string, x int, page int, y int"
UNREADABLE_SCHEMA = "doc_id bigint, file_path string, outcome string, error string"
OUTLINE_FIELDS = (
    "depth",
    "tag",
    "text",
    "open_seq",
    "first_page",
    "open_row",
    "close_seq",
    "last_page",
    "close_row",
)

_REVISION_PATH = r"\Aexports/([^/]+)/rev_(0|[1-9][0-9]*)\.xml\z"


def outline_lines(elements: DataFrame) -> DataFrame:
    """Explode elements read with `OUTLINE_FIELDS` into lines with page coordinates, without a shuffle.

    Unreadable documents keep their row, with `error` set and a null `line`.
    """
    open_tag, close_tag = (
        F.concat(F.lit(bracket), "tag", F.lit(">")) for bracket in ("<", "</")
    )
    element_lines = F.when(
        F.col("error").isNull(),
        F.concat(F.array(close_tag, open_tag), split_lines(F.col("text"))),
    )
    line_offset = F.col("index") - 1
    is_closing = line_offset < 0
    is_text = line_offset > 0
    depth = F.col("depth") + is_text.cast("int")
    page_row = F.when(is_closing, F.col("close_row")).otherwise(
        F.col("open_row") + line_offset
    )
    return elements.select(
        "*", F.posexplode_outer(element_lines).alias("index", "line")
    ).select(
        *elements.drop(*OUTLINE_FIELDS).columns,
        F.when(is_closing, F.col("close_seq"))
        .otherwise(F.col("open_seq") + line_offset)
        .alias("seq"),
        depth.alias("depth"),
        F.when(is_closing, "close")
        .when(is_text, "text")
        .otherwise("open")
        .alias("kind"),
        "line",
        (MARGIN + INDENT * depth).alias("x"),
        F.when(is_closing, F.col("last_page"))
        .otherwise(F.col("first_page"))
        .alias("page"),
        (PAGE_HEIGHT - MARGIN - LINE_HEIGHT * page_row).alias("y"),
    )


def build_outline(documents: DataFrame) -> DataFrame:
    """Return the outline lines of well-formed documents, passing through all columns except `content`."""
    return filter_readable(outline_lines(read_elements(documents, OUTLINE_FIELDS)))


def build_validated_outline(documents: DataFrame) -> DataFrame:
    """Return the outline lines of well-formed documents, plus one `rejection` row per unreadable document."""
    return with_rejection(outline_lines(read_elements(documents, OUTLINE_FIELDS)))


def with_rejection(df: DataFrame) -> DataFrame:
    """Replace `error` with a `rejection` struct of the `find_unreadable` columns, or null if there is no error."""
    rejection = F.when(
        F.col("error").isNotNull(),
        F.struct("doc_id", "file_path", _parse_outcome(), "error"),
    )
    return df.withColumn("rejection", rejection).drop("error")


def with_revision(documents: DataFrame) -> DataFrame:
    """Filter to documents at `exports/<job>/rev_<n>.xml` and extract `job` and `revision` from the path."""
    job, revision = (
        F.regexp_extract("file_path", _REVISION_PATH, group) for group in (1, 2)
    )
    exports = documents.filter(F.col("file_path").startswith("exports/"))
    return exports.withColumns(
        {"job": job, "revision": revision.try_cast("int")}
    ).filter(F.col("revision").isNotNull())


def filter_readable(elements: DataFrame) -> DataFrame:
    """Keep rows from well-formed documents and drop the `error` column."""
    return elements.filter(F.col("error").isNull()).drop("error")


def find_unreadable(df: DataFrame) -> DataFrame:
    """Return documents with a non-null `error`, classified as `missing` or `malformed`."""
    return df.filter(F.col("error").isNotNull()).select(
        "doc_id", "file_path", _parse_outcome(), "error"
    )


def export_manifest(documents: DataFrame) -> DataFrame:
    """Return each document's parse outcome, PDF output path and outline size metrics."""
    text_line_count = F.array_size(split_lines(F.col("text")))
    overrun_lines = F.greatest(
        F.col("open_row") + text_line_count - (LINES_PER_PAGE - 1), F.lit(0)
    )
    fields = ["depth", "text", "open_row", "close_seq", "last_page"]
    metrics = {
        "line_count": F.max("close_seq") + 1,
        "page_count": F.max("last_page"),
        "max_depth": F.max(F.col("depth") + F.least(text_line_count, F.lit(1))),
        "overrun_lines": F.sum(F.when(F.col("error").isNull(), overrun_lines)).cast(
            "int"
        ),
    }
    output_path = sibling_path(F.col("file_path"), ".pdf").alias("output_path")
    return (
        read_elements(documents.select("doc_id", "file_path", "content"), fields)
        .groupBy("doc_id", "file_path", "error")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("doc_id", _parse_outcome(), output_path, *metrics, "file_path", "error")
    )


def page_summary(lines: DataFrame) -> DataFrame:
    """Return one row per document and page with its first line, line counts and lowest y coordinate."""
    return lines.groupBy("doc_id", "page").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("line", "seq").alias("first_line"),
        F.count("*").cast("int").alias("line_count"),
        F.count_if(F.col("kind") == "text").cast("int").alias("text_lines"),
        F.min("y").alias("lowest_y"),
    )


def find_duplicate_outlines(documents: DataFrame) -> DataFrame:
    """Return documents with identical outlines, with the smallest ID in each duplicate group as `keeper_id`.

    Each outline is reduced to a 192-bit digest of its numbered lines in the task that parsed it, so only
    one small row per document is shuffled.
    """
    hashed = documents.select(
        "doc_id", F.unhex(F.sha2("content", 256)).alias("bytes"), "content"
    )
    digest_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "seq", "depth", "kind", "line"))
        for seed in range(3)
    )
    digests = materialize(
        build_outline(hashed)
        .groupBy("doc_id", "bytes")
        .agg(F.array(*digest_parts).alias("outline"))
    )
    duplicate_groups = (
        digests.groupBy("outline")
        .agg(
            F.min(F.struct("doc_id", "bytes")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return salted_join(
        digests, duplicate_groups, HotKeys.find(digests, ["outline"])
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keeper_id"),
        "group_size",
        (F.col("bytes") == F.col("keeper.bytes")).alias("same_bytes"),
    )


def revision_diff(documents: DataFrame) -> DataFrame:
    """Return lines whose count changes between a job's consecutive well-formed `exports/<job>/rev_<n>.xml` files."""
    revisions = with_revision(documents).select(
        "job", F.col("revision").alias("own"), "content"
    )
    line_key = ["depth", "kind", "line"]
    line_counts = materialize(
        build_outline(revisions).groupBy("job", "own", *line_key).count()
    )
    # Every readable revision has exactly one closing line at depth 0.
    readable_revisions = line_counts.filter(
        (F.col("depth") == 0) & (F.col("kind") == "close")
    ).select("job", "own")
    revision_pairs = (
        with_preceding(
            readable_revisions,
            HotKeys.find(readable_revisions, ["job"]),
            ["own"],
            F.col("own"),
        )
        .filter(F.col("preceding").isNotNull())
        .toDF("job", "revision", "previous_revision")
        .withColumn("own", F.explode(F.array("revision", "previous_revision")))
    )
    is_newer_revision = F.col("own") == F.col("revision")
    return (
        line_counts.join(revision_pairs, ["job", "own"])
        .groupBy("job", "revision", *line_key, "previous_revision")
        .agg(
            F.sum(F.when(is_newer_revision, 0).otherwise(F.col("count"))).alias(
                "count_before"
            ),
            F.sum(F.when(is_newer_revision, F.col("count")).otherwise(0)).alias(
                "count_after"
            ),
        )
        .filter(F.col("count_before") != F.col("count_after"))
    )


def _parse_outcome() -> Column:
    error = F.col("error")
    return (
        F.when(error.isNull(), "ok")
        .when(error == MISSING_FILE_ERROR, "missing")
        .otherwise("malformed")
        .alias("outcome")
    )
