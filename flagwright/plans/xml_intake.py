"""Jobs that process a collection of XML files. Missing or malformed files are recorded without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwright.functions.paths import sibling_path
from flagwright.operators import outlines, xml_structure
from flagwright.operators.pdf import render_pdfs
from flagwright.plans.outputs import Loaded, store_load, store_screened
from flagwright.scaling import estimate_task_count
from flagwright.sources.files import Folder, list_files, read_files, write_files
from flagwright.sources.xml_elements import read_elements
from flagwright.workspace import materialize

_FILES_PER_TASK = 2000


def find_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list `*.xml` files (case-insensitive), each with a `doc_id` hashed from its path."""
    files = list_files(spark, Folder(spark, folder)).filter(
        F.col("file_path").ilike("%.xml")
    )
    return files.select(F.xxhash64("file_path").alias("doc_id"), "file_path")


def store_folder_outlines(
    spark: SparkSession, folder: str, output: str, listing: DataFrame | None = None
) -> Loaded:
    """Write the outline lines of the XML files in a folder tree to a table.

    `listing` specifies the expected files by `doc_id` and relative `file_path`. By default, the folder is scanned.
    """
    documents = _read_documents(
        find_documents(spark, folder) if listing is None else listing, folder
    )
    return store_screened(outlines.build_validated_outline(documents), output)


def render_folder_pdfs(
    spark: SparkSession, folder: str, output: str, listing: DataFrame | None = None
) -> Loaded:
    """Write a letter-size outline PDF next to each well-formed XML file, and record the PDFs in a table.

    Each PDF is named after its document, with the extension replaced by `.pdf`. If that path collides with
    another PDF or a listed file, `.<doc_id>.pdf` is appended to the full file name instead.
    """
    listing = (find_documents(spark, folder) if listing is None else listing).select(
        "doc_id", "file_path"
    )
    targets = _with_pdf_paths(listing)
    lines = outlines.outline_lines(
        read_elements(_read_documents(targets, folder), outlines.OUTLINE_FIELDS)
    )
    pdfs = render_pdfs(lines, [*targets.columns, "error"]).withColumn(
        "pdf_bytes", F.length("content")
    )
    written = write_files(pdfs, Folder(spark, folder), "pdf_path")
    return store_load(
        outlines.filter_readable(written), outlines.find_unreadable(written), output
    )


def validate_documents(documents: DataFrame, output: str) -> Loaded:
    """Write the export manifest for `documents`, and quarantine unreadable documents with their error."""
    manifest = materialize(outlines.export_manifest(documents))
    return store_load(
        manifest.drop("file_path", "error"), outlines.find_unreadable(manifest), output
    )


def load_case_messages(documents: DataFrame, output: str) -> Loaded:
    """Extract cases from the case messages in `documents` and write them to a table."""
    elements = read_elements(
        documents.select("doc_id", "file_path", "content"),
        xml_structure.CASE_MESSAGE_FIELDS,
    )
    return store_screened(
        outlines.with_rejection(xml_structure.extract_message_cases(elements)).drop(
            "file_path"
        ),
        output,
    )


def load_job_steps(documents: DataFrame, output: str) -> Loaded:
    """Extract steps from the exported job definitions in `documents` and write them to a table."""
    exports = outlines.with_revision(documents.select("doc_id", "file_path", "content"))
    elements = materialize(
        xml_structure.filter_step_elements(
            read_elements(exports, xml_structure.JOB_STEP_FIELDS)
        )
    )
    return store_load(
        xml_structure.extract_job_steps(elements),
        outlines.find_unreadable(elements),
        output,
    )


def _read_documents(listing: DataFrame, folder: str) -> DataFrame:
    spark = listing.sparkSession
    n_partitions = estimate_task_count(spark, listing.count(), _FILES_PER_TASK)
    return read_files(
        listing.repartition(n_partitions, "doc_id"), Folder(spark, folder)
    )


def _with_pdf_paths(listing: DataFrame) -> DataFrame:
    candidates = listing.withColumn(
        "pdf_path", sibling_path(F.col("file_path"), ".pdf")
    )
    source_path = F.concat(
        F.when(F.col("file_path").contains("/"), "").otherwise("./"), "file_path"
    )
    collisions = (
        candidates.select(F.explode(F.array("pdf_path", source_path)).alias("pdf_path"))
        .groupBy("pdf_path")
        .count()
        .filter(F.col("count") > 1)
    )
    unique_path = F.when(
        F.col("count").isNotNull(), F.format_string("%s.%d.pdf", source_path, "doc_id")
    )
    pdf_path = F.coalesce(unique_path, "pdf_path").alias("pdf_path")
    return candidates.join(collisions, "pdf_path", "left").select(
        "doc_id", "file_path", pdf_path
    )
