"""Tests for XML outlines and the tables and PDFs derived from them."""

import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import groupby, pairwise
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from flagwright.operators import outlines, xml_structure
from flagwright.plans import xml_intake
from flagwright.queries import files as file_queries
from tests.plain_outline import render_outline_lines, parse, lay_out_lines
from tests.support import assert_rows_equal, data_dir, records, make_table, write_tree

SCALE_FACTOR = "sf0.01"


def make_documents(spark, *contents):
    rows = [
        (n, f"{n}.xml", text.encode() if isinstance(text, str) else text)
        for n, text in enumerate(contents)
    ]
    return make_table(spark, "xml_files", "doc_id file_path content", rows)


@pytest.fixture(scope="module")
def samples():
    """Return the well-formed sample documents, each with its parsed `root` element."""
    parsed = (
        SimpleNamespace(**vars(row), root=parse(row.content))
        for row in records(SCALE_FACTOR, "xml_files")
    )
    return [document for document in parsed if document.root is not None]


def test_outline_drops_attributes_and_tail_text(spark):
    outline_df = outlines.build_outline(
        make_documents(
            spark,
            '<r id="1"> h<!-- c -->i <a/>tail<b>x\n\n y&#13;&#10;z\u2028w</b></r>',
        )
    )
    assert outline_df.orderBy("seq").select("kind", "line", "x", "y").collect() == [
        ("open", "<r>", 50, 742),
        ("text", "hi", 70, 728),
        ("open", "<a>", 70, 714),
        ("close", "</a>", 70, 700),
        ("open", "<b>", 70, 686),
        ("text", "x", 90, 672),
        ("text", "", 90, 658),
        ("text", " y", 90, 644),
        ("text", "z", 90, 630),
        ("text", "w", 90, 616),
        ("close", "</b>", 70, 602),
        ("close", "</r>", 50, 588),
    ]


def test_pages_break_only_before_tags(spark):
    long_text = "\n".join(["line"] * 60)
    contents = (
        f"<r>{'<a/>' * 24}</r>",
        f"<r>{'<a/>' * 25}</r>",
        f"<r>{long_text}</r>",
        "<a>" * 5000 + "</a>" * 5000,
    )
    manifest_df = outlines.export_manifest(make_documents(spark, *contents))
    assert_rows_equal(
        manifest_df.select(
            "doc_id", "line_count", "page_count", "max_depth", "overrun_lines"
        ),
        [
            (0, 50, 1, 1, 0),
            (1, 52, 2, 1, 0),
            (2, 62, 2, 1, 11),
            (3, 10_000, 200, 4999, 0),
        ],
    )


def test_documents_are_decoded_with_declared_encoding(spark):
    words = {
        "UTF-8": "größe",
        "UTF-16": "größe",
        "ISO-8859-1": "größe",
        "UTF-32": "größe",
        "Shift_JIS": "確認",
    }
    contents = (
        f'<?xml version="1.0" encoding="{encoding}"?><r>{word}</r>'.encode(encoding)
        for encoding, word in words.items()
    )
    text_lines_df = outlines.build_outline(make_documents(spark, *contents)).filter(
        "kind = 'text'"
    )
    assert_rows_equal(text_lines_df.select("doc_id", "line"), enumerate(words.values()))


def test_malicious_and_malformed_documents_are_quarantined(spark, tmp_path):
    # Synthetic inputs: an external entity (XXE), a billion laughs payload, and several kinds of malformed XML.
    xxe_payload = f'<!DOCTYPE r [<!ENTITY x SYSTEM "file://{__file__}">]><r>&x;</r>'
    entities = "".join(f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(10))
    xml_bomb = f'<!DOCTYPE r [<!ENTITY e0 "ha">{entities}]><r>&e10;</r>'
    malformed = [
        "",
        "<r><a></r>",
        "<r/><r/>",
        b"<r>\xff</r>",
        '<?xml version="1.0" encoding="none"?><r/>',
    ]
    result = xml_intake.validate_documents(
        make_documents(spark, None, xxe_payload, xml_bomb, *malformed), str(tmp_path)
    )
    assert Counter(row.outcome for row in result.table.read().collect()) == {
        "missing": 1,
        "malformed": 7,
    }
    assert (
        result.table.read()
        .filter(
            "coalesce(line_count, page_count, max_depth, overrun_lines) IS NOT NULL"
        )
        .isEmpty()
    )
    assert result.quarantine.read().filter("error != ''").count() == 8


def test_outline_matches_reference(spark, samples):
    outline_df = outlines.build_outline(
        spark.read.parquet(f"{data_dir(SCALE_FACTOR)}/xml_files.parquet").select(
            "doc_id", "content"
        )
    )
    assert_rows_equal(outline_df, lay_out_lines(samples))


def test_manifest_matches_reference(spark, samples):
    expected = []
    for doc_id, group in groupby(lay_out_lines(samples), key=lambda line: line[0]):
        _, _, depths, _, _, _, pages, y_coords = zip(*group)
        expected.append(
            (
                doc_id,
                len(depths),
                max(pages),
                max(depths),
                sum(y < 50 for y in y_coords),
            )
        )
    manifest_df = file_queries.xml_export_manifest(spark, data_dir(SCALE_FACTOR))
    assert manifest_df.count() == len(records(SCALE_FACTOR, "xml_files"))
    assert_rows_equal(
        manifest_df.filter("outcome = 'ok'").drop("outcome", "output_path"), expected
    )


def test_element_index_matches_reference(spark, samples):
    expected = []
    stack = []
    child_counts = Counter()
    element_count = 0
    for doc_id, seq, _, kind, line, _, page, _ in lay_out_lines(samples):
        if kind == "open":
            parent = stack[-1][0] if stack else None
            child_counts[doc_id, parent] += 1
            element_count += 1
            stack.append(
                (seq, parent, child_counts[doc_id, parent], page, element_count)
            )
        elif kind == "close":
            start, parent, sibling_no, first_page, count_at_open = stack.pop()
            expected.append(
                (
                    doc_id,
                    start,
                    seq,
                    parent,
                    sibling_no,
                    line[2:-1],
                    element_count - count_at_open,
                    first_page,
                    page,
                )
            )
    assert_rows_equal(
        file_queries.xml_element_index(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_path_profile_matches_reference(spark, samples):
    rows_by_path = defaultdict(list)
    stack = [(document.doc_id, "", document.root) for document in samples]
    while stack:
        doc_id, parent_path, element = stack.pop()
        path, tail_text = f"{parent_path}/{element.tag}", "".join(
            child.tail or "" for child in element
        )
        rows_by_path[path].append(
            (
                doc_id,
                bool((element.text or "").strip()),
                bool(tail_text.strip()),
                bool(element.attrib),
            )
        )
        stack += [(doc_id, path, child) for child in element]
    columns = {path: list(zip(*rows)) for path, rows in rows_by_path.items()}
    expected = [
        (path, len(ids), len(set(ids)), *map(sum, flags))
        for path, (ids, *flags) in columns.items()
    ]
    assert_rows_equal(
        file_queries.xml_path_profile(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_duplicate_outlines_match_reference(spark, samples):
    groups = defaultdict(list)
    for document in sorted(samples, key=lambda document: document.doc_id):
        groups[tuple(render_outline_lines(document.root))].append(document)
    expected = [
        (
            document.doc_id,
            group[0].doc_id,
            len(group),
            document.content == group[0].content,
        )
        for group in groups.values()
        if len(group) > 1
        for document in group
    ]
    assert_rows_equal(
        file_queries.xml_duplicate_outlines(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_duplicate_detection_respects_element_order_and_ignores_formatting(spark):
    contents = [
        '<r xmlns="u"><a/><b/></r>',
        '<n:r xmlns:n="u" id="1">\n <n:a/> <n:b/></n:r>',
        '<r xmlns="u"><b/><a/></r>',
    ]
    duplicates_df = outlines.find_duplicate_outlines(
        make_documents(spark, *contents, contents[0], "", "")
    )
    assert_rows_equal(
        duplicates_df, [(0, 0, 3, True), (1, 0, 3, False), (3, 0, 3, True)]
    )


def test_revision_diff_matches_reference(spark, samples):
    jobs = defaultdict(dict)
    for document in samples:
        if match := re.fullmatch(
            r"exports/([^/]+)/rev_(0|[1-9]\d*)\.xml", document.file_path
        ):
            jobs[match[1]][int(match[2])] = Counter(render_outline_lines(document.root))
    expected = [
        (job, new, *line, old, counts[old][line], counts[new][line])
        for job, counts in jobs.items()
        for old, new in pairwise(sorted(counts))
        for line in counts[old] | counts[new]
        if counts[old][line] != counts[new][line]
    ]
    assert_rows_equal(
        file_queries.xml_revision_diff(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_case_extract_matches_reference(spark, samples):
    def get_field(element, name):
        return (element.findtext(f"{{*}}{name}") or "").strip() or None

    def parse_to_utc(text):
        try:
            local_time = datetime.strptime(text or "", "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None
        return (
            local_time.replace(tzinfo=ZoneInfo("America/Los_Angeles"))
            .astimezone(timezone.utc)
            .replace(tzinfo=None)
        )

    expected = [
        (
            document.doc_id,
            case_no,
            get_field(document.root, "vendor"),
            *(get_field(case, name) for name in ("caseId", "patientId", "status")),
            parse_to_utc(get_field(case, "statusTime")),
        )
        for document in samples
        if document.root.tag.rpartition("}")[2] == "caseMessage"
        for case_no, case in enumerate(document.root.findall("{*}case"), start=1)
    ]
    assert_rows_equal(
        file_queries.xml_case_extract(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_fields_are_read_from_first_matching_direct_child(spark, tmp_path):
    message = """
        <caseMessage>
          <case><forms><status>DEEP</status></forms><caseId> </caseId><caseId>second</caseId></case>
          <other><caseId>no</caseId><case/></other>
          <case><status> OPEN <why/>later</status></case>
          <vendor>v</vendor><vendor>w</vendor>
        </caseMessage>"""
    result = xml_intake.load_case_messages(
        make_documents(spark, message, "<x><vendor/><case/><case/></x>"), str(tmp_path)
    )
    assert_rows_equal(
        result.table.read(),
        [(0, 1, "v", None, None, None, None), (0, 2, "v", None, None, "OPEN", None)],
    )
    assert (
        xml_structure.build_element_index(make_documents(spark, message)).count() == 14
    )


def test_folder_ingestion_loads_or_quarantines_every_xml_file(spark, tmp_path):
    files = {
        "a.xml": "<a/>",
        "sub/deep/_b c.XML": "<b/>",
        "empty.xml": "",
        "notes.txt": "<no/>",
    }
    input_dir = write_tree(tmp_path / "in", files)
    outline_table, quarantine = xml_intake.store_folder_outlines(
        spark, input_dir, str(tmp_path / "out")
    )
    assert_rows_equal(
        outline_table.read().filter("seq = 0").select("file_path", "line"),
        [("a.xml", "<a>"), ("sub/deep/_b c.XML", "<b>")],
    )
    assert_rows_equal(
        quarantine.read().select("file_path", "outcome"), [("empty.xml", "malformed")]
    )

    listing_df = make_documents(spark, None).select("doc_id", "file_path")
    _, quarantine = xml_intake.store_folder_outlines(
        spark, input_dir, str(tmp_path / "out"), listing_df
    )
    assert_rows_equal(
        quarantine.read().select("file_path", "outcome"), [("0.xml", "missing")]
    )


def test_large_subfolder_is_listed_in_parallel(spark, tmp_path):
    file_paths = [
        f"only/{day}/{number}.xml" for day in range(40) for number in range(5)
    ]
    listing_df = xml_intake.find_documents(
        spark, write_tree(tmp_path, dict.fromkeys(file_paths, "<a/>"))
    )
    assert_rows_equal(listing_df.select("file_path"), zip(file_paths))
    assert (
        max(
            pq.read_metadata(path.removeprefix("file://")).num_rows
            for path in listing_df.inputFiles()
        )
        <= 50
    )


def test_job_steps_match_reference(spark, samples):
    def get_field(step, name):
        return (step.findtext(f"{{*}}{name}") or "").strip() or None

    matches = (
        (document, re.fullmatch(r"exports/([^/]+)/rev_(\d+)\.xml", document.file_path))
        for document in samples
    )
    exports = [
        (document, match[1], int(match[2])) for document, match in matches if match
    ]
    expected = [
        (
            *(
                document.doc_id,
                step_no,
                job,
                revision,
                revision == max(n for _, other, n in exports if other == job),
            ),
            *(
                get_field(step, "name"),
                get_field(step, "kind"),
                step.get("enabled") != "no",
                get_field(step, "script"),
            ),
            [
                f"{entry.get('name', '')}={entry.get('value', '')}"
                for entry in step.findall("{*}settings/{*}setting")
            ],
        )
        for document, job, revision in exports
        for step_no, step in enumerate(
            document.root.findall("{*}steps/{*}step"), start=1
        )
    ]
    assert expected
    assert_rows_equal(
        file_queries.xml_job_inventory(spark, data_dir(SCALE_FACTOR)), expected
    )


def test_only_direct_steps_are_loaded_and_empty_revision_can_be_current(
    spark, tmp_path
):
    first_revision = """
        <job xmlns="http://example.com/a"><step/><x><steps><step/></steps></x>
          <steps><step enabled="no"><name> </name><name>b</name><settings><setting value="1"/></settings></step></steps>
          <steps><step enabled="No"><script> a\n b </script><setting name="loose"/><step/></step></steps>
        </job>"""
    rows = [
        (n, f"exports/j/rev_{n}.xml", text.encode())
        for n, text in enumerate([first_revision, "<job/>", "<job"], start=1)
    ]
    exports_df = make_table(spark, "xml_files", "doc_id file_path content", rows)
    steps_table, quarantine = xml_intake.load_job_steps(exports_df, str(tmp_path))
    assert_rows_equal(
        steps_table.read().drop("doc_id", "job", "revision", "step_kind"),
        [(1, False, None, False, None, ["=1"]), (2, False, None, True, "a\n b", [])],
    )
    assert_rows_equal(quarantine.read().select("doc_id", "outcome"), [(3, "malformed")])


def extract_pdf_lines(pdf):
    """Resolve a PDF's pages through its xref table and yield `(line, x, page, y)` for each text line."""
    xref = pdf[int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", pdf)[1]) :]
    assert pdf.startswith(b"%PDF-") and xref.startswith(b"xref\n")
    objects = {
        n: pdf[int(offset) :]
        for n, offset in enumerate(re.findall(rb"(\d{10}) 00000 n", xref), start=1)
    }
    assert all(body.startswith(b"%d 0 obj" % n) for n, body in objects.items())

    def resolve_reference(body, key):
        return objects[int(re.search(rb"/%s (\d+) 0 R" % key, body)[1])]

    page_tree = resolve_reference(resolve_reference(xref, b"Root"), b"Pages").partition(
        b"endobj"
    )[0]
    assert b"/MediaBox [0 0 612 792]" in page_tree
    for page_no, page_ref in enumerate(
        re.findall(rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", page_tree)[1]), start=1
    ):
        header, _, stream = resolve_reference(
            objects[int(page_ref)], b"Contents"
        ).partition(b"stream\n")
        page_content = zlib.decompress(
            stream[: int(re.search(rb"/Length (\d+)", header)[1])]
        ).decode("cp1252")
        for x, y, text_ops in re.findall(r"(\d+) (-?\d+) Tm (.*)", page_content):
            runs = re.findall(
                r"\(((?:[^\\()]|\\[\\()])*)\) Tj|/F2 12 Tf <(\w+)> Tj", text_ops
            )
            text = "".join(
                re.sub(r"\\(.)", r"\1", run) + bytes.fromhex(cjk).decode("utf-16be")
                for run, cjk in runs
            )
            if any(cjk for _, cjk in runs):
                assert (
                    bytes.fromhex(
                        re.search(r"/ActualText <(\w+)>", text_ops)[1]
                    ).decode("utf-16")
                    == text
                )
            yield text, int(x), page_no, int(y)


def test_pdfs_are_written_next_to_source_files_and_match_outline(spark, tmp_path):
    long_xml = f"<r>(größe) \\ 5 € “ok”{'<a>x</a>' * 40}</r>"
    files = {
        "long.v2.xml": long_xml,
        "d/same.xml": "<a>(確認)\tя 🙂</a>",
        "d/same.XML": "<b/>",
        "bad.xml": "<",
    }
    input_dir = tmp_path / "in"
    pdf_table, quarantine = xml_intake.render_folder_pdfs(
        spark, write_tree(input_dir, files), str(tmp_path / "out")
    )
    by_source = {row.file_path: row for row in pdf_table.read().collect()}

    expected = [
        line[4:]
        for line in lay_out_lines([SimpleNamespace(doc_id=0, content=long_xml)])
    ]
    assert list(extract_pdf_lines((input_dir / "long.v2.pdf").read_bytes())) == expected
    assert (
        by_source["long.v2.xml"].pages,
        by_source["long.v2.xml"].non_western_chars,
    ) == (3, 0)
    non_western_row = by_source["d/same.xml"]
    assert [
        line[0]
        for line in extract_pdf_lines(
            (input_dir / non_western_row.pdf_path).read_bytes()
        )
    ] == ["<a>", "(確認)\tя 🙂", "</a>"]
    assert non_western_row.non_western_chars == 5
    assert len(list(input_dir.rglob("*.pdf"))) == 3
    assert_rows_equal(quarantine.read().select("file_path"), [("bad.xml",)])
