"""Render outline lines as PDF files.

Spark expressions generate each line's drawing instructions; a small helper wraps a document's pages in the PDF
file structure. Western European text uses 12-point Helvetica, which is available in every viewer. All other text
uses the standard viewer-supplied CJK font, which also covers Cyrillic, Greek and kana. Because that font
lacks some scripts and emoji, lines that use it also embed their original text as `ActualText`, so search,
copy and text extraction return the outline unchanged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagwright.operators.outlines import PAGE_HEIGHT, PAGE_WIDTH
from flagwright.sources.files import rows_to_arrow_batches, arrow_batches_to_rows

# Helvetica uses WinAnsiEncoding: Latin-1 with some control codes replaced by printable characters.
_ENCODING = "cp1252"
_WIN_ANSI_CHARS = rf"\x20-\x7E\xA1-\xAC\xAE-\xFF{bytes(range(0x80, 0xA0)).decode(_ENCODING, 'ignore')}"

_FONTS = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>",
    b"<< /Type /Font /Subtype /Type0 /BaseFont /STSong-Light /Encoding /UniGB-UTF16-H /DescendantFonts [5 0 R] >>",
    b"<< /Type /Font /Subtype /CIDFontType0 /BaseFont /STSong-Light /FontDescriptor 6 0 R"
    b" /CIDSystemInfo << /Registry (Adobe) /Ordering (GB1) /Supplement 4 >> >>",
    b"<< /Type /FontDescriptor /FontName /STSong-Light /Flags 6 /FontBBox [-25 -254 1000 880] /ItalicAngle 0"
    b" /Ascent 880 /Descent -120 /CapHeight 880 /StemV 80 >>",
)


def render_pdfs(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per document, identified by `keys`, with its `pages`, `non_western_chars` and PDF `content`.

    There is no shuffle, so each document's lines must be contiguous within a partition, as they are after parsing.
    An input row with no line produces a row with null `content`.
    """
    non_western_count = F.regexp_count("line", F.lit(f"[^{_WIN_ANSI_CHARS}]"))
    instructions_df = lines.select(
        *keys,
        "page",
        "seq",
        _drawing_instructions().alias("instructions"),
        non_western_count.alias("foreign"),
    )
    pdf_fields = StructType.fromDDL(
        "pages int, non_western_chars bigint, content binary"
    )
    schema = StructType([*lines.select(*keys).schema, *pdf_fields])
    num_keys = len(keys)

    def render_documents(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            doc_lines = sorted(
                row[num_keys:] for row in group if row[num_keys] is not None
            )
            pages = [
                "\n".join(line[2] for line in page)
                for _, page in groupby(doc_lines, lambda line: line[0])
            ]
            yield *key, len(pages), sum(line[3] for line in doc_lines), (
                _build_pdf(pages) if pages else None
            )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_arrow_batches(
            render_documents(arrow_batches_to_rows(batches)), schema
        )

    return instructions_df.mapInArrow(render_batches, schema)


def _drawing_instructions() -> Column:
    """Build the PDF content stream operators that draw `line` at (`x`, `y`)."""

    def draw_helvetica(text: Column) -> Column:
        return F.concat(
            F.lit("("), F.regexp_replace(text, r"[\\()]", r"\\$0"), F.lit(") Tj")
        )

    def draw_text_run(text_run: Column) -> Column:
        cjk_ops = F.concat(
            F.lit("/F2 12 Tf <"),
            F.hex(F.encode(text_run, "UTF-16BE")),
            F.lit("> Tj /F1 12 Tf"),
        )
        return F.when(
            text_run.rlike(rf"\A[{_WIN_ANSI_CHARS}]"), draw_helvetica(text_run)
        ).otherwise(cjk_ops)

    line = F.col("line")
    run_ops = F.transform(
        F.regexp_extract_all(
            line, F.lit(f"[{_WIN_ANSI_CHARS}]++|[^{_WIN_ANSI_CHARS}]++"), 0
        ),
        draw_text_run,
    )
    actual_text_span = F.concat(
        F.lit("/Span << /ActualText <FEFF"),
        F.hex(F.encode(line, "UTF-16BE")),
        F.lit("> >> BDC"),
    )
    mixed_font_ops = F.concat_ws(" ", actual_text_span, run_ops, F.lit("EMC"))
    text_ops = F.when(line.rlike(f"[^{_WIN_ANSI_CHARS}]"), mixed_font_ops).otherwise(
        draw_helvetica(line)
    )
    return F.concat_ws(
        " ",
        F.lit("1 0 0 1"),
        F.col("x").cast("string"),
        F.col("y").cast("string"),
        F.lit("Tm"),
        text_ops,
    )


def _build_pdf(page_streams: Sequence[str]) -> bytes:
    """Serialize a PDF 1.5 file: the catalog, page tree and fonts, followed by each page and its content stream."""
    page_refs = " ".join(
        f"{3 + len(_FONTS) + 2 * index} 0 R" for index in range(len(page_streams))
    )
    page_attrs = f"/MediaBox [0 0 {PAGE_WIDTH} {PAGE_HEIGHT}] /Resources << /Font << /F1 3 0 R /F2 4 0 R >> >>"
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Count {len(page_streams)} /Kids [{page_refs}] {page_attrs} >>".encode(),
        *_FONTS,
    ]
    for page_stream in page_streams:
        compressed = zlib.compress(f"BT /F1 12 Tf\n{page_stream}\nET".encode(_ENCODING))
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d /Filter /FlateDecode >>\nstream\n%s\nendstream"
            % (len(compressed), compressed)
        )

    parts = [b"%PDF-1.5\n%\xe2\xe3\xcf\xd3\n"]
    parts += [
        b"%d 0 obj\n%s\nendobj\n" % numbered_object
        for numbered_object in enumerate(objects, start=1)
    ]
    *offsets, xref_offset = accumulate(map(len, parts))
    xref = b"xref\n0 %d\n0000000000 65535 f \n" % len(parts) + b"".join(
        b"%010d 00000 n \n" % offset for offset in offsets
    )
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        len(parts),
        xref_offset,
    )
    return b"".join([*parts, xref, trailer])
