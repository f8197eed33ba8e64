"""Read and write XLSX workbooks.

Spark serializes each record to row XML. A lightweight writer then streams a workbook's rows into the
ZIP archive, along with the static parts that the format requires.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from itertools import groupby
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from flagwright.functions.times import seconds_between

MAX_SHEET_ROWS = 1_048_575
MAX_CELL_CHARS = 32_767

# The epoch for spreadsheet serial dates, and the earliest date for which those serial numbers are correct.
_DAY_ZERO = date(1899, 12, 30)
_FIRST_DAY = date(1900, 3, 1)
_SECONDS_PER_DAY = 86_400
# Matches characters that XML forbids or normalizes, and literal text that resembles an `_xHHHH_` escape sequence.
_NEEDS_ESCAPE = r"[\x00-\x08\x0B-\x1F￾￿]|_(?=x[0-9A-Fa-f]{4})"

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

_HEADER, _AMOUNT, _DATE, _TIME = "1234"
_STYLES = f"""<styleSheet xmlns="{_MAIN}">
<numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>
<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
<fonts><font><sz val="11"/><name val="Calibri"/></font><font><b/><sz val="11"/><name val="Calibri"/></font></fonts>
<fills><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>
<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>
<cellXfs><xf/><xf fontId="1" applyFont="1" applyAlignment="1"><alignment horizontal="left"/></xf>
<xf numFmtId="2" applyNumberFormat="1"/><xf numFmtId="164" applyNumberFormat="1"/>
<xf numFmtId="165" applyNumberFormat="1"/></cellXfs></styleSheet>"""


class Sheet(NamedTuple):
    """A worksheet's name and column names."""

    name: str
    columns: Sequence[str]


def encode_sheet_row(record: Column, schema: StructType) -> Column:
    """Encode a struct as row XML with typed cells, truncating text to the cell limit. A null struct yields null."""
    cells = (
        F.coalesce(_encode_cell(record[field.name], field.dataType), F.lit("<c/>"))
        for field in schema
    )
    return F.when(record.isNotNull(), F.concat(F.lit("<row>"), *cells, F.lit("</row>")))


def find_overlong_values(record: Column, schema: StructType) -> Column:
    """Return the `column` name and full `value` of each string that `encode_sheet_row` truncates."""
    names = [field.name for field in schema if isinstance(field.dataType, StringType)]
    values = F.array(
        *(
            F.struct(F.lit(name).alias("column"), record[name].alias("value"))
            for name in names
        )
    )
    typed_values = values.cast("array<struct<column:string, value:string>>")
    return F.filter(
        typed_values, lambda entry: F.length(entry["value"]) > MAX_CELL_CHARS
    )


def write_workbook(
    file: BinaryIO,
    sheets: Sequence[Sheet],
    rows: Iterable[tuple[int, str]],
    is_huge: bool,
) -> None:
    """Write a workbook with bold, left-aligned headers.

    `rows` must be ordered pairs of a 1-based sheet number and row XML from `encode_sheet_row`.
    `is_huge` enables ZIP64, which supports sheets over 2 GB but cannot be read by older applications.
    """
    sheet_ids = range(1, len(sheets) + 1)
    parts = {"styles.xml": "styles"} | {
        f"worksheets/sheet{sheet_id}.xml": "worksheet" for sheet_id in sheet_ids
    }
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for part, part_type in {"workbook.xml": "sheet.main", **parts}.items()
    )
    tabs_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in zip(sheet_ids, _sanitize_sheet_names(sheets))
    )
    static_parts = {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types"><Default Extension="rels" '
        f'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides}</Types>',
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_RELATIONS}"><sheets>{tabs_xml}</sheets></workbook>',
        "xl/styles.xml": _STYLES,
    }
    rows_by_sheet = groupby(rows, lambda row: row[0])
    next_sheet_id, sheet_rows = next(rows_by_sheet, (None, ()))
    with ZipFile(file, "w", ZIP_DEFLATED) as archive:
        for name, content in static_parts.items():
            archive.writestr(name, content)
        for sheet_id, sheet in zip(sheet_ids, sheets):
            header = "".join(
                f'<c s="{_HEADER}" t="inlineStr"><is><t>{escape(n)}</t></is></c>'
                for n in sheet.columns
            )
            with archive.open(
                f"xl/worksheets/sheet{sheet_id}.xml", "w", force_zip64=is_huge
            ) as part:
                part.write(
                    f'<worksheet xmlns="{_MAIN}"><sheetData><row>{header}</row>'.encode()
                )
                if next_sheet_id == sheet_id:
                    part.writelines(xml.encode() for _, xml in sheet_rows)
                    next_sheet_id, sheet_rows = next(rows_by_sheet, (None, ()))
                part.write(b"</sheetData></worksheet>")


def read_workbook(file: BinaryIO) -> Iterator[tuple[int, bool, list[str]]]:
    """Yield the sheet number, header flag and cell display values of each row written by `write_workbook`."""
    with ZipFile(file) as archive:
        for sheet_id in range(
            1, 1 + len(fromstring(archive.read("xl/workbook.xml")).find("{*}sheets"))
        ):
            with archive.open(f"xl/worksheets/sheet{sheet_id}.xml") as part:
                rows = (
                    element
                    for _, element in iterparse(part)
                    if element.tag == f"{{{_MAIN}}}row"
                )
                for row_index, row in enumerate(rows):
                    yield sheet_id, row_index == 0, [_decode_cell(cell) for cell in row]
                    row.clear()


def _encode_cell(value: Column, data_type: DataType) -> Column:
    def encode_number(number: Column, attributes: str = "") -> Column:
        return F.concat(
            F.lit(f"<c{attributes}><v>"), number.cast("string"), F.lit("</v></c>")
        )

    text = _escape_text(F.left(value.cast("string"), F.lit(MAX_CELL_CHARS)))
    text_cell = F.concat(
        F.lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        text,
        F.lit("</t></is></c>"),
    )
    if isinstance(data_type, BooleanType):
        return encode_number(value.cast("int"), ' t="b"')
    if isinstance(data_type, (FloatType, DoubleType)):
        return F.when(F.abs(value) < float("inf"), encode_number(value)).otherwise(
            text_cell
        )
    if isinstance(data_type, NumericType):
        return encode_number(
            value, f' s="{_AMOUNT}"' if getattr(data_type, "scale", 0) == 2 else ""
        )
    if isinstance(data_type, DateType):
        days = F.datediff(value, F.lit(_DAY_ZERO))
        return F.when(
            value >= _FIRST_DAY, encode_number(days, f' s="{_DATE}"')
        ).otherwise(text_cell)
    if isinstance(data_type, TimestampNTZType):
        days = (
            seconds_between(F.lit(_DAY_ZERO).cast(data_type), value) / _SECONDS_PER_DAY
        )
        return F.when(
            value.cast("date") >= _FIRST_DAY, encode_number(days, f' s="{_TIME}"')
        ).otherwise(text_cell)
    return text_cell


def _escape_text(text: Column) -> Column:
    def escape_segment(segment: Column, index: Column) -> Column:
        escaped = F.format_string(
            "_x%04X_%s", F.ascii(segment), F.substr(segment, F.lit(2))
        )
        return F.when(index == 0, segment).otherwise(escaped)

    # Split before each character to escape. The prepended space ensures the first segment never starts with one.
    segments = F.split(F.concat(F.lit(" "), text), f"(?={_NEEDS_ESCAPE})")
    escaped = F.substr(
        F.array_join(F.transform(segments, escape_segment), ""), F.lit(2)
    )
    text = F.when(text.rlike(_NEEDS_ESCAPE), escaped).otherwise(text)
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _decode_cell(cell: Element) -> str:
    text = "".join(cell.itertext())
    if cell.get("s") == _DATE:
        return str(_DAY_ZERO + timedelta(int(text)))
    if cell.get("s") == _TIME:
        return str(
            datetime.combine(_DAY_ZERO, time())
            + timedelta(seconds=round(float(text) * _SECONDS_PER_DAY))
        )
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _sanitize_sheet_names(sheets: Sequence[Sheet]) -> list[str]:
    """Return valid sheet names: unique, at most 31 characters long, and free of forbidden characters."""
    names = [
        re.sub(r"[\[\]:*?/\\\x00-\x1F]", " ", sheet.name)[:31].strip("'")
        for sheet in sheets
    ]
    if all(names) and len({name.lower() for name in names}) == len(names):
        return names
    return [
        f"{sheet_id} {name}"[:31].rstrip("'")
        for sheet_id, name in enumerate(names, start=1)
    ]


def _build_relationships_xml(targets: dict[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{index}" Type="{_RELATIONS}/{relationship_type}" Target="{target}"/>'
        for index, (target, relationship_type) in enumerate(targets.items())
    )
    return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{relationships}</Relationships>'
