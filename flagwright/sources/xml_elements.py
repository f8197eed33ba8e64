"""Flatten XML documents into a DataFrame with one row per element.

Spark's XML reader requires a schema and loses the order of siblings with different tags, so documents are parsed
one at a time on the executors with the standard library. External entities are never fetched.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import islice
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

LINES_PER_PAGE = 50

# Each opening tag, line of text and closing tag occupies one line of the outline.
# `seq` is the 0-based line number within the document, and `row` is the 0-based line number within the page.
ELEMENT_FIELDS = pa.schema(
    {
        "error": pa.string(),
        "open_seq": pa.int32(),
        "first_page": pa.int32(),
        "open_row": pa.int32(),
        "depth": pa.int32(),
        "parent_seq": pa.int32(),
        "sibling_no": pa.int32(),
        "tag": pa.string(),
        "path": pa.string(),
        "text": pa.string(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "has_later_text": pa.bool_(),
        "descendants": pa.int32(),
        "close_seq": pa.int32(),
        "last_page": pa.int32(),
        "close_row": pa.int32(),
    }
)
MISSING_FILE_ERROR = "the file does not exist"

_ROWS_PER_BATCH = 20_000
_DECLARED_ENCODING = re.compile(rb"<\?xml[^>]*?encoding\s*=\s*[\"']([\w.-]+)")


def read_elements(
    documents: DataFrame,
    fields: Sequence[str],
    tag_filter: Sequence[Collection[str]] = (),
) -> DataFrame:
    """Explode each document's binary `content` into one row per element, with `error` and the requested `fields`.

    Other columns are repeated on every row. A missing or malformed document yields a single row with `error`
    set and null `fields`. `text` is the text before an element's first child, stripped of surrounding whitespace.

    `tag_filter` lists the local names to keep at each depth, starting at the root. Documents are still parsed in
    full, then processed as if they contained no other elements.
    """
    schema = pa.schema(ELEMENT_FIELDS.field(name) for name in ["error", *fields])
    positions = [1 + ELEMENT_FIELDS.get_field_index(name) for name in schema.names]

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                row
                for doc_index, content in enumerate(batch["content"])
                for row in _parse_document_rows(
                    doc_index, content.as_py(), "path" in fields, tag_filter
                )
            )
            while columns := list(zip(*islice(rows, _ROWS_PER_BATCH))):
                result = batch.drop_columns("content").take(pa.array(columns[0]))
                for field, position in zip(schema, positions):
                    result = result.append_column(
                        field, pa.array(columns[position], field.type)
                    )
                yield result

    return documents.mapInArrow(
        flatten,
        StructType([*documents.drop("content").schema, *from_arrow_schema(schema)]),
    )


def _parse_document_rows(
    doc_index: int,
    content: bytes | None,
    with_paths: bool,
    tags: Sequence[Collection[str]],
) -> Iterator[tuple]:
    error = MISSING_FILE_ERROR
    if content is not None:
        try:
            root = _parse(content)
            return (
                _walk_elements(doc_index, root, with_paths)
                if not tags or _prune([root], tags)
                else iter(())
            )
        except (ParseError, ValueError, LookupError) as exc:
            error = str(exc)
    return iter([(doc_index, error) + (None,) * (len(ELEMENT_FIELDS) - 1)])


def _parse(content: bytes) -> Element:
    if content.startswith((codecs.BOM_UTF32_LE, codecs.BOM_UTF32_BE)):
        return fromstring(content.decode("utf-32"))
    try:
        return fromstring(content)
    except ValueError:
        # UTF-8 and UTF-16 are the only multi-byte encodings that the parser supports natively.
        encoding_match = _DECLARED_ENCODING.match(content)
        if not encoding_match:
            raise
        return fromstring(content.decode(encoding_match[1].decode()))


def _prune(
    siblings: Iterable[Element], tags: Sequence[Collection[str]]
) -> list[Element]:
    """Return the siblings whose local name is in `tags[0]`, pruning their descendants in place with `tags[1:]`."""
    matches = [
        element
        for element in siblings
        if tags and element.tag.rpartition("}")[2] in tags[0]
    ]
    for parent in filter(len, matches):
        parent[:] = _prune(parent, tags[1:])
    return matches


def _walk_elements(doc_index: int, root: Element, with_paths: bool) -> Iterator[tuple]:
    """Traverse the tree iteratively, one tag per step, and yield a row for each element in post-order.

    Each row is `doc_index` followed by the `ELEMENT_FIELDS` in order. The fields known at the opening tag
    are kept on the `ancestors` stack while the element's children are visited.
    """
    seq = page_start = visited_count = 0
    page, sibling_no, element = 1, 1, root
    ancestors, parent_seq, path = [], None, ""
    while True:
        # Page breaks occur only before a tag, so long text can overflow the page.
        if seq - page_start >= LINES_PER_PAGE:
            page, page_start = page + 1, seq
        if element is not None:
            text = (element.text or "").strip()
            path = f"{path}/{element.tag}" if with_paths else None
            has_later_text = len(element) > 0 and any(
                c.tail and not c.tail.isspace() for c in element
            )
            position_fields = (
                doc_index,
                None,
                seq,
                page,
                seq - page_start,
                len(ancestors),
                parent_seq,
                sibling_no,
            )
            open_fields = (
                *position_fields,
                element.tag,
                path,
                text,
                element.items(),
                has_later_text,
            )
            visited_count += 1
            ancestors.append(
                (enumerate(element, start=1), seq, path, visited_count, open_fields)
            )
            seq += 1 + len(text.splitlines())
        else:
            *_, count_at_open, open_fields = ancestors.pop()
            yield (
                *open_fields,
                visited_count - count_at_open,
                seq,
                page,
                seq - page_start,
            )
            seq += 1
            if not ancestors:
                return
        children, parent_seq, path, _, _ = ancestors[-1]
        sibling_no, element = next(children, (0, None))
