"""Recursive reference implementation of the XML outline, used to validate the Spark jobs."""

from xml.etree import ElementTree


def parse(content):
    """Return the root element, or None if the document is missing or malformed."""
    try:
        return ElementTree.fromstring(content or b"")
    except ElementTree.ParseError:
        return None


def render_outline_lines(element, depth=0):
    """Return `(depth, kind, line)` for each outline line of an element and its descendants."""
    lines = [(depth, "open", f"<{element.tag}>")]
    lines += [
        (depth + 1, "text", line) for line in (element.text or "").strip().splitlines()
    ]
    for child in element:
        lines += render_outline_lines(child, depth + 1)
    return [*lines, (depth, "close", f"</{element.tag}>")]


def lay_out_lines(documents):
    """Yield `(doc_id, seq, depth, kind, line, x, page, y)` for each outline line of the well-formed documents."""
    for document in documents:
        if (root := parse(document.content)) is None:
            continue
        pages = [[]]
        for seq, line in enumerate(render_outline_lines(root)):
            if len(pages[-1]) >= 50 and line[1] != "text":
                pages.append([])
            pages[-1].append((seq, *line))
        for page_no, page in enumerate(pages, start=1):
            for line_index, line in enumerate(page):
                yield document.doc_id, *line, 50 + 20 * line[
                    1
                ], page_no, 742 - 14 * line_index
