"""Extract positioned text and rectangles from the bytes of a single PDF file.

`read_plain_pdf` supports the PDF subset used by the archive: a classic cross-reference table, a
flat page tree, one raw or Flate-compressed content stream per page and WinAnsi text. For other
files, pass the jobs a custom `PdfReader`, such as an adapter around a full PDF library.
"""

import re
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple


class TextFragment(NamedTuple):
    """A string drawn on a page, with its start coordinates. `y` increases upwards."""

    x: float
    y: float
    text: str


class Box(NamedTuple):
    """A rectangle drawn on a page."""

    left: float
    bottom: float
    right: float
    top: float


class Page(NamedTuple):
    """The text fragments and rectangles on a page."""

    pieces: Sequence[TextFragment]
    boxes: Sequence[Box]


# A reader returns a file's pages in order, and may raise any exception if parsing fails.
PdfReader = Callable[[bytes], Sequence[Page]]

_NUMBER_PAIR_PATTERN = rb"([-+]?[\d.]++)\s++" * 2
_TEXT_PATTERN = rb"Td\s*\(((?:[^\\()]++|\\.)*+)\)\s*Tj"
_RECTANGLE_PATTERN = _NUMBER_PAIR_PATTERN + rb"re\s+S"
_OTHER_TEXT_PATTERN = rb"T[jJ]\b"
_CONTENT_OPERATOR_RE = re.compile(
    rb"(?<![\w.])%s(?:%s|%s)|%s"
    % (_NUMBER_PAIR_PATTERN, _TEXT_PATTERN, _RECTANGLE_PATTERN, _OTHER_TEXT_PATTERN),
    re.DOTALL,
)
_ESCAPE_RE = re.compile(rb"\\(?:([0-7]{1,3})|(.))", re.DOTALL)
_ESCAPE_SEQUENCES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
}


def read_plain_pdf(body: bytes) -> list[Page]:
    """Parse a PDF in the supported subset and return its pages."""
    if not body.startswith(b"%PDF-") or not body.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF file")
    xref_offset = int(
        _search_required(rb"startxref\s+(\d+)", body[body.rindex(b"startxref") :])
    )
    xref_table, trailer = body[xref_offset:].split(b"trailer", 1)
    objects = _read_objects(body, xref_table)
    catalog = objects[_get_object_reference(b"Root", trailer)]
    page_refs = _search_required(
        rb"/Kids\s*\[([^\]]*)\]", objects[_get_object_reference(b"Pages", catalog)]
    )
    pages = [
        objects[int(number)] for number in re.findall(rb"(\d+)\s+\d+\s+R", page_refs)
    ]
    if any(b"/Kids" in page for page in pages):
        raise ValueError("the page tree is not flat")
    return [
        _parse_page(
            _decode_stream(objects[_get_object_reference(b"Contents", page)])
            if b"/Contents" in page
            else b""
        )
        for page in pages
    ]


def _search_required(pattern: bytes, data: bytes) -> bytes:
    match = re.search(pattern, data)
    if not match:
        raise ValueError(f"nothing matches {pattern!r}")
    return match[1]


def _get_object_reference(key: bytes, dictionary: bytes) -> int:
    """Return the object number referenced by a PDF dictionary entry."""
    return int(_search_required(b"/" + key + rb"\s+(\d+)\s+\d+\s+R", dictionary))


def _read_objects(body: bytes, xref_table: bytes) -> dict[int, bytes]:
    """Return the bytes of each object in the cross-reference table, keyed by object number."""
    offsets = sorted(
        int(offset) for offset in re.findall(rb"(\d{10}) \d{5} n", xref_table)
    )
    objects = (
        body[start:end] for start, end in zip(offsets, [*offsets[1:], len(body)])
    )
    return {int(_search_required(rb"\A(\d+)\s+\d+\s+obj", obj)): obj for obj in objects}


def _decode_stream(stream_object: bytes) -> bytes:
    dictionary, data = re.split(rb"stream\r?\n", stream_object, maxsplit=1)
    length = int(_search_required(rb"/Length\s+(\d+)", dictionary))
    if not data[length:].lstrip().startswith(b"endstream"):
        raise ValueError("a stream does not have its stated length")
    return zlib.decompress(data[:length]) if b"/Filter" in dictionary else data[:length]


def _parse_page(content: bytes) -> Page:
    fragments, boxes = [], []
    for start_x, start_y, text, width, height in _CONTENT_OPERATOR_RE.findall(content):
        if not start_x:
            raise ValueError("text is drawn in a way that this reader would miss")
        x, y = float(start_x), float(start_y)
        if width:
            end_x, end_y = x + float(width), y + float(height)
            boxes.append(
                Box(min(x, end_x), min(y, end_y), max(x, end_x), max(y, end_y))
            )
        else:
            fragments.append(
                TextFragment(
                    x, y, _ESCAPE_RE.sub(_unescape, text).decode("cp1252", "replace")
                )
            )
    return Page(fragments, boxes)


def _unescape(escape: re.Match[bytes]) -> bytes:
    octal, character = escape.groups()
    return (
        bytes([int(octal, 8) % 256])
        if octal
        else _ESCAPE_SEQUENCES.get(character, character)
    )
