"""Secrets in texts, also inside encoded parts.

Every text is scanned for credentials.  Parts that look encoded (percent signs,
Unicode escapes, base64, compressed data in base64) are unwrapped into layers
that are scanned and unwrapped again, until nothing new comes out.  What is
found in a layer is reported at the place of the encoded part in the text.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from shiftwise.llm.batches import small
from shiftwise.llm.text import column

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # whole runs, since a match takes all it can
MIN_ASSIGNED, MIN_ACCESS = 12, 18
KINDS = ("assign", "access", "hex")

# Unpacked data is scanned in windows of about this size, each with the end of the one before.
WINDOW_BYTES = 1 << 24
OVERLAP_BYTES = 1 << 20
READ_BYTES = 1 << 16

SPAN_SCHEMA = (
    "doc_id long, spans array<struct<kind: string, start: long, end: long, decoded: boolean>>, unopened long"
)


class Layer(NamedTuple):
    """A decoded text, and the span of the text around it that a span of its own came from."""

    text: str
    place: Callable[[int, int], tuple[int, int]]


def secrets(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every secret in plain sight."""
    if ":" in text or "=" in text:
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= MIN_ASSIGNED:
                yield "assign", match.start(), match.end()
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            if match.end() - match.start() >= MIN_ACCESS:
                yield "access", match.start(), match.end()
    for match in HEX.finditer(text):
        yield "hex", match.start(), match.end()


# Escapes of escapes, such as %2541 or \\u005cu0041, are resolved at once.
PERCENT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
# \u0070, \u{70} and \U00000070 all stand for p.
UNICODE = re.compile(r"\\(?:u005[Cc])*(?:u([0-9A-Fa-f]{4})|u\{0*([0-9A-Fa-f]{1,6})\}|U([0-9A-Fa-f]{8}))")
ESCAPES = re.compile(
    r"(?:%(?:25)*[0-9A-Fa-f]{2})+|(?:\\(?:u005[Cc])*(?:u[0-9A-Fa-f]{4}|u\{0*[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}))+"
)
# Base64 may be wrapped; its line breaks may be escaped and its lines indented.
# Its slashes may be escaped too, as JSON writers do.
LINE_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{LINE_BREAK.pattern}[A-Za-z0-9+/_-]+)*")
SLASHED_RUN = re.compile(rf"(?:[A-Za-z0-9+/_-]|\\/){{16,}}(?:{LINE_BREAK.pattern}(?:[A-Za-z0-9+/_-]|\\/)+)*")
LEFT_OUT = re.compile(rf"{LINE_BREAK.pattern}|\\(?=/)")
URL_SAFE = {ord("-"): "+", ord("_"): "/"}


def _resolved(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex("".join(PERCENT.findall(run))).decode("utf-8", "replace")
    units = []
    for unit, *points in UNICODE.findall(run):
        point = int("".join(points) or "0", 16)
        units.append(bytes.fromhex(unit) or chr(min(point, 0x10FFFF)).encode("utf-16-be", "surrogatepass"))
    return b"".join(units).decode("utf-16-be", "replace")


def _unescaped(text: str) -> Layer | None:
    """The whole text with its escapes resolved, None if it has none; other characters keep their own places."""
    # Part i of the layer begins at firsts[i] and came from spans[i]; every other part is an escape.
    parts, firsts, spans, at, length = [], [], [], 0, 0
    for match in ESCAPES.finditer(text):
        for part, span in ((text[at:match.start()], (at, match.start())), (_resolved(match[0]), match.span())):
            parts.append(part)
            firsts.append(length)
            spans.append(span)
            length += len(part)
        at = match.end()
    if not parts:
        return None
    parts.append(text[at:])
    firsts.append(length)
    spans.append((at, len(text)))

    def place(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(firsts, start) - 1, bisect_right(firsts, end - 1) - 1
        return (
            spans[i][0] if i % 2 else spans[i][0] + start - firsts[i],
            spans[j][1] if j % 2 else spans[j][0] + end - firsts[j],
        )

    return Layer("".join(parts), place)


# How gzip, zlib, bz2 and xz data begin.
PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")


def _members(data: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """What the packed members that follow one another from ``at`` hold, piece by piece, and where each piece ends."""
    while magic := PACKED.match(data, at):
        if magic[0][:1] in b"\x1f\x78":
            unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
        else:
            unpacker = bz2.BZ2Decompressor() if magic[0][:1] == b"B" else lzma.LZMADecompressor()
        rest = b""
        while not unpacker.eof:
            if not rest and getattr(unpacker, "needs_input", True):
                rest = data[at:at + READ_BYTES]
                at += len(rest)
                if not rest:
                    return
            try:
                out = unpacker.decompress(rest, WINDOW_BYTES)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return
            rest = getattr(unpacker, "unconsumed_tail", b"")
            if unpacker.eof:
                at -= len(unpacker.unused_data)
            yield out, at


def _unpacked(data: bytes) -> Iterator[tuple[bytes, int, int, bool]]:
    """Windows of everything packed in ``data``, the span each came from, and whether more follows."""
    at = 0
    while magic := PACKED.search(data, at):
        start = end = magic.start()
        window = b""
        for out, end in _members(data, start):
            if len(window) + len(out) > WINDOW_BYTES + OVERLAP_BYTES:
                yield window, start, end, True
                window = window[-OVERLAP_BYTES:]
            window += out
        if window:
            yield window, start, end, False
        at = max(end, start + 1)


def _readings(data: bytes, place: Callable[[int, int], tuple[int, int]]) -> Iterator[Layer]:
    """The texts that ``data`` may encode.

    Secrets are ASCII, which reads the same in UTF-8, Latin-1 and their like, so
    one reading serves for all of them.
    """
    yield Layer(data.decode("latin-1"), place)
    if b"\0" in data:
        for encoding in ("utf-16-le", "utf-16-be"):
            text = data.decode(encoding, "replace")

            def wide(start: int, end: int, text: str = text) -> tuple[int, int]:
                first = len(text[:start].encode("utf-16-le"))
                return place(first, min(len(data), first + len(text[start:end].encode("utf-16-le"))))

            yield Layer(text, wide)


def _layers(data: bytes, place: Callable[[int, int], tuple[int, int]]) -> Iterator[Layer | None]:
    """The texts that ``data`` may encode and those packed in it; None where a window cuts an encoded part."""
    yield from _readings(data, place)
    for window, first, last, more in _unpacked(data):
        span = place(first, last)
        yield from _readings(window, lambda start, end, span=span: span)
        if more and (run := BASE64_RUN.match(window[-OVERLAP_BYTES:].decode("latin-1"))) and run.end() >= OVERLAP_BYTES:
            yield None


END = object()


def unwrapped(text: str) -> Iterator[Layer | None]:
    """The layers directly inside a text; None for a part that can't be opened whole."""
    if ("%" in text or "\\u" in text or "\\U" in text) and (layer := _unescaped(text)):
        yield layer
    for run in (SLASHED_RUN if "\\/" in text else BASE64_RUN).finditer(text):
        lines, firsts, at, length = [], [], run.start(), 0
        for line_end, next_line in [*(b.span() for b in LEFT_OUT.finditer(text, *run.span())), (run.end(), 0)]:
            lines.append((at, line_end))
            firsts.append(length)
            at, length = next_line, length + line_end - at
        digits = "".join([text[start:end] for start, end in lines]).translate(URL_SAFE)
        # A path or a word may stand right before the payload.  Four digits hold
        # three bytes, so one of four ways to group them fits wherever it begins.
        for skip in range(4):
            group = digits[skip:len(digits) - ((len(digits) - skip) % 4 == 1)]  # one digit alone is no byte

            def place(start: int, end: int, skip: int = skip, lines: list = lines, firsts: list = firsts) -> tuple[int, int]:
                """The lines that hold the digits of some bytes."""
                first, last = skip + start * 4 // 3, skip + (end * 8 - 1) // 6
                return lines[bisect_right(firsts, first) - 1][0], lines[bisect_right(firsts, last) - 1][1]

            yield from _layers(binascii.a2b_base64(group + "=" * (-len(group) % 4)), place)


def scan(text: str) -> tuple[list[tuple[str, int, int, bool]], int]:
    """All secrets as (kind, start, end, decoded), by place, and the number of unopened parts."""
    found = {span: False for span in secrets(text)}
    unopened = 0
    # The layers still to come at each depth, and how places there lead to the text around.
    work = [(unwrapped(text), None)]
    # A layer can come up again at the same place, in itself even for ever.
    seen = set()
    while work:
        layer = next(work[-1][0], END)
        if layer is END:
            work.pop()
            continue
        if layer is None:
            unopened += 1
            continue

        def in_text(start: int, end: int, layer: Layer = layer) -> tuple[int, int]:
            start, end = layer.place(start, end)
            for _, place in reversed(work[1:]):
                start, end = place(start, end)
            return start, end

        if not layer.text:
            continue
        # Texts with the same bytes in memory share a hash, but not their length.
        key = (hash(layer.text), len(layer.text), in_text(0, len(layer.text)))
        if key in seen:
            continue
        seen.add(key)
        for kind, start, end in secrets(layer.text):
            found.setdefault((kind, *in_text(start, end)), True)
        work.append((unwrapped(layer.text), layer.place))
    order = sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    return [(*span, found[span]) for span in order], unopened


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, spans and unopened (encoded parts of over a
    megabyte, inside packed data, that were not opened whole).

    A span has its kind, start and end in code points, and whether it was found
    in a decoded layer.  Null and empty texts have none.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())])
        names = ("kind", "start", "end", "decoded")
        for batch in small(batches):
            results = [scan(text.as_py() or "") for text in batch.column(1)]
            spans = pa.array([[dict(zip(names, s)) for s in found] for found, _ in results], pa.list_(kind))
            unopened = pa.array([n for _, n in results], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), spans, unopened], ["doc_id", "spans", "unopened"])

    return docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).alias("text")).mapInArrow(
        each, SPAN_SCHEMA
    )
