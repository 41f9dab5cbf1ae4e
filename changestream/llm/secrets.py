"""Secrets in texts, also inside encoded parts.

A worklist starts with the text itself.  Each layer is searched, then what it
holds in URL escapes, Unicode escapes, base64 or compressed base64 is decoded
into further layers, until nothing is left to decode.  A layer equal to one
that it came from is not searched again, which ends cycles.  Finds in decoded
layers are reported at the place in the original text that holds them.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{18,}={0,2}")
#: Further lines of wrapped base64 are padded or have no other words after them.
NEXT_LINE = re.compile(r"""\r?\n[\x20\t]*([A-Za-z0-9+/_-]++(?:==?|(?=[\x20\t]*(?:[\r\n"'<>)\]}]|\Z))))""")
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: Compressed layers are read by so many bytes and searched in pieces of at
#: least PIECE bytes, which end where no secret or encoded part can go on.
READ, PIECE = 1 << 12, 1 << 22
GOES_ON = b"""ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=:%\\"'- \t\r\n"""

Where = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every secret readable as it is."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _unescaped(text: str, escapes: re.Pattern, decode: Callable[[str], str], where: Where) -> Iterator[tuple[str, Where]]:
    """The text with its escapes decoded, and where its characters come from."""
    parts, begins, sources, size, last = [], [], [], 0, 0
    for m in escapes.finditer(text):
        for part, source in ((text[last : m.start()], (last, None)), (decode(m[0]), m.span())):
            begins.append(size)
            sources.append(source)
            parts.append(part)
            size += len(part)
        last = m.end()
    if not parts:
        return
    begins.append(size)
    sources.append((last, None))
    parts.append(text[last:])

    def origin(a: int, b: int) -> tuple[int, int]:
        i, j = bisect_right(begins, a) - 1, bisect_right(begins, b - 1) - 1
        (first, whole), (start, end) = sources[i], sources[j]
        return where(first if whole else first + a - begins[i], end or start + b - begins[j])

    yield "".join(parts), origin


def _inflated(data: bytearray, start: int) -> Iterator[tuple[str, int, bool]]:
    """What is compressed from ``start`` on, in pieces, each with the end of
    the data read for it and whether that is the end of all."""
    stream, parts, size, end = zlib.decompressobj(47), [], 0, start  # 47: zlib or gzip
    try:
        while end < len(data) and not stream.eof:
            part = stream.decompress(data[end : end + READ])
            end = min(end + READ, len(data)) - len(stream.unused_data)
            parts.append(part)
            size += len(part)
            if size >= PIECE and (cut := len(part.rstrip(GOES_ON))):
                parts[-1] = part[:cut]
                yield b"".join(parts).decode("latin-1"), end, False
                parts, size = [part[cut:]], len(part) - cut
    except zlib.error:
        pass
    if size or stream.eof:
        yield b"".join(parts).decode("latin-1"), end, stream.eof


def _base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines (start, end) of every run of base64.  Lines of wrapped base64
    are equally long, but for the last and for a first one after other text."""
    m = BASE64.search(text)
    while m:
        lines, width = [m.span()], m.end() - m.start()
        grows, ends = text[max(m.start() - 1, 0) : m.start()] not in ("", "\n"), m[0][-1] == "="
        while not ends and (line := NEXT_LINE.match(text, lines[-1][1])):
            size = line.end() - line.start(1)
            if size > width and not grows:
                break
            lines.append(line.span(1))
            grows, ends, width = False, size < width or line[1][-1] == "=", size
        yield lines
        m = BASE64.search(text, lines[-1][1])


def _from_base64(text: str, where: Where) -> Iterator[tuple[str, Where]]:
    """Every run of base64 decoded from each of its first four characters, as
    the encoded part may start anywhere in it (after a path, for instance), and
    what is compressed in there.  Bytes become characters one by one: all that
    is searched for is ASCII, whatever the bytes around it are."""
    for lines in _base64_runs(text):
        run = "".join(text[a:b] for a, b in lines).rstrip("=").translate({45: 43, 95: 47})
        begins = [0, *accumulate(b - a for a, b in lines[:-1])]
        for shift in range(4):
            token = run[shift : len(run) - ((len(run) - shift) % 4 == 1)]
            data = bytearray(base64.b64decode(token + "=" * (-len(token) % 4)))

            def origin(a: int, b: int, shift: int = shift, lines: list = lines, begins: list = begins) -> tuple[int, int]:
                first, last = shift + a * 4 // 3, shift + (b - 1) * 4 // 3 + 1
                return where(lines[bisect_right(begins, first) - 1][0], lines[bisect_right(begins, last) - 1][1])

            start = 0
            while m := COMPRESSED.search(data, start):
                start = m.start() + 1
                for layer, end, whole in _inflated(data, m.start()):
                    yield layer, lambda a, b, place=origin(m.start(), end): place
                    if whole:  # not searched again as it is
                        data[m.start() : end] = bytes(end - m.start())
                        start = end
            yield data.decode("latin-1"), origin


def _layers(text: str, where: Where) -> Iterator[tuple[str, Where]]:
    if "%" in text:
        yield from _unescaped(text, URL_ESCAPES, lambda e: bytes.fromhex(e.replace("%", "")).decode("utf-8", "replace"), where)
    if "\\u" in text:
        yield from _unescaped(
            text, UNICODE_ESCAPES, lambda e: bytes.fromhex(e.replace("\\u", "")).decode("utf-16-be", "replace"), where
        )
    yield from _from_base64(text, where)


def find_secrets(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, number of the kind, end, decoded) of every secret, in order.

    Positions are characters of ``text``.  A secret readable as it is has
    ``decoded`` false; one found in a decoded layer covers the encoded part, of
    wrapped base64 the lines that hold it."""
    plain = plain_secrets(text)
    known = {*plain}
    work = [(_layers(text, lambda a, b: (a, b)), (text,))]
    while work:
        layers, above = work[-1]
        layer, where = next(layers, (None, None))
        if layer is None:
            work.pop()
        elif layer not in above:
            for start, kind, end in plain_secrets(layer):
                start, end = where(start, end)
                known.add((start, kind, end))
            work.append((_layers(layer, where), (*above, layer)))
    return sorted((*s, False) for s in plain) if len(known) == len(plain) else sorted(
        [(*s, False) for s in plain] + [(*s, True) for s in known - {*plain}]
    )


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` of every document: kind, start, end (characters of
    the whole text, end exclusive) and whether the secret was ``decoded``, by
    start, then kind.

    A null text is empty.  Repeated rows stay; columns besides doc_id and text
    are not read."""
    entry = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("decoded", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b, "decoded": d} for a, k, b, d in find_secrets(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(entry))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, spans array<struct<kind:string,start:int,end:int,decoded:boolean>>"
    )
