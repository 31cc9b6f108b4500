"""Finding credentials in texts, under layers of encoding too.

Each layer of a text, at first the text itself, is searched for secrets; then its
encoded parts (percent and Unicode escapes, character references, base64, and
compressed data inside base64) are decoded and searched as further layers, one
chain of layers at a time.  Every layer remembers which span of the original text
each of its characters comes from.  A layer seen before at the same place is
skipped, so cycles end; equal layers from different places are all searched.
"""

from __future__ import annotations

import base64
import html
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ovenhouse.llm.worker_memory import lean

#: Kinds of secrets in the order in which they are reported.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|lt|gt|quot|apos);")
#: What follows a character that begins escapes when the two stand for another such character.
_NESTED = {
    "%": re.compile("25|26|5[cC]"), "\\": re.compile("(?:u00|x)(?:25|26|5[cC])"), "&": re.compile("(?:amp|#0{0,5}(?:37|38|92)|#[xX]0{0,4}(?:25|26|5[cC]));"),
}
_CODE = "[A-Za-z0-9+/_-]"
#: A line break inside base64.  A plain word with more text behind it begins a line of prose instead.
_BREAK = r"[ \t]*+(?:\r\n?|\n)[ \t]*+(?![A-Z]?[a-z]*+(?:[,.;:!?]|[ \t]++\S))"
_BASE64 = re.compile(f"(?<!{_CODE})(?:{_CODE}{{16,}}+|{_CODE}++{_BREAK}{_CODE}++)(?:{_BREAK}{_CODE}++)*+={{0,2}}")
_LINE = re.compile(r"\S+")
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Unpacked data are searched in parts, as a small text can hold compressed data of any
#: size: parts usually have PART bytes, and up to LARGEST_PART if base64 fills them.
PART, LARGEST_PART = 8 << 20, 64 << 20
#: Bytes at the end of a part that the next one repeats, at least.
OVERLAP = 1 << 16


@dataclass
class Layer:
    """A decoded text; character ``i`` comes from ``[starts[i], ends[i])`` of the original, or from equal places if None."""

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


@dataclass
class _Cover:
    """Spans of one kind of which none holds another, in order."""

    starts: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    def add(self, start: int, end: int) -> bool:
        """Takes up a span unless one that is known holds it, and says whether it did."""
        if (before := bisect_right(self.starts, start)) and self.ends[before - 1] >= end:
            return False
        held = slice(bisect_left(self.starts, start), bisect_right(self.ends, end))
        self.starts[held], self.ends[held] = [start], [end]
        return True


def plain_secrets(text: str) -> list[tuple[int, int, int]]:
    """Secrets written out in a text: start, kind (a position in ``KINDS``) and end."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def _escape(code: str) -> str | None:
    if code[0] == "&":
        return html.unescape(code)
    try:
        if code[0] == "%":
            return unquote_to_bytes(code).decode()
        if code[1] == "x":
            return bytes.fromhex(code.replace("\\x", "")).decode()
        return bytes.fromhex(code.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _inflate(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Pieces of what zlib data or all members of gzip data unpack to, each with the number of bytes read so far."""
    at = 0
    while data[at : at + 2] == b"\x1f\x8b" or at == 0 and len(data) > 2 and data[0] & 15 == 8 and (data[0] << 8 | data[1]) % 31 == 0:
        unpacker = zlib.decompressobj(wbits=47)
        while at < len(data) and not unpacker.eof:
            given = data[at : at + (1 << 16)]
            try:
                plain = unpacker.decompress(given, 1 << 20)
            except zlib.error:
                return
            at += len(given) - len(unpacker.unconsumed_tail) - len(unpacker.unused_data)
            yield plain, at
        if not unpacker.eof:
            yield unpacker.flush(), at


def _parts(pieces: Iterator[bytes]) -> Iterator[str]:
    """The joined pieces in overlapping parts; base64 at the end of a part is repeated from its beginning in the next."""
    part, enough = bytearray(), PART
    for piece in pieces:
        part += piece.replace(b"\0", b"")
        if len(part) < enough:
            continue
        start = len(part.rstrip(_LETTERS + b" \t\r\n"))
        if start < len(part) // 2:
            if enough < LARGEST_PART:
                enough *= 2
                continue
            start = len(part.rstrip(_LETTERS))
            start += max(len(part) - OVERLAP - start, 0) // 4 * 4
        yield part.decode("latin-1")
        del part[: min(start, len(part) - OVERLAP)]
        enough = PART
    yield part.decode("latin-1")


def _unpack(layer: Layer, start: int, code: str) -> Iterator[Layer]:
    """The layers inside base64 (also the URL-safe alphabet) that begins at ``start``: unpacked data, then the data as they are.

    The lines around base64 can hold words of the same letters, so it is decoded from
    every line on; lines that begin at the same place in a group of four letters share
    one decoding.  A character comes from the whole lines that hold it.  Secrets are
    ASCII, so each byte becomes one character, whatever the encoding; zero bytes are
    left out, which turns UTF-16 into plain text.
    """
    lines = list(_LINE.finditer(code))
    chars = "".join(m[0] for m in lines).rstrip("=").translate({45: 43, 95: 47})
    if len(chars) < 16 or "=" not in code and chars.isalpha() and chars[1:].islower():
        return  # short, or a long word
    first = np.cumsum([0, *(len(m[0]) for m in lines[:-1])])
    starts, ends = np.array([layer.origin(start + m.start(), start + m.end()) for m in lines]).T
    for shift in dict.fromkeys((first % 4).tolist()):
        begins = first[first % 4 == shift]
        body = chars[begins[0] :]
        data = base64.b64decode(body[: len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))
        letter = begins[0] + np.arange(len(data)) * 4 // 3
        a, b = (places[np.searchsorted(first, at, "right") - 1] for places, at in ((starts, letter), (ends, letter + 1)))
        for at in ((begins - begins[0]) // 4 * 3).tolist():
            packed = memoryview(data)[at:]
            if size := max((read for _, read in _inflate(packed)), default=0):
                for plain in _parts(piece for piece, _ in _inflate(packed)):
                    yield Layer(plain, np.broadcast_to(a[at], len(plain)), np.broadcast_to(b[at + size - 1], len(plain)))
        filled = np.frombuffer(data, dtype=np.uint8) != 0
        yield Layer(data.replace(b"\0", b"").decode("latin-1"), a[filled], b[filled])


def _decoded(layer: Layer) -> Iterator[Layer]:
    """The next layers: the text with all escapes decoded, and the text of each base64 part.

    An escape that stands for the beginning of another one (``%2541``) is followed
    inward at once: such layers differ in nothing else, and there can be as many as letters.
    """
    text = layer.text
    if "%" in text or "\\" in text or "&" in text:
        parts, starts, ends, at = [], [], [], 0
        for m in _ESCAPES.finditer(text):
            plain, end = _escape(m[0]), m.end()
            if plain is None or plain == m[0] or m.start() < at:
                continue
            last = plain[-1]
            while last in _NESTED and (inner := _NESTED[last].match(text, end)):
                last, end = _escape(last + inner[0]), inner.end()
            plain = plain[:-1] + last
            parts += [text[at : m.start()], plain]
            a, b = layer.origin(m.start(), end)
            same = np.arange(at, m.start())
            starts += [same if layer.starts is None else layer.starts[same], np.full(len(plain), a)]
            ends += [same + 1 if layer.ends is None else layer.ends[same], np.full(len(plain), b)]
            at = end
        if parts:
            same = np.arange(at, len(text))
            starts.append(same if layer.starts is None else layer.starts[same])
            ends.append(same + 1 if layer.ends is None else layer.ends[same])
            yield Layer("".join(parts) + text[at:], np.concatenate(starts), np.concatenate(ends))
    for m in _BASE64.finditer(text):
        yield from _unpack(layer, m.start(), m[0])


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Secrets written out in a text, and all secrets with those in its decoded layers.

    Both are sorted lists of start, kind and end in code points of the text.
    """
    plain = sorted(plain_secrets(text))
    spans, work = set(plain), [_decoded(Layer(text))]
    known = [_Cover() for _ in KINDS]
    for start, kind, end in plain:
        known[kind].add(start, end)
    seen: set[tuple[bytes, int, int]] = set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (place := (blake2b(layer.text.encode("utf-8", "surrogatepass")).digest(), *layer.origin(0, len(layer.text)))) not in seen:
            seen.add(place)
            work.append(_decoded(layer))
            for start, kind, end in plain_secrets(layer.text):
                a, b = layer.origin(start, end)
                if known[kind].add(a, b):
                    spans.add((a, kind, b))
    return plain, sorted(spans)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def _spans(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    return pa.array([[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in spans] for spans in found], _SPANS)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document.

    Returns one row per row of ``docs``: its id, ``plain`` (secrets written out) and
    ``spans`` (these and the encoded ones), arrays of ``start``, ``kind`` and ``end``
    in code points, end exclusive, in the order of start and kind.  Null and empty
    texts have none; repeated rows and null ids keep a row each; other columns are
    not read.
    """
    spans = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*docs.select(id_col).schema.fields, T.StructField("plain", spans), T.StructField("spans", spans)])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain, every = zip(*(find_secrets(t.as_py() or "") for t in batch.column(1)), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), _spans(plain), _spans(every)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(lean(task), schema)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: Callable[[str], str] = "[{}]".format) -> DataFrame:
    """``docs`` with every secret in its text replaced by a mark that names its kind, as ``[hex]``.

    Overlapping secrets make one mark, of the first kind.  Replacing is repeated until
    no secret is left.  All rows and all other columns stay as they are.
    """
    schema, at = docs.schema, docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        while text and (spans := find_secrets(text)[1]):
            parts, done = [], 0
            for start, kind, end in spans:
                if start >= done:
                    parts += [text[done:start], mark(KINDS[kind])]
                done = max(done, end)
            text = "".join(parts) + text[done:]
        return text

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(lean(task), schema)
