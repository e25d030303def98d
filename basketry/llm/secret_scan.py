"""Finding credentials in texts, also under nested layers of encoding.

A worklist holds layers still to scan.  Percent signs and Unicode escapes are undone
in place, base64 runs are decoded, compressed content is unpacked, and every new
layer is scanned and searched for further layers until nothing new appears.  What is
found in a layer is reported where its encoded form stands in the original text.
"""

from __future__ import annotations

import base64
import binascii
import bisect
import bz2
import hashlib
import itertools
import lzma
import re
import zlib
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
#: Kind, start and end in code points.
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}")
#: The shortest secret fills 22 characters of base64, padding aside.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}={0,2}")
#: Base64 over several lines.  A short last line ends with padding or with its line.
_WRAPPED = re.compile(
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}(?=\r?\n)(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]{22,})*(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]{1,21}(?![A-Za-z0-9+/_-])(?==|[^\w\n]*(?:\n|\Z)))?={0,2}"
)
#: Latin letters in UTF-16, of either byte order.
_WIDE = re.compile(rb"(?:[^\0]\0){8,}")
#: Compressed streams by their first bytes.
_UNPACKERS: dict[bytes, Callable[[], object]] = {
    b"\x1f\x8b": lambda: zlib.decompressobj(wbits=31),
    b"x\x01": zlib.decompressobj,
    b"x\x5e": zlib.decompressobj,
    b"x\x9c": zlib.decompressobj,
    b"x\xda": zlib.decompressobj,
    b"BZh": bz2.BZ2Decompressor,
    b"\xfd7zXZ": lzma.LZMADecompressor,
}
#: Those that are also recognised behind other content.
_STREAM = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\0")
#: Bytes that are unpacked at once, and those repeated so that no secret is cut in two.
_PIECE, _OVERLAP = 16 << 20, 1 << 12
#: Bytes unpacked from one encoded run, and streams within streams.  Only content made to exhaust its reader has more.
MAX_UNPACKED, _MAX_DEPTH = 1 << 32, 100


def plain_secrets(text: str) -> Iterator[Span]:
    """Secrets that stand in ``text`` as they are, left to right for each kind without overlaps."""
    if "=" in text or ":" in text:
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


@dataclass
class Layer:
    """A decoded text.  Its character ``at[i]`` and those up to ``at[i + 1]`` stem from the original's ``origin[i]``.

    An origin is a start, an end, and whether each character stems from one of its own.
    """

    text: str
    at: list[int]
    origin: list[tuple[int, int, bool]]

    def locate(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters ``start`` to ``end`` of this layer stand in the original."""
        first, last = bisect.bisect_right(self.at, start) - 1, bisect.bisect_right(self.at, end - 1) - 1
        (a, _, a_each), (b, b_end, b_each) = self.origin[first], self.origin[last]
        return a + (start - self.at[first]) * a_each, b + end - self.at[last] if b_each else b_end

    def pieces(self, start: int, end: int) -> Iterator[tuple[int, tuple[int, int, bool]]]:
        """The origins of the characters ``start`` to ``end``, with their offsets from ``start``."""
        i = bisect.bisect_right(self.at, start) - 1
        while i < len(self.at) and self.at[i] < end:
            a, b, each = self.origin[i]
            skip = max(0, start - self.at[i])
            yield self.at[i] + skip - start, (a + skip * each, b, each)
            i += 1


def _unescaped(layer: Layer) -> Layer | None:
    """``layer`` with percent signs and Unicode escapes undone, or None if it has none."""
    parts, at, origin, done, size = [], [], [], 0, 0

    def keep(start: int, end: int) -> None:
        nonlocal size
        if end > start:
            for offset, found in layer.pieces(start, end):
                at.append(size + offset)
                origin.append(found)
            parts.append(layer.text[start:end])
            size += end - start

    for m in _ESCAPES.finditer(layer.text):
        run = m[0]
        new = chr(int(run[2:], 16)) if run[0] == "\\" else bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
        keep(done, m.start())
        at.append(size)
        origin.append((*layer.locate(m.start(), m.end()), False))
        parts.append(new)
        size += len(new)
        done = m.end()
    if not done:
        return None
    keep(done, len(layer.text))
    return Layer("".join(parts), at, origin)


def _inflated(state, data: bytes, more: Iterator[bytes]) -> Generator[bytes, None, bytes | None]:
    """What one compressed stream holds, in pieces; returns the bytes behind it, or None if it is damaged or no stream at all."""
    while not state.eof:
        try:
            found = state.decompress(data, _PIECE)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return None
        if found:
            yield found
        data = getattr(state, "unconsumed_tail", b"")
        if not data and len(found) < _PIECE and not state.eof:
            data = next(more, b"")
            if not data:
                return None
    return state.unused_data


def _opened(chunks: Iterator[bytes], above: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """The content of ``chunks`` with every compressed stream in it unpacked, also behind others and within others.

    ``above`` has digests of the streams around it, as a stream may unpack to itself.
    """
    rest, can_begin = b"", True
    while rest := rest or next(chunks, b""):
        unpacker = next((make for magic, make in _UNPACKERS.items() if can_begin and rest.startswith(magic)), None)
        digest = hashlib.sha256(rest[:_PIECE]).digest() if unpacker else b""
        if unpacker and digest not in above and len(above) < _MAX_DEPTH:
            behind = []

            def inner(rest: bytes = rest, behind: list = behind, unpacker=unpacker) -> Iterator[bytes]:
                behind.append((yield from _inflated(unpacker(), rest, chunks)))

            yield from _opened(inner(), above | {digest})
            if behind and behind[0] is not None:
                rest = behind[0]
                continue
        following = _STREAM.search(rest, 1)
        end = following.start() if following else len(rest)
        yield rest[:end]
        rest, can_begin = rest[end:], following is not None


def _readable(content: bytes) -> str:
    """``content`` as text.  Secrets are ASCII, so UTF-16 is narrowed, and bytes that are not UTF-8 are read as Latin-1."""
    content = _WIDE.sub(lambda m: m[0][::2], content)
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode("latin-1")


def _decoded(run: str, skip: int) -> Iterator[str]:
    """All that a base64 run holds after ``skip`` characters, through any compression, in overlapping pieces."""
    digits = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")[skip:]
    digits = digits[: len(digits) - (len(digits) % 4 == 1)]  # a single last character holds no byte
    try:
        content = base64.b64decode(digits + "=" * (-len(digits) % 4))
    except binascii.Error:
        return
    held, total = b"", 0
    for piece in _opened(iter([content])):
        held += piece
        total += len(piece)
        if len(held) >= _PIECE:
            yield _readable(held)
            held = held[-_OVERLAP:]
        if total > MAX_UNPACKED:
            break
    yield _readable(held)


def _inner_layers(layer: Layer) -> Iterator[Layer]:
    """The layers that ``layer`` holds in encoded form, made one by one so that few are in memory."""
    if ("%" in layer.text or "\\u" in layer.text) and (plain := _unescaped(layer)):
        yield plain
    wrapped = (m for m in _WRAPPED.finditer(layer.text) if "\n" in m[0])
    for m in itertools.chain(_BASE64.finditer(layer.text), wrapped):
        for skip in range(4):  # other text, such as a path, may stand right before the encoded one
            for inner in _decoded(m[0], skip):
                yield Layer(inner, [0], [(*layer.locate(m.start(), m.end()), False)])


def find_secrets(text: str) -> list[Span]:
    """All secrets of ``text``, sorted by start and kind: plain ones, and those under layers of encoding."""
    found = set(plain_secrets(text))
    work, seen = [_inner_layers(Layer(text, [0], [(0, len(text), True)]))], set()
    while work:
        new = next(work[-1], None)
        if new is None:
            work.pop()
            continue
        if not new.text or (key := (hashlib.sha256(new.text.encode("utf-8", "surrogatepass")).digest(), new.origin[0][:2])) in seen:
            continue
        seen.add(key)
        work.append(_inner_layers(new))
        for kind, a, b in plain_secrets(new.text):
            start, end = new.locate(a, b)
            if text[start:end] != new.text[a:b]:  # else it stands in the text as it is, and has been judged there
                found.add((kind, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole text of every document: ``doc_id`` and ``plain`` and ``secrets``, arrays of ``kind``, ``start``, ``end``.

    ``plain`` has those that stand in the text as they are, ``secrets`` all.  Null text
    counts as empty, and repeated rows are scanned each.  Positions are code points, ends
    exclusive.
    """
    span = "array<struct<kind: string, start: long, end: long>>"
    arrow_span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf(f"plain {span}, secrets {span}")
    def scan(texts: pa.Array) -> pa.Array:
        plain, every = [], []
        for text in texts:
            text = text.as_py() or ""
            own = sorted(plain_secrets(text), key=lambda s: (s[1], KINDS.index(s[0])))
            plain.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            every.append([dict(zip(("kind", "start", "end"), s)) for s in find_secrets(text)])
        return pa.StructArray.from_arrays([pa.array(plain, arrow_span), pa.array(every, arrow_span)], names=["plain", "secrets"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.plain", "found.secrets")


def redacted(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with every secret, encoded or not, replaced by ``mark``."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if end > done:
            parts += [text[done:start], mark] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])
