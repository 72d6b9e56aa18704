"""Finding credentials in text, also behind URL, Unicode, base64 and compressed layers.

Every text is an item.  An item is scanned, then unwrapped: percent, Unicode and
character-reference escapes give one decoded copy of the whole item, and each
base64 run, wrapped over lines or not, that holds text or compressed text gives an
item of its own.  Each is unwrapped in turn until nothing is left to decode.  A
very long compressed layer gives several items, one after the other.
An item that decodes to something already seen at the same place ends there, so
data that decodes to itself cannot loop.  Each item knows how its characters map
to the original text, so every finding is reported there.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import gzip
import io
import lzma
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import text_or_empty

ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
# In the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex")

ESCAPES = re.compile(
    r"(?P<url>(?:%(?:25)*[0-9A-Fa-f]{2})+)"
    r"|(?P<units>(?:\\u[0-9A-Fa-f]{4})+)"
    r"|\\u\{(?P<braced>[0-9A-Fa-f]{1,6})\}|\\x(?P<byte>[0-9A-Fa-f]{2})"
    r"|&\#[xX](?P<hex>[0-9A-Fa-f]{1,6});|&\#(?P<dec>[0-9]{1,7});"
)
URL_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Lines that are nothing but base64 up to their ends, and what follows them.
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}+\r?\n[\x20\t]*+)++[A-Za-z0-9+/_-]*+={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]")

NOT_TEXT = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f\udc80-\udcff]")

# Characters that a base64 run must decode to before other data ends its text.
LEAST_TEXT = 12
# A compressed layer is scanned in pieces of this many characters, which bounds a task's memory.
PIECE = 64 << 20
# What a piece repeats of the one before, so that nothing up to this length is cut.
OVERLAP = 8 << 20
READ_BYTES = 1 << 20
BROKEN = (zlib.error, OSError, ValueError, EOFError, lzma.LZMAError, zstandard.ZstdError)

Place = Callable[[int, int], tuple[int, int]]


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every credential in ``text`` as it stands."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def _decoded_chars(m: re.Match) -> Iterator[tuple[str, int]]:
    """Each character that an escape stands for, with the number of characters it took."""
    if m["url"]:
        parts = list(URL_BYTE.finditer(m["url"]))
        raw = bytes(int(p[1], 16) for p in parts)
        try:
            chars = raw.decode()
        except UnicodeDecodeError:
            chars = raw.decode("latin-1")
            yield from zip(chars, (len(p[0]) for p in parts))
            return
        at = 0
        for c in chars:
            n = len(c.encode())
            yield c, sum(len(p[0]) for p in parts[at : at + n])
            at += n
    elif m["units"]:
        raw = bytes.fromhex(m["units"].replace("\\u", ""))
        for c in raw.decode("utf-16-be", "replace"):
            yield c, 12 if ord(c) > 0xFFFF else 6
    else:
        code = int(m["dec"]) if m["dec"] else int(m["braced"] or m["byte"] or m["hex"], 16)
        yield chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "�", len(m[0])


def unescape(text: str) -> tuple[str, Place] | None:
    """``text`` with its escapes decoded and the way back to its positions; None if it has none."""
    out, outs, ins, widths = [], [], [], []
    size = last = 0

    def add(piece: str, at: int, width: int) -> None:
        nonlocal size
        out.append(piece)
        outs.append(size)
        ins.append(at)
        widths.append(width)
        size += len(piece)

    for m in ESCAPES.finditer(text):
        if m.start() > last:
            add(text[last : m.start()], last, 0)
        at = m.start()
        for char, width in _decoded_chars(m):
            add(char, at, width)
            at += width
        last = m.end()
    if not outs:
        return None
    if last < len(text):
        add(text[last:], last, 0)

    def place(start: int, end: int) -> tuple[int, int]:
        a, b = bisect_right(outs, start) - 1, bisect_right(outs, end - 1) - 1
        first = ins[a] if widths[a] else ins[a] + start - outs[a]
        return first, ins[b] + (widths[b] or end - outs[b])

    return "".join(out), place


class ZlibStream(io.RawIOBase):
    """The content of zlib data, read piece by piece."""

    def __init__(self, packed: io.BufferedIOBase):
        self.packed, self.unpacker = packed, zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.unpacker.eof:
            data = self.unpacker.unconsumed_tail or self.packed.read(READ_BYTES)
            out = self.unpacker.decompress(data, len(buffer))
            if out or not data:
                buffer[: len(out)] = out
                return len(out)
        return 0


def unpacker(head: bytes) -> Callable | None:
    """What reads compressed data that starts with ``head``, all its members; None for anything else."""
    if head[:2] == b"\x1f\x8b":
        return lambda f: gzip.GzipFile(fileobj=f)
    if head[:1] == b"\x78" and len(head) > 2 and int.from_bytes(head[:2]) % 31 == 0:
        return ZlibStream
    if head[:3] == b"BZh":
        return bz2.BZ2File
    if head[:6] == b"\xfd7zXZ\x00":
        return lzma.LZMAFile
    if head[:4] == b"\x28\xb5\x2f\xfd":
        return lambda f: zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True)
    return None


def is_utf16(raw: bytes) -> bool:
    """Whether data looks like little-endian UTF-16 of mostly Latin letters: every other byte is zero."""
    head = raw[:64]
    return len(head) >= 16 and not any(head[3::2]) and all(head[2::2])


def unpacked_text(raw: bytes) -> Iterator[str]:
    """The text in compressed data, unpacked while it is compressed, in small parts.

    Data that breaks off or is followed by something else gives what comes before.
    Archives hold text between other data: control characters end a line, and bytes
    that are not UTF-8, as in Latin-1 text, become replacement characters.
    """
    layer, seen = io.BufferedReader(io.BytesIO(raw), READ_BYTES), set()
    decoder = None
    try:
        while (head := layer.peek(1)) not in seen and (reader := unpacker(head)):
            seen.add(head)
            layer = io.BufferedReader(reader(layer), READ_BYTES)
    except BROKEN:
        return
    while True:
        try:
            data = layer.read1(READ_BYTES)
        except BROKEN:
            return
        decoder = decoder or codecs.getincrementaldecoder("utf-16-le" if is_utf16(data) else "utf-8")("replace")
        yield CONTROL.sub("\n", decoder.decode(data, not data))
        if not data:
            return


def pieces(parts: Iterator[str]) -> Iterator[str]:
    """``parts`` joined to pieces that overlap, the later ones starting with a line if there is one."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= PIECE:
            text = "".join(held)
            yield text
            line = text.rfind("\n", size - 2 * OVERLAP, size - OVERLAP) + 1
            held = [text[line or size - OVERLAP :]]
            size = len(held[0])
    yield "".join(held)


def decode_base64(run: str) -> bytes:
    run = run.replace("-", "+").replace("_", "/")
    if len(run) % 4 == 1:
        run = run[:-1]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def base64_contents(run: str) -> Iterator[tuple[int, bytes, str | None]]:
    """Where text or compressed data starts in a base64 run, its bytes, and the text unless compressed.

    That is the whole run or, where a path or name is glued to its front, what
    follows a '/', '-' or '_'.  Where one is glued to its end, the text before it counts.
    """
    starts: dict[int, list[int]] = {0: [0]}
    raw = decode_base64(run)
    for shift in range(4):
        if shift:
            raw = decode_base64(run[shift:])
        elif unpacker(raw[:6]):
            yield 0, raw, None
            return
        elif is_utf16(raw):
            yield 0, raw, raw.decode("utf-16-le", "replace")
            return
        text = raw.decode("utf-8", "surrogateescape")
        last = NOT_TEXT.search(text[::-1])
        clean = len(text[: len(text) - last.start()].encode("utf-8", "surrogateescape")) if last else 0
        if not shift:
            if not clean:
                yield 0, raw, text
                return
            readable = NOT_TEXT.search(text).start()
            if readable >= LEAST_TEXT:
                yield 0, raw, text[:readable]
            for m in re.finditer(r"[/_-](?=[^/_-])", run[:-16]):
                starts.setdefault(m.end() % 4, []).append(m.end())
        is_text = False
        for start in starts.get(shift, []):
            at = (start - shift) // 4 * 3
            if unpacker(raw[at : at + 6]):
                yield start, raw[at:], None
            elif at >= clean and not is_text and raw[at] & 0xC0 != 0x80:
                is_text = True
                yield start, raw[at:], raw[at:].decode()


def base64_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """The lines, as start and end, of each stretch that may be one base64 text; longer stretches first.

    Encoders wrap at a fixed width, so lines of equal width belong together, with
    the line before them, which may follow a name, and a last shorter one.
    """
    for block in BASE64_LINES.finditer(text):
        lines = [m.span() for m in BASE64_LINE.finditer(text, block.start(), block.end()) if not m[0].startswith("-----")]
        first = 0
        for width, same in groupby(lines, lambda x: x[1] - x[0]):
            last = first + len(list(same))
            ends = [last + 1, last] if last < len(lines) and lines[last][1] - lines[last][0] < width else [last]
            for begin in [first - 1, first] if first else [first]:
                for end in ends:
                    if end - begin > 1:
                        yield lines[begin:end]
            first = last
    for m in BASE64_RUN.finditer(text):
        yield [(m.start(), m.end())]


def unwrap_base64(text: str) -> Iterator[tuple[str, Place]]:
    """The text inside each base64 run, unpacked while it is compressed, and the way back."""
    # Ends of compressed data, by the place where it starts.
    known: dict[int, int] = {}
    for lines in base64_runs(text):
        run = "".join(text[a:b] for a, b in lines).rstrip("=")
        # How many characters of the run come before each line.
        before = [0]
        for a, b in lines:
            before.append(before[-1] + b - a)

        def original(at: int, lines=lines, before=before) -> int:
            k = min(bisect_right(before, at), len(lines)) - 1
            return lines[k][0] + at - before[k]

        for first, raw, child in base64_contents(run):
            if child is not None:

                codec = "utf-16-le" if is_utf16(raw) else "utf-8"

                def place(start: int, end: int, first=first, child=child, original=original, codec=codec) -> tuple[int, int]:
                    a, size = len(child[:start].encode(codec)), len(child[start:end].encode(codec))
                    return original(first + a * 8 // 6), original(first + math.ceil((a + size) * 8 / 6) - 1) + 1

                yield child, place
                continue
            span = original(first), lines[-1][1]
            # A part of a longer stretch that was unpacked already.
            if known.get(span[0], 0) >= span[1]:
                continue
            for piece in pieces(unpacked_text(raw)):
                if piece:
                    known[span[0]] = span[1]
                    yield piece, lambda start, end, span=span: span


def unwrap(text: str) -> Iterator[tuple[str, Place]]:
    """Every text that ``text`` holds in encoded form, and the way back."""
    if ("%" in text or "\\" in text or "&#" in text) and (plain := unescape(text)):
        yield plain
    yield from unwrap_base64(text)


def scan(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, depth)`` by start, then kind; depth 0 is the text as it stands."""
    found = {span: 0 for span in find_spans(text)}
    # Layers being unwrapped, each inside the one before; so only these are in memory.
    open_layers: list[tuple[Iterator[tuple[str, Place]], list[Place]]] = [(unwrap(text), [])]
    seen: dict[tuple[int, int, int], int] = {}
    while open_layers:
        layers, places = open_layers[-1]
        child, place = next(layers, (None, None))
        if child is None:
            open_layers.pop()
            continue
        if not child:
            continue
        depth, way = len(open_layers), [place, *places]
        key = (*_original(way, 0, len(child)), hash(child))
        if seen.get(key, depth + 1) <= depth:
            continue
        seen[key] = depth
        for start, kind, end in find_spans(child):
            first, last = _original(way, start, end)
            found[first, kind, last] = min(depth, found.get((first, kind, last), depth))
        open_layers.append((unwrap(child), way))
    return [(KINDS[kind], start, end, found[start, kind, end]) for start, kind, end in sorted(found)]


def _original(way: list[Place], start: int, end: int) -> tuple[int, int]:
    for place in way:
        start, end = place(start, end)
    return start, end


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of ``kind, start, end, depth``.

    Positions are code points of the original text, ``end`` exclusive; depth counts
    the layers unwrapped to reach the finding.  A missing or empty text has no
    secrets; repeated rows are each reported; other columns are ignored.
    """
    spans = F.udf(scan, "array<struct<kind:string,start:int,end:int,depth:int>>", useArrow=True)
    return docs.select(F.col(id_col), spans(text_or_empty(text_col)).alias("secrets"))


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document, counts of its plain findings, a digest of them, and all spans as text."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(docs).withColumn("plain", F.filter("secrets", lambda s: s["depth"] == 0))
    kinds = F.col("plain.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )
