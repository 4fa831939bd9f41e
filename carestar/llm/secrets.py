"""Secrets in texts, also inside URL, Unicode, base64 and compressed layers."""

from __future__ import annotations

import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.tables import read_table, replace_text

#: Kinds in the order in which they are listed, with their patterns and the group and length that count.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
ORDER = {kind: i for i, kind in enumerate(KINDS)}
#: One of these stands in every match of the assign pattern.
KEYWORDS = ("passw", "secret", "token", "api")

ESCAPES = re.compile(r"%([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
                     r"|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: A secret of 16 characters fills 22 in base64. Mail wraps base64 into lines of 60 to 76.
RUN = r"[A-Za-z0-9+/_-]"
ENCODED = re.compile(rf"(?<!{RUN})(?={RUN}{{22}})(?:(?:(?:{RUN}{{4}}){{15,19}}\r?\n)+{RUN}+|{RUN}+)")
URL_SAFE = str.maketrans("-_", "+/", "\r\n")
#: How gzip, zlib, bzip2 and xz data begin.
PACKED = re.compile("\x1f\x8b\x08|x[\x01^\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\0")
#: One of these stands in every match; they are found faster.
HEADS = ("\x1f\x8b\x08", "x\x01", "x^", "x\x9c", "x\xda", "BZh", "\xfd7zXZ")
#: Most characters unpacked at once, and bytes read for them.
BLOCK, PIECE = 1 << 20, 1 << 16

Span = tuple[int, int]
Layer = tuple[str, Callable[[int, int], Span]]


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Matches of the plain patterns in one layer."""
    lower = text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind != "assign" or any(word in lower for word in KEYWORDS):
            for match in pattern.finditer(text):
                if match.end(group) - match.start(group) >= least:
                    yield kind, match.start(), match.end()


def _unescaped(text: str, locate: Callable[[int, int], Span]) -> Iterator[Layer]:
    """The layer with URL, Unicode and character-reference escapes replaced, if it has any."""
    parts, ends, sources, done, size = [], [], [], 0, 0
    for match in ESCAPES.finditer(text):
        digits = match.group(match.lastindex)
        code = int(digits, 10 if match.lastindex == 6 else 16)
        if code < 0x110000:
            parts += [text[done:match.start()], chr(code)]
            size += match.start() - done + 1
            done = match.end()
            ends.append(size)
            sources.append(match.span())
    if not parts:
        return

    def place(i: int) -> Span:
        """The source characters of character ``i``."""
        k = bisect_right(ends, i)
        if k < len(ends) and ends[k] - 1 == i:
            return sources[k]
        start = i + (sources[k - 1][1] - ends[k - 1] if k else 0)
        return start, start + 1

    yield "".join([*parts, text[done:]]), lambda a, b: locate(place(a)[0], place(b - 1)[1])


def _stream(data: memoryview, start: int) -> Iterator[tuple[bytes, int]]:
    """Blocks of the compressed data at ``start``, each with the place up to which it was read.

    Ends with an empty block at the end of the compressed data, or without one where it is
    cut off or broken.
    """
    head = bytes(data[start:start + 1])
    unpacker = {b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}.get(head, lambda: zlib.decompressobj(47))()
    deflated, rest, at = head in b"\x1f\x78", b"", start
    try:
        while not unpacker.eof:
            if not rest and (deflated or unpacker.needs_input):
                rest = bytes(data[at:at + PIECE])
                at += len(rest)
                if not rest:
                    return
            block = unpacker.decompress(rest, BLOCK)
            rest = unpacker.unconsumed_tail if deflated else b""
            if block:
                yield block, at
        yield b"", at - len(unpacker.unused_data)
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return


CONTINUES = "".join(map(chr, range(0x20, 0x7F))) + "\t\r"


def _packed(text: str) -> int:
    """Where the first compressed data begins that can be read; -1 if there is none."""
    for match in PACKED.finditer(text) if any(head in text for head in HEADS) else ():
        head = text[match.start():match.start() + PIECE].encode("latin-1", "replace")
        if next(_stream(memoryview(head), 0), None):
            return match.start()
    return -1


def _unpacked(text: str, locate: Callable[[int, int], Span]) -> Iterator[Layer]:
    """Layers of compressed data anywhere in the layer, in blocks that end where no match can go on.

    That is after a line's end and any other character but printable ASCII, blanks and tabs. Compressed data inside is kept whole, with all that
    follows it.
    """
    match = PACKED.search(text) if any(head in text for head in HEADS) else None
    data = memoryview(text.encode("latin-1", "replace")) if match else None
    while match:
        start = end = match.start()
        whole = False
        for block, end in _stream(data, start):
            whole = not block
        if end > start:
            span = locate(start, end)
            place = lambda a, b, span=span: span
            held, inner = [], False
            for block, _ in _stream(data, start):
                block = block.decode("latin-1")
                # A long run that a match could span is joined once, at its end.
                if not inner and (block.rstrip(CONTINUES) or any(head in (held[-1][-8:] if held else "") + block for head in HEADS)):
                    block = "".join([*held, block])
                    held, packed = [], _packed(block)
                    inner = packed >= 0
                    cut = len(block[:packed if inner else len(block)].rstrip(CONTINUES))
                    if cut:
                        yield block[:cut], place
                    block = block[cut:]
                held.append(block)
            if any(held):
                yield "".join(held), place
        match = PACKED.search(text, end if whole else start + 1)


def _decoded(text: str, locate: Callable[[int, int], Span]) -> Iterator[Layer]:
    """Layers inside base64 runs, read from each of the four places where a run can begin."""
    for match in ENCODED.finditer(text):
        run = match.group()
        places = [i for i, c in enumerate(run) if c not in "\r\n"] if "\n" in run else range(len(run))
        digits = run.translate(URL_SAFE)
        for shift in range(4):
            body = digits[shift:]
            body = body[:len(body) - (len(body) % 4 == 1)]
            data = binascii.a2b_base64(body + "=" * (-len(body) % 4))

            def inside(a: int, b: int, start: int = match.start(), shift: int = shift, places=places) -> Span:
                last = min(shift + -(-b * 4 // 3), len(places)) - 1
                return locate(start + places[shift + a * 4 // 3], start + places[last] + 1)

            yield data.decode("latin-1"), inside


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Secrets of a text as (kind, start, end) in code points: the plain ones, and all of them.

    A worklist holds the layers still to open. Each is scanned, then unwrapped further,
    until nothing new comes up; a layer seen before at the same place is not opened again.
    Secrets of inner layers are mapped to the characters of the text that encode them.
    """
    rank = lambda x: (x[1], ORDER[x[0]], x[2])
    text = text or ""
    plain = sorted(scan(text), key=rank)
    found, seen = set(plain), set()
    work: list[Layer] = [(text, lambda a, b: (a, b))]
    while work:
        layer, locate = work.pop()
        for unwrap in (_unescaped, _decoded, _unpacked):
            for inner, place in unwrap(layer, locate):
                key = (inner, place(0, len(inner))) if inner else None
                if key and key not in seen:
                    seen.add(key)
                    found.update((kind, *place(a, b)) for kind, a, b in scan(inner))
                    work.append((inner, place))
    return plain, sorted(found, key=rank)


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every text: counts and digest of the plain ones, and all ``spans``.

    Null and empty texts have none; repeated rows are scanned each; an empty table gives an
    empty result. Other columns of the input are left out, so their names cannot clash.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py()) for text in batch.column("text")]
            counts = [pa.array([sum(s[0] == kind for s in plain) for plain, _ in found], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(_joined(plain).encode()).hexdigest() for plain, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *counts, pa.array(digests, pa.string()),
                 pa.array([_joined(every) for _, every in found], pa.string())],
                [id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        find, f"`{id_column}` {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret, encoded ones included, replaced by ``mask``."""
    if not text:
        return text
    parts, done = [], 0
    for _, start, end in find_spans(text)[1]:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """All documents in their columns, with the secrets in ``text`` masked."""
    masked = F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")
    return replace_text(documents, masked("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, digest of the plain spans, and all spans."""
    return scan_documents(read_table(spark, folder, "documents"))
