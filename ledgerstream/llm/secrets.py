"""Secrets in texts, also under nested encodings.

Every text is searched as it is.  Then a worklist unwraps it: URL escapes, Unicode
escapes, base64 and compressed data inside base64 are replaced by what they stand for,
and the new layer is searched and unwrapped in turn, until nothing is left to decode or a
layer comes up again.  Each character of a layer knows which part of the original text it
comes from, so a secret found in any layer is reported where it lies in the text.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from .spans import Span, listed, listed_digest
from .workspace import read_documents, text_slices, texts

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE, LEAST_ACCESS = 12, 18

_ESCAPED = re.compile(
    r"(?P<url>(?:%[0-9A-Fa-f]{2})+)"
    r"|(?P<unicode>(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+)"
    r"|(?P<entity>(?:&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});)+)"
    r"|(?P<base64>[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++(?=[=\s]|\Z))*+={0,2})"
)
_UNICODE_UNIT = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_ENTITY_UNIT = re.compile(r"&#(?:([0-9]+)|[xX]([0-9A-Fa-f]+));")
_BINARY = re.compile(r"[\x00-\x08\x0e-\x1f\x7f-\x9f�]")
LEAST_RUN = 16
_PACKED = (b"\x1f\x8b", b"\x78", b"BZh", b"\xfd7zXZ\x00", b"\x28\xb5\x2f\xfd")
#: Compressed data that unpacks to more bytes than this is searched in pieces, which overlap.
MOST_HELD = 16 << 20
PIECE_BYTES = 4 << 20
OVERLAP_BYTES = 1 << 16


def plain_secrets(text: str) -> list[Span]:
    """Secrets in a text as it stands: leftmost matches of each kind that don't overlap."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return found


def _is_packed(data: bytes) -> bool:
    return data.startswith(_PACKED) and (data[:1] != b"\x78" or int.from_bytes(data[:2]) % 31 == 0)


def unpacked(data: bytes, piece_bytes: int = PIECE_BYTES) -> Iterator[bytes]:
    """What gzip, zlib, bzip2, xz or zstandard data holds, in pieces, all joined files of it."""
    if data.startswith(b"\x28\xb5\x2f\xfd"):
        with zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True) as reader:
            yield from iter(lambda: reader.read(piece_bytes), b"")
        return
    while _is_packed(data):
        if data.startswith((b"\x1f\x8b", b"\x78")):
            unpacker = zlib.decompressobj(wbits=47)
            piece = unpacker.decompress(data, piece_bytes)
            while piece:
                yield piece
                piece = unpacker.decompress(unpacker.unconsumed_tail, piece_bytes)
        else:
            unpacker = bz2.BZ2Decompressor() if data.startswith(b"BZh") else lzma.LZMADecompressor()
            piece = unpacker.decompress(data, piece_bytes)
            while piece:
                yield piece
                piece = b"" if unpacker.eof else unpacker.decompress(b"", piece_bytes)
        data = unpacker.unused_data if unpacker.eof else b""


def _printable(data: bytes) -> str | None:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return None if not text or _BINARY.search(text) else text


def _secrets_in_pieces(pieces: Iterator[bytes]) -> str | None:
    """Only the secrets of data too large to hold, one a line; None if it isn't text or has none.

    Encoded stretches come out as they are, to be decoded with the next layer.  A secret is
    found whole if it is no longer than what two pieces share.
    """
    found: dict[str, None] = {}
    rest = b""
    for piece in pieces:
        rest += piece
        text = rest.decode("utf-8", "ignore")
        if _BINARY.search(text):
            return None
        for start, _, end in plain_secrets(text) + wrapped_secrets(text):
            found[text[start:end]] = None
        rest = rest[-OVERLAP_BYTES:]
    return "\n".join(found) or None


def _from_base64(run: str) -> str | None:
    """The text that a run of base64 stands for, unpacked if compressed; None if it isn't text."""
    plain = run.rstrip("=").translate({ord("-"): "+", ord("_"): "/", ord("\r"): None, ord("\n"): None})
    if len(plain) % 4 == 1:
        return None
    data = base64.b64decode(plain + "=" * (-len(plain) % 4))
    if not _is_packed(data):
        return _printable(data)
    held: list[bytes] = []
    try:
        pieces = unpacked(data)
        for piece in pieces:
            held.append(piece)
            if sum(map(len, held)) > MOST_HELD:
                return _secrets_in_pieces(chain(held, pieces))
    except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError, ValueError):
        held = held or [data]
    return _printable(b"".join(held or [data]))


def _may_be_text(run: str) -> bool:
    """Whether the first bytes of a base64 run begin a text or compressed data."""
    head = run[:24].translate({ord("-"): "+", ord("_"): "/", ord("\r"): None, ord("\n"): None})
    head = base64.b64decode(head.rstrip("=")[: len(head.rstrip("=")) // 4 * 4])
    if head.startswith(_PACKED):
        return True
    try:
        return not _BINARY.search(codecs.getincrementaldecoder("utf-8")().decode(head))
    except UnicodeDecodeError:
        return False


def _line_parts(line: str, at: int) -> Iterator[tuple[int, int, str]]:
    """What a line of base64 characters holds: all of it, or what follows one of its slashes."""
    if (inner := _from_base64(line)) is not None:
        yield at, at + len(line), inner
        return
    begin = 0
    while (begin := line.find("/", begin) + 1) and len(line) - begin >= LEAST_RUN:
        if not _may_be_text(line[begin:]):
            continue
        stop = line.find("/", begin)
        for end in (len(line), stop):
            if end - begin >= LEAST_RUN and (inner := _from_base64(line[begin:end])) is not None:
                yield at + begin, at + end, inner
                begin = end
                break


def _base64_parts(stretch: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, text) of what decodes in lines of base64 characters that follow each other.

    Wrapped data has lines of one length after its first, and a last one that may be shorter.
    """
    lines = [m.span() for m in re.finditer(r"[^\r\n]+", stretch)]
    sizes = [b - a for a, b in lines]
    alike = list(range(len(lines)))  # the last line of the same length in a row with each
    for k in range(len(lines) - 2, -1, -1):
        if sizes[k] == sizes[k + 1]:
            alike[k] = alike[k + 1]
    i = 0
    while i < len(lines):
        last = alike[min(i + 1, len(lines) - 1)]
        shorter = last + 1 < len(lines) and sizes[last + 1] < sizes[last]
        start = lines[i][0]
        ends = (last + 1, last) if shorter else (last, last - 1)
        for end in ends if _may_be_text(stretch[start : start + 24]) else ():
            if end > i and (inner := _from_base64(stretch[start : lines[end][1]])) is not None:
                yield start, lines[end][1], inner
                i = end + 1
                break
        else:
            yield from _line_parts(stretch[start : lines[i][1]], start)
            i += 1


def _decodings(match: re.Match) -> list[tuple[int, int, str]]:
    """(start, end, text) of the parts of an escaped stretch that stand for text."""
    if match["base64"]:
        return [(match.start() + a, match.start() + b, inner) for a, b, inner in _base64_parts(match[0])]
    inner = _decoded(match)
    return [] if inner is None else [(*match.span(), inner)]


def _decoded(match: re.Match) -> str | None:
    """What escapes stand for; None if it isn't text."""
    stretch = match[0]
    if match["url"]:
        return _printable(bytes.fromhex(stretch.replace("%", "")))
    if match["unicode"]:
        units = b"".join(int(a or b, 16).to_bytes(2, "big") for a, b in _UNICODE_UNIT.findall(stretch))
        return units.decode("utf-16-be", "replace")
    codes = [int(a) if a else int(b, 16) for a, b in _ENTITY_UNIT.findall(stretch)]
    return "".join(chr(c) for c in codes) if all(0 < c < 0xD800 or 0xDFFF < c < 0x110000 for c in codes) else None


class Layer:
    """A text whose characters each stand for a part of the original text."""

    def __init__(self, text: str, start: np.ndarray, end: np.ndarray, decoded: np.ndarray):
        self.text, self.start, self.end, self.decoded = text, start, end, decoded

    @classmethod
    def of(cls, text: str) -> Layer:
        at = np.arange(len(text))
        return cls(text, at, at + 1, np.zeros(len(text), bool))

    def unwrapped(self) -> Layer | None:
        """The layer with all its escaped stretches decoded once; None if there are none."""
        pieces, done = [], 0
        found = ((*part, match["base64"]) for match in _ESCAPED.finditer(self.text) for part in _decodings(match))
        for a, b, inner, in_base64 in found:
            pieces.append((self.text[done:a], self.start[done:a], self.end[done:a], self.decoded[done:a]))
            if (b - a) % len(inner) == 0 and not in_base64:  # escapes of equal length, one a character
                each = (b - a) // len(inner)
                start, end = self.start[a:b:each], self.end[a + each - 1 : b : each]
            else:
                start, end = np.full(len(inner), self.start[a]), np.full(len(inner), self.end[b - 1])
            pieces.append((inner, start, end, np.ones(len(inner), bool)))
            done = b
        if not pieces:
            return None
        pieces.append((self.text[done:], self.start[done:], self.end[done:], self.decoded[done:]))
        text, start, end, decoded = zip(*pieces, strict=True)
        return Layer("".join(text), np.concatenate(start), np.concatenate(end), np.concatenate(decoded))


def wrapped_secrets(text: str) -> list[Span]:
    """Secrets that show only when encoded stretches are decoded, at their place in the text."""
    if not any(_decodings(m) for m in _ESCAPED.finditer(text)):
        return []
    found, seen = set(), set()
    layer: Layer | None = Layer.of(text)
    while (layer := layer.unwrapped()) is not None:
        digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass")).digest()
        if digest in seen:
            break
        seen.add(digest)
        for start, kind, end in plain_secrets(layer.text):
            if layer.decoded[start:end].any():
                found.add((int(layer.start[start:end].min()), kind, int(layer.end[start:end].max())))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its secrets by kind, in plain sight and under encodings.

    ``n_assign`` counts keywords with a value assigned, ``n_access`` access key ids and
    ``n_hex`` long hexadecimal runs, all in the text as it stands; ``base_sha256`` is the
    digest of their listing.  ``spans`` lists all secrets, ``n_wrapped`` counts those that
    only decoding shows.  A null text counts as empty and has none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            rows = []
            for text in texts(batch, text_col):
                plain = plain_secrets(text)
                more = [s for s in wrapped_secrets(text) if s not in plain]
                kinds = [kind for _, kind, _ in plain]
                rows.append(
                    (*map(kinds.count, range(3)), listed_digest(plain, KINDS), listed(plain + more, KINDS), len(more))
                )
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *columns], names=[id_col, *names])

    names = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_wrapped"]
    return docs.select(id_col, text_col).mapInArrow(
        scan,
        f"`{id_col}` {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_wrapped long",
    )


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(read_documents(spark, data_dir))
