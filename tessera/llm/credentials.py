"""Finding credentials in text, also where they are encoded.

A text is searched as it stands.  Then every part that reads as URL escapes,
Unicode escapes, base64, also if wrapped into lines, or compressed data is decoded into a new layer, which is
searched and decoded in turn until no layer gives a new one.  Each character of
a layer remembers which characters of the original text it came from.

Base64 may follow a name or a path whose last characters look like base64 too,
and may hold text that isn't UTF-8.  So a part that doesn't decode to UTF-8 is
also read from each of its first four characters, one byte a character.
Credentials are ASCII, so they show up in every encoding that holds ASCII.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import unquote_to_bytes

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
MIN_CODED = 20

_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: Lines that may be base64 wrapped at some width; other text may stand before the first and after the last.
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{4,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)+={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")

#: Percent-encoded gzip or zlib data, in which letters, digits and some marks stand for themselves and + for a blank.
_URL_PACKED = re.compile(r"(?:%1[Ff]%8[Bb]|(?:x|%78)%(?:01|5[Ee]|9[Cc]|[Dd][Aa]))(?:%[0-9A-Fa-f]{2}|[A-Za-z0-9_.~!*'()/+-])+")

#: Unpacked data is searched in texts of about this many characters, so that a tiny input can't fill memory.
UNPACKED_CHARS = 64 << 20
#: Characters at the end of such a text that the next one begins with; more if an encoded part reaches further back.
REPEATED_CHARS = 1 << 20
_CODED_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\.~!*'()\r\n"
#: Layers of packed data, each longer than ``_PIECE``, that are unpacked at the same time, each by a reader of its own.
MAX_READERS = 100
_PIECE = 1 << 16
#: What every credential, encoded or not, has a run of; other decoded bytes need no search.
_PROMISING = re.compile(rb"[A-Za-z0-9+/_=.%:\\-]{12}")
_SEPARATOR = re.compile(r"[/_-]")
#: Base64 characters that show whether packed data begins there.
_HEAD_CHARS = 256


@dataclass
class Layer:
    """Decoded text; character ``i`` stands for ``starts[i]`` to ``ends[i]`` of the original. None: the original itself.

    If ``part`` is set, all characters stand for that span of the original.
    """

    text: str
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None
    part: tuple[int, int] | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.part:
            return self.part
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the credentials that stand in ``text`` as it is."""
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= MIN_ASSIGNED:
            yield "assign", *m.span()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with each match replaced by its decoding, whose characters all stand for the whole match."""
    pieces, starts, ends, at = [], [], [], 0

    def keep(start: int, end: int) -> None:
        pieces.append(layer.text[start:end])
        if layer.part:
            return
        starts.append(np.arange(start, end) if layer.starts is None else layer.starts[start:end])
        ends.append(np.arange(start + 1, end + 1) if layer.ends is None else layer.ends[start:end])

    for m in pattern.finditer(layer.text):
        decoded = decode(m[0])
        if decoded:
            first, last = layer.origin(*m.span())
            keep(at, m.start())
            pieces.append(decoded)
            if not layer.part:
                starts.append(np.full(len(decoded), first))
                ends.append(np.full(len(decoded), last))
            at = m.end()
    if not at:
        return None
    keep(at, len(layer.text))
    if layer.part:
        return Layer("".join(pieces), part=layer.part)
    return Layer("".join(pieces), np.concatenate(starts), np.concatenate(ends))


def _wrapped(text: str) -> Iterator[list[tuple[int, int]]]:
    """Spans of neighbouring lines that may be one wrapped base64 part: equally long ones, then a shorter one if it follows."""
    for run in _LINES.finditer(text):
        lines = [m.span() for m in _LINE.finditer(text, *run.span())]
        widths = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            last = first + 1
            while last < len(lines) and widths[last] == widths[first]:
                last += 1
            tail = last < len(lines) and widths[last] < widths[first]
            if last + tail - first > 1:
                yield lines[first : last + tail]
            first = last


def _is_packed(data: bytes) -> bool:
    """Whether gzip or zlib data begins here: by its header, and because it can be unpacked."""
    gzip = data[:2] == b"\x1f\x8b"
    if not gzip and (len(data) < 2 or data[0] & 0x8F != 8 or int.from_bytes(data[:2], "big") % 31):
        return False
    try:
        return bool(zlib.decompressobj(wbits=47).decompress(data[:_PIECE], 64)) or gzip
    except zlib.error:
        return False


def _is_deflated(data: bytes) -> bool:
    """Whether all of ``data`` is one deflate stream without a header."""
    reader, left = zlib.decompressobj(wbits=-15), data
    try:
        while left and not reader.eof:
            reader.decompress(left, _PIECE)
            left = reader.unconsumed_tail
    except zlib.error:
        return False
    return reader.eof and not reader.unused_data


def _members(packed: Iterator[bytes]) -> Iterator[bytes]:
    """The content of all gzip or zlib members that follow each other, as far as it can be read."""
    reader = zlib.decompressobj(wbits=47)  # gzip or zlib, whichever the header names
    for data in packed:
        more = True
        while more:
            if reader.eof:
                data = data.lstrip(b"\0")  # padding between members
                if not data:
                    break
                reader = zlib.decompressobj(wbits=47)
            try:
                out = reader.decompress(data, _PIECE)
            except zlib.error:
                return
            if out:
                yield out
            data = reader.unused_data if reader.eof else reader.unconsumed_tail
            more = bool(data) or len(out) == _PIECE


def _from_url(escapes: str) -> str:
    data = bytes.fromhex(escapes.replace("%", ""))
    return _as_text(data) or data.decode("latin-1")


def _from_unicode(escapes: str) -> str | None:
    return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "replace")


class Scan:
    """All credentials of one text; ``unread`` counts compressed parts in which something could not be read as a whole:
    an encoded part of more than ``UNPACKED_CHARS`` characters, or large data packed over ``MAX_READERS`` times."""

    def __init__(self, text: str):
        self.plain = set((start, end, kind) for kind, start, end in matches(text))
        self.found = set(self.plain)
        self.unread = 0
        waiting, seen = [Layer(text)], {self._key(Layer(text))}
        self._unpacking: list[Iterator[Layer]] = []
        while waiting or self._unpacking:
            if waiting:
                layers = self._layers(waiting.pop())
            elif layer := next(self._unpacking[-1], None):
                layers = [layer]
            else:
                self._unpacking.pop()
                continue
            for layer in layers:
                if layer and (key := self._key(layer)) not in seen:
                    seen.add(key)
                    waiting.append(layer)
                    for kind, start, end in matches(layer.text):
                        self.found.add((*layer.origin(start, end), kind))

    @staticmethod
    def _key(layer: Layer) -> tuple[bytes, tuple[int, int] | None]:
        return hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), layer.part

    def _layers(self, layer: Layer) -> Iterator[Layer | None]:
        if "%" in layer.text:
            yield _rewritten(layer, _URL, _from_url)
            for m in _URL_PACKED.finditer(layer.text):
                self._unpack(unquote_to_bytes(m[0].replace("+", " ")), layer.origin(*m.span()))
        if "\\u" in layer.text:
            yield _rewritten(layer, _UNICODE, _from_unicode)
        for m in _BASE64.finditer(layer.text):
            data = _from_base64(m[0])
            if not (data and self._unpack(data, layer.origin(*m.span()))) and not _as_text(data):
                yield from self._shifted(layer, *m.span())
        yield _rewritten(layer, _BASE64, lambda coded: _as_text(_from_base64(coded)))
        for lines in _wrapped(layer.text):
            # The shorter last line may be other text.
            for own in (lines, lines[:-1]):
                coded = "".join(layer.text[start:end] for start, end in own)
                if len(own) > 1 and len(coded) >= MIN_CODED and (data := _from_base64(coded)):
                    part = layer.origin(own[0][0], own[-1][1])
                    decoded = _as_text(data)
                    if decoded:
                        yield Layer(decoded, part=part)
                    if self._unpack(data, part) or decoded:
                        break

    def _shifted(self, layer: Layer, start: int, end: int) -> Iterator[Layer]:
        """What base64 holds that begins within a run of its characters, or whose text isn't UTF-8."""
        body = layer.text[start:end].rstrip("=")
        if _is_word(body):
            return
        for shift in range(4):
            data = np.frombuffer(_decoded(body[shift:]), dtype=np.uint8)
            at = np.flatnonzero(data)  # UTF-16 has a zero beside each ASCII character
            text = data[at].tobytes()
            if _PROMISING.search(text):
                first, last = start + shift + at * 4 // 3, start + shift + (at * 4 + 6) // 3
                if layer.part:
                    yield Layer(text.decode("latin-1"), part=layer.part)
                elif layer.starts is None:
                    yield Layer(text.decode("latin-1"), first, last)
                else:
                    yield Layer(text.decode("latin-1"), layer.starts[first], layer.ends[last - 1])
        for separator in _SEPARATOR.finditer(body):
            begin = separator.end()
            head = _decoded(body[begin : begin + _HEAD_CHARS])
            if len(body) - begin >= MIN_CODED and (_is_packed(head) or len(body) - begin <= _HEAD_CHARS and _is_deflated(head)):
                self._unpack(_decoded(body[begin:]), layer.origin(start + begin, end))

    def _unpack(self, data: bytes, part: tuple[int, int]) -> bool:
        """Put the content of compressed ``data`` on the list of what is still to search; False if it isn't compressed."""
        packed = _is_packed(data)
        if not packed and _is_deflated(data):
            data, packed = b"\x78\x9c" + data, True  # with a header it reads like any other
        if packed:
            self._unpacking.append(self._unpacked(data, part))
        return packed

    def _unpacked(self, data: bytes, part: tuple[int, int]) -> Iterator[Layer]:
        """The innermost content of compressed data, as texts that overlap."""
        content, whole = iter([data[i : i + _PIECE] for i in range(0, len(data), _PIECE)]), True
        heads, readers = set(), 0
        while True:
            head, piece = b"", b""
            while len(head) < _PIECE and (piece := next(content, b"")):
                head += piece
            # Short content is at hand as a whole, so the readers it came through are done.
            readers = readers + 1 if piece else 0
            content = chain([head], content) if piece else iter([head])
            seen = hashlib.blake2b(head, digest_size=16).digest()
            if not _is_packed(head) or seen in heads:
                break  # plain, or data that unpacks to itself
            if readers > MAX_READERS:
                whole = False
                break
            heads.add(seen)
            content = _members(content)
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        text, pieces, size = "", [], 0
        for piece in content:
            pieces.append(decoder.decode(piece))
            size += len(pieces[-1])
            if size >= UNPACKED_CHARS:
                text = "".join([text, *pieces])
                yield Layer(text, part=part)
                again = len(text[:-REPEATED_CHARS].rstrip(_CODED_CHARS))
                if len(text) - again > UNPACKED_CHARS:
                    whole, again = False, len(text) - REPEATED_CHARS
                text, pieces, size = text[again:], [], 0
        self.unread += not whole
        yield Layer("".join([text, *pieces]), part=part)


def _is_word(body: str) -> bool:
    return body.isalpha() and (body.islower() or body[1:].islower())


def _decoded(body: str) -> bytes:
    """The bytes of base64 in either alphabet, without a last character that is too little for one."""
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body.replace("-", "+").replace("_", "/") + "=" * (-len(body) % 4))


def _from_base64(coded: str) -> bytes | None:
    body = coded.rstrip("=")
    return None if _is_word(body) or len(body) % 4 == 1 else _decoded(body)


def _as_text(data: bytes | None) -> str | None:
    try:
        text = data.decode("utf-8") if data else None
    except UnicodeDecodeError:
        return None
    # ASCII in UTF-16 is valid UTF-8, with a zero beside each character.
    return text.replace("\0", "") if text and 3 * text.count("\0") > len(text) else text


def _in_order(found: set[tuple[int, int, str]]) -> list[dict]:
    by_start = sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in by_start]


def secrets_in(text: Column) -> Column:
    """A struct column: ``plain``, the credentials that stand in the whole text as it is; ``all``, with those found
    in decoded layers, as the span of the encoded part, or of the characters in it that hold the credential; and ``unread``, compressed parts not read as a whole.

    Spans count code points, ends exclusive, and are sorted by start, then kind.  A null text is an empty one.
    """

    @F.pandas_udf("struct<plain:array<struct<kind:string,start:int,end:int>>,all:array<struct<kind:string,start:int,end:int>>,unread:int>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            scans = [Scan(text or "") for text in texts]
            yield pd.DataFrame({"plain": [_in_order(x.plain) for x in scans], "all": [_in_order(x.found) for x in scans], "unread": [x.unread for x in scans]})

    return scan(text)
