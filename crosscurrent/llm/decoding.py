"""Decode nested encodings in a text, tracking the source offsets of every decoded character."""

import base64
import bz2
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import zstandard

_ESCAPE = re.compile(
    r"%u([0-9A-Fa-f]{4})|%([0-9A-Fa-f]{2})"
    r"|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});"
    r"|&#(?P<decimal>[0-9]{1,7});|\\(?P<quoted>[\"'/\\])"
    # Full-width ASCII variants and zero-width characters.
    "|(?P<wide>[\uff01-\uff5e])|(?P<invisible>[\u00ad\u200b-\u200d\u2060\ufeff])"
    # The raw UTF-8 bytes of both, as they appear after URL decoding or in binary content.
    r"|(?P<bytes>\xef[\xbc\xbd][\x80-\xbf]|\xc2\xad|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf)"
)

# Encoding a secret takes at least 16 characters of standard or URL-safe base64.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED_BASE64 = re.compile(r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}")
_STANDARD_ALPHABET = str.maketrans("-_", "+/", "=\r\n")
_READABLE = re.compile(rb"[\t\n\r -~]{12}|\xef[\xbb-\xbd]|\xe2\x80|\xc2\xad")
_UTF16 = re.compile(rb"(?:[\t\n\r -~]\x00){11}")

# Magic bytes of gzip and zlib, bzip2, xz and Zstandard streams. "x^" is also common in formulas, so it
# matches only at the start of a layer.
_COMPRESSION_MAGIC = re.compile(
    rb"(?P<deflate>\x1f\x8b|x[\x01\x9c\xda]|\Ax\^)|(?P<bzip2>BZh)|(?P<xz>\xfd7zXZ)|(?P<zstd>\(\xb5/\xfd)"
)
_DECOMPRESSORS = {
    "deflate": lambda: zlib.decompressobj(zlib.MAX_WBITS | 32),
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}

# Input chunk size for decompression. Zstandard accepts no output limit, but one chunk expands to at most 8 MiB.
_STEP_BYTES = 256

# Budget cost per nesting level, in decoded characters, since mapping a span to its source takes a step per level.
_LAYER_COST = 16

# A text that matches none of these patterns has no child layers.
PATTERNS = (_ESCAPE.pattern, _BASE64.pattern, _COMPRESSION_MAGIC.pattern.decode())


class Layer(NamedTuple):
    """A decoded text. Binary content is stored as one byte per character.

    Each entry in ``edits`` is the (start, end, parent start, parent end) of one decoded span; text between
    edits is unchanged from the parent. ``text`` is ``None`` if the content is too large to decode.
    """

    text: str | None
    encoding: str = ""
    parent: "Layer | None" = None
    edits: tuple[tuple[int, int, int, int], ...] = ()

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to the span that encodes it in the original text."""
        layer = self
        while layer.parent:
            start = layer._in_parent(start)[0]
            end = layer._in_parent(end - 1)[1]
            layer = layer.parent
        return start, end

    def _in_parent(self, position: int) -> tuple[int, int]:
        if index := bisect_right(self.edits, position, key=lambda edit: edit[0]):
            _, end, source_start, source_end = self.edits[index - 1]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1

    def encodings(self) -> list[str]:
        """Return the encodings that wrap this layer, outermost first."""
        layer, encodings = self, []
        while layer.parent:
            encodings.append(layer.encoding)
            layer = layer.parent
        return encodings[::-1]

    def child(self, text: str | None, encoding: str, start: int, end: int) -> "Layer":
        """Create a child layer whose entire text maps to the given span of this layer."""
        return Layer(text, encoding, self, ((0, len(text or " "), start, end),))


def _decode_escape(escape: re.Match) -> str:
    kind = escape.lastgroup
    content = escape[escape.lastindex]
    if kind == "bytes":
        return content.encode("latin-1").decode()
    if kind in ("quoted", "wide", "invisible"):
        return "" if kind == "invisible" else unicodedata.normalize("NFKC", content)
    code_point = int(content, 10 if kind == "decimal" else 16)
    return chr(code_point) if code_point <= 0x10FFFF else "\ufffd"


def _unescape_layer(layer: Layer) -> Layer | None:
    """Decode escapes inline so that partially escaped secrets are recovered. Return ``None`` if there are no escapes."""
    edits, encodings = [], set()

    def replace_escape(escape: re.Match) -> str:
        character = _decode_escape(escape)
        start = escape.start() + (edits[-1][1] - edits[-1][3] if edits else 0)
        edits.append((start, start + len(character), *escape.span()))
        encodings.add("url" if escape[0][0] == "%" else "unicode")
        return character

    text = _ESCAPE.sub(replace_escape, layer.text)
    return (
        Layer(text, "+".join(sorted(encodings)), layer, tuple(edits)) if edits else None
    )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Yield a layer for each base64 run that decodes to text or compressed data.

    All four alignments are tried because a run may have an unrelated prefix, such as part of a path.
    """
    position = 0
    while run := _BASE64.search(layer.text, position):
        run = _WRAPPED_BASE64.match(layer.text, run.start()) or run
        encoded = run[0].translate(_STANDARD_ALPHABET)
        position = run.end()
        if encoded.isalpha() and encoded[1:].islower():
            continue
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            data = base64.b64decode(aligned + "==")
            if not _is_compressed(data) and _UTF16.search(data):
                data = data.replace(b"\0", b"")
            if _READABLE.search(data) or _COMPRESSION_MAGIC.search(data):
                yield layer.child(_as_text(data), "base64", *run.span())


def _is_compressed(data: bytes) -> bool:
    return bool(_COMPRESSION_MAGIC.match(data))


def _as_text(data: bytes) -> str:
    text = data.decode(errors="ignore")
    return (
        text
        if len(text.encode()) == len(data) and not _is_compressed(data)
        else data.decode("latin-1")
    )


def _decompress_stream(magic_match: re.Match, limit: int) -> tuple[bytes, int, bool]:
    """Return a stream's content, end offset and whether it is complete. Stop on corrupt data or past ``limit``."""
    compressed = magic_match.string
    position = magic_match.start()
    data = bytearray()
    decompressor = _DECOMPRESSORS[magic_match.lastgroup]()
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        while (
            not decompressor.eof
            and len(data) <= limit
            and (chunk := compressed[position : position + _STEP_BYTES])
        ):
            limit_args = (
                () if magic_match.lastgroup == "zstd" else (limit + 1 - len(data),)
            )
            data += decompressor.decompress(chunk, *limit_args)
            position += len(chunk) - len(decompressor.unused_data)
    return bytes(data), position, decompressor.eof


def _decompressed(layer: Layer, limit: int) -> Iterator[Layer]:
    """Yield a layer per compressed stream. Once output exceeds ``limit``, mark the rest as too large to decode."""
    raw_bytes = layer.text.encode("latin-1", "replace")
    position = 0
    while magic_match := _COMPRESSION_MAGIC.search(raw_bytes, position):
        data, end, complete = _decompress_stream(magic_match, limit)
        if len(data) > limit:
            yield layer.child(None, "compressed", magic_match.start(), len(raw_bytes))
            return
        if data:
            yield layer.child(
                _as_text(data),
                "compressed" if complete else "truncated",
                magic_match.start(),
                end,
            )
        position = end if data else magic_match.end()
        limit = limit - len(data)


def layers(text: str, budget: int) -> Iterator[Layer]:
    """Yield the text and all its decoded layers, breadth first, until no decoder finds new content.

    Layers are deduplicated by content and source span, which skips cycles and alternative paths to the same
    layer. There is no depth limit. Once ``budget`` characters have been decoded, the remaining encoded
    layers are yielded with ``text`` set to ``None``.
    """
    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer
        if layer.text is None:
            continue
        for child in _decode_child_layers(layer, max(budget, 0)):
            dedup_key = (child.text, child.origin(0, len(child.text or " ")))
            if dedup_key not in seen:
                seen.add(dedup_key)
                budget -= len(child.text or "") + _LAYER_COST * len(child.encodings())
                worklist.append(child)


def _mask_streams(layer: Layer, streams: list[Layer]) -> Layer:
    """Replace fully decompressed streams with spaces so that other decoders don't misinterpret their bytes."""
    parts, position = [], 0
    for stream in streams:
        if stream.text and stream.encoding == "compressed":
            ((_, _, start, end),) = stream.edits
            parts += [layer.text[position:start], " " * (end - start)]
            position = end
    return layer._replace(text="".join([*parts, layer.text[position:]]))


def _decode_child_layers(layer: Layer, budget: int) -> Iterator[Layer]:
    streams = list(_decompressed(layer, budget))
    yield from streams
    layer = _mask_streams(layer, streams)
    unescaped = _unescape_layer(layer)
    for child in (
        *([unescaped] if unescaped and unescaped.text else []),
        *_decode_base64_runs(layer),
    ):
        yield (
            child
            if budget
            else layer.child(
                None, child.encoding, *_get_encoded_span(layer.text, child.edits)
            )
        )


def _get_encoded_span(
    text: str, edits: tuple[tuple[int, int, int, int], ...]
) -> tuple[int, int]:
    """Return the span covering all edits, extended to space-delimited word boundaries."""
    start, end = edits[0][2], edits[-1][3]
    return text.rfind(" ", 0, start) + 1, (
        next_space if (next_space := text.find(" ", end)) >= 0 else len(text)
    )
