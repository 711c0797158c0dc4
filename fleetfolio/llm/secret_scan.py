"""Detect secrets in text, including inside nested URL, Unicode, base64 and compression layers."""

import base64
import bz2
import gzip
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from html.entities import html5
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.corpus import make_text_udf, sanitise_text, with_fields

Span = tuple[int, int]

# Maps each secret kind to a pattern whose capture group is the secret, and the minimum length of that group.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Zero-width characters and the full-width forms of ASCII.
_INVISIBLE, _WIDE = r"\xad\u200b-\u200d\u2060\ufeff", r"\u3000\uff01-\uff5e"
_ESCAPE_PATTERN = re.compile(
    rf"(?=[%\\&{_INVISIBLE}{_WIDE}])(?:(?P<invisible>[{_INVISIBLE}])|(?P<wide>[{_WIDE}])"
    r"|(?:%|\\x)(?P<hex2>[0-9A-Fa-f]{2})|[%\\]u(?P<hex4>[0-9A-Fa-f]{4})|\\U(?P<hex8>[0-9A-Fa-f]{8})"
    r"|\\u\{(?P<hex_braced>[0-9A-Fa-f]{1,6})\}|&#[xX](?P<hex_entity>[0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    r"""|&(?P<named>[A-Za-z]{2,12};)|\\(?P<quoted>["'/\\])|\\(?P<space>[nrt]))"""
)
_WHITESPACE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_URL_VALUE_PATTERN = re.compile(r"(?a)(?<![\w%.~/-])[\w%.~/-]{16,}")
_FORM_VALUE_PATTERN = re.compile(r"(?a)(?<![\w%.~*+-])[\w%.~*+-]{14,}")
_PLUS_PATTERN = re.compile(r"\+")
_UTF8_SEQUENCE_PATTERN = re.compile(r"\xc2\xad|[\xe2\xe3\xef][\x80-\xbf]{2}")
_LINE_BREAK_PATTERN = re.compile(r"\r?\n")
_NULL_BYTE_PATTERN = re.compile(r"\x00")

# Standard or URL-safe base64: line-wrapped as in MIME and PEM, on a single line, or as a path segment.
_WRAPPED_BASE64_PATTERN = re.compile(r"(?a)(?:[\w+/-]{60,76}\r?\n)+[\w+/-]+={0,2}")
_BASE64_PATTERN = re.compile(r"(?a)(?<![\w+/-])[\w+/-]{16,}={0,2}")
_PATH_SEGMENT_PATTERN = re.compile(r"[^/]{16,}")
_SEPARATOR_PATTERN = re.compile(r"[-_]+")
_MAX_PREFIX_LENGTH = 32
_CONTROL_BYTES = bytes([*range(9), *range(14, 32)])
# UTF-8 or UTF-16 strings in binary data. Covers every `SECRET_PATTERNS` match, as the shortest is 12 characters.
_PRINTABLE_STRING_PATTERN = re.compile(
    rf"(?:[\t-\r -~]|{_UTF8_SEQUENCE_PATTERN.pattern}){{12,}}+|(?:[\t-\r -~]\x00){{11,}}+[\t-\r -~]*"
)

# Magic bytes and open function for each compression format that has a file reader.
_DECOMPRESSORS = {
    "gzip": (b"\x1f\x8b", gzip.open),
    "bzip2": (b"BZh", bz2.open),
    "xz": (b"\xfd7zXZ\x00", lzma.open),
    "zstd": (b"\x28\xb5\x2f\xfd", zstandard.open),
}
# The formats handled by zlib, and the number of bytes needed to detect a headerless stream.
_WINDOW_BITS = {"zlib": zlib.MAX_WBITS, "deflate": -zlib.MAX_WBITS}
_HEAD_BYTES = 512

_SECRET_SCHEMA = "STRUCT<kind: STRING, start: BIGINT, end: BIGINT, layers: ARRAY<STRING>, match_start: BIGINT>"
_SCAN_SCHEMA = f"secrets ARRAY<{_SECRET_SCHEMA}>, complete BOOLEAN"


def find_secrets(
    documents: DataFrame, max_decoded_bytes: int = 64 << 20, mask: str = "<SECRET>"
) -> DataFrame:
    """Scan each text, and any content that can be decoded from it, for `SECRET_PATTERNS`.

    Adds `secrets`, ordered by start and kind, and `redacted_text`, with secrets replaced by `mask`. Each secret has a
    `kind`, a `start` and exclusive `end` in code points of the input text, and its encoding `layers`, outermost
    first. The span is exact for escaped text, covers the characters holding the secret's bits for base64, and covers
    the whole block for compressed data. The full regex match runs from `match_start` to `end`; for an assignment it
    includes the key name, which is not masked.

    Layers are decoded to any depth until no new content appears. To guard against decompression bombs, each text may
    decode to at most `max_decoded_bytes` plus 32 times its length; if that stops the scan, `fully_decoded` is false.

    Null and empty texts have no secrets, and texts are never truncated. Rows are scanned independently, regardless
    of id, and empty input returns an empty result.
    """
    scan = make_text_udf(
        partial(_scan_texts, max_decoded_bytes, mask),
        f"{_SCAN_SCHEMA}, redacted STRING",
    )(sanitise_text())
    redacted = F.coalesce(scan["redacted"], "text").alias("redacted_text")
    return with_fields(
        documents,
        F.struct(
            scan["secrets"].alias("secrets"),
            scan["complete"].alias("fully_decoded"),
            redacted,
        ),
    )


@dataclass(frozen=True)
class _Origin:
    """A layer's encoding and `source` span in its parent layer. `escapes` pairs decoded spans with parent spans."""

    encoding: str
    above: "_Origin | None"
    source: Span
    escapes: tuple[tuple[int, int, int, int], ...] = ()

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to its span in the parent layer."""
        offset = self.source[0]
        if self.escapes:
            return (
                offset + self._character(start)[0],
                offset + self._character(end - 1)[1],
            )
        if self.encoding == "base64":
            return offset + start * 4 // 3, offset - (-end * 4 // 3)
        return self.source

    def _character(self, place: int) -> Span:
        index = bisect_right(self.escapes, place, key=lambda escape: escape[0])
        _, end, source_start, source_end = (
            self.escapes[index - 1] if index else (0, 0, 0, 0)
        )
        return (
            (source_start, source_end)
            if place < end
            else (source_end + place - end, source_end + place - end + 1)
        )


Layer = tuple[str, _Origin | None]


def _resolve_source_span(origin: _Origin | None, span: Span) -> tuple[Span, list[str]]:
    """Map a layer's span back to the input text, and return it with the encodings, outermost first."""
    encodings = []
    while origin:
        encodings.append(origin.encoding)
        span, origin = origin.locate(*span), origin.above
    return span, encodings[::-1]


def scan_text(text: str, max_decoded_bytes: int) -> tuple[list[dict], bool]:
    """Return the secrets in a text and whether all of its layers were scanned.

    Layers are scanned breadth-first, so each secret is reported with its shortest decoding path. Layers are
    deduplicated by content and source span, which breaks cycles and merges equivalent decoding orders.
    """
    secrets, seen, complete = {}, set(), True
    budget = max_decoded_bytes + 32 * len(text)
    queue = deque([(text, None)])
    while queue:
        layer, origin = queue.popleft()
        for rank, (kind, (pattern, min_length)) in enumerate(SECRET_PATTERNS.items()):
            for match in pattern.finditer(layer):
                if len(match[1]) >= min_length:
                    (start, end), layers = _resolve_source_span(origin, match.span(1))
                    (match_start, _), _ = _resolve_source_span(origin, match.span())
                    secret = {
                        "kind": kind,
                        "start": start,
                        "end": end,
                        "layers": layers,
                        "match_start": match_start,
                    }
                    secrets.setdefault((start, rank, end), secret)
        for child, child_origin in _decode_layer(layer, origin, budget):
            digest = blake2b(child.encode(errors="surrogatepass")).digest()
            if (
                child
                and (
                    dedup_key := (
                        digest,
                        _resolve_source_span(child_origin, (0, len(child)))[0],
                    )
                )
                not in seen
            ):
                seen.add(dedup_key)
                budget -= len(child)
                if budget < 0:
                    complete = False
                    break
                queue.append((child, child_origin))
    return [secrets[key] for key in sorted(secrets)], complete


def _decode_layer(layer: str, origin: _Origin | None, budget: int) -> Iterator[Layer]:
    """Yield the child layers produced by one decoding step. Binary data is represented as Latin-1 strings."""
    full_span = (0, len(layer))
    if origin and (decompressed := _decompress(layer, max(budget, 0) + 1)):
        yield decompressed[1].decode("latin-1"), _Origin(
            decompressed[0], origin, full_span
        )
    yield from _substitute(
        layer, full_span, _ESCAPE_PATTERN, _unescape, "escapes", origin
    )
    for match in _URL_VALUE_PATTERN.finditer(layer) if "%" in layer else ():
        if _detect_compression(unquote_to_bytes(match[0][: 3 * _HEAD_BYTES])):
            yield from _substitute(
                layer, match.span(), _ESCAPE_PATTERN, _unescape, "escapes", origin
            )
    # "+" is a space in form data but a valid character in base64, so try both interpretations.
    for match in (
        _FORM_VALUE_PATTERN.finditer(layer) if "%" in layer and "+" in layer else ()
    ):
        if "%" in match[0]:
            yield from _substitute(
                layer, match.span(), _PLUS_PATTERN, lambda _: " ", "form", origin
            )
    if origin:
        yield from _substitute(
            layer, full_span, _UTF8_SEQUENCE_PATTERN, _decode_utf8, "utf-8", origin
        )
        if _is_utf16(layer):
            yield from _substitute(
                layer, full_span, _NULL_BYTE_PATTERN, lambda _: "", "utf-16", origin
            )
    wrapped_end = 0
    for match in _BASE64_PATTERN.finditer(layer):
        if match.start() >= wrapped_end and (
            wrapped := _WRAPPED_BASE64_PATTERN.match(layer, match.start())
        ):
            wrapped_end = wrapped.end()
            yield from _substitute(
                layer,
                wrapped.span(),
                _LINE_BREAK_PATTERN,
                lambda _: "",
                "lines",
                origin,
            )
        path_segments = (
            _PATH_SEGMENT_PATTERN.finditer(layer, *match.span())
            if "/" in match[0]
            else ()
        )
        for candidate in (match, *path_segments):
            yield from _decode_base64_layers(candidate, origin)


def _substitute(
    layer: str,
    source: Span,
    pattern: re.Pattern,
    replace: Callable,
    encoding: str,
    above: _Origin | None,
) -> Iterator[Layer]:
    """Yield the `source` span of a layer with all matches replaced, or nothing if it is unchanged."""
    escapes, removed_chars = [], 0

    def replace_and_track(match: re.Match) -> str:
        nonlocal removed_chars
        if (replacement := replace(match)) != match[0]:
            escapes.append(
                (
                    match.start() - removed_chars,
                    match.start() - removed_chars + len(replacement),
                    *match.span(),
                )
            )
            removed_chars += len(match[0]) - len(replacement)
        return replacement

    decoded = pattern.sub(replace_and_track, layer[slice(*source)])
    if escapes:
        yield decoded, _Origin(encoding, above, source, tuple(escapes))


def _unescape(match: re.Match) -> str:
    escape_type = match.lastgroup
    value = match[match.lastgroup]
    if escape_type == "named":
        return html5.get(value, match[0])
    if escape_type == "invisible":
        return ""
    if escape_type == "space":
        return _WHITESPACE_ESCAPES[value]
    if escape_type in ("quoted", "wide"):
        return unicodedata.normalize("NFKC", value)
    code_point = int(value, 10 if escape_type == "decimal" else 16)
    return chr(code_point) if code_point <= 0x10FFFF else match[0]


def _decode_utf8(match: re.Match) -> str:
    """Decode only characters that could obfuscate a secret, leaving the rest as bytes."""
    character = match[0].encode("latin-1").decode()
    return character if _ESCAPE_PATTERN.match(character) else match[0]


def _is_utf16(layer: str) -> bool:
    """Detect UTF-16 Latin text by checking for alternating zero bytes after any byte order mark."""
    return len(layer) >= 12 and "\0" * 5 in (layer[2:12:2], layer[3:13:2])


def _is_text(data: bytes) -> bool:
    non_text_bytes = len(data) - len(
        data.translate(None, _CONTROL_BYTES).decode(errors="ignore").encode()
    )
    return 4 * non_text_bytes < len(data)


def _decode_base64_layers(run: re.Match, above: _Origin | None) -> Iterator[Layer]:
    """Decode a base64 run, yielding the whole payload if it is compressed or text-like, else its printable strings.

    The run may start with a prefix such as `v1-`. Text is then found at one of the four alignments. Compressed data
    must be read from its first byte, so decoding is also tried after each prefix separator.
    """
    prefix_ends = (
        separator.end()
        for separator in _SEPARATOR_PATTERN.finditer(run[0], 3, _MAX_PREFIX_LENGTH)
    )
    for prefix_length in (*range(4), *prefix_ends):
        encoded = run[0][prefix_length:].rstrip("=")
        data = base64.urlsafe_b64decode(
            encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
        )
        decoded = data.decode("latin-1")
        offset = run.start() + prefix_length
        if (
            prefix_length < 4
            and (_is_text(data) or _is_utf16(decoded))
            or _detect_compression(data[:_HEAD_BYTES])
        ):
            yield decoded, _Origin("base64", above, (offset, run.end()))
        elif prefix_length < 4:
            payload_origin = _Origin("base64", above, (offset, run.end()))
            for match in _PRINTABLE_STRING_PATTERN.finditer(decoded):
                # Only every third byte is aligned with a base64 character boundary.
                start = match.start() - match.start() % 3
                end = match.end()
                yield decoded[start:end], _Origin(
                    "base64", above, payload_origin.locate(start, end)
                )


def _detect_compression(data: bytes) -> str | None:
    if len(data) > 2 and data[0] & 0x8F == 8 and int.from_bytes(data[:2]) % 31 == 0:
        return "zlib"
    for codec, (magic, _) in _DECOMPRESSORS.items():
        if data.startswith(magic):
            return codec
    # Raw deflate, as used in single sign-on messages, has no header, so check whether it inflates to text.
    try:
        sample = zlib.decompressobj(_WINDOW_BITS["deflate"]).decompress(
            data, _HEAD_BYTES
        )
    except zlib.error:
        return None
    return "deflate" if _is_text(sample) else None


def _decompress(layer: str, limit: int) -> tuple[str, bytes] | None:
    """Return the codec and up to about `limit` decompressed bytes. For corrupt data, return whatever is readable."""
    if not (
        codec := _detect_compression(layer[:_HEAD_BYTES].encode("latin-1", "replace"))
    ):
        return None
    data = layer.encode("latin-1", "replace")
    content = bytearray()
    with suppress(OSError, EOFError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if codec in _WINDOW_BITS:
            content += zlib.decompressobj(_WINDOW_BITS[codec]).decompress(data, limit)
        else:
            with _DECOMPRESSORS[codec][1](io.BytesIO(data)) as reader:
                while len(content) < limit and (block := reader.read1(1 << 16)):
                    content += block
    return (codec, bytes(content)) if content else None


def _redact(text: str, secrets: list[dict], mask: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret["start"] >= cursor:
            parts += [text[cursor : secret["start"]], mask]
        cursor = max(cursor, secret["end"])
    return "".join(parts) + text[cursor:]


def _scan_texts(max_decoded_bytes: int, mask: str, texts: pa.Array) -> dict:
    results = {"secrets": [], "complete": [], "redacted": []}
    for text in texts.to_pylist():
        secrets, complete = scan_text(text, max_decoded_bytes)
        results["secrets"].append(secrets)
        results["complete"].append(complete)
        results["redacted"].append(_redact(text, secrets, mask) if secrets else None)
    return results
