"""Decode nested text encodings layer by layer, tracking each character's offsets in the original text.

A worklist applies every decoder to every layer until no new layer appears. Layers are deduplicated by content and
source span, which breaks cycles such as an archive that contains itself.

There is no limit on depth or decoded size, but memory stays bounded. Only the span around an escape is decoded,
and archives are streamed in overlapping chunks, each of which is fully processed before the next.
"""

import binascii
import bz2
import codecs
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice, pairwise
from urllib.parse import unquote

import numpy as np

# One percent-encoded character, with its UTF-8 continuation bytes.
PERCENT_ESCAPES = re.compile(r"%[0-9A-Fa-f]{2}(?:%[89ABab][0-9A-Fa-f])*")
# Invisible characters, and the full-width and mathematical variants of ASCII.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
OBFUSCATED_CHAR = f"[{INVISIBLE}\uff01-\uff5e\U0001d400-\U0001d7ff]"
UNICODE_ESCAPES = re.compile(
    r"\\u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\u\{[0-9A-Fa-f]{1,5}\}|\\x[0-9A-Fa-f]{2}|\\[\\/\"']"
    rf"|&#[0-9]{{1,7}};|&#[xX][0-9A-Fa-f]{{1,6}};|&(?:amp|quot|apos|equals|colon|percnt|lowbar);|{OBFUSCATED_CHAR}"
)
# Standard and URL-safe base64. A run continues across line breaks if wrapped at the usual 64 or 76 characters.
BASE64_CHAR = "[A-Za-z0-9+/_-]"
FULL_LINE = rf"(?:{BASE64_CHAR}{{64}}|{BASE64_CHAR}{{76}})\r?\n"
BASE64_RUN = re.compile(
    rf"(?<!{BASE64_CHAR})(?={BASE64_CHAR}{{12}})(?:{FULL_LINE})*{BASE64_CHAR}+=*"
)
PLAIN_WORDS = re.compile(r"[A-Za-z][a-z]*(?:[-_/][a-z]+)*")
URL_SAFE = str.maketrans("-_", "+/")
UNREADABLE = re.compile("[\x00-\x08\x0e-\x1f\udc80-\udcff]")
MIN_READABLE = 9
# Characters that can appear in a plain or encoded credential, excluding whitespace and comma separators.
ENCODED_CHAR = rf"""[A-Za-z0-9+/_.=~"':%\\&#;{{}}!*()\-{OBFUSCATED_CHAR[1:-1]}]"""
# Maximum extent of a credential from any of its characters: 12 more tokens, plus any number of base64 lines.
ENCODED_CONTEXT = re.compile(
    rf"{ENCODED_CHAR}*+(?:[\s,]++(?:{ENCODED_CHAR}{{40,}}+\s++)*+{ENCODED_CHAR}*+){{0,12}}"
)
# Magic bytes of gzip, bzip2, xz and zlib streams, and their decompressors keyed by first byte.
ARCHIVE_MAGIC = re.compile(
    "\x1f\udc8b\x08|BZh[1-9]1AY|\udcfd7zXZ\x00|x[\x01\udc9c\udcda\u0680-\u06bf]|\\Ax\\^"
)
DECOMPRESSORS = {
    b"\x1f": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    b"B": bz2.BZ2Decompressor,
    b"\xfd": partial(lzma.LZMADecompressor, memlimit=1 << 27),
    b"x": zlib.decompressobj,
}
# Chunk size of decompressed content in bytes, and the overlap with the previous chunk in characters.
PIECE_BYTES = 1 << 19
OVERLAP = 1 << 16
INITIAL_READ_SIZE = 1 << 10
# Prefilter that matches every decodable text and is compatible with linear-time regex engines.
MAY_BE_ENCODED = "|".join(
    [
        PERCENT_ESCAPES.pattern,
        UNICODE_ESCAPES.pattern,
        f"{BASE64_CHAR}{{6}}[A-Z0-9+/_=-]|{BASE64_CHAR}[A-Z0-9+/_-]{BASE64_CHAR}{{6}}|[0-9+/_-]{BASE64_CHAR}{{11}}|{BASE64_CHAR}{{64}}",
    ]
)


@dataclass(frozen=True)
class Layer:
    """Text produced by the decoders in ``path``. Character ``i`` maps to ``starts[i]:ends[i]`` in the original.

    Invalid UTF-8 bytes are stored as lone surrogates. If the layer may be truncated at a chunk boundary,
    ``onward`` streams it from its start through the following chunks.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...] = ()
    onward: Callable[[], Iterable[str]] | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer to its source span in the original text."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def read_from(self, start: int) -> Iterator[str]:
        """Yield text chunks from ``start`` on. The first is small, since most archive matches are false positives."""
        for text in self.onward() if self.onward else [self.text]:
            bounds = chain(
                [start],
                range(start + INITIAL_READ_SIZE, len(text), PIECE_BYTES),
                [len(text)],
            )
            yield from (text[low:high] for low, high in pairwise(bounds) if low < high)
            start = max(start - len(text), 0)

    def continued(
        self, start: int, decode: Callable[[Iterable[str]], Iterable[str]]
    ) -> Callable | None:
        """Return the ``onward`` callback for an inner layer decoded from ``start``, or None if this layer has none."""
        return self.onward and (lambda: decode(self.read_from(start)))


Decoder = Callable[[Layer], Iterator[Layer]]


def _from_bytes(
    data: bytes, starts: np.ndarray, ends: np.ndarray, path: tuple[str, ...]
) -> Layer:
    """Decode UTF-8 bytes into a layer, converting source offsets from per-byte to per-character."""
    text = data.decode(errors="surrogateescape")
    if len(text) < len(data):
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        sizes = np.where(
            code_points >> 8 == 0xDC,
            1,
            1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right"),
        )
        byte_ends = np.cumsum(sizes)
        starts = starts[byte_ends - sizes]
        ends = ends[byte_ends - 1]
    return Layer(text, starts, ends, path)


@dataclass(frozen=True)
class EscapeDecoder:
    """A decoder that replaces each match of ``pattern`` with the result of calling ``read`` on it."""

    name: str
    pattern: re.Pattern
    read: Callable[[str], str]

    def _stretches(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans that could hold a credential containing an escape, merging adjacent spans."""
        reverse_text, start, end = None, 0, 0
        while match := self.pattern.search(text, end):
            reverse_text = reverse_text or text[::-1]
            left = (
                len(text)
                - ENCODED_CONTEXT.match(
                    reverse_text, len(text) - match.start(), len(text) - end
                ).end()
            )
            if left > end:
                yield from [(start, end)] if end else []
                start = left
            cursor, end = match.start(), match.end()
            while last_match := deque(
                self.pattern.finditer(text, cursor, end), maxlen=1
            ):
                cursor = end
                end = max(ENCODED_CONTEXT.match(text, last_match[0].end()).end(), end)
        yield from [(start, end)] if end else []

    def _replaced(self, parts: Iterable[str]) -> Iterator[str]:
        """Unescape a stream of text chunks, buffering any possibly incomplete escape at the end of a chunk."""
        split_pattern = re.compile(
            rf"({self.pattern.pattern})|([%\\&][^%\\&]{{0,9}}\Z)"
        )
        pending = ""
        for part in parts:
            fields = split_pattern.split(pending + part)
            pending = "".join(filter(None, fields[2::3]))
            decoded = [self.read(escape) if escape else "" for escape in fields[1::3]]
            yield "".join(chain.from_iterable(zip(fields[::3], [*decoded, ""])))
        yield pending

    def __call__(self, layer: Layer) -> Iterator[Layer]:
        """Yield each span with its escapes decoded in context, so a partly escaped secret is recovered in full."""
        for start, end in self._stretches(layer.text):
            parts, cursor, char_counts, ends = (
                [],
                start,
                np.ones(end - start, np.int32),
                layer.ends[start:end].copy(),
            )
            for escape in self.pattern.finditer(layer.text, start, end):
                parts += [layer.text[cursor : escape.start()], self.read(escape[0])]
                escape_start = escape.start() - start
                escape_end = escape.end() - start
                cursor = escape.end()
                char_counts[escape_start:escape_end] = 0
                char_counts[escape_start], ends[escape_start] = (
                    len(parts[-1]),
                    ends[escape_end - 1],
                )
            source_offsets = (
                np.repeat(offsets, char_counts)
                for offsets in (layer.starts[start:end], ends)
            )
            text = "".join(parts) + layer.text[cursor:end]
            continuation = layer.continued(start, self._replaced)
            yield Layer(text, *source_offsets, (*layer.path, self.name), continuation)


def _read_unicode_escape(escape: str) -> str:
    if escape.startswith("&"):
        return html.unescape(escape)
    if escape.startswith("\\"):
        code_point = (
            int(escape[2:].strip("{}"), 16) if len(escape) > 2 else ord(escape[1])
        )
        return "\ufffd" if 0xD800 <= code_point <= 0xDFFF else chr(code_point)
    return "" if escape in INVISIBLE else unicodedata.normalize("NFKC", escape)


def _base64_content(parts: Iterable[str]) -> Iterator[str]:
    """Incrementally decode the base64 run at the start of a stream of text chunks."""
    buffer = ""
    for part in parts:
        run = re.match(rf"(?:{BASE64_CHAR}++|[\r\n])*+", part)[0]
        buffer += "".join(run.translate(URL_SAFE).split())
        aligned_length = len(buffer) // 4 * 4
        yield binascii.a2b_base64(buffer[:aligned_length]).decode(
            errors="surrogateescape"
        )
        buffer = buffer[aligned_length:]
        if len(run) < len(part):
            break
    if len(buffer) > 1:
        yield binascii.a2b_base64(buffer + "==").decode(errors="surrogateescape")


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Yield a layer for each base64 run that decodes to some readable text or to an archive.

    Up to four alignments are tried, since unrelated characters may precede the encoded data.
    """
    for run in BASE64_RUN.finditer(layer.text):
        if PLAIN_WORDS.fullmatch(run[0]):
            continue
        chars = np.frombuffer(run[0].translate(URL_SAFE).encode(), np.uint8)
        positions = np.flatnonzero((chars > ord(" ")) & (chars != ord("=")))
        for shift in range(4):
            aligned = positions[
                shift : len(positions) - ((len(positions) - shift) % 4 == 1)
            ]
            data = binascii.a2b_base64(chars[aligned].tobytes() + b"==")
            text = data.decode(errors="surrogateescape")
            is_archive = ARCHIVE_MAGIC.match(text)
            readable_runs = UNREADABLE.split(text)
            if is_archive or max(map(len, readable_runs)) >= MIN_READABLE:
                char_idx = np.arange(len(data)) * 4 // 3
                ends = layer.ends[
                    run.start() + np.append(aligned[char_idx[:-1] + 1], len(chars) - 1)
                ]
                inner = _from_bytes(
                    data,
                    layer.starts[run.start() + aligned[char_idx]],
                    ends,
                    (*layer.path, "base64"),
                )
                yield replace(
                    inner, onward=layer.continued(run.start() + shift, _base64_content)
                )
            if is_archive or len(readable_runs) == 1:
                break


def _decompress(layer: Layer, start: int) -> Iterator[tuple[bytes, int]]:
    """Yield (content, total input bytes consumed) for the archive at ``start``, stopping at corrupt data."""
    decompressor, bytes_read = None, 0
    for part in layer.read_from(start):
        data = part.encode(errors="surrogateescape")
        decompressor = decompressor or DECOMPRESSORS[data[:1]]()
        bytes_read = bytes_read + len(data)
        is_drained = False
        while not is_drained:
            try:
                content = decompressor.decompress(data, PIECE_BYTES)
            except (zlib.error, lzma.LZMAError, OSError):
                return
            yield content, bytes_read - len(decompressor.unused_data)
            if decompressor.eof:
                return
            data = getattr(decompressor, "unconsumed_tail", b"")
            is_drained = len(content) < PIECE_BYTES


def _archive_chunks(layer: Layer, start: int) -> Iterator[Layer]:
    """Yield an archive's decompressed content in overlapping chunks.

    Each chunk maps to the source span of the whole archive, whose end is found by a first decompression pass.
    """
    size = max(
        (consumed for _, consumed in deque(_decompress(layer, start), maxlen=1)),
        default=1,
    )
    archive = (
        layer.text[start : start + size]
        .encode(errors="surrogateescape")[:size]
        .decode(errors="surrogateescape")
    )
    span = layer.origin(start, min(start + len(archive), len(layer.text)))
    path = (*layer.path, "compressed")

    def read_content() -> Iterator[str]:
        return codecs.iterdecode(
            (data for data, _ in _decompress(layer, start)), "utf-8", "surrogateescape"
        )

    def read_remaining(n_read: int, *buffered: str) -> Iterator[str]:
        yield from buffered
        yield from islice(read_content(), n_read, None)

    text = ""
    for n_read, (part, next_part) in enumerate(
        pairwise(chain(read_content(), [""])), 2
    ):
        text = text[-OVERLAP:] + part
        offsets = (np.broadcast_to(bound, len(text)) for bound in span)
        yield Layer(
            text,
            *offsets,
            path,
            partial(read_remaining, n_read, text, next_part) if next_part else None,
        )


DECODERS: list[Decoder] = [
    EscapeDecoder("url", PERCENT_ESCAPES, partial(unquote, errors="surrogateescape")),
    EscapeDecoder("unicode", UNICODE_ESCAPES, _read_unicode_escape),
    _decode_base64,
]


def decode_layers(text: str, decoders: Sequence[Decoder] = DECODERS) -> Iterator[Layer]:
    """Yield the original text and every layer decoded from it, parents before children.

    ``stack`` holds the archives being read, each with the set of layers already seen in its current chunk.
    """
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    stack = [(iter([Layer(text, offsets[:-1], offsets[1:])]), set())]
    while stack:
        chunks, seen_in_chunk = stack[-1]
        worklist, archives = deque(islice(chunks, 1)), []
        seen_in_chunk.clear()
        if not worklist:
            stack.pop()
        while worklist:
            layer = worklist.popleft()
            if not layer.text:
                continue
            digest = hashlib.blake2b(
                layer.text.encode(errors="surrogatepass"), digest_size=16
            ).digest()
            dedup_key = (digest, *layer.origin(0, len(layer.text)))
            if not any(dedup_key in seen for _, seen in stack):
                seen_in_chunk.add(dedup_key)
                yield layer
                worklist.extend(inner for decode in decoders for inner in decode(layer))
                archives += [
                    _archive_chunks(layer, match.start())
                    for match in ARCHIVE_MAGIC.finditer(layer.text)
                ]
        if archives:
            stack.append((chain.from_iterable(archives), set()))
