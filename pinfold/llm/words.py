"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

import hashlib
import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pinfold.llm.arrays import (
    GAMMA,
    sizes_to_offsets,
    mix,
    segment_ids,
    concat_ranges,
    segment_sum,
)

# Words longer than this many bytes are hashed one at a time.
MAX_VECTORIZED_LENGTH = 64
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given byte values to 1 and all others to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


def all_bytes_but(excluded: bytes) -> bytes:
    """Build a byte class that matches every byte not in ``excluded``."""
    return byte_class(set(range(256)) - set(excluded))


NON_SPACE = all_bytes_but(string.whitespace.encode())
ALPHANUMERIC = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)


def strings_from_bytes(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a UTF-8 buffer and the byte length of each string."""
    return pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(sizes_to_offsets(sizes)), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into the concatenated UTF-8 ``data``.

    Text ``i`` spans bytes ``text_bounds[i]:text_bounds[i + 1]`` and words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_byte_class: bytes = NON_SPACE) -> "Words":
        """Tokenize texts into maximal runs of bytes in ``word_byte_class``. Null texts yield no words."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offset_buffer, data_buffer = texts.buffers()
        text_bounds = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = (
            data_buffer[text_bounds[0] : text_bounds[-1]].to_pybytes()
            if data_buffer
            else b""
        )
        text_bounds = text_bounds - text_bounds[0]
        in_word = np.frombuffer(data.translate(word_byte_class), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            data,
            text_bounds,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return segment_ids(self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return strings_from_bytes(
            np.frombuffer(self.data, np.uint8)[self.inside], self.ends - self.starts
        )

    def count_bytes(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given byte class."""
        return segment_sum(
            np.frombuffer(self.data.translate(class_table), np.uint8), self.text_bounds
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and machines."""
        octets = self.octets()
        sizes = self.ends - self.starts
        hashes = mix(
            (octets[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            ^ (sizes.view(np.uint64) * GAMMA)
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, MAX_VECTORIZED_LENGTH, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = mix(
                hashes[pending]
                ^ (
                    octets[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
                )
            )
            pending = pending[bytes_left > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return hashes
