"""NumPy helpers for ragged arrays: many short sequences stored in one flat array.

Sequence ``i`` occupies ``offsets[i]:offsets[i + 1]`` of the flat array.
"""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
INVERSE_GAMMA = np.uint64(pow(int(GAMMA), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit fingerprint of each ordered pair."""
    return mix(first * GAMMA + np.asarray(second).astype(np.uint64, copy=False))


def ngram_fingerprints(values: np.ndarray, size: int) -> np.ndarray:
    """Return a fingerprint of each n-gram of ``size`` values, indexed by start position."""
    n_ngrams = max(len(values) - size + 1, 0)
    hashes = values[:n_ngrams].copy()
    for offset in range(1, size):
        hashes *= GAMMA
        hashes += values[offset : offset + n_ngrams]
    return mix(hashes)


def span_fingerprints(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a fingerprint of each ``values[start:end]``, using prefix sums for constant time per span."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(values), GAMMA)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(prefix_sums), INVERSE_GAMMA))
    return combine(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts],
        ends - starts,
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence sizes to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of ``length`` positions that is true inside any ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def true_runs(
    mask: np.ndarray, sequence_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at sequence boundaries."""
    boundaries = np.append(np.flatnonzero(change_mask(mask, sequence_ids)), len(mask))
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def batch_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive batches whose total size exceeds ``limit`` by at most one item."""
    boundaries = np.append(
        np.flatnonzero(change_mask(sizes_to_offsets(sizes)[:-1] // limit)), len(sizes)
    )
    return [
        slice(start, end)
        for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
    ]


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    offsets = sizes_to_offsets(sizes) * values.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def span_lists(
    starts: np.ndarray, ends: np.ndarray, sequence_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans of the flat array into one list per sequence, relative to that sequence's start."""
    rows = sequence_ids[starts]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return to_list_array(spans, np.bincount(rows, minlength=len(offsets) - 1))


def list_sizes(column: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 if it is null."""
    return column.value_lengths().fill_null(0).to_numpy()
