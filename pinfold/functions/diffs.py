"""Minimal unified diffs, implemented as a pandas UDF because Spark has no built-in equivalent."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONTEXT_LINES = 3
MASK_CACHE_SIZE = 1024


def _lcs_lengths(old: Sequence[str], new: Sequence[str]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``old`` and each prefix of ``new``.

    Uses the bit-vector algorithm of Crochemore et al. (2001): each row of the dynamic programming table is
    a single integer whose zero bits mark where the length increases.
    """
    positions = defaultdict(list)
    for i, line in enumerate(new):
        positions[line].append(i)

    @lru_cache(MASK_CACHE_SIZE)
    def get_match_mask(line: str) -> int:
        bits = np.zeros(len(new), dtype=bool)
        bits[positions[line]] = True
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    row = all_ones = (1 << len(new)) - 1
    for line in old:
        if line in positions:
            matches = row & get_match_mask(line)
            row = ((row + matches) | (row - matches)) & all_ones
    packed = np.frombuffer(
        (row ^ all_ones).to_bytes(len(new) // 8 + 1, "little"), dtype=np.uint8
    )
    increments = np.unpackbits(packed, count=len(new), bitorder="little")
    return np.concatenate([[0], np.cumsum(increments, dtype=np.int64)])


def _common_prefix_length(old: Sequence[str], new: Sequence[str]) -> int:
    mismatches = (i for i, (left, right) in enumerate(zip(old, new)) if left != right)
    return next(mismatches, min(len(old), len(new)))


def edit_script(old: Sequence[str], new: Sequence[str]) -> Iterator[str]:
    """Yield a shortest edit script, with each line prefixed by a space, ``-`` or ``+``.

    Halving ``old`` and splitting ``new`` at the optimal point (Hirschberg, 1975) keeps memory linear in the file size.
    """
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    old_middle = old[prefix_len : len(old) - suffix_len]
    new_middle = new[prefix_len : len(new) - suffix_len]
    yield from (" " + line for line in old[:prefix_len])
    if set(old_middle).isdisjoint(new_middle):
        yield from ("-" + line for line in old_middle)
        yield from ("+" + line for line in new_middle)
    elif len(old_middle) == 1:
        match_index = new_middle.index(old_middle[0])
        yield from (
            (" " if i == match_index else "+") + line
            for i, line in enumerate(new_middle)
        )
    else:
        head = old_middle[: len(old_middle) // 2]
        tail = old_middle[len(old_middle) // 2 :]
        split = int(
            np.argmax(
                _lcs_lengths(head, new_middle)
                + _lcs_lengths(tail[::-1], new_middle[::-1])[::-1]
            )
        )
        yield from edit_script(head, new_middle[:split])
        yield from edit_script(tail, new_middle[split:])
    yield from (" " + line for line in old[len(old) - suffix_len :])


def _hunks(script: list[str]) -> Iterator[str]:
    ops = np.array([line[0] for line in script], dtype="U1")
    changed = np.flatnonzero(ops != " ")
    if not changed.size:
        return
    old_offsets, new_offsets = (
        np.concatenate([[0], np.cumsum(ops != excluded_op)]) for excluded_op in "+-"
    )

    def format_range(offsets: np.ndarray, start: int, stop: int) -> str:
        size = offsets[stop] - offsets[start]
        return f"{offsets[start] + (size > 0)},{size}"

    for group in np.split(
        changed, np.flatnonzero(np.diff(changed) > 2 * CONTEXT_LINES + 1) + 1
    ):
        start, stop = max(group[0] - CONTEXT_LINES, 0), min(
            group[-1] + CONTEXT_LINES + 1, len(script)
        )
        yield f"@@ -{format_range(old_offsets, start, stop)} +{format_range(new_offsets, start, stop)} @@"
        yield from script[start:stop]


def diff_lines(old: Sequence[str], new: Sequence[str]) -> tuple[int, int, str]:
    """Return the removed and added line counts, and the hunks that turn ``old`` into ``new``."""
    script = list(edit_script(old, new))
    return (
        len(script) - len(new),
        len(script) - len(old),
        "".join(line + "\n" for line in _hunks(script)),
    )


def unified_diff(old_lines: Column, new_lines: Column) -> Column:
    """Apply :func:`diff_lines` to each row, returning a struct of ``n_removed``, ``n_added`` and ``patch``.

    All fields are null if either input is null.
    """

    @F.pandas_udf("n_removed long, n_added long, patch string")
    def diff_batch(old_batch: pd.Series, new_batch: pd.Series) -> pd.DataFrame:
        diffs = [
            (
                (None, None, None)
                if old is None or new is None
                else diff_lines(list(old), list(new))
            )
            for old, new in zip(old_batch, new_batch)
        ]
        return pd.DataFrame(
            diffs, columns=["n_removed", "n_added", "patch"], dtype=object
        )

    return diff_batch(old_lines, new_lines)
