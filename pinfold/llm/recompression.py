"""Recompression (Jeż, 2015): a parse in which identical passages get identical interior symbols.

Each round first replaces every run of one symbol with a single run symbol. It then partitions the alphabet into
left and right symbols and replaces every adjacent left-right pair with a pair symbol. One bit of a symbol's ID
determines its side, and an *encoder* derives each new ID from the symbol's two components. The default encoder
hashes them, so all tasks agree on one global alphabet without exchanging a dictionary.

Only the boundary symbols of a passage can merge with the surrounding text. Dropping those that could merge at
each step leaves the passage's *interior*, whose symbols depend only on the passage itself.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pinfold.llm.arrays import change_mask, combine, concat_ranges

POSITION_BITS = 32

SymbolEncoder = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Level:
    """The symbol sequence at one parse level; symbol ``i`` covers the words ``bounds[i]:bounds[i + 1]``."""

    names: np.ndarray
    bounds: np.ndarray


class Interiors(NamedTuple):
    """Ranges of windows that start at word offsets ``first:last + 1`` and share the interior symbols ``low:high``."""

    first: np.ndarray
    last: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Interiors":
        return Interiors(*(column[mask] for column in self))


class WindowRanges(NamedTuple):
    """Ranges of windows that start at word offsets ``first:last + 1`` and share ``anchor`` at word offset ``place``."""

    first: np.ndarray
    last: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def _merge_adjacent_ranges(
    first: np.ndarray, last: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent window ranges that have equal values."""
    is_group_start = change_mask(*values)
    is_group_start[1:] |= first[1:] != last[:-1] + 1
    group_starts = np.flatnonzero(is_group_start)
    return [
        first[group_starts],
        last[np.roll(group_starts, -1) - 1],
        *(column[group_starts] for column in values),
    ]


def compress_runs(
    level: Level, interiors: Interiors, encoder: SymbolEncoder
) -> tuple[Level, Interiors]:
    """Compress runs. Each interior drops its first and last run, since they may extend beyond it."""
    is_run_start = change_mask(level.names)
    run_bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    symbols = level.names[run_bounds[:-1]]
    run_lengths = np.diff(run_bounds)
    runs = np.flatnonzero(run_lengths > 1)
    symbols[runs] = encoder(~symbols[runs], run_lengths[runs])
    next_run = np.cumsum(is_run_start)
    next_interiors = interiors._replace(
        low=next_run[interiors.low], high=next_run[interiors.high - 1] - 1
    )
    return Level(symbols, level.bounds[run_bounds]), next_interiors


def compress_pairs(
    level: Level, interiors: Interiors, side_bit: int, encoder: SymbolEncoder
) -> tuple[Level, Interiors]:
    """Compress left-right pairs. Each interior drops a leading right symbol and a trailing left symbol."""
    is_left = (level.names & np.uint64(1 << side_bit % 64)) != 0
    pair_starts = np.flatnonzero(is_left[:-1] > is_left[1:])
    symbols = level.names.copy()
    symbols[pair_starts] = encoder(symbols[pair_starts], symbols[pair_starts + 1])
    keep_mask = np.ones(len(level.bounds), bool)
    keep_mask[pair_starts + 1] = False
    kept_indices = np.flatnonzero(keep_mask)
    new_indices = np.cumsum(keep_mask) - 1
    next_interiors = interiors._replace(
        low=new_indices[interiors.low + ~is_left[interiors.low]],
        high=new_indices[interiors.high - is_left[interiors.high - 1]],
    )
    return Level(symbols[kept_indices[:-1]], level.bounds[kept_indices]), next_interiors


def _next_level(
    level: Level, interiors: Interiors, step: int, encoder: SymbolEncoder
) -> tuple[Level, Interiors]:
    return (
        compress_pairs(level, interiors, step, encoder)
        if step % 2
        else compress_runs(level, interiors, encoder)
    )


def compute_step_keys(
    words: np.ndarray, encoder: SymbolEncoder, step: int
) -> np.ndarray:
    """Return the two components of each symbol created at ``step``, using ``encoder`` for the earlier steps."""
    level = Level(words, np.arange(len(words) + 1))
    empty_interiors = Interiors(*np.zeros((4, 0), int))
    keys = []

    def record_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys.extend([first, second.astype(np.uint64)])
        return first

    for current_step in range(step + 1):
        level, _ = _next_level(
            level,
            empty_interiors,
            current_step,
            encoder if current_step < step else record_keys,
        )
    return np.column_stack(keys)


def compute_signatures(
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    depth: int,
    encoder: SymbolEncoder = combine,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated signatures of the passages and the length of each.

    A signature is the passage's top-level interior plus the symbols dropped at lower levels, in text order. It
    depends only on the passage's words and expands back to them, so two passages are equal if and only if their
    signatures are.
    """
    level, passage_ids, parts = (
        Level(words, np.arange(len(words) + 1)),
        np.arange(len(starts)),
        [],
    )
    passages = Interiors(passage_ids, passage_ids, starts, ends)

    def collect_symbols(low: np.ndarray, high: np.ndarray) -> None:
        indices = concat_ranges(low, high - low)
        owner_ids = np.repeat(passages.first, high - low)
        parts.append(
            (level.names[indices], owner_ids << POSITION_BITS | level.bounds[indices])
        )

    for step in range(2 * depth):
        next_level, next_interiors = _next_level(level, passages, step, encoder)
        has_interior = next_interiors.high > next_interiors.low
        word_bounds = next_level.bounds[[next_interiors.low, next_interiors.high]]
        low, high = np.where(
            has_interior, np.searchsorted(level.bounds, word_bounds), passages.high
        )
        collect_symbols(passages.low, low)
        collect_symbols(high, passages.high)
        level, passages = next_level, next_interiors.where(has_interior)
    collect_symbols(passages.low, passages.high)
    symbols, sort_keys = map(np.concatenate, zip(*parts))
    return symbols[np.argsort(sort_keys)], np.bincount(
        sort_keys >> POSITION_BITS, minlength=len(starts)
    )


def _find_widest_pairs(level: Level, interiors: Interiors) -> WindowRanges:
    """Fingerprint the adjacent symbol pair that covers the most words in each interior; ties go to the leftmost."""
    if not len(interiors.low):
        return WindowRanges(
            interiors.first, interiors.last, interiors.low, level.names[:0]
        )
    widths = np.append(level.bounds[2:] - level.bounds[:-2], 0)
    sort_keys = (-widths << POSITION_BITS) + np.arange(len(widths))
    min_keys = np.minimum.reduceat(
        sort_keys, np.column_stack([interiors.low, interiors.high - 1]).ravel()
    )[::2]
    first, last, pair_starts = _merge_adjacent_ranges(
        interiors.first, interiors.last, min_keys & (2**POSITION_BITS - 1)
    )
    return WindowRanges(
        first,
        last,
        level.bounds[pair_starts],
        combine(level.names[pair_starts], level.names[pair_starts + 1]),
    )


def anchor_windows(
    words: np.ndarray,
    starts: np.ndarray,
    window: int,
    depth: int,
    encoder: SymbolEncoder = combine,
) -> WindowRanges:
    """Assign a content-defined anchor to each window of ``window`` words. ``starts`` must be in ascending order.

    The *anchor* is the widest pair in the window's interior after ``depth`` rounds of run and pair compression, or
    at the last level where the interior still contained a pair. Identical windows therefore always get the same
    anchor, and adjacent windows usually share one.
    """
    level = Level(words, np.arange(len(words) + 1))
    interiors = Interiors(starts, starts, starts, starts + window)
    anchored_ranges = []
    for step in range(2 * depth):
        next_level, next_interiors = _next_level(level, interiors, step, encoder)
        is_exhausted = next_interiors.high - next_interiors.low < 2
        if is_exhausted.any():
            anchored_ranges.append(
                _find_widest_pairs(level, interiors.where(is_exhausted))
            )
            next_interiors = next_interiors.where(~is_exhausted)
        level = next_level
        interiors = (
            Interiors(*_merge_adjacent_ranges(*next_interiors))
            if step % 2
            else next_interiors
        )
    anchored_ranges.append(_find_widest_pairs(level, interiors))
    columns = [np.concatenate(parts) for parts in zip(*anchored_ranges)]
    order = np.argsort(columns[0], kind="stable")
    return WindowRanges(*_merge_adjacent_ranges(*(column[order] for column in columns)))
