"""Detect benchmark contamination in documents with a prefix-filtered containment join.

Each window of a benchmark item is a set of positional word shingles. A document span of the same length
*contains* the window if it has a given fraction of those shingles at the same offsets. The default requires all of
them, which is an exact match. A span missing at most ``k`` shingles must match one of any ``k + 1``, so:

1. Count the corpus frequency of each benchmark shingle in one pass, to rank the shingles by rarity.
2. Prefix filter: join only the ``k + 1`` rarest shingles of each window with the document shingles.
3. Length and position filters: drop a candidate if the document is too short or the shingle too near either end.
4. Verify the remaining candidates word by word.

A small benchmark is shipped to every task, so the corpus is never shuffled. A benchmark larger than ``block_bytes``
is hash-partitioned into blocks of about that size, which are joined sequentially. Each block rescans the corpus, so
beyond ``max_blocks`` the same steps run as Spark joins (:mod:`pinfold.llm.containment`), with the same result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm import arrays
from pinfold.llm.containment import (
    SHINGLE_WORDS,
    find_contained_windows,
    item_windows,
    tokenize_words,
    min_shingle_overlap,
)
from pinfold.llm.tasks import SPANS_TYPE, Columns, map_partitions, store, make_text_udf
from pinfold.llm.words import Words
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join

CANDIDATE_BATCH_SIZE = 1 << 18
HITS_SCHEMA = f"n_words long, n_hit long, spans {SPANS_TYPE}, items array<string>"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: the ``window`` size in words, and the fraction of shingles that must match (``containment``).

    ``block_bytes`` and ``max_blocks`` affect performance only, not the result.
    """

    window: int = 10
    containment: float = 1.0
    block_bytes: int = 4 << 20
    max_blocks: int = 8

    def __post_init__(self):
        if self.window < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "a window needs a word, and containment must be above 0 and at most 1"
            )


class Postings(NamedTuple):
    """An inverted index from dense integer keys (0, 1, 2, ...) to lists of values."""

    bounds: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, n_keys: int) -> "Postings":
        return cls(
            arrays.sizes_to_offsets(np.bincount(keys, minlength=n_keys)),
            values[np.argsort(keys)],
        )

    def sizes(self, keys: np.ndarray) -> np.ndarray:
        return self.bounds[keys + 1] - self.bounds[keys]

    def join(self, keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each row with every value in its key's posting list."""
        sizes = self.sizes(keys)
        return (
            np.repeat(rows, sizes),
            self.values[arrays.concat_ranges(self.bounds[keys], sizes)],
        )


class WindowSet:
    """Deduplicated item windows of one ``size``, stored as offsets (``starts``) into the hashed item ``words``."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        items: np.ndarray,
        size: int,
        containment: float,
    ):
        fingerprints = arrays.span_fingerprints(words, starts, starts + size)
        _, first_indices, window_ids = np.unique(
            fingerprints, return_index=True, return_inverse=True
        )
        self.words = words
        self.starts = starts[first_indices]
        self.size = size
        window_item_pairs = np.unique(window_ids << 32 | items)
        self.items = Postings.of(
            window_item_pairs >> 32, window_item_pairs & 0xFFFFFFFF, len(first_indices)
        )
        self.shingle_words = min(size, SHINGLE_WORDS)
        self.n_shingles = size - self.shingle_words + 1
        self.needed = min_shingle_overlap(self.n_shingles, containment)
        self.shingles = np.unique(self._window_shingles())

    def _window_shingles(self) -> np.ndarray:
        shingles = arrays.ngram_fingerprints(self.words, self.shingle_words)
        return shingles[self.starts[:, None] + np.arange(self.n_shingles)]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.shingles)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and shingle id of each occurrence of this set's shingles in ``words``."""
        shingle_ids = self._index.get_indexer(
            arrays.ngram_fingerprints(words, self.shingle_words)
        )
        positions = np.flatnonzero(shingle_ids >= 0)
        return positions, shingle_ids[positions]

    def prefixes(self, frequencies: np.ndarray) -> Postings:
        """Build an index from each shingle to the (window, offset) pairs where it occurs in a prefix."""
        shingle_ids = np.searchsorted(self.shingles, self._window_shingles())
        offsets = np.argsort(frequencies[shingle_ids], axis=1, kind="stable")[
            :, : self.n_shingles - self.needed + 1
        ]
        window_ids = np.repeat(np.arange(len(shingle_ids)), offsets.shape[1])
        offsets = offsets.ravel()
        return Postings.of(
            shingle_ids[window_ids, offsets],
            np.column_stack([window_ids, offsets]),
            len(self.shingles),
        )

    def matches(
        self, words: Words, hashes: np.ndarray, prefixes: Postings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start positions, window ids) for the spans that contain a window."""
        positions, shingle_ids = self.occurrences(hashes)
        long_enough = (
            words.counts[np.searchsorted(words.bounds, positions, "right") - 1]
            >= self.size
        )
        positions = positions[long_enough]
        shingle_ids = shingle_ids[long_enough]
        for batch in arrays.batch_slices(
            prefixes.sizes(shingle_ids), CANDIDATE_BATCH_SIZE
        ):
            hit_positions, entries = prefixes.join(shingle_ids[batch], positions[batch])
            starts = hit_positions - entries[:, 1]
            next_doc = np.searchsorted(words.bounds, hit_positions, "right")
            in_bounds = (starts >= words.bounds[next_doc - 1]) & (
                starts + self.size <= words.bounds[next_doc]
            )
            starts = starts[in_bounds]
            window_ids = entries[in_bounds, 0]
            offsets = np.arange(self.size)
            is_equal = (
                hashes[starts[:, None] + offsets]
                == self.words[self.starts[window_ids, None] + offsets]
            )
            is_match = (
                sliding_window_view(is_equal, self.shingle_words, axis=1)
                .all(axis=2)
                .sum(axis=1)
                >= self.needed
            )
            yield starts[is_match], window_ids[is_match]


def _window_sets(texts: pa.Array, config: MatchConfig) -> list[WindowSet]:
    words = tokenize_words(texts)
    hashes, (starts, items, sizes) = words.fingerprints(), item_windows(
        words, config.window
    )
    return [
        WindowSet(
            hashes,
            starts[sizes == size],
            items[sizes == size],
            size,
            config.containment,
        )
        for size in np.unique(sizes).tolist()
    ]


def _shingle_counts(
    chunks: Iterator[pa.RecordBatch], sets: list[WindowSet]
) -> Iterator[Columns]:
    for chunk in chunks:
        hashes = tokenize_words(chunk["text"]).fingerprints()
        for set_id, windows in enumerate(sets):
            shingles, counts = np.unique(
                windows.occurrences(hashes)[1], return_counts=True
            )
            yield {
                "set": np.full(len(counts), set_id),
                "shingle": shingles,
                "n": counts,
            }


def _prefix_indexes(
    texts: DataFrame, sets: list[WindowSet]
) -> list[tuple[WindowSet, Postings]]:
    """Build a block's prefix indexes from corpus-wide shingle counts, collecting at most one row per shingle."""
    counts_df = map_partitions(
        texts, partial(_shingle_counts, sets=sets), "set int, shingle long, n long"
    )
    table = counts_df.groupBy("set", "shingle").sum("n").toArrow()
    set_ids, shingles, counts = (column.to_numpy() for column in table.columns)
    return [
        (
            windows,
            windows.prefixes(
                np.bincount(
                    shingles[set_ids == i], counts[set_ids == i], len(windows.shingles)
                )
            ),
        )
        for i, windows in enumerate(sets)
    ]


def _summarize_hits(words: Words, is_hit: np.ndarray, items: pa.ListArray) -> Columns:
    doc_indices = words.owners()
    return {
        "n_words": words.counts,
        "n_hit": arrays.segment_sum(is_hit, words.bounds),
        "spans": arrays.span_lists(
            *arrays.true_runs(is_hit, doc_indices), doc_indices, words.bounds
        ),
        "items": items,
    }


def _block_hits(
    texts: pa.Array, indexes: list[tuple[WindowSet, Postings]], item_ids: pa.Array
) -> Columns:
    words = tokenize_words(texts)
    hashes = words.fingerprints()
    doc_indices = words.owners()
    is_hit = np.zeros(len(words), bool)
    pairs = np.zeros(0, np.int64)
    for windows, prefixes in indexes:
        for starts, window_ids in windows.matches(words, hashes, prefixes):
            is_hit[starts[:, None] + np.arange(windows.size)] = True
            doc_window_pairs = np.unique(doc_indices[starts] << 32 | window_ids)
            rows, items = windows.items.join(
                doc_window_pairs & 0xFFFFFFFF, doc_window_pairs >> 32
            )
            pairs = np.union1d(pairs, rows << 32 | items)
    items = arrays.to_list_array(
        item_ids.take(pairs & 0xFFFFFFFF),
        np.bincount(pairs >> 32, minlength=len(texts)),
    )
    return _summarize_hits(words, is_hit, items)


def _merge_hits(texts: pa.Array, spans: pa.ListArray, items: pa.ListArray) -> Columns:
    words = tokenize_words(texts)
    doc_offsets = words.bounds[arrays.segment_ids(arrays.list_sizes(spans))]
    is_hit = arrays.coverage_mask(
        len(words),
        *(bound.to_numpy() + doc_offsets for bound in spans.flatten().flatten()),
    )
    return _summarize_hits(
        words, is_hit, arrays.to_list_array(items.flatten(), arrays.list_sizes(items))
    )


def _with_block_hits(
    df: DataFrame, block_df: DataFrame, config: MatchConfig
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in block_df.toArrow().columns)
    indexes = _prefix_indexes(df.select("text"), _window_sets(texts, config))
    hits_udf = make_text_udf(
        partial(_block_hits, indexes=indexes, item_ids=item_ids), HITS_SCHEMA
    )
    return df.withColumn("hits", hits_udf("text"))


def _hits_by_blocks(
    texts: DataFrame, items: DataFrame, config: MatchConfig, n_blocks: int
) -> DataFrame:
    hit_dfs = []
    for block_id in range(n_blocks):
        hits_df = _with_block_hits(
            texts, items.where(F.pmod(F.xxhash64("*"), n_blocks) == block_id), config
        )
        hit_dfs.append(
            store(
                hits_df.where("hits.n_hit > 0").select(
                    "digest", "hits.spans", "hits.items"
                )
            )
        )
    agg_exprs = [
        F.flatten(F.collect_set(column)).alias(column) for column in ("spans", "items")
    ]
    return reduce(DataFrame.union, hit_dfs).groupBy("digest").agg(*agg_exprs)


def _with_hits(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``hits``."""
    df = documents.select(F.struct("*").alias("row"), F.col("text").cast("string"))
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    size_bytes = (
        items_df.selectExpr(
            "sum(16 + octet_length(concat_ws('', item_id, text)))"
        ).first()[0]
        or 0
    )
    n_blocks = math.ceil(size_bytes / config.block_bytes)
    if n_blocks <= 1:
        return _with_block_hits(df, items_df, config)
    df = df.withColumn("digest", F.unhex(F.md5("text")))
    if n_blocks <= config.max_blocks:
        hits_df = _hits_by_blocks(df.drop("row"), items_df, config, n_blocks)
    else:
        hits_df = find_contained_windows(
            df.drop("row"), items_df, config.window, config.containment
        )
    joined_df = skew_safe_join(df, materialize_with_stats(hits_df).join_side, "digest")
    return joined_df.withColumn(
        "hits", make_text_udf(_merge_hits, HITS_SCHEMA)("text", "spans", "items")
    )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans`` and matching benchmark ``items``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII
    characters, with A to Z lowercased. An item shorter than the window size is a single window, and an item with
    no words never matches. ``items`` holds distinct ids, sorted as strings; an item with a null id still produces
    hits but is not listed.

    A null text has no words, and long texts are never truncated. Duplicate rows and rows with a null ``doc_id`` are
    searched like any other, and extra columns are ignored. An empty benchmark produces no hits, and empty
    ``documents`` produce no rows.
    """
    return _with_hits(documents.select("doc_id", "text"), benchmark, config).selectExpr(
        "row.doc_id",
        "hits.n_words",
        "hits.n_hit",
        "hits.spans",
        "array_sort(array_distinct(array_compact(hits.items))) AS items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a hit, preserving all input columns."""
    return (
        _with_hits(documents, benchmark, config).where("hits.n_hit = 0").select("row.*")
    )
