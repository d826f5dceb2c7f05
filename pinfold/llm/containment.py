"""Prefix-filtered containment join implemented with Spark joins, for benchmarks too large to broadcast.

Both sides are exploded into shingles. The corpus is shuffled once, at one row per word, regardless of benchmark
size, and later steps see only the shingles that also occur in the benchmark. Duplicate texts and duplicate windows
are processed once. A tiled join handles skew from shingles that occur in many texts and many prefixes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinfold.llm import arrays
from pinfold.llm.tasks import Columns, map_chunks, map_partitions, store
from pinfold.llm.words import ALPHANUMERIC, Words
from pinfold.scale.joins import skew_safe_join, tiled_join

SHINGLE_WORDS = 4
WINDOW_SCHEMA = (
    "item_id string, window long, size int, needed int, shingles array<long>"
)
OCCURRENCE_SCHEMA = "digest binary, n_words int, place int, shingle long"


def tokenize_words(texts: pa.Array) -> Words:
    """Split texts into runs of letters, digits and non-ASCII characters, lowercasing ASCII letters only."""
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC)


def item_windows(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start word index, item index and size of each sliding window. A short item is a single window."""
    window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_indices = arrays.segment_ids(window_counts)
    return (
        arrays.concat_ranges(words.bounds[:-1], window_counts),
        item_indices,
        np.minimum(words.counts, window)[item_indices],
    )


def min_shingle_overlap(n_shingles: int, containment: float) -> int:
    """Return the minimum number of a window's shingles that a text span must match."""
    return max(math.ceil(round(containment * n_shingles, 9)), 1)


def _window_rows(chunk: pa.RecordBatch, window: int, containment: float) -> Columns:
    words = tokenize_words(chunk["text"])
    hashes, (starts, item_indices, sizes) = words.fingerprints(), item_windows(
        words, window
    )
    widths = np.minimum(sizes, SHINGLE_WORDS)
    shingle_counts = sizes - widths + 1
    shingle_starts = arrays.concat_ranges(starts, shingle_counts)
    shingles = arrays.span_fingerprints(
        hashes, shingle_starts, shingle_starts + np.repeat(widths, shingle_counts)
    )
    return {
        "item_id": chunk["item_id"].take(item_indices),
        "window": arrays.span_fingerprints(hashes, starts, starts + sizes).view(
            np.int64
        ),
        "size": sizes,
        "needed": np.array(
            [min_shingle_overlap(count, containment) for count in range(window + 1)]
        )[shingle_counts],
        "shingles": arrays.to_list_array(shingles.view(np.int64), shingle_counts),
    }


def _shingle_rows(
    chunks: Iterator[pa.RecordBatch], widths: list[int]
) -> Iterator[Columns]:
    for chunk in chunks:
        words = tokenize_words(chunk["text"])
        hashes = words.fingerprints()
        sequence_ids = words.owners()
        for width in widths:
            starts = words.window_starts(width)
            rows = sequence_ids[starts]
            yield {
                "digest": chunk["digest"].take(rows),
                "n_words": words.counts[rows],
                "place": starts - words.bounds[rows],
                "shingle": arrays.span_fingerprints(
                    hashes, starts, starts + width
                ).view(np.int64),
            }


def _prefixes(window_shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingles for prefix filtering: one more than the number of mismatches allowed."""
    with_counts = skew_safe_join(
        window_shingles, matches.groupBy("shingle").count(), "shingle"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.zeroifnull("count"), "offset")
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).where(
        "rarity <= n_shingles - needed + 1 AND count > 0"
    )
    return prefixes.select("shingle", "window", "offset", "size", "needed")


def find_contained_windows(
    texts: DataFrame, items: DataFrame, window: int, containment: float
) -> DataFrame:
    """Return the matching word ``spans`` and ``items`` for each ``digest`` whose ``text`` contains an item's window.

    Spans may overlap, and items with a null id are not listed.
    """
    windows = store(
        map_chunks(
            items,
            partial(_window_rows, window=window, containment=containment),
            WINDOW_SCHEMA,
        )
    )
    window_shingles = windows.dropDuplicates(["window"]).selectExpr(
        "window",
        "size",
        "needed",
        "size(shingles) AS n_shingles",
        "posexplode(shingles) AS (offset, shingle)",
    )
    widths = [
        width
        for (width,) in windows.select(F.least("size", F.lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    occurrences = map_partitions(
        texts, partial(_shingle_rows, widths=widths), OCCURRENCE_SCHEMA
    )
    matches = store(
        skew_safe_join(
            occurrences,
            window_shingles.select("shingle").distinct(),
            "shingle",
            "left_semi",
        ).distinct()
    )

    candidates = (
        tiled_join(store(_prefixes(window_shingles, matches)), matches, ["shingle"])
        .where("place >= offset AND place - offset + size <= n_words")
        .selectExpr(
            "digest", "bigint(place - offset) AS start", "window", "size", "needed"
        )
        .distinct()
    )
    expected = skew_safe_join(
        candidates,
        window_shingles.select("window", "offset", "shingle"),
        "window",
        "inner",
    )
    expected = expected.withColumn("place", F.expr("int(start + offset)"))
    verified = store(
        expected.join(matches, ["digest", "place", "shingle"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
        .where("count >= needed")
        .selectExpr("digest", "window", "struct(start, start + size AS end) AS span")
    )
    item_hits = tiled_join(
        windows.select("window", "item_id"),
        verified.select("window", "digest").distinct(),
        ["window"],
    )
    spans = verified.groupBy("digest").agg(F.collect_set("span").alias("spans"))
    return spans.join(
        item_hits.groupBy("digest").agg(F.collect_set("item_id").alias("items")),
        "digest",
    )
