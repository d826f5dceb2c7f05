"""Deduplicate long passages across documents, keeping them in the earliest document.

Recompression assigns every window of words an anchor: a high-level symbol shared by all identical windows.
Consecutive windows with the same anchor form a *stretch*, which gives about one row per ten words instead of one
per word. Three global aggregations then narrow the search, each a partial aggregate and a join that Spark can
split when a very common passage causes skew:

1. Anchors that occur in only one document are dropped. This eliminates nearly all of a corpus.
2. A stretch that exactly matches one in an earlier document is marked as a duplicate in full. This handles exact
   copies and the interior of long duplicate passages.
3. Differing stretches with the same anchor, such as at the ends of a duplicate, are compared window by window.

There are no false negatives. By default, two passages match when both their anchors and the 64-bit fingerprints of
their words are equal. With a dictionary (see :mod:`pinfold.llm.symbol_dictionary`), their symbols must match exactly.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import (
    coverage_mask,
    list_sizes,
    segment_ids,
    concat_ranges,
    span_fingerprints,
    span_lists,
    segment_sum,
    true_runs,
)
from pinfold.llm.recompression import anchor_windows
from pinfold.llm.symbol_dictionary import DictionaryParse
from pinfold.llm.tasks import (
    SPANS_TYPE,
    Columns,
    map_chunks,
    store,
    make_text_udf,
    select_texts,
)
from pinfold.llm.words import Words, strings_from_bytes
from pinfold.scale.joins import skew_safe_join

# ``variant`` distinguishes different texts with the same ID.
DOCUMENT_KEY = ["doc_id", "variant"]
PASSAGE_SCHEMA = (
    "doc_id long, variant long, start long, end long, anchor long, name long"
)
RESULT_SCHEMA = f"n_words long, n_removed long, removed {SPANS_TYPE}, shortened string"


def _build_passages(
    chunk: pa.RecordBatch, words: Words, fingerprints: np.ndarray, starts, ends, anchors
) -> Columns:
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return {
        **{column: chunk[column].take(row_indices) for column in DOCUMENT_KEY},
        "start": starts - words.bounds[row_indices],
        "end": ends - words.bounds[row_indices],
        "anchor": anchors.view(np.int64),
        "name": span_fingerprints(fingerprints, starts, ends).view(np.int64),
    }


def _stretches(chunk: pa.RecordBatch, window: int, depth: int) -> Columns:
    words = Words.split(chunk["text"])
    fingerprints = words.fingerprints()
    ranges = anchor_windows(fingerprints, words.window_starts(window), window, depth)
    return _build_passages(
        chunk, words, fingerprints, ranges.first, ranges.last + window, ranges.anchor
    )


def _expand_windows(chunk: pa.RecordBatch, window: int) -> Columns:
    """Expand the ``stretches`` column into one row per window."""
    words = Words.split(chunk["text"])
    start, end, anchor = (
        column.to_numpy() for column in chunk["stretches"].flatten().flatten()
    )
    counts = end - start - window + 1
    starts = concat_ranges(
        start + words.bounds[segment_ids(list_sizes(chunk["stretches"]))], counts
    )
    return _build_passages(
        chunk,
        words,
        words.fingerprints(),
        starts,
        starts + window,
        np.repeat(anchor, counts),
    )


def _cut(texts: pa.Array, spans: pa.ListArray) -> Columns:
    """Remove word spans and their trailing whitespace from the texts."""
    words = Words.split(texts)
    row_indices = words.owners()
    span_offsets = words.bounds[segment_ids(list_sizes(spans))]
    is_removed = coverage_mask(
        len(words),
        *(column.to_numpy() + span_offsets for column in spans.flatten().flatten()),
    )
    starts, ends = true_runs(is_removed, row_indices)
    n_removed = segment_sum(is_removed, words.bounds)
    keep_mask = np.repeat(n_removed > 0, np.diff(words.text_bounds))
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[ends],
        words.text_bounds[row_indices[starts] + 1],
    )
    keep_mask[concat_ranges(words.starts[starts], byte_ends - words.starts[starts])] = (
        False
    )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": span_lists(starts, ends, row_indices, words.bounds),
        "shortened": strings_from_bytes(
            np.frombuffer(words.data, np.uint8)[keep_mask],
            segment_sum(keep_mask, words.text_bounds),
        ),
    }


def _first_doc_per_passage(passages_df: DataFrame) -> DataFrame:
    """Return the smallest ``doc_id`` for each passage that occurs in multiple documents."""
    doc_ranges_df = passages_df.groupBy("anchor", "name").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return doc_ranges_df.where("first < last").drop("last")


def _find_duplicate_spans(
    stretches_df: DataFrame, explode_windows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return word spans, possibly overlapping, that cover all windows also found under a smaller ``doc_id``."""
    anchors_df = stretches_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        (F.min("name") < F.max("name")).alias("is_varied"),
    )
    shared_df = store(
        skew_safe_join(
            stretches_df,
            anchors_df.where("is_shared").drop("is_shared"),
            "anchor",
            "inner",
        )
    )
    flagged_df = skew_safe_join(
        shared_df, _first_doc_per_passage(shared_df), ["anchor", "name"]
    )
    flagged_df = store(
        flagged_df.withColumn(
            "is_repeat", F.expr("coalesce(first < doc_id, false)")
        ).drop("name", "first")
    )

    windows_df = store(explode_windows(flagged_df.where("is_varied AND NOT is_repeat")))
    duplicate_windows_df = skew_safe_join(
        windows_df, _first_doc_per_passage(windows_df), ["anchor", "name"], "inner"
    ).where("first < doc_id")
    columns = [*DOCUMENT_KEY, "start", "end"]
    return (
        flagged_df.where("is_repeat")
        .select(columns)
        .unionByName(duplicate_windows_df.select(columns))
    )


def _spans_by_fingerprints(texts: DataFrame, window: int, depth: int) -> DataFrame:
    def explode_windows(stretches_df: DataFrame) -> DataFrame:
        grouped_df = stretches_df.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "end", "anchor")).alias("stretches")
        )
        return map_chunks(
            skew_safe_join(texts, grouped_df, DOCUMENT_KEY, "inner"),
            partial(_expand_windows, window=window),
            PASSAGE_SCHEMA,
        )

    return _find_duplicate_spans(
        store(
            map_chunks(
                texts, partial(_stretches, window=window, depth=depth), PASSAGE_SCHEMA
            )
        ),
        explode_windows,
    )


def _spans_by_dictionary(texts: DataFrame, window: int, depth: int) -> DataFrame:
    """Find duplicate spans by comparing exact symbol signatures.

    Signatures are much larger than fingerprints, so they are computed only for stretches with a shared anchor.
    """
    parse = DictionaryParse.of(texts, depth)

    def explode_windows(stretches_df: DataFrame) -> DataFrame:
        starts_df = stretches_df.withColumn(
            "start", F.explode(F.sequence("start", F.col("end") - window))
        )
        return parse.named(starts_df.withColumn("end", F.col("start") + window))

    anchored_df = store(parse.stretches(window))
    anchors_df = anchored_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_df = skew_safe_join(
        anchored_df, anchors_df.where("is_shared"), "anchor", "left_semi"
    )
    return _find_duplicate_spans(store(parse.named(shared_df)), explode_windows)


def remove_repeats(
    documents: DataFrame, window: int = 50, depth: int = 4, dictionary: bool = False
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word offsets
    (end exclusive) and the remaining ``text``, with its original spacing. Words are split on ASCII whitespace and
    compared without normalization. Windows are matched against the input, so a removed passage still counts as a
    source. ``depth`` is the number of run and pair compression rounds; it affects only performance. With
    ``dictionary``, symbol IDs are assigned iteratively in Spark, which eliminates the small risk of hash collisions
    but costs several times as much.

    A null or empty text has no words and is returned unchanged. Duplicates within a document are kept. Rows with the
    same ID are not deduplicated against each other, and rows with a null ID are excluded from matching. Texts are
    searched in full regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts = select_texts(documents).withColumn("variant", F.xxhash64("text"))
    find_spans = _spans_by_dictionary if dictionary else _spans_by_fingerprints
    spans = find_spans(texts.where("doc_id IS NOT NULL"), window, depth)
    doc_spans_df = store(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    deduplicated_df = skew_safe_join(texts, doc_spans_df, DOCUMENT_KEY).withColumn(
        "cut", make_text_udf(_cut, RESULT_SCHEMA)("text", "spans")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "cut.n_words",
        "cut.n_removed",
        "cut.removed",
        "if(cut.n_removed > 0, cut.shortened, text) AS text",
    )
