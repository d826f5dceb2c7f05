"""Build word shingle sets, pruned to the shingles that can contribute to an overlap.

Most shingles in a corpus occur once. They count towards a set's size but never towards an overlap, so they are
filtered out before shingles are exploded into rows. Each chunk of texts packs its distinct shingles and shuffles
them by hash range, and each range sends back, also packed, those with more than one occurrence. This limits skew:
however common a shingle is, its range receives it at most once per chunk.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import (
    change_mask,
    list_sizes,
    to_list_array,
    mix,
    segment_ids,
    packed,
    concat_ranges,
    span_fingerprints,
)
from pinfold.llm.tasks import ROW_BYTES, Columns, map_partitions, store
from pinfold.llm.words import Words

TEXT_BYTES_PER_RANGE = 6 << 20
# Sentinel row index: the shingle occurs in multiple rows of the chunk, which already record it as shared.
MULTIPLE_ROWS = np.iinfo(np.uint16).max

SHINGLE_SET_SCHEMA = "node long, doc_id long, variant long, size long, digest array<long>, shingles array<long>"
MESSAGE_SCHEMA = f"address int, packed binary, holders binary, {SHINGLE_SET_SCHEMA}"


class ShingleSets(NamedTuple):
    """``members`` holds each row's ``node`` ID and the ``size`` and 128-bit ``digest`` of its shingle set.

    ``shared`` lists, for each node, the ``shingles`` that also occur in another row.
    """

    members: DataFrame
    shared: DataFrame


def _build_postings(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row index) pairs, sorted by shingle."""
    words = Words.split(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    rows = segment_ids(counts)
    shingles = span_fingerprints(
        words.fingerprints(),
        starts,
        starts + np.minimum(words.counts, shingle_words)[rows],
    )
    order = np.argsort(shingles)
    shingles = shingles[order]
    posting_keys = np.sort(np.cumsum(change_mask(shingles)) << 16 | rows[order])
    distinct_mask = change_mask(posting_keys)
    return shingles[distinct_mask], posting_keys[distinct_mask] & 0xFFFF


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _node_addresses(nodes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Return the partition ID that co-locates each node's row with its shared-shingle responses."""
    return (mix(nodes.view(np.uint64)) % np.uint64(n_ranges)).astype(np.int32)


def _split_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["packed"].is_null()), messages.filter(
        messages["packed"].is_valid()
    )


def _build_messages(
    chunks: Iterator[pa.RecordBatch], shingle_words: int, n_ranges: int
) -> Iterator[Columns]:
    """For each chunk, yield one row per text, with the shingles it shares within the chunk, and one per hash range."""
    for chunk in chunks:
        nodes = chunk["node"].to_numpy()
        shingles, rows = _build_postings(chunk["text"], shingle_words)
        is_group_start = change_mask(shingles)
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        digests = np.zeros((2, len(nodes)), np.uint64)
        np.add.at(digests[0], rows, shingles)
        np.add.at(digests[1], rows, mix(shingles))
        shared_shingles = shingles[~is_singleton].view(np.int64)
        shared_rows = rows[~is_singleton].astype(np.uint16)
        yield {
            **{column: chunk[column] for column in ("node", "doc_id", "variant")},
            "address": _node_addresses(nodes, n_ranges),
            "size": np.bincount(rows, minlength=len(nodes)),
            "digest": to_list_array(
                digests.T.ravel().view(np.int64), np.full(len(nodes), 2)
            ),
            "shingles": to_list_array(
                shared_shingles[np.argsort(shared_rows, kind="stable")],
                np.bincount(shared_rows, minlength=len(nodes)),
            ),
        }
        distinct_shingles = shingles[is_group_start]
        hash_ranges, sizes = np.unique(
            (distinct_shingles >> np.uint64(33)).view(np.int64) * n_ranges >> 31,
            return_counts=True,
        )
        yield {
            "address": hash_ranges,
            "node": np.full(len(sizes), nodes[0]),
            "packed": packed(distinct_shingles, sizes),
            "holders": packed(
                np.where(is_singleton, rows, MULTIPLE_ROWS)[is_group_start].astype(
                    np.uint16
                ),
                sizes,
            ),
        }


def _find_shared_shingles(messages: pa.Table, n_ranges: int) -> pa.Table:
    """Pass text rows through and emit responses for the shingles in this hash range that occur in multiple chunks."""
    text_rows, packed_rows = _split_messages(messages)
    shingles = _unpack(packed_rows["packed"], np.int64)
    rows = _unpack(packed_rows["holders"], np.uint16)
    nodes = (
        np.repeat(
            packed_rows["node"].to_numpy(),
            pc.binary_length(packed_rows["holders"]).to_numpy() // rows.itemsize,
        )
        + rows
    )
    order = np.argsort(shingles)
    is_group_start = change_mask(shingles[order])
    shared_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
    shared_indices = shared_indices[rows[shared_indices] != MULTIPLE_ROWS]
    partition_ids = _node_addresses(nodes[shared_indices], n_ranges)
    shared_indices = shared_indices[np.lexsort([nodes[shared_indices], partition_ids])]
    target_partitions, sizes = np.unique(partition_ids, return_counts=True)
    packed_shingles, packed_nodes = (
        packed(values[shared_indices], sizes).cast(text_rows["packed"].type)
        for values in (shingles, nodes)
    )
    responses = pa.table(
        {
            "address": target_partitions,
            "packed": packed_shingles,
            "holders": packed_nodes,
        }
    )
    return pa.concat_tables([text_rows, responses], promote_options="default")


def _merge_shared_shingles(messages: pa.Table) -> pa.Table:
    """Merge the shared-shingle responses into their corresponding text rows."""
    text_rows, packed_rows = _split_messages(messages)
    text_rows = text_rows.sort_by("node")
    local_shingles = text_rows["shingles"].combine_chunks()
    target_rows = np.searchsorted(
        text_rows["node"].to_numpy(), _unpack(packed_rows["holders"], np.int64)
    )
    rows = np.concatenate([segment_ids(list_sizes(local_shingles)), target_rows])
    shingles = np.concatenate(
        [local_shingles.flatten().to_numpy(), _unpack(packed_rows["packed"], np.int64)]
    )
    shared_shingles = to_list_array(
        shingles[np.argsort(rows, kind="stable")],
        np.bincount(rows, minlength=len(text_rows)),
    )
    metadata = text_rows.drop_columns(["address", "packed", "holders", "shingles"])
    return metadata.append_column("shingles", shared_shingles.cast(local_shingles.type))


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> ShingleSets:
    """Build shingle sets from ``doc_id``, ``variant`` and ``text``; a shingle is a 64-bit hash of its lowercased words."""
    text_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    n_ranges = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_RANGE),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    # Sort so that node IDs and chunk boundaries are deterministic across task retries.
    numbered_df = texts.sortWithinPartitions("doc_id", "variant").withColumn(
        "node", F.monotonically_increasing_id()
    )
    messages = map_partitions(
        numbered_df,
        partial(_build_messages, shingle_words=shingle_words, n_ranges=n_ranges),
        MESSAGE_SCHEMA,
    )

    def apply_per_partition(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` in one task per ``address``, so task input size stays constant as the corpus grows."""
        return store(
            df.repartitionById(n_ranges, "address")
            .groupBy("address")
            .applyInArrow(func, schema)
        )

    responses_df = apply_per_partition(
        messages, lambda group: _find_shared_shingles(group, n_ranges), MESSAGE_SCHEMA
    )
    pruned_df = apply_per_partition(
        responses_df, _merge_shared_shingles, SHINGLE_SET_SCHEMA
    )
    return ShingleSets(pruned_df.drop("shingles"), pruned_df.select("node", "shingles"))
