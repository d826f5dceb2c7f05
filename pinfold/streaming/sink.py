"""Exactly-once streaming sink that commits micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.sources.store import STREAM_OFFSET_PREFIX, Changes, Snapshot, Store

MIN_BYTES_PER_TASK = 2 * 1024 * 1024

MergeFunction = Callable[[DataFrame, Snapshot], Changes]


def apply_batch(
    store: Store,
    stream_name: str,
    merge_fn: MergeFunction,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Commit a micro-batch together with its batch ID, so that replays are idempotent.

    The batch is always materialized first: a stateful stream saves its state only when it is
    consumed, and would otherwise be recomputed for each target table.
    """
    materialized = materialize_with_stats(batch_df)
    # Coalesce so that a small batch does not write one file per state partition.
    coalesced_df = materialized.frame.coalesce(
        materialized.size_bytes // MIN_BYTES_PER_TASK + 1
    )
    snapshot = store.latest()
    offset_key = STREAM_OFFSET_PREFIX + stream_name
    if batch_id > snapshot.marks.get(offset_key, -1):
        store.commit(snapshot, merge_fn(coalesced_df, snapshot), {offset_key: batch_id})


def create_store_writer(
    stream_df: DataFrame, store: Store, stream_name: str, merge_fn: MergeFunction
) -> DataStreamWriter:
    """Create a stream writer that passes each micro-batch of new or updated rows to ``merge_fn``.

    The checkpoint is located inside the store, so that neither can outlive the other.
    """
    store.check_writable()
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/streams/{stream_name}")
        .foreachBatch(
            lambda batch_df, batch_id: apply_batch(
                store, stream_name, merge_fn, batch_df, batch_id
            )
        )
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. A later call resumes from the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
