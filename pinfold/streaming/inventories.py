"""Streaming ingestion of inventory dumps, which may be late, duplicated or split across micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pinfold.commands.init import create_scratch_store
from pinfold.operators import inventories
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join, prefiltered_join
from pinfold.sources.feeds import replay_archive
from pinfold.sources.store import Append, Changes, Snapshot, Store, Upsert
from pinfold.sources.tables import create_empty_table
from pinfold.streaming.sink import run_available_now, create_store_writer

LATEST_DUMPS_SCHEMA = "host string, captured_at timestamp"
INSTALLED_SCHEMA = "host string, name string, version string, is_explicit boolean, captured_at timestamp"


def _merge_dumps(lines: DataFrame, state: Snapshot) -> Changes:
    """Upsert inventories only for the hosts whose latest dump is in this micro-batch.

    A new dump needs no stored rows. They are read only when a dump spans multiple batches, using a
    ``captured_at`` filter so that Parquet predicate pushdown can skip the rest of the table.
    """
    existing_dumps = state.read(
        "newest_dumps", like=LATEST_DUMPS_SCHEMA
    ).withColumnRenamed("captured_at", "held_at")
    is_current = F.isnull("held_at") | (F.col("captured_at") >= F.col("held_at"))
    split_dump_micros = F.when(
        F.col("captured_at") == F.col("held_at"), F.unix_micros("held_at")
    )
    dumps = prefiltered_join(
        inventories.newest_dumps(lines), existing_dumps, "host"
    ).where(is_current)
    current_dumps = materialize_with_stats(
        dumps, first=F.min(split_dump_micros), last=F.max(split_dump_micros)
    )
    existing_entries = create_empty_table(state.spark, INSTALLED_SCHEMA)
    if current_dumps.figures["first"] is not None:
        time_range = (
            F.timestamp_micros(F.lit(current_dumps.figures[bound]))
            for bound in ("first", "last")
        )
        existing_entries = state.read("installed").where(
            F.col("captured_at").between(*time_range)
        )
    entries = existing_entries.unionByName(
        inventories.parse_dump_entries(lines).select(*existing_entries.columns)
    )
    merged = inventories.deduplicate_entries(
        skew_safe_join(
            entries, current_dumps.join_side, inventories.DUMP_KEY, "left_semi"
        )
    )
    return {
        "installed": Upsert(merged, ["host"], deleted=current_dumps.frame),
        "newest_dumps": Upsert(current_dumps.frame.drop("held_at"), ["host"]),
        "rejected_inventory_lines": Append(inventories.rejected_lines(lines)),
    }


def follow_inventories(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Keep ``installed`` in sync with each host's latest dump.

    ``newest_dumps`` also tracks dumps with no valid lines, which produce no rows in ``installed``
    but must still take precedence over an older dump that arrives late.
    """
    return create_store_writer(lines, store, "installed", _merge_dumps)


def stream_installed_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all dumps and return the packages installed on each host."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_inventories(replay_archive(spark, folder, "inventory_lines"), store)
    )
    return store.latest().read("installed", like=INSTALLED_SCHEMA)
