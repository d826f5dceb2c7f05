"""Incrementally merge the change feed into the stored catalog by arrival date."""

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, append_to_journal
from pinfold.functions.times import utc_date
from pinfold.operators.catalog import ENTRY_COLUMNS, diff_snapshots
from pinfold.operators.journal import latest_entries, live_entries
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.store import Changes, Snapshot, Upsert

MERGED_SEQS_SCHEMA = "name string, last_seq bigint"


def _entries_since_export(estate: Estate) -> DataFrame:
    """Return the entries that arrived since the catalog export, with their arrival date as ``day``."""
    entries = estate["catalog_journal"].where(
        F.col("pushed_at") >= F.lit(estate.settings.snapshot_at)
    )
    return entries.withColumn("day", utc_date(F.col("pushed_at")))


def _count_by_day(entries: DataFrame) -> DataFrame:
    return entries.groupBy("day").agg(F.count("*").alias("n_rows"))


def unmerged_days(estate: Estate) -> list[date]:
    """Return the days that are unmerged or have received entries since their last merge, oldest first.

    Only one row per calendar day is collected to the driver.
    """
    daily_counts = _count_by_day(_entries_since_export(estate))
    merged_counts = estate.state.read("merged_increments", like=daily_counts)
    return sorted(
        row.day
        for row in daily_counts.join(
            merged_counts, ["day", "n_rows"], "left_anti"
        ).collect()
    )


def _merge_changes(estate: Estate, days: Sequence[date]) -> Changes:
    """Build the changes that merge ``days`` into the catalog.

    ``merged_seqs`` also tracks removed packages, so a late-arriving entry with a lower ``seq`` cannot restore them.
    """
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (days[0], days[-1] + timedelta(days=1))
    )
    entries = _entries_since_export(estate).where(
        (F.col("pushed_at") >= F.lit(start)) & (F.col("pushed_at") < F.lit(end))
    )
    latest = latest_entries(entries)
    merged_seqs = estate.state.read("merged_seqs", like=MERGED_SEQS_SCHEMA)
    is_newer = F.isnull("last_seq") | (F.col("seq") > F.col("last_seq"))
    updates = materialize(latest.join(merged_seqs, "name", "left").where(is_newer))
    upserts = live_entries(updates).select(*ENTRY_COLUMNS)
    return {
        "catalog": Upsert(
            upserts, ["name"], deleted=updates.where(F.col("op") == "remove")
        ),
        "journal": append_to_journal(
            estate.state,
            diff_snapshots(estate.packages.join(updates, "name", "left_semi"), upserts),
        ),
        "merged_seqs": Upsert(updates.selectExpr("name", "seq AS last_seq"), ["name"]),
        "merged_increments": Upsert(_count_by_day(entries), ["day"]),
    }


def merge(run: Run, commits: int = 2) -> Snapshot:
    """Merge all unmerged days in at most ``commits`` commits. An interrupted merge resumes where it left off.

    Each commit writes only the changed packages and records which days it merged.
    """
    days = unmerged_days(run.estate())
    batch_size = max(math.ceil(len(days) / commits), 1)
    for offset in range(0, len(days), batch_size):
        estate = run.estate()
        run.store.commit(
            estate.state, _merge_changes(estate, days[offset : offset + batch_size])
        )
    return run.store.latest()


def merge_journal_into_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after merging all entries since its export, with the ``last_seq`` that set each row."""
    state = merge(create_dry_run(spark, folder, catalog=True))
    return state.read("catalog").join(
        state.read("merged_seqs", like=MERGED_SEQS_SCHEMA), "name", "left"
    )
