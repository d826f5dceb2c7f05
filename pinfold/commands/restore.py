"""Restore the catalog to a point in the shared change feed, without requiring new approvals."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, first_seq, append_to_journal
from pinfold.operators.artifacts import plan_restore
from pinfold.operators.catalog import ENTRY_COLUMNS, diff_snapshots
from pinfold.operators.journal import catalog_at
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.settings import Settings
from pinfold.sources.store import Changes, Replace, Snapshot


def _load_lock(estate: Estate, as_of: int | datetime | None) -> DataFrame:
    return materialize(
        catalog_at(estate["catalog_journal"], as_of).select(*ENTRY_COLUMNS)
    )


def _apply_lock(estate: Estate, lock: DataFrame) -> Changes:
    return {
        "catalog": Replace(lock),
        "journal": append_to_journal(
            estate.state, diff_snapshots(estate.packages, lock)
        ),
    }


def sync(run: Run) -> Snapshot:
    """Sync the catalog with the full change feed and journal the differences as one batch.

    Idempotent: a second call finds no differences, so it writes no duplicate journal entries.
    """
    return run.phase(
        "sync", lambda estate: _apply_lock(estate, _load_lock(estate, None))
    )


def restore(run: Run, as_of: int | datetime) -> Snapshot:
    """Restore the lock as of a ``seq`` or just before a timestamp, and plan how to recover each package."""

    def compute_changes(estate: Estate) -> Changes:
        lock = _load_lock(estate, as_of)
        plan = materialize(
            plan_restore(
                lock, estate["tree_files"], estate["recipe_probes"], estate["artifacts"]
            )
        )
        action = F.col("action")
        return {
            **_apply_lock(estate, lock),
            "restore_plan": Replace(plan),
            "restore_installs": Replace(
                plan.where(action == "install_stored").select("name", "version", "path")
            ),
            "restore_rebuilds": Replace(
                plan.where(action == "rebuild").select(*ENTRY_COLUMNS)
            ),
            "unrecoverable": Replace(
                plan.where(action == "unrecoverable").select(*ENTRY_COLUMNS)
            ),
        }

    return run.phase("restore", compute_changes)


def journal_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the journal entries that sync the ``packages`` table with the full change feed."""
    state = sync(create_dry_run(spark, folder, catalog=True))
    batch = state.read("journal").where(F.col("seq") >= first_seq(state.version))
    return batch.select("name", "op", "git_url", "pkgbuild_path", "pinned_rev")


def restore_from_lock(
    spark: SparkSession, folder: str, as_of: int | datetime | None = None
) -> DataFrame:
    """Return whether each package in an earlier lock can be installed from a stored artifact, rebuilt, or neither."""
    state = restore(
        create_dry_run(spark, folder),
        Settings.of(spark).lock_at if as_of is None else as_of,
    )
    return state.read("restore_plan").select(
        "name", "pinned_rev", "version", "path", "action"
    )
