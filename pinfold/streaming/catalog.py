"""Streaming queries that maintain the version lock replica and new catalog admissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pinfold.commands.init import create_scratch_store
from pinfold.operators import admission, journal
from pinfold.operators.catalog import LOCK_COLUMNS
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import prefiltered_join
from pinfold.sources.feeds import replay_archive
from pinfold.sources.store import Append, Changes, Snapshot, Store, Upsert
from pinfold.streaming.sink import run_available_now, create_store_writer

REPLICA_SCHEMA = (
    "name string, git_url string, pkgbuild_path string, pinned_rev string, seq bigint"
)
ADMISSIONS_SCHEMA = (
    "name string, seq bigint, git_url string, pkgbuild_path string, pinned_rev string"
)


def follow_journal(entries: DataFrame, store: Store) -> DataStreamWriter:
    """Keep ``replica`` in sync with the catalog by applying its change feed.

    The streaming state holds each package's highest-``seq`` entry, including removals, so a late add cannot undo a delete.
    """

    def merge_batch(batch: DataFrame, _: Snapshot) -> Changes:
        removed = batch.where(F.col("op") == "remove")
        return {
            "replica": Upsert(journal.live_entries(batch), ["name"], deleted=removed)
        }

    return create_store_writer(
        journal.latest_entries(entries), store, "replica", merge_batch
    )


def follow_add_requests(
    requests: DataFrame, store: Store, estate: Estate
) -> DataStreamWriter:
    """Maintain ``admissions``: the earliest valid request for each new package, regardless of arrival order.

    Requests that fail to resolve are appended to ``unresolved_requests``. The catalog, registry and
    head revisions are read once from ``estate``.
    """
    registry = materialize(estate.registry)
    heads = materialize(estate.heads)
    recipes = materialize(admission.head_recipes(heads, estate["tree_files"]))

    def merge_batch(batch: DataFrame, state: Snapshot) -> Changes:
        resolved = materialize(
            admission.resolve(
                batch, registry, heads, recipes, estate.settings.registry_host
            )
        )
        candidates = admission.new_catalog_entries(resolved, estate.packages).select(
            "name", "seq", *LOCK_COLUMNS
        )
        existing = state.read("admissions", like=ADMISSIONS_SCHEMA).selectExpr(
            "name", "seq AS held_seq"
        )
        updates = prefiltered_join(candidates, existing, "name").where(
            F.isnull("held_seq") | (F.col("seq") < F.col("held_seq"))
        )
        return {
            "admissions": Upsert(updates.drop("held_seq"), ["name"]),
            "unresolved_requests": Append(
                resolved.where(F.isnotnull("error")).select("seq", "argument", "error")
            ),
        }

    return create_store_writer(
        admission.normalize(requests), store, "admissions", merge_batch
    )


def replicate_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full change feed into an empty version lock replica and return the result."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_journal(replay_archive(spark, folder, "catalog_journal"), store)
    )
    return store.latest().read("replica", like=REPLICA_SCHEMA)


def stream_admit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all add requests and return each newly admitted package with its accepted request."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_add_requests(
            replay_archive(spark, folder, "requests"), store, Estate(spark, folder)
        )
    )
    return store.latest().read("admissions", like=ADMISSIONS_SCHEMA)
