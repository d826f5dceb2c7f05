"""Streaming queries over the source repository fetch log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pinfold.commands.init import create_scratch_store
from pinfold.operators.fetches import failures_as_outages, merge_outages
from pinfold.operators.trees import compute_file_digests
from pinfold.operators.upstream import Comparison
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join, tiled_join
from pinfold.sources.feeds import replay_archive
from pinfold.sources.store import Changes, Snapshot, Store, Upsert
from pinfold.streaming.sink import run_available_now, create_store_writer

ALERTS_SCHEMA = "name string, head_rev string, n_files bigint, first_seen timestamp"
OUTAGES_SCHEMA = (
    "git_url string, began_at timestamp, last_failed_at timestamp, n_failures bigint"
)


def follow_upstream(
    fetches: DataFrame, store: Store, estate: Estate
) -> DataStreamWriter:
    """Maintain ``upstream_alerts``: one alert per package and fetched revision that changes its recipe folder.

    A stateful aggregation deduplicates fetches of a revision, keeping the earliest timestamp. All files are hashed
    once, up front, so each micro-batch compares the digests of its own revisions without reading file contents.
    """
    digests = materialize(compute_file_digests(estate["tree_files"]))
    revisions = materialize(digests.select("git_url", "rev").distinct())
    first_fetches = (
        fetches.where(
            F.isnotnull("head_rev")
            & (F.col("fetched_at") >= F.lit(estate.settings.snapshot_at))
        )
        .groupBy("git_url", "head_rev")
        .agg(F.min("fetched_at").alias("first_seen"))
    )

    def merge_batch(batch: DataFrame, _: Snapshot) -> Changes:
        # A join runs in the session of its left side, and the micro-batch's session has AQE disabled.
        comparable = materialize(
            revisions.toDF("git_url", "head_rev").join(batch, ["git_url", "head_rev"])
        )
        # Both sides are skewed on git_url: the busiest repository has the most packages and the most new revisions.
        targets = tiled_join(comparable, estate.packages, ["git_url"])
        counts = Comparison.of(
            targets, estate["tree_files"], digests, revisions
        ).file_counts()
        alerts = counts.where(F.col("n_files") > 0).select(
            "name", "head_rev", "n_files", "first_seen"
        )
        return {"upstream_alerts": Upsert(alerts, ["name", "head_rev"])}

    return create_store_writer(first_fetches, store, "upstream_alerts", merge_batch)


def _merge_outages(failures: DataFrame, state: Snapshot) -> Changes:
    affected_keys = materialize_with_stats(failures.select("git_url").distinct())
    existing = skew_safe_join(
        state.read("fetch_outages", like=OUTAGES_SCHEMA),
        affected_keys.join_side,
        "git_url",
        "left_semi",
    )
    return {
        "fetch_outages": Upsert(
            merge_outages(existing.unionByName(failures)), ["git_url"]
        )
    }


def follow_outages(fetches: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain ``fetch_outages``: intervals of failed fetches per repository.

    A session window cannot retract two outages when a late failure merges them, so each micro-batch is
    merged with the stored outages of the affected repositories.
    """
    return create_store_writer(
        failures_as_outages(fetches), store, "fetch_outages", _merge_outages
    )


def stream_upstream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the fetch log and return the alerts for fetches since the catalog export."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_upstream(
            replay_archive(spark, folder, "head_fetches"), store, Estate(spark, folder)
        )
    )
    return store.latest().read("upstream_alerts", like=ALERTS_SCHEMA)


def stream_fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all fetches and return the outages for each source repository."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_outages(replay_archive(spark, folder, "head_fetches"), store)
    )
    return store.latest().read("fetch_outages", like=OUTAGES_SCHEMA)
