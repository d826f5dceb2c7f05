"""Streaming queries over build results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pinfold.commands.init import create_scratch_store
from pinfold.commands.publish import publish_changes
from pinfold.functions import logs
from pinfold.operators import approvals
from pinfold.operators.builds import STEP_KEY, build_steps, successful_steps
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.feeds import replay_archive
from pinfold.sources.store import Append, Changes, Snapshot, Store, Upsert
from pinfold.streaming.sink import run_available_now, create_store_writer

BUILD_HEALTH_SCHEMA = "window_start timestamp, n_steps bigint, n_failed bigint, n_needs_key bigint, build_ms bigint"
MATCHES_SCHEMA = "seq bigint, name string, requested_at timestamp, n_attempts bigint, built_at timestamp, status string"


def follow_publications(results: DataFrame, store: Store) -> DataStreamWriter:
    """Publish builds to the store's ``index`` as they arrive, using the same logic as the publish command."""
    return create_store_writer(
        successful_steps(results),
        store,
        "index",
        lambda batch, state: publish_changes(state, batch),
    )


def follow_build_health(
    results: DataFrame, store: Store, window: str = "24 hours", slide: str = "6 hours"
) -> DataStreamWriter:
    """Maintain ``build_health``: step counts, failure counts and build time over sliding windows.

    Each micro-batch upserts only the windows it affects, regardless of their age.
    """
    steps = build_steps(results).select(
        *STEP_KEY,
        "started_at",
        "failed",
        "duration_ms",
        logs.needs_key(F.col("log")).alias("needs_key")
    )
    window_metrics = (
        steps.dropDuplicates(STEP_KEY)
        .groupBy(F.window("started_at", window, slide)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("n_steps"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("needs_key").alias("n_needs_key"),
            F.sum(F.zeroifnull("duration_ms")).alias("build_ms"),
        )
    )

    def merge_batch(batch: DataFrame, _: Snapshot) -> Changes:
        return {"build_health": Upsert(batch, ["window_start"])}

    return create_store_writer(window_metrics, store, "build_health", merge_batch)


def _merge_matches(events: DataFrame, state: Snapshot) -> Changes:
    """Recompute approval matches for the (name, day) keys that the micro-batch may affect."""
    new_approvals = events.where(F.isnotnull("seq")).select(*approvals.APPROVAL_COLUMNS)
    new_attempts = events.where(F.isnull("seq")).select(*approvals.ATTEMPT_COLUMNS)
    affected_keys = materialize_with_stats(
        approvals.with_day(new_approvals)
        .select(*approvals.NAME_AND_DAY)
        .union(
            approvals.explode_approval_days(new_attempts).select(
                *approvals.NAME_AND_DAY
            )
        )
        .distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return skew_safe_join(
            df, affected_keys.join_side, approvals.NAME_AND_DAY, "left_semi"
        ).drop("day")

    all_approvals = (
        state.read("approval_matches", like=MATCHES_SCHEMA)
        .select(*approvals.APPROVAL_COLUMNS)
        .union(new_approvals)
    )
    all_attempts = state.read("build_attempts", like=new_attempts).unionByName(
        new_attempts
    )
    matches = approvals.match_builds(
        filter_affected(approvals.with_day(all_approvals)),
        filter_affected(approvals.explode_approval_days(all_attempts)),
    )
    return {
        "approval_matches": Upsert(matches, ["seq"]),
        "build_attempts": Append(new_attempts),
    }


def follow_approvals(
    requests: DataFrame, results: DataFrame, store: Store
) -> DataStreamWriter:
    """Maintain ``approval_matches``, which records whether each approved update was built within a day.

    An outer stream-stream join emits unmatched rows only after the watermark passes and then drops late builds.
    Both streams are merged into stored tables instead, so a late build can still correct a missed approval.
    """
    events = approvals.approved_updates(requests).unionByName(
        approvals.select_attempts(results), allowMissingColumns=True
    )
    return create_store_writer(events, store, "approval_matches", _merge_matches)


def stream_publish_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all build results and return the resulting binary index."""
    store = create_scratch_store(spark, folder, index=True)
    run_available_now(
        follow_publications(replay_archive(spark, folder, "run_results"), store)
    )
    return store.latest().read("index").select("name", "version", "run_id")


def stream_build_health(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all build results and return build metrics over 24-hour windows with a 6-hour slide."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_build_health(replay_archive(spark, folder, "run_results"), store)
    )
    return store.latest().read("build_health", like=BUILD_HEALTH_SCHEMA)


def stream_approval_to_build(spark: SparkSession, folder: str) -> DataFrame:
    """Replay requests and build results and return each approved update's status within a day: built, failed or missed."""
    store = create_scratch_store(spark, folder)
    run_available_now(
        follow_approvals(
            replay_archive(spark, folder, "requests"),
            replay_archive(spark, folder, "run_results"),
            store,
        )
    )
    return (
        store.latest()
        .read("approval_matches", like=MATCHES_SCHEMA)
        .drop("requested_at")
    )
