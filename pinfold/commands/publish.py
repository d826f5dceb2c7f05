"""Publish the artifacts of successful builds to the binary index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run
from pinfold.operators import builds
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join, prefiltered_join
from pinfold.sources.store import Append, Changes, Replace, Snapshot, Upsert


def publish_changes(state: Snapshot, results: DataFrame) -> Changes:
    """Return the changes that publish the build ``results`` not yet processed.

    ``published_steps`` tracks processed steps, and ``removed_at`` excludes builds that predate a package's removal.
    The index stores each entry's rank, so a late-arriving result cannot overwrite a newer one.
    """
    steps = builds.successful_steps(results)
    if "published_steps" in state.tables:
        steps = prefiltered_join(
            steps, state.read("published_steps"), builds.STEP_KEY, "left_anti"
        )
    new_steps = materialize(steps)
    publications = builds.publications(new_steps)
    tombstones = state.read(
        "removed_at", like="name string, last_step struct<run_id: bigint, pos: int>"
    )
    eligible = skew_safe_join(publications, tombstones, "name").where(
        "(struct(run_id, pos) <= last_step) IS NOT TRUE"
    )
    updates = materialize(builds.index_updates(state.read("index"), eligible))
    return {
        "index": Upsert(updates.drop("replaced_version"), ["name"]),
        "published_steps": Append(new_steps.select(*builds.STEP_KEY).distinct()),
        "last_published": Replace(updates),
        "malformed_files": Append(builds.malformed_files(new_steps)),
    }


def build_tombstones(names: DataFrame, results: DataFrame) -> Changes:
    """Record the latest build step at removal time, so only a later build can republish a removed package."""
    last_step = results.agg(F.max(F.struct(*builds.STEP_KEY))).scalar()
    return {
        "removed_at": Upsert(
            names.select("name", last_step.alias("last_step")), ["name"]
        )
    }


def publish(run: Run) -> Snapshot:
    """Publish every successful build that is new to the store. This operation is idempotent."""
    return run.phase(
        "publish", lambda estate: publish_changes(estate.state, estate["run_results"])
    )


def publish_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the binary index after publishing all builds, with the version that each publication replaced."""
    state = publish(create_dry_run(spark, folder, index=True))
    replaced = state.read("last_published").select("name", "replaced_version")
    return (
        state.read("index")
        .join(replaced, "name", "left")
        .select("name", "version", "replaced_version", "run_id")
    )
