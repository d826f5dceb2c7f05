"""Process all queued requests, of any kind, in a single command."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.build import enqueue_builds
from pinfold.commands.init import create_dry_run
from pinfold.commands.install import issue_orders, refresh_fleet, plan_requirements
from pinfold.commands.publish import build_tombstones
from pinfold.commands.run import Run, append_to_journal
from pinfold.functions import package_files
from pinfold.operators import queue
from pinfold.operators.builds import STEP_KEY
from pinfold.operators.removal import files_to_purge
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_row_number
from pinfold.sources.outputs import partition_by_host, cluster_by_host
from pinfold.sources.store import Append, Changes, Replace, Snapshot


def _purge_list(estate: Estate, replay: queue.ReplayResult) -> DataFrame:
    """Return the files of packages removed from the index, excluding those republished by a later build."""
    removals = replay.outcomes.where("kind = 'remove' AND built_version IS NOT NULL")
    removed = removals.groupBy("name").agg(F.max("seq").alias("removed_by"))
    files = skew_safe_join(
        files_to_purge(removed, removed, estate["recipe_probes"], estate["artifacts"]),
        removed,
        "name",
    )
    path = F.col("path")
    parsed_files = files.withColumns(
        {
            "holds": package_files.package_name(path),
            "version": package_files.version(path),
        }
    )
    indexed = replay.index.selectExpr("name AS holds", "version", "seq")
    to_purge = skew_safe_join(parsed_files, indexed, ["holds", "version"]).where(
        "(seq > removed_by) IS NOT TRUE"
    )
    return to_purge.select("name", "path", "size_bytes")


def _replay_changes(estate: Estate, requirements: bool) -> Changes:
    state = estate.state
    results = estate["run_results"]
    requests = estate["requests"].join(
        state.read("queue_outcomes", like="seq bigint"), "seq", "left_anti"
    )
    replay = queue.replay(
        queue.named_requests(requests, estate.resolve(requests)),
        estate.comparison,
        estate["recipe_probes"],
        state.read("index"),
        results,
        estate["fleet_hosts"],
        estate.fleet,
        estate.requirements,
    )
    catalog = materialize(replay.catalog)
    orders = materialize(replay.orders)
    entries = replay.locks.where(F.isnotnull("op")).select(
        "seq", "name", "op", "lock.*"
    )
    steps = (
        replay.versions.where(F.col("seq") > queue.INITIAL_SEQ)
        .select(STEP_KEY)
        .dropna()
        .distinct()
    )
    pending_builds = replay.outcomes.where("outcome = 'waiting'").fillna(
        {"forced": False}
    )
    to_uninstall = orders.where(F.isnull("version")).selectExpr(
        "host", "name", "action AS reason"
    )
    next_estate = estate.about_to_hold(catalog, replay.index)
    to_install = orders.where(F.isnotnull("version"))
    rollout_changes = {}
    if requirements:
        remaining = estate.fleet.join(to_uninstall, ["host", "name"], "left_anti")
        rollout_changes, required = plan_requirements(
            next_estate, to_install, remaining, estate.requirements
        )
        orders = orders.join(required, ["host", "name"], "left_anti").unionByName(
            required, allowMissingColumns=True
        )
    return {
        **rollout_changes,
        "queue_outcomes": Append(replay.outcomes.select(queue.OUTCOME_COLUMNS)),
        "catalog": Replace(catalog),
        "journal": append_to_journal(state, with_row_number(entries, ["seq"], "place")),
        "index": Replace(replay.index.drop("seq")),
        "published_steps": Append(
            steps.join(state.read("published_steps", like=steps), STEP_KEY, "left_anti")
        ),
        **build_tombstones(
            replay.outcomes.where("kind = 'remove'").select("name").distinct(), results
        ),
        **enqueue_builds(next_estate, pending_builds, pending_builds, requirements),
        "install_list": Replace(partition_by_host(to_install)),
        "uninstall_list": Replace(cluster_by_host(to_uninstall)),
        "purge_list": Replace(_purge_list(estate, replay)),
        **issue_orders(state, orders),
    }


def work_queue(run: Run, requirements: bool = True) -> Snapshot:
    """Apply all requests not yet in ``queue_outcomes``, in order, in a single commit.

    This is equivalent to running each request's command in turn, matching each build request to the first build
    result after it. All catalog changes are journaled, and the remaining work is issued to hosts and builders.
    The exception is ``requirements``: they are resolved once for the final pending builds and installs rather than
    per request, and each host installs them after its removals.
    """
    refresh_fleet(run)
    return run.phase("queue", lambda estate: _replay_changes(estate, requirements))


def replay_command_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each queued request when the requests are applied sequentially."""
    return work_queue(
        create_dry_run(spark, folder, catalog=True, index=True), requirements=False
    ).read("queue_outcomes")
