"""The build command: plan builds, collect their outcomes, publish them and optionally install."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.install import runtime_requirements_query, roll_out
from pinfold.commands.publish import publish_changes
from pinfold.commands.run import Run, Selection
from pinfold.operators import (
    build_logs,
    builds,
    calls,
    dependencies,
    installs,
    listings,
    provisioning,
)
from pinfold.operators.catalog import queued_targets
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.outputs import cluster_by_host
from pinfold.sources.store import Changes, Replace, Snapshot

WORK_LIST_SCHEMA = "name string, forced boolean, requested_at timestamp, wave int"


def work_list(estate: Estate, due_builds: DataFrame) -> Replace:
    """Compute the builders' work list: one row per name, with its pinned recipe and the ``wave`` its call assigned.

    ``due_builds`` provides new entries with ``name``, ``forced`` and ``requested_at``. An existing entry is retained
    until a builder reports on it or its package is removed from the catalog.
    """
    existing = estate.state.read("work_list", like=WORK_LIST_SCHEMA).select(
        "name", "forced", "requested_at", "wave"
    )
    if "work_list" in estate.state.tables:
        latest_attempts = (
            builds.build_steps(estate["run_results"])
            .groupBy("name")
            .agg(F.max("started_at").alias("tried_at"))
        )
        existing = existing.join(latest_attempts, "name", "left").where(
            "(tried_at >= requested_at) IS NOT TRUE"
        )
    grouped = existing.unionByName(due_builds, allowMissingColumns=True).groupBy("name")
    latest_wave = F.expr(
        "max(struct(wave IS NOT NULL, requested_at, wave)).wave AS wave"
    )
    merged = grouped.agg(
        *(F.max(column).alias(column) for column in ("forced", "requested_at")),
        latest_wave
    )
    return Replace(estate.packages.join(merged, "name"))


def enqueue_builds(
    estate: Estate, planned: DataFrame, waiting: DataFrame, requirements: bool
) -> Changes:
    """Add the ``waiting`` builds to the ``work_list``.

    With ``requirements``, all ``planned`` builds are first ordered into dependency waves. ``provisions`` then lists
    what each builder installs before a build and removes afterwards, and ``doubtful_builds`` lists those that may fail.
    """
    if not requirements:
        return {"work_list": work_list(estate, waiting)}
    names = materialize(planned.select("name").distinct())
    deps = estate.needs
    waves = materialize(dependencies.transitive_build_waves(names, deps.to_build))
    builders = materialize(estate["run_results"].select("host").dropna().distinct())
    provisions = materialize(
        provisioning.provisions(waves, deps, builders, estate.installed_on(builders))
    )
    return {
        "work_list": work_list(estate, skew_safe_join(waiting, waves, "name")),
        "recipe_lists": Replace(estate.requirement_lists),
        "needed_to_run": Replace(deps.to_run),
        "provisions": Replace(cluster_by_host(provisions)),
        "doubtful_builds": Replace(
            provisioning.doubtful_builds(names, deps, provisions)
        ),
    }


def _collect_build_outcomes(
    estate: Estate, selection: Selection, requirements: bool
) -> Changes:
    results = estate["run_results"]
    outcomes = builds.build_outcomes(
        selection.targets(estate), selection.narrow(estate).build_plan, results
    )
    planned = outcomes.where(~F.col("action").isin("not_found", "up_to_date"))
    blocking = outcomes.where(F.col("outcome").isin("failed", "waiting"))
    recent_results = results.where(
        F.col("started_at") >= outcomes.agg(F.min("requested_at")).scalar()
    )
    return {
        "build_outcomes": Replace(outcomes),
        "verdicts": Replace(calls.summarize_build_calls(outcomes)),
        **enqueue_builds(
            estate, planned, outcomes.where(F.col("outcome") == "waiting"), requirements
        ),
        "blocked_calls": Replace(
            blocking.select("call_id", "name", "outcome").distinct()
        ),
        "signature_failures": Replace(
            build_logs.classify_build_steps(recent_results).where("needs_key")
        ),
        **publish_changes(estate.state, results),
    }


def _filter_cleared_plan(estate: Estate, outcomes: DataFrame) -> DataFrame:
    """Plan installs, blocking a package unless one of its calls has ``may_install``. Only such a call can force it."""
    targets = outcomes.groupBy("name").agg(
        F.bool_or("may_install").alias("is_cleared"),
        F.bool_or(F.col("may_install") & F.col("forced")).alias("forced"),
    )
    return installs.plan_installs(
        targets,
        estate.built,
        estate["fleet_hosts"],
        estate.fleet,
        F.col("forced"),
        blocked=~F.col("is_cleared"),
    )


def collect_builds(
    run: Run, selection: Selection, requirements: bool = True
) -> Snapshot:
    """Run the first phase of :func:`build`: collect outcomes, enqueue waiting builds and publish."""
    return run.phase(
        "build", lambda estate: _collect_build_outcomes(estate, selection, requirements)
    )


def install_builds(
    run: Run, build_snapshot: Snapshot, requirements: bool = True
) -> Snapshot:
    """Run the install phase of :func:`build`, given the snapshot committed by the first phase."""
    outcomes = build_snapshot.read("build_outcomes")
    return roll_out(
        run,
        lambda estate: _filter_cleared_plan(estate, outcomes),
        runtime_requirements_query(run, build_snapshot) if requirements else None,
    )


def build(
    run: Run, selection: Selection, install: bool = False, requirements: bool = True
) -> Snapshot:
    """Build the selected packages; with ``install``, roll out each call whose builds all succeeded.

    Builds without a result are added to the ``work_list``. Once the builders have reported, call again
    with the same ``since`` to collect their outcomes. Successful builds are always published. With
    ``requirements`` (the default), also plan the dependencies that builders and hosts must install first.
    """
    build_snapshot = collect_builds(run, selection, requirements)
    return (
        install_builds(run, build_snapshot, requirements) if install else build_snapshot
    )


def _schedule_changes(estate: Estate, selection: Selection) -> Changes:
    listings.check_has_requirements(estate["repo_lines"])
    plan = materialize(
        provisioning.schedule(selection.narrow(estate).build_plan, estate.needs)
    )
    due_builds = plan.withColumns(
        {"forced": F.lit(False), "requested_at": F.lit(selection.since)}
    )
    return {
        "build_schedule": Replace(plan.drop("is_readable")),
        "work_list": work_list(estate, due_builds.where("status = 'scheduled'")),
        "recipe_lists": Replace(estate.requirement_lists),
        "held_builds": Replace(
            plan.where("status != 'scheduled'").select("name", "status", "blocked_by")
        ),
        "unresolved_recipes": Replace(
            plan.where("NOT is_readable AND status != 'no_recipe'").select("name")
        ),
        "unknown_names": Replace(selection.unknown(estate)),
    }


def schedule(run: Run, selection: Selection) -> Snapshot:
    """Add the selected due builds to the ``work_list`` in waves, except those with unsatisfiable dependencies."""
    return run.phase("schedule", lambda estate: _schedule_changes(estate, selection))


def schedule_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return every due build with its wave in dependency order, or the reason it is blocked."""
    snapshot = schedule(
        create_dry_run(spark, folder, catalog=True, index=True),
        Selection(everything=True),
    )
    return snapshot.read("build_schedule")


def _dry_run_build(spark: SparkSession, folder: str, install: bool) -> Snapshot:
    run = create_dry_run(spark, folder, catalog=True, index=True)
    return build(
        run,
        Selection(queued_targets(run.estate()["requests"], "build")),
        install,
        requirements=False,
    )


def build_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the queued build requests and return each one's action, outcome and whether its call may install."""
    outcomes = _dry_run_build(spark, folder, install=False).read("build_outcomes")
    return outcomes.select(
        "seq", "call_id", "name", "action", "outcome", "run_id", "may_install"
    )


def build_and_install(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the queued build requests with install enabled and return each fleet host's install actions."""
    plan = _dry_run_build(spark, folder, install=True).read("install_plan")
    return plan.selectExpr(
        "host", "name", "built_version AS version", "installed_version", "action"
    )
