"""The upgrade command: update pins, rebuild accepted updates, and force-install the successful builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.build import enqueue_builds
from pinfold.commands.init import create_dry_run
from pinfold.commands.install import runtime_requirements_query, roll_out
from pinfold.commands.publish import publish_changes
from pinfold.commands.run import Run, Selection
from pinfold.commands.update import update
from pinfold.operators import builds, calls, installs, updates
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import OutputLayout
from pinfold.sources.store import Changes, Replace, Snapshot


def _collect_upgrade_changes(
    estate: Estate, update_plan: DataFrame, requirements: bool
) -> Changes:
    """Return the changes for the rebuild phase.

    A pin advances only once, so updates with a pending build are carried over to the next upgrade.
    """
    results = estate["run_results"]
    accepted = updates.filter_accepted_updates(update_plan).select(
        "name", "action", "approved_at"
    )
    backlog = estate.state.read("awaiting_upgrade", like=accepted).join(
        accepted, "name", "left_anti"
    )
    to_upgrade = accepted.unionByName(backlog.join(update_plan, "name", "left_semi"))
    plan = materialize(builds.plan_upgrade(to_upgrade, results))
    pending_builds = plan.where(F.col("action") == "build")
    pending_upgrades = pending_builds.selectExpr(
        "name", "update_kind AS action", "approved_at"
    )
    to_build = pending_builds.selectExpr(
        "name", "false AS forced", "approved_at AS requested_at"
    )
    call_items = plan.selectExpr(
        "0L AS call_id", "struct(run_id, pos) AS seq", "name", "action"
    )
    return {
        "upgrade_plan": Replace(plan),
        "awaiting_upgrade": Replace(
            pending_upgrades.unionByName(backlog.join(update_plan, "name", "left_anti"))
        ),
        "verdicts": Replace(calls.summarize_upgrade_calls(call_items)),
        **enqueue_builds(estate, plan, to_build, requirements),
        "failed_upgrades": Replace(
            OutputLayout(
                plan.where(F.col("action") == "failed"), order=tuple(builds.STEP_KEY)
            )
        ),
        **publish_changes(estate.state, results),
    }


def collect_upgrades(
    run: Run, selection: Selection, requirements: bool = True
) -> Snapshot:
    """Run the update and rebuild phases of :func:`upgrade`."""
    updated = update(run, selection)
    return run.phase(
        "rebuild",
        lambda estate: _collect_upgrade_changes(
            estate, updated.read("update_plan"), requirements
        ),
    )


def install_upgrades(
    run: Run, build_state: Snapshot, requirements: bool = True
) -> Snapshot:
    """Run the install phase of :func:`upgrade`, given the snapshot from the rebuild phase."""

    def plan_forced_installs(estate: Estate) -> DataFrame:
        upgrade_plan = build_state.read("upgrade_plan").select(
            "name", "update_kind", "action"
        )
        targets = installs.with_built_version(upgrade_plan, estate.built)
        return installs.expand_to_hosts(targets, estate["fleet_hosts"], estate.fleet)

    return roll_out(
        run,
        plan_forced_installs,
        runtime_requirements_query(run, build_state) if requirements else None,
    )


def upgrade(run: Run, selection: Selection, requirements: bool = True) -> Snapshot:
    """Upgrade the selected packages in separate commits: pins, then builds, then installs.

    Unlike in the build command, a failure blocks only its own package; ``failed_upgrades`` lists failures in
    build order. By default, the ``requirements`` of the new recipes are also issued to builders and hosts.
    """
    return install_upgrades(
        run, collect_upgrades(run, selection, requirements), requirements
    )


def upgrade_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actions of a full catalog upgrade on each fleet host, with the versions before and after."""
    state = upgrade(
        create_dry_run(spark, folder, catalog=True, index=True),
        Selection(everything=True),
        requirements=False,
    )
    new_version = F.when(F.col("action") == "force_install", F.col("built_version"))
    return state.read("install_plan").select(
        "host",
        "name",
        "update_kind",
        "action",
        F.col("installed_version").alias("version_before"),
        F.coalesce(new_version, "installed_version").alias("version_after"),
    )
