"""The install command and maintenance of the stored fleet state."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, Selection
from pinfold.operators import installs, inventories, orders, transactions
from pinfold.operators.catalog import queued_targets
from pinfold.operators.common import latest
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.sources.outputs import OutputLayout, partition_by_host, cluster_by_host
from pinfold.sources.store import Changes, Replace, Snapshot, Upsert

EstateQuery = Callable[[Estate], DataFrame]


def _refresh_changes(estate: Estate) -> Changes:
    """Build upserts for new inventory dumps. Dumps may arrive in parts, so one that has grown is reprocessed."""
    lines = estate["inventory_lines"]
    line_counts = lines.groupBy(*inventories.DUMP_KEY).agg(
        F.count("*").alias("n_lines")
    )
    latest_dumps = latest(line_counts, ["host"], ["captured_at"], ["n_lines"])
    changed = materialize_with_stats(
        latest_dumps.join(
            estate.state.read("fleet_dumps", like=latest_dumps),
            latest_dumps.columns,
            "left_anti",
        )
    )
    return {
        "fleet": Upsert(
            inventories.packages_in_dumps(changed, lines).drop("captured_at"),
            ["host"],
            deleted=changed.frame,
        ),
        "fleet_dumps": Upsert(changed.frame, ["host"]),
    }


def refresh_fleet(run: Run) -> Snapshot:
    """Replace the stored ``fleet`` rows of each host with a new inventory dump, leaving other hosts unchanged."""
    return run.phase("refresh", _refresh_changes)


def issue_orders(state: Snapshot, changes: DataFrame) -> Changes:
    """Create orders from rows of ``host``, ``name``, ``version`` (null to remove) and ``is_explicit``.

    ``fleet`` is updated to the expected state. Each order stays in ``open_orders`` until it is confirmed
    or superseded, so a host that misses one command's output does not lose any orders.
    """
    retained_orders = state.read("open_orders", like=orders.ORDER_SCHEMA).join(
        changes, orders.ORDER_KEY, "left_anti"
    )
    open_orders = retained_orders.unionByName(
        orders.orders_from_changes(changes, datetime.now(UTC))
    )
    upserts = changes.where(F.isnotnull("version")).select(
        "host", "name", "version", "is_explicit"
    )
    deletes = changes.where(F.isnull("version"))
    return {
        "open_orders": Replace(cluster_by_host(open_orders)),
        "fleet": Upsert(upserts, orders.ORDER_KEY, deleted=deletes),
    }


def plan_requirements(
    estate: Estate, targets: DataFrame, installed: DataFrame, dependencies: DataFrame
) -> tuple[Changes, DataFrame]:
    """Resolve the requirements of ``targets`` against ``installed``, returning table changes and rows to order.

    ``rollout_plan`` lists the targets and their requirements by host and wave. ``unsupplied`` lists the
    requirements that no package provides.
    """
    plan = materialize(
        transactions.plan_rollout(
            targets.select(orders.ORDER_KEY), estate.offers, dependencies, installed
        )
    )
    required = plan.where("role = 'requirement'")
    changes = {
        "rollout_plan": Replace(
            OutputLayout(plan, order=("host", "wave", "name"), folders_by="host")
        ),
        "unsupplied": Replace(
            required.where(F.isnull("version")).select(orders.ORDER_KEY)
        ),
    }
    return changes, required.where(F.isnotnull("version")).selectExpr(
        *orders.ORDER_KEY, "version", "false AS is_explicit"
    )


def roll_out(
    run: Run, plan_query: EstateQuery, requirements_query: EstateQuery | None
) -> Snapshot:
    """Commit an ``install_plan``, its ``install_list`` partitioned by host, and the resulting orders.

    If given, ``requirements_query`` returns the requirements of all packages, and those of the targets are
    ordered in the same commit; see :func:`plan_requirements`.
    """
    refresh_fleet(run)

    def compute_changes(estate: Estate) -> Changes:
        plan = materialize(plan_query(estate))
        to_install = order_rows = installs.install_list(plan)
        changes = {
            "install_plan": Replace(plan),
            "install_list": Replace(partition_by_host(to_install)),
            "unavailable": Replace(
                plan.where(F.col("action") == "unavailable").select("name").distinct()
            ),
        }
        if requirements_query:
            targets = plan.where(F.col("action").isin(*installs.INSTALL_ACTIONS))
            rollout_changes, required = plan_requirements(
                estate, targets, estate.fleet, requirements_query(estate)
            )
            changes = changes | rollout_changes
            order_rows = to_install.unionByName(required, allowMissingColumns=True)
        return changes | issue_orders(estate.state, order_rows)

    return run.phase("install", compute_changes)


def runtime_requirements_query(run: Run, build_state: Snapshot) -> EstateQuery:
    """Return a query for the runtime requirements of newly built packages, which may not be in the listing yet.

    Reuses ``needed_to_run`` if it was written during this run, so recipes are read only once per run.
    """
    if "needed_to_run" in build_state.changed_since(run.start()):
        return lambda _: build_state.read("needed_to_run")
    return lambda estate: estate.needs.to_run


def install(run: Run, selection: Selection, requirements: bool = True) -> Snapshot:
    """Install the selected packages on every fleet host, by default with their ``requirements`` from the listing.

    Packages must be built but do not need approval.
    """

    def plan_query(estate: Estate) -> DataFrame:
        targets = installs.distinct_targets(selection.targets(estate))
        return installs.plan_installs(
            targets, estate.built, estate["fleet_hosts"], estate.fleet, F.col("forced")
        )

    return roll_out(
        run,
        plan_query,
        (lambda estate: estate.known_requirements) if requirements else None,
    )


def _transaction_changes(estate: Estate, selection: Selection) -> Changes:
    targets = selection.targets(estate)
    offers = estate.offers
    hosts = estate["fleet_hosts"]
    plan = materialize(
        transactions.plan_transactions(
            targets, offers, estate.requirements, hosts, estate.fleet
        )
    )
    unblocked = plan.where(F.isnull("blocked_by")).drop("blocked_by")
    to_install = unblocked.groupBy("host", "name", "version").agg(
        F.bool_or(F.col("role") == "target").alias("is_named")
    )
    to_install = to_install.join(estate.fleet.drop("version"), orders.ORDER_KEY, "left")
    return {
        "transaction_plan": Replace(plan),
        "transactions": Replace(
            OutputLayout(
                unblocked, order=("host", "call_id", "wave", "name"), folders_by="host"
            )
        ),
        "blocked_transactions": Replace(
            plan.where(F.isnull("version")).select("host", "call_id", "name")
        ),
        **issue_orders(
            estate.state,
            materialize(
                to_install.withColumn(
                    "is_explicit", F.coalesce("is_explicit", "is_named")
                )
            ),
        ),
    }


def install_with_requirements(run: Run, selection: Selection) -> Snapshot:
    """Install each call's packages and their requirements atomically per host.

    ``transactions`` is partitioned by host, requirements first; ``blocked_transactions`` lists missing packages.
    """
    refresh_fleet(run)
    return run.phase("transact", lambda estate: _transaction_changes(estate, selection))


def install_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each queued install call per fleet host, with its missing requirements, install order and blockers."""
    run = create_dry_run(spark, folder, index=True)
    selection = Selection(queued_targets(run.estate()["requests"], "install"))
    return install_with_requirements(run, selection).read("transaction_plan")


def install_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actions for queued install requests on each fleet host, with the versions before and after."""
    run = create_dry_run(spark, folder, index=True)
    state = install(
        run,
        Selection(queued_targets(run.estate()["requests"], "install")),
        requirements=False,
    )
    return state.read("install_plan").selectExpr(
        "host",
        "name",
        "installed_version AS version_before",
        "action",
        "coalesce(built_version, installed_version) AS version_after",
    )
