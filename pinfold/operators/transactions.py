"""Plan per-host installs, including missing requirements, in dependency order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators import dependencies, installs
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join

TRANSACTION_KEYS = ["host", "call_id"]


def plan_rollout(
    targets: DataFrame,
    candidates: DataFrame,
    requirements: DataFrame,
    installed: DataFrame,
) -> DataFrame:
    """Return each host's targets and missing requirements, with ``role``, ``repository``, ``version`` and ``wave``.

    Args:
        targets: Distinct ``host`` and ``name`` pairs to install.
        candidates: The ``repository`` and ``version`` to install for each ``name``. Unmatched names get nulls.
        requirements: The runtime requirements of each package.
        installed: Installed packages per host. They satisfy a requirement at any version and are not traversed further.
    """
    requirements = materialize_with_stats(requirements).join_side
    missing = dependencies.missing_requirements(targets, installed, requirements)
    packages = targets.selectExpr("host", "name", "'target' AS role").union(
        missing.selectExpr("host", "requirement", "'requirement'")
    )
    ordered = dependencies.with_waves(materialize(packages), ["host"], requirements)
    return skew_safe_join(ordered, candidates, "name").select(
        "host", "name", "role", "repository", "version", "wave"
    )


def plan_transactions(
    requests: DataFrame,
    candidates: DataFrame,
    requirements: DataFrame,
    hosts: DataFrame,
    installed: DataFrame,
) -> DataFrame:
    """Plan one transaction per host and call, with each package's ``role``, ``repository``, ``version`` and ``wave``.

    Each call is evaluated independently against ``installed``. ``blocked_by`` is the transaction's first unavailable
    package by name; a blocked transaction installs nothing.

    Args:
        requests: ``call_id``, ``name`` and ``forced`` of the requested packages, which must be built locally.
        candidates: The ``repository`` and ``version`` to install for each ``name``, with an ``is_local`` flag.
        requirements: The edges of the dependency graph.
        hosts: The hosts in the fleet.
        installed: Currently installed packages per host.
    """
    requirements = materialize_with_stats(requirements).join_side
    candidates = materialize_with_stats(candidates)
    installed = materialize(
        skew_safe_join(installed, hosts.select("host"), "host", "left_semi")
    )
    requested = requests.groupBy("call_id", "name").agg(
        F.bool_or("forced").alias("forced")
    )
    plan = installs.plan_installs(
        requested, candidates.frame.where("is_local"), hosts, installed, F.col("forced")
    )
    targets = materialize(
        plan.where("action != 'skip'").select(*TRANSACTION_KEYS, "name", "action")
    )
    expanded = dependencies.expand_install_targets(
        targets.where("action != 'unavailable'"), "call_id", installed, requirements
    )
    package_roles = (
        targets.unionByName(expanded, allowMissingColumns=True)
        .groupBy(*TRANSACTION_KEYS, "name")
        .agg(F.expr("if(count(action) > 0, 'target', 'requirement') AS role"))
    )
    source_exprs = (
        f"if(role = 'requirement' OR is_local, {column}, NULL) AS {column}"
        for column in ("repository", "version")
    )
    packages = materialize(
        skew_safe_join(package_roles, candidates.join_side, "name").selectExpr(
            *package_roles.columns, *source_exprs
        )
    )
    blockers = (
        packages.where(F.isnull("version"))
        .groupBy(*TRANSACTION_KEYS)
        .agg(F.min("name").alias("blocked_by"))
    )
    return skew_safe_join(
        dependencies.with_waves(packages, TRANSACTION_KEYS, requirements),
        blockers,
        TRANSACTION_KEYS,
    )
