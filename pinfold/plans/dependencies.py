"""Jobs that analyze the dependency graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.operators import dependencies, installs, updates
from pinfold.operators.catalog import queued_targets
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct and transitive dependencies of each approved package."""
    estate = Estate(spark, folder)
    return dependencies.transitive_closure(estate.packages, estate.requirements)


def dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of packages with circular dependencies, which cannot be built or removed individually."""
    return dependencies.find_cycles(Estate(spark, folder).requirements)


def build_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Order a full catalog rebuild into waves of packages that can be built in parallel."""
    estate = Estate(spark, folder)
    return dependencies.build_waves(estate.packages, estate.requirements)


def rebuild_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Find approved packages to rebuild because they or their dependencies have an accepted update."""
    estate = Estate(spark, folder)
    return dependencies.rebuild_cascade(
        updates.filter_accepted_updates(estate.update_plan),
        estate.packages,
        estate.requirements,
    )


def package_criticality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each package by how much of the dependency graph relies on it."""
    return dependencies.compute_criticality(Estate(spark, folder).requirements)


def install_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing dependencies that queued installs would add to each fleet host."""
    estate = Estate(spark, folder)
    hosts = estate["fleet_hosts"]
    installed = materialize(
        skew_safe_join(estate.installed, hosts, "host", "left_semi").drop("captured_at")
    )
    targets = installs.distinct_targets(queued_targets(estate["requests"], "install"))
    plan = installs.plan_installs(
        targets, estate.built, hosts, installed, forced=F.col("forced")
    )
    missing = dependencies.missing_requirements(
        installs.install_list(plan), installed, estate.requirements
    )
    return estate.with_supply(missing).selectExpr(
        "host", "requirement AS name", "depth", "supply"
    )


def broken_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Report installed packages' missing direct dependencies per host, and where each is available."""
    estate = Estate(spark, folder)
    unmet = dependencies.unmet_requirements(
        estate.installed, estate.with_supply(estate.requirements)
    )
    return unmet.selectExpr("host", "name", "requirement", "supply AS remedy")


def orphan_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Find packages on each host that are no longer required by any explicitly installed package."""
    estate = Estate(spark, folder)
    return dependencies.find_orphans(estate.installed, estate.requirements)
