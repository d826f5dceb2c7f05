"""Reports on host inventories and their drift from approved and built packages."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import builds, fleet, installs, inventories, listings, similarity
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.outputs import OutputLayout, export


def list_packages(estate: Estate, output: str | None = None) -> DataFrame:
    """Write the ``report``, partitioned by host and sorted by name, and the rejected raw lines."""
    known_hosts = estate.settings.registry_host, estate.settings.forge_host
    tables = estate.packages, estate.built, estate["fleet_hosts"], estate.installed
    # Materialize first: sorting samples its input, which would otherwise run the largest join twice.
    report = materialize(installs.inventory_report(*tables, *known_hosts))
    return export(
        estate.spark,
        output,
        report=OutputLayout(report, order=("host", "name"), folders_by="host"),
        rejected_listing_lines=listings.rejected_lines(estate["repo_lines"]),
        rejected_inventory_lines=inventories.rejected_lines(estate["inventory_lines"]),
    )


def inventory_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the origin, built version and installed version of every approved package on every fleet host."""
    return list_packages(Estate(spark, folder), output)


def plan_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an install of the full catalog on every fleet host."""
    estate = Estate(spark, folder)
    plan = installs.plan_installs(
        estate.packages.select("name"),
        estate.built,
        estate["fleet_hosts"],
        estate.installed,
    )
    return plan.select("host", "name", "installed_version", "built_version", "action")


def fleet_drift_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the fleet's drift from the binary index by host, by site and overall."""
    estate = Estate(spark, folder)
    return installs.drift_rollup(
        estate.packages, estate.built, estate["fleet_hosts"], estate.installed
    )


def reconcile_package_states(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compare each package's upstream, approved, built and installed states to find which lags. Writes ``status``."""
    estate = Estate(spark, folder)
    return export(
        spark,
        output,
        status=fleet.reconcile(estate.comparison, estate.build_plan, estate.installed),
    )


def unapproved_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Find installed packages that are neither approved nor available from an external repository."""
    estate = Estate(spark, folder)
    return fleet.unapproved_installs(
        estate.installed,
        estate.packages,
        estate.built,
        estate.outside_offers,
        estate["catalog_journal"],
    )


def shadowed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Find approved names that also exist in an external repository, which could let an install bypass approval."""
    estate = Estate(spark, folder)
    approved = installs.with_built_version(estate.packages.select("name"), estate.built)
    return fleet.find_shadowed_packages(
        approved, estate.outside_offers, estate.installed
    )


def version_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct installed versions of each package across all hosts."""
    return inventories.version_spread(Estate(spark, folder).installed)


def inventory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect installs, version changes and uninstalls between each host's consecutive inventory dumps."""
    return inventories.inventory_changes(Estate(spark, folder)["inventory_lines"])


def approx_install_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct host count for each package, per month and overall."""
    return inventories.approx_hosts_per_package(
        Estate(spark, folder)["inventory_lines"]
    )


def rollout_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lag between each version's publication and its appearance in host inventories."""
    estate = Estate(spark, folder)
    entries = inventories.parse_dump_entries(estate["inventory_lines"])
    return fleet.rollout_lag(builds.publications(estate["run_results"]), entries)


def install_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each installed catalog package to its build and the pin in effect at the time."""
    estate = Estate(spark, folder)
    published = builds.publications(estate["run_results"])
    return fleet.trace_provenance(
        estate.installed, estate.packages, published, estate["catalog_journal"]
    )


def similar_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Find host pairs that share at least 80% of their packages, so one can be a test host for the other."""
    return similarity.find_similar_hosts(Estate(spark, folder).installed)


def co_installed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of approved packages explicitly installed together on at least three hosts.

    Fleet hosts are excluded because they install the full catalog and carry no preference signal.
    """
    estate = Estate(spark, folder)
    non_fleet_installs = skew_safe_join(
        estate.installed.where("is_explicit"),
        estate["fleet_hosts"],
        "host",
        "left_anti",
    )
    return similarity.find_frequent_pairs(
        skew_safe_join(non_fleet_installs, estate.packages, "name", "left_semi")
    )
