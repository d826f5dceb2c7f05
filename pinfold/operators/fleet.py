"""Audits that compare the packages installed on hosts with those approved and built."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.times import seconds_between
from pinfold.operators.builds import STEP_KEY
from pinfold.operators.common import first_match
from pinfold.operators.inventories import DUMP_KEY
from pinfold.operators.journal import latest_entries, with_lock_as_of
from pinfold.operators.upstream import Comparison
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import (
    with_as_of_aggregates,
    max_aggregate,
    with_running_aggregates,
    total,
)

RELEASE_KEY = ["name", "version"]


def _hosts_per_release(installed: DataFrame) -> DataFrame:
    return installed.groupBy(*RELEASE_KEY).agg(F.count("*").alias("hosts"))


def reconcile(
    comparison: Comparison, build_plan: DataFrame, installed: DataFrame
) -> DataFrame:
    """Report each package's first stage (approval, build or install) that is ``lagging`` behind the previous one."""
    build_plan = materialize(
        build_plan.select("name", "wanted", "built_version", "action")
    )
    current_hosts = F.when(F.col("version") == F.col("built_version"), F.col("hosts"))
    adoption = (
        skew_safe_join(
            _hosts_per_release(installed),
            build_plan.select("name", "built_version"),
            "name",
            "inner",
        )
        .groupBy("name")
        .agg(
            F.sum("hosts").alias("n_hosts"),
            F.sum(current_hosts).alias("n_hosts_current"),
        )
    )
    lagging_stage = first_match(
        "none",
        approval=F.col("n_changed_files") > 0,
        build=F.col("action").isin("unbuilt", "stale"),
        install=F.col("n_hosts_current") < F.col("n_hosts"),
        unknown=F.isnull("n_changed_files") | F.isnull("wanted"),
    )
    changes = comparison.file_counts().selectExpr("name", "n_files AS n_changed_files")
    states = (
        changes.join(build_plan, "name")
        .join(adoption, "name", "left")
        .fillna(0, ["n_hosts", "n_hosts_current"])
    )
    return states.withColumn("lagging", lagging_stage).drop("action")


def unapproved_installs(
    installed: DataFrame,
    packages: DataFrame,
    built: DataFrame,
    external_packages: DataFrame,
    journal: DataFrame,
) -> DataFrame:
    """Return installed packages found in neither the catalog nor an external repository, with a ``reason``."""
    package_status = (
        packages.select("name")
        .union(external_packages.select("name"))
        .withColumn("is_accounted_for", F.lit(True))
        .unionByName(
            latest_entries(journal).select("name", "op"), allowMissingColumns=True
        )
        .unionByName(
            built.select("name", F.lit(True).alias("is_built")),
            allowMissingColumns=True,
        )
        .groupBy("name")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("is_accounted_for", "op", "is_built")
            )
        )
    )
    reason = first_match(
        "foreign",
        removed=F.col("op") == "remove",
        journal_only=F.isnotnull("op"),
        built_only=F.col("is_built"),
    )
    unapproved = skew_safe_join(installed, package_status, "name").where(
        F.isnull("is_accounted_for")
    )
    return unapproved.select("host", "name", "version", reason.alias("reason"))


def find_shadowed_packages(
    approved: DataFrame, external_packages: DataFrame, installed: DataFrame
) -> DataFrame:
    """Find approved names (with ``built_version``) also in an external repository, and count hosts on its version."""
    shadowed = skew_safe_join(
        skew_safe_join(external_packages, approved, "name", "inner"),
        _hosts_per_release(installed),
        RELEASE_KEY,
    )
    n_hosts_on_other = F.when(F.col("version") == F.col("built_version"), 0).otherwise(
        F.zeroifnull("hosts")
    )
    return shadowed.withColumns(
        {"other_version": F.col("version"), "n_hosts_on_other": n_hosts_on_other}
    ).select("name", "repository", "other_version", "built_version", "n_hosts_on_other")


def rollout_lag(published: DataFrame, dump_entries: DataFrame) -> DataFrame:
    """Compute the minimum, median and maximum seconds for each published version to first appear in host dumps.

    The exact median uses cumulative counts over a histogram, which avoids collecting all hosts of a version.
    """
    releases = materialize(
        published.groupBy(*RELEASE_KEY).agg(F.min("started_at").alias("published_at"))
    )
    observations = dump_entries.groupBy(*DUMP_KEY, "name").agg(
        F.max("version").alias("version")
    )
    histogram = (
        skew_safe_join(observations, releases, RELEASE_KEY, "inner")
        .where(F.col("captured_at") >= F.col("published_at"))
        .groupBy(*RELEASE_KEY, "host")
        .agg(
            F.min(seconds_between(F.col("published_at"), F.col("captured_at"))).alias(
                "lag"
            )
        )
        .groupBy(*RELEASE_KEY, "lag")
        .agg(F.count("*").alias("hosts"))
    )
    cumulative = with_running_aggregates(
        histogram, RELEASE_KEY, ["lag"], faster=total(F.col("hosts"))
    )
    host_counts = cumulative.groupBy(*RELEASE_KEY).agg(F.sum("hosts").alias("n_hosts"))
    lag_stats = (
        skew_safe_join(cumulative, host_counts, RELEASE_KEY)
        .groupBy(*RELEASE_KEY, "n_hosts")
        .agg(
            F.min("lag").alias("min_lag_s"),
            F.max(F.when(2 * F.col("faster") < F.col("n_hosts"), F.col("lag"))).alias(
                "median_lag_s"
            ),
            F.max("lag").alias("max_lag_s"),
        )
    )
    return releases.join(lag_stats, RELEASE_KEY, "left").fillna({"n_hosts": 0})


def trace_provenance(
    installed: DataFrame, packages: DataFrame, published: DataFrame, journal: DataFrame
) -> DataFrame:
    """Trace each installed catalog package to the build that produced it and the pin in effect at build time.

    Pins are looked up per build, because there are far fewer builds than installs.
    """
    builds = published.selectExpr(
        "name AS output", "version", *STEP_KEY, "built_as AS name", "started_at"
    ).distinct()
    pinned_builds = with_lock_as_of(builds, journal, "<=", "started_at").selectExpr(
        "output AS name",
        "version",
        "started_at",
        "struct(run_id, pos, name AS built_as, pinned_rev) AS build",
    )
    catalog_installs = skew_safe_join(
        installed.drop("is_explicit"), packages.select("name"), "name", "left_semi"
    )
    traced = with_as_of_aggregates(
        catalog_installs,
        pinned_builds,
        RELEASE_KEY,
        ("started_at", "<=", "captured_at"),
        build=max_aggregate(F.col("build")),
    )
    status = first_match(
        "traced", no_build=F.isnull("build"), no_pin=F.isnull("build.pinned_rev")
    )
    return traced.select("host", "name", "version", "build.*", status.alias("status"))
