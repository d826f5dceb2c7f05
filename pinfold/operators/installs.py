"""Plan the installs that keep each fleet host in sync with the binary index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.locators import origin_label
from pinfold.operators.common import first_match
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import cross_join_hosts, skew_safe_join, apply_bloom_filter

# Actions that require a host to fetch a package.
INSTALL_ACTIONS = ("install", "replace", "reinstall", "force_install")


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Deduplicate targets by ``name``, setting ``forced`` if any request for that name is forced."""
    return targets.groupBy("name").agg(F.bool_or("forced").alias("forced"))


def with_built_version(targets: DataFrame, built: DataFrame) -> DataFrame:
    """Add each name's ``built_version``, or null if it has not been built."""
    return targets.join(
        built.selectExpr("name", "version AS built_version"), "name", "left"
    )


def expand_to_hosts(
    targets: DataFrame, hosts: DataFrame, installed: DataFrame
) -> DataFrame:
    """Cross join targets with hosts, adding ``installed_version`` and ``is_explicit`` (null if not installed).

    Columns that depend only on the name should be added to ``targets`` before the cross join multiplies the rows.
    """
    targets = materialize(targets)
    fleet_installs = apply_bloom_filter(
        skew_safe_join(installed, hosts.select("host"), "host", "left_semi"),
        targets.select("name"),
    )
    versions = fleet_installs.selectExpr(
        "host", "name", "version AS installed_version", "is_explicit"
    )
    return cross_join_hosts(targets, hosts).join(versions, ["host", "name"], "left")


def inventory_report(
    packages: DataFrame,
    built: DataFrame,
    hosts: DataFrame,
    installed: DataFrame,
    registry_host: str,
    forge_host: str,
) -> DataFrame:
    """Report the origin, built version and installed version of every approved package on every host."""
    with_origin = packages.select(
        "name",
        origin_label(F.col("git_url"), registry_host, forge_host).alias("origin"),
    )
    report = expand_to_hosts(
        with_built_version(with_origin, built), hosts, installed
    ).drop("is_explicit")
    return report.fillna(
        {"built_version": "Not built", "installed_version": "Not installed"}
    )


def plan_installs(
    targets: DataFrame,
    built: DataFrame,
    hosts: DataFrame,
    installed: DataFrame,
    forced: Column | bool = False,
    blocked: Column | bool = False,
) -> DataFrame:
    """Determine the ``action`` for each distinct target on each host. Any version other than the built one is replaced.

    ``forced`` and ``blocked`` are constants or conditions on the targets' columns.
    """
    action = first_match(
        "skip",
        blocked=F.lit(blocked),
        unavailable=F.isnull("built_version"),
        install=F.isnull("installed_version"),
        replace=F.col("installed_version") != F.col("built_version"),
        reinstall=F.lit(forced),
    )
    return expand_to_hosts(
        with_built_version(targets, built), hosts, installed
    ).withColumn("action", action)


def install_list(plan: DataFrame) -> DataFrame:
    """Return the actionable rows of a plan, with the ``version`` to fetch.

    New packages are marked as explicitly installed; replaced packages keep their ``is_explicit`` flag.
    """
    return plan.where(
        F.col("action").isin(*INSTALL_ACTIONS) & F.isnotnull("built_version")
    ).selectExpr(
        "host",
        "name",
        "built_version AS version",
        "action",
        "is_explicit IS NOT FALSE AS is_explicit",
    )


def drift_rollup(
    packages: DataFrame, built: DataFrame, hosts: DataFrame, installed: DataFrame
) -> DataFrame:
    """Count the actions for installing the whole catalog, per host, per site and fleet-wide.

    Only installed rows are counted; the other counts are derived from catalog totals, which avoids
    the cross join of hosts and packages.
    """
    catalog = with_built_version(packages.select("name"), built)
    totals = catalog.agg(
        F.struct(F.count("*").alias("all"), F.count("built_version").alias("built"))
    ).scalar()
    fleet_installs = skew_safe_join(
        installed, hosts.select("host"), "host", "left_semi"
    )
    installed_counts = (
        skew_safe_join(fleet_installs, catalog, "name", "inner")
        .groupBy("host")
        .agg(
            F.count_if(F.col("version") != F.col("built_version")).alias("n_replace"),
            F.count_if(F.col("version") == F.col("built_version")).alias("n_skip"),
        )
    )
    per_host = hosts.join(installed_counts, "host", "left").fillna(
        {"site": "", "n_replace": 0, "n_skip": 0}
    )
    rollup_rows = per_host.withColumn("totals", totals).selectExpr(
        "stack(3, 'host', host, 'site', site, 'fleet', 'all') AS (scope, label)",
        "1L AS n_hosts",
        "totals.all - totals.built AS n_unavailable",
        "totals.built - n_replace - n_skip AS n_install",
        "n_replace",
        "n_skip",
    )
    default_fleet_row = hosts.sparkSession.sql(
        "SELECT 'fleet' AS scope, 'all' AS label"
    )
    count_cols = ("n_hosts", "n_unavailable", "n_install", "n_replace", "n_skip")
    return (
        rollup_rows.unionByName(default_fleet_row, allowMissingColumns=True)
        .groupBy("scope", "label")
        .agg(*(F.zeroifnull(F.sum(column)).alias(column) for column in count_cols))
        .withColumn(
            "drift", F.try_divide("n_replace", F.col("n_replace") + F.col("n_skip"))
        )
    )
