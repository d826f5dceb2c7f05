"""Compute the effects of package removal on the index, catalog, stored files and installed copies.

``names`` is always a DataFrame of distinct ``name`` values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import package_files
from pinfold.operators.artifacts import parse_artifact_paths
from pinfold.operators.common import first_match, latest
from pinfold.operators.dependencies import installed_requirements
from pinfold.operators.inventories import with_host_counts
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.spreading import Needs, propagate


def _with_stem_and_tail(files: DataFrame) -> DataFrame:
    path = F.col("path")
    well_formed = files.where(package_files.is_well_formed(path))
    return well_formed.withColumns(
        {"stem": package_files.stem(path), "tail": package_files.tail(path)}
    )


def files_to_purge(
    names: DataFrame, built: DataFrame, probes: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Return all stored versions of the recipe outputs of each built package in ``names``.

    Stems must match exactly, so removing ``foo`` keeps ``foo-docs`` unless the same recipe produces it.
    """
    recipes = latest(
        probes.where(F.size("outputs") > 0), ["name"], ["probe_id"], ["outputs"]
    )
    targets = recipes.join(names, "name", "left_semi").join(built, "name", "left_semi")
    outputs = (
        _with_stem_and_tail(targets.select("name", F.explode("outputs").alias("path")))
        .drop("path")
        .distinct()
    )
    return skew_safe_join(
        _with_stem_and_tail(artifacts), outputs, ["stem", "tail"], "inner"
    ).select("name", "path", "size_bytes")


def plan_removals(
    names: DataFrame, packages: DataFrame, built: DataFrame, installed: DataFrame
) -> DataFrame:
    """Report where each package is present. Installed copies are removed even if its status is ``not_found``."""
    presence = (
        names.select("name")
        .join(built.select("name", F.lit(True).alias("in_repo")), "name", "left")
        .join(packages.select("name", F.lit(True).alias("in_catalog")), "name", "left")
        .fillna(False)
    )
    status = first_match("not_found", removed=F.col("in_repo") | F.col("in_catalog"))
    return with_host_counts(presence.withColumn("status", status), installed)


def find_purged_siblings(
    names: DataFrame, purged_files: DataFrame, built: DataFrame, installed: DataFrame
) -> DataFrame:
    """Find split-package siblings that remain in the index although their files are on the purge list."""
    files = parse_artifact_paths(
        purged_files.groupBy("path").agg(F.min("name").alias("target"))
    )
    remaining = built.join(names, "name", "left_anti").selectExpr(
        "name", "version AS built_version"
    )
    affected_siblings = (
        skew_safe_join(files, remaining, "name", "inner")
        .groupBy("name")
        .agg(
            F.count("*").alias("n_files"),
            F.bool_or(F.col("version") == F.col("built_version")).alias(
                "loses_current"
            ),
            F.min("target").alias("removed_with"),
        )
    )
    return with_host_counts(affected_siblings, installed)


def removal_impact(
    names: DataFrame, installed: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return every package that a cascading removal uninstalls from each host, with the ``reason``.

    A ``target`` is listed in ``names``. A ``dependent`` requires a target directly or transitively. An
    ``orphan`` was not explicitly installed and loses its last dependent. ``installed`` is read several
    times, so it should be stored or materialized.
    """
    edges = installed_requirements(
        installed, materialize_with_stats(requirements).join_side
    )
    names = materialize_with_stats(names.select("name")).join_side
    targets = skew_safe_join(installed, names, "name", "left_semi")
    reverse_edges = edges.selectExpr("host", "requirement AS src", "name AS dst")
    broken = materialize(propagate(targets, reverse_edges, Needs.ANY).drop("depth"))
    auto_installed = installed.where(~F.col("is_explicit")).selectExpr(
        "host", "name AS dst"
    )
    forward_edges = edges.selectExpr("host", "name AS src", "requirement AS dst")
    removed = propagate(
        broken,
        skew_safe_join(forward_edges, auto_installed, ["host", "dst"], "left_semi"),
        Needs.ALL,
    )

    flagged = removed.join(
        broken.withColumn("is_broken", F.lit(True)), ["host", "name"], "left"
    )
    flagged = skew_safe_join(
        flagged, names.select("name", F.lit(True).alias("is_named")), "name"
    )
    reason = first_match(
        "orphan", target=F.col("is_named"), dependent=F.col("is_broken")
    )
    return flagged.select("host", "name", reason.alias("reason"))
