"""Queries over the package artifact store. These operators list files but never delete them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import package_files
from pinfold.operators.common import first_match
from pinfold.operators.recipes import with_wanted_version
from pinfold.operators.trees import with_pinned_file
from pinfold.scale.joins import skew_safe_join


def parse_artifact_paths(artifacts: DataFrame) -> DataFrame:
    """Filter to well-formed paths and parse the package ``name`` and ``version`` from each."""
    path = F.col("path")
    files = artifacts.where(package_files.is_well_formed(path))
    return files.withColumns(
        {
            "name": package_files.package_name(path),
            "version": package_files.version(path),
        }
    )


def malformed_paths(artifacts: DataFrame) -> DataFrame:
    """Return the files with malformed paths, which :func:`parse_artifact_paths` filters out."""
    return artifacts.where(~package_files.is_well_formed(F.col("path")))


def surplus_files(artifacts: DataFrame, index: DataFrame) -> DataFrame:
    """Return the files whose package version is not in the index."""
    surplus = skew_safe_join(
        parse_artifact_paths(artifacts), index, ["name", "version"], "left_anti"
    )
    return surplus.select("name", "version", "path", "size_bytes")


def audit(artifacts: DataFrame, index: DataFrame) -> DataFrame:
    """Count each package's current and surplus files, and classify it as ``ok``, ``missing`` or ``unlisted``."""
    built_versions = index.selectExpr("name", "version AS built_version")
    is_current = F.equal_null("version", "built_version")
    file_stats = (
        skew_safe_join(parse_artifact_paths(artifacts), built_versions, "name")
        .groupBy("name")
        .agg(
            F.count_if(is_current).alias("n_current"),
            F.count_if(~is_current).alias("n_surplus"),
            F.sum(F.when(~is_current, F.col("size_bytes"))).alias("surplus_bytes"),
            F.bool_or(is_current & package_files.is_installable(F.col("path"))).alias(
                "is_installable"
            ),
        )
    )
    status = first_match(
        "missing", unlisted=F.isnull("built_version"), ok=F.col("is_installable")
    )
    return (
        built_versions.join(file_stats, "name", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("is_installable")
    )


def plan_restore(
    lock: DataFrame, tree_files: DataFrame, probes: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Choose a restore action for each locked package: ``install_stored``, ``rebuild`` or ``unrecoverable``."""
    archives = (
        parse_artifact_paths(artifacts)
        .where(package_files.is_installable(F.col("path")))
        .groupBy("name", "version")
        .agg(F.min("path").alias("path"))
    )
    targets = with_pinned_file(
        with_wanted_version(lock, tree_files, probes), tree_files
    )
    action = first_match(
        "unrecoverable", install_stored=F.isnotnull("path"), rebuild=F.col("has_recipe")
    )
    planned = targets.join(archives, ["name", "version"], "left")
    return planned.select(*lock.columns, "version", "path", action.alias("action"))
