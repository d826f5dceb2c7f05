"""Dry runs of the queued remove requests."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import removal
from pinfold.operators.catalog import requested_names
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import export


def _get_removal_names(estate: Estate) -> DataFrame:
    return requested_names(estate["requests"], "remove")


def _build_purge_list(estate: Estate) -> DataFrame:
    return removal.files_to_purge(
        _get_removal_names(estate),
        estate.built,
        estate["recipe_probes"],
        estate["artifacts"],
    )


def plan_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each removal target is in the index and the catalog, and how many hosts have it installed."""
    estate = Estate(spark, folder)
    return removal.plan_removals(
        _get_removal_names(estate), estate.packages, estate.built, estate.installed
    )


def artifacts_to_purge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List all stored artifacts of the packages to remove. Writes ``purge_list`` and deletes nothing."""
    return export(spark, output, purge_list=_build_purge_list(Estate(spark, folder)))


def removal_collateral(spark: SparkSession, folder: str) -> DataFrame:
    """Find split-package siblings that would remain in the binary index after the removal purges their files."""
    estate = Estate(spark, folder)
    return removal.find_purged_siblings(
        _get_removal_names(estate),
        _build_purge_list(estate),
        estate.built,
        estate.installed,
    )


def removal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """List the targets, dependents and orphans that the removal would uninstall from each host."""
    estate = Estate(spark, folder)
    installed = materialize(estate.installed.select("host", "name", "is_explicit"))
    return removal.removal_impact(
        _get_removal_names(estate), installed, estate.requirements
    )
