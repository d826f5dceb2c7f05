"""Ingest raw feeds into clean tables and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.operators import fetches, inventories, listings, registry, trees
from pinfold.plans.estate import Estate
from pinfold.sources.outputs import export


def load_listing(
    lines: DataFrame, repository: str, output: str | None = None
) -> DataFrame:
    """Write ``built`` and ``rejected_listing_lines`` from a listing, whether table or text files."""
    built = listings.built_versions(listings.listing_entries(lines), repository)
    return export(
        lines.sparkSession,
        output,
        built=built,
        rejected_listing_lines=listings.rejected_lines(lines),
    )


def load_inventories(lines: DataFrame, output: str | None = None) -> DataFrame:
    """Write ``installed`` and ``rejected_inventory_lines`` from dumps, whether table or text files."""
    installed = inventories.latest_inventory(lines)
    rejected = inventories.rejected_lines(lines)
    return export(
        lines.sparkSession,
        output,
        installed=installed,
        rejected_inventory_lines=rejected,
    )


def load_trees(tree_files: DataFrame, output: str | None = None) -> DataFrame:
    """Write the ``corpus``, with digests and text, from a table of files or snapshot folders."""
    return export(
        tree_files.sparkSession, output, corpus=trees.build_corpus(tree_files)
    )


def ingest_built(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the version of each package in the local binary repository from the raw listing."""
    estate = Estate(spark, folder)
    return load_listing(estate["repo_lines"], estate.settings.local_repository, output)


def ingest_installed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract each host's installed packages from its latest raw inventory dump."""
    return load_inventories(Estate(spark, folder)["inventory_lines"], output)


def ingest_registry(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract the recipe base of each queried package from its latest registry response."""
    estate = Estate(spark, folder)
    malformed = registry.malformed_replies(estate["registry_replies"])
    return export(spark, output, registry=estate.registry, malformed_replies=malformed)


def ingest_trees(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the size, digest and line count of every exported file. The stored corpus also includes the text."""
    return load_trees(Estate(spark, folder)["tree_files"], output).drop("text")


def ingest_heads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source repository's current head, or how long its fetches have been failing."""
    return fetches.head_status(Estate(spark, folder)["head_fetches"])


def ingest_depends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dependency graph of all binary repositories, flagging whether each dependency is listed in any."""
    estate = Estate(spark, folder)
    requirements = estate.with_supply(estate.requirements)
    return requirements.select(
        "name", "requirement", (F.col("supply") != "unlisted").alias("is_listed")
    )
