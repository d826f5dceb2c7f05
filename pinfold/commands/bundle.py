"""Export the approved catalog as a single verifiable bundle for builders and other sites.

A bundle is a standalone store, so it is written atomically. It contains the ``catalog``, the ``files`` of every
pinned recipe directory, their ``fingerprints``, and the packages that were ``not_exported``.
"""

from pyspark.sql import DataFrame, SparkSession

from pinfold.commands.init import MAX_ERROR_EXAMPLES
from pinfold.commands.run import Selection
from pinfold.operators import bundles
from pinfold.operators.catalog import ENTRY_COLUMNS
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize, new_scratch_path
from pinfold.sources.store import Replace, Store, StoreError


class CorruptBundleError(StoreError):
    """Raised when a bundle's catalog or files differ from what was exported."""


def write_bundle(estate: Estate, selection: Selection, root: str) -> None:
    """Write the selected packages and their pinned files to a new bundle at ``root``."""
    packages = selection.narrow(estate).packages.select(ENTRY_COLUMNS)
    files = materialize(bundles.pinned_sources(packages, estate["tree_files"]))
    fingerprints = materialize(bundles.fingerprints(packages, files))
    not_found = (
        selection.distinct_names(estate)
        .join(packages, "name", "left_anti")
        .selectExpr("name", "'not_found'")
    )
    not_exported = (
        fingerprints.where("status != 'exported'")
        .select("name", "status")
        .union(not_found)
    )
    tables = {
        "catalog": packages,
        "files": files,
        "fingerprints": fingerprints,
        "not_exported": not_exported,
    }
    Store.create(estate.spark, root, {name: Replace(df) for name, df in tables.items()})


def read_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Recompute a bundle's fingerprints from its files. Raise :class:`CorruptBundleError` on any mismatch."""
    snapshot = Store(spark, root).latest()
    recomputed = materialize(
        bundles.fingerprints(snapshot.read("catalog"), snapshot.read("files"))
    )
    mismatches = (
        recomputed.unionByName(snapshot.read("fingerprints"))
        .groupBy(recomputed.columns)
        .count()
        .where("count != 2")
    )
    if examples := mismatches.select("name").distinct().take(MAX_ERROR_EXAMPLES):
        raise CorruptBundleError(
            f"{root} has missing or altered files of {', '.join(row.name for row in examples)}"
        )
    return recomputed


def export_pinned_sources(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all packages to a new bundle and read back the size and fingerprint of each pinned directory."""
    root = output or new_scratch_path(spark, "bundle")
    write_bundle(Estate(spark, folder), Selection(everything=True), root)
    return read_bundle(spark, root).drop("git_url", "pkgbuild_path")
