"""The remove command: list the files to purge and the packages to uninstall, without deleting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.install import issue_orders, refresh_fleet
from pinfold.commands.publish import build_tombstones
from pinfold.commands.run import Run, Selection, append_to_journal
from pinfold.operators import removal
from pinfold.operators.catalog import drop_names, queued_targets
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import cluster_by_host
from pinfold.sources.schemas import STORE_SCHEMAS
from pinfold.sources.store import Changes, Replace, Snapshot


def _drop_changes(estate: Estate, names: DataFrame) -> Changes:
    dropped = names.join(estate.packages, "name", "left_semi").to(
        STORE_SCHEMAS["catalog"]
    )
    return {
        "catalog": Replace(drop_names(estate.packages, names)),
        "index": Replace(drop_names(estate.state.read("index"), names)),
        "journal": append_to_journal(estate.state, dropped, "remove"),
        **build_tombstones(names, estate["run_results"]),
    }


def _removal_changes(estate: Estate, names: DataFrame) -> Changes:
    installed = estate.fleet
    to_purge = materialize(
        removal.files_to_purge(
            names, estate.built, estate["recipe_probes"], estate["artifacts"]
        )
    )
    file_counts = to_purge.groupBy("name").agg(F.count("*").alias("n_files"))
    removals = removal.plan_removals(names, estate.packages, estate.built, installed)
    to_uninstall = materialize(
        removal.removal_impact(names, installed, estate.requirements)
    )
    return {
        **_drop_changes(estate, names),
        "removals": Replace(
            removals.join(file_counts, "name", "left").fillna({"n_files": 0})
        ),
        "purge_list": Replace(to_purge),
        "uninstall_list": Replace(cluster_by_host(to_uninstall)),
        **issue_orders(
            estate.state,
            to_uninstall.unionByName(installed.limit(0), allowMissingColumns=True),
        ),
    }


def drop(run: Run, selection: Selection) -> Snapshot:
    """Remove the selected packages from the catalog and the index, leaving files and hosts unchanged."""

    def compute_changes(estate: Estate) -> Changes:
        names = selection.distinct_names(estate)
        unknown_names = drop_names(drop_names(names, estate.packages), estate.built)
        return {**_drop_changes(estate, names), "unknown_names": Replace(unknown_names)}

    return run.phase("drop", compute_changes)


def remove(run: Run, selection: Selection) -> Snapshot:
    """Remove packages as in :func:`drop`, also writing the ``purge_list`` and the cascading ``uninstall_list``."""
    refresh_fleet(run)
    return run.phase(
        "remove",
        lambda estate: _removal_changes(estate, selection.distinct_names(estate)),
    )


def _prepare_dry_run(spark: SparkSession, folder: str) -> tuple[Run, Selection]:
    run = create_dry_run(spark, folder, catalog=True, index=True)
    return run, Selection(queued_targets(run.estate()["requests"], "remove"))


def remove_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return where each package queued for removal was found, with counts of affected hosts and files."""
    return remove(*_prepare_dry_run(spark, folder)).read("removals")


def drop_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog and index rows that remain after dropping the packages queued for removal."""
    state = drop(*_prepare_dry_run(spark, folder))
    catalog = state.read("catalog").selectExpr(
        "'catalog' AS store", "name", "pinned_rev"
    )
    index = state.read("index").selectExpr("'index' AS store", "name", "version")
    return catalog.unionByName(index, allowMissingColumns=True)
