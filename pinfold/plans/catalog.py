"""Jobs that query and audit the approved catalog and its history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.operators import catalog, journal
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.ordering import with_row_number
from pinfold.sources.outputs import export


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every approved package with an ``ordinal`` row number, ordered by name."""
    return with_row_number(Estate(spark, folder).packages, ["name"], "ordinal")


def select_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the targets of build, install and remove requests in the catalog."""
    estate = Estate(spark, folder)
    return catalog.select_targets(estate["requests"], estate.packages)


def source_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the packages that use each pinned, fetched or exported source repository."""
    estate = Estate(spark, folder)
    known_sources = (
        estate["head_fetches"]
        .select("git_url")
        .union(estate["tree_files"].select("git_url"))
    )
    return catalog.source_usage(estate.packages, known_sources)


def catalog_violations(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the constraints the catalog would violate after loading the additions pushed since its export.

    Writes ``violations`` and a one-row ``verdict`` indicating whether the load can be committed.
    """
    estate = Estate(spark, folder)
    is_new_addition = (F.col("op") == "add") & (
        F.col("pushed_at") >= F.lit(estate.settings.snapshot_at)
    )
    additions = (
        estate["catalog_journal"]
        .where(is_new_addition)
        .select("seq", *catalog.ENTRY_COLUMNS)
        .distinct()
    )
    staged = estate.packages.unionByName(additions.drop("seq"))
    violations = materialize(catalog.load_violations(staged, estate["tree_files"]))
    return export(
        spark, output, violations=violations, verdict=catalog.load_verdict(violations)
    )


def catalog_as_of(
    spark: SparkSession, folder: str, point: int | datetime | None = None
) -> DataFrame:
    """Return the version lock as of a ``seq`` or just before a timestamp (default: the configured ``lock_at``)."""
    estate = Estate(spark, folder)
    return journal.catalog_at(
        estate["catalog_journal"], estate.settings.lock_at if point is None else point
    )


def pin_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each package's pin history as validity intervals. Writes ``pin_history``."""
    return export(
        spark,
        output,
        pin_history=journal.pin_history(Estate(spark, folder)["catalog_journal"]),
    )


def journal_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find change feed entries that indicate a missing entry or an out-of-sync host."""
    return journal.find_anomalies(Estate(spark, folder)["catalog_journal"])


def catalog_daily_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily catalog additions, updates and removals, with a running package total."""
    return journal.daily_churn(Estate(spark, folder)["catalog_journal"])
