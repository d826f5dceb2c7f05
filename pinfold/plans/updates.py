"""Jobs that detect upstream changes and plan updates and upgrades."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import builds, fetches, review, updates, upstream
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import OutputLayout, export


def upstream_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List the files in each package's recipe folder that differ between the pinned and head revisions.

    Writes ``changes`` and ``not_comparable``, which lists the skipped packages and the reason for each.
    """
    comparison = Estate(spark, folder).comparison
    return export(
        spark,
        output,
        changes=upstream.get_package_changes(comparison),
        not_comparable=upstream.not_comparable(comparison),
    )


def plan_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an update, choosing one action per package from recipe changes, VCS drift and review decisions."""
    return Estate(spark, folder).update_plan.select(
        "name", "action", "target", "approved_at"
    )


def advance_pins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog that an update would produce, without committing it."""
    estate = Estate(spark, folder)
    return updates.advance_pins(estate.packages, estate.update_plan)


def plan_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run an upgrade, reporting whether each accepted update's build is pending, failed or ready to install."""
    estate = Estate(spark, folder)
    return builds.plan_upgrade(materialize(estate.update_plan), estate["run_results"])


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines added and removed by each upstream change."""
    return review.review_lines(Estate(spark, folder).comparison)


def review_patches(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Generate a minimal unified diff for each changed file. Writes ``patches``, sorted by package."""
    # Materialize first: sorting samples its input, which would otherwise compute every diff twice.
    patches = materialize(review.review_patches(Estate(spark, folder).comparison))
    return export(spark, output, patches=OutputLayout(patches, order=("name", "path")))


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank updates pending review, prioritizing those with the most affected hosts and the smallest diffs."""
    estate = Estate(spark, folder)
    return review.review_queue(estate.update_plan, estate.comparison, estate.installed)


def source_host_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find recipe changes that introduce a download host not present in the approved revision."""
    estate = Estate(spark, folder)
    return review.source_host_changes(estate.comparison, estate.packages)


def pin_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far each pin lags behind its source repository, in revisions and days."""
    estate = Estate(spark, folder)
    return fetches.pin_lag(estate.packages, estate["head_fetches"])


def pin_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Match each pin update in the change feed to its review decision, to find any that bypassed approval."""
    estate = Estate(spark, folder)
    return updates.audit_pin_moves(estate["catalog_journal"], estate["requests"])
