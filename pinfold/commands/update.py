"""The update command: advance the pins whose upstream changes were approved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, Selection, append_to_journal
from pinfold.operators import review, updates, upstream
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.store import Changes, Replace, Snapshot


def _update_pins(estate: Estate, selection: Selection) -> Changes:
    selected = selection.narrow(estate)
    plan = materialize(selected.update_plan)
    updated_pins = plan.where(F.col("action") == "recipe_update").withColumnRenamed(
        "target", "pinned_rev"
    )
    to_review = plan.where(F.array_contains("open_offers.kind", "recipe")).select(
        "name"
    )
    return {
        "catalog": Replace(updates.advance_pins(estate.packages, plan)),
        "journal": append_to_journal(estate.state, updated_pins, "update"),
        "update_plan": Replace(plan.drop("open_offers")),
        "open_offers": Replace(
            updates.open_offers(plan, upstream.get_package_changes(selected.comparison))
        ),
        "patches": Replace(
            review.review_patches(selected.comparison, to_review).sortWithinPartitions(
                "name", "path"
            )
        ),
        "unknown_names": Replace(selection.unknown(estate)),
    }


def update(run: Run, selection: Selection) -> Snapshot:
    """Update the selected packages. A package that cannot be compared keeps its pin and does not block the others.

    Unanswered offers are written to ``open_offers`` and their diffs to ``patches``. Selected names that are
    not in the catalog are written to ``unknown_names``.
    """
    return run.phase("update", lambda estate: _update_pins(estate, selection))


def update_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog after a full update, with each package's previous pin and the action taken."""
    state = update(
        create_dry_run(spark, folder, catalog=True, index=True),
        Selection(everything=True),
    )
    updated = state.read("catalog").join(
        state.read("update_plan").select("name", "previous_rev", "action"), "name"
    )
    return updated.select(
        "name", "git_url", "pkgbuild_path", "previous_rev", "pinned_rev", "action"
    )
