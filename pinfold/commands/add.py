"""The add command: add approved locators to the catalog, pinned at the reviewed revision."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.build import build
from pinfold.commands.init import create_dry_run
from pinfold.commands.run import Run, Selection, UsageError, append_to_journal
from pinfold.operators import admission, catalog
from pinfold.operators.trees import with_pinned_text
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.schemas import INPUT_SCHEMAS
from pinfold.sources.store import Append, Changes, Replace, Snapshot


def build_add_requests(
    spark: SparkSession, locators: Sequence[str], approved: bool | None, call_id: int
) -> DataFrame:
    """Build ``requests`` rows from one call's locators. They remain pending if ``approved`` is None."""
    if not locators:
        raise UsageError("add needs at least one locator")
    now = datetime.now(UTC)
    rows = [
        (seq, call_id, "add", locator, None, approved, None, now)
        for seq, locator in enumerate(locators)
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["requests"])


def _admit_requests(
    estate: Estate, requests: DataFrame, revision: str | None, install: bool
) -> Changes:
    resolved = materialize(estate.resolve(requests))
    if revision:
        resolved = resolved.withColumn(
            "approved", F.when(F.col("rev") == revision, F.col("approved"))
        )
    classified = materialize(
        admission.admit(resolved, estate.packages).withColumnRenamed(
            "rev", "pinned_rev"
        )
    )
    status = F.col("status")
    added = classified.where(status == "added").select(
        "seq", "call_id", "requested_at", *catalog.ENTRY_COLUMNS
    )
    pending = classified.where(status == "pending").select(
        "seq", *catalog.ENTRY_COLUMNS
    )
    rejected = classified.where(~status.isin("added", "pending")).select(
        "seq", "argument", "name", status.alias("reason")
    )
    to_install = added.selectExpr(
        "seq", "call_id", "name", "false AS forced", "requested_at"
    )
    return {
        **({"awaiting_install": Append(to_install)} if install else {}),
        "catalog": Replace(catalog.insert_new(estate.packages, added)),
        "journal": append_to_journal(estate.state, added, "add"),
        "added": Replace(added),
        "refused_requests": Replace(rejected),
        "pending_requests": Replace(with_pinned_text(pending, estate["tree_files"])),
    }


def _clear_settled_installs(estate: Estate, verdicts: DataFrame) -> Changes:
    finished_calls = verdicts.where("verdict != 'waiting'").select("call_id")
    return {
        "awaiting_install": Replace(
            skew_safe_join(
                estate.state.read("awaiting_install"),
                finished_calls,
                "call_id",
                "left_anti",
            )
        )
    }


def add(
    run: Run,
    locators: Sequence[str] | DataFrame,
    approved: bool | None = None,
    install: bool = False,
    revision: str | None = None,
    requirements: bool = True,
) -> Snapshot:
    """Add packages; with ``install``, also build them and roll out each call whose builds all succeeded.

    Args:
        run: The run context, holding the store and inputs.
        locators: ``source[#folder][!name]`` strings, or a DataFrame of requests with per-row approval decisions.
        approved: The approval decision for a list of locators. If None, their recipes are written to
            ``pending_requests`` for review.
        install: Also build and install. The packages stay in the catalog even if that fails.
            A call still waiting on a build is persisted and resumed by the next add with this option.
        revision: The reviewed revision. The approval decision is ignored if the head has changed since.
        requirements: With ``install``, also plan the new recipes' dependencies for builders and hosts.
    """
    if not isinstance(locators, DataFrame):
        # Queued calls have positive ids, so give each direct call a unique negative id.
        locators = build_add_requests(
            run.store.spark, locators, approved, call_id=-1 - run.store.latest().version
        )
    add_snapshot = run.phase(
        "add", lambda estate: _admit_requests(estate, locators, revision, install)
    )
    if not install:
        return add_snapshot
    build_snapshot = build(
        run,
        Selection(add_snapshot.read("awaiting_install")),
        install=True,
        requirements=requirements,
    )
    return run.phase(
        "settle",
        lambda estate: _clear_settled_installs(estate, build_snapshot.read("verdicts")),
    )


def add_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the queued add requests and return the catalog, with each new row's request in ``added_by``."""
    run = create_dry_run(spark, folder, catalog=True)
    snapshot = add(run, run.estate()["requests"])
    return snapshot.read("catalog").join(
        snapshot.read("added").selectExpr("name", "seq AS added_by"), "name", "left"
    )


def add_and_install(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the queued add requests and return each package's build outcome and install action per fleet host."""
    run = create_dry_run(spark, folder, catalog=True, index=True)
    snapshot = add(run, run.estate()["requests"], install=True, requirements=False)
    outcomes = snapshot.read("build_outcomes").replace(
        "skipped", "up_to_date", "outcome"
    )
    return skew_safe_join(
        snapshot.read("install_plan"),
        outcomes.select("name", "call_id", "outcome"),
        "name",
    ).selectExpr(
        "host",
        "name",
        "call_id",
        "outcome",
        "built_version AS version",
        "installed_version",
        "action",
    )
