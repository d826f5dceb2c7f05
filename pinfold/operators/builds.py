"""Build planning, build outcomes and package publishing.

A step is one package in one run. ``run_id`` and ``pos`` together identify and order steps, so rows
of ``run_results`` that share both are duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import package_files
from pinfold.functions.times import utc_month
from pinfold.operators.common import first_match, latest
from pinfold.operators.updates import filter_accepted_updates
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join, prefiltered_join
from pinfold.scale.ordering import (
    with_as_of_aggregates,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
)

STEP_KEY = ["run_id", "pos"]
PUBLICATION_RANK = [*STEP_KEY, "place"]


def build_steps(results: DataFrame) -> DataFrame:
    """Filter to ``build`` and ``upgrade`` steps and add a ``failed`` flag. Does not deduplicate."""
    return results.where(F.col("command").isin("build", "upgrade")).withColumn(
        "failed", F.col("exit_code") != 0
    )


def plan_builds(versions: DataFrame, index: DataFrame) -> DataFrame:
    """Choose an ``action`` by comparing ``wanted`` with ``built_version`` by string equality, not version order."""
    joined = versions.withColumnRenamed("version", "wanted").join(
        index.selectExpr("name", "version AS built_version"), "name", "left"
    )
    action = first_match(
        "stale",
        unbuilt=F.isnull("built_version"),
        unknown_version=F.isnull("wanted"),
        up_to_date=F.col("wanted") == F.col("built_version"),
    )
    return joined.withColumn("action", action)


def _with_last_step(
    df: DataFrame, results: DataFrame, command: str, since_column: str
) -> DataFrame:
    """Add ``step``: the package's latest ``command`` step that started at or after the row's ``since_column``."""
    steps = results.where(F.col("command") == command)
    return with_as_of_aggregates(
        df,
        steps,
        ["name"],
        ("started_at", ">=", since_column),
        step=max_aggregate(F.struct(*STEP_KEY, "exit_code")),
    )


def build_outcomes(
    targets: DataFrame, build_plan: DataFrame, results: DataFrame
) -> DataFrame:
    """Add ``action``, ``outcome``, ``run_id``, ``pos`` and ``may_install`` to each requested build.

    A call may install only if all of its packages were built or already up to date.
    """
    planned = skew_safe_join(
        targets, build_plan.select("name", "action"), "name"
    ).withColumn(
        "action",
        first_match(
            F.col("action"), not_found=F.isnull("action"), forced=F.col("forced")
        ),
    )
    outcome = first_match(
        "built",
        skipped=F.col("action") == "up_to_date",
        failed=(F.col("action") == "not_found") | (F.col("step.exit_code") != 0),
        waiting=F.isnull("step"),
    )
    step_columns = {
        key: F.when(
            ~F.col("action").isin("not_found", "up_to_date"), F.col("step")[key]
        )
        for key in STEP_KEY
    }
    with_steps = _with_last_step(planned, results, "build", "requested_at")
    outcomes = materialize(
        with_steps.withColumns({"outcome": outcome, **step_columns}).drop("step")
    )
    install_flags = outcomes.groupBy("call_id").agg(
        F.bool_and(F.col("outcome").isin("built", "skipped")).alias("may_install")
    )
    return skew_safe_join(outcomes, install_flags, "call_id")


def plan_upgrade(update_plan: DataFrame, results: DataFrame) -> DataFrame:
    """Mark each accepted update as ``build``, ``force_install`` or ``failed``. Failures do not block other updates."""
    updates = filter_accepted_updates(update_plan).selectExpr(
        "name", "action AS update_kind", "approved_at"
    )
    action = first_match(
        "failed", build=F.isnull("step"), force_install=F.col("step.exit_code") == 0
    )
    with_steps = _with_last_step(updates, results, "upgrade", "approved_at")
    return with_steps.select(
        "name",
        "update_kind",
        "approved_at",
        action.alias("action"),
        "step.run_id",
        "step.pos",
    )


def successful_steps(results: DataFrame) -> DataFrame:
    """Return the successful build steps with only the columns needed for publishing."""
    succeeded = build_steps(results).where(F.col("exit_code") == 0)
    return succeeded.select(
        *STEP_KEY, "command", "name", "exit_code", "files", "started_at"
    )


def _explode_output_files(results: DataFrame) -> DataFrame:
    return successful_steps(results).select(
        *STEP_KEY,
        F.col("name").alias("built_as"),
        "started_at",
        F.posexplode("files").alias("place", "path")
    )


def publications(results: DataFrame) -> DataFrame:
    """Return the output files of successful builds with their ``name`` and ``version``, including split packages."""
    path = F.col("path")
    files = _explode_output_files(results).where(package_files.is_well_formed(path))
    return files.withColumns(
        {
            "name": package_files.package_name(path),
            "version": package_files.version(path),
        }
    )


def malformed_files(results: DataFrame) -> DataFrame:
    """Return the output files of successful builds whose path cannot be parsed into a name and version."""
    return (
        _explode_output_files(results)
        .where(~package_files.is_well_formed(F.col("path")))
        .distinct()
    )


def last_published(published: DataFrame) -> DataFrame:
    """Return each package's latest publication as its index entry, even if it is a downgrade. Supports streaming."""
    return latest(published, ["name"], PUBLICATION_RANK, ["version"]).select(
        "name", "version", *PUBLICATION_RANK
    )


def index_updates(index: DataFrame, published: DataFrame) -> DataFrame:
    """Return the latest publications that add or supersede an index entry, with the ``replaced_version``."""
    current_entries = index.select(
        "name",
        F.col("version").alias("replaced_version"),
        F.struct(*PUBLICATION_RANK).alias("held"),
    )
    candidates = prefiltered_join(last_published(published), current_entries, "name")
    return candidates.where(
        F.isnull("held") | (F.struct(*PUBLICATION_RANK) > F.col("held"))
    ).drop("held")


def summarize_runs(results: DataFrame) -> DataFrame:
    """Summarize outcomes per run. A ``build`` may install only if all steps succeed, an ``upgrade`` if any does."""
    steps = results.select(
        *STEP_KEY, "command", "name", (F.col("exit_code") == 0).alias("is_ok")
    ).distinct()
    runs = steps.groupBy("run_id", "command").agg(
        F.count("*").alias("n"),
        F.count_if("is_ok").alias("n_ok"),
        F.sort_array(F.collect_list(F.when(~F.col("is_ok"), F.struct("pos", "name"))))[
            "name"
        ].alias("failed"),
    )
    all_ok = F.col("n_ok") == F.col("n")
    any_ok = F.col("n_ok") > 0
    may_install = ((F.col("command") == "build") & all_ok) | (
        (F.col("command") == "upgrade") & any_ok
    )
    return runs.withColumns(
        {
            "verdict": first_match("none", all=all_ok, partial=any_ok),
            "may_install": may_install,
        }
    )


def failure_streaks(results: DataFrame) -> DataFrame:
    """Find each package's streaks of consecutive failures by grouping failures on the next successful step."""
    steps = (
        build_steps(results)
        .select("name", *STEP_KEY, "failed", "host", "started_at")
        .distinct()
    )
    step = F.struct(*STEP_KEY, "started_at")
    descending_order = [F.desc(column) for column in STEP_KEY]
    failures = with_running_aggregates(
        steps,
        ["name"],
        descending_order,
        recovery=min_aggregate(F.when(~F.col("failed"), step)),
    ).where("failed")
    streaks = failures.groupBy("name", "recovery").agg(
        F.min(step).alias("first"),
        F.count("*").alias("n_failures"),
        F.count_distinct("host").alias("n_builders"),
    )
    return streaks.selectExpr(
        "name",
        "first.run_id AS first_run_id",
        "first.pos AS first_pos",
        "first.started_at AS began_at",
        "n_failures",
        "n_builders",
        "recovery.started_at AS recovered_at",
    )


def timed_build_steps(results: DataFrame) -> DataFrame:
    """Return the distinct successful steps that have output files and a duration, without their logs."""
    timed_steps = build_steps(results).where(
        ~F.col("failed") & (F.size("files") > 0) & F.isnotnull("duration_ms")
    )
    return timed_steps.select(
        *STEP_KEY, "name", "command", "host", "started_at", "duration_ms"
    ).distinct()


def duration_quantiles(results: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate p50, p90 and p99 build durations per builder and month using mergeable quantile sketches."""
    quantiles = F.percentile_approx(
        "duration_ms", [0.5, 0.9, 0.99], int(1 / rank_error)
    )
    summaries = (
        timed_build_steps(results)
        .where(F.isnotnull("host"))
        .groupBy("host", utc_month(F.col("started_at")).alias("period"))
        .agg(F.count("*").alias("n"), quantiles.alias("ms"))
    )
    return summaries.selectExpr(
        "host", "period", "n", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
    )
