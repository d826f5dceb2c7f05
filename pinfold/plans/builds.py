"""Build planning, and analysis of build results and artifacts."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import admission, artifacts, build_logs, builds, calls, failures
from pinfold.operators.catalog import queued_targets
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.outputs import export


def plan_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Classify approved packages as unbuilt, stale or up to date."""
    return Estate(spark, folder).build_plan.select(
        "name", "wanted", "built_version", "action"
    )


def _get_queued_build_outcomes(estate: Estate) -> tuple[DataFrame, DataFrame]:
    """Return the outcomes of queued build requests and of queued responses to proposed updates."""
    requests = estate["requests"]
    results = estate["run_results"]
    estate.build_plan = materialize(estate.build_plan)
    update_plan = materialize(estate.update_plan)
    outcomes = builds.build_outcomes(
        queued_targets(requests, "build"), estate.build_plan, results
    )
    return outcomes, calls.upgrade_items(
        requests, update_plan, builds.plan_upgrade(update_plan, results)
    )


def settle_calls(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report whether each queued build or upgrade call is finished, pending or failed. Writes ``verdicts``."""
    outcomes, upgrade_items = _get_queued_build_outcomes(Estate(spark, folder))
    return export(
        spark,
        output,
        verdicts=calls.summarize_build_calls(outcomes).union(
            calls.summarize_upgrade_calls(upgrade_items)
        ),
    )


def report_failed_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report queued requests that fail or have unknown arguments, with the reason. Writes ``failures``.

    Each command is evaluated against the current tables, ignoring the effects of other queued commands.
    """
    estate = Estate(spark, folder)
    requests, (outcomes, upgrade_items) = estate[
        "requests"
    ], _get_queued_build_outcomes(estate)
    attempts = outcomes.select("seq", "outcome", *builds.STEP_KEY).union(
        upgrade_items.select("seq", "action", *builds.STEP_KEY)
    )
    unknown_args = failures.unknown_arguments(requests, estate.packages, estate.built)
    admission_results = admission.admit(
        materialize(estate.resolve(requests)), estate.packages
    )
    failed_requests = failures.failed_requests(
        requests, unknown_args, admission_results, attempts, estate["run_results"]
    )
    return export(spark, output, failures=failed_requests)


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the outcome of each command run and whether it can proceed to installation."""
    return builds.summarize_runs(Estate(spark, folder)["run_results"])


def triage_build_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each build failed and whether its log indicates a missing signing key."""
    return build_logs.classify_build_steps(Estate(spark, folder)["run_results"])


def missing_signing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the signing keys to import, with the number of packages still blocked by each."""
    return build_logs.missing_signing_keys(Estate(spark, folder)["run_results"])


def required_signing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the signing keys required by pinned recipes. The builders' keyring only needs to trust these."""
    estate = Estate(spark, folder)
    return build_logs.required_signing_keys(
        estate.packages, estate["tree_files"], estate["run_results"]
    )


def frequent_failure_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages that account for at least 0.5% of log lines from failed builds."""
    return build_logs.frequent_messages(Estate(spark, folder)["run_results"])


def build_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each package's streaks of consecutive build failures and when it recovered."""
    return builds.failure_streaks(Estate(spark, folder)["run_results"])


def approx_build_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile build duration per builder and month."""
    return builds.duration_quantiles(Estate(spark, folder)["run_results"])


def artifact_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Audit the package store against the binary index for missing, superseded and unlisted files per package.

    Writes ``audit``, ``surplus_files`` and ``malformed_paths``. No file is deleted.
    """
    estate = Estate(spark, folder)
    files = estate["artifacts"]
    built = materialize(estate.built)
    return export(
        spark,
        output,
        audit=artifacts.audit(files, built),
        surplus_files=artifacts.surplus_files(files, built),
        malformed_paths=artifacts.malformed_paths(files),
    )
