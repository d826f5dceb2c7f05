"""Identify requests that failed or had an unknown argument, each with its ``reason``."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import logs
from pinfold.operators.builds import STEP_KEY
from pinfold.operators.common import first_match
from pinfold.operators.updates import OFFER_KINDS
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join, prune_by_keys

REQUEST_COLUMNS = ["seq", "call_id", "kind", "argument"]
SUCCESS_OUTCOMES = [
    "added",
    "recipe_update",
    "vcs_update",
    "built",
    "skipped",
    "installed",
    "removed",
]
# Requests awaiting a reviewer or builder, or resolved by a reviewer or a newer offer, are not failures either.
NON_FAILURE_OUTCOMES = [
    *SUCCESS_OUTCOMES,
    "pending",
    "unanswered",
    "waiting",
    "declined",
    "superseded",
    "lapsed",
    "no_offer",
]


def unknown_arguments(
    requests: DataFrame, packages: DataFrame, built: DataFrame
) -> DataFrame:
    """Return ``seq`` and ``reason`` for each non-add request whose argument is missing from its command's lookup tables."""
    is_approved = F.isnotnull("approved_name")
    is_built = F.isnotnull("built_name")
    kind = F.col("kind")
    known_names = packages.selectExpr("name AS argument", "name AS approved_name").join(
        built.selectExpr("name AS argument", "name AS built_name"), "argument", "full"
    )
    reason = first_match(
        not_found=~is_approved
        & (kind.isin("build", *OFFER_KINDS) | (kind == "remove") & ~is_built),
        unavailable=(kind == "install") & ~is_built,
    )
    return (
        skew_safe_join(requests.select(REQUEST_COLUMNS), known_names, "argument")
        .select("seq", reason.alias("reason"))
        .dropna()
    )


def with_needs_key(failures: DataFrame, results: DataFrame) -> DataFrame:
    """Add a ``needs_key`` flag for each failure's build step, or null if it has none. Only those steps' logs are searched."""
    failures = materialize(failures)
    failed_steps = prune_by_keys(
        results.where("exit_code != 0").select(*STEP_KEY, "log"),
        failures.select(STEP_KEY).dropna(),
    )
    flags = failed_steps.select(
        *STEP_KEY, logs.needs_key(F.col("log")).alias("needs_key")
    ).distinct()
    return skew_safe_join(failures, flags, STEP_KEY).select(
        *failures.columns, "needs_key"
    )


def failed_requests(
    requests: DataFrame,
    unknown_args: DataFrame,
    add_statuses: DataFrame,
    attempts: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Return every failed request with its ``reason``, plus the step and ``needs_key`` flag for failed builds.

    Args:
        requests: Requests of all kinds.
        unknown_args: The output of :func:`unknown_arguments` for those requests.
        add_statuses: The ``status`` of each add request, keyed by ``seq``.
        attempts: The ``outcome``, ``run_id`` and ``pos`` of each ``seq`` that triggered a build.
        results: The results reported by the builders.
    """
    failed_builds = attempts.where("outcome = 'failed' AND run_id IS NOT NULL")
    failure_dfs = [
        unknown_args,
        add_statuses.where(~F.col("status").isin(NON_FAILURE_OUTCOMES)).selectExpr(
            "seq", "status AS reason"
        ),
        failed_builds.selectExpr("seq", "'build_failed' AS reason", *STEP_KEY),
    ]
    reasons = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), failure_dfs
    )
    return with_needs_key(
        requests.select(REQUEST_COLUMNS).join(reasons, "seq"), results
    )
