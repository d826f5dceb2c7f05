"""Collect a command's failures and unknown names from the tables it wrote."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators.builds import STEP_KEY
from pinfold.operators.failures import NON_FAILURE_OUTCOMES, with_needs_key
from pinfold.plans.estate import Estate
from pinfold.sources.store import Snapshot

NULL_STEP_COLUMNS = ["bigint(NULL)", "int(NULL)"]
# For each table that can record a failure: SQL expressions for the argument, outcome and build step key.
OUTCOMES = {
    "refused_requests": ["argument", "reason", *NULL_STEP_COLUMNS],
    "refused_answers": ["argument", "reason", *NULL_STEP_COLUMNS],
    "unknown_names": ["name", "'not_found'", *NULL_STEP_COLUMNS],
    "build_outcomes": ["name", "if(action = 'not_found', action, outcome)", *STEP_KEY],
    "failed_upgrades": ["name", "action", *STEP_KEY],
    "unavailable": ["name", "'unavailable'", *NULL_STEP_COLUMNS],
    "removals": ["name", "status", *NULL_STEP_COLUMNS],
    "queue_outcomes": [
        "coalesce(name, 'request ' || seq)",
        "outcome",
        *NULL_STEP_COLUMNS,
    ],
}


def _new_outcomes(before: Snapshot, after: Snapshot) -> Iterator[DataFrame]:
    for table in OUTCOMES.keys() & after.changed_since(before):
        df = after.read(table)
        if table == "queue_outcomes":
            df = df.join(before.read(table, like=df).select("seq"), "seq", "left_anti")
        yield df.selectExpr(*OUTCOMES[table]).toDF("argument", "reason", *STEP_KEY)


def failures_between(
    before: Snapshot, after: Snapshot, estate: Estate
) -> DataFrame | None:
    """Return distinct failures as ``argument``, ``reason`` and ``needs_key``, or None if no outcome table changed."""
    if not (outcome_dfs := list(_new_outcomes(before, after))):
        return None
    failures = reduce(DataFrame.union, outcome_dfs).where(
        ~F.col("reason").isin(NON_FAILURE_OUTCOMES)
    )
    failures = failures.replace("failed", "build_failed", "reason").distinct()
    if "verdicts" not in after.changed_since(before):
        return failures.selectExpr("argument", "reason", "false AS needs_key")
    flagged = with_needs_key(failures, estate["run_results"])
    return flagged.groupBy("argument", "reason").agg(
        F.expr("any(needs_key) IS TRUE AS needs_key")
    )
