"""Summarize the completion status and failed packages of build and upgrade calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators.builds import STEP_KEY
from pinfold.operators.common import first_match
from pinfold.operators.updates import OFFER_KINDS, get_latest_answers


def _aggregate_verdicts(items: DataFrame, command: str) -> DataFrame:
    """Aggregate rows of ``call_id``, ``seq``, ``name`` and ``state`` per call. Null states are not counted as items."""
    state = F.col("state")
    call_stats = items.groupBy("call_id", F.lit(command).alias("command")).agg(
        F.count(state).alias("n_items"),
        F.count_if(state == "done").alias("n_done"),
        F.count_if(state == "waiting").alias("n_waiting"),
        F.sort_array(
            F.collect_list(F.when(state == "failed", F.struct("seq", "name")))
        )["name"].alias("failed"),
    )
    verdict = first_match(
        "partial",
        no_updates=F.col("n_items") == 0,
        waiting=F.col("n_waiting") > 0,
        all=F.col("n_done") == F.col("n_items"),
        none=F.col("n_done") == 0,
    )
    return call_stats.withColumn("verdict", verdict)


def summarize_build_calls(outcomes: DataFrame) -> DataFrame:
    """Compute each call's ``verdict`` from ``builds.build_outcomes``. Up-to-date packages count as done."""
    state = F.expr("if(outcome IN ('built', 'skipped'), 'done', outcome)")
    return _aggregate_verdicts(outcomes.withColumn("state", state), "build")


def summarize_upgrade_calls(items: DataFrame) -> DataFrame:
    """Compute each call's ``verdict`` from rows whose ``action`` comes from ``builds.plan_upgrade`` or is null."""
    state = F.expr(
        "CASE action WHEN 'force_install' THEN 'done' WHEN 'build' THEN 'waiting' ELSE action END"
    )
    return _aggregate_verdicts(items.withColumn("state", state), "upgrade")


def upgrade_items(
    requests: DataFrame, update_plan: DataFrame, upgrade_plan: DataFrame
) -> DataFrame:
    """Return all answers to update offers, with the upgrade ``action`` and step for those that took effect."""
    planned_upgrades = upgrade_plan.join(
        update_plan.selectExpr("name", "target AS offered"), "name"
    ).selectExpr(
        "name AS argument",
        "substring_index(update_kind, '_', 1) AS kind",
        "offered",
        "action",
        *STEP_KEY
    )
    effective_answers = (
        get_latest_answers(requests)
        .join(planned_upgrades, ["kind", "argument", "offered"])
        .select("seq", "action", *STEP_KEY)
    )
    answers = requests.where(F.col("kind").isin(*OFFER_KINDS)).selectExpr(
        "call_id", "seq", "argument AS name"
    )
    return answers.join(effective_answers, "seq", "left")
