"""Build failure and duration prediction.

A step's features come from its recipe, its builder and the steps that started strictly before it.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.recipes import is_vcs
from pinfold.functions.text import matches
from pinfold.learning.models import classify, regress
from pinfold.operators.builds import STEP_KEY, build_steps, timed_build_steps
from pinfold.operators.recipes import recipe_files
from pinfold.operators.trees import with_pinned_file
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_as_of_aggregates, max_aggregate, total

DEFAULT_DURATION_MS = 60_000

# The first word of a line: a command such as the build tool, or a setting such as a signing key.
LEADING_WORD = r"(?md)^[ \t]*([A-Za-z./][A-Za-z0-9./-]*)"


def _with_tokens(
    steps: DataFrame, packages: DataFrame, tree_files: DataFrame
) -> DataFrame:
    """Add categorical ``tokens`` for the step's host, command and VCS flag, and its recipe's tools and settings."""
    words = F.array_distinct(matches(F.col("text"), LEADING_WORD, 1))
    recipes = with_pinned_file(packages, recipe_files(tree_files), words=words).select(
        "name", "words"
    )
    context_tokens = F.array(
        F.concat_ws("=", F.lit("host"), "host"),
        F.concat_ws("=", F.lit("command"), "command"),
        F.concat_ws("=", F.lit("vcs"), is_vcs(F.col("name"))),
    )
    tokens = F.concat(context_tokens, F.coalesce("words", F.array(F.lit("no recipe"))))
    return (
        skew_safe_join(steps, recipes, "name")
        .withColumn("tokens", tokens)
        .drop("words")
    )


def _with_history_features(steps: DataFrame, value: Column) -> DataFrame:
    """Add point-in-time features over each package's earlier steps.

    ``n_before`` counts those steps; ``sum_before`` and ``last`` hold their total and latest ``value``.
    """
    with_history = with_as_of_aggregates(
        steps,
        steps,
        ["name"],
        ("started_at", "<", "started_at"),
        n_before=total(F.lit(1)),
        sum_before=total(value),
        last=max_aggregate(F.struct("started_at", *STEP_KEY, value.alias("value"))),
    )
    return with_history.withColumn("last", F.zeroifnull("last.value"))


def predict_failures(
    results: DataFrame,
    packages: DataFrame,
    tree_files: DataFrame,
    train_until: datetime,
) -> DataFrame:
    """Train on build steps before ``train_until`` and predict ``p_fail`` for the remaining steps."""
    steps = (
        build_steps(results)
        .select(*STEP_KEY, "name", "command", "host", "started_at", "failed")
        .distinct()
    )
    steps = materialize(steps.withColumn("label", F.col("failed").cast("double")))
    failures = F.col("sum_before")
    successes = F.col("n_before") - F.col("sum_before")
    features = {
        "last_failed": F.col("last"),
        "is_first": (F.col("n_before") == 0).cast("double"),
        "failure_share": failures / (F.col("n_before") + 1),
        "log_failures": F.log1p(failures),
        "log_successes": F.log1p(successes),
    }
    examples = _with_tokens(
        _with_history_features(steps, F.col("label")), packages, tree_files
    ).withColumns({**features, "is_training": F.col("started_at") < F.lit(train_until)})
    return classify(examples, list(features)).select(
        *STEP_KEY, "name", "failed", F.col("score").alias("p_fail")
    )


def predict_durations(
    results: DataFrame,
    packages: DataFrame,
    tree_files: DataFrame,
    train_until: datetime,
) -> DataFrame:
    """Train on compilation steps before ``train_until`` and predict ``predicted_ms`` for the remaining steps.

    Durations are modelled on a log scale, where the effects of package size and host speed are
    additive. A package's historical durations are adjusted for the effect of the host that ran them.
    """
    timed = timed_build_steps(results).where(F.col("duration_ms") > 0)
    timed = timed.withColumns(
        {
            "label": F.log("duration_ms"),
            "is_training": F.col("started_at") < F.lit(train_until),
        }
    )
    steps = materialize_with_stats(
        timed, usual=F.avg(F.when(F.col("is_training"), F.col("label")))
    )
    baseline = steps.figures["usual"] or math.log(DEFAULT_DURATION_MS)
    host_effect = F.sum(F.col("label") - baseline) / (F.count("*") + 1)
    host_effects = (
        steps.frame.where("is_training").groupBy("host").agg(host_effect.alias("pace"))
    )
    with_host_effect = materialize(
        skew_safe_join(steps.frame, host_effects, "host").fillna({"pace": 0.0})
    )
    features = {
        "typical_size": F.col("sum_before") / (F.col("n_before") + 0.25),
        "last_size": F.col("last"),
    }
    with_history = _with_history_features(
        with_host_effect, F.col("label") - baseline - F.col("pace")
    ).withColumns(features)
    examples = _with_tokens(with_history, packages, tree_files)
    # Recipe features matter much more for packages with no timing history, so learn separate cold-start weights.
    cold_start_tokens = F.transform(
        "tokens", lambda token: F.concat(F.lit("first "), token)
    )
    tokens = F.when(
        F.col("n_before") == 0, F.concat("tokens", cold_start_tokens)
    ).otherwise(F.col("tokens"))
    scored = regress(examples.withColumn("tokens", tokens), list(features), baseline)
    return scored.select(
        *STEP_KEY, "name", "duration_ms", F.exp("score").alias("predicted_ms")
    )
