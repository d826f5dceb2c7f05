"""Build log analysis. Logs are always scanned in full."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import logs
from pinfold.functions.recipes import signing_keys
from pinfold.operators.builds import STEP_KEY, build_steps
from pinfold.operators.recipes import recipe_files
from pinfold.operators.trees import with_pinned_file
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join, deduplicate_by_keys


def classify_build_steps(results: DataFrame) -> DataFrame:
    """Return each build step with independent ``failed`` and ``needs_key`` flags."""
    needs_key = logs.needs_key(F.col("log")).alias("needs_key")
    return (
        build_steps(results).select(*STEP_KEY, "name", "failed", needs_key).distinct()
    )


def missing_signing_keys(results: DataFrame) -> DataFrame:
    """Return the signing keys to import. A key blocks a package whose latest step failed and reported it missing."""
    steps = build_steps(results)
    mentions = (
        steps.where(logs.needs_key(F.col("log")))
        .select(
            *STEP_KEY,
            "name",
            "failed",
            "started_at",
            F.explode(logs.unknown_keys(F.col("log"))).alias("key_id")
        )
        .distinct()
    )
    package_stats = mentions.groupBy("key_id", "name").agg(
        F.count("*").alias("n_steps"),
        F.max(F.when(F.col("failed"), F.struct(*STEP_KEY))).alias("last_failure"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    last_steps = steps.groupBy("name").agg(
        F.max(F.struct(*STEP_KEY)).alias("last_step")
    )
    return (
        skew_safe_join(package_stats, last_steps, "name")
        .groupBy("key_id")
        .agg(
            F.sum("n_steps").alias("n_steps"),
            F.count("*").alias("n_packages"),
            F.count_if(F.col("last_failure") == F.col("last_step")).alias("n_blocked"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def required_signing_keys(
    packages: DataFrame, tree_files: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each key trusted by a pinned recipe, with its package count and when it was last reported missing."""
    declared_keys = with_pinned_file(
        packages, recipe_files(tree_files), keys=signing_keys(F.col("text"))
    )
    required_keys = (
        declared_keys.select(F.explode("keys").alias("key_id"))
        .groupBy("key_id")
        .agg(F.count("*").alias("n_packages"))
    )
    missing_keys = missing_signing_keys(results).selectExpr(
        "key_id", "last_seen AS last_missed_at"
    )
    return required_keys.join(missing_keys, "key_id", "left")


def frequent_messages(results: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the messages that account for at least ``min_share`` of all lines in failure logs.

    Map-side partial aggregation makes exact counts no more expensive than an approximate sketch.
    """
    failures = (
        build_steps(results)
        .where(F.col("failed") & F.isnotnull("log"))
        .select(*STEP_KEY, "log")
    )
    occurrences = deduplicate_by_keys(failures, STEP_KEY).select(
        F.explode(logs.messages(F.col("log"))).alias("message")
    )
    message_counts = occurrences.groupBy("message").agg(
        F.count("*").alias("approx_count")
    )
    materialized = materialize_with_stats(message_counts, lines=F.sum("approx_count"))
    return materialized.frame.where(
        F.col("approx_count") / (materialized.figures["lines"] or 1) >= min_share
    )
