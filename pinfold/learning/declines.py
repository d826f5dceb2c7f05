"""Prediction of declined recipe changes, based on the tokens they introduce."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.recipes import download_hosts
from pinfold.functions.text import matches
from pinfold.learning.models import classify
from pinfold.operators.journal import with_lock_as_of
from pinfold.operators.upstream import SCOPE_KEYS, Comparison

# Match whole words only, to avoid noise from checksums and version numbers.
WORD = r"\b[A-Za-z_]{2,}\b"
NUM_HASH_FEATURES = 65_536


def _extract_change_features(
    old_text: Column, new_text: Column, change_type: Column
) -> Column:
    """Extract feature tokens for a changed file: its change type, a new download host flag and added words."""
    new_words = F.array_except(matches(new_text, WORD), matches(old_text, WORD))
    has_new_host = (
        F.size(F.array_except(download_hosts(new_text), download_hosts(old_text))) > 0
    )
    metadata_tokens = F.array(
        F.concat(F.lit("file "), change_type), F.when(has_new_host, "new download host")
    )
    return F.concat(
        F.array_compact(metadata_tokens),
        F.coalesce(new_words, F.array(F.lit("binary file"))),
    )


def predict_declines(
    requests: DataFrame,
    journal: DataFrame,
    tree_files: DataFrame,
    train_until: datetime,
) -> DataFrame:
    """Train on reviewed recipe requests made before ``train_until`` and predict ``p_decline`` for the rest.

    Each proposed revision is compared with the pinned revision as of the request time.
    """
    reviewed_requests = requests.where(
        (F.col("kind") == "recipe") & F.isnotnull("approved")
    ).selectExpr(
        "seq",
        "argument AS name",
        "offered AS head_rev",
        "NOT approved AS declined",
        "requested_at",
    )
    comparison = Comparison.of(
        with_lock_as_of(reviewed_requests, journal, "<", "requested_at"), tree_files
    )
    change_features = comparison.changed_texts().select(
        *SCOPE_KEYS,
        F.explode(
            _extract_change_features(
                F.col("old_text"), F.col("new_text"), F.col("change")
            )
        ).alias("trait"),
    )
    # Hash before aggregating to bound the size of the collected set, even for very large changes.
    bucket = F.pmod(F.xxhash64("trait"), F.lit(NUM_HASH_FEATURES)).cast("string")
    tokens = change_features.groupBy(*SCOPE_KEYS).agg(
        F.collect_set(bucket).alias("tokens")
    )
    examples = comparison.per_target(tokens, "left").select(
        "seq",
        "name",
        "declined",
        F.coalesce("tokens", F.array(F.coalesce("obstacle", F.lit("no change")))).alias(
            "tokens"
        ),
        F.log1p(F.zeroifnull(F.array_size("tokens"))).alias("novelty"),
        F.col("declined").cast("double").alias("label"),
        (F.col("requested_at") < F.lit(train_until)).alias("is_training"),
    )
    return classify(examples, ["novelty"]).select(
        "seq", "name", "declined", F.col("score").alias("p_decline")
    )
