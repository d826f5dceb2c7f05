"""Detect possible typosquatting: requested names at edit distance 1 from an approved name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.scale.joins import skew_safe_join


def _wildcard_keys(name: Column) -> Column:
    """Build join keys by hashing the name with a wildcard at each character and each insertion point.

    Two distinct names share a wildcard pattern if and only if they differ by one edit at that position.
    """
    name_length = F.length(name)

    def hash_patterns(width: int) -> Column:
        positions = F.sequence(F.lit(0), name_length - width)
        return F.transform(
            positions,
            lambda pos: F.xxhash64(pos, F.overlay(name, F.lit(""), pos + 1, width)),
        )

    return F.concat(hash_patterns(1), hash_patterns(0))


def find_lookalikes(normalized_requests: DataFrame, packages: DataFrame) -> DataFrame:
    """Pair each unapproved ``requested`` registry name with the approved names at edit distance 1 (``similar_to``).

    An equi-join on wildcard keys matches only true neighbours, so the cost is linear in the input and output
    sizes. Each name explodes into dozens of keys, but Spark would estimate their size from the compressed names
    and collect them on the driver for a broadcast, so the hints force sort-merge joins.
    """
    approved = packages.select(F.col("name").alias("similar_to"))
    candidates = (
        normalized_requests.where(F.col("is_aur") & (F.col("source") != ""))
        .groupBy(F.lower("source").alias("requested"))
        .agg(F.count("*").alias("n_requests"))
        .join(approved.toDF("requested").hint("merge"), "requested", "left_anti")
    )
    max_approved_length = approved.agg(F.max(F.length("similar_to"))).scalar()
    pruned_candidates = candidates.where(
        F.length("requested") <= max_approved_length + 1
    )
    candidate_pairs = skew_safe_join(
        pruned_candidates.withColumn(
            "key", F.explode(_wildcard_keys(F.col("requested")))
        ),
        approved.withColumn("key", F.explode(_wildcard_keys(F.col("similar_to")))).hint(
            "merge"
        ),
        "key",
        "inner",
    )
    matches = candidate_pairs.where(F.levenshtein("requested", "similar_to", 1) == 1)
    return matches.select("requested", "similar_to", "n_requests").distinct()
