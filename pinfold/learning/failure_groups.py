"""Unsupervised clustering of failed builds by log similarity, with no predefined failure causes."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import logs
from pinfold.learning.models import hash_tokens
from pinfold.operators.builds import STEP_KEY, build_steps
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join

MAX_GROUPS = 12
MAX_ITERATIONS = 20
SEED = 17

# Reserve SPARE_GROUPS cluster IDs for splitting clusters whose share of the logs exceeds MAX_DOC_FREQUENCY.
SPARE_GROUPS = 2
MAX_DOC_FREQUENCY = 0.6


def _term_weights(vectors: DataFrame, n_logs: int) -> ElementwiseProduct:
    """Build a transformer that weights terms by IDF times squared log document frequency.

    Terms that recur without being ubiquitous indicate a failure cause, whereas terms unique to one
    log tend to be package or file names.
    """
    idf = IDF(inputCol="present").fit(vectors).idf.toArray()
    log_doc_frequency = np.log(n_logs + 1) - idf
    return ElementwiseProduct(
        scalingVec=idf * log_doc_frequency**2, inputCol="present", outputCol="weighted"
    )


def _bisect_mixed_clusters(
    clustered: DataFrame, n_logs: int, reserved_ids: range
) -> DataFrame:
    """Split oversized clusters with bisecting k-means.

    With more failure causes than clusters, k-means merges the long tail into one cluster. The two new
    centroids start on either side of the original, which yields subclusters of similar size. Each log
    is then assigned to the nearer centroid, so logs with the same cause stay together.
    """
    for new_id in reserved_ids:
        largest = (
            clustered.groupBy("cluster_id").count().orderBy(F.desc("count")).first()
        )
        if largest["count"] <= MAX_DOC_FREQUENCY * n_logs:
            break
        in_largest = F.col("cluster_id") == largest.cluster_id
        bisecting_kmeans = BisectingKMeans(
            k=2, maxIter=MAX_ITERATIONS, seed=SEED, predictionCol="half"
        )
        bisected = bisecting_kmeans.fit(clustered.where(in_largest)).transform(
            clustered
        )
        cluster_id = F.when(in_largest & (F.col("half") == 1), new_id).otherwise(
            F.col("cluster_id")
        )
        clustered = materialize(
            bisected.withColumn("cluster_id", cluster_id).drop("half")
        )
    return clustered


def group_failures(results: DataFrame, max_clusters: int = MAX_GROUPS) -> DataFrame:
    """Assign a ``cluster_id`` to each failed build step that has a log.

    Each log is represented as the set of bigrams in its normalized lines, so length, colour codes and
    numbers are ignored. The sets are hashed, weighted, L2-normalized and clustered with k-means.
    """
    failed_steps = build_steps(results).where(F.col("failed") & F.isnotnull("log"))
    tokenized = failed_steps.select(
        *STEP_KEY,
        "name",
        logs.needs_key(F.col("log")).alias("needs_key"),
        logs.extract_bigrams(F.col("log")).alias("tokens")
    )
    hashed = hash_tokens(tokenized.distinct()).withColumn("look", F.xxhash64("present"))
    failures = materialize_with_stats(hashed.drop("tokens"))
    columns = [*STEP_KEY, "name", "needs_key", "cluster_id", "look"]
    n_clusters = (
        failures.frame.select("look")
        .distinct()
        .limit(max(max_clusters - SPARE_GROUPS, 1))
        .count()
    )
    if n_clusters < 2:
        return failures.frame.withColumn("cluster_id", F.lit(0)).select(columns)
    stages = [
        _term_weights(failures.frame, failures.rows),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(
            k=n_clusters, maxIter=MAX_ITERATIONS, seed=SEED, predictionCol="cluster_id"
        ),
    ]
    clustered = Pipeline(stages=stages).fit(failures.frame).transform(failures.frame)
    clustered = materialize(clustered.select(*columns, "features"))
    reserved_ids = range(n_clusters, min(n_clusters + SPARE_GROUPS, max_clusters))
    return _bisect_mixed_clusters(clustered, failures.rows, reserved_ids).select(
        columns
    )


def describe_groups(clustered: DataFrame, results: DataFrame) -> DataFrame:
    """Return each cluster's ``size`` and ``typical_log``, the first log with its most common feature hash."""
    hash_counts = clustered.groupBy("cluster_id", "look").agg(
        F.count("*").alias("n"), F.min(F.struct(*STEP_KEY)).alias("step")
    )
    clusters = hash_counts.groupBy("cluster_id").agg(
        F.sum("n").alias("size"), F.max(F.struct("n", "step"))["step"].alias("step")
    )
    examples = materialize_with_stats(
        clusters.select("cluster_id", "size", "step.*")
    ).join_side
    return (
        skew_safe_join(results, examples, STEP_KEY, "inner")
        .selectExpr("cluster_id", "size", "log AS typical_log")
        .distinct()
    )
