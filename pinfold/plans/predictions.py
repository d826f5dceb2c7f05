"""Machine learning jobs. Each returns the ground truth alongside its predictions for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.learning import builds, declines, failure_groups, suggestions
from pinfold.plans.estate import Estate
from pinfold.sources.outputs import export


def predict_build_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent build's failure probability, to keep risky builds out of all-or-nothing calls."""
    estate = Estate(spark, folder)
    return builds.predict_failures(
        estate["run_results"],
        estate.packages,
        estate["tree_files"],
        estate.settings.train_until,
    )


def predict_build_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recent build's duration, to balance load across builders."""
    estate = Estate(spark, folder)
    return builds.predict_durations(
        estate["run_results"],
        estate.packages,
        estate["tree_files"],
        estate.settings.train_until,
    )


def predict_update_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recent recipe change is declined, so risky changes get closer review."""
    estate = Estate(spark, folder)
    return declines.predict_declines(
        estate["requests"],
        estate["catalog_journal"],
        estate["tree_files"],
        estate.settings.train_until,
    )


def cluster_build_failures(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster failed builds by log similarity, so that each root cause is handled once.

    Writes ``failures`` and ``groups``, which holds each cluster's size and a representative log.
    """
    results = Estate(spark, folder)["run_results"]
    clustered = failure_groups.group_failures(results)
    return export(
        spark,
        output,
        failures=clustered.drop("look"),
        groups=failure_groups.describe_groups(clustered, results),
    )


def recommend_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten approved packages per host based on similar hosts, holding out one of its installed packages."""
    estate = Estate(spark, folder)
    return suggestions.suggest_with_holdout(estate.installed, estate.packages)
