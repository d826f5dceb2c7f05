"""Analyze the log of attempts to fetch each source repository's head revision. Failures have a null ``head_rev``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinfold.functions.times import MICROS_PER_SECOND, utc_date
from pinfold.operators.common import first_match, latest
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import min_aggregate, with_running_aggregates, total

OUTAGE_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND


def current_heads(fetches: DataFrame) -> DataFrame:
    """Return the ``head_rev`` of the latest fetch per ``git_url``, or null if that fetch failed."""
    return latest(fetches, ["git_url"], ["fetch_id"], ["head_rev"]).drop("fetch_id")


def head_status(fetches: DataFrame) -> DataFrame:
    """Return :func:`current_heads` plus the last successful fetch and the number of failures since."""
    succeeded = F.isnotnull("head_rev")
    last_success = fetches.groupBy("git_url").agg(
        F.max(F.when(succeeded, F.struct("fetch_id", "head_rev", "fetched_at"))).alias(
            "good"
        )
    )
    failure_counts = (
        skew_safe_join(
            fetches.where(~succeeded).select("git_url", "fetch_id"),
            last_success,
            "git_url",
        )
        .where(F.isnull("good") | (F.col("fetch_id") > F.col("good.fetch_id")))
        .groupBy("git_url")
        .count()
    )
    return last_success.join(failure_counts, "git_url", "left").select(
        "git_url",
        F.when(F.isnull("count"), F.col("good.head_rev")).alias("head_rev"),
        F.col("good.head_rev").alias("last_good_rev"),
        F.col("good.fetched_at").alias("last_good_at"),
        F.zeroifnull("count").alias("n_failed_since"),
    )


def pin_lag(packages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute how many revisions each pin is behind its repository, and since when.

    A revision is newer than the pin if and only if it was last seen later. A single reverse scan
    therefore computes the lag of every revision, and packages are then joined to it on their pin.
    """
    successful_fetches = fetches.where(F.isnotnull("head_rev"))
    last_seen = successful_fetches.groupBy(
        "git_url", F.col("head_rev").alias("pinned_rev")
    ).agg(F.max("fetch_id").alias("fetch_id"))
    timeline = last_seen.unionByName(
        successful_fetches.select("git_url", "fetch_id", "fetched_at"),
        allowMissingColumns=True,
    )
    is_revision_row = F.isnotnull("pinned_rev")
    revision_lag = with_running_aggregates(
        timeline,
        ["git_url"],
        [F.desc("fetch_id"), F.desc_nulls_last("pinned_rev")],
        n_newer_revs=total(is_revision_row.cast("int")),
        next_fetch=min_aggregate(
            F.when(~is_revision_row, F.struct("fetch_id", "fetched_at"))
        ),
    ).where(is_revision_row)
    as_of_date = fetches.agg(utc_date(F.max("fetched_at"))).scalar()
    behind_since = F.col("next_fetch.fetched_at")
    is_current = F.col("n_newer_revs") == 0
    return skew_safe_join(packages, revision_lag, ["git_url", "pinned_rev"]).select(
        "name",
        first_match(
            "behind", unseen=F.isnull("n_newer_revs"), current=is_current
        ).alias("status"),
        "n_newer_revs",
        behind_since.alias("behind_since"),
        F.when(is_current, 0)
        .otherwise(F.datediff(as_of_date, utc_date(behind_since)))
        .alias("days_behind"),
    )


def failures_as_outages(fetches: DataFrame) -> DataFrame:
    """Convert each failed fetch to a single-failure outage, as input for :func:`merge_outages`."""
    return fetches.where(F.isnull("head_rev")).selectExpr(
        "git_url",
        "fetched_at AS began_at",
        "fetched_at AS last_failed_at",
        "1L AS n_failures",
    )


def merge_outages(outages: DataFrame) -> DataFrame:
    """Merge a repository's outages that overlap or are at most 30 minutes apart.

    Outages that start in the same 30-minute bucket always merge, so they are pre-aggregated. This limits
    the window input to 48 rows per repository and day, regardless of fetch frequency.
    """
    outage_aggs = (
        F.min("began_at").alias("began_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("n_failures").alias("n_failures"),
    )
    start_micros = F.unix_micros("began_at")
    buckets = outages.groupBy(
        "git_url", F.floor(start_micros / OUTAGE_GAP_MICROS).alias("cell")
    ).agg(*outage_aggs)
    window = Window.partitionBy("git_url").orderBy("cell")
    previous_end_micros = F.max(F.unix_micros("last_failed_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "is_first", start_micros - previous_end_micros > OUTAGE_GAP_MICROS
        )
        .withColumn("outage", F.count_if("is_first").over(window))
        .groupBy("git_url", "outage")
        .agg(*outage_aggs)
        .drop("outage")
    )
