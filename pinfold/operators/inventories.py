"""Inventory dumps: the current and historical packages installed on each host.

A dump consists of all lines with the same ``host`` and ``captured_at``. A dump with no valid lines
is treated as an empty inventory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.text import fields, evaluate_once
from pinfold.functions.times import utc_month
from pinfold.operators.common import first_match
from pinfold.scale.checkpoints import MaterializedFrame, materialize_with_stats
from pinfold.scale.joins import skew_safe_join, filter_matching_groups
from pinfold.scale.ordering import max_aggregate, with_running_aggregates

DUMP_KEY = ["host", "captured_at"]

# 2^14 HyperLogLog registers give a standard error of 0.8%; small sets are stored sparsely and are nearly exact.
SKETCH_BITS = 14


def parse_dump_entries(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``name`` and ``version``, dropping invalid lines."""
    tokenized = lines.select(
        "*", evaluate_once(fields(F.col("line"))).alias("fields")
    ).where(F.size("fields") >= 2)
    return tokenized.withColumns(
        {"name": F.col("fields")[0], "version": F.col("fields")[1]}
    ).drop("line", "fields")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_dump_entries` drops for being null or having too few fields."""
    return lines.where(F.isnull("line") | (F.size(fields(F.col("line"))) < 2))


def newest_dumps(dumps: DataFrame) -> DataFrame:
    """Return the latest ``captured_at`` for each ``host``."""
    return dumps.groupBy("host").agg(F.max("captured_at").alias("captured_at"))


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by host and name, keeping the maximum version. Expects one dump per host."""
    return entries.groupBy("host", "name").agg(
        F.max("version").alias("version"),
        F.bool_or(F.col("is_explicit").eqNullSafe(True)).alias("is_explicit"),
        F.max("captured_at").alias("captured_at"),
    )


def packages_in_dumps(dumps: MaterializedFrame, lines: DataFrame) -> DataFrame:
    """Return the packages in the given dumps (one dump per host). Other dumps are filtered out before parsing."""
    return deduplicate_entries(
        parse_dump_entries(filter_matching_groups(lines, dumps, DUMP_KEY))
    )


def latest_inventory(lines: DataFrame) -> DataFrame:
    """Return the packages in each host's latest dump."""
    return packages_in_dumps(materialize_with_stats(newest_dumps(lines)), lines)


def with_host_counts(df: DataFrame, installed: DataFrame) -> DataFrame:
    """Add ``n_hosts``, the number of hosts on which each ``name`` is installed."""
    counts = installed.groupBy("name").agg(F.count("*").alias("n_hosts"))
    return skew_safe_join(df, counts, "name").fillna({"n_hosts": 0})


def version_spread(installed: DataFrame) -> DataFrame:
    """Return the number of distinct installed versions and the most common version for each name."""
    per_version = installed.groupBy("name", "version").agg(
        F.count("*").alias("hosts"), F.count_if("is_explicit").alias("explicit")
    )
    return per_version.groupBy("name").agg(
        F.sum("hosts").alias("n_hosts"),
        F.count("*").alias("n_versions"),
        F.min(F.struct(-F.col("hosts"), "version"))["version"].alias("top_version"),
        (F.max("hosts") / F.sum("hosts")).alias("top_share"),
        F.sum("explicit").alias("n_explicit"),
    )


def inventory_changes(lines: DataFrame) -> DataFrame:
    """Return the packages ``installed``, ``changed`` or ``uninstalled`` between a host's consecutive dumps."""
    dumps = lines.select(*DUMP_KEY).distinct()
    dump_pairs = with_running_aggregates(
        dumps,
        ["host"],
        ["captured_at"],
        previous_at=max_aggregate(F.col("captured_at")),
    )
    endpoints = dump_pairs.where(F.isnotnull("previous_at")).select(
        "*", F.explode(F.array("previous_at", "captured_at")).alias("seen_at")
    )
    entries = parse_dump_entries(lines).select(
        "host", F.col("captured_at").alias("seen_at"), "name", "version"
    )
    version_pairs = (
        skew_safe_join(
            entries,
            materialize_with_stats(endpoints).join_side,
            ["host", "seen_at"],
            "inner",
        )
        .groupBy("host", "captured_at", "name", "previous_at")
        .agg(
            F.max(
                F.when(F.col("seen_at") == F.col("previous_at"), F.col("version"))
            ).alias("old_version"),
            F.max(
                F.when(F.col("seen_at") == F.col("captured_at"), F.col("version"))
            ).alias("new_version"),
        )
    )
    change_type = first_match(
        "changed",
        installed=F.isnull("old_version"),
        uninstalled=F.isnull("new_version"),
    )
    return version_pairs.where(~F.equal_null("old_version", "new_version")).select(
        "host",
        "captured_at",
        "name",
        "previous_at",
        change_type.alias("change"),
        "old_version",
        "new_version",
    )


def approx_hosts_per_package(lines: DataFrame) -> DataFrame:
    """Estimate the number of distinct hosts reporting each name, per month and overall (period ``all``).

    Only HyperLogLog sketches are shuffled, and the overall estimate merges the monthly sketches.
    """
    monthly_sketches = (
        parse_dump_entries(lines)
        .groupBy("name", utc_month(F.col("captured_at")).alias("month"))
        .agg(F.hll_sketch_agg(F.xxhash64("host"), SKETCH_BITS).alias("sketch"))
    )
    period_sketches = monthly_sketches.select(
        "name", F.explode(F.array("month", F.lit("all"))).alias("period"), "sketch"
    )
    merged = period_sketches.groupBy("name", "period").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    # Union each sketch with itself, because an unmerged sketch uses an estimator that depends on row order.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.select("name", "period", estimate.alias("approx_hosts"))
