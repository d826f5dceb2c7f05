"""Recommend approved packages to a host based on what similar hosts explicitly installed.

To avoid pairwise comparisons, MinHash assigns each host to a few cohorts of hosts with overlapping
explicit installs, and each cohort ranks the packages its hosts explicitly installed. A package's
score is its highest vote across the host's cohorts. The top ten suggestions for a host with n
packages are therefore within the top n + 10 ranks of each cohort, so only those ranks are read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join
from pinfold.scale.ordering import with_row_number

SUGGESTIONS = 10
MIN_CHOICES = 5

# MinHash values per cohort key (LSH band): one gives a broad cohort, two a narrow one.
COHORT_HASHES = (1, 1, 1, 1, 2, 2, 2, 2, 2, 2)

# Fallback cohort of all hosts. It ranks the whole catalog and only fills slots that other cohorts leave empty.
GLOBAL_COHORT = 0

PLACES_PER_BLOCK = 1_024


def get_host_packages(installed: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the approved packages installed on each host, with ``is_explicit`` marking explicit installs."""
    return skew_safe_join(
        installed, packages.select("name"), "name", "left_semi"
    ).select("host", "name", "is_explicit")


def _assign_cohorts(explicit_installs: DataFrame) -> DataFrame:
    def band_signature(band: int, width: int) -> Column:
        min_hashes = (
            F.min(F.xxhash64(F.lit(band), F.lit(row), "name")) for row in range(width)
        )
        return F.xxhash64(*min_hashes)

    cohort_keys = F.array(
        *(band_signature(band, width) for band, width in enumerate(COHORT_HASHES))
    )
    return materialize(
        explicit_installs.groupBy("host").agg(cohort_keys.alias("cohorts"))
    )


def _rank_by_cohort(
    explicit_installs: DataFrame, cohorts: DataFrame, packages: DataFrame
) -> DataFrame:
    """Compute the ``vote`` and ``rank`` of each package within each ``cohort``."""
    sizes = (
        cohorts.select(F.explode("cohorts").alias("cohort"))
        .groupBy("cohort")
        .agg(F.count("*").alias("size"))
    )
    installs = skew_safe_join(explicit_installs, cohorts, "host").select(
        F.explode("cohorts").alias("cohort"), "name"
    )
    votes = skew_safe_join(
        installs.groupBy("cohort", "name").count(), sizes, "cohort", "inner"
    ).where("count < size")
    popularity = packages.select("name").join(
        explicit_installs.groupBy("name").count(), "name", "left"
    )
    scores = votes.selectExpr("cohort", "name", "count / (size + 1) AS vote").union(
        popularity.selectExpr(
            f"{GLOBAL_COHORT}L", "name", "-1 / (zeroifnull(count) + 1)"
        )
    )
    return with_row_number(scores, [F.desc("vote"), "name"], "rank", keys=["cohort"])


def _candidate_ranks(
    hosts: DataFrame, host_packages: DataFrame, cohorts: DataFrame, top_k: int
) -> DataFrame:
    """Generate the first n + ``top_k`` ranks for each of a host's cohorts, where n is its package count."""
    host_stats = hosts.join(host_packages.groupBy("host").count(), "host", "left").join(
        cohorts, "host", "left"
    )
    members = host_stats.selectExpr(
        "host",
        f"zeroifnull(count) + {top_k} AS last",
        f"explode(array_append(coalesce(cohorts, array()), {GLOBAL_COHORT}L)) AS cohort",
    )
    blocks = members.selectExpr(
        "*", f"explode(sequence(1, last, {PLACES_PER_BLOCK})) AS first"
    )
    return repartition_for_parallelism(blocks, "host", "cohort", "first").selectExpr(
        "host",
        "cohort",
        f"explode(sequence(first, least(last, first + {PLACES_PER_BLOCK - 1}))) AS rank",
    )


def suggest(
    hosts: DataFrame,
    host_packages: DataFrame,
    packages: DataFrame,
    top_k: int = SUGGESTIONS,
) -> DataFrame:
    """Return the top approved packages that each host has not installed, ranked by ``place``.

    Args:
        hosts: Distinct values of ``host``.
        host_packages: Output of :func:`get_host_packages` for all hosts.
        packages: The catalog of approved packages.
        top_k: Number of suggestions per host. Falls back to overall popularity if cohorts yield too few.
    """
    explicit_installs = host_packages.where("is_explicit")
    cohorts = _assign_cohorts(explicit_installs)
    ranks = _candidate_ranks(hosts.select("host"), host_packages, cohorts, top_k)
    candidates = (
        skew_safe_join(
            ranks,
            _rank_by_cohort(explicit_installs, cohorts, packages),
            ["cohort", "rank"],
            "inner",
        )
        .groupBy("host", "name")
        .agg(F.max("vote").alias("vote"))
        .join(host_packages, ["host", "name"], "left_anti")
    )
    # Spark keeps only each task's top rows per host before it shuffles for this window.
    rank_window = Window.partitionBy("host").orderBy(F.desc("vote"), "name")
    ranked = candidates.select(
        "host", F.row_number().over(rank_window).alias("place"), "name"
    )
    return ranked.where(F.col("place") <= top_k)


def suggest_with_holdout(installed: DataFrame, packages: DataFrame) -> DataFrame:
    """Suggest packages after holding out one explicit install per host (``hidden_name``), to measure the hit rate."""
    host_packages = materialize(get_host_packages(installed, packages))
    sample_key = F.sha2(F.concat_ws("/", "host", "name"), 256)
    holdout = materialize(
        host_packages.where("is_explicit")
        .groupBy("host")
        .agg(
            F.min_by("name", sample_key).alias("name"), F.count("*").alias("n_choices")
        )
        .where(F.col("n_choices") >= MIN_CHOICES)
        .drop("n_choices")
    )
    train = materialize(host_packages.join(holdout, ["host", "name"], "left_anti"))
    return suggest(holdout, train, packages).join(
        holdout.withColumnRenamed("name", "hidden_name"), "host"
    )
