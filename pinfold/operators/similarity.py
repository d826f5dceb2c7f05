"""Find similar hosts and frequent package pairs from distinct ``host`` and ``name`` rows.

Both searches are exact: pruning never drops a qualifying pair, and the number of candidates is not capped.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import skew_safe_join, tiled_join
from pinfold.scale.ordering import with_row_number, with_running_aggregates, total

# Sets are intersected in hash shards of about this many names, so no set has to fit in a single row.
SHARD_NAMES = 2_048

NAME_PAIR_COLUMNS = ["name_a", "name_b", "n_a", "n_b"]


def _deduplicate_sets(memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical package sets, such as those of hosts built from the same image.

    Returns two DataFrames: each ``host`` with its ``set_id``, and one row per ``set_id`` and ``name``
    with the set's ``size`` and number of ``copies``. Sets are identified by their size and a 192-bit hash.
    """
    memberships = materialize(memberships.select("host", "name"))
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "name")) for seed in range(3))
    fingerprints = memberships.groupBy("host").agg(
        F.count("*").alias("size"), F.array(*hashes).alias("print")
    )
    distinct_sets = fingerprints.groupBy("size", "print").agg(
        F.min("host").alias("set_id"), F.count("*").alias("copies")
    )
    hosts = materialize(
        skew_safe_join(fingerprints, distinct_sets, ["size", "print"], "inner").drop(
            "print"
        )
    )
    items = skew_safe_join(
        memberships, hosts.where("host = set_id"), "host", "inner"
    ).drop("host")
    return hosts, materialize(items)


def _find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets that may reach the threshold, using prefix filtering (Xiao et al., 2008).

    With names sorted by ascending frequency, similar sets must have overlapping prefixes, so
    libraries installed on every host do not generate candidates.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequencies = items.groupBy("name").agg(F.count("*").alias("n_sets"))
    ranked = with_row_number(
        skew_safe_join(items.drop("copies"), frequencies, "name"),
        ["n_sets", "name"],
        "place",
        ["set_id"],
    )
    ranked = ranked.selectExpr(
        "name", "set_id", "size", "size - place + 1 AS rest", "n_sets"
    )
    prefixes = materialize(
        ranked.where(f"rest * {denominator} >= size * {numerator} AND n_sets > 1").drop(
            "n_sets"
        )
    )
    probe_prefixes = prefixes.toDF("name", "set_a", "size_a", "rest_a")
    index_prefixes = prefixes.where(
        f"rest * {numerator + denominator} >= 2 * size * {numerator}"
    ).toDF("name", "set_b", "size_b", "rest_b")
    return (
        tiled_join(probe_prefixes, index_prefixes, ["name"])
        .where("size_a > size_b OR (size_a = size_b AND set_a < set_b)")
        .where(
            f"least(rest_a, rest_b) * {numerator + denominator} >= (size_a + size_b) * {numerator}"
        )
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _with_overlap(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add the intersection size ``n_shared``. Both sets in a pair use the same power-of-two shard count."""
    n_shards = F.pow(2, F.ceil(F.log2(F.ceil(F.col("size_a") / SHARD_NAMES)))).cast(
        "long"
    )
    pairs = materialize(pairs.withColumn("shards", n_shards))
    shard_counts = pairs.select(
        F.explode(F.array("set_a", "set_b")).alias("set_id"), "shards"
    ).distinct()
    shards = (
        skew_safe_join(items, shard_counts, "set_id", "inner")
        .groupBy(
            "set_id", "shards", F.pmod(F.xxhash64("name"), "shards").alias("shard")
        )
        .agg(F.collect_list("name").alias("names"))
    )
    shard_pairs = pairs.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))
    )
    for side in "ab":
        side_shards = shards.toDF(f"set_{side}", "shards", "shard", f"names_{side}")
        shard_pairs = skew_safe_join(
            shard_pairs, side_shards, [f"set_{side}", "shards", "shard"], "inner"
        )
    n_shared = F.sum(F.size(F.array_intersect("names_a", "names_b")))
    return shard_pairs.groupBy("set_a", "size_a", "set_b", "size_b").agg(
        n_shared.alias("n_shared")
    )


def find_similar_hosts(
    installed: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of hosts whose package sets have a Jaccard similarity of at least ``threshold``."""
    hosts, items = _deduplicate_sets(installed)
    union_size = F.col("size_a") + F.col("size_b") - F.col("n_shared")
    similar_sets = (
        _with_overlap(_find_candidate_pairs(items, threshold), items)
        .where(
            F.col("n_shared") * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "set_a",
            "set_b",
            "n_shared",
            (F.col("n_shared") / union_size).alias("jaccard"),
        )
    )
    identical_sets = hosts.where("host = set_id AND copies > 1").selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size AS n_shared", "1D AS jaccard"
    )
    host_set_pairs = skew_safe_join(
        similar_sets.unionByName(identical_sets),
        hosts.selectExpr("set_id AS set_a", "host AS one"),
        "set_a",
        "inner",
    )
    host_pairs = tiled_join(
        materialize(host_set_pairs),
        hosts.selectExpr("set_id AS set_b", "host AS other"),
        ["set_b"],
    )
    return host_pairs.where("set_a != set_b OR one < other").selectExpr(
        "least(one, other) AS host_a",
        "greatest(one, other) AS host_b",
        "n_shared",
        "jaccard",
    )


def _find_frequent_items(items: DataFrame, min_hosts: int) -> DataFrame:
    """Keep items whose host count ``n`` is at least ``min_hosts``; ``leads`` flags each name's leader sets."""
    ranked = with_running_aggregates(
        items, ["name"], [F.desc("size"), "set_id"], larger=total(F.col("copies"))
    )
    support = (
        items.groupBy("name")
        .agg(F.sum("copies").alias("n"))
        .where(F.col("n") >= min_hosts)
    )
    is_leader = F.col("larger") + F.col("copies") < min_hosts
    return skew_safe_join(ranked, support, "name", "inner").select(
        "set_id", "copies", "name", "n", is_leader.alias("leads")
    )


def _count_non_leader_pairs(items: DataFrame) -> DataFrame:
    """For each pair of names, count the hosts that have both and are a leader of neither (``n_following``)."""
    non_leaders = items.where(~F.col("leads"))
    pairs = tiled_join(
        non_leaders.selectExpr("set_id", "copies", "name AS name_a", "n AS n_a"),
        non_leaders.selectExpr("set_id", "name AS name_b", "n AS n_b"),
        ["set_id"],
    )
    return (
        pairs.where("name_a < name_b")
        .groupBy(*NAME_PAIR_COLUMNS)
        .agg(F.sum("copies").alias("n_following"))
    )


def _with_total_pair_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each pair's total host count ``n_both``. Each name has fewer leaders than the minimum support."""
    leaders = (
        items.where("leads")
        .groupBy("name")
        .agg(F.collect_list("set_id").alias("leaders"))
    )
    for side in "ab":
        pairs = skew_safe_join(
            pairs, leaders.toDF(f"name_{side}", f"leaders_{side}"), f"name_{side}"
        )
    leader_ids = F.array_union(
        F.coalesce("leaders_a", F.array()), F.coalesce("leaders_b", F.array())
    )
    pair_leaders = pairs.select(
        *NAME_PAIR_COLUMNS, "n_following", F.explode_outer(leader_ids).alias("set_id")
    )
    for side in "ab":
        memberships = items.selectExpr(
            "set_id", f"name AS name_{side}", f"copies AS copies_{side}"
        )
        pair_leaders = skew_safe_join(
            pair_leaders, memberships, ["set_id", f"name_{side}"]
        )
    n_leader_hosts = F.zeroifnull(
        F.sum(F.when(F.isnotnull("copies_a"), F.col("copies_b")))
    )
    return pair_leaders.groupBy(*NAME_PAIR_COLUMNS).agg(
        (F.max("n_following") + n_leader_hosts).alias("n_both")
    )


def find_frequent_pairs(choices: DataFrame, min_hosts: int = 3) -> DataFrame:
    """Find pairs of names that co-occur on at least ``min_hosts`` hosts, with their counts and lift.

    Generating all pairs per host would be quadratic in the size of the largest host. Instead, each
    name's hosts are sorted by descending size, and the first ``min_hosts - 1`` are its *leaders*. The
    smallest host with a frequent pair is a leader of neither name, so each host generates pairs only
    from names it is not a leader of. The few leaders of each pair are then checked directly. A very
    large host therefore pairs only the names that it shares with other hosts at least as large.
    """
    hosts, items = _deduplicate_sets(choices)
    items = materialize(_find_frequent_items(items, min_hosts))
    pair_counts = _with_total_pair_counts(_count_non_leader_pairs(items), items)
    n_hosts = hosts.agg(F.count("*")).scalar()
    lift = (
        F.col("n_both").cast("double")
        * n_hosts
        / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    frequent_pairs = pair_counts.where(F.col("n_both") >= min_hosts)
    return frequent_pairs.select(
        "name_a", "name_b", "n_both", "n_a", "n_b", lift.alias("lift")
    )
