"""Exact Jaccard similarity join on word shingles using vertical partitioning (Rong et al., 2017).

Shingles are sorted globally, rarest first, and range-partitioned into fragments with equal occurrence counts.
Each set is split into one segment per fragment. The overlap of two sets is computed independently in each
fragment, and the partial overlaps are summed per pair.

Only pairs that can reach the threshold are verified. They must share a shingle in their prefixes (prefix filter),
have enough shingles left after that position (positional filter), and not differ in too many parity bits (bitmap
filter). Identical sets are deduplicated before the join. To find groups, the sets that share a shingle are first
compared with three pivots, and then only with sets in other connected components, so the number of pairs is
linear in the size of a large near-duplicate group.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.shingles import ShingleSets, build_shingle_sets
from pinfold.llm.tasks import store, select_texts
from pinfold.scale.components import find_connected_components
from pinfold.scale.joins import skew_safe_join, tiled_join

# A shingle's sort key (``place``) is the logarithm of its frequency, followed by this many bits of its hash.
HASH_BITS = 58
PARITY_WORDS = 4


@dataclass(frozen=True)
class Threshold:
    """A minimum Jaccard similarity of ``top / bottom``, checked with integer arithmetic."""

    top: int
    bottom: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(*Fraction(similarity).limit_denominator(10**6).as_integer_ratio())

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return overlap * (self.top + self.bottom) >= (size + other_size) * self.top

    def is_within_reach(self, overlap: Column, size: Column) -> Column:
        """Return whether a set could meet the threshold with any other, given an upper bound on their overlap."""
        return overlap * self.bottom >= size * self.top


class FragmentedSets(NamedTuple):
    """``members`` maps rows to their set's ``node``; ``prefixes`` generates candidates; ``segments`` verifies them."""

    members: DataFrame
    prefixes: DataFrame
    segments: DataFrame
    threshold: Threshold


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Assign the same node to all rows with an identical non-empty shingle set."""
    representatives = (
        members.where("size > 0").groupBy("digest").agg(F.min("node").alias("first"))
    )
    return skew_safe_join(members, representatives, "digest").selectExpr(
        "doc_id",
        "variant",
        "size",
        "coalesce(first, node) AS node",
        "first <=> node AS is_first",
    )


def _ordered_sets(sets: ShingleSets, threshold: Threshold) -> DataFrame:
    """Return the sorted keys (``places``) of each set's shared shingles, dropping sets with too few to match."""
    candidate_sets = (
        sets.shared.join(sets.members.where("is_first"), "node")
        .where(
            threshold.is_within_reach(F.size("shingles").cast("long"), F.col("size"))
        )
        .select("node", "size", "shingles")
    )
    postings = store(candidate_sets).select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().where("count > 1")
    sort_key = f"shiftleft(least(floor(log2(count)), 31), {HASH_BITS}) | shiftrightunsigned(shingle, {64 - HASH_BITS})"
    return (
        skew_safe_join(postings, frequencies, "shingle", "inner")
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.sort_array(F.collect_list(F.expr(sort_key))).alias("places"))
        .where(threshold.is_within_reach(F.size("places").cast("long"), F.col("size")))
    )


def _prefixes(ordered_sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Build the prefix index: one row per ``place`` in a set's prefix, with an ``entry`` summarizing the set.

    ``rest`` counts the shared shingles from that position onward. Each parity bit covers the shingles with the same
    low bits, so the Hamming distance between two parity bitmaps is a lower bound on the number of differing shingles.
    """
    parity_exprs = [
        f"aggregate(places, 0L, (bits, p) -> if(shiftright(p, 6) % {PARITY_WORDS} = {word}, "
        f"bits ^ shiftleft(1L, int(p & 63)), bits)) AS parity{word}"
        for word in range(PARITY_WORDS)
    ]
    min_overlap = (
        f"(size * {threshold.top} + {threshold.bottom - 1}) div {threshold.bottom}"
    )
    summaries = ordered_sets.selectExpr(
        "node",
        "size",
        "bigint(size(places)) AS n_shared",
        f"slice(places, 1, int(size(places) - {min_overlap} + 1)) AS prefix",
        *parity_exprs,
    )
    fields = ["node", "size", "size - n_shared AS n_own", "n_shared - before AS rest"]
    fields += [f"parity{word}" for word in range(PARITY_WORDS)]
    exploded = summaries.selectExpr("*", "posexplode(prefix) AS (before, place)")
    return exploded.selectExpr("place", f"struct({', '.join(fields)}) AS entry")


def _segments(ordered_sets: DataFrame, fragments: int) -> DataFrame:
    """Split each set into one segment per fragment, at approximate quantiles of all shingle occurrences."""
    occurrences = ordered_sets.select(F.explode("places").alias("place"))
    quantiles = occurrences.approxQuantile(
        "place", [i / fragments for i in range(1, fragments)], 0.01
    )
    lows = sorted({0, *(min(int(quantile), 2**63 - 1) for quantile in quantiles)})
    highs = [*(low - 1 for low in lows[1:]), 2**63 - 1]
    segment_exprs = ", ".join(
        f"filter(places, p -> p >= {low}L AND p <= {high}L)"
        for low, high in zip(lows, highs)
    )
    return ordered_sets.selectExpr(
        "node", f"posexplode(array({segment_exprs})) AS (fragment, segment)"
    ).where("size(segment) > 0")


def _build_fragmented_sets(
    texts: DataFrame, shingle_words: int, similarity: float, fragments: int
) -> FragmentedSets:
    threshold = Threshold.of(similarity)
    sets = build_shingle_sets(texts, shingle_words)
    sets = sets._replace(members=store(_deduplicate_sets(sets.members)))
    ordered_sets = store(_ordered_sets(sets, threshold))
    return FragmentedSets(
        sets.members,
        store(_prefixes(ordered_sets, threshold)),
        _segments(ordered_sets, fragments),
        threshold,
    )


def _verify_candidate_pairs(entry_pairs: DataFrame, sets: FragmentedSets) -> DataFrame:
    """Return the node pairs (``a``, ``b``) that meet the threshold, given pairs of prefix entries (``x``, ``y``)."""
    x, y = F.col("x"), F.col("y")
    hamming_distance = sum(
        F.bit_count(x[f"parity{word}"].bitwiseXOR(y[f"parity{word}"]))
        for word in range(PARITY_WORDS)
    )
    max_overlap = F.least(
        x.rest,
        y.rest,
        F.shiftright(x.size + y.size - x.n_own - y.n_own - hamming_distance, 1),
    )
    candidates = (
        entry_pairs.where(
            (x.node != y.node) & sets.threshold.is_met(max_overlap, x.size, y.size)
        )
        .select(
            F.least(x.node, y.node).alias("a"),
            F.greatest(x.node, y.node).alias("b"),
            (x.size + y.size).alias("n"),
        )
        .distinct()
    )
    left_segments = skew_safe_join(
        candidates, sets.segments.toDF("a", "fragment", "of_a"), "a", "inner"
    )
    segment_pairs = skew_safe_join(
        left_segments,
        sets.segments.toDF("b", "fragment", "of_b"),
        ["b", "fragment"],
        "inner",
    )
    return (
        segment_pairs.groupBy("a", "b", "n")
        .agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("overlap"))
        .where(sets.threshold.is_met(F.col("overlap"), F.col("n"), F.lit(0)))
        .selectExpr("a", "b", "overlap / (n - overlap) AS similarity")
    )


def _pair_with_pivots(prefixes: DataFrame) -> DataFrame:
    """Pair each entry with three pivots per ``place``: the set with the fewest unshared shingles and two at random."""
    node_hash = F.xxhash64("entry.node")
    pivot_exprs = [
        F.min_by("entry", F.struct("entry.n_own", node_hash)),
        F.min_by("entry", node_hash),
        F.max_by("entry", node_hash),
    ]
    pivots = prefixes.groupBy("place").agg(
        F.array_distinct(F.array(*pivot_exprs)).alias("leaders")
    )
    with_pivots = skew_safe_join(
        prefixes, pivots.where("size(leaders) > 1"), "place", "inner"
    )
    return with_pivots.selectExpr("entry AS x", "explode(leaders) AS y")


def _pair_across_components(prefixes: DataFrame, threshold: Threshold) -> DataFrame:
    """Pair entries that share a ``place`` but not a ``root``, without self-joining that key's largest component."""
    component_stats = prefixes.groupBy("place", "root").agg(
        F.count("*").alias("n"), F.min("entry.size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("place").agg(
        F.max(F.struct("n", "root")).root.alias("main"),
        F.min("smallest").alias("smallest"),
        F.count("*").alias("n"),
    )
    entries = store(
        skew_safe_join(prefixes, shingle_stats.where("n > 1"), "place", "inner")
        .where(
            threshold.is_met(
                F.col("entry.rest"), F.col("entry.size"), F.col("smallest")
            )
        )
        .selectExpr("place", "entry", "struct(root = main AS is_main, root) AS side")
    )
    minority_entries = entries.where("NOT side.is_main").toDF("place", "x", "x_side")
    return tiled_join(
        minority_entries, entries.toDF("place", "y", "y_side"), ["place"]
    ).where("x_side < y_side")


def _update_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each row's ``root`` with the root of its connected component."""
    joined = skew_safe_join(df, roots.toDF("root", "above"), "root")
    return joined.withColumn("root", F.coalesce("above", "root")).drop("above")


def _members_with_representative(sets: FragmentedSets) -> DataFrame:
    """Add each row's group representative as ``first``, chosen by smallest id (nulls last) and then by variant."""
    pivot_components = find_connected_components(
        _verify_candidate_pairs(_pair_with_pivots(sets.prefixes), sets), store
    )
    prefixes_with_root = _update_roots(
        sets.prefixes.withColumn("root", F.col("entry.node")), pivot_components
    )
    cross_edges = store(
        _verify_candidate_pairs(
            _pair_across_components(prefixes_with_root, sets.threshold), sets
        ).select("a", "b")
    )
    roots = (
        pivot_components
        if cross_edges.isEmpty()
        else find_connected_components(cross_edges.union(pivot_components), store)
    )
    members = _update_roots(sets.members.withColumnRenamed("node", "root"), roots)
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "variant")
    return skew_safe_join(
        members, members.groupBy("root").agg(F.min(sort_key).alias("first")), "root"
    )


def _texts_with_variant(documents: DataFrame) -> DataFrame:
    return select_texts(documents).withColumn("variant", F.xxhash64("text"))


def find_similar_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    fragments: int = 8,
) -> DataFrame:
    """Group documents into components connected by a Jaccard similarity of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its group.
    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``shingle_words`` forms
    a single shingle. A null or blank text has no shingles and matches nothing, including other null or blank texts.

    Grouping depends only on the text, so duplicate rows share a group and matching ids do not link rows. Null ids
    are included, but ``component_id`` is null only if every id in the group is. Texts are never truncated. Other
    columns are ignored, and empty input returns no rows. ``fragments`` affects only performance.
    """
    members = _members_with_representative(
        _build_fragmented_sets(
            _texts_with_variant(documents), shingle_words, similarity, fragments
        )
    )
    return members.selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    fragments: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, using the same rules as :func:`find_similar_groups`.

    Returns the pairs (``left_id``, ``right_id``, ``similarity``) and set membership (``doc_id``, ``set_id``). A set
    is identified by its smallest document id. The pair count can be quadratic in the size of a near-duplicate group.
    """
    sets = _build_fragmented_sets(
        _texts_with_variant(documents), shingle_words, similarity, fragments
    )
    set_ids = store(sets.members.groupBy("node").agg(F.min("doc_id").alias("set_id")))
    edges = _verify_candidate_pairs(
        _pair_across_components(
            sets.prefixes.withColumn("root", F.col("entry.node")), sets.threshold
        ),
        sets,
    )
    edges_with_ids = skew_safe_join(
        skew_safe_join(edges, set_ids.toDF("a", "a_id"), "a"),
        set_ids.toDF("b", "b_id"),
        "b",
    )
    sorted_ids = F.array_sort(F.array("a_id", "b_id"))
    pairs = edges_with_ids.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "similarity"
    )
    return pairs, skew_safe_join(sets.members, set_ids, "node").select(
        "doc_id", "set_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    fragments: int = 8,
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`find_similar_groups`.

    Keeps the smallest id (nulls last), breaking ties by row hash. Identical rows are deduplicated.
    """
    hashable_cols = [
        documents[f"`{name}`"]
        for name, dtype in documents.dtypes
        if "map<" not in dtype
    ]
    # Cast to the exact type of the materialized key so the final join can reuse the dropDuplicates shuffle.
    key = F.struct("doc_id", F.xxhash64(*hashable_cols)).cast(
        "struct<doc_id: long, variant: long>"
    )
    keyed_rows = documents.select(key.alias("key"), F.struct("*").alias("row"))
    texts = keyed_rows.select("key.*", F.col("row.text").cast("string").alias("text"))
    members = _members_with_representative(
        _build_fragmented_sets(texts, shingle_words, similarity, fragments)
    )
    representatives = members.where(
        "doc_id <=> first.doc_id AND variant = first.variant"
    )
    keys_to_keep = store(
        representatives.select(F.struct("doc_id", "variant").alias("key")).distinct()
    )
    return (
        keyed_rows.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )
