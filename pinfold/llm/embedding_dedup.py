"""Groups of nearly parallel embeddings, found by cross-polytope hashing and verified by their cosines.

1. Equal vectors become one node with a weight, and each node is hashed to its buckets.
2. Buckets are counted without the vectors. Those with one node go, and of those with the same nodes one stays.
3. A crowded bucket usually holds a cloud of near copies. Nodes within half the angle of its centre all link with
   each other, so they form a *clique* whose pairs are counted and never compared.
4. A cloud too wide for that would be compared anew in each of its many buckets. Its nodes form a *crowd* instead,
   which is compared once, as a bucket of its own, and passed over in all others.
5. What is left of a bucket is cut into tiles, and a task multiplies two tiles at a time. A pair counts only in the
   first bucket that it shares, so tasks return link counts and spanning trees instead of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    list_sizes,
    to_list_array,
    segment_ids,
    batch_slices,
)
from pinfold.llm.cross_polytope import KEY_BITS, CrossPolytopeIndex, padded_width
from pinfold.llm.tasks import store
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.components import find_connected_components
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join

# Buckets with more nodes than this are searched for cliques, and again if that settles this share of their nodes.
HOT_BUCKET_SIZE = 32
MIN_GAIN_FRACTION = 0.25
# How many components are hashed at once, and how many a verifying task holds.
HASHED_COMPONENTS = 1 << 13
BATCH_COMPONENTS = 1 << 21
# Small cells are multiplied together in matrices of about this many rows.
BATCH_ROWS = 128
# Rounding in a sum of products stays far below this.
MARGIN = 1e-9
FINGERPRINT_COLUMNS = ["print_1", "print_2"]
# Two seats that agree in one of these are not compared.
GROUP_COLUMNS = ["clique", "crowd"]
LINKS_SCHEMA = "node long, vec_id long, n_links long, root long"


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows, filled up with zeros and scaled by a power of two, so that no square overflows."""
    sizes = list_sizes(vectors)
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarity(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first * second).sum(axis=1) / (
        np.linalg.norm(first, axis=1) * np.linalg.norm(second, axis=1)
    )


def _bucket_keys(index: CrossPolytopeIndex) -> Column:
    """The buckets of each row's ``vector`` within its ``peers``."""

    def probe(vectors: pa.Array, peers: pa.Array) -> pa.Array:
        sizes = list_sizes(vectors)
        keys = np.empty((len(vectors), index.n_tables * index.n_probes), np.int64)
        for size in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == size)
            for part in batch_slices(
                np.full(len(alike), padded_width(size)), HASHED_COMPONENTS
            ):
                rows = alike[part]
                keys[rows] = index.keys(
                    _l2_normalize(_to_scaled_matrix(vectors.take(rows))),
                    peers.to_numpy()[rows],
                )
        return to_list_array(keys.ravel(), np.full(*keys.shape))

    return F.arrow_udf(probe, "array<long>")("vector", "peers")


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """The ``key``, ``size`` and each ``node`` of the buckets that can be the first that some pair shares."""
    probes = nodes.select("node", F.explode("keys").alias("key"))
    members = [
        F.bit_xor(F.xxhash64("node", F.lit(name))).alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    buckets = (
        probes.groupBy("key")
        .agg(F.count("*").alias("size"), *members)
        .where("size > 1")
    )
    distinct = (
        buckets.groupBy("size", *FINGERPRINT_COLUMNS)
        .agg(F.min("key").alias("key"))
        .drop(*FINGERPRINT_COLUMNS)
    )
    return skew_safe_join(
        probes, materialize_with_stats(distinct).join_side, "key", "inner"
    )


def _assign_largest_bucket(crowded: DataFrame) -> DataFrame:
    """For each node, the ``key`` of the fullest bucket among its own and those of the nodes that it meets."""
    own = crowded.groupBy("node").agg(F.max(F.struct("size", "key")).alias("fullest"))
    seen = (
        crowded.join(own, "node").groupBy("key").agg(F.max("fullest").alias("fullest"))
    )
    return (
        skew_safe_join(crowded, seen, "key", "inner")
        .groupBy("node")
        .agg(F.max("fullest").key.alias("key"))
    )


def _filter_central_nodes(rallied: DataFrame, cosine: float) -> DataFrame:
    """The nodes that lie within half the angle of the median of their ``clique``."""

    def is_central(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        return pa.array(
            _cosine_similarity(_to_scaled_matrix(vectors), _to_scaled_matrix(centres))
            > math.cos(math.acos(cosine) / 2) + MARGIN
        )

    def unit(vectors: pa.Array) -> pa.Array:
        units = _l2_normalize(_to_scaled_matrix(vectors))
        sizes = list_sizes(vectors)
        return to_list_array(units[np.arange(sizes.max()) < sizes[:, None]], sizes)

    centres = (
        rallied.select(
            "clique",
            F.posexplode(F.arrow_udf(unit, "array<double>")("vector")).alias(
                "axis", "part"
            ),
        )
        .groupBy("clique", "axis")
        .agg(F.percentile_approx("part", 0.5, 100).alias("part"))
        .groupBy("clique")
        .agg(F.expr("sort_array(collect_list(struct(axis, part))).part AS centre"))
        .where("exists(centre, it -> it != 0)")
    )
    return skew_safe_join(rallied, centres, "clique", "inner").where(
        F.arrow_udf(is_central, "boolean")("vector", "centre")
    )


def _find_cliques(
    nodes: DataFrame, seats: DataFrame, cosine: float
) -> tuple[DataFrame, bool]:
    """The nodes that have a ``clique``, and whether buckets may be crowded even without them.

    A cloud can hide a smaller one, so the search goes on while it pays.
    """
    cliques = nodes.selectExpr("node", "vec_id", "weight", "0L AS clique").limit(0)
    free = seats
    while True:
        crowded = materialize_with_stats(
            free.where(F.col("size") > HOT_BUCKET_SIZE),
            n_nodes=F.approx_count_distinct("node"),
        )
        if not crowded.rows:
            return cliques, False
        rallied = nodes.join(_assign_largest_bucket(crowded.frame), "node").withColumn(
            "clique", F.xxhash64("key", "peers")
        )
        found = store(
            _filter_central_nodes(
                store(rallied.select(*cliques.columns, "vector")), cosine
            ).select(cliques.columns)
        )
        cliques = cliques.union(found)
        if found.count() < MIN_GAIN_FRACTION * crowded.figures["n_nodes"]:
            return cliques, True
        left = (
            seats.where(F.col("size") > HOT_BUCKET_SIZE)
            .drop("size")
            .join(cliques, "node", "left_anti")
        )
        free = skew_safe_join(
            left, left.groupBy("key").agg(F.count("*").alias("size")), "key", "inner"
        )


def _find_hot_groups(crowded: DataFrame) -> DataFrame:
    """The nodes that have a ``crowd``, which is a negative key.

    A node joins only if its buckets would cost it more meetings with those nodes than meeting each of them once.
    """
    rallied = store(
        _assign_largest_bucket(crowded).selectExpr("node", "-1 - key AS crowd")
    )
    seated = crowded.join(rallied, "node")
    party = ["key", "crowd"]
    meetings = skew_safe_join(seated, seated.groupBy(party).count(), party).groupBy(
        "node", "crowd"
    )
    sizes = rallied.groupBy("crowd").count()
    compared = skew_safe_join(
        meetings.agg(F.sum("count").alias("n_meetings")), sizes, "crowd"
    )
    return store(compared.where("n_meetings > count").select("node", "crowd"))


def _with_hot_groups(seats: DataFrame) -> DataFrame:
    """Add each node's ``crowd``, and a seat for it in the crowd's own bucket."""
    crowds = _find_hot_groups(seats.where(F.col("size") > HOT_BUCKET_SIZE))
    own_seats = skew_safe_join(
        crowds, crowds.groupBy("crowd").agg(F.count("*").alias("size")), "crowd"
    )
    return seats.join(crowds, "node", "left").unionByName(
        own_seats.withColumnRenamed("crowd", "key"), allowMissingColumns=True
    )


def _assign_tiles(seats: DataFrame, tile_rows: int) -> DataFrame:
    """Each node's ``tile`` in each bucket, and how many of the bucket's first tiles it has to meet.

    The bucket's largest crowd or clique fills the last tiles, and those do not meet each other.
    """
    party = F.coalesce("crowd", "clique")
    parties = (
        seats.groupBy("key", party.alias("party")).count().where("party IS NOT NULL")
    )
    largest = parties.groupBy("key").agg(
        F.max(F.struct("count", "party")).alias("largest")
    )
    n_settled = F.zeroifnull("largest.count")
    is_settled = party == F.col("largest.party")
    open_tiles = F.ceil((F.col("size") - n_settled) / tile_rows)
    settled_tiles = F.ceil(n_settled / tile_rows)
    draw = F.xxhash64("node")
    tile = F.when(is_settled, open_tiles + F.pmod(draw, settled_tiles)).otherwise(
        F.pmod(draw, open_tiles)
    )
    n_partners = F.when(is_settled, open_tiles).otherwise(open_tiles + settled_tiles)
    unsettled = skew_safe_join(seats, largest, "key").where(open_tiles > 0)
    return unsettled.select(
        "node",
        *GROUP_COLUMNS,
        "key",
        tile.alias("tile"),
        n_partners.alias("n_partners")
    )


def _deduplicate_pairs(
    keys: np.ndarray, here: np.ndarray, first: np.ndarray, second: np.ndarray
) -> tuple:
    """The pairs that share no smaller key than that of their bucket. ``keys`` is (row, table, probe)."""
    for table in range((here.max() >> KEY_BITS) + 1):
        earlier = np.where(keys[:, table] < here[:, None], keys[:, table], -1)
        is_new = ~(earlier[first, :, None] == keys[second, table, None]).any(
            axis=(1, 2)
        )
        first, second = first[is_new], second[is_new]
    return first, second


def _find_links(
    rows: pa.RecordBatch, cells: np.ndarray, n_probes: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of rows that their cell answers for."""
    peers, tiles, partners, here = (
        rows[name].to_numpy() for name in ("peers", "tile", "partner", "key")
    )
    matrix = _to_scaled_matrix(rows["vector"])
    units = _l2_normalize(matrix)
    products = units @ units.T
    candidates = (
        (cells[:, None] == cells)
        & (partners[:, None] == tiles)
        & (peers[:, None] == peers)
    )
    for name in GROUP_COLUMNS:
        parties = rows[name].fill_null(0).to_numpy()
        is_free = rows[name].is_null().to_numpy(zero_copy_only=False)
        candidates &= (parties[:, None] != parties) | is_free
    first, second = np.nonzero(np.triu(candidates & (products >= cosine - MARGIN), 1))
    # A matrix product rounds as its size dictates, so a close call is decided by the plain formula.
    is_link = products[first, second] >= cosine + MARGIN
    is_link[~is_link] = (
        _cosine_similarity(matrix[first[~is_link]], matrix[second[~is_link]]) >= cosine
    )
    keys = rows["keys"].flatten().to_numpy().reshape(len(rows), -1, n_probes)
    return _deduplicate_pairs(keys, here, first[is_link], second[is_link])


def _component_roots(n_rows: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each row, the lowest that the links connect it with."""
    roots = np.arange(n_rows)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        apart = roots[first] != roots[second]
        first = roots[first[apart]]
        second = roots[second[apart]]
    return roots


def _iter_cell_batches(batch: pa.Table) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few cells at a time, with the number of each row's cell."""
    (rows,) = (
        batch.sort_by([("key", "ascending"), ("cell", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    sizes = np.diff(
        np.flatnonzero(change_mask(rows["key"].to_numpy(), rows["cell"].to_numpy())),
        append=len(rows),
    )
    bounds = sizes_to_offsets(sizes)
    for part in batch_slices(sizes, BATCH_ROWS):
        yield rows[bounds[part.start] : bounds[part.stop]], segment_ids(sizes[part])


def _verify_candidates(batch: pa.Table, n_probes: int, cosine: float) -> pa.Table:
    """For each row with links in its cell, their weight and the id of a ``root`` that they connect it with."""
    found = []
    for rows, cells in _iter_cell_batches(batch):
        first, second = _find_links(rows, cells, n_probes, cosine)
        ends = np.concatenate([first, second])
        weights = rows["weight"].to_numpy()[np.concatenate([second, first])]
        n_links = np.bincount(ends, weights, len(rows)).astype(np.int64)
        roots = rows["vec_id"].take(_component_roots(len(rows), first, second))
        columns = {
            "node": rows["node"],
            "vec_id": rows["vec_id"],
            "n_links": n_links,
            "root": roots,
        }
        found.append(pa.record_batch(columns).filter(n_links > 0))
    return pa.Table.from_batches(found).combine_chunks()


def _verified(
    nodes: DataFrame, tiles: DataFrame, n_probes: int, cosine: float, width: float
) -> DataFrame:
    """Bring the vectors to the cells in which two tiles meet, and compare them there."""
    seat = F.struct("key", "tile", "n_partners")
    by_node = tiles.groupBy("node", *GROUP_COLUMNS).agg(
        F.collect_list(seat).alias("seats"), F.sum("n_partners").alias("n")
    )
    invited = materialize_with_stats(by_node, n_copies=F.zeroifnull(F.sum("n")))
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    n_batches = max(
        math.ceil(invited.figures["n_copies"] * width / BATCH_COMPONENTS), 4 * cores
    )
    cells = (
        nodes.join(invited.join_side, "node")
        .selectExpr(
            "node",
            "vec_id",
            "weight",
            "peers",
            "vector",
            "keys",
            *GROUP_COLUMNS,
            "inline(seats)"
        )
        .selectExpr(
            "* EXCEPT (n_partners)", "explode(sequence(0, n_partners - 1)) AS partner"
        )
        .withColumn(
            "cell",
            F.expr("shiftleft(least(tile, partner), 32) + greatest(tile, partner)"),
        )
        .withColumn("batch", F.pmod(F.xxhash64("key", "cell"), F.lit(n_batches)))
    )
    batches = repartition_for_parallelism(cells, "batch").groupBy("batch")
    return batches.applyInArrow(
        lambda batch: _verify_candidates(batch, n_probes, cosine), LINKS_SCHEMA
    )


def _prepare_embeddings(
    embeddings: DataFrame, vector: str, within: str | None
) -> DataFrame:
    """Each row's ``vec_id`` and ``vector``, and a hash of the ``peers`` that it is compared with; null for none."""
    label = F.col(within) if within else F.lit(True)
    is_float = embeddings.select(vector).dtypes[0][1] == "array<float>"
    components = F.col(vector).cast("array<float>" if is_float else "array<double>")
    # Not a number sorts above infinity, and a null part makes the count fall short.
    largest = F.greatest(F.array_max(components), -F.array_min(components))
    is_sound = (
        (largest > 0)
        & (largest < math.inf)
        & (F.size(F.array_compact(components)) == F.size(components))
    )
    peers = F.when(
        is_sound & label.isNotNull() & F.isnotnull("vec_id"),
        F.xxhash64(label, F.size(components)),
    )
    return embeddings.select(
        F.col("vec_id").cast("long"), components.alias("vector"), peers.alias("peers")
    )


def near_embedding_groups(
    embeddings: DataFrame,
    cosine: float = 0.93,
    vector: str = "embedding",
    within: str | None = None,
    recall: float = 0.99,
    n_probes: int = 4,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Each row's ``vec_id``, its ``n_links`` and its ``component_id``, the smallest id that links lead to.

    Two rows link if their vectors have at least the ``cosine``, in double precision, and they agree in the column
    ``within``. No other pair ever links. A pair exactly at the cosine is found with the probability ``recall`` and
    a closer one more surely; the index grows with the table to keep that so. ``tile_rows`` bounds what is
    multiplied at once and has no effect on the result.

    A vector that is null, empty or zero or has a null or non-finite component links with nothing, and nor does a
    row whose id or ``within`` is null. Vectors of different lengths do not link. Equal vectors always do, even in
    repeated rows, and rows that share an id share a component. Other columns are ignored, and an empty table
    gives no rows.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    prints = [
        F.xxhash64(F.lit(name), "peers", "vector").alias(name)
        for name in FINGERPRINT_COLUMNS
    ]
    rows = _prepare_embeddings(embeddings, vector, within)
    usable = rows.where("peers IS NOT NULL")
    groups = usable.groupBy("peers", F.size("vector").alias("width")).count()
    largest, width = groups.selectExpr(
        "max(count)", "sum(count * width) / sum(count)"
    ).first()
    index = CrossPolytopeIndex.planned(largest or 0, cosine, recall, n_probes, seed)
    distinct = usable.groupBy("peers", "vector").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")
    )
    nodes = store(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "keys": _bucket_keys(index)}
        )
    )

    seats = store(_shared_buckets(nodes))
    cliques, is_crowded = _find_cliques(nodes, seats, cosine)
    seats = (
        _with_hot_groups(seats)
        if is_crowded
        else seats.withColumn("crowd", F.lit(None).cast("long"))
    )
    tiles = _assign_tiles(
        seats.join(cliques.select("node", "clique"), "node", "left"), tile_rows
    )
    totals = cliques.groupBy("clique").agg(
        F.sum("weight").alias("total"), F.min("vec_id").alias("root")
    )
    settled = skew_safe_join(cliques, totals, "clique").selectExpr(
        "node", "vec_id", "total - weight AS n_links", "root"
    )
    links = store(_verified(nodes, tiles, n_probes, cosine, width or 0).union(settled))

    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    counted = nodes.select("node", "vec_id", "weight", *prints).join(
        counts, "node", "left"
    )
    counted = counted.selectExpr(
        *FINGERPRINT_COLUMNS,
        "vec_id AS root",
        "weight - 1 + zeroifnull(n_links) AS n_links"
    )
    members = store(
        skew_safe_join(
            rows.select("vec_id", *prints), counted, FINGERPRINT_COLUMNS
        ).drop(*FINGERPRINT_COLUMNS)
    )
    edges = (
        links.select("vec_id", "root")
        .union(members.select("vec_id", "root"))
        .toDF("a", "b")
    )
    roots = find_connected_components(edges, store).toDF("vec_id", "component_id")
    return skew_safe_join(members, roots, "vec_id").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def drop_near_embeddings(embeddings: DataFrame, **settings) -> DataFrame:
    """The rows, with all their columns, whose id is null or the smallest of its :func:`near_embedding_groups`."""
    others = (
        near_embedding_groups(embeddings, **settings)
        .where("vec_id != component_id")
        .select("vec_id")
    )
    return embeddings.alias("given").join(
        others.alias("other"), F.expr("given.vec_id = other.vec_id"), "left_anti"
    )
