"""Breadth-first propagation from seed nodes through many independent graphs, one per host.

Nearly all of these graphs are tiny, and iterative joins over all of them would shuffle the largest
table once per level. They are grouped into batches instead, each processed by one task in a single pass.
Oversized graphs are processed together with joins, pruning resolved edges until the remainder fits in a batch.
"""

import math
import sys
from collections.abc import Callable, Iterator
from enum import Enum
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
    stage,
)
from pinfold.scale.joins import (
    repartition_for_parallelism,
    cross_join_hosts,
    broadcast_smaller_side,
    skew_safe_join,
    matching,
)
from pinfold.scale.lanes import NUM_LANES, Lanes
from pinfold.scale.walks import (
    find_longest_paths,
    find_reachable_edges,
    find_shortest_paths,
)

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges per host in a single task, and the approximate batch size.
BATCH_ROWS = 250_000
# A host's independent searches are distributed across tasks in shards of about this many seeds.
SHARE_SEEDS = 16_384
# Large graphs advance level by level while this many levels halve the edge count, which keeps the total work linear.
HALVING_LEVELS = 4

NODE_KEYS = ["host", "name"]


class Needs(Enum):
    """Whether any or all of a node's parents must be marked before the node is marked."""

    ANY = "any"
    ALL = "all"


class _GraphBatch:
    """A batch of links in CSR form, with an integer ID per (host, name). ``ends`` holds each link's target ID."""

    def __init__(self, links: pd.DataFrame):
        host_codes, _ = pd.factorize(links["host"])
        name_codes, names = pd.factorize(
            pd.concat([links["src"], links["name"]]), use_na_sentinel=False
        )
        node_codes, nodes = pd.factorize(
            np.tile(host_codes, 2) * len(names) + name_codes
        )
        src, self.ends = np.split(node_codes, 2)
        self.is_seed = links["src"].isna().to_numpy()
        self.n_nodes = len(nodes)
        edge_order = np.flatnonzero(~self.is_seed)[np.argsort(src[~self.is_seed])]
        self.dst = self.ends[edge_order]
        self._offsets = np.searchsorted(src[edge_order], np.arange(self.n_nodes + 1))

    def step(self, frontier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the successors and out-degrees of the frontier nodes."""
        end_offsets = self._offsets[frontier + 1]
        degrees = end_offsets - self._offsets[frontier]
        return (
            self.dst[
                np.repeat(end_offsets - degrees.cumsum(), degrees)
                + np.arange(degrees.sum())
            ],
            degrees,
        )


def _propagate_in_batch(links: pd.DataFrame, needs_all: bool) -> pd.DataFrame:
    batch = _GraphBatch(links)
    pending_parents = (
        np.bincount(batch.dst, minlength=batch.n_nodes)
        if needs_all
        else np.ones(batch.n_nodes, dtype=np.int64)
    )
    depths = np.full(batch.n_nodes, -1, dtype=np.int32)
    frontier = np.unique(batch.ends[batch.is_seed])
    depth = 0
    while frontier.size:
        depths[frontier] = depth
        successors, _ = batch.step(frontier)
        np.subtract.at(pending_parents, successors, 1)
        frontier = np.unique(
            successors[(pending_parents[successors] <= 0) & (depths[successors] < 0)]
        )
        depth = depth + 1

    targets, first_rows = np.unique(batch.ends, return_index=True)
    node_depths = links.iloc[first_rows][NODE_KEYS].assign(depth=depths[targets])
    return node_depths[node_depths["depth"] >= 0]


def _propagate_bitmasks(
    batch: _GraphBatch, frontier: np.ndarray, bits: np.ndarray
) -> np.ndarray:
    """For each node, OR the ``bits`` of all ``frontier`` nodes that reach it. Each bit crosses an edge at most once."""
    masks = np.zeros(batch.n_nodes, dtype="<u8")
    while frontier.size:
        node_ids = np.unique(frontier)
        previous_masks = masks[node_ids]
        np.bitwise_or.at(masks, frontier, bits)
        new_bits = masks[node_ids] ^ previous_masks
        frontier, degrees = batch.step(node_ids[new_bits > 0])
        bits = np.repeat(new_bits[new_bits > 0], degrees)
    return masks


def _search_in_batch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run multi-source BFS (Then et al., 2014), yielding results incrementally in chunks of bounded size."""
    links = pd.concat(parts, ignore_index=True)
    batch = _GraphBatch(links)
    seeds = links[batch.is_seed]
    search_codes, searches = pd.MultiIndex.from_frame(
        seeds[["host", "search"]]
    ).factorize(sort=True)
    hosts, labels = (searches.get_level_values(level) for level in range(2))
    search_offsets = hosts.searchsorted(links["host"])
    pass_ids, lanes = np.divmod(search_codes - search_offsets[batch.is_seed], NUM_LANES)
    seed_ids = batch.ends[batch.is_seed]
    bits = np.uint64(1) << lanes.astype(np.uint64)
    targets, first_rows = np.unique(batch.ends, return_index=True)
    for pass_id in np.unique(pass_ids):
        masks = _propagate_bitmasks(
            batch, seed_ids[pass_ids == pass_id], bits[pass_ids == pass_id]
        )[targets]
        reached = np.flatnonzero(masks)
        for chunk in np.array_split(
            reached, math.ceil(len(reached) / math.ceil(BATCH_ROWS / NUM_LANES))
        ):
            node, lane = np.divmod(
                np.flatnonzero(
                    np.unpackbits(masks[chunk].view(np.uint8), bitorder="little")
                ),
                NUM_LANES,
            )
            rows = first_rows[chunk[node]]
            yield links.iloc[rows][NODE_KEYS].assign(
                search=labels[search_offsets[rows] + pass_id * NUM_LANES + lane]
            )


def _factorize_strings(*columns: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode the concatenated columns and return the codes. Equal strings share a code."""
    values = pa.concat_arrays([chunk for column in columns for chunk in column.chunks])
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _find_unreachable_in_batch(nodes: pa.Table) -> pa.Table:
    """Return unreachable nodes. Every node gets an ID via a null-source edge, but only seeds start the traversal."""
    host_codes = _factorize_strings(nodes["host"])
    name_codes = _factorize_strings(nodes["name"], pc.list_flatten(nodes["targets"]))
    src_rows = pc.list_parent_indices(nodes["targets"].combine_chunks()).to_numpy()
    src_codes = np.append(np.full(len(nodes), np.nan), name_codes[src_rows])
    batch = _GraphBatch(
        pd.DataFrame(
            {
                "host": np.append(host_codes, host_codes[src_rows]),
                "src": src_codes,
                "name": name_codes,
            }
        )
    )
    node_ids = batch.ends[: len(nodes)]
    seed_ids = node_ids[nodes["is_seed"].to_numpy()]
    masks = _propagate_bitmasks(batch, seed_ids, np.ones(len(seed_ids), dtype="<u8"))
    is_source = pa.array(np.bincount(batch.dst, minlength=batch.n_nodes)[node_ids] == 0)
    return (
        nodes.drop_columns(["is_seed", "targets"])
        .append_column("is_source", is_source)
        .filter(masks[node_ids] == 0)
    )


def _build_links(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges from ``src`` to ``name``, representing each seed as an edge with a null ``src``."""
    return edges.selectExpr("host", "src", "dst AS name").unionByName(
        seeds.select(NODE_KEYS), allowMissingColumns=True
    )


def _group_into_batches(links: DataFrame, rows: int, *key_cols: str) -> GroupedData:
    n_batches = max(
        math.ceil(rows / BATCH_ROWS),
        4 * links.sparkSession.sparkContext.defaultParallelism,
    )
    batched = links.withColumn("batch", F.pmod(F.xxhash64(*key_cols), F.lit(n_batches)))
    return repartition_for_parallelism(batched, "batch").groupBy("batch")


def _propagate_by_batches(links: DataFrame, rows: int, needs: Needs) -> DataFrame:
    needs_all = needs is Needs.ALL

    def process_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return _propagate_in_batch(batch, needs_all)

    return _group_into_batches(links, rows, "host").applyInPandas(
        process_batch, "host string, name string, depth int"
    )


def _host_node_struct(end: str) -> Column:
    return F.struct("host", F.col(end).alias("name"))


def _propagate_from_any_parent(links: DataFrame, *per: str) -> DataFrame:
    """Traverse all large hosts as one graph of (host, name) nodes, using path doubling."""
    start_nodes = (
        links.where(F.isnull("src"))
        .select(*per, _host_node_struct("name").alias("node"))
        .distinct()
    )
    edges = links.where(F.isnotnull("src")).select(
        _host_node_struct("src").alias("src"), _host_node_struct("name").alias("dst")
    )
    return find_shortest_paths(start_nodes, edges, per).select("node.*", *per, "depth")


def _propagate_from_all_parents(links: DataFrame) -> DataFrame:
    """Mark each node once all its parents are marked, with one checkpoint per level.

    Edges into seeds are dropped first. Every other edge is then used at most once, so no level needs to check
    previously marked nodes.
    """
    parent_counts = links.groupBy(*NODE_KEYS).agg(
        F.count("*").alias("parents"), F.bool_or(F.isnull("src")).alias("is_seed")
    )
    edges = materialize_with_stats(
        skew_safe_join(
            links,
            parent_counts.where("NOT is_seed").drop("is_seed"),
            NODE_KEYS,
            "inner",
        )
    )
    seeds = (
        links.where(F.isnull("src"))
        .selectExpr(*NODE_KEYS, "0L AS parents", "0L AS hits")
        .distinct()
    )
    is_marked = F.col("hits") == F.col("parents")
    state = materialize_with_stats(seeds, n_marked=F.count("*"))
    levels = []
    while state.figures["n_marked"]:
        levels.append(
            state.frame.where(is_marked).select(
                *NODE_KEYS, F.lit(len(levels)).alias("depth")
            )
        )
        nodes, graph = broadcast_smaller_side(state, edges)
        successors = graph.join(
            nodes.where(is_marked).selectExpr("host", "name AS src"), ["host", "src"]
        )
        hit_counts = (
            successors.selectExpr(*NODE_KEYS, "parents", "1L AS hits")
            .union(state.frame.where(~is_marked))
            .groupBy(*NODE_KEYS, "parents")
            .agg(F.sum("hits").alias("hits"))
        )
        state = materialize_with_stats(hit_counts, n_marked=F.count_if(is_marked))
    return reduce(
        DataFrame.union,
        levels,
        seeds.select(*NODE_KEYS, F.lit(0).alias("depth")).limit(0),
    )


def _propagate_by_longest_path(links: DataFrame) -> DataFrame:
    """Compute ``Needs.ALL`` depths as longest path lengths. Requires a DAG in which every source is a seed."""
    edges = links.where(F.isnotnull("src")).select(
        _host_node_struct("src").alias("src"), _host_node_struct("name").alias("dst")
    )
    seeds = links.where(F.isnull("src")).select(*NODE_KEYS, F.lit(0).alias("depth"))
    return seeds.union(
        find_longest_paths(edges).where("depth > 0").select("node.*", "depth")
    )


def _propagate_by_size(
    links: DataFrame, needs: Needs, propagate_large: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    links = materialize_with_stats(links)
    if links.rows > BATCH_ROWS:
        large_hosts = materialize_with_stats(
            links.frame.groupBy("host")
            .count()
            .where(F.col("count") > BATCH_ROWS)
            .select("host")
        )
        if large_hosts.rows:
            large_links, small_links = (
                skew_safe_join(links.frame, large_hosts.join_side, "host", how)
                for how in ("semi", "anti")
            )
            return _propagate_by_batches(small_links, links.rows, needs).unionByName(
                propagate_large(large_links)
            )
    return _propagate_by_batches(links.frame, links.rows, needs)


def _resolve_node_states(
    links: DataFrame, needs: Needs
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return each node's newly ``marked`` and still ``undecided`` lanes, and the edges into undecided nodes.

    Each link has bitmasks of the lanes where it reached its node (``hit``), still may (``pending``) or never will (``missed``).
    """
    state_exprs = ("hit AS marked", "pending & ~hit AS undecided")
    if needs is Needs.ALL:
        state_exprs = (
            "hit & ~(pending | missed) AS marked",
            "pending & ~missed AS undecided",
        )
    node_masks = links.groupBy("block", "name").agg(
        *(F.bit_or(column).alias(column) for column in ("hit", "pending", "missed"))
    )
    node_states = node_masks.selectExpr("block", "name", *state_exprs).where(
        "(marked | undecided) != 0"
    )
    nodes = materialize_with_stats(
        node_states, n_marked=F.count_if(F.col("marked") != 0)
    )
    incoming = skew_safe_join(
        links.where("pending != 0"),
        _hint_join_strategy(nodes).where("undecided != 0"),
        ["block", "name"],
        "inner",
    )
    edges = incoming.selectExpr(
        "block", "src", "name AS dst", "pending & undecided AS mask"
    ).where("mask != 0")
    return nodes, materialize_with_stats(
        edges, n_copies=F.zeroifnull(F.sum(F.bit_count("mask")))
    )


def _hint_join_strategy(nodes: MaterializedFrame) -> DataFrame:
    """Add an explicit join hint. Spark estimates size from compressed files and could broadcast a large DataFrame."""
    return nodes.join_side if nodes.is_small else nodes.frame.hint("merge")


def _advance_level(
    nodes: MaterializedFrame, edges: MaterializedFrame, needs: Needs
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Advance one level, dropping edges whose source is already marked or can no longer be marked."""
    outgoing = skew_safe_join(
        edges.frame,
        _hint_join_strategy(nodes).withColumnRenamed("name", "src"),
        ["block", "src"],
    ).fillna(0)
    state_exprs = (
        "mask & marked AS hit",
        "mask & undecided AS pending",
        "mask & ~(marked | undecided) AS missed",
    )
    links = outgoing.selectExpr("block", "src", "dst AS name", *state_exprs)
    return _resolve_node_states(
        stage(links if needs is Needs.ALL else links.where("(hit | pending) != 0")),
        needs,
    )


def _is_shrinking(edge_counts: list[int]) -> bool:
    return (
        len(edge_counts) <= HALVING_LEVELS
        or 2 * edge_counts[-1] <= edge_counts[-1 - HALVING_LEVELS]
    )


def _propagate_in_lanes(
    lanes: Lanes,
    links: DataFrame,
    needs: Needs,
    join_fallback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Propagate over packed links level by level while the edge count shrinks, then process the remainder per host.

    ``join_fallback`` handles hosts whose remaining graph is still too large for one task, such as a very long chain.
    """
    state_exprs = (
        "if(src IS NULL, mask, 0) AS hit",
        "if(src IS NULL, 0, mask) AS pending",
        "0L AS missed",
    )
    nodes, edges = _resolve_node_states(
        materialize(links).selectExpr("block", "src", "name", *state_exprs), Needs.ANY
    )
    levels, edge_counts = [], []
    while True:
        frontier = nodes.frame.where("marked != 0").selectExpr(
            "block", "name", "marked AS mask"
        )
        edge_counts.append(
            edges.figures["n_copies"] if nodes.figures["n_marked"] else 0
        )
        if edge_counts[-1] <= BATCH_ROWS or not _is_shrinking(edge_counts):
            break
        levels.append(frontier.withColumn("depth", F.lit(len(levels))))
        nodes, edges = _advance_level(nodes, edges, needs)
    remaining_edges = edges.frame if edge_counts[-1] else edges.frame.limit(0)
    if edge_counts[-1] and edges.rows > BATCH_ROWS:
        remaining_edges = find_reachable_edges(
            frontier.selectExpr("name AS node"), remaining_edges
        )
    remaining_links = _build_links(
        lanes.unpack(frontier), lanes.unpack(remaining_edges)
    )
    result = _propagate_by_size(
        remaining_links,
        needs,
        lambda large_links: join_fallback(materialize(large_links)),
    )
    result = result.withColumn("depth", F.col("depth") + len(levels))
    return (
        result.unionByName(lanes.unpack(reduce(DataFrame.union, levels)))
        if levels
        else result
    )


def compute_depths_in_lanes(lanes: Lanes, edges: DataFrame) -> DataFrame:
    """Given packed DAG edges, return each ``host`` and ``name`` with its longest incoming path length as ``depth``."""
    endpoints = edges.selectExpr(
        "block", "stack(2, src, mask, 0L, dst, 0L, mask) AS (name, leaves, enters)"
    )
    sources = (
        endpoints.groupBy("block", "name")
        .agg(F.expr("bit_or(leaves) & ~bit_or(enters) AS mask"))
        .where("mask != 0")
    )
    links = edges.withColumnRenamed("dst", "name").unionByName(
        sources, allowMissingColumns=True
    )
    return _propagate_in_lanes(lanes, links, Needs.ALL, _propagate_by_longest_path)


def propagate(seeds: DataFrame, edges: DataFrame, needs: Needs) -> DataFrame:
    """Return the ``host``, ``name`` and ``depth`` of the seeds and of every node marked by propagating from them.

    Args:
        seeds: ``host`` and ``name`` of the initially marked nodes.
        edges: Distinct ``host``, ``src`` and ``dst``.
        needs: Whether a node requires any or all of its parents to be marked.
    """
    join_fallback = (
        _propagate_from_all_parents
        if needs is Needs.ALL
        else _propagate_from_any_parent
    )

    def propagate_large(links: DataFrame) -> DataFrame:
        lanes = Lanes.of(links.select("host").distinct())
        return _propagate_in_lanes(
            lanes, lanes.pack(links, "src", "name"), needs, join_fallback
        )

    return _propagate_by_size(_build_links(seeds, edges), needs, propagate_large)


def _find_unreachable_by_batches(nodes: DataFrame, links: int) -> DataFrame:
    schema = (
        nodes.drop("is_seed", "targets")
        .withColumn("is_source", F.lit(True))
        .schema.toNullable()
    )
    batches = _group_into_batches(nodes, links, "host")
    return batches.applyInArrow(
        lambda batch: _find_unreachable_in_batch(batch.drop_columns("batch")), schema
    )


def _find_unreachable_in_lanes(lanes: Lanes, nodes: DataFrame) -> DataFrame:
    """Find unreachable nodes by masking out reachable ones, so only the remainder is shuffled with a row per host.

    Depths are not needed, so the targets of seeds also start out marked, which skips the largest level. Every
    parent of an unreachable node is itself unreachable, so sources are identified from unreachable nodes alone.
    """
    start_nodes = nodes.where("is_seed").selectExpr(
        "host", "explode(array_append(nvl(targets, array()), name)) AS name"
    )
    non_seeds = nodes.where("NOT is_seed").drop("is_seed")
    links = _build_links(
        start_nodes,
        non_seeds.selectExpr("host", "name AS src", "explode(targets) AS dst"),
    )
    reached = _propagate_in_lanes(
        lanes, lanes.pack(links, "src", "name"), Needs.ANY, _propagate_from_any_parent
    )
    reached_masks = lanes.pack(reached, "name").withColumnRenamed("mask", "marked")
    joined = lanes.pack(non_seeds, "name").join(
        reached_masks.hint("merge"), ["block", "name"], "left"
    )
    unreachable_masks = joined.selectExpr(
        "block", "name", "mask & ~nvl(marked, 0) AS mask"
    ).where("mask != 0")
    unreachable = materialize(
        matching(
            non_seeds,
            materialize_with_stats(lanes.unpack(unreachable_masks).select(NODE_KEYS)),
        )
    )
    non_sources = unreachable.selectExpr(
        "host", "explode(targets) AS name", "false AS is_source"
    ).distinct()
    return (
        unreachable.drop("targets")
        .join(non_sources.hint("merge"), NODE_KEYS, "left")
        .fillna({"is_source": True})
    )


def find_unreachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes unreachable from their host's seeds. ``is_source`` flags those with no incoming edge on that host.

    Edges are stored as adjacency lists and expanded in the task that processes the node, so neither the edges nor
    the reachable nodes are shuffled per host.

    Args:
        nodes: ``host``, ``name``, an ``is_seed`` flag and the names of the node's ``targets``. Additional columns are
            passed through. A node with a null host or name matches nothing, so it is an unreachable source.
    """
    has_key = F.isnotnull("host") & F.isnotnull("name")
    link_count_expr = F.zeroifnull(F.sum(1 + F.zeroifnull(F.array_size("targets"))))
    all_nodes = materialize_with_stats(
        nodes.fillna({"is_seed": False}),
        n_links=link_count_expr,
        n_unknown=F.count_if(~has_key),
    )
    batch_nodes = all_nodes.frame.where(has_key)
    n_links = all_nodes.figures["n_links"]
    results = []
    if all_nodes.figures["n_unknown"]:
        results.append(
            all_nodes.frame.where(~has_key)
            .drop("is_seed", "targets")
            .withColumn("is_source", F.lit(True))
        )
    if n_links > BATCH_ROWS:
        host_sizes = batch_nodes.groupBy("host").agg(link_count_expr.alias("n_links"))
        large_hosts = materialize_with_stats(
            host_sizes.where(F.col("n_links") > BATCH_ROWS).select("host")
        )
        if large_hosts.rows:
            results.append(
                _find_unreachable_in_lanes(
                    Lanes.of(large_hosts.frame),
                    skew_safe_join(batch_nodes, large_hosts.join_side, "host", "semi"),
                )
            )
            batch_nodes = skew_safe_join(
                batch_nodes, large_hosts.join_side, "host", "anti"
            )
    return reduce(
        DataFrame.unionByName,
        results,
        _find_unreachable_by_batches(batch_nodes, n_links),
    )


def _replicate_traversable_edges(
    hosts: DataFrame, edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    return cross_join_hosts(edges, hosts).join(
        barriers.selectExpr("host", "name AS dst"), ["host", "dst"], "left_anti"
    )


def _mask_blocked_edges(
    lanes: Lanes, edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    barrier_masks = lanes.pack(barriers, "name").toDF("block", "dst", "barred")
    joined = skew_safe_join(lanes.everywhere(edges), barrier_masks, ["block", "dst"])
    return (
        joined.withColumn("mask", F.expr("mask & ~nvl(barred, 0)"))
        .drop("barred")
        .where("mask != 0")
    )


def propagate_with_barriers(
    seeds: DataFrame, shared_edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    """Like :func:`propagate` with ``Needs.ANY``, for hosts that share one graph but have different barriers.

    Args:
        seeds: ``host`` and ``name`` of the initially marked nodes.
        shared_edges: Distinct ``src`` and ``dst``.
        barriers: ``host`` and ``name`` of the nodes that propagation cannot enter. Read only once.
    """
    seeds = materialize(seeds.select(NODE_KEYS).distinct())
    hosts = materialize_with_stats(seeds.select("host").distinct())
    edges = materialize_with_stats(shared_edges)
    if hosts.rows * edges.rows <= BATCH_ROWS:
        return propagate(
            seeds,
            _replicate_traversable_edges(hosts.frame, edges.frame, barriers),
            Needs.ANY,
        )
    lanes = Lanes.of(hosts.frame)
    traversable = _mask_blocked_edges(lanes, edges.frame, barriers).withColumnRenamed(
        "dst", "name"
    )
    links = traversable.unionByName(lanes.pack(seeds, "name"), allowMissingColumns=True)
    return _propagate_in_lanes(lanes, links, Needs.ANY, _propagate_from_any_parent)


def find_reachable_edges_by_part(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each ``part`` (a string) of ``start_nodes``, return the edges reachable from any ``name`` in it."""
    seeds = start_nodes.selectExpr("part AS host", "name")
    reached = propagate_with_barriers(seeds, edges, barriers=seeds.limit(0))
    return skew_safe_join(
        edges, reached.selectExpr("host AS part", "name AS src"), "src", "inner"
    )


def get_traversable_edges(
    seeds: DataFrame, shared_edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    """Replicate the edges per host, and per ``part`` if the seeds have one, excluding edges into the host's barriers.

    Unless all copies fit in one batch, the graph is first pruned to the edges reachable from each part's seeds.
    """
    seeds = seeds if "part" in seeds.columns else seeds.withColumn("part", F.lit(""))
    host_parts = materialize_with_stats(seeds.select("host", "part").distinct())
    edges = materialize_with_stats(shared_edges)
    hosts = host_parts.frame.select("host").distinct()
    if host_parts.rows * edges.rows <= BATCH_ROWS:
        return skew_safe_join(
            _replicate_traversable_edges(hosts, edges.frame, barriers),
            host_parts.join_side,
            "host",
            "inner",
        )
    lanes = Lanes.of(hosts)
    return lanes.unpack(
        _mask_blocked_edges(
            lanes, find_reachable_edges_by_part(seeds, edges.frame), barriers
        )
    )


def _shard_searches(links: DataFrame) -> DataFrame:
    """Assign each ``search`` to one shard (``share``) of its host, and replicate the host's edges to all ``n_shares``."""
    search_shard = F.array(F.pmod(F.xxhash64("search"), F.col("n_shares")))
    shards = F.when(F.isnull("src"), search_shard).otherwise(
        F.expr("sequence(0L, n_shares - 1)")
    )
    return links.select(*NODE_KEYS, "src", "search", F.explode(shards).alias("share"))


def propagate_each_with_barriers(
    seeds: DataFrame, per: str, shared_edges: DataFrame, barriers: DataFrame
) -> DataFrame:
    """Like :func:`propagate_with_barriers` for each value of ``per``. Return distinct ``host``, ``per`` and ``name``.

    The values are hashed into partitions, each traversed in one search over only its reachable edges. Hosts with
    unusually many seeds are sharded across more tasks. ``per`` must be a string or integer column without nulls.
    """
    distinct_seeds = materialize_with_stats(
        seeds.select("host", per, "name").distinct(),
        n_hosts=F.approx_count_distinct("host"),
    )
    n_parts = 1 + distinct_seeds.rows // (
        SHARE_SEEDS * max(distinct_seeds.figures["n_hosts"], 1)
    )
    seeds = distinct_seeds.frame.withColumn(
        "part", F.pmod(F.hash(per), F.lit(n_parts)).cast("string")
    )
    edges = get_traversable_edges(seeds, shared_edges, barriers).withColumnRenamed(
        "dst", "name"
    )
    # Cast to string: this column is null for edges, so pandas would convert large integers to float and lose precision.
    start_nodes = seeds.select(
        *NODE_KEYS, "part", F.col(per).cast("string").alias("search")
    )
    # Treat each (part, host) pair as a separate host.
    links = edges.unionByName(start_nodes, allowMissingColumns=True)
    links = materialize(
        links.selectExpr("concat(part, ':', host) AS host", "name", "src", "search")
    )
    host_sizes = links.groupBy("host").agg(
        F.count("src").alias("n_edges"), F.count_if(F.isnull("src")).alias("n_seeds")
    )
    is_large = F.col("n_edges") > BATCH_ROWS
    hosts = materialize_with_stats(
        host_sizes.where("n_seeds > 0").withColumn(
            "n_shares", F.ceil(F.col("n_seeds") / SHARE_SEEDS)
        ),
        n_large=F.count_if(is_large),
        n_dealt=F.zeroifnull(
            F.sum(F.when(~is_large, F.expr("n_edges * n_shares + n_seeds")))
        ),
    )
    links_with_sizes = skew_safe_join(links, hosts.join_side, "host", "inner")
    batches = _group_into_batches(
        _shard_searches(links_with_sizes.where(~is_large)),
        hosts.figures["n_dealt"],
        "host",
        "share",
    )
    reached = batches.applyInPandas(
        _search_in_batch, "host string, name string, search string"
    )
    if hosts.figures["n_large"]:
        reached = reached.unionByName(
            _propagate_from_any_parent(
                materialize(links_with_sizes.where(is_large)), "search"
            ).drop("depth")
        )
    host = F.expr("substring(host, instr(host, ':') + 1) AS host")
    return reached.select(
        host, F.col("search").cast(seeds.schema[per].dataType).alias(per), "name"
    )
