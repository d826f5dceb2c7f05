"""Topological levels (waves): a node's wave is one above its successors' maximum, and nodes in a cycle share a wave.

Graphs are given as ``src`` and ``dst``. A single graph of any size is sorted with joins. With many independent graphs,
small ones are batched, and one task processes each batch in a single pass. Large subgraphs of one graph share its edges.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.components import (
    find_strongly_connected_components,
    trim_acyclic_edges,
)
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join
from pinfold.scale.lanes import Lanes
from pinfold.scale.spreading import compute_depths_in_lanes
from pinfold.scale.walks import find_longest_paths

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of edges per graph in a single task, and the approximate batch size.
BATCH_EDGES = 100_000
# A shared edge represents many per-graph edges, so trimming is worthwhile even if a pass retains this fraction.
SHARED_TRIM_THRESHOLD = 0.85


def waves(edges: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Return the ``wave`` and ``component`` (smallest member of its SCC) of each ``node`` with an edge.

    If ``counted`` is given, other nodes preserve the transitive ordering but do not add a wave.
    """
    materialized_edges = materialize_with_stats(edges.where("src != dst"))
    edges = materialized_edges.frame
    nodes = materialized_edges.frame.select(
        F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    if not materialized_edges.rows:
        return nodes.selectExpr("node", "node AS component", "0 AS wave").limit(0)
    labeled_nodes = nodes.join(
        find_strongly_connected_components(edges), "node", "left"
    )
    components = materialize(
        labeled_nodes.selectExpr("node", "coalesce(component, node) AS component")
    )
    labeled_edges = skew_safe_join(
        skew_safe_join(edges, components.toDF("src", "later"), "src"),
        components.toDF("dst", "earlier"),
        "dst",
    )
    condensed_edges = (
        labeled_edges.where("earlier != later")
        .selectExpr("earlier AS src", "later AS dst")
        .distinct()
    )
    if counted is not None:
        gains = (
            components.join(counted, "node", "left_semi")
            .selectExpr("component AS src", "1 AS gain")
            .distinct()
        )
        condensed_edges = skew_safe_join(condensed_edges, gains, "src").fillna(
            {"gain": 0}
        )
    depths = find_longest_paths(materialize(condensed_edges)).withColumnRenamed(
        "node", "component"
    )
    return skew_safe_join(components, depths, "component").selectExpr(
        "node", "component", "coalesce(depth, 0) AS wave"
    )


def _iter_postorder(successors: Mapping[Hashable, list]) -> Iterator[Hashable]:
    visited, stack = set(), [(None, iter(successors))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is not None:
            visited.add(next_node)
            stack.append((next_node, iter(successors.get(next_node, ()))))
        elif (finished := stack.pop()[0]) is not None:
            yield finished


def _compute_waves_in_batch(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute waves with Kosaraju's algorithm, which finds the components in reverse topological order."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    wave_by_node = {}
    rows = []
    for src, dst in zip(
        zip(edges["graph"], edges["src"]), zip(edges["graph"], edges["dst"])
    ):
        successors[src].append(dst)
        predecessors[dst].append(src)
    for root in reversed(list(_iter_postorder(predecessors))):
        component, members, wave = [] if root in wave_by_node else [root], {root}, 0
        for neighbor in (
            neighbor for node in component for neighbor in successors[node]
        ):
            if neighbor in wave_by_node:
                wave = max(wave, wave_by_node[neighbor] + 1)
            elif neighbor not in members:
                members.add(neighbor)
                component.append(neighbor)
        wave_by_node.update(dict.fromkeys(component, wave))
        rows += [(*node, root[1], wave) for node in component]
    return pd.DataFrame(rows, columns=["graph", "node", "component", "wave"])


def _label_nodes_per_graph(
    edges: DataFrame, label_col: str, join_fallback: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each ``graph`` and ``node`` with its wave or component. Graphs too large for a task use ``join_fallback``."""
    edges = materialize_with_stats(
        edges.where("src != dst").select("graph", "src", "dst")
    )
    small_edges, results = edges.frame, []
    if edges.rows > BATCH_EDGES:
        large_graphs = materialize_with_stats(
            edges.frame.groupBy("graph")
            .count()
            .where(F.col("count") > BATCH_EDGES)
            .select("graph")
        )
        if large_graphs.rows:
            large_edges, small_edges = (
                skew_safe_join(edges.frame, large_graphs.join_side, "graph", how)
                for how in ("semi", "anti")
            )
            endpoints = (
                F.struct("graph", F.col(endpoint).alias("node")).alias(endpoint)
                for endpoint in ("src", "dst")
            )
            results.append(
                join_fallback(large_edges.select(*endpoints)).select(
                    "node.*", label_col
                )
            )
    n_batches = max(
        math.ceil(edges.rows / BATCH_EDGES),
        small_edges.sparkSession.sparkContext.defaultParallelism,
    )
    batched = repartition_for_parallelism(
        small_edges.withColumn("batch", F.pmod(F.xxhash64("graph"), F.lit(n_batches))),
        "batch",
    )
    schema = "graph string, node string, component string, wave int"
    labeled_nodes = (
        batched.groupBy("batch")
        .applyInPandas(_compute_waves_in_batch, schema)
        .select("graph", "node", label_col)
    )
    return labeled_nodes.union(*results) if results else labeled_nodes


def compute_waves_per_graph(edges: DataFrame) -> DataFrame:
    """Return the ``wave`` of each ``node`` with an edge, within its ``graph``. All three input columns are strings."""
    return _label_nodes_per_graph(edges, "wave", waves)


def _find_components_by_joins(edges: DataFrame) -> DataFrame:
    return find_strongly_connected_components(edges).withColumn(
        "component", F.col("component.node")
    )


def _condense_cycles(edges: DataFrame, cyclic_nodes: DataFrame) -> DataFrame:
    """Replace each cyclic ``node`` in the packed edges with its ``component``, in the lanes that contain the cycle."""
    identity_masks = cyclic_nodes.groupBy("block", "node").agg(
        F.expr("~bit_or(mask) AS mask")
    )
    components = materialize_with_stats(
        cyclic_nodes.unionByName(identity_masks.withColumn("component", F.col("node")))
    ).join_side
    for endpoint in ("src", "dst"):
        joined = skew_safe_join(
            edges,
            components.toDF("block", endpoint, "component", "lanes"),
            ["block", endpoint],
        )
        remapped = joined.withColumns(
            {
                endpoint: F.coalesce("component", endpoint),
                "mask": F.expr("mask & nvl(lanes, -1)"),
            }
        )
        edges = remapped.where("mask != 0").select(edges.columns)
    return edges.where("src != dst")


def compute_nonzero_waves(members: DataFrame, shared_edges: DataFrame) -> DataFrame:
    """Return each ``graph`` and ``node`` with a nonzero ``wave`` in the subgraph induced by that graph's members.

    Intended for large, overlapping graphs. Only edges that may be part of a cycle are replicated per graph.
    """
    members = members.selectExpr("graph AS host", "node")
    lanes = Lanes.of(members.select("host").distinct())
    nodes = materialize_with_stats(lanes.pack(members, "node")).join_side
    outgoing = skew_safe_join(
        shared_edges.where("src != dst"),
        nodes.toDF("block", "src", "leaves"),
        "src",
        "inner",
    )
    joined = skew_safe_join(
        outgoing, nodes.toDF("block", "dst", "enters"), ["block", "dst"], "inner"
    )
    induced_edges = materialize(
        joined.selectExpr("block", "src", "dst", "leaves & enters AS mask").where(
            "mask != 0"
        )
    )
    cycle_candidates = lanes.unpack(
        trim_acyclic_edges(induced_edges, SHARED_TRIM_THRESHOLD)
    ).withColumnRenamed("host", "graph")
    components = _label_nodes_per_graph(
        cycle_candidates, "component", _find_components_by_joins
    ).withColumnRenamed("graph", "host")
    cyclic_nodes = materialize_with_stats(components.where("node != component"))
    condensed_edges = _condense_cycles(
        induced_edges, lanes.pack(cyclic_nodes.frame, "node", "component")
    )
    reversed_edges = materialize(
        condensed_edges.selectExpr("block", "dst AS src", "src AS dst", "mask")
    )
    depths = materialize(
        compute_depths_in_lanes(lanes, reversed_edges).where("depth > 0")
    )
    member_depths = skew_safe_join(
        depths,
        cyclic_nodes.join_side.withColumnRenamed("component", "name"),
        ["host", "name"],
        "inner",
    )
    return depths.union(member_depths.select("host", "node", "depth")).toDF(
        "graph", "node", "wave"
    )
