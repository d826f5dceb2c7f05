"""Strongly connected components over ``src`` and ``dst`` edges, and undirected connected components."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize, materialize_with_stats, stage
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.walks import growing_strides

# Trimming continues while each pass retains at most this fraction of the edges.
TRIM_THRESHOLD = 0.6


def trim_acyclic_edges(
    edges: DataFrame, threshold: float = TRIM_THRESHOLD
) -> DataFrame:
    """Remove edges that cannot be on a cycle because they have no predecessor or no successor."""
    current = materialize_with_stats(edges)
    while True:
        nodes_with_incoming = current.frame.select(F.col("dst").alias("src")).distinct()
        nodes_with_outgoing = current.frame.select(F.col("src").alias("dst")).distinct()
        trimmed = materialize_with_stats(
            skew_safe_join(
                skew_safe_join(current.frame, nodes_with_incoming, "src", "left_semi"),
                nodes_with_outgoing,
                "dst",
                "left_semi",
            )
        )
        if not 0 < trimmed.rows <= threshold * current.rows:
            return trimmed.frame
        current = trimmed


def _label_components_from_closure(closure: DataFrame) -> DataFrame:
    """Label nodes from a full transitive closure, in which a node on a cycle also reaches itself."""
    mutually_reachable = closure.join(
        closure.selectExpr("dst AS src", "src AS dst"), ["src", "dst"], "left_semi"
    )
    return mutually_reachable.groupBy(F.col("src").alias("node")).agg(
        F.min("dst").alias("label")
    )


def _assign_colours(edges: DataFrame) -> DataFrame:
    """Colour each node with its minimum ancestor (``above``) and minimum descendant (``below``).

    Nodes are ordered by hash, so a chain splits near its middle regardless of node names.
    """
    bidirectional_edges = edges.selectExpr(
        "src AS node", "dst", "true AS downward"
    ).unionByName(edges.selectExpr("dst AS node", "src AS dst", "false AS downward"))
    endpoints = bidirectional_edges.select(
        F.explode(F.array("node", "dst")).alias("node"), "downward"
    ).distinct()
    initial_colour = F.struct(
        F.xxhash64("node").alias("rank"), F.col("node").alias("pivot")
    )
    state = materialize(
        endpoints.withColumns({"colour": initial_colour, "changed": F.lit(True)})
    )
    while True:
        messages = skew_safe_join(
            state.where("changed"), bidirectional_edges, ["node", "downward"], "inner"
        )
        merged = (
            state.selectExpr("node", "downward", "colour", "colour AS before")
            .unionByName(
                messages.selectExpr("dst AS node", "downward", "colour"),
                allowMissingColumns=True,
            )
            .groupBy("node", "downward")
            .agg(
                F.min("colour").alias("colour"),
                (F.min("colour") < F.min("before")).alias("changed"),
            )
        )
        next_state = materialize_with_stats(merged, n_changed=F.count_if("changed"))
        state = next_state.frame
        if not next_state.figures["n_changed"]:
            return state.groupBy("node").agg(
                F.max(F.when(F.col("downward"), F.col("colour.pivot"))).alias("above"),
                F.max(F.when(~F.col("downward"), F.col("colour.pivot"))).alias("below"),
            )


def _split_by_colour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return labels for the pivots' components and the remaining edges that may still be on a cycle."""
    colours = materialize(_assign_colours(edges))
    labelled_nodes = colours.where("above = below").selectExpr("node", "above AS label")
    unlabelled_nodes = colours.where("above != below")
    candidate_edges = skew_safe_join(
        edges, unlabelled_nodes.withColumnRenamed("node", "src"), "src", "inner"
    )
    same_colour_edges = skew_safe_join(
        candidate_edges,
        unlabelled_nodes.withColumnRenamed("node", "dst"),
        ["dst", "above", "below"],
        "left_semi",
    )
    return labelled_nodes, same_colour_edges.select("src", "dst")


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in a multi-node component, with its ``component`` (smallest member) and ``size``.

    After trimming, the transitive closure is usually small and yields the components directly. Otherwise,
    forward-backward colouring (Orzan, 2004) splits the graph and the process repeats on the subgraphs.
    """
    remaining_edges = edges.where("src != dst").select("src", "dst")
    label_dfs = []
    while True:
        *_, stride = growing_strides(trim_acyclic_edges(remaining_edges))
        reachable_pairs = stride.pairs.frame.selectExpr("node AS src", "dst")
        if stride.is_closure:
            label_dfs.append(_label_components_from_closure(reachable_pairs))
            break
        labelled_nodes, unresolved_edges = _split_by_colour(
            reachable_pairs.where("src != dst")
        )
        label_dfs.append(labelled_nodes)
        remaining_edges = stage(
            remaining_edges.join(unresolved_edges, ["src", "dst"], "left_semi")
        )
    node_labels = stage(reduce(DataFrame.unionByName, label_dfs))
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_join(
        node_labels, components.where("size > 1"), "label", "inner"
    ).drop("label")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return the minimum (``least``) and flag star leaves (``is_leaf``)."""
    neighbours = edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
    )
    return (
        neighbours.groupBy("node")
        .agg(
            F.min("other").alias("least"),
            (F.min("other") == F.max("other")).alias("is_leaf"),
        )
        .where("least < node")
    )


def find_connected_components(
    links: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root`` (smallest member), given links from ``a`` to ``b``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), storing each with ``materialize_fn``. The number
    of steps is logarithmic in the component size, and adjacency lists are never collected.
    """
    edges = materialize_fn(
        links.where("a != b").selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        nodes = materialize_fn(_find_min_neighbours(edges))
        if nodes.where("NOT is_leaf").isEmpty():
            return nodes.selectExpr("node", "least AS root")
        large_star_edges = skew_safe_join(
            edges, nodes.selectExpr("node AS low", "least"), "low"
        )
        large_star_edges = large_star_edges.selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        min_neighbours = large_star_edges.groupBy("high").agg(
            F.min("low").alias("least")
        )
        small_star_edges = skew_safe_join(
            large_star_edges, min_neighbours, "high", "inner"
        ).selectExpr("if(low = least, high, low) AS high", "least AS low")
        edges = materialize_fn(small_star_edges.distinct())
