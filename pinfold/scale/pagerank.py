"""PageRank over distinct ``src`` and ``dst`` edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import broadcast_smaller_side, skew_safe_join


def _compute_uniform_shares(layer_masses: list[float], iterations: int) -> list[float]:
    """Compute the uniform share added to every node in each iteration so that the scores sum to 1."""
    shares: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            share * mass for share, mass in zip(reversed(shares), layer_masses[1:])
        )
        shares.append((1 - propagated_mass) / layer_masses[0])
    return shares


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s ``score`` after the given number of iterations, starting from a uniform distribution.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. Each iteration therefore
    propagates scores one hop and adds a uniform share to every node, so the result is a weighted sum of
    layers, where layer k is a unit mass on every node propagated k hops. The layers shrink quickly in a
    nearly acyclic graph, making this much cheaper than updating every node's score in every iteration.
    """
    edge_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("fraction"))
    weighted_edges = materialize_with_stats(
        skew_safe_join(edges, edge_weights, "src", "inner").withColumnRenamed(
            "src", "node"
        )
    )
    nodes = weighted_edges.frame.select(
        F.explode(F.array("node", "dst")).alias("node")
    ).distinct()
    layers = [
        materialize_with_stats(
            nodes.selectExpr("node", "0 AS moves", "1D AS mass"), mass=F.sum("mass")
        )
    ]
    if not layers[0].rows:
        return nodes.withColumn("score", F.lit(0.0))
    while len(layers) <= iterations and layers[-1].rows:
        next_layer = (
            skew_safe_join(
                *broadcast_smaller_side(layers[-1], weighted_edges), "node", "inner"
            )
            .groupBy(F.col("dst").alias("node"), F.expr("moves + 1 AS moves"))
            .agg(F.expr("sum(mass * fraction) AS mass"))
        )
        layers.append(materialize_with_stats(next_layer, mass=F.sum("mass")))
    shares = _compute_uniform_shares(
        [layer.figures["mass"] or 0.0 for layer in layers], iterations
    )
    layer_weight = F.get(F.lit(shares[::-1]), "moves")
    all_layers = reduce(DataFrame.unionByName, (layer.frame for layer in layers))
    return all_layers.groupBy("node").agg(
        F.sum(layer_weight * F.col("mass")).alias("score")
    )
