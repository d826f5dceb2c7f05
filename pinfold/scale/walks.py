"""Shortest and longest paths in a graph of any size, given as ``src`` and ``dst`` columns.

Traversing one edge at a time takes one job per level. These algorithms use path doubling instead,
subject to a row budget. Every loop runs to convergence, with no depth limit.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import MaterializedFrame, materialize_with_stats, stage
from pinfold.scale.joins import broadcast_smaller_side, skew_safe_join

# A stride is doubled only if the result fits either the per-edge or the total row limit.
MAX_ROWS_PER_EDGE = 8
ALWAYS_AFFORDABLE_ROWS = 200_000

# Maximum fraction of nodes that may be excluded from doubling as hubs so that the rest fit the budget.
MAX_HUB_SHARE = 0.1

AggregateFunction = Callable[[Column | str], Column]


class Stride(NamedTuple):
    """Node pairs connected by a path of at most ``reach`` edges with no intermediate hub.

    ``pairs`` has ``node``, ``dst``, the best ``length`` and an ``is_hub`` flag for ``dst``. If edges have a
    ``gain``, it also has the best total gain, which may come from a different path.
    """

    pairs: MaterializedFrame
    reach: int

    @classmethod
    def of(cls, pairs: DataFrame, reach: int) -> "Stride":
        """Materialize the pairs and build a stride from them."""
        return cls(
            materialize_with_stats(
                pairs, longest=F.max("length"), has_hubs=F.bool_or("is_hub")
            ),
            reach,
        )

    @property
    def sums(self) -> list[str]:
        """The columns summed along a path. The last one is used as the depth."""
        return [name for name in ("length", "gain") if name in self.pairs.frame.columns]

    @property
    def can_grow(self) -> bool:
        """Whether any pair's path length equals ``reach``."""
        return self.pairs.figures["longest"] == self.reach

    @property
    def is_closure(self) -> bool:
        """Whether the pairs form the transitive closure of the graph."""
        return not self.can_grow and not self.pairs.figures["has_hubs"]


def _compute_junction_costs(stride: Stride) -> DataFrame:
    """Compute the exact number of ``rows`` that self-joining the stride would produce for each join key ``dst``."""
    is_extendable = (F.col("length") == stride.reach) & ~F.col("is_hub")
    incoming = F.struct(
        "dst",
        is_extendable.cast("double").alias("arrivals"),
        F.lit(0.0).alias("departures"),
    )
    outgoing = F.struct(
        F.col("node").alias("dst"),
        F.lit(0.0).alias("arrivals"),
        F.lit(1.0).alias("departures"),
    )
    endpoints = stride.pairs.frame.select(F.inline(F.array(incoming, outgoing)))
    costs = endpoints.groupBy("dst").agg(
        (F.sum("arrivals") * F.sum("departures")).alias("rows")
    )
    return costs.where(F.col("rows") > 0).withColumn(
        "magnitude", F.floor(F.log2("rows"))
    )


def _try_double_stride(
    stride: Stride, agg_func: AggregateFunction, budget: int
) -> Stride | None:
    """Double the reach, flagging the few costliest join keys as hubs if needed. Return None if still over budget."""
    costs = _compute_junction_costs(stride)
    # There is one bucket per power of two, so this collects at most a few dozen rows.
    buckets = sorted(
        costs.groupBy("magnitude")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("nodes"))
        .collect()
    )
    cumulative_rows = accumulate(bucket.rows for bucket in buckets)
    over_budget = [
        bucket
        for bucket, total in zip(buckets, cumulative_rows)
        if stride.pairs.rows + total > budget
    ]
    if sum(bucket.nodes for bucket in over_budget) > MAX_HUB_SHARE * sum(
        bucket.nodes for bucket in buckets
    ):
        return None
    pairs = stride.pairs
    if over_budget:
        hubs = stage(
            costs.where(F.col("magnitude") >= over_budget[0].magnitude).select(
                "dst", "rows"
            )
        )
        flagged = skew_safe_join(pairs.frame, hubs, "dst").withColumn(
            "is_hub", F.col("is_hub") | F.isnotnull("rows")
        )
        pairs = materialize_with_stats(flagged.drop("rows"))
    extendable = pairs.frame.where((F.col("length") == stride.reach) & ~F.col("is_hub"))
    prefixes = extendable.select(
        F.struct("node", *stride.sums).alias("first"), F.col("dst").alias("node")
    )
    extended = skew_safe_join(prefixes, pairs.join_side, "node", "inner").selectExpr(
        "first.node",
        "dst",
        *(f"first.{name} + {name} AS {name}" for name in stride.sums),
        "is_hub",
    )
    grouped = pairs.frame.unionByName(extended).groupBy("node", "dst")
    agg_exprs = (agg_func(name).alias(name) for name in stride.sums)
    return Stride.of(
        grouped.agg(*agg_exprs, F.bool_or("is_hub").alias("is_hub")), 2 * stride.reach
    )


def growing_strides(
    edges: DataFrame, agg_func: AggregateFunction = F.min
) -> Iterator[Stride]:
    """Yield strides of reach 1, 2, 4 and so on, until doubling would add nothing or exceed the row budget.

    Long chains therefore take a logarithmic number of jobs. Strides never skip over a hub, which would
    produce a quadratic number of pairs; traversal stops there and resumes in the next iteration.
    """
    gain_cols = {"gain"} & set(edges.columns)
    stride = Stride.of(
        edges.selectExpr(
            "src AS node", "dst", "1 AS length", *gain_cols, "false AS is_hub"
        ),
        1,
    )
    budget = max(MAX_ROWS_PER_EDGE * stride.pairs.rows, ALWAYS_AFFORDABLE_ROWS)
    while stride:
        yield stride
        stride = (
            _try_double_stride(stride, agg_func, budget) if stride.can_grow else None
        )


def _traverse(
    start_nodes: DataFrame,
    edges: DataFrame,
    per: Sequence[str],
    agg_func: AggregateFunction,
    by_depth: bool = True,
) -> DataFrame:
    """Relax each node's ``best`` path until no node needs expanding (``is_due``).

    A stride covers all paths within its reach, so a path is expanded only if it used the full reach
    or ended at a hub. ``continued`` is the best path already expanded from a node. A converged
    search stays in the checkpoint where it finished and is not rewritten, unless the whole state
    is so small that filtering out converged searches would cost more than keeping them.
    """
    key_cols = [*per, "node"]
    payload_cols = [column for column in start_nodes.columns if column not in key_cols]
    order_cols = ["depth", *payload_cols] if by_depth else [*payload_cols, "depth"]
    path = F.struct(*order_cols) if payload_cols else F.col("depth")
    best_cols = ["best.*"] if payload_cols else [F.col("best").alias("depth")]
    initial_state = start_nodes.withColumn("depth", F.lit(0)).select(
        *key_cols, path.alias("best"), path.alias("continued")
    )
    state = materialize_with_stats(
        initial_state.withColumn("is_due", F.lit(True)), n_due=F.count("*")
    )
    strides = growing_strides(edges, agg_func)
    stride = None
    converged = []
    while state.figures["n_due"]:
        stride = next(strides, stride)
        reached, pairs = broadcast_smaller_side(state, stride.pairs)
        is_truncated = (F.col("length") == stride.reach) | F.col("is_hub")
        candidates = (
            skew_safe_join(
                reached.where("is_due").select(*key_cols, *best_cols),
                pairs,
                "node",
                "inner",
            )
            .withColumns(
                {"node": F.col("dst"), "depth": F.col("depth") + F.col(stride.sums[-1])}
            )
            .select(
                *key_cols,
                path.alias("best"),
                F.when(is_truncated, path).alias("cut_short"),
            )
        )
        active_state = state.frame
        if per and not state.is_small and state.figures["n_due"] < state.rows:
            active_searches = materialize_with_stats(
                state.frame.where("is_due").select(*per).distinct()
            ).join_side
            active_state = skew_safe_join(
                state.frame, active_searches, per, "left_semi"
            )
            converged.append(
                skew_safe_join(state.frame, active_searches, per, "left_anti")
            )
        merged = (
            active_state.unionByName(candidates, allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                *(
                    agg_func(column).alias(column)
                    for column in ("best", "continued", "cut_short")
                )
            )
        )
        needs_expansion = F.equal_null("cut_short", "best") & ~F.equal_null(
            "continued", "best"
        )
        expanded_path = F.when(needs_expansion, F.col("best")).otherwise(
            F.col("continued")
        )
        next_state = merged.select(
            *key_cols,
            "best",
            expanded_path.alias("continued"),
            needs_expansion.alias("is_due"),
        )
        state = materialize_with_stats(next_state, n_due=F.count_if("is_due"))
    return reduce(DataFrame.unionByName, converged, state.frame).select(
        *key_cols, *best_cols
    )


def find_shortest_paths(
    start_nodes: DataFrame, edges: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return every reachable ``node`` with its shortest path length as ``depth`` (0 for a start node).

    Args:
        start_nodes: A ``node`` column, unique within ``per``. Additional columns are propagated; ties
            between equally short paths are broken by the smallest value.
        edges: The graph's edge list.
        per: Columns of ``start_nodes`` that identify independent searches.
    """
    return _traverse(start_nodes, edges, per, F.min)


def find_reachable_edges(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges reachable from any ``node`` in ``start_nodes``."""
    reached = find_shortest_paths(start_nodes.select("node").distinct(), edges)
    return skew_safe_join(edges, reached.selectExpr("node AS src"), "src", "left_semi")


def propagate_min_labels(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every reachable ``node`` with the minimum ``label`` of the start nodes that reach it.

    Only the current minimum is propagated, so each node has one row regardless of how many start nodes reach it.
    """
    min_labels = start_nodes.groupBy("node").agg(F.min("label").alias("label"))
    return _traverse(min_labels, edges, (), F.min, by_depth=False).select(
        "node", "label"
    )


def find_longest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a DAG with the length of the longest path ending there as ``depth``.

    If the edges have a ``gain`` weight, which must be non-negative, the depth is the maximum total gain instead.
    """
    return _traverse(
        edges.select(F.col("src").alias("node")).distinct(), edges, (), F.max
    )
