"""Measure what each filter removes under every filter ordering, in a single pass over the documents.

Documents are aggregated into counts per group (``part``) and set of failed filters. An ordering is a path through
the subset lattice of applied filters, and what a step removes depends only on its edge, so a small number of edges
covers all orderings. The number of orderings that use an edge is the number of paths to its source times the number
of paths from its target, which gives the edge's weight in its filter's Shapley value.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.tasks import store
from pinfold.scale.joins import skew_safe_join

# Ten filters produce 5,120 edges, and weighted counts for 10^12 documents still fit in a long.
MAX_FILTERS = 10
PATHS_SCHEMA = pa.schema(
    {
        "filter_order": pa.string(),
        "step": pa.int32(),
        "applied": pa.int32(),
        "filter": pa.string(),
    }
)


def count_orders(n_filters: int) -> tuple[list[int], list[int]]:
    """Count the paths from the empty set to each filter subset (a bitmask), and from each subset to the full set."""
    masks = range(1 << n_filters)
    bits = [1 << index for index in range(n_filters)]
    paths_to = [1] * len(masks)
    paths_from = [1] * len(masks)
    for mask in masks[1:]:
        paths_to[mask] = sum(paths_to[mask ^ bit] for bit in bits if mask & bit)
    for mask in reversed(masks[:-1]):
        paths_from[mask] = sum(paths_from[mask | bit] for bit in bits if not mask & bit)
    return paths_to, paths_from


@dataclass(frozen=True)
class FilterAudit:
    """Document counts per ``part`` and lattice edge, where an edge runs one ``filter`` after the ``applied`` set.

    Each row of ``edges`` counts the documents ``kept`` after the edge, ``removed`` by it and ``redundant`` (failing
    its filter but already removed), along with the filter's ``unique_fails``. It also has one column per loss, and
    ``shapley``: the filter's removals summed over all orderings.
    """

    filters: Sequence[str]
    edges: DataFrame

    def shares(self) -> DataFrame:
        """Return ``fails``, ``unique_fails`` and the mean removals over all orderings per ``part`` and ``filter``.

        A group's ``share`` values sum to the number of documents removed from it.
        """
        n_orders = count_orders(len(self.filters))[0][-1]
        first_steps = self.edges.where("applied = 0")
        return first_steps.selectExpr(
            "part",
            "filter",
            "removed AS fails",
            "unique_fails",
            f"shapley / {n_orders} AS share",
        )

    def steps(self, orders: Iterable[Sequence[str]], separator: str = "") -> DataFrame:
        """Return edge counts per ``part``, ``filter_order`` and 1-based ``step``. An ordering may omit filters."""
        rows = []
        for order in orders:
            if len(set(order) & set(self.filters)) < len(order):
                raise ValueError(f"{order} is not an order of {self.filters}")
            applied = accumulate(
                (1 << self.filters.index(name) for name in order), initial=0
            )
            rows += [
                (separator.join(order), step, *edge)
                for step, edge in enumerate(zip(applied, order), 1)
            ]
        paths = self.edges.sparkSession.createDataFrame(
            pa.table(list(zip(*rows)) or [[]] * len(PATHS_SCHEMA), schema=PATHS_SCHEMA)
        )
        count_columns = self.edges.drop("part", "applied", "filter").columns
        return self.edges.join(F.broadcast(paths), ["applied", "filter"]).select(
            "part", "filter_order", "step", "filter", *count_columns
        )


def _lattice_edges(n_filters: int) -> Column:
    paths_to, paths_from = count_orders(n_filters)
    edges = (
        f"struct({mask} AS applied, {index} AS number, {paths_to[mask] * paths_from[mask | 1 << index]}L AS n_orders)"
        for mask in range(1 << n_filters)
        for index in range(n_filters)
        if not mask >> index & 1
    )
    return F.expr(f"inline(array({', '.join(edges)}))")


def audit_filters(
    documents: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters, grouping by ``part``. ``fails`` maps each filter name to its failure condition.

    Each entry in ``losses`` adds a named count of the removed rows that match a condition, such as having a good
    label. Null conditions are treated as false, and a null ``part`` forms its own group. Duplicate rows are each
    counted, only the referenced columns are read, and empty input produces no groups.
    """
    if not 0 < len(fails) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    losses = losses or {}
    failure_mask = sum(
        F.when(condition, 1 << index).otherwise(0)
        for index, condition in enumerate(fails.values())
    )
    failure_counts = documents.groupBy(
        part.alias("part"), failure_mask.alias("failed")
    ).agg(
        F.count("*").alias("n"),
        *(F.count_if(condition).alias(name) for name, condition in losses.items()),
    )

    def sum_if(condition: Column, name: str, value_col: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(value_col)).otherwise(0)).alias(name)

    passes_previous = F.expr("failed & applied = 0")
    fails_current = F.expr("getbit(failed, number) = 1")
    edges = (
        failure_counts.select("*", _lattice_edges(len(fails)))
        .groupBy(
            "part",
            "applied",
            F.lit(list(fails))[F.col("number")].alias("filter"),
            "n_orders",
        )
        .agg(
            sum_if(passes_previous & ~fails_current, "kept"),
            sum_if(passes_previous & fails_current, "removed"),
            sum_if(~passes_previous & fails_current, "redundant"),
            sum_if(F.expr("failed = shiftleft(1, number)"), "unique_fails"),
            *(
                sum_if(passes_previous & fails_current, name, value_col=name)
                for name in losses
            ),
        )
    )
    shapley = F.expr("sum(n_orders * removed) OVER (PARTITION BY part, filter)")
    return FilterAudit(
        list(fails), edges.withColumn("shapley", shapley).drop("n_orders")
    )


def flag_exact_duplicates(
    documents: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``doc_id``, the given columns and ``is_copy``, which is true if a smaller id has the same text.

    Each text is read once in full, and only its digest is shuffled. Null text is treated as empty. A row with a
    null id is neither a duplicate nor an original, and rows with the same id are not duplicates of each other.
    """
    digest = F.unhex(
        F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    ).alias("_digest")
    hashed_docs = store(
        documents.select(
            "doc_id", *(column.alias(name) for name, column in columns.items()), digest
        )
    )
    id_ranges = hashed_docs.groupBy("_digest").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")
    )
    is_duplicate = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False)).alias(
        "is_copy"
    )
    return skew_safe_join(
        hashed_docs, id_ranges.where("_first < _last"), "_digest"
    ).select("doc_id", *columns, is_duplicate)
