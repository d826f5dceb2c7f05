"""Skew-safe running totals, ranks, lags and as-of joins.

A window partitioned by key sends all of a key's rows to one task. This module instead range-partitions
rows evenly by (key, order) and scans each partition independently. When a group spans partitions,
its aggregates are carried forward from the preceding ones.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize_with_stats

SortOrder = Sequence[Column | str]


class MergeableAggregate(NamedTuple):
    """An aggregate over ``value`` whose partial results can be merged."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the maximum non-null value."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the minimum non-null value."""
    return MergeableAggregate(value, F.min, F.least)


def _preceding_rows_window(partition_cols: SortOrder, order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, MergeableAggregate],
) -> DataFrame:
    """Add a ``_carry_<name>`` column per aggregate, computed over the group's rows in preceding partitions.

    Only the last group in a partition can continue into another, so both broadcasts contain at most
    two rows per partition, regardless of data size.
    """
    keyed_df = partitioned_df.withColumn("_group", F.struct("_whole", *keys))
    boundary_groups = (
        keyed_df.groupBy("_slice").agg(F.max("_group").alias("_group")).select("_group")
    )
    preceding_window = _preceding_rows_window(["_group"], ["_slice"])
    carry_df = (
        keyed_df.join(F.broadcast(boundary_groups), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(*(agg.fold(agg.value).alias(name) for name, agg in aggregates.items()))
        .select(
            "_group",
            "_slice",
            *(
                agg.fold(F.col(name)).over(preceding_window).alias(f"_carry_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    return keyed_df.join(F.broadcast(carry_df), ["_group", "_slice"], "left")


def with_running_aggregates(
    frame: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over rows with the same keys that precede the current row in ``order``."""
    range_partitioned_df = frame.repartitionByRange(*keys, *order)
    materialized = materialize_with_stats(
        range_partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_whole": F.lit(True)}
        ),
        last_slice=F.max("_slice"),
    )
    if materialized.figures["last_slice"]:
        rows_with_carry = _with_carry(materialized.frame, keys, aggregates)
    else:
        rows_with_carry = materialized.frame.withColumns(
            {f"_carry_{name}": F.lit(None) for name in aggregates}
        )
    preceding_window = _preceding_rows_window(["_slice", *keys], order)
    return rows_with_carry.select(
        *frame.columns,
        *(
            agg.merge(
                F.col(f"_carry_{name}"), agg.fold(agg.value).over(preceding_window)
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def with_row_number(
    frame: DataFrame, order: SortOrder, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number sorted by ``order``, per group of ``keys`` or globally if there are none."""
    counted_df = with_running_aggregates(
        frame, keys, order, **{output_col: total(F.lit(1))}
    )
    return counted_df.withColumn(output_col, F.col(output_col) + 1)


def with_as_of_aggregates(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    condition: tuple[str, str, str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """For each row, add aggregates over the events that share its keys and satisfy the as-of ``condition``.

    ``condition`` is (event column, comparison operator, row column), such as
    ``("started_at", ">=", "requested_at")``; neither column may be null. Rows and events are
    unioned and scanned in sort order, so the cost scales with the sum of their sizes rather than the product.
    """
    event_col, comparison, row_col = condition
    sort_direction = {"<": F.asc, "<=": F.asc, ">": F.desc, ">=": F.desc}[comparison]
    tiebreak_direction = F.desc if comparison.endswith("=") else F.asc
    event_rows = events.select(
        *keys,
        F.col(event_col).alias("_position"),
        F.lit(True).alias("_is_event"),
        *(agg.value.alias(f"_event_{name}") for name, agg in aggregates.items()),
    )
    query_rows = rows.withColumns(
        {"_position": F.col(row_col), "_is_event": F.lit(False)}
    )
    timeline = query_rows.unionByName(event_rows, allowMissingColumns=True)
    # The hash tiebreaker lets rows with the same key and position be split across partitions.
    aggregated_df = with_running_aggregates(
        timeline.withColumn("_tiebreak", F.xxhash64("*")),
        keys,
        [sort_direction("_position"), tiebreak_direction("_is_event"), "_tiebreak"],
        **{
            name: agg._replace(value=F.col(f"_event_{name}"))
            for name, agg in aggregates.items()
        },
    )
    return aggregated_df.where(~F.col("_is_event")).select(*rows.columns, *aggregates)
