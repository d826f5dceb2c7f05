"""Package install and removal orders, which stay open until a host inventory dump confirms them.

An order has ``host``, ``name``, ``kind``, the ``wanted`` version of an install, ``ordered_at`` and, if it came
from the queue, the request's ``seq``.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators.common import first_match, latest
from pinfold.operators.inventories import DUMP_KEY, parse_dump_entries
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import cross_join_hosts, skew_safe_join
from pinfold.scale.ordering import (
    with_as_of_aggregates,
    min_aggregate,
    with_running_aggregates,
)

ORDER_SCHEMA = "host string, name string, seq bigint, kind string, wanted string, ordered_at timestamp"
ORDER_KEY = ["host", "name"]


def queued_orders(
    requests: DataFrame, built_versions: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Create an order per host from each name's latest install or remove request, ignoring installs of unbuilt packages."""
    order_requests = requests.where(
        F.col("kind").isin("install", "remove")
    ).withColumnRenamed("argument", "name")
    latest_per_kind = latest(
        order_requests, ["name", "kind"], ["seq"], ["requested_at"]
    ).join(built_versions, "name", "left")
    eligible_requests = latest_per_kind.where("kind = 'remove' OR version IS NOT NULL")
    latest_orders = latest(
        eligible_requests, ["name"], ["seq"], ["kind", "version", "requested_at"]
    ).selectExpr(
        "name",
        "seq",
        "kind",
        "if(kind = 'install', version, NULL) AS wanted",
        "requested_at AS ordered_at",
    )
    return cross_join_hosts(latest_orders, hosts)


def orders_from_changes(changes: DataFrame, now: datetime) -> DataFrame:
    """Convert (``host``, ``name``, ``version``) rows to orders. A null ``version`` means a removal."""
    kind = F.expr("if(version IS NULL, 'remove', 'install') AS kind")
    null_seq = F.lit(None).cast("long").alias("seq")
    return changes.select(
        *ORDER_KEY,
        null_seq,
        kind,
        F.col("version").alias("wanted"),
        F.lit(now).alias("ordered_at"),
    )


def merge_latest_orders(stored: DataFrame, queued: DataFrame) -> DataFrame:
    """Keep the latest order per host and name, by ``seq`` if both came from the queue and by ``ordered_at`` otherwise."""
    old, new = (
        orders.select(*ORDER_KEY, F.struct("*").alias(side))
        for orders, side in ((stored, "old"), (queued, "new"))
    )
    should_keep_old = (
        "new IS NULL OR coalesce(old.seq > new.seq, old.ordered_at > new.ordered_at)"
    )
    return (
        old.join(new, ORDER_KEY, "full")
        .selectExpr(f"if({should_keep_old}, old, new) AS standing")
        .select("standing.*")
    )


def unconfirmed_orders(queued: DataFrame, closed: DataFrame) -> DataFrame:
    """Return the queued orders that are newer than the last confirmed order for their host and name."""
    last_closed = closed.selectExpr(
        *ORDER_KEY, "seq AS closed_seq", "ordered_at AS closed_at"
    )
    is_new = "coalesce(seq > closed_seq, ordered_at > closed_at, true)"
    return (
        queued.join(last_closed, ORDER_KEY, "left").where(is_new).select(queued.columns)
    )


def with_order_status(orders: DataFrame, dump_lines: DataFrame) -> DataFrame:
    """Add each order's ``status`` and ``confirmed_at``, the capture time of the first dump that satisfies it.

    An order is ``unreported`` if there has been no dump since it was placed, ``open`` if no dump satisfies it,
    ``undone`` if the latest dump no longer does, and otherwise ``confirmed``.

    Joining orders to all of their host's dumps is unnecessary: a package can first be missing only in the
    earliest dump at or after the order, or in a dump that directly follows one containing it.
    """
    orders = materialize(orders)
    dump_lines = skew_safe_join(
        dump_lines,
        materialize_with_stats(orders.select("host").distinct()).join_side,
        "host",
        "left_semi",
    )
    min_captured_at = min_aggregate(F.col("captured_at"))
    dumps = materialize_with_stats(
        with_running_aggregates(
            dump_lines.select(DUMP_KEY).distinct(),
            ["host"],
            [F.desc("captured_at")],
            next_at=min_captured_at,
        )
    )
    orders_with_first_dump = materialize(
        with_as_of_aggregates(
            orders,
            dumps.frame,
            ["host"],
            ("captured_at", ">=", "ordered_at"),
            first_at=min_captured_at,
        )
    )
    installed = (
        skew_safe_join(
            parse_dump_entries(
                skew_safe_join(dump_lines, dumps.join_side, DUMP_KEY, "inner")
            ),
            orders_with_first_dump,
            ORDER_KEY,
            "inner",
        )
        .where("captured_at >= first_at")
        .groupBy(*ORDER_KEY, "captured_at", "next_at")
        .agg((F.max("version") == F.max("wanted")).alias("is_wanted"))
    )
    observations = installed.selectExpr(
        *ORDER_KEY,
        "stack(2, captured_at, true, is_wanted, next_at, false, false) AS (seen_at, is_held, is_wanted)",
    ).union(orders_with_first_dump.selectExpr(*ORDER_KEY, "first_at", "false", "false"))
    state_per_dump = observations.groupBy(*ORDER_KEY, "seen_at").agg(
        *(F.max(flag).alias(flag) for flag in ("is_held", "is_wanted"))
    )
    state_timestamps = state_per_dump.groupBy(*ORDER_KEY).agg(
        F.expr("min(seen_at) FILTER (WHERE is_wanted) AS first_wanted"),
        F.expr("max(seen_at) FILTER (WHERE is_wanted) AS last_wanted"),
        F.expr("min(seen_at) FILTER (WHERE NOT is_held) AS first_missing"),
        F.expr("max(seen_at) FILTER (WHERE is_held) AS last_held"),
    )
    latest_dumps = dumps.frame.where(F.isnull("next_at")).selectExpr(
        "host", "captured_at AS newest_at"
    )
    enriched_orders = skew_safe_join(
        orders_with_first_dump.join(state_timestamps, ORDER_KEY), latest_dumps, "host"
    ).withColumn(
        "confirmed_at", F.expr("if(kind = 'install', first_wanted, first_missing)")
    )
    status = first_match(
        "confirmed",
        unreported=F.isnull("first_at"),
        open=F.isnull("confirmed_at"),
        undone=F.expr(
            "if(kind = 'install', last_wanted < newest_at, last_held = newest_at)"
        ),
    )
    return enriched_orders.select(
        *orders.columns, "confirmed_at", status.alias("status")
    )
