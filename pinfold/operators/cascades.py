"""Apply installs and cascading removals in order, for connected components too large for a single task.

Each install opens an *install interval* for its package on a host, which lasts until the next install unless a removal
closes it first. The problem thus reduces to finding which removal, if any, ends each interval. That is the earliest of

- a removal request for the package itself (``target``),
- the first removal of one of its requirements during the interval (``dependent``), and
- the first time its last dependent is removed, if it was never explicitly installed (``orphan``).

All removals propagate together, one dependency edge per iteration, until the intervals converge. Each iteration is one
scan over balanced partitions plus a few joins, so neither a widely required library nor a frequently reinstalled
package is concentrated in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.operators.common import first_match
from pinfold.scale.checkpoints import materialize_with_stats, stage
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import (
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    total,
)
from pinfold.scale.spreading import NODE_KEYS

ALWAYS, NEVER = -(2**63), 2**63 - 1
REMOVAL_REASONS = ["target", "dependent", "orphan"]
TARGET, DEPENDENT, ORPHAN = range(len(REMOVAL_REASONS))
INTERVAL_KEY = [*NODE_KEYS, "since"]


def _interval_end(seq: str, reason: int, depth: Column | int = 0) -> Column:
    """Build a candidate interval end; the minimum applies. ``depth`` from the target stops a cycle causing its own removal."""
    return F.struct(
        F.col(seq).alias("seq"),
        F.lit(reason).alias("reason"),
        F.lit(depth).alias("depth"),
    )


def _install_intervals(rows: DataFrame) -> DataFrame:
    """Return each install interval, from ``since`` to ``until``, with any directly requested removal as ``asked``."""
    is_install = F.isnotnull("version")
    seq = F.col("seq")
    lookahead_aggs = {
        "next_install": min_aggregate(F.when(is_install, seq)),
        "next_removal": min_aggregate(F.when(~is_install, seq)),
    }
    until = F.coalesce("next_install", F.lit(NEVER))
    requested_end = F.when(
        F.col("next_removal") < until, _interval_end("next_removal", TARGET)
    )
    return (
        with_running_aggregates(rows, NODE_KEYS, [F.desc("seq")], **lookahead_aggs)
        .where(is_install)
        .select(
            *NODE_KEYS,
            "requires",
            seq.alias("since"),
            until.alias("until"),
            requested_end.alias("asked"),
        )
    )


def _timelines(stays: DataFrame) -> DataFrame:
    """Return the start and end events of each package's dependents (``user``), with the subsequent ``n_users`` and ``next_loss``."""
    dependencies = stays.selectExpr(
        "host", "explode(requires) AS name", "name AS user", "since", "until", "end"
    )
    start_event = "struct(since AS seq, true AS comes, false AS is_taken)"
    end_event = "struct(coalesce(end.seq, until) AS seq, false AS comes, end IS NOT NULL AS is_taken)"
    removals = stays.where(F.col("end.reason") != ORPHAN).select(
        *NODE_KEYS,
        "end.seq",
        _interval_end("end.seq", DEPENDENT, F.col("end.depth") + 1).alias("loss"),
    )
    events = dependencies.selectExpr(
        *NODE_KEYS, "user", f"inline(array({start_event}, {end_event}))"
    )
    events = events.unionByName(removals, allowMissingColumns=True)
    lookahead_aggs = {
        "n_users": total(F.expr("int(NOT comes) - int(comes)")),
        "next_loss": min_aggregate(F.col("loss")),
    }
    return with_running_aggregates(
        events, NODE_KEYS, [F.desc("seq"), "user"], **lookahead_aggs
    )


def _with_implied_ends(stays: DataFrame, loose: DataFrame) -> DataFrame:
    """Add each interval's ``implied`` end, derived from the current ends of the other intervals."""
    timelines = _timelines(stays)
    broken_dependents = (
        timelines.where("comes AND next_loss IS NOT NULL")
        .groupBy("host", F.col("user").alias("name"), F.col("seq").alias("since"))
        .agg(F.min("next_loss").alias("loss"))
    )
    # A removed package can only be reinstalled explicitly, so only its first removal can be as an orphan.
    unused = timelines.where("is_taken AND n_users = 0").selectExpr(
        *NODE_KEYS, "seq AS unused_at"
    )
    removed = stays.where("end IS NOT NULL").selectExpr(
        *NODE_KEYS, "end.seq AS loose_until"
    )
    orphaned = (
        unused.unionByName(removed, allowMissingColumns=True)
        .unionByName(loose, allowMissingColumns=True)
        .groupBy(*NODE_KEYS)
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("unused_at", "loose_until", "is_loose")
            )
        )
        .where("is_loose AND unused_at <= loose_until")
    )
    implied_end = F.least(
        "asked",
        F.when(F.col("loss.seq") < F.col("until"), F.col("loss")),
        F.when(
            F.col("unused_at").between(F.col("since"), F.col("until")),
            _interval_end("unused_at", ORPHAN),
        ),
    )
    return skew_safe_join(
        stays.join(broken_dependents, INTERVAL_KEY, "left"), orphaned, NODE_KEYS
    ).select(*stays.columns, implied_end.alias("implied"))


def _resolve_interval_ends(stays: DataFrame, loose: DataFrame) -> DataFrame:
    """Iterate to a fixed point to add each interval's ``end``, which is null if no removal closes it.

    Ends usually only move earlier. An end can also be invalidated, for example when a requirement turns out to have been
    removed before the interval began. It may already have propagated around a cycle, so its removal restarts from the target.
    """
    stays = stage(stays.withColumn("end", F.col("asked")))
    is_invalidated = F.expr("end IS NOT NULL AND (implied IS NULL OR implied > end)")
    counts = {
        "n_moved": F.expr("count_if(NOT implied <=> end)"),
        "n_unfounded": F.count_if(is_invalidated),
    }
    while True:
        iteration = materialize_with_stats(
            _with_implied_ends(stays, loose), keep=stage, **counts
        )
        if not iteration.figures["n_moved"]:
            return stays
        candidates = iteration.frame.withColumn("seq", F.col("implied.seq"))
        should_reset = is_invalidated
        if iteration.figures["n_unfounded"]:
            removals_to_reset = (
                iteration.frame.where(is_invalidated)
                .selectExpr("host", "end.seq", "true AS is_doubted")
                .distinct()
            )
            candidates = skew_safe_join(candidates, removals_to_reset, ["host", "seq"])
            should_reset = is_invalidated | F.col("is_doubted")
        end = F.when(should_reset, F.col("asked")).otherwise(F.col("implied"))
        stays = candidates.withColumn("end", end).select(stays.columns)


def compute_changes_with_joins(rows: DataFrame) -> DataFrame:
    """Return every change as ``host``, ``seq``, ``name``, ``action``, ``version`` and ``is_explicit``.

    An input row with a null ``seq`` is initially installed on its host, and one with a null ``version`` is a removal. Any
    other row is an install, optionally ``forced``. ``requires`` lists the package's requirements among these rows, and
    ``kept_from`` is the seq from which a dependent outside these rows keeps it from being orphaned.
    """
    orphanable_until = F.coalesce("kept_from", F.lit(NEVER)).alias("loose_until")
    orphan_candidates = rows.where("seq IS NULL AND is_explicit IS NOT TRUE").select(
        *NODE_KEYS, orphanable_until
    )
    rows = rows.withColumn("seq", F.coalesce("seq", F.lit(ALWAYS)))
    closed_intervals = _resolve_interval_ends(
        _install_intervals(rows),
        stage(orphan_candidates.withColumn("is_loose", F.lit(True))),
    ).where("end IS NOT NULL")
    removals = closed_intervals.select(
        *NODE_KEYS,
        "end.seq",
        F.lit(REMOVAL_REASONS)[F.col("end.reason")].alias("reason"),
    )

    events = rows.where("version IS NOT NULL").select(
        *NODE_KEYS, "seq", "version", "forced", "is_explicit"
    )
    origin = F.struct("seq", F.expr("version IS NULL OR is_explicit AS is_explicit"))
    lookback_aggs = {
        "before": max_aggregate(F.struct("seq", "version")),
        "origin": max_aggregate(
            F.when((F.col("seq") == ALWAYS) | F.isnull("version"), origin)
        ),
    }
    with_previous = with_running_aggregates(
        events.unionByName(removals, allowMissingColumns=True),
        NODE_KEYS,
        ["seq"],
        **lookback_aggs,
    )
    previous_version = F.col("before.version")
    install_action = first_match(
        install=previous_version.isNull(),
        replace=previous_version != F.col("version"),
        reinstall=F.col("forced"),
    )
    is_explicit = F.expr(
        "if(reason IS NULL, origin IS NULL OR origin.is_explicit, NULL) AS is_explicit"
    )
    return (
        with_previous.where(F.col("seq") != ALWAYS)
        .select(
            "host",
            "seq",
            "name",
            F.coalesce("reason", install_action).alias("action"),
            "version",
            is_explicit,
        )
        .dropna(subset="action")
    )
