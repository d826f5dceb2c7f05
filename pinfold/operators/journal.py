"""The catalog's change feed. Entries are ordered by ``seq``; timestamps and arrival order are unreliable."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.times import utc_date
from pinfold.operators.catalog import ENTRY_COLUMNS, LOCK_COLUMNS
from pinfold.operators.common import explode_matches, latest
from pinfold.scale.checkpoints import materialize
from pinfold.scale.ordering import (
    with_as_of_aggregates,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
    total,
)


def _is_removal() -> Column:
    return F.col("op") == "remove"


def _was_live() -> Column:
    return F.coalesce(F.col("previous.op") != "remove", F.lit(False))


def latest_entries(journal: DataFrame) -> DataFrame:
    """Return the latest entry for each name, including removals. Also supports streaming DataFrames."""
    return latest(journal, ["name"], ["seq"], ["op", *LOCK_COLUMNS])


def live_entries(latest_per_name: DataFrame) -> DataFrame:
    """Build the catalog from the output of :func:`latest_entries`, with the ``seq`` that last set each row."""
    return latest_per_name.where(~_is_removal()).select(*ENTRY_COLUMNS, "seq")


def catalog_at(journal: DataFrame, as_of: int | datetime | None = None) -> DataFrame:
    """Return the catalog as of a ``seq`` (inclusive), a commit time (exclusive) or, by default, the end of the feed."""
    if isinstance(as_of, datetime):
        journal = journal.where(F.col("committed_at") < F.lit(as_of))
    elif as_of is not None:
        journal = journal.where(F.col("seq") <= as_of)
    return live_entries(latest_entries(journal))


def with_lock_as_of(
    df: DataFrame, journal: DataFrame, comparison: str, timestamp_col: str
) -> DataFrame:
    """Add the lock for each ``name`` with an as-of join on ``committed_at <comparison> <timestamp_col>``."""
    latest_entry = max_aggregate(
        F.struct("seq", F.when(~_is_removal(), F.struct(*LOCK_COLUMNS)).alias("lock"))
    )
    joined = with_as_of_aggregates(
        df,
        journal,
        ["name"],
        ("committed_at", comparison, timestamp_col),
        entry=latest_entry,
    )
    return joined.select(*df.columns, "entry.lock.*")


def _with_previous(journal: DataFrame, *extra_columns: str) -> DataFrame:
    entries = journal.select(
        "name",
        "seq",
        "op",
        F.struct(*LOCK_COLUMNS).alias("lock"),
        "committed_at",
        *extra_columns
    ).distinct()
    return with_running_aggregates(
        entries,
        ["name"],
        ["seq"],
        previous=max_aggregate(F.struct("seq", "op", "lock", "committed_at")),
    )


def pin_history(journal: DataFrame) -> DataFrame:
    """Return each name's lock history (SCD Type 2), with validity intervals by ``seq`` and commit time."""
    is_lock_unchanged = _was_live() & F.equal_null("lock", "previous.lock")
    changes = (
        _with_previous(journal)
        .where(_is_removal() | ~is_lock_unchanged)
        .drop("previous")
    )
    intervals = with_running_aggregates(
        changes,
        ["name"],
        [F.desc("seq")],
        closing=min_aggregate(F.struct("seq", "committed_at")),
    )
    return intervals.where(~_is_removal()).selectExpr(
        "name",
        "seq AS from_seq",
        "closing.seq AS to_seq",
        "committed_at AS valid_from",
        "closing.committed_at AS valid_to",
        "lock.*",
    )


def pin_changes(journal: DataFrame) -> DataFrame:
    """Return the entries that change a pin. An add counts only if the name is already live."""
    is_rev_changed = ~F.equal_null("lock.pinned_rev", "previous.lock.pinned_rev")
    is_pin_change = F.when(_was_live(), is_rev_changed).otherwise(F.col("op") != "add")
    changes = _with_previous(journal, "pushed_at").where(~_is_removal() & is_pin_change)
    return changes.select("seq", "name", "lock.pinned_rev", "committed_at", "pushed_at")


def find_anomalies(journal: DataFrame) -> DataFrame:
    """Find invalid entries: those no command could have written, given the previous entry for the same name."""
    op, was_live = F.col("op"), _was_live()
    has_missing_values = (
        F.isnull("lock.git_url")
        | F.isnull("lock.pkgbuild_path")
        | F.isnull("lock.pinned_rev")
    )
    anomaly = explode_matches(
        add_while_live=(op == "add") & was_live,
        update_while_absent=(op == "update") & ~was_live,
        remove_while_absent=(op == "remove") & ~was_live,
        pin_unchanged=(op == "update")
        & was_live
        & (F.col("lock.pinned_rev") == F.col("previous.lock.pinned_rev")),
        missing_values=op.isin("add", "update") & has_missing_values,
        clock_backwards=F.col("committed_at") < F.col("previous.committed_at"),
        unknown_op=~op.isin("add", "update", "remove"),
    )
    return _with_previous(journal).select(
        "seq",
        anomaly.alias("anomaly"),
        "name",
        F.col("previous.seq").alias("previous_seq"),
    )


def daily_churn(journal: DataFrame) -> DataFrame:
    """Count additions, updates and removals for every day the feed spans, with the end-of-day catalog size."""
    daily_counts = materialize(
        _with_previous(journal)
        .groupBy(utc_date(F.col("committed_at")).alias("commit_day"))
        .agg(
            F.count_if(~_is_removal() & ~_was_live()).alias("n_entered"),
            F.count_if(~_is_removal() & _was_live()).alias("n_updated"),
            F.count_if(_is_removal() & _was_live()).alias("n_left"),
        )
    )
    date_range = daily_counts.agg(
        F.sequence(
            F.min(F.unix_date("commit_day")), F.max(F.unix_date("commit_day"))
        ).alias("days")
    )
    calendar = date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias("commit_day")
    )
    net_change = F.col("n_entered") - F.col("n_left")
    daily_totals = with_running_aggregates(
        calendar.join(daily_counts, "commit_day", "left").fillna(0),
        [],
        ["commit_day"],
        n_live=total(net_change),
    )
    return daily_totals.withColumn("n_live", F.col("n_live") + net_change)
