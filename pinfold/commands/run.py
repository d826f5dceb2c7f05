"""A single command invocation, made up of phases that each commit exactly once."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators.catalog import LOCK_COLUMNS
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize
from pinfold.sources.store import Append, Changes, Snapshot, Store


class UsageError(ValueError):
    """Raised when a command's arguments select nothing or conflict with each other."""


@dataclass(frozen=True)
class Run:
    """The execution context of a command: its store and inputs.

    Attributes:
        store: The store that the command writes to.
        folder: The directory containing the input tables.
        run_id: Idempotency key. Rerunning a command with the same ID skips its committed phases, as long
            as they are among the store's last thousand.
    """

    store: Store
    folder: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    def __post_init__(self) -> None:
        self.store.check_writable()

    def estate(self, state: Snapshot | None = None) -> Estate:
        """Return the inputs combined with a store snapshot, by default the latest."""
        return Estate(self.store.spark, self.folder, state or self.store.latest())

    def start(self) -> Snapshot:
        """Return the snapshot before this run's first commit, or the latest if it has not committed yet."""
        latest = self.store.latest()
        run_versions = [
            version
            for marker, version in latest.marks.items()
            if marker.startswith(f"{self.run_id}/")
        ]
        return self.store.at(min(run_versions) - 1) if run_versions else latest

    def phase(
        self, name: str, compute_changes: Callable[[Estate], Changes]
    ) -> Snapshot:
        """Commit the changes computed from the latest snapshot, unless this run already committed the phase.

        The phase marker is committed atomically with the changes, so an interruption never leaves a phase
        partially applied.
        """
        base = self.store.latest()
        marker = f"{self.run_id}/{name}"
        if marker in base.marks:
            return self.store.at(base.marks[marker])
        return self.store.commit(
            base, compute_changes(self.estate(base)), {marker: None}
        )


@dataclass(frozen=True)
class Selection:
    """The packages that a command applies to. Exactly one of ``names`` and ``everything`` must be set.

    Attributes:
        names: A list of package names, or queued targets (see ``operators.catalog.queued_targets``).
        everything: Select the whole catalog.
        force: Build or install packages even if they are up to date.
        since: For a list or the whole catalog, the earliest time at which a build result counts for this call.
    """

    names: Sequence[str] | DataFrame | None = None
    everything: bool = False
    force: bool = False
    since: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if isinstance(self.names, str):
            raise UsageError("names must be a list, not one string")
        if (isinstance(self.names, DataFrame) or bool(self.names)) == self.everything:
            raise UsageError("select either a list of packages or all of them")

    def targets(self, estate: Estate) -> DataFrame:
        """Return one row per request, with ``seq``, ``call_id``, ``name``, ``forced`` and ``requested_at``."""
        if isinstance(self.names, DataFrame):
            return self.names.withColumn("forced", F.col("forced") | self.force)
        if self.everything:
            selected = estate.packages.select(F.lit(None).alias("pos"), "name")
        else:
            selected = estate.spark.range(1).select(
                F.posexplode(F.lit(list(self.names))).alias("pos", "name")
            )
        return selected.select(
            F.col("pos").cast("long").alias("seq"),
            F.lit(0).cast("long").alias("call_id"),
            "name",
            F.lit(self.force).alias("forced"),
            F.lit(self.since).alias("requested_at"),
        )

    def narrow(self, estate: Estate) -> Estate:
        """Return the estate with its catalog filtered to the selected packages."""
        return estate if self.everything else estate.narrowed(self.targets(estate))

    def unknown(self, estate: Estate) -> DataFrame:
        """Return the selected package names that are not in the catalog."""
        names = self.targets(estate).select("name")
        return (
            names.limit(0)
            if self.everything
            else names.distinct().join(estate.packages, "name", "left_anti")
        )

    def distinct_names(self, estate: Estate) -> DataFrame:
        """Return the selected package names, deduplicated."""
        return materialize(self.targets(estate).select("name").distinct())


def first_seq(version: int) -> int:
    """Return the lowest possible journal ``seq`` for a store version."""
    return version << 32


def append_to_journal(
    base: Snapshot | None, entries: DataFrame, op: str | None = None
) -> Append:
    """Append catalog changes to the journal, with sequence numbers for the version after ``base``.

    If a package changes more than once, ``entries`` must have a ``place`` column that defines the order.
    """
    now = F.lit(datetime.now(UTC))
    offset = F.col("place") if "place" in entries.columns else F.lit(0)
    return Append(
        entries.select(
            (offset.cast("long") + first_seq(base.version + 1 if base else 0)).alias(
                "seq"
            ),
            "name",
            (F.lit(op) if op else F.col("op")).alias("op"),
            *LOCK_COLUMNS,
            now.alias("committed_at"),
            now.alias("pushed_at"),
        )
    )
