"""Replay a queue of mixed requests, evaluating each against the state produced by earlier ones.

The catalog does not depend on builds, and the index does not depend on installs, so the full
catalog, index and host histories are computed in that order. Each history records what every name
was set to at every ``seq``. Requests then look up their state with an as-of join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.operators.builds import PUBLICATION_RANK, STEP_KEY, publications
from pinfold.operators.catalog import LOCK_COLUMNS
from pinfold.operators.common import first_match, latest
from pinfold.operators.recipes import with_wanted_version
from pinfold.operators.rollouts import compute_ordered_changes
from pinfold.operators.upstream import Comparison
from pinfold.scale.checkpoints import materialize, materialize_with_stats, stage
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import (
    with_as_of_aggregates,
    max_aggregate,
    min_aggregate,
    with_running_aggregates,
)

# Sentinel ``seq`` for the initial state, before any request.
INITIAL_SEQ = -(2**63)
OUTCOME_COLUMNS = [
    "seq",
    "call_id",
    "kind",
    "name",
    "outcome",
    "pinned_rev",
    "built_version",
    "n_hosts",
]


def _initial_seq() -> Column:
    return F.lit(INITIAL_SEQ).alias("seq")


def _is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def _with_prior_state(df: DataFrame, history: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the latest history record with the same name and an earlier ``seq``."""
    joined = with_as_of_aggregates(
        df,
        history,
        ["name"],
        ("seq", "<", "seq"),
        state=max_aggregate(F.struct("seq", *columns)),
    )
    return joined.select(*df.columns, *(f"state.{column}" for column in columns))


def named_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add the target package ``name`` to each request, plus the ``error`` and proposed lock (``proposal``) for adds."""
    proposals = resolved.selectExpr(
        "seq",
        "name",
        "error",
        "struct(git_url, pkgbuild_path, rev AS pinned_rev) AS proposal",
    )
    joined = requests.join(proposals, "seq", "left")
    return joined.withColumn(
        "name", F.when(_is_kind("add"), F.col("name")).otherwise(F.col("argument"))
    )


def catalog_history(
    requests: DataFrame, comparison: Comparison, probes: DataFrame
) -> DataFrame:
    """Return each name's ``lock`` history (null once removed), with the ``wanted`` version and pending ``offer``.

    A lock is valid ``until`` the next lock's ``seq``, and ``op`` is its journal operation if it changes the catalog.
    An added or updated package is pinned at the head revision, so only a package in the initial catalog can
    have a recipe offer, and only until the offer is first accepted or the package is removed.
    """
    offer = F.when(F.col("n_files") > 0, F.col("head_rev")).alias("offer")
    initial_state = materialize(
        comparison.file_counts().select(
            "name", _initial_seq(), F.struct(*LOCK_COLUMNS).alias("lock"), offer
        )
    )
    approvals = requests.where(_is_kind("recipe") & F.col("approved")).selectExpr(
        "name", "offered AS offer", "seq"
    )
    first_approvals = approvals.groupBy("name", "offer").agg(F.min("seq").alias("seq"))
    updated_lock = F.col("lock").withField("pinned_rev", F.col("offer"))
    pin_updates = first_approvals.join(
        initial_state.drop("seq"), ["name", "offer"]
    ).select("name", "seq", F.lit("recipe").alias("kind"), updated_lock.alias("lock"))
    is_valid_add = _is_kind("add") & F.col("approved") & F.isnull("error")
    adds_and_removals = requests.where(is_valid_add | _is_kind("remove")).selectExpr(
        "name", "seq", "kind", "proposal AS lock"
    )
    events = initial_state.unionByName(
        pin_updates, allowMissingColumns=True
    ).unionByName(adds_and_removals, allowMissingColumns=True)

    presence = F.when(
        ~_is_kind("recipe") | F.isnull("kind"),
        F.struct("seq", F.isnotnull("lock").alias("is_present")),
    )
    events_with_state = with_running_aggregates(
        events,
        ["name"],
        ["seq"],
        before=max_aggregate(presence),
        removed_at=min_aggregate(F.when(_is_kind("remove"), F.col("seq"))),
    )
    is_rejected = (_is_kind("add") & F.col("before.is_present")) | (
        _is_kind("recipe") & F.isnotnull("removed_at")
    )
    op = first_match(
        add=_is_kind("add"),
        update=_is_kind("recipe"),
        remove=_is_kind("remove") & F.col("before.is_present"),
    )
    history = events_with_state.where(~is_rejected.eqNullSafe(True)).select(
        "name", "seq", op.alias("op"), "offer", "lock", "lock.*"
    )
    versions = with_wanted_version(
        history, comparison.tree_files, probes
    ).withColumnRenamed("version", "wanted")
    locks = materialize(versions.drop(*LOCK_COLUMNS))
    return materialize(
        with_running_aggregates(
            locks, ["name"], [F.desc("seq")], until=min_aggregate(F.col("seq"))
        )
    )


def attempted_builds(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Match each build request for an approved package to the first build ``step`` started at or after it."""
    approved = requests.where(_is_kind("build") & F.isnotnull("lock"))
    build_requests = approved.select(
        "name", "seq", "forced", "wanted", "until", "requested_at"
    )
    build_steps = results.where(F.col("command") == "build")
    first_step = min_aggregate(F.struct("started_at", *STEP_KEY, "exit_code"))
    return materialize(
        with_as_of_aggregates(
            build_requests,
            build_steps,
            ["name"],
            ("started_at", ">=", "requested_at"),
            step=first_step,
        )
    )


def _is_needed() -> Column:
    return F.col("forced").eqNullSafe(True) | ~(
        F.col("wanted") == F.col("version")
    ).eqNullSafe(True)


def index_history(
    requests: DataFrame, attempts: DataFrame, index: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each name's ``version`` history in the index (null once removed), with the step that built each version.

    A successful build publishes its artifacts unless it is skipped as up to date, which depends on what
    earlier builds published. The set of builds that ran is therefore computed by fixed-point iteration.
    Two properties avoid needing one iteration per build of the same package. A build that produces the
    wanted version leaves that version in the index whether or not it runs. A build that produces another
    version runs only when the wanted one is missing, so it cannot affect later builds until the lock changes.
    """
    successes = attempts.where("step.exit_code = 0")
    artifacts = latest(
        publications(results), [*STEP_KEY, "name"], ["place"], ["version", "built_as"]
    )
    build_outputs = materialize(
        skew_safe_join(
            successes.drop("name").select("*", "step.run_id", "step.pos"),
            artifacts,
            STEP_KEY,
            "inner",
        )
    )
    base_history = index.select("*", _initial_seq()).unionByName(
        requests.where(_is_kind("remove")).select("name", "seq"),
        allowMissingColumns=True,
    )
    is_unconditional = F.expr(
        "forced IS TRUE OR wanted IS NULL OR name = built_as AND version = wanted"
    )
    unconditional = base_history.union(
        build_outputs.where(is_unconditional).select(base_history.columns)
    )
    unconditional = materialize(unconditional.selectExpr("*", "seq AS counts_from"))
    conditional = build_outputs.where(~is_unconditional).selectExpr(
        "*", "if(name = built_as, until, seq) AS counts_from"
    )
    builds = successes.selectExpr("name", "seq", "forced", "wanted", "true AS ran")
    while True:
        published = conditional.where(F.isnotnull("counts_from")).join(
            builds.where("ran"), "seq", "left_semi"
        )
        history = unconditional.union(published.select(unconditional.columns))
        builds_with_entry = with_as_of_aggregates(
            builds,
            history,
            ["name"],
            ("counts_from", "<", "seq"),
            entry=max_aggregate(F.struct("seq", "version")),
        )
        reevaluated = builds_with_entry.select(
            *builds.columns, "entry.version"
        ).withColumn("runs", _is_needed())
        iteration = materialize_with_stats(
            reevaluated, n_changed=F.count_if(F.col("runs") != F.col("ran"))
        )
        if not iteration.figures["n_changed"]:
            return materialize(
                base_history.union(
                    build_outputs.join(builds.where("ran"), "seq", "left_semi").select(
                        base_history.columns
                    )
                )
            )
        builds = stage(
            iteration.frame.drop("version", "ran").withColumnRenamed("runs", "ran")
        )


def _outcome() -> Column:
    is_unknown = F.isnull("lock")
    is_approved = F.col("approved")

    def resolve_approval(success_outcome: str, **rejections: Column) -> Column:
        return first_match(
            success_outcome,
            **rejections,
            declined=~is_approved,
            pending=is_approved.isNull(),
        )

    is_valid_revision_offer = F.col("offered") == F.col("offer")
    is_valid_version_offer = (
        F.col("is_vcs")
        & (F.col("offered") == F.col("wanted"))
        & ~F.equal_null("wanted", "version")
    )
    return (
        F.when(_is_kind("add") & F.isnull("name"), F.col("error"))
        .when(
            _is_kind("add"),
            resolve_approval(
                "added", duplicate=~is_unknown, recipe_missing=F.isnotnull("error")
            ),
        )
        .when(
            _is_kind("recipe"),
            resolve_approval(
                "recipe_update",
                not_found=is_unknown,
                lapsed=~is_valid_revision_offer.eqNullSafe(True),
            ),
        )
        .when(
            _is_kind("vcs"),
            resolve_approval(
                "vcs_update",
                not_found=is_unknown,
                lapsed=~is_valid_version_offer.eqNullSafe(True),
            ),
        )
        .when(
            _is_kind("build"),
            first_match(
                "failed",
                not_found=is_unknown,
                skipped=~_is_needed(),
                waiting=F.isnull("exit_code"),
                built=F.col("exit_code") == 0,
            ),
        )
        .when(
            _is_kind("install"),
            first_match(
                "installed",
                unavailable=F.isnull("version"),
                skipped=F.col("n_hosts") == 0,
            ),
        )
        .when(
            _is_kind("remove"),
            first_match("removed", not_found=is_unknown & F.isnull("version")),
        )
        .otherwise("ignored")
    )


@dataclass(frozen=True)
class ReplayResult:
    """The outcome of each request, and the catalog, index and host histories."""

    outcomes: DataFrame
    locks: DataFrame
    versions: DataFrame
    host_changes: DataFrame

    @property
    def catalog(self) -> DataFrame:
        """The catalog after the last request."""
        return (
            latest(self.locks, ["name"], ["seq"], ["lock"])
            .where(F.isnotnull("lock"))
            .select("name", "lock.*")
        )

    @property
    def index(self) -> DataFrame:
        """The index after the last request, with the ``seq`` that set each row."""
        return latest(
            self.versions, ["name"], ["seq"], ["version", *PUBLICATION_RANK]
        ).where(F.isnotnull("version"))

    @property
    def orders(self) -> DataFrame:
        """The latest change per host and name, which is the only one the host needs to apply."""
        return latest(
            self.host_changes,
            ["host", "name"],
            ["seq"],
            ["version", "action", "is_explicit"],
        ).drop("seq")


def replay(
    requests: DataFrame,
    comparison: Comparison,
    probes: DataFrame,
    index: DataFrame,
    results: DataFrame,
    hosts: DataFrame,
    installed: DataFrame,
    requirements: DataFrame,
) -> ReplayResult:
    """Replay the output of :func:`named_requests` in ``seq`` order.

    Each outcome includes the ``pinned_rev`` and ``built_version`` in effect before the request, and the
    number of hosts on which it installed or uninstalled its target package (``n_hosts``).
    """
    requests = materialize(requests)
    locks = catalog_history(requests, comparison, probes)
    requests = materialize(
        _with_prior_state(
            requests.drop("proposal"),
            locks,
            "lock",
            "offer",
            "is_vcs",
            "wanted",
            "until",
        )
    )
    attempts = attempted_builds(requests, results)
    versions = index_history(requests, attempts, index, results)
    requests = materialize(_with_prior_state(requests, versions, "version"))

    rollouts = requests.where(
        _is_kind("remove") | (_is_kind("install") & F.isnotnull("version"))
    ).select(
        "name",
        "seq",
        "forced",
        F.when(_is_kind("install"), F.col("version")).alias("version"),
    )
    host_changes = materialize(
        compute_ordered_changes(rollouts, hosts, installed, requirements)
    )
    direct_changes = host_changes.where("action NOT IN ('dependent', 'orphan')")
    outcomes = (
        requests.join(attempts.select("seq", "step.exit_code"), "seq", "left")
        .join(
            direct_changes.groupBy("seq").agg(F.count("*").alias("n_hosts")),
            "seq",
            "left",
        )
        .fillna({"n_hosts": 0})
        .select(
            "*",
            _outcome().alias("outcome"),
            "lock.pinned_rev",
            F.col("version").alias("built_version"),
        )
    )
    return ReplayResult(
        materialize(outcomes.select(*OUTCOME_COLUMNS, "forced", "requested_at")),
        locks,
        versions,
        host_changes,
    )
