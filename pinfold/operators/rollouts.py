"""Compute per-host changes for a sequence of installs and cascading removals.

Each removal depends on the state left by earlier ones, but only a few of a host's packages are *at risk* of being
removed at all. These are identified first, for all removals at once. Installs of other packages affect only that
package and are evaluated with running aggregates. At-risk packages are split into *groups* with no dependencies
between them. Spark partitions and sorts the rows by group, and a task replays each group's requests in order. Groups
too large for one task, as when a widely used library is removed, are handled by :mod:`pinfold.operators.cascades`.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pinfold.operators.cascades import compute_changes_with_joins
from pinfold.operators.common import first_match
from pinfold.scale.checkpoints import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from pinfold.scale.components import find_connected_components
from pinfold.scale.joins import (
    repartition_for_parallelism,
    cross_join_hosts,
    skew_safe_join,
    matching,
    apply_bloom_filter,
)
from pinfold.scale.ordering import max_aggregate, with_running_aggregates
from pinfold.scale.spreading import NODE_KEYS, Needs, propagate

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGE_SCHEMA = "host string, seq bigint, name string, action string, version string, is_explicit boolean"
ROWS_PER_BATCH = 10_000
# Hosts with at most this many at-risk packages form a single group, since splitting would cost more than it saves.
UNSPLIT_PACKAGES = 2_000
# Maximum number of package and request rows in a group that is replayed in a single task.
GROUP_ROWS = 250_000


class _Inventory:
    """The installed packages of one group, with a reverse dependency index."""

    def __init__(self):
        self.held, self.users = {}, defaultdict(set)

    def put(self, package: dict) -> None:
        self.held[package["name"]] = package
        for name in package["requires"] or ():
            self.users[name].add(package["name"])

    def _take(self, name: str) -> list[str]:
        requirements = self.held.pop(name)["requires"] or []
        for requirement in requirements:
            self.users[requirement].discard(name)
        return requirements

    def _is_needed(self, package: dict, seq: int) -> bool:
        has_external_dependent = (
            package["kept_from"] is not None and package["kept_from"] < seq
        )
        return bool(
            package["is_explicit"]
            or has_external_dependent
            or self.users[package["name"]]
        )

    def install(self, request: dict) -> Iterator[dict]:
        existing = self.held.get(request["name"])
        if (
            not existing
            or existing["version"] != request["version"]
            or request["forced"]
        ):
            action = (
                "install"
                if not existing
                else (
                    "replace"
                    if existing["version"] != request["version"]
                    else "reinstall"
                )
            )
            self.put(
                {
                    **request,
                    "action": action,
                    "is_explicit": not existing or existing["is_explicit"],
                }
            )
            yield self.held[request["name"]]

    def remove(self, request: dict) -> Iterator[dict]:
        removal_queue = [request["name"]]
        orphan_candidates = []
        for name in removal_queue:
            if name in self.held:
                orphan_candidates += self._take(name)
                removal_queue += self.users[name]
                yield {
                    **request,
                    "name": name,
                    "action": "target" if name == request["name"] else "dependent",
                }
        for name in orphan_candidates:
            if name in self.held and not self._is_needed(
                self.held[name], request["seq"]
            ):
                orphan_candidates += self._take(name)
                yield {**request, "name": name, "action": "orphan"}


def _replay_change_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for _, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()),
        key=itemgetter("host", "group"),
    ):
        inventory = _Inventory()
        for row in rows:
            if row["seq"] is None:
                inventory.put(row)
            else:
                yield from (
                    inventory.remove(row)
                    if row["version"] is None
                    else inventory.install(row)
                )


def _get_present_packages(
    installs: DataFrame, hosts: DataFrame, installed: DataFrame
) -> DataFrame:
    """Return each host's existing and requested packages, with ``arrives_at`` and ``is_expendable``.

    ``arrives_at`` is the ``seq`` of the first install, or null if the package was already installed. Newly
    installed packages are explicit, so they never become orphans.
    """
    first_installs = cross_join_hosts(
        installs.groupBy("name").agg(F.min("seq").alias("seq")), hosts
    )
    existing = installed.selectExpr(*NODE_KEYS, "is_explicit IS NOT TRUE AS is_loose")
    return existing.join(first_installs, NODE_KEYS, "full").selectExpr(
        *NODE_KEYS,
        "if(is_loose IS NULL, seq, NULL) AS arrives_at",
        "is_loose IS TRUE AS is_expendable",
    )


def _find_removal_candidates(
    targets: DataFrame, present: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Find the targets, their transitive dependents, and non-explicit packages that could lose all dependents.

    A dependent that is installed later and never removed is ignored, since the package may be removed before then.
    ``dependencies`` is large, so it is not joined to the required packages. Instead, each explicit package gets a
    sentinel dependent (an empty name) that is never removed. Requirements missing from the host have no outgoing
    edges and are filtered out at the end.
    """
    reverse_edges = dependencies.selectExpr("host", "requirement AS src", "name AS dst")
    broken = materialize_with_stats(
        propagate(targets, reverse_edges, Needs.ANY).select(NODE_KEYS)
    )
    forward_edges = dependencies.where("arrives_at IS NULL").unionByName(
        matching(dependencies.where("arrives_at IS NOT NULL"), broken)
    )
    sentinel_edges = present.where("NOT is_expendable").selectExpr(
        "host", "'' AS src", "name AS dst"
    )
    edges = sentinel_edges.union(forward_edges.select("host", "name", "requirement"))
    candidates = materialize(
        propagate(broken.frame, edges, Needs.ALL).select(NODE_KEYS)
    )
    return candidates.join(
        apply_bloom_filter(present, candidates), NODE_KEYS, "left_semi"
    )


def _with_dependency_groups(
    candidates: MaterializedFrame, dependencies: DataFrame
) -> DataFrame:
    """Add each package's ``group``, its requirements within the group (``requires``) and ``kept_from``.

    ``kept_from`` is the first ``seq`` that installs a dependent that is not at risk.
    """
    at_risk = candidates.frame
    incoming_edges = matching(
        dependencies, replace(candidates, frame=at_risk.toDF("host", "requirement"))
    )
    incoming_edges = materialize(
        incoming_edges.join(
            at_risk.withColumn("is_inner", F.lit(True)), NODE_KEYS, "left"
        )
    )
    internal_edges = incoming_edges.where("is_inner")
    external_edges = incoming_edges.where("is_inner IS NULL")
    requirements = internal_edges.groupBy(*NODE_KEYS).agg(
        F.collect_list("requirement").alias("requires")
    )
    externally_required = external_edges.groupBy(
        "host", F.col("requirement").alias("name")
    ).agg(F.min("arrives_at").alias("kept_from"))
    packages = at_risk.join(requirements, NODE_KEYS, "left").join(
        externally_required, NODE_KEYS, "left"
    )
    large_hosts = materialize_with_stats(
        at_risk.groupBy("host").count().where(F.col("count") > UNSPLIT_PACKAGES)
    )
    if not large_hosts.rows:
        return packages.withColumn("group", F.lit(0))
    # Hash collisions are harmless: they only cause two groups to share a task.
    node_id = F.xxhash64(*NODE_KEYS)
    requirement_id = F.xxhash64("host", "requirement")
    hashed_edges = skew_safe_join(
        internal_edges, large_hosts.join_side, "host", "left_semi"
    ).select(node_id.alias("a"), requirement_id.alias("b"))
    nodes = skew_safe_join(packages, large_hosts.join_side, "host").withColumn(
        "node", node_id
    )
    nodes = nodes.join(find_connected_components(hashed_edges), "node", "left")
    return nodes.selectExpr(
        *packages.columns, "if(count IS NULL, 0, coalesce(root, node)) AS group"
    )


def _compute_safe_install_changes(
    installs: DataFrame, hosts: DataFrame, installed: DataFrame, at_risk: DataFrame
) -> DataFrame:
    """Compute install changes for packages that are not at risk of removal.

    After a package's first install, later installs have the same effect on every host.
    """
    with_previous = with_running_aggregates(
        installs, ["name"], ["seq"], before=max_aggregate(F.struct("seq", "version"))
    )
    candidate_installs = cross_join_hosts(
        with_previous.where("forced OR NOT version <=> before.version"), hosts
    )
    installed, at_risk = (
        skew_safe_join(df, hosts, "host", "left_semi") for df in (installed, at_risk)
    )
    existing = apply_bloom_filter(installed, installs.select("name")).selectExpr(
        *NODE_KEYS, "version AS held_version", "is_explicit"
    )
    safe_installs = skew_safe_join(
        skew_safe_join(candidate_installs, at_risk, NODE_KEYS, "left_anti"),
        existing,
        NODE_KEYS,
    )
    previous_version = F.coalesce("before.version", "held_version")
    action = first_match(
        install=previous_version.isNull(),
        replace=previous_version != F.col("version"),
        reinstall=F.col("forced"),
    )
    is_explicit = F.expr("held_version IS NULL OR is_explicit AS is_explicit")
    return safe_installs.select(
        "host", "seq", "name", action.alias("action"), "version", is_explicit
    ).dropna(subset="action")


def _replay(rows: DataFrame) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(CHANGE_SCHEMA))

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        changes = _replay_change_batches(batches)
        while chunk := list(islice(changes, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        repartition_for_parallelism(rows, "host", "group")
        .sortWithinPartitions("host", "group", "seq")
        .mapInArrow(replay_partition, CHANGE_SCHEMA)
    )


def _compute_at_risk_changes(rows: DataFrame) -> DataFrame:
    """Replay groups that fit in a single task, and fall back to joins for larger ones."""
    materialized = materialize_with_stats(rows)
    group_keys = ["host", "group"]
    if materialized.rows > GROUP_ROWS:
        large_groups = materialize_with_stats(
            materialized.frame.groupBy(*group_keys)
            .count()
            .where(F.col("count") > GROUP_ROWS)
        )
        if large_groups.rows:
            large_group_rows, small_group_rows = (
                skew_safe_join(
                    materialized.frame, large_groups.join_side, group_keys, how
                )
                for how in ("semi", "anti")
            )
            return _replay(small_group_rows).unionByName(
                compute_changes_with_joins(large_group_rows)
            )
    return _replay(materialized.frame)


def compute_ordered_changes(
    requests: DataFrame, hosts: DataFrame, installed: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return every change on every host, with its ``action`` and the ``seq`` of the request that caused it.

    ``requests`` has ``seq``, ``name``, ``forced`` and the ``version`` to install (null for a removal). Installs apply
    to the fleet's ``hosts`` and follow ``installs.plan_installs``. Removals apply to all hosts, in the fleet or not,
    and follow ``removal.removal_impact``, using its ``reason`` as the action.
    """
    hosts, requests = hosts.select("host"), requests.select(
        "seq", "name", "forced", "version"
    )
    installs = requests.where(F.isnotnull("version"))
    removals = materialize_with_stats(
        requests.where(F.isnull("version"))
        .groupBy("name")
        .agg(F.min("seq").alias("seq"))
    ).join_side
    present = materialize(_get_present_packages(installs, hosts, installed))
    requirement_edges = materialize_with_stats(
        requirements.where("name != requirement")
    ).join_side
    dependencies = materialize(
        skew_safe_join(
            present.drop("is_expendable"), requirement_edges, "name", "inner"
        )
    )
    at_risk = materialize_with_stats(
        _find_removal_candidates(
            skew_safe_join(present, removals, "name", "left_semi"),
            present,
            dependencies,
        )
    )

    packages = materialize(_with_dependency_groups(at_risk, dependencies))
    fleet_packages, non_fleet_packages = (
        skew_safe_join(packages, hosts, "host", how)
        for how in ("left_semi", "left_anti")
    )
    rows = (
        packages.join(
            apply_bloom_filter(installed, at_risk.frame).select(
                *NODE_KEYS, "version", "is_explicit"
            ),
            NODE_KEYS,
        )
        .unionByName(
            skew_safe_join(requests, fleet_packages, "name", "inner"),
            allowMissingColumns=True,
        )
        .unionByName(
            skew_safe_join(non_fleet_packages, removals, "name", "inner"),
            allowMissingColumns=True,
        )
    )
    return _compute_at_risk_changes(rows).unionByName(
        _compute_safe_install_changes(installs, hosts, installed, at_risk.frame)
    )
