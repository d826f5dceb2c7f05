"""Queries on the dependency graph, represented as distinct ``name`` and ``requirement`` pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.components import find_strongly_connected_components
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.pagerank import pagerank
from pinfold.scale.spreading import (
    find_reachable_edges_by_part,
    propagate_each_with_barriers,
    propagate_with_barriers,
    find_unreachable_nodes,
)
from pinfold.scale.walks import propagate_min_labels, find_shortest_paths
from pinfold.scale.waves import compute_nonzero_waves, waves, compute_waves_per_graph

CRITICALITY_ITERATIONS = 20
CRITICALITY_DAMPING = 0.85

# Graphs up to this size are sorted in full, since pruning to the edges reachable from due packages would take longer.
UNCUT_EDGES = 200_000
# Sets with more names than this are sorted together on shared edges, instead of each on its own copy.
COPIED_NAMES = 25_000


def _edges_to_requirements(requirements: DataFrame) -> DataFrame:
    return requirements.where("name != requirement").selectExpr(
        "name AS src", "requirement AS dst"
    )


def _edges_to_dependents(requirements: DataFrame) -> DataFrame:
    return requirements.where("name != requirement").selectExpr(
        "requirement AS src", "name AS dst"
    )


def transitive_closure(packages: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return each approved package's transitive requirements, with their ``depth`` and ``approved`` flag."""
    seeds = packages.selectExpr("name", "name AS node")
    reachable = find_shortest_paths(
        seeds, _edges_to_requirements(requirements), per=["name"]
    ).where("depth > 0")
    flagged = skew_safe_join(
        reachable, packages.selectExpr("name AS node", "true AS approved"), "node"
    ).fillna(False)
    return flagged.selectExpr("name", "node AS requirement", "depth", "approved")


def find_cycles(requirements: DataFrame) -> DataFrame:
    """Return names in a cycle, with their component's smallest name and size. A self-loop is a cycle of size one."""
    requirements = materialize(requirements)
    components = find_strongly_connected_components(
        _edges_to_requirements(requirements)
    )
    self_loops = requirements.where("name = requirement").selectExpr("name AS node")
    return components.join(self_loops, "node", "full").selectExpr(
        "node AS name",
        "coalesce(component, node) AS cycle_id",
        "coalesce(size, 1) AS cycle_size",
    )


def build_waves(packages: DataFrame, requirements: DataFrame) -> DataFrame:
    """Assign each package a build ``wave`` in topological order. Packages in a cycle share a wave."""
    names = packages.select("name")
    package_requirements = skew_safe_join(requirements, names, "name", "left_semi")
    internal_requirements = skew_safe_join(
        package_requirements, names.toDF("requirement"), "requirement", "left_semi"
    )
    package_waves = names.join(
        waves(_edges_to_requirements(internal_requirements)).withColumnRenamed(
            "node", "name"
        ),
        "name",
        "left",
    )
    return package_waves.selectExpr(
        "name", "coalesce(component, name) AS group_id", "coalesce(wave, 0) AS wave"
    )


def transitive_build_waves(
    due_packages: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Assign each due ``name`` a ``wave`` after the due packages it requires, including via packages that are not due."""
    nodes = due_packages.selectExpr("name AS node")
    graph = materialize_with_stats(_edges_to_requirements(requirements))
    edges = graph.frame
    if graph.rows > UNCUT_EDGES:
        edges = find_reachable_edges_by_part(
            due_packages.selectExpr("'due' AS part", "name"), edges
        ).drop("part")
    return nodes.join(waves(edges, counted=nodes), "node", "left").selectExpr(
        "node AS name", "nvl(wave, 0) AS wave"
    )


def with_waves(
    members: DataFrame, scope: Sequence[str], requirements: DataFrame
) -> DataFrame:
    """Add each name's ``wave`` within its ``scope``. Scopes with identical name sets are sorted only once."""
    digests = (F.bit_xor(F.xxhash64("name", F.lit(seed))) for seed in range(2))
    graph_aggs = F.concat_ws(":", F.count("*"), *digests).alias("graph"), (
        F.count("*") > COPIED_NAMES
    ).alias("is_large")
    scope_graphs = materialize_with_stats(
        members.groupBy(*scope).agg(*graph_aggs), n_large=F.count_if("is_large")
    )
    canonical_scopes = scope_graphs.frame.groupBy("graph", "is_large").agg(
        F.min(F.struct(*scope)).alias("first")
    )
    canonical_members = skew_safe_join(
        members,
        materialize_with_stats(
            canonical_scopes.select("graph", "is_large", "first.*")
        ).join_side,
        scope,
        "inner",
    )
    nodes = canonical_members.where("NOT is_large").select("graph", "name")
    edges = skew_safe_join(nodes, requirements, "name", "inner").selectExpr(
        "graph", "name AS src", "requirement AS dst"
    )
    node_waves = compute_waves_per_graph(
        skew_safe_join(edges, nodes.toDF("graph", "dst"), ["graph", "dst"], "left_semi")
    )
    if scope_graphs.figures["n_large"]:
        large_graph_nodes = canonical_members.where("is_large").selectExpr(
            "graph", "name AS node"
        )
        node_waves = node_waves.union(
            compute_nonzero_waves(
                large_graph_nodes, _edges_to_requirements(requirements)
            )
        )
    members_with_graph = skew_safe_join(members, scope_graphs.join_side, scope, "inner")
    members_with_wave = skew_safe_join(
        members_with_graph, node_waves.toDF("graph", "name", "wave"), ["graph", "name"]
    )
    return members_with_wave.select(
        *members.columns, F.zeroifnull("wave").alias("wave")
    )


def first_transitive_requirement(
    targets: DataFrame, requirements: DataFrame
) -> DataFrame:
    """For each ``name`` that transitively requires any of ``targets``, return the smallest such target as ``first``."""
    direct_dependents = skew_safe_join(
        requirements,
        targets.selectExpr("name AS requirement"),
        "requirement",
        "left_semi",
    )
    seeds = direct_dependents.selectExpr("name AS node", "requirement AS label")
    return propagate_min_labels(seeds, _edges_to_dependents(requirements)).toDF(
        "name", "first"
    )


def rebuild_cascade(
    sources: DataFrame, packages: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return approved packages that are or depend on a source, with the ``distance`` to the nearest ``cause``."""
    reachable = find_shortest_paths(
        sources.selectExpr("name AS node", "name AS cause"),
        _edges_to_dependents(requirements),
    )
    return reachable.selectExpr("node AS name", "depth AS distance", "cause").join(
        packages, "name", "left_semi"
    )


def compute_criticality(requirements: DataFrame) -> DataFrame:
    """Compute each name's PageRank and direct dependent count. Rank flows from packages to their requirements."""
    edges = materialize(_edges_to_requirements(requirements))
    dependent_counts = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("n_dependents")
    )
    scores = pagerank(edges, CRITICALITY_ITERATIONS, CRITICALITY_DAMPING)
    return (
        scores.join(dependent_counts, "node", "left")
        .fillna({"n_dependents": 0})
        .withColumnRenamed("node", "name")
    )


def missing_requirements(
    targets: DataFrame, installed: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return each ``requirement`` that installing a host's targets would pull in, with its ``depth``.

    A package already on the host satisfies a requirement at any version, and traversal stops there.
    """
    reachable = propagate_with_barriers(
        targets, _edges_to_requirements(requirements), barriers=installed
    )
    return reachable.where("depth > 0").withColumnRenamed("name", "requirement")


def expand_install_targets(
    targets: DataFrame, per: str, installed: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Expand targets with their missing transitive requirements, independently for each ``host`` and ``per`` group.

    A package already on the host satisfies a requirement at any version, and traversal stops there.
    """
    return propagate_each_with_barriers(
        targets, per, _edges_to_requirements(requirements), barriers=installed
    )


def installed_requirements(installed: DataFrame, requirements: DataFrame) -> DataFrame:
    """Join installed packages to their direct requirements, whether installed or not, excluding self-loops."""
    return skew_safe_join(
        installed.select("host", "name"),
        requirements.where("name != requirement"),
        "name",
        "inner",
    )


def unmet_requirements(installed: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return each installed package's direct requirements that are missing from its host."""
    installed = materialize(installed.select("host", "name"))
    satisfied = installed.withColumnRenamed("name", "requirement")
    required = installed_requirements(
        installed, materialize_with_stats(requirements).join_side
    )
    return skew_safe_join(required, satisfied, ["host", "requirement"], "left_anti")


def find_orphans(installed: DataFrame, requirements: DataFrame) -> DataFrame:
    """Return installed packages unreachable from any explicit install. ``is_leaf`` marks those with no dependents."""
    adjacency_lists = (
        _edges_to_requirements(requirements)
        .groupBy("src")
        .agg(F.collect_list("dst"))
        .toDF("name", "targets")
    )
    packages = installed.selectExpr("host", "name", "version", "is_explicit AS is_seed")
    # A sort-merge join keeps copies of a list adjacent, so they compress well and can be packed into one for large hosts.
    nodes = skew_safe_join(packages, adjacency_lists.hint("merge"), "name")
    return find_unreachable_nodes(nodes).selectExpr(
        "host", "name", "version", "is_source AS is_leaf"
    )
