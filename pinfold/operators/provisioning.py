"""Resolve build dependencies from recipes: build order, blockers, and the packages a builder must install first."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.operators import dependencies
from pinfold.operators.common import first_match
from pinfold.operators.recipes import recipe_requirements
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import (
    cross_join_hosts,
    skew_safe_join,
    matching,
    apply_bloom_filter,
)


class Needs(NamedTuple):
    """The dependency graph of all packages, taken from resolved recipes with the listing as a fallback.

    Attributes:
        recipes: The output of ``recipes.read_requirement_lists`` for the whole catalog.
        edges: Distinct (``name``, ``requirement``) pairs. ``is_to_run`` distinguishes runtime dependencies
            from those needed only to build or test.
        listed: Every ``name`` that a repository lists.
    """

    recipes: DataFrame
    edges: DataFrame
    listed: DataFrame

    @classmethod
    def of(
        cls, recipes: DataFrame, listed_edges: DataFrame, listed: DataFrame
    ) -> "Needs":
        recipe_edges = (
            recipe_requirements(recipes)
            .groupBy("name", "requirement")
            .agg(F.expr("any(kind = 'depends')"))
        )
        fallback_edges = skew_safe_join(
            listed_edges, recipes.where("is_resolved"), "name", "left_anti"
        )
        edges = fallback_edges.selectExpr(
            "name", "requirement", "true AS is_to_run"
        ).union(recipe_edges)
        return cls(recipes, materialize(edges), listed)

    @property
    def to_build(self) -> DataFrame:
        """All dependency edges: runtime, build and test."""
        return self.edges.drop("is_to_run")

    @property
    def to_run(self) -> DataFrame:
        """The runtime dependency edges."""
        return self.edges.where("is_to_run").drop("is_to_run")

    @property
    def lacking(self) -> DataFrame:
        """Missing dependencies: each required ``name`` that no repository lists and no recipe can build."""
        available = self.listed.union(
            self.recipes.where("resolution != 'recipe_missing'").select("name")
        )
        return (
            self.edges.selectExpr("requirement AS name")
            .distinct()
            .join(available, "name", "left_anti")
        )


def schedule(build_plan: DataFrame, graph: Needs) -> DataFrame:
    """Return the plan's pending builds with their ``wave``, ``status`` and first missing dependency (``blocked_by``).

    A build runs after the pending builds it transitively depends on, and is blocked if any dependency is missing.
    """
    pending_builds = materialize(
        build_plan.where("action != 'up_to_date'")
        .select("name", "action")
        .join(graph.recipes, "name")
    )
    waves = dependencies.transitive_build_waves(pending_builds, graph.to_build)
    blockers = dependencies.first_transitive_requirement(
        graph.lacking, graph.to_build
    ).toDF("name", "blocked_by")
    has_no_recipe = F.col("resolution") == "recipe_missing"
    status = first_match(
        "scheduled", no_recipe=has_no_recipe, blocked=F.isnotnull("blocked_by")
    )
    return (
        pending_builds.join(waves, "name")
        .join(blockers, "name", "left")
        .select(
            "name",
            "action",
            "wave",
            "blocked_by",
            status.alias("status"),
            "is_readable",
        )
    )


def provisions(
    builds: DataFrame, graph: Needs, builders: DataFrame, installed: DataFrame
) -> DataFrame:
    """For each build and builder ``host``, list the packages ``to_install`` first and the unavailable ones (``lacking``).

    A build needs every dependency in its recipe, plus their transitive runtime dependencies. Traversal stops at
    packages already installed on the builder, and every build starts from the same inventory. ``to_remove``
    therefore lists only packages installed for the build, never preinstalled ones.
    """
    inventory = materialize(installed.select("host", "name"))
    build_edges = matching(
        graph.to_build.where("name != requirement"),
        materialize_with_stats(builds.select("name")),
    )
    direct_deps = materialize(build_edges.toDF("build", "name"))
    install_targets = skew_safe_join(
        cross_join_hosts(direct_deps, builders),
        apply_bloom_filter(inventory, direct_deps.select("name")),
        ["host", "name"],
        "left_anti",
    )
    transitive_deps = dependencies.expand_install_targets(
        install_targets, "build", inventory, graph.to_run
    ).where("name != build")
    install_lists = (
        skew_safe_join(
            transitive_deps,
            materialize_with_stats(graph.lacking).join_side.selectExpr(
                "name", "name AS lacking"
            ),
            "name",
        )
        .groupBy("host", "build")
        .agg(*(F.sort_array(F.collect_list(column)) for column in ("name", "lacking")))
        .toDF("host", "name", "to_install", "lacking")
    )
    provision_plan = cross_join_hosts(builds, builders).join(
        install_lists, ["host", "name"], "left"
    )
    filled = provision_plan.withColumns(
        {column: F.coalesce(column, F.array()) for column in ("to_install", "lacking")}
    )
    return filled.withColumn("to_remove", F.array_except("to_install", "lacking"))


def doubtful_builds(
    builds: DataFrame, graph: Needs, provision_plan: DataFrame
) -> DataFrame:
    """Return one row per build ``problem``: ``no_recipe``, ``unresolved`` requirements, or a ``lacking`` ``requirement``."""
    recipe_problems = builds.join(
        graph.recipes.where("NOT is_readable"), "name"
    ).selectExpr(
        "name",
        "if(resolution = 'recipe_missing', 'no_recipe', 'unresolved') AS problem",
    )
    missing_deps = provision_plan.selectExpr(
        "name", "'lacking' AS problem", "explode(lacking) AS requirement"
    ).distinct()
    return missing_deps.unionByName(recipe_problems, allowMissingColumns=True)
