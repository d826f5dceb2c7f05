"""Jobs that extract package names, versions and dependencies from recipes."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import recipes
from pinfold.plans.estate import Estate
from pinfold.scale.joins import skew_safe_join
from pinfold.sources.outputs import export


def extract_recipe_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the name and version assignments of every recipe in the corpus without executing it."""
    return recipes.recipe_assignments(Estate(spark, folder)["tree_files"])


def recipe_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pinned recipe's expected build version and how it was determined."""
    return Estate(spark, folder).versions.select("name", "is_vcs", "version", "basis")


def resolve_computed_recipes(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each pinned recipe's base, split outputs and version from its variables, arrays and conditionals."""
    estate = Estate(spark, folder)
    return recipes.resolve_computed(estate.packages, estate["tree_files"])


def recipe_depends(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each pinned recipe's build and runtime dependencies, even for packages not yet in any repository.

    Writes ``requirements`` and ``unreadable``, which distinguishes unparseable recipes from those with no dependencies.
    A recipe appears in both if only some of its dependencies require evaluating a command or conditional.
    """
    estate = Estate(spark, folder)
    requirements = estate.with_supply(
        recipes.recipe_requirements(estate.requirement_lists)
    )
    requirements = skew_safe_join(
        requirements,
        estate.packages.selectExpr("name AS requirement", "true AS approved"),
        "requirement",
    )
    flags = ["approved IS TRUE AS approved", "supply != 'unlisted' AS is_listed"]
    return export(
        spark,
        output,
        requirements=requirements.selectExpr(
            "name", "kind", "requirement", "version_constraint", *flags
        ),
        unreadable=estate.requirement_lists.where("NOT is_readable").select(
            "name", "resolution"
        ),
    )


def static_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare statically parsed versions with those reported by builders, to find recipes that must be evaluated."""
    estate = Estate(spark, folder)
    return recipes.audit_static_versions(
        estate.packages, estate["tree_files"], estate["recipe_probes"]
    )


def split_pin_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find packages that share a recipe but have different pins, so building one overwrites the other."""
    estate = Estate(spark, folder)
    return recipes.split_pin_conflicts(estate.packages, estate["tree_files"])
