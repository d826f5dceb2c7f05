"""Derive package names and versions from recipe text and builder observations."""

from collections.abc import Sequence
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions import shell
from pinfold.functions.recipes import (
    IDENTITY_VARIABLES,
    REQUIREMENT_VARIABLES,
    assigned_text,
    full_version,
    is_recipe,
    is_vcs,
    literal_value,
    static_version,
)
from pinfold.functions.text import as_text, digest, null_if_empty, evaluate_once
from pinfold.operators.common import first_match, latest
from pinfold.operators.trees import (
    FILE_KEYS,
    PINNED_FILE_KEYS,
    filter_pinned_files,
    with_pinned_file,
)
from pinfold.scale.checkpoints import materialize
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join

# Stored with the cached requirement lists. Increment it whenever recipe parsing changes to invalidate them.
READER_VERSION = 1


def recipe_files(tree_files: DataFrame) -> DataFrame:
    """Filter ``tree_files`` to recipe files."""
    return tree_files.where(is_recipe(F.col("path")))


def recipe_assignments(
    tree_files: DataFrame, variables: Sequence[str] = IDENTITY_VARIABLES
) -> DataFrame:
    """Return the ``raw`` assigned text and its ``literal`` value, if any, for each recipe and ``variable``."""
    recipes = recipe_files(tree_files).withColumn("text", as_text(F.col("content")))
    wide = recipes.select(
        *FILE_KEYS,
        *(
            assigned_text(F.col("text"), variable).alias(variable)
            for variable in variables
        ),
    )
    assignments = wide.distinct().unpivot(FILE_KEYS, list(variables), "variable", "raw")
    return assignments.withColumn("literal", literal_value(F.col("raw")))


def observed_versions(probes: DataFrame) -> DataFrame:
    """Return the latest version that a builder ``observed`` for each ``name`` and ``pinned_rev``."""
    latest_probes = latest(
        probes.where(F.col("version") != ""), ["name", "rev"], ["probe_id"], ["version"]
    )
    return latest_probes.selectExpr("name", "rev AS pinned_rev", "version AS observed")


def _with_static_version(entries: DataFrame, tree_files: DataFrame) -> DataFrame:
    return with_pinned_file(
        entries, recipe_files(tree_files), static_version=static_version(F.col("text"))
    )


def with_wanted_version(
    entries: DataFrame, tree_files: DataFrame, probes: DataFrame
) -> DataFrame:
    """Add ``is_vcs``, the ``version`` that each pinned recipe should build, and its ``basis``.

    An observed version takes precedence over the static version in the recipe text. The static version
    is ignored for VCS packages, whose version is rewritten at build time.
    """
    joined = skew_safe_join(
        _with_static_version(entries, tree_files),
        observed_versions(probes),
        ["name", "pinned_rev"],
    )
    fallback_version = F.when(~is_vcs(F.col("name")), F.col("static_version"))
    return joined.select(
        *entries.columns,
        is_vcs(F.col("name")).alias("is_vcs"),
        F.coalesce("observed", fallback_version).alias("version"),
        first_match(
            "unknown",
            observed=F.isnotnull("observed"),
            static=fallback_version.isNotNull(),
        ).alias("basis"),
    )


def audit_static_versions(
    packages: DataFrame, tree_files: DataFrame, probes: DataFrame
) -> DataFrame:
    """Compare the static and observed versions for every evaluated revision of a non-VCS package."""
    non_vcs_packages = packages.where(~is_vcs(F.col("name"))).drop("pinned_rev")
    evaluated = _with_static_version(
        skew_safe_join(observed_versions(probes), non_vcs_packages, "name", "inner"),
        tree_files,
    )
    verdict = first_match(
        "differs",
        not_static=F.isnull("static_version"),
        agrees=F.col("static_version") == F.col("observed"),
    )
    return evaluated.select(
        "name",
        F.col("pinned_rev").alias("rev"),
        "observed",
        "static_version",
        verdict.alias("verdict"),
    )


@cache
def _cached_variables_expr(context: SparkContext, wanted: tuple[str, ...]) -> Column:
    """Return the expression that resolves shell variables, cached per SparkContext because it takes seconds to build."""
    return evaluate_once(shell.final_variables(as_text(F.col("content")), wanted))


def resolve_computed(
    packages: DataFrame, tree_files: DataFrame, array_variables: Sequence[str] = ()
) -> DataFrame:
    """Resolve each pinned recipe's package base, split outputs and version by expanding its shell variables.

    ``resolution`` is ``literal`` if the plain text already gives the version, ``computed`` if it
    requires expansion, ``dynamic`` if a ``pkgver`` function replaces it at build time, ``unresolved``
    if it depends on running a command, or ``recipe_missing``. A shared recipe is resolved once.
    Each variable in ``array_variables`` adds an array column, with null representing unknown elements.
    """
    recipes = repartition_for_parallelism(
        filter_pinned_files(packages, recipe_files(tree_files)).dropDuplicates(
            FILE_KEYS
        ),
        *FILE_KEYS,
    )
    variables = _cached_variables_expr(
        packages.sparkSession.sparkContext, (*IDENTITY_VARIABLES, *array_variables)
    )
    evaluated = recipes.withColumn("variables", variables)

    def get_scalar(variable: str) -> Column:
        return shell.scalar(F.col("variables"), F.lit(variable))

    outputs = shell.elements(F.col("variables"), F.lit("pkgname"))
    epoch, pkgver, pkgrel = (get_scalar(part) for part in ("epoch", "pkgver", "pkgrel"))
    resolved = with_pinned_file(
        packages,
        evaluated,
        pkgbase=F.when(get_scalar("pkgbase") == "", F.get(outputs, 0)).otherwise(
            get_scalar("pkgbase")
        ),
        outputs=outputs,
        version=full_version(
            epoch != "", epoch, null_if_empty(pkgver), null_if_empty(pkgrel)
        ),
        static_version=static_version(F.col("text")),
        is_dynamic=shell.defines_function(F.col("text"), "pkgver"),
        **{
            variable: shell.known_elements(F.col("variables"), F.lit(variable))
            for variable in array_variables
        },
    )
    resolution = first_match(
        "computed",
        recipe_missing=~F.col("has_recipe"),
        dynamic=F.col("is_dynamic"),
        unresolved=F.isnull("version"),
        literal=F.col("version") == F.col("static_version"),
    )
    return resolved.select(
        "name",
        "pkgbase",
        "outputs",
        F.array_contains("outputs", F.col("name")).alias("builds_name"),
        "version",
        resolution.alias("resolution"),
        *array_variables,
    )


def read_requirement_lists(packages: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Return each package's ``resolution`` and the requirement lists parsed from its recipe.

    The lists are valid only if ``is_resolved`` is true. ``is_readable`` also requires every element to be known.
    """
    resolved = resolve_computed(packages, tree_files, REQUIREMENT_VARIABLES)
    is_resolved = ~F.col("resolution").isin("recipe_missing", "unresolved")
    all_known = F.forall(
        F.concat(*REQUIREMENT_VARIABLES), lambda element: element.isNotNull()
    )
    flags = is_resolved.alias("is_resolved"), (is_resolved & all_known).alias(
        "is_readable"
    )
    return resolved.select("name", "resolution", *flags, *REQUIREMENT_VARIABLES)


def refresh_requirement_lists(
    packages: DataFrame, tree_files: DataFrame, previous: DataFrame | None
) -> DataFrame:
    """Run :func:`read_requirement_lists` incrementally, keyed by pin, reusing a ``previous`` result of this function.

    A revision's files are immutable, so only new and changed pins are parsed. Missing recipes are retried,
    because their revision may have been exported in the meantime. Packages no longer in the catalog are dropped.
    """
    to_parse = packages.select(
        "name", *PINNED_FILE_KEYS, F.lit(READER_VERSION).alias("reader_version")
    )
    cache_hits = None
    if previous is not None:
        reusable = previous.where("resolution != 'recipe_missing'")
        joined = materialize(to_parse.join(reusable, to_parse.columns, "left"))
        cache_hits = joined.where("resolution IS NOT NULL")
        to_parse = joined.where("resolution IS NULL").select(to_parse.columns)
    parsed = to_parse.join(read_requirement_lists(to_parse, tree_files), "name")
    return parsed if cache_hits is None else parsed.unionByName(cache_hits)


def recipe_requirements(requirement_lists: DataFrame) -> DataFrame:
    """Return each resolved package's distinct ``kind``, ``requirement`` and ``version_constraint``, skipping unknowns."""
    by_kind = requirement_lists.where("is_resolved").unpivot(
        "name", list(REQUIREMENT_VARIABLES), "kind", "elements"
    )
    requirement, constraint = (
        F.regexp_extract("element", r"(?s)([^<>=]*)(.*)", group) for group in (1, 2)
    )
    elements = by_kind.withColumn(
        "element", F.explode(F.array_distinct("elements"))
    ).where(requirement != "")
    return elements.select(
        "name",
        "kind",
        requirement.alias("requirement"),
        constraint.alias("version_constraint"),
    )


def split_pin_conflicts(packages: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Find recipes whose packages are pinned at different revisions, and count the distinct recipe texts across pins."""
    recipe_key = ["git_url", "pkgbuild_path"]
    pins = (
        packages.where(F.isnotnull("pinned_rev")).select(*PINNED_FILE_KEYS).distinct()
    )
    conflicts = (
        with_pinned_file(pins, tree_files, digest=digest(F.col("content")))
        .groupBy(*recipe_key)
        .agg(
            F.count("*").alias("n_pins"),
            F.count_distinct("digest").alias("n_recipe_texts"),
        )
        .where(F.col("n_pins") > 1)
    )
    # Collect names only for conflicting recipes, where the list is needed in the output.
    return (
        skew_safe_join(packages, conflicts, recipe_key, "inner")
        .groupBy(*recipe_key, "n_pins", "n_recipe_texts")
        .agg(F.sort_array(F.collect_list("name")).alias("names"))
        .select(*recipe_key, "names", "n_pins", "n_recipe_texts")
    )
