"""Resolve the locators in add requests into new catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions import locators
from pinfold.functions.recipes import assigned_text, literal_value
from pinfold.functions.text import as_text
from pinfold.operators.common import first_match
from pinfold.operators.recipes import recipe_files
from pinfold.scale.joins import skew_safe_join

# Request columns passed through every stage.
REQUEST_COLUMNS = ["seq", "call_id", "argument", "approved", "requested_at"]


def normalize(requests: DataFrame) -> DataFrame:
    """Parse the locator of each add request into ``source``, ``pkgbuild_path`` and ``name_hint``."""
    locator = F.col("argument")
    return requests.where(F.col("kind") == "add").select(
        *REQUEST_COLUMNS,
        locators.names_registry_package(locator).alias("is_aur"),
        locators.source(locator).alias("source"),
        locators.recipe_path(locator).alias("pkgbuild_path"),
        locators.name_hint(locator).alias("name_hint"),
    )


def head_recipes(heads: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Return the recipes at each repository's head, with their ``is_split`` flag and literal ``pkgname``."""
    text = F.col("text")
    recipes = (
        recipe_files(tree_files)
        .withColumn("text", as_text(F.col("content")))
        .select(
            "git_url",
            F.col("rev").alias("head_rev"),
            F.col("path").alias("pkgbuild_path"),
            assigned_text(text, "pkgbase").isNotNull().alias("is_split"),
            literal_value(assigned_text(text, "pkgname")).alias("pkgname"),
        )
    )
    return (
        skew_safe_join(recipes, heads, ["git_url", "head_rev"], "left_semi")
        .drop("head_rev")
        .distinct()
    )


def resolve(
    normalized: DataFrame,
    registry: DataFrame,
    heads: DataFrame,
    recipes: DataFrame,
    registry_host: str,
) -> DataFrame:
    """Resolve each request to a ``name``, ``git_url``, ``pkgbuild_path`` and ``rev``, or to an ``error``.

    The revision is the repository's head, so the reviewed revision is the one that gets pinned. A registry
    request keeps its name when only the recipe is missing, because it may still be a duplicate.

    Args:
        normalized: Output of :func:`normalize`.
        registry: The registry response for each name.
        heads: The current head of each repository.
        recipes: Output of :func:`head_recipes`.
        registry_host: Host that serves the registry's repositories.
    """
    is_aur = F.col("is_aur")
    responses = registry.selectExpr("queried AS source", "pkgbase", "status AS reply")
    git_url = F.when(
        is_aur, locators.registry_url(F.col("pkgbase"), registry_host)
    ).otherwise(F.col("source"))
    with_urls = skew_safe_join(normalized, responses, "source").withColumn(
        "git_url", git_url
    )
    with_recipes = skew_safe_join(
        skew_safe_join(with_urls, heads, "git_url"),
        recipes,
        ["git_url", "pkgbuild_path"],
    )

    needs_name = ~is_aur & F.isnull("name_hint")
    error = first_match(
        not_found=is_aur & (F.col("reply") == "not_found"),
        registry_error=F.isnull("git_url"),
        recipe_missing=F.isnull("is_split"),
        split_needs_hint=needs_name & F.col("is_split"),
        name_unknown=needs_name & F.isnull("pkgname"),
    )
    name = F.when(is_aur & F.isnotnull("git_url"), F.col("source")).when(
        error.isNull(), F.coalesce("name_hint", "pkgname")
    )
    return with_recipes.select(
        *REQUEST_COLUMNS,
        F.lower(name).alias("name"),
        "git_url",
        "pkgbuild_path",
        F.col("head_rev").alias("rev"),
        error.alias("error"),
    )


def first_request_per_name(candidates: DataFrame) -> DataFrame:
    """Deduplicate by ``name``, keeping the row with the lowest ``seq``."""
    other_columns = [
        column for column in candidates.columns if column not in ("name", "seq")
    ]
    return (
        candidates.groupBy("name")
        .agg(F.min(F.struct("seq", *other_columns)).alias("first"))
        .select("name", "first.*")
    )


def new_catalog_entries(resolved: DataFrame, packages: DataFrame) -> DataFrame:
    """Return the first approved, successfully resolved request for each name not yet in the catalog."""
    eligible = resolved.where(F.col("approved") & F.isnull("error")).drop(
        "approved", "error"
    )
    return first_request_per_name(eligible.withColumnRenamed("rev", "pinned_rev")).join(
        packages, "name", "left_anti"
    )


def admit(resolved: DataFrame, packages: DataFrame) -> DataFrame:
    """Add each request's ``status``, as if requests were processed sequentially in ``seq`` order.

    Only added requests affect later ones, so it is enough to know when each name was first added.
    """
    registered_names = packages.select(
        "name", F.lit(True).alias("is_approved")
    ).unionByName(
        new_catalog_entries(
            resolved.select("name", "seq", "approved", "error"), packages
        ).selectExpr("name", "seq AS added_by"),
        allowMissingColumns=True,
    )
    admission_status = first_match(
        "added",
        duplicate=F.col("is_approved") | (F.col("added_by") < F.col("seq")),
        recipe_missing=F.isnotnull("error"),
        declined=~F.col("approved"),
        pending=F.isnull("approved"),
    )
    status = F.when(F.isnull("name"), F.col("error")).otherwise(admission_status)
    return skew_safe_join(resolved, registered_names, "name").select(
        *resolved.columns, status.alias("status")
    )
