"""Select a catalog's pinned recipe folders and compute fingerprints for verifying copies of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.locators import enclosing_prefixes, folder_prefix
from pinfold.functions.text import digest
from pinfold.operators.catalog import ENTRY_COLUMNS
from pinfold.operators.common import first_match
from pinfold.operators.trees import FILE_KEYS, with_pinned_file
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join

PINNED_FOLDER_KEY = ["git_url", "rev", "folder"]


def _locate_recipes(packages: DataFrame, files: DataFrame) -> DataFrame:
    """Add each package's ``status``, ``rev`` and, if its recipe exists, ``folder``."""
    status = first_match(
        "exported", no_pin=F.isnull("pinned_rev"), recipe_missing=~F.col("has_recipe")
    )
    folder = F.when(F.col("has_recipe"), folder_prefix(F.col("pkgbuild_path")))
    with_recipes = with_pinned_file(packages.select(ENTRY_COLUMNS), files)
    return with_recipes.withColumns(
        {"status": status, "rev": F.col("pinned_rev"), "folder": folder}
    )


def _filter_to_recipe_folders(
    files: DataFrame, recipe_locations: DataFrame
) -> DataFrame:
    files_by_folder = files.withColumn(
        "folder", F.explode(enclosing_prefixes(F.col("path")))
    )
    return skew_safe_join(
        files_by_folder,
        recipe_locations.select(PINNED_FOLDER_KEY).distinct(),
        PINNED_FOLDER_KEY,
        "left_semi",
    )


def pinned_sources(packages: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Return the distinct files in all pinned recipe folders. Paths are selected before any content is shuffled."""
    selected_keys = materialize_with_stats(
        _filter_to_recipe_folders(
            tree_files.select(FILE_KEYS), _locate_recipes(packages, tree_files)
        )
        .select(FILE_KEYS)
        .distinct()
    )
    return skew_safe_join(
        tree_files, selected_keys.join_side, FILE_KEYS, "left_semi"
    ).dropDuplicates(FILE_KEYS)


def fingerprints(packages: DataFrame, files: DataFrame) -> DataFrame:
    """Return each package's ``status`` and the ``n_files``, ``n_bytes`` and ``fingerprint`` of its folder in ``files``.

    The fingerprint hashes each file's digest and relative path, so identical folders match regardless of
    location. It is computed once per folder, even when several packages share that folder.
    """
    recipe_locations = materialize(_locate_recipes(packages, files))
    file_metadata = files.select(
        *FILE_KEYS,
        digest(F.col("content")).alias("digest"),
        F.length("content").alias("size")
    )
    line = F.concat(
        "digest", F.lit(" "), F.substr("path", F.length("folder") + 1), F.lit("\n")
    ).alias("line")
    manifest = F.array_join(
        F.sort_array(F.collect_list(F.struct("path", line))).line, ""
    )
    folders = (
        _filter_to_recipe_folders(file_metadata, recipe_locations)
        .groupBy(*PINNED_FOLDER_KEY)
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size").alias("n_bytes"),
            F.sha2(manifest, 256).alias("fingerprint"),
        )
    )
    return skew_safe_join(recipe_locations, folders, PINNED_FOLDER_KEY).select(
        *ENTRY_COLUMNS, "status", "n_files", "n_bytes", "fingerprint"
    )
