"""Build and query the corpus of files in the exported revisions of all source repositories.

Rows with the same ``git_url``, ``rev`` and ``path`` are duplicates. Derived columns are computed
before deduplication to avoid shuffling the file content.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.text import as_text, digest, line_count
from pinfold.scale.checkpoints import materialize_with_stats
from pinfold.scale.joins import skew_safe_join, matching, deduplicate_by_keys

FILE_KEYS = ["git_url", "rev", "path"]

# Join keys from a catalog entry to its recipe file: FILE_KEYS under the catalog's column names.
PINNED_FILE_KEYS = ["git_url", "pinned_rev", "pkgbuild_path"]


def build_corpus(tree_files: DataFrame) -> DataFrame:
    """Return one row per file with its size, digest, line count and ``text`` (null for binary files)."""
    return (
        deduplicate_by_keys(tree_files, FILE_KEYS)
        .withColumn("text", as_text(F.col("content")))
        .select(
            *FILE_KEYS,
            F.length("content").cast("long").alias("size_bytes"),
            digest(F.col("content")).alias("digest"),
            F.isnotnull("text").alias("is_text"),
            line_count(F.col("text")).alias("n_lines"),
            "text",
        )
    )


def compute_file_digests(tree_files: DataFrame) -> DataFrame:
    """Replace each row's content with its ``digest``."""
    return tree_files.select(*FILE_KEYS, digest(F.col("content")).alias("digest"))


def with_exported_flag(
    df: DataFrame, tree_files: DataFrame, revision_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the corpus has any file for the row's ``git_url`` and ``revision_col``."""
    exported = (
        tree_files.select("git_url", "rev")
        .distinct()
        .toDF("git_url", revision_col)
        .withColumn(flag_col, F.lit(True))
    )
    return skew_safe_join(df, exported, ["git_url", revision_col]).fillna(
        {flag_col: False}
    )


def with_pinned_file(
    entries: DataFrame, tree_files: DataFrame, **derived_columns: Column
) -> DataFrame:
    """Add ``has_recipe`` and columns derived from each entry's pinned file. Entries use the catalog schema.

    ``derived_columns`` are expressions over the file's ``content`` and ``text``; they are null if the file is missing.
    """
    files = tree_files.withColumn("text", as_text(F.col("content"))).select(
        *(
            F.col(file_key).alias(pinned_key)
            for file_key, pinned_key in zip(FILE_KEYS, PINNED_FILE_KEYS)
        ),
        *(column.alias(name) for name, column in derived_columns.items()),
    )
    distinct_files = files.distinct().withColumn("has_recipe", F.lit(True))
    return skew_safe_join(entries, distinct_files, PINNED_FILE_KEYS).fillna(
        {"has_recipe": False}
    )


def filter_pinned_files(entries: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Filter the corpus to files pinned by ``entries``, for operations too expensive to run on every revision."""
    return matching(
        tree_files,
        materialize_with_stats(
            entries.select(*PINNED_FILE_KEYS).distinct().toDF(*FILE_KEYS)
        ),
    )


def with_pinned_text(entries: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Add the full ``recipe_text`` to each entry. Entries use the catalog schema."""
    return with_pinned_file(
        entries, filter_pinned_files(entries, tree_files), recipe_text=F.col("text")
    ).drop("has_recipe")
