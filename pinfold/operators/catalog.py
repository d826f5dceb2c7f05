"""The catalog of approved packages: lookups, audits and set operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.locators import folder_name
from pinfold.operators.common import first_match
from pinfold.operators.trees import with_exported_flag, with_pinned_file

LOCK_COLUMNS = ["git_url", "pkgbuild_path", "pinned_rev"]
ENTRY_COLUMNS = ["name", *LOCK_COLUMNS]

# A load that violates any of these rules is rejected. Other violations only mean that a package cannot be built.
BLOCKING_RULES = ("duplicate_name", "null_name", "null_git_url", "null_pkgbuild_path")


def queued_targets(requests: DataFrame, kind: str) -> DataFrame:
    """Return requests of the given kind as ``seq``, ``call_id``, ``name``, ``forced`` and ``requested_at``."""
    return requests.where(F.col("kind") == kind).selectExpr(
        "seq", "call_id", "argument AS name", "forced IS TRUE AS forced", "requested_at"
    )


def requested_names(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct ``name`` values in requests of the given kind."""
    return queued_targets(requests, kind).select("name").distinct()


def select_targets(requests: DataFrame, packages: DataFrame) -> DataFrame:
    """Look up build, install and remove targets in the catalog, keeping unmatched names with ``found`` false."""
    request_counts = (
        requests.where(F.col("kind").isin("build", "install", "remove"))
        .groupBy("kind", F.col("argument").alias("name"))
        .agg(F.count("*").alias("n_requests"))
    )
    return request_counts.join(
        packages.withColumn("found", F.lit(True)), "name", "left"
    ).select(
        "kind",
        "name",
        "n_requests",
        F.isnotnull("found").alias("found"),
        "git_url",
        "pkgbuild_path",
        folder_name(F.col("pkgbuild_path")).alias("recipe_dir"),
    )


def insert_new(packages: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the additions to the catalog, skipping names that already exist."""
    new_entries = additions.select(*ENTRY_COLUMNS).join(packages, "name", "left_anti")
    return packages.select(*ENTRY_COLUMNS).unionByName(new_entries)


def drop_names(table: DataFrame, names: DataFrame) -> DataFrame:
    """Remove the named entries from a catalog or index."""
    return table.join(names.select("name"), "name", "left_anti")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``add``, ``update`` and ``remove`` changes between two catalog snapshots."""
    old = before.select("name", F.struct(*LOCK_COLUMNS).alias("old"))
    new = after.select("name", F.struct(*LOCK_COLUMNS).alias("new"))
    changed = old.join(new, "name", "full").where(~F.equal_null("old", "new"))
    op = first_match("update", add=F.isnull("old"), remove=F.isnull("new"))
    return changed.select("name", op.alias("op"), "new.*")


def _count_rule_violations(staged: DataFrame, **extra_rules: Column) -> DataFrame:
    rules = {
        "duplicate_name": F.when(F.count("*") > 1, F.count("*")),
        **{f"null_{column}": F.count_if(F.isnull(column)) for column in ENTRY_COLUMNS},
        **extra_rules,
    }
    counts = staged.groupBy("name").agg(
        *(count.alias(rule) for rule, count in rules.items())
    )
    return counts.unpivot("name", list(rules), "rule", "n").where(F.col("n") > 0)


def constraint_violations(staged: DataFrame) -> DataFrame:
    """Count violating rows (``n``) per ``name`` and blocking ``rule``. Parquet does not enforce these constraints."""
    return _count_rule_violations(staged).where(F.col("rule").isin(*BLOCKING_RULES))


def load_violations(staged: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Return :func:`constraint_violations` plus pins that are null, unknown or missing their recipe."""
    enriched = with_pinned_file(
        with_exported_flag(staged, tree_files, "pinned_rev", "is_exported"), tree_files
    )
    return _count_rule_violations(
        enriched,
        unknown_pin=F.count_if(
            F.isnotnull("git_url") & F.isnotnull("pinned_rev") & ~F.col("is_exported")
        ),
        recipe_missing=F.count_if(
            F.col("is_exported") & F.isnotnull("pkgbuild_path") & ~F.col("has_recipe")
        ),
    )


def load_verdict(violations: DataFrame) -> DataFrame:
    """Summarize the violations in one row that indicates whether the load may be committed."""
    n_blocking = F.count_if(F.col("rule").isin(*BLOCKING_RULES))
    return violations.agg(
        F.count("*").alias("n_violations"),
        n_blocking.alias("n_blocking"),
        (n_blocking == 0).alias("may_commit"),
    )


def source_usage(packages: DataFrame, known_urls: DataFrame) -> DataFrame:
    """Count packages and distinct pins per source repository, including known but unused repositories."""
    counts = packages.groupBy("git_url").agg(
        F.count("*").alias("n_packages"), F.count_distinct("pinned_rev").alias("n_pins")
    )
    usage = counts.join(
        known_urls.select("git_url").distinct(), "git_url", "full"
    ).fillna(0)
    return usage.select(
        "git_url", "n_packages", (F.col("n_packages") > 0).alias("is_cloned"), "n_pins"
    )
