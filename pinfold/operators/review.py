"""Diffs and reports for reviewing upstream changes before approval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.diffs import unified_diff
from pinfold.functions.recipes import download_hosts
from pinfold.functions.text import lines
from pinfold.operators.inventories import with_host_counts
from pinfold.operators.trees import with_pinned_file
from pinfold.operators.upstream import CHANGED_FILE_KEYS, SCOPE_KEYS, Comparison
from pinfold.scale.joins import skew_safe_join
from pinfold.scale.ordering import with_row_number


def line_changes(comparison: Comparison) -> DataFrame:
    """Count how often (``n``) each ``line`` is ``added`` or ``removed`` (``side``), per scope and changed file.

    A file that is ``binary`` or only ``reordered`` produces a single row with that label as its ``side``.
    """
    texts = comparison.changed_texts()
    file_lines = texts.select(
        *CHANGED_FILE_KEYS,
        "change",
        *(lines(F.col(f"{prefix}_text")).alias(prefix) for prefix in ("old", "new")),
    )
    same_lines = (F.col("change") == "modified") & (
        F.sort_array("old") == F.sort_array("new")
    )
    remark = F.when(F.isnull("old") | F.isnull("new"), "binary").when(
        same_lines, "reordered"
    )

    def assign_weight(side: Column | str, weight: int) -> Column:
        return F.transform(
            side,
            lambda line: F.struct(line.alias("line"), F.lit(weight).alias("weight")),
        )

    weighted_lines = F.when(
        F.isnull("remark"), F.concat(assign_weight("old", -1), assign_weight("new", 1))
    ).otherwise(assign_weight(F.array(F.lit("")), 0))
    net_counts = (
        file_lines.withColumn("remark", remark)
        .select(*CHANGED_FILE_KEYS, "remark", F.inline(weighted_lines))
        .groupBy(*CHANGED_FILE_KEYS, "remark", "line")
        .agg(F.sum("weight").alias("balance"))
    )
    side = (
        F.when(F.col("balance") > 0, "added")
        .when(F.col("balance") < 0, "removed")
        .otherwise(F.col("remark"))
    )
    changes = net_counts.select(
        *CHANGED_FILE_KEYS, side.alias("side"), "line", F.abs("balance").alias("n")
    )
    return changes.where(F.isnotnull("side"))


def review_lines(comparison: Comparison) -> DataFrame:
    """Return :func:`line_changes` for each package."""
    return comparison.per_target(line_changes(comparison)).select(
        "name", "path", "side", "line", "n"
    )


def review_patches(comparison: Comparison, names: DataFrame | None = None) -> DataFrame:
    """Return a minimal unified diff and its size for each package and changed file.

    Both are null for binary files. If ``names`` is given, only those packages are included.
    """
    diff = unified_diff(lines(F.col("old_text")), lines(F.col("new_text")))
    patches = comparison.changed_texts(names).select(
        *CHANGED_FILE_KEYS, "change", diff.alias("diff")
    )
    patches = comparison.per_target(patches).select("name", "path", "change", "diff.*")
    return patches if names is None else patches.join(names, "name", "left_semi")


def review_queue(
    update_plan: DataFrame, comparison: Comparison, installed: DataFrame
) -> DataFrame:
    """Rank pending updates by most hosts affected, then by fewest changed lines."""
    diff_sizes = (
        line_changes(comparison)
        .groupBy(*SCOPE_KEYS)
        .agg(
            *(
                F.sum(F.when(F.col("side") == side, F.col("n"))).alias(f"lines_{side}")
                for side in ("added", "removed")
            )
        )
    )
    pending = comparison.file_counts().join(
        update_plan.where(F.col("action") == "pending"), "name", "left_semi"
    )
    pending_sizes = (
        skew_safe_join(pending, diff_sizes, SCOPE_KEYS)
        .select("name", "n_files", "lines_added", "lines_removed")
        .fillna(0)
    )
    order_by = [
        F.desc("n_hosts"),
        F.col("lines_added") + F.col("lines_removed"),
        "name",
    ]
    return with_row_number(
        with_host_counts(pending_sizes, installed), order_by, "priority"
    )


def new_download_hosts(comparison: Comparison) -> DataFrame:
    """Return one row per target and ``new_host`` that its recipe references at the head but not the pinned revision."""
    added_hosts = F.array_except(
        download_hosts(F.col("new_text")), download_hosts(F.col("old_text"))
    )
    hosts_per_file = (
        comparison.changed_texts()
        .where(F.col("change") == "modified")
        .select(
            *SCOPE_KEYS,
            F.col("path").alias("pkgbuild_path"),
            F.explode(added_hosts).alias("new_host"),
        )
    )
    return skew_safe_join(
        comparison.targets, hosts_per_file, [*SCOPE_KEYS, "pkgbuild_path"], "inner"
    )


def source_host_changes(comparison: Comparison, packages: DataFrame) -> DataFrame:
    """Return :func:`new_download_hosts` with the number of approved recipes that already use each host."""
    trusted_hosts = (
        with_pinned_file(
            packages, comparison.tree_files, hosts=download_hosts(F.col("text"))
        )
        .select(F.explode("hosts").alias("new_host"))
        .groupBy("new_host")
        .agg(F.count("*").alias("n_approved_users"))
    )
    new_hosts = skew_safe_join(
        new_download_hosts(comparison), trusted_hosts, "new_host"
    )
    return new_hosts.select("name", "new_host", "head_rev", "n_approved_users").fillna(
        0
    )
