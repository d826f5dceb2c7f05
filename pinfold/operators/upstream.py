"""Detect changes in a package's recipe folder between its pinned revision and a newer one."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.functions.locators import enclosing_prefixes, folder_prefix
from pinfold.functions.text import as_text
from pinfold.operators.common import first_match
from pinfold.operators.trees import FILE_KEYS, compute_file_digests, with_exported_flag
from pinfold.scale.checkpoints import (
    MaterializedFrame,
    materialize,
    materialize_with_stats,
)
from pinfold.scale.joins import skew_safe_join, apply_bloom_filter

SCOPE_KEYS = ["pinned_rev", "head_rev", "git_url", "folder"]
CHANGED_FILE_KEYS = [*SCOPE_KEYS, "path"]


@dataclass(frozen=True)
class Comparison:
    """A file-level comparison of pinned and head revisions.

    Packages that share a repository, two revisions and a folder form one scope. Files are compared
    once per scope and the results are joined to packages last. This avoids join fan-out for
    repositories with thousands of packages.

    Attributes:
        targets: The rows to compare, with their ``folder`` and, if they cannot be compared, the
            reason in ``obstacle``.
        tree_files: The corpus of exported files.
        digests: The file digests, which callers may precompute for repeated comparisons.
    """

    targets: DataFrame
    tree_files: DataFrame
    digests: DataFrame

    @classmethod
    def of(
        cls,
        targets: DataFrame,
        tree_files: DataFrame,
        digests: DataFrame | None = None,
        revisions: DataFrame | None = None,
    ) -> "Comparison":
        """Create a comparison from rows with the catalog schema plus a ``head_rev`` column.

        A revision that was never exported would make every file appear changed, so it is flagged
        in ``obstacle``. For repeated comparisons, callers may also pass the exported ``revisions``.
        """
        digests = compute_file_digests(tree_files) if digests is None else digests
        revisions = digests if revisions is None else revisions
        flagged = with_exported_flag(targets, revisions, "pinned_rev", "has_pin")
        flagged = with_exported_flag(flagged, revisions, "head_rev", "has_head")
        skip_reason = first_match(
            no_pin=F.isnull("pinned_rev"),
            no_head=F.isnull("head_rev"),
            pin_not_exported=~F.col("has_pin"),
            head_not_exported=~F.col("has_head"),
        )
        folder = folder_prefix(F.col("pkgbuild_path"))
        enriched_targets = flagged.select(
            *targets.columns, folder.alias("folder"), skip_reason.alias("obstacle")
        )
        return cls(materialize(enriched_targets), tree_files, digests)

    @cached_property
    def _changed(self) -> MaterializedFrame:
        outdated = self.targets.where(
            F.isnull("obstacle") & (F.col("pinned_rev") != F.col("head_rev"))
        )
        scope_revisions = materialize_with_stats(
            outdated.select(*SCOPE_KEYS)
            .distinct()
            .withColumn("rev", F.explode(F.array("pinned_rev", "head_rev")))
        )
        if scope_revisions.is_small:
            files = self.digests.join(
                scope_revisions.join_side, ["git_url", "rev"], "left_semi"
            )
        else:
            files = apply_bloom_filter(
                self.digests, scope_revisions.frame.select("git_url", "rev")
            )
        files = files.withColumn("folder", F.explode(enclosing_prefixes(F.col("path"))))
        digest_pairs = (
            skew_safe_join(
                files, scope_revisions.join_side, ["git_url", "rev", "folder"], "inner"
            )
            .groupBy(*CHANGED_FILE_KEYS)
            .agg(
                F.max(
                    F.when(F.col("rev") == F.col("pinned_rev"), F.col("digest"))
                ).alias("old"),
                F.max(F.when(F.col("rev") == F.col("head_rev"), F.col("digest"))).alias(
                    "new"
                ),
            )
        )
        change_type = first_match(
            "modified", added=F.isnull("old"), deleted=F.isnull("new")
        )
        return materialize_with_stats(
            digest_pairs.where(~F.equal_null("old", "new")).select(
                *CHANGED_FILE_KEYS, change_type.alias("change")
            )
        )

    @property
    def changed_files(self) -> DataFrame:
        """One row per scope and changed ``path``, with its ``change``: added, deleted or modified."""
        return self._changed.frame

    def changed_texts(self, names: DataFrame | None = None) -> DataFrame:
        """Return :attr:`changed_files` with ``old_text`` and ``new_text``: empty if absent, null if binary.

        Changes are detected by digest, so content is joined only for changed files. If ``names``
        is given, the result is limited to the scopes of those targets.
        """
        changed = self._changed
        if names is not None:
            changed = materialize_with_stats(
                skew_safe_join(
                    changed.frame,
                    self.targets.join(names, "name", "left_semi"),
                    SCOPE_KEYS,
                    "left_semi",
                )
            )
        file_revisions = changed.join_side.withColumn(
            "rev", F.explode(F.array("pinned_rev", "head_rev"))
        )
        files = (
            self.tree_files
            if changed.is_small
            else apply_bloom_filter(self.tree_files, file_revisions.select(FILE_KEYS))
        )
        contents = skew_safe_join(files, file_revisions, FILE_KEYS, "inner").withColumn(
            "text", as_text(F.col("content"))
        )

        def get_revision_text(revision_col: str, absent_change_type: str) -> Column:
            text = F.max(F.when(F.col("rev") == F.col(revision_col), F.col("text")))
            return F.when(F.col("change") == absent_change_type, "").otherwise(text)

        return contents.groupBy(*CHANGED_FILE_KEYS, "change").agg(
            get_revision_text("pinned_rev", "added").alias("old_text"),
            get_revision_text("head_rev", "deleted").alias("new_text"),
        )

    def per_target(self, scope_results: DataFrame, how: str = "inner") -> DataFrame:
        """Join scope-level results to every target in the scope."""
        return skew_safe_join(self.targets, scope_results, SCOPE_KEYS, how)

    def file_counts(self) -> DataFrame:
        """Return every target with its changed file count in ``n_files``, or null if it cannot be compared."""
        counts = self.per_target(
            self.changed_files.groupBy(*SCOPE_KEYS).agg(F.count("*").alias("n_files")),
            "left",
        )
        return counts.withColumn(
            "n_files", F.when(F.isnull("obstacle"), F.zeroifnull("n_files"))
        )


def compare_with_heads(
    packages: DataFrame, heads: DataFrame, tree_files: DataFrame
) -> Comparison:
    """Compare each package's pin with the current head of its repository."""
    return Comparison.of(skew_safe_join(packages, heads, "git_url"), tree_files)


def get_package_changes(comparison: Comparison) -> DataFrame:
    """Return one row per package and changed file."""
    changes = comparison.per_target(comparison.changed_files)
    return changes.select("name", "path", "git_url", "pinned_rev", "head_rev", "change")


def not_comparable(comparison: Comparison) -> DataFrame:
    """Return the packages that cannot be compared, with the reason in ``obstacle``."""
    skipped = comparison.targets.where(F.isnotnull("obstacle"))
    return skipped.select("name", "git_url", "pinned_rev", "head_rev", "obstacle")
