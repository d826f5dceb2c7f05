"""Parse the listing of all binary repositories into built versions and package requirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.text import fields, evaluate_once
from pinfold.operators.common import latest
from pinfold.scale.joins import skew_safe_join

ENTRY_FIELDS = ("repository", "name", "version")


class NoRequirementsError(ValueError):
    """Raised when a job needs the requirement graph but the listing has no requirement data."""


def listing_entries(lines: DataFrame) -> DataFrame:
    """Parse the valid lines into ``line_no``, ``repository``, ``name``, ``version`` and ``requires``."""
    tokenized = lines.select(
        "line_no", "requires", evaluate_once(fields(F.col("line"))).alias("fields")
    )
    entry_columns = (
        F.col("fields")[index].alias(name) for index, name in enumerate(ENTRY_FIELDS)
    )
    return tokenized.where(F.size("fields") >= len(ENTRY_FIELDS)).select(
        "line_no", *entry_columns, "requires"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`listing_entries` drops because they are null or have too few fields."""
    return lines.where(
        F.isnull("line") | (F.size(fields(F.col("line"))) < len(ENTRY_FIELDS))
    )


def built_versions(entries: DataFrame, repository: str) -> DataFrame:
    """Return the ``version`` and ``line_no`` of the last entry for each ``name`` in the given repository."""
    repository_entries = entries.where(F.col("repository") == repository)
    return latest(repository_entries, ["name"], ["line_no"], ["version"]).select(
        "name", "version", "line_no"
    )


def outside_offers(entries: DataFrame, local_repository: str) -> DataFrame:
    """Return the last listed ``version`` of each ``name`` in each external ``repository``."""
    external_entries = entries.where(F.col("repository") != local_repository)
    return latest(
        external_entries, ["name", "repository"], ["line_no"], ["version"]
    ).drop("line_no")


def _select_preferred_entries(
    entries: DataFrame, local_repository: str, *columns: str
) -> DataFrame:
    """Select the entry to install for each name, preferring the local repository and then the last one listed."""
    flagged = entries.withColumn("is_local", F.col("repository") == local_repository)
    return latest(flagged, ["name"], ["is_local", "line_no"], columns).drop("line_no")


def install_candidates(
    entries: DataFrame, local_versions: DataFrame, local_repository: str
) -> DataFrame:
    """Return the ``repository`` and ``version`` to install for each ``name``, taking local ones from ``local_versions``."""
    local_entries = local_versions.select(
        "name", "version", F.lit(local_repository).alias("repository")
    )
    external_entries = entries.where(F.col("repository") != local_repository)
    return _select_preferred_entries(
        external_entries.unionByName(local_entries, allowMissingColumns=True),
        local_repository,
        "repository",
        "version",
    )


def check_has_requirements(lines: DataFrame) -> None:
    """Raise :class:`NoRequirementsError` if the listing has entries but ``requires`` is null on every line."""
    if (
        lines.where(F.isnotnull("requires")).isEmpty()
        and not listing_entries(lines).isEmpty()
    ):
        raise NoRequirementsError(
            "the listing was read without its requirements, so the requirement graph is unknown"
        )


def requirement_edges(entries: DataFrame, local_repository: str) -> DataFrame:
    """Return distinct (``name``, ``requirement``) pairs for the preferred entries, stripping version constraints."""
    preferred_entries = _select_preferred_entries(entries, local_repository, "requires")
    required_names = F.transform(
        "requires", lambda requirement: F.regexp_extract(requirement, r"\A[^<>=]*", 0)
    )
    edges = preferred_entries.select(
        "name", F.explode(F.array_distinct(required_names)).alias("requirement")
    )
    return edges.where(F.col("requirement") != "")


def with_supply(
    requirements: DataFrame, entries: DataFrame, local_repository: str
) -> DataFrame:
    """Add ``supply``, which classifies each ``requirement`` as ``local``, ``other_repository`` or ``unlisted``."""
    is_local = F.bool_or(F.col("repository") == local_repository)
    supply_lookup = entries.groupBy(F.col("name").alias("requirement")).agg(
        F.when(is_local, "local").otherwise("other_repository").alias("supply")
    )
    return skew_safe_join(requirements, supply_lookup, "requirement").fillna(
        {"supply": "unlisted"}
    )
