"""Dry runs of package additions, and validation of registry package names."""

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import admission, lookalikes, registry
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import materialize


def normalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each add request's locator into a source, recipe path and name hint."""
    normalized = admission.normalize(Estate(spark, folder)["requests"])
    return normalized.select("seq", "is_aur", "source", "pkgbuild_path", "name_hint")


def resolve_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each add request to a package name, repository, recipe and revision, or an error."""
    estate = Estate(spark, folder)
    return estate.resolve(estate["requests"]).select(
        "seq", "name", "git_url", "pkgbuild_path", "rev", "error"
    )


def admit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each add request's admission status. The first accepted request for a new name takes precedence."""
    estate = Estate(spark, folder)
    resolved = materialize(
        estate.resolve(estate["requests"]).select("seq", "name", "approved", "error")
    )
    return admission.admit(resolved, estate.packages).select("seq", "name", "status")


def lookalike_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requested registry names at an edit distance of one from an approved package name."""
    estate = Estate(spark, folder)
    return lookalikes.find_lookalikes(
        admission.normalize(estate["requests"]), estate.packages
    )


def registry_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each approved registry package has been removed or moved in the registry."""
    estate = Estate(spark, folder)
    return registry.registry_drift(
        estate.packages, estate.registry, estate.settings.registry_host
    )
