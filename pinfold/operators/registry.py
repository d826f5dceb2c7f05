"""Look up package names in responses from the public recipe registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.functions.locators import registry_base
from pinfold.functions.replies import is_json, package_base
from pinfold.operators.common import first_match, latest


def registry_lookup(responses: DataFrame) -> DataFrame:
    """Return the ``pkgbase`` and ``status`` from the latest response for each ``queried`` name.

    Responses are parsed before grouping to avoid shuffling their bodies.
    """
    validated = responses.withColumn("is_valid", is_json(F.col("body")))
    parsed = validated.withColumn(
        "pkgbase", F.when(F.col("is_valid"), package_base(F.col("body")))
    )
    latest_responses = latest(
        parsed, ["queried"], ["reply_id"], ["is_valid", "pkgbase"]
    )
    status = first_match(
        "ok", malformed=~F.col("is_valid"), not_found=F.isnull("pkgbase")
    )
    return latest_responses.select(
        "queried", "pkgbase", status.alias("status"), "reply_id"
    )


def malformed_replies(responses: DataFrame) -> DataFrame:
    """Return the responses whose body is not valid JSON."""
    return responses.where(~is_json(F.col("body")))


def registry_drift(
    packages: DataFrame, registry: DataFrame, registry_host: str
) -> DataFrame:
    """Compare the catalog's package base with the registry's current one for each approved registry package."""
    stored = packages.select(
        "name", registry_base(F.col("git_url"), registry_host).alias("stored_base")
    )
    current = registry.selectExpr(
        "queried AS name", "pkgbase AS current_base", "status AS reply"
    )
    status = first_match(
        "same",
        never_checked=F.isnull("reply"),
        unknown=F.col("reply") == "malformed",
        gone=F.col("reply") == "not_found",
        moved=F.col("current_base") != F.col("stored_base"),
    )
    compared = stored.where(F.isnotnull("stored_base")).join(current, "name", "left")
    return compared.select(
        "name", "stored_base", "current_base", status.alias("status")
    )
