"""Deployment-specific configuration."""

from dataclasses import dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.pinfold."


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Each field can be set in the Spark configuration as ``spark.pinfold.<field>``.

    Attributes:
        local_repository: Name of the fleet's own binary repository in the listing.
        registry_host: Host of the public recipe registry.
        forge_host: Host of the code forge whose URLs are abbreviated in reports.
        snapshot_at: Export time of the ``packages`` table. Later feed rows are not reflected in it.
        lock_at: Default as-of time for rebuilding the version lock; can be overridden per job.
        train_until: Training cutoff. Models train on rows before this time and score the rest.
        token_buckets: Number of feature hashing buckets for tokens, each with one model weight.
        store: Optional store whose catalog and index the jobs read instead of the exported ones.
    """

    local_repository: str = "local"
    registry_host: str = "registry.test"
    forge_host: str = "forge.test"
    snapshot_at: datetime = datetime(2025, 6, 1, tzinfo=UTC)
    lock_at: datetime = datetime(2025, 4, 1, tzinfo=UTC)
    train_until: datetime = datetime(2025, 5, 1, tzinfo=UTC)
    token_buckets: int = 2**16
    store: str | None = None

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        """Load settings from the session's configuration, falling back to the defaults."""
        overrides = {}
        for field in fields(cls):
            raw_value = spark.conf.get(CONFIG_PREFIX + field.name, None)
            if raw_value is not None:
                overrides[field.name] = {datetime: parse_instant, int: int}.get(
                    field.type, str
                )(raw_value)
        return cls(**overrides)
