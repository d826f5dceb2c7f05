"""Initialize a store and load the current state into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.commands.run import Run, append_to_journal
from pinfold.operators.catalog import ENTRY_COLUMNS, constraint_violations
from pinfold.plans.estate import Estate
from pinfold.scale.checkpoints import new_scratch_path
from pinfold.sources.schemas import STORE_SCHEMAS
from pinfold.sources.store import Change, Replace, Store

MAX_ERROR_EXAMPLES = 5


class InvalidCatalog(ValueError):
    """Raised when a catalog has a duplicate name or a null name, URL or path."""


def validate_catalog(packages: DataFrame) -> None:
    """Raise :class:`InvalidCatalog`, with a few examples, if any constraint is violated."""
    if violations := constraint_violations(packages).take(MAX_ERROR_EXAMPLES):
        raise InvalidCatalog(
            ", ".join(f"{row.rule} ({row.name})" for row in violations)
        )


def init(
    spark: SparkSession,
    root: str,
    packages: DataFrame | None = None,
    built: DataFrame | None = None,
) -> Store:
    """Create a store at ``root`` and load a catalog, with its journal entries, and a binary index.

    Fails without writing anything if the store already exists or the catalog is invalid. The load is part
    of the first commit, so an interrupted initialization is safe to retry.
    """
    changes: dict[str, Change] = {}
    if packages is not None:
        validate_catalog(packages)
        changes |= {
            "catalog": Replace(packages.select(*ENTRY_COLUMNS)),
            "journal": append_to_journal(None, packages, "add"),
        }
    if built is not None:
        changes["index"] = Replace(
            built.select("name", "version").to(STORE_SCHEMAS["index"])
        )
    return Store.create(spark, root, changes)


def create_scratch_store(
    spark: SparkSession, folder: str, catalog: bool = False, index: bool = False
) -> Store:
    """Create a store in the shared scratch space, optionally loading its catalog and index from the inputs."""
    estate = Estate(spark, folder)
    packages = estate.packages if catalog else None
    built = estate.built if index else None
    return init(spark, new_scratch_path(spark, "store"), packages, built)


def create_dry_run(
    spark: SparkSession, folder: str, catalog: bool = False, index: bool = False
) -> Run:
    """Create a run backed by :func:`create_scratch_store` to preview a command's effect on a real store."""
    return Run(create_scratch_store(spark, folder, catalog, index), folder)


def init_catalog_store(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Initialize a store from the input tables and return the contents of its catalog, journal and index."""
    estate = Estate(spark, folder)
    store = init(
        spark, root or new_scratch_path(spark, "store"), estate.packages, estate.built
    )
    store.check_writable()
    snapshot = store.latest()
    catalog, journal, index = (
        snapshot.read(name).withColumn("store", F.lit(name)) for name in STORE_SCHEMAS
    )
    contents = catalog.unionByName(journal, allowMissingColumns=True).unionByName(
        index, allowMissingColumns=True
    )
    return contents.select("store", *ENTRY_COLUMNS, "version")
