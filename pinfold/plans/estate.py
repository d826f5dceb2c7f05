"""A deployment's input tables and the derived tables shared across jobs."""

import warnings
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pinfold.operators import (
    admission,
    builds,
    fetches,
    inventories,
    listings,
    recipes,
    registry,
    updates,
    upstream,
)
from pinfold.operators.provisioning import Needs
from pinfold.operators.trees import FILE_KEYS, PINNED_FILE_KEYS
from pinfold.scale.checkpoints import materialize, materialize_with_stats
from pinfold.scale.joins import skew_safe_join, prune_by_keys
from pinfold.settings import Settings
from pinfold.sources.store import Snapshot, Store
from pinfold.sources.tables import create_empty_table, read_table


class Estate:
    """Connects input tables to operators, reading tables and building plans lazily.

    Args:
        spark: The SparkSession, whose configuration also holds the :class:`Settings`.
        folder: The directory of input tables, each stored as ``NAME.parquet``.
        state: A store snapshot. Defaults to the latest snapshot of the configured store, if any.
            Its catalog and index are used instead of the ``packages`` table and the listing.
    """

    def __init__(self, spark: SparkSession, folder: str, state: Snapshot | None = None):
        self.spark = spark
        self.folder = folder
        self.state = state
        self.settings = Settings.of(spark)
        if state is None and self.settings.store:
            self.state = Store(spark, self.settings.store).latest()
        self._tables: dict[str, DataFrame] = {}
        self._is_narrowed = False

    def __getitem__(self, name: str) -> DataFrame:
        """Return an input table by name."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    @cached_property
    def packages(self) -> DataFrame:
        """The approved catalog."""
        return self.state.read("catalog") if self.state else self["packages"]

    @cached_property
    def listing(self) -> DataFrame:
        """The entries of all binary repositories."""
        return listings.listing_entries(self["repo_lines"])

    @cached_property
    def built(self) -> DataFrame:
        """The ``name`` and ``version`` of each package in the local binary index."""
        if self.state:
            return self.state.read("index").select("name", "version")
        return listings.built_versions(
            self.listing, self.settings.local_repository
        ).select("name", "version")

    @cached_property
    def outside_offers(self) -> DataFrame:
        """The packages available from external binary repositories."""
        return listings.outside_offers(self.listing, self.settings.local_repository)

    @cached_property
    def requirements(self) -> DataFrame:
        """The edges of the dependency graph. Raises if the listing has no dependency data."""
        listings.check_has_requirements(self["repo_lines"])
        return listings.requirement_edges(self.listing, self.settings.local_repository)

    @cached_property
    def known_requirements(self) -> DataFrame:
        """Like :attr:`requirements`, for jobs where they are optional. Warns and returns no rows if they are missing."""
        try:
            return self.requirements
        except listings.NoRequirementsError as exc:
            warnings.warn(str(exc), stacklevel=1)
            return create_empty_table(self.spark, "name string, requirement string")

    @cached_property
    def requirement_lists(self) -> DataFrame:
        """The dependencies declared by each pinned recipe. Pins in the store's ``recipe_lists`` are not reparsed."""
        stored_lists = (
            self.state.read("recipe_lists")
            if self.state and "recipe_lists" in self.state.tables
            else None
        )
        return materialize(
            recipes.refresh_requirement_lists(
                self.packages, self["tree_files"], stored_lists
            )
        )

    @cached_property
    def needs(self) -> Needs:
        """Each package's dependencies, from its pinned recipe if resolved and otherwise from the listing."""
        listed_names = self.outside_offers.select("name").union(
            self.built.select("name")
        )
        return Needs.of(self.requirement_lists, self.known_requirements, listed_names)

    @cached_property
    def offers(self) -> DataFrame:
        """The install candidate (repository and version) for each package."""
        return listings.install_candidates(
            self.listing, self.built, self.settings.local_repository
        )

    def with_supply(self, requirements: DataFrame) -> DataFrame:
        """Add a ``supply`` column indicating where each ``requirement`` is available."""
        return listings.with_supply(
            requirements, self.listing, self.settings.local_repository
        )

    @cached_property
    def installed(self) -> DataFrame:
        """The latest inventory reported by each host."""
        return inventories.latest_inventory(self["inventory_lines"])

    def installed_on(self, hosts: DataFrame) -> DataFrame:
        """Return the latest inventory of the given hosts, without parsing other hosts' dumps."""
        return inventories.latest_inventory(
            skew_safe_join(
                self["inventory_lines"],
                materialize_with_stats(hosts).join_side,
                "host",
                "left_semi",
            )
        )

    @cached_property
    def fleet(self) -> DataFrame:
        """Each host's expected state in the store: its latest inventory plus the orders issued since."""
        return self.state.read("fleet")

    @cached_property
    def heads(self) -> DataFrame:
        """The current head of each source repository."""
        return fetches.current_heads(self["head_fetches"])

    @cached_property
    def registry(self) -> DataFrame:
        """The latest registry response for each package name."""
        return registry.registry_lookup(self["registry_replies"])

    def resolve(self, requests: DataFrame) -> DataFrame:
        """Resolve the add requests in ``requests``."""
        head_recipes = admission.head_recipes(self.heads, self["tree_files"])
        normalized = admission.normalize(requests)
        return admission.resolve(
            normalized,
            self.registry,
            self.heads,
            head_recipes,
            self.settings.registry_host,
        )

    @cached_property
    def comparison(self) -> upstream.Comparison:
        """The comparison of each pinned revision with its repository's head."""
        return upstream.compare_with_heads(
            self.packages, self.heads, self["tree_files"]
        )

    @cached_property
    def versions(self) -> DataFrame:
        """The catalog with the expected build version for each pin."""
        files = self["tree_files"]
        if self._is_narrowed:
            files = prune_by_keys(
                files, self.packages.select(PINNED_FILE_KEYS).toDF(*FILE_KEYS)
            )
        return recipes.with_wanted_version(self.packages, files, self["recipe_probes"])

    @cached_property
    def build_plan(self) -> DataFrame:
        """The build action for each package, based on its expected and built versions."""
        return builds.plan_builds(self.versions, self.built)

    @cached_property
    def answers(self) -> DataFrame:
        """The union of the requests and any stored review decisions."""
        requests = self["requests"]
        return (
            requests.unionByName(self.state.read("answers", like=requests))
            if self.state
            else requests
        )

    @cached_property
    def update_plan(self) -> DataFrame:
        """The planned actions for a full catalog update."""
        return updates.plan_updates(self.comparison, self.build_plan, self.answers)

    def about_to_hold(self, catalog: DataFrame, index: DataFrame) -> "Estate":
        """Return a copy that uses the given staged, uncommitted catalog and binary index."""
        staged = Estate(self.spark, self.folder, self.state)
        staged.packages, staged.built = catalog, index.select("name", "version")
        return staged

    def narrowed(self, names: DataFrame) -> "Estate":
        """Return a copy with the catalog filtered to ``names``, so that only those packages are processed."""
        filtered = Estate(self.spark, self.folder, self.state)
        filtered.packages = self.packages.join(
            names.select("name").distinct(), "name", "left_semi"
        )
        filtered._is_narrowed = True
        return filtered
