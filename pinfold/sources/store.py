"""A versioned store of Parquet tables with atomic multi-table commits.

A commit writes new Parquet folders under ``tables/`` and then publishes one small manifest under
``commits/`` listing each table's folders. Readers resolve tables only through manifests, so they never
see a partial write, and every earlier version stays readable. Concurrency control is optimistic: a commit
fails if a concurrent commit changed a table in its read or write set.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from pinfold.scale.joins import skew_safe_join
from pinfold.sources.files import HadoopFileSystem
from pinfold.sources.outputs import (
    OutputLayout,
    as_layout,
    read_output,
    write_concurrently,
)
from pinfold.sources.schemas import STORE_SCHEMAS
from pinfold.sources.tables import check_schema, create_empty_table

# Per-table folder counts that trigger compaction.
MAX_UPSERT_FOLDERS = 8
MAX_APPEND_FOLDERS = 64

# Stream offsets are retained indefinitely. Other progress markers are limited to the most recent ones.
STREAM_OFFSET_PREFIX = "stream/"
MAX_OTHER_MARKS = 1_000

TOMBSTONE_FIELD = StructField("_deleted", BooleanType())


class StoreError(RuntimeError):
    """Raised when the store is missing, already exists, is not writable or was modified concurrently."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    rows: DataFrame | OutputLayout


@dataclass(frozen=True)
class Append:
    """Append these rows to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Upsert ``rows``, replacing all existing rows with the same key, and delete the keys in ``deleted``.

    Only the delta is written. A key may have multiple rows, such as a host's entire inventory.
    """

    rows: DataFrame
    key: Sequence[str]
    deleted: DataFrame | None = None

    def with_tombstones(self) -> DataFrame:
        """Return the rows plus a tombstone for each deleted key."""
        live = self.rows.withColumn(TOMBSTONE_FIELD.name, F.lit(False))
        if self.deleted is None:
            return live
        tombstones = self.deleted.select(
            *self.key, F.lit(True).alias(TOMBSTONE_FIELD.name)
        )
        return live.unionByName(tombstones, allowMissingColumns=True)


Change = Replace | Append | Upsert
Changes = Mapping[str, Change]

# Offsets to record with a commit. None is replaced with the version assigned to the commit.
Offsets = Mapping[str, int | None]


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's manifest entry: its schema, base data folders and later upsert folders, each with its merge key."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    upserts: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """The state of the store as of one commit. ``marks`` holds the offsets of commands and streams."""

    spark: SparkSession
    root: str
    version: int
    tables: Mapping[str, _ManifestEntry]
    marks: Mapping[str, int]
    tables_read: set[str] = field(default_factory=set, compare=False)

    def locations(self, name: str) -> list[str]:
        """Return the paths of a table's base and upsert folders."""
        entry = self.tables[name]
        return [f"{self.root}/{folder}" for folder in (*entry.folders, *entry.upserts)]

    def changed_since(self, earlier: "Snapshot") -> set[str]:
        """Return the names of the tables written since an earlier snapshot."""
        return {
            name
            for name, entry in self.tables.items()
            if earlier.tables.get(name) != entry
        }

    def read(self, name: str, like: DataFrame | str | None = None) -> DataFrame:
        """Read a table. If it is missing, return an empty DataFrame with the schema of ``like``, or raise if none is given."""
        self.tables_read.add(name)
        if name not in self.tables:
            if like is None:
                raise StoreError(
                    f"{self.root} has no table {name} at version {self.version}"
                )
            return create_empty_table(
                self.spark, like if isinstance(like, str) else like.schema
            )
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        if not entry.folders:
            return create_empty_table(self.spark, schema)
        df = read_output(
            self.spark, schema, *(f"{self.root}/{folder}" for folder in entry.folders)
        )
        for folder, key in entry.upserts.items():
            delta = read_output(
                self.spark,
                StructType([*schema, TOMBSTONE_FIELD]),
                f"{self.root}/{folder}",
            )
            df = _apply_upsert(df, delta, key)
        return df


def _apply_upsert(older: DataFrame, newer: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge an upsert into base rows, or into an earlier upsert, in which case tombstones must be retained."""
    unchanged = skew_safe_join(
        older, newer.select(*key).distinct(), key, "left_anti"
    ).select(*older.columns)
    updates = (
        newer
        if TOMBSTONE_FIELD.name in older.columns
        else newer.where(~F.col(TOMBSTONE_FIELD.name))
    )
    return unchanged.union(updates.select(*older.columns))


def _count_upserts_to_keep(snapshot: Snapshot, name: str, key: list[str]) -> int | None:
    """Return how many of a table's oldest upserts are too large to be worth compacting with the later ones.

    A folder is rewritten only once the later folders add up to its size, which limits write amplification from
    small changes to a large table. Returns None if the table needs a full compaction.
    """
    entry = snapshot.tables[name]
    sizes = [
        HadoopFileSystem(snapshot.spark).size_bytes(folder)
        for folder in snapshot.locations(name)
    ]
    base_size, sizes, keys = (
        sum(sizes[: len(entry.folders)]),
        sizes[len(entry.folders) :],
        list(entry.upserts.values()),
    )
    n_retained = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )
    return (
        n_retained
        if base_size > sum(sizes)
        and all(upsert_key == key for upsert_key in keys[n_retained:])
        else None
    )


def _prepare_change(
    snapshot: Snapshot, name: str, change: Change, folder: str
) -> tuple[OutputLayout, _ManifestEntry]:
    """Return the layout to write to ``folder`` for a change, and the table's updated manifest entry."""
    layout = as_layout(change.rows)
    if name in STORE_SCHEMAS:
        check_schema(layout.rows.schema, STORE_SCHEMAS[name], f"new rows of {name}")
    if (
        not isinstance(change, Replace)
        and name in snapshot.tables
        and snapshot.locations(name)
    ):
        entry = snapshot.tables[name]
        check_schema(
            layout.rows.schema, StructType.fromJson(entry.schema), f"new rows of {name}"
        )
        if isinstance(change, Append):
            if not entry.upserts and len(entry.folders) < MAX_APPEND_FOLDERS:
                return layout, _ManifestEntry(entry.schema, [*entry.folders, folder])
            layout = OutputLayout(snapshot.read(name).unionByName(change.rows))
        else:
            key = list(change.key)
            delta = change.with_tombstones()
            if len(entry.upserts) < MAX_UPSERT_FOLDERS:
                return OutputLayout(delta), _ManifestEntry(
                    entry.schema, entry.folders, {**entry.upserts, folder: key}
                )
            if (n_retained := _count_upserts_to_keep(snapshot, name, key)) is not None:
                upserts = list(entry.upserts.items())
                paths = [
                    f"{snapshot.root}/{upsert_folder}"
                    for upsert_folder, _ in upserts[n_retained:]
                ]
                deltas = [
                    *(
                        read_output(snapshot.spark, delta.schema, path)
                        for path in paths
                    ),
                    delta,
                ]
                merged = reduce(partial(_apply_upsert, key=key), deltas).hint(
                    "rebalance"
                )
                return OutputLayout(merged), _ManifestEntry(
                    entry.schema,
                    entry.folders,
                    dict([*upserts[:n_retained], (folder, key)]),
                )
            layout = OutputLayout(_apply_upsert(snapshot.read(name), delta, key))
    return layout, _ManifestEntry(layout.rows.schema.jsonValue(), [folder])


class Store:
    """A handle to an existing store. Raises :class:`StoreError` if there is no store at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._files = HadoopFileSystem(spark)
        self._version = 0
        if not self._has_version(0):
            raise StoreError(f"no store at {root}; run init first")

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, changes: Changes | None = None
    ) -> "Store":
        """Create a store with an empty catalog, journal and index, and apply ``changes`` to them."""
        files = HadoopFileSystem(spark)
        if files.exists(_manifest_path(root, 0)):
            raise StoreError(f"{root} already holds a store")
        tables = {
            name: _ManifestEntry(schema.jsonValue())
            for name, schema in STORE_SCHEMAS.items()
        }
        empty_snapshot = Snapshot(spark, root, -1, tables, {})
        _publish_manifest(
            files, empty_snapshot, _stage_changes(empty_snapshot, changes or {}), {}
        )
        return cls(spark, root)

    def check_writable(self) -> None:
        """Fail fast, before any work is done, if the commit folder is not writable."""
        try:
            self._files.try_writing(f"{self.root}/commits")
        except Py4JJavaError as error:
            raise StoreError(f"cannot write to the store at {self.root}") from error

    def _has_version(self, version: int) -> bool:
        return self._files.exists(_manifest_path(self.root, version))

    def latest(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids a directory listing."""
        version, step = self._version, 1
        while step:
            if self._has_version(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._version = version
        return self.at(version)

    def at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version."""
        manifest = json.loads(self._files.read_text(_manifest_path(self.root, version)))
        tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["marks"])

    def commit(
        self, base: Snapshot, changes: Changes, marks: Offsets | None = None
    ) -> Snapshot:
        """Atomically commit changes computed from ``base``, together with the offsets in ``marks``."""
        staged, marks, parent = _stage_changes(base, changes), marks or {}, base
        while True:
            try:
                return _publish_manifest(self._files, parent, staged, marks)
            except FileExistsError as error:
                parent, accessed_tables = (
                    self.latest(),
                    base.tables_read | staged.keys(),
                )
                if conflicts := sorted(
                    name
                    for name in accessed_tables
                    if parent.tables.get(name) != base.tables.get(name)
                ):
                    raise StoreError(
                        f"another writer changed {', '.join(conflicts)} meanwhile; run again"
                    ) from error


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/commits/{version:08d}.json"


def _stage_changes(base: Snapshot, changes: Changes) -> dict[str, _ManifestEntry]:
    """Write the changes to new folders, which are not visible to readers until a manifest references them."""
    layouts, staged = {}, {}
    for name, change in changes.items():
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        layouts[f"{base.root}/{folder}"], staged[name] = _prepare_change(
            base, name, change, folder
        )
    write_concurrently(base.spark, layouts)
    return staged


def _publish_manifest(
    files: HadoopFileSystem,
    parent: Snapshot,
    staged: Mapping[str, _ManifestEntry],
    new_marks: Offsets,
) -> Snapshot:
    version = parent.version + 1
    tables = {**parent.tables, **staged}
    marks = {
        **parent.marks,
        **{
            name: version if offset is None else offset
            for name, offset in new_marks.items()
        },
    }
    for expired in [
        name for name in marks if not name.startswith(STREAM_OFFSET_PREFIX)
    ][:-MAX_OTHER_MARKS]:
        del marks[expired]
    manifest = {
        "tables": {name: asdict(entry) for name, entry in tables.items()},
        "marks": marks,
    }
    files.publish_text(_manifest_path(parent.root, version), json.dumps(manifest))
    return Snapshot(parent.spark, parent.root, version, tables, marks)
