"""Test that store commits are atomic and ordered, and preserve earlier versions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pinfold.sources import store as store_module
from pinfold.sources.store import Append, Replace, Store, StoreError, Upsert
from pinfold.sources.tables import SchemaMismatch
from tests.support import to_multiset, frame


@pytest.fixture
def store(spark, tmp_path):
    return Store.create(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, "key string, value int", rows)


def test_new_store_has_three_empty_tables_with_schemas(store):
    state = store.latest()
    assert state.read("catalog").columns == [
        "name",
        "git_url",
        "pkgbuild_path",
        "pinned_rev",
    ]
    assert all(state.read(name).isEmpty() for name in ("catalog", "journal", "index"))


def test_opening_missing_store_or_creating_existing_store_fails(spark, store, tmp_path):
    with pytest.raises(StoreError, match="no store"):
        Store(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(StoreError, match="already"):
        Store.create(spark, store.root)


def test_commit_is_atomic_when_one_table_write_fails(spark, store, pairs):
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="lost"):
        store.commit(
            store.latest(),
            {"good": Replace(pairs(("a", 1))), "bad": Replace(failing_df)},
            {"step": 1},
        )
    state = Store(spark, store.root).latest()
    assert (state.version, state.marks) == (0, {}) and "good" not in state.tables


def test_second_writer_fails_on_write_conflict(store, pairs):
    base = store.latest()
    store.commit(base, {"table": Replace(pairs(("first", 1)))})
    with pytest.raises(StoreError, match="another writer"):
        store.commit(base, {"table": Replace(pairs(("second", 2)))})
    assert to_multiset(store.latest().read("table")) == to_multiset([("first", 1)])


def test_writers_conflict_only_on_tables_they_access(store, pairs):
    unrelated, reader = store.latest(), store.latest()
    reader.read("table", like="key string")
    store.commit(store.latest(), {"table": Replace(pairs(("first", 1)))}, {"first": 1})
    state = store.commit(
        unrelated, {"other": Replace(pairs(("second", 2)))}, {"second": 1}
    )
    assert {"table", "other"} <= set(state.tables) and set(state.marks) == {
        "first",
        "second",
    }
    with pytest.raises(StoreError, match="changed table"):
        store.commit(reader, {"derived": Replace(pairs())})


def test_concurrent_commits_do_not_lose_updates(store):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda writer_id: store.commit(
                    store.latest(), {}, {f"writer {writer_id}": None}
                ),
                range(24),
            )
        )
    assert sorted(store.latest().marks.values()) == list(range(1, 25))


@pytest.mark.parametrize("max_folders", [8, 1], ids=["merged on read", "compacted"])
def test_every_version_stays_readable(spark, store, pairs, monkeypatch, max_folders):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", max_folders)
    monkeypatch.setattr(store_module, "MAX_APPEND_FOLDERS", max_folders)
    history = [
        (Upsert(pairs(("a", 1), ("a", 2)), ["key"]), [("a", 1), ("a", 2)]),
        (Append(pairs(("b", 3))), [("a", 1), ("a", 2), ("b", 3)]),
        (
            Upsert(pairs(("a", 4), ("c", 5)), ["key"], deleted=pairs(("a",), ("b",))),
            [("a", 4), ("c", 5)],
        ),
        (Upsert(pairs(("b", 6)), ["key"], deleted=pairs(("c",))), [("a", 4), ("b", 6)]),
        (Upsert(pairs(("d", 4)), ["value"]), [("d", 4), ("b", 6)]),
        (Append(pairs(("b", 7))), [("d", 4), ("b", 6), ("b", 7)]),
    ]
    for change, _ in history:
        store.commit(store.latest(), {"table": change})
    reopened = Store(spark, store.root)
    assert reopened.latest().version == len(history)
    for version, (_, expected) in enumerate(history, 1):
        assert to_multiset(reopened.at(version).read("table")) == to_multiset(expected)


def test_commit_rejects_schema_mismatch(store, pairs):
    with pytest.raises(SchemaMismatch, match="name should be string but is missing"):
        store.commit(store.latest(), {"catalog": Replace(pairs(("a", 1)))})


def test_old_marks_are_evicted_except_stream_marks(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_OTHER_MARKS", 2)
    for mark in ("stream/idle", "a", "b", "c"):
        store.commit(store.latest(), {}, {mark: None})
    assert store.latest().marks == {"stream/idle": 1, "b": 3, "c": 4}
