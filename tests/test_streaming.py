"""Test that streams converge to the batch result despite out-of-order data, restarts and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pinfold.cli import STREAMS
from pinfold.commands.init import init
from pinfold.plans.estate import Estate
from pinfold.sources import store as store_module
from pinfold.sources.feeds import replay_archive, read_table_stream
from pinfold.sources.schemas import INPUT_SCHEMAS
from pinfold.streaming.catalog import follow_journal
from pinfold.streaming.sink import run_available_now
from tests.support import (
    make_arrow_table,
    to_multiset,
    june_timestamp,
    run_reference_sql,
)

STATEMENTS = {
    "replica": "replicate_catalog",
    "admissions": "stream_admit_requests",
    "installed": "stream_installed_state",
    "index": "stream_publish_builds",
    "build_health": "stream_build_health",
    "approval_matches": "stream_approval_to_build",
    "upstream_alerts": "stream_upstream_alerts",
    "fetch_outages": "stream_fetch_outages",
}


class StreamHarness:
    """Run one streaming query against a new store, restarting it on each call to ``deliver``."""

    def __init__(self, table, estate, root):
        self.table = table
        self.estate = estate
        self.root = root
        self.store = init(estate.spark, str(root / "store"), built=estate.built)

    def deliver(self, **rows):
        build_query, feeds, needs_estate = STREAMS[self.table]
        for feed in feeds:
            input_dir = self.root / feed
            input_dir.mkdir(exist_ok=True)
            if feed in rows:
                pq.write_table(
                    make_arrow_table(INPUT_SCHEMAS[feed], rows[feed]),
                    input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                )
        streams = [
            read_table_stream(self.estate.spark, str(self.root / feed), feed)
            for feed in feeds
        ]
        run_available_now(
            build_query(*streams, self.store, *([self.estate] if needs_estate else []))
        )
        return self.store.latest().read(self.table)

    def forget_last_batch(self):
        """Delete the last checkpoint commit to simulate a crash after the store commits but before the stream does."""
        commits_dir = Path(self.store.root) / "streams" / self.table / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        for file in (last_commit, *commits_dir.glob(f".{last_commit.name}.crc")):
            file.unlink()


@pytest.mark.parametrize("table", STREAMS)
def test_out_of_order_input_with_restarts_matches_batch_result(
    cluster_like, awkward_folder, tmp_path, table
):
    harness = StreamHarness(table, Estate(cluster_like, awkward_folder), tmp_path)
    feeds = {
        feed: pq.read_table(f"{awkward_folder}/{feed}.parquet").to_pylist()
        for feed in STREAMS[table][1]
    }
    for rows in feeds.values():
        random.Random(9).shuffle(rows)
    harness.deliver(**{feed: rows[: len(rows) // 2] for feed, rows in feeds.items()})
    harness.forget_last_batch()
    result = harness.deliver(
        **{feed: rows[len(rows) // 2 :] for feed, rows in feeds.items()}
    )
    expected = run_reference_sql(awkward_folder, STATEMENTS[table])
    assert to_multiset(result, *expected.column_names) == to_multiset(expected)
    assert harness.store.latest().version == 2


def test_late_add_does_not_restore_removed_package(spark, empty_folder, tmp_path):
    harness = StreamHarness("replica", Estate(spark, empty_folder), tmp_path)
    harness.deliver(catalog_journal=[(2, "ant", "remove")])
    replica = harness.deliver(
        catalog_journal=[(1, "ant", "add", "u", "p", "r"), (3, "bee", "update")]
    )
    assert to_multiset(replica) == to_multiset([("bee", None, None, None, 3)])


def test_late_failure_merges_two_outages(spark, empty_folder, tmp_path):
    harness = StreamHarness("fetch_outages", Estate(spark, empty_folder), tmp_path)
    assert (
        harness.deliver(
            head_fetches=[
                (1, "u", None, june_timestamp()),
                (3, "u", None, june_timestamp(hours=1)),
            ]
        ).count()
        == 2
    )
    outages = harness.deliver(head_fetches=[(2, "u", None, june_timestamp(minutes=30))])
    assert to_multiset(outages) == to_multiset(
        [("u", june_timestamp(), june_timestamp(hours=1), 3)]
    )


def test_empty_dump_clears_host_and_supersedes_older_dump(
    spark, empty_folder, tmp_path
):
    harness = StreamHarness("installed", Estate(spark, empty_folder), tmp_path)
    assert (
        harness.deliver(inventory_lines=[("one", june_timestamp(1), "ant 1-1")]).count()
        == 1
    )
    assert harness.deliver(inventory_lines=[("one", june_timestamp(3), None)]).isEmpty()
    assert harness.deliver(
        inventory_lines=[("one", june_timestamp(2), "bee 1-1")]
    ).isEmpty()
    assert harness.store.latest().read("rejected_inventory_lines").count() == 1


def test_single_host_batches_do_not_read_or_rewrite_other_inventories(
    spark, empty_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 1)
    harness = StreamHarness("installed", Estate(spark, empty_folder), tmp_path)
    harness.deliver(
        inventory_lines=[
            (f"h{i % 9}", june_timestamp(), f"p{i} {random.random()}")
            for i in range(9_000)
        ]
    )
    (base_dir,) = map(Path, harness.store.latest().locations("installed"))
    original_contents = {file: file.read_bytes() for file in base_dir.glob("*.parquet")}
    # Temporarily corrupt the stored files so that any attempt to read them fails.
    for file in original_contents:
        file.write_bytes(b"unreadable" * 10_000)
    for host, line in (("h0", "ant 1-1"), ("h1", None), ("new", "bee 1-1")):
        harness.deliver(inventory_lines=[(host, june_timestamp(2), line)])
    for file, content in original_contents.items():
        file.write_bytes(content)
    state = harness.store.latest()
    assert (
        state.locations("installed")[0] == str(base_dir)
        and len(state.locations("installed")) == 2
    )
    assert state.read("installed").count() == 7_002


def test_build_exactly_at_deadline_corrects_missed_status(
    spark, empty_folder, tmp_path
):
    harness = StreamHarness("approval_matches", Estate(spark, empty_folder), tmp_path)
    matches = harness.deliver(
        requests=[(1, 1, "vcs", "ant", "2-1", True, None, june_timestamp(hours=5))]
    )
    assert to_multiset(matches, "n_attempts", "status") == to_multiset([(0, "missed")])
    steps = [
        (
            run,
            0,
            "build",
            "ant",
            0,
            None,
            [],
            None,
            june_timestamp(2, hours=5, microseconds=run),
        )
        for run in (0, 0, 1)
    ]
    assert to_multiset(
        harness.deliver(run_results=steps), "n_attempts", "status"
    ) == to_multiset([(1, "built")])


def test_archive_replay_runs_in_multiple_micro_batches(spark, awkward_folder, tmp_path):
    store = init(spark, str(tmp_path))
    run_available_now(
        follow_journal(
            replay_archive(spark, awkward_folder, "catalog_journal", batches=4), store
        )
    )
    assert store.latest().marks == {"stream/replica": 3}
