"""Test schema validation, raw dump ingestion and output directories."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pinfold.plans import builds, catalog, fleet, ingestion, updates
from pinfold.sources import dumps
from pinfold.sources.tables import SchemaMismatch
from tests.support import to_multiset, june_timestamp


def write_files(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"name": [1], "git_url": ["u"], "pinned_rev": ["r"]}),
        tmp_path / "packages.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="name should be string but is bigint; pkgbuild_path .* missing",
    ):
        catalog.catalog_scan(spark, str(tmp_path))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="packages.parquet"):
        catalog.catalog_scan(spark, str(tmp_path))


def test_text_listing_preserves_line_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    first_file_text = (
        "".join(f"own ant {version}-1\r\n" for version in range(100))
        + "short line\nown bee 1-1\n"
    )
    source = write_files(
        tmp_path / "raw",
        {"1.txt": first_file_text.encode(), "2.txt": b"own bee 2-1\nlocal cat 1-1"},
    )
    built = ingestion.load_listing(
        dumps.read_listing(session, source), "own", str(tmp_path / "out")
    )
    assert to_multiset(built) == to_multiset(
        [("ant", "99-1", 100), ("bee", "2-1", 103)]
    )
    assert to_multiset(
        pq.read_table(tmp_path / "out/rejected_listing_lines"), "line"
    ) == to_multiset([("short line",)])


def test_text_dumps_are_read_by_host_and_timestamp(cluster_like, tmp_path):
    files = {
        "host=007/20250601T000000Z.txt": b"old 1-1\n",
        "host=007/20250602T000000Z.txt": b"ant 1-1\nbee 2-1\njunk\n",
        "host=007/20250602T000000Z.explicit.txt": b"bee 2-1\n",
        "host=8/20250601T000000Z.txt": b"old 1-1\n",
        "host=8/20250603T000000Z.txt": b"\n",
        "host=a+b%3A9/20250601T000000Z.txt": b"old 1-1\n",
        "host=a+b%3A9/20250602T000000Z.txt": b"",
    }
    lines = dumps.read_inventories(cluster_like, write_files(tmp_path / "raw", files))
    installed = ingestion.load_inventories(lines, str(tmp_path / "out"))
    assert to_multiset(installed) == to_multiset(
        [
            ("007", "ant", "1-1", False, june_timestamp(2)),
            ("007", "bee", "2-1", True, june_timestamp(2)),
        ]
    )
    assert to_multiset(
        pq.read_table(tmp_path / "out/rejected_inventory_lines"), "line"
    ) == to_multiset([("junk",), ("",), (None,)])


def test_snapshot_directories_load_as_tree_files(spark, tmp_path):
    files = {
        "s1/PKGBUILD": b"a\nb\n",
        "s1/my dir/x=1/50%+.bin": b"\xff",
        "s10/PKGBUILD": b"c",
        "unlisted/x": b"x",
    }
    files |= {
        "s1/.gitignore": b"pkg\n",
        "s1/_patches/empty": b"",
        "s1/.git/HEAD": b"r1",
    }
    root = write_files(tmp_path / "check outs", files)
    (tmp_path / "manifest.csv").write_text("snapshot,git_url,rev\ns1,u,r1\ns10,u,r2\n")
    corpus = ingestion.load_trees(
        dumps.read_snapshots(spark, root, str(tmp_path / "manifest.csv"))
    )
    assert to_multiset(corpus, "rev", "path", "n_lines", "text") == to_multiset(
        [
            ("r1", "PKGBUILD", 2, "a\nb\n"),
            ("r1", "my dir/x=1/50%+.bin", None, None),
            ("r1", ".gitignore", 1, "pkg\n"),
            ("r1", "_patches/empty", 0, ""),
            ("r2", "PKGBUILD", 1, "c"),
        ]
    )


def test_inventory_report_is_partitioned_by_host_sorted_and_never_overwritten(
    spark, awkward_folder, tmp_path
):
    fleet.inventory_report(spark, awkward_folder, str(tmp_path))
    partitions = sorted((tmp_path / "report").glob("for_host=*"))
    assert len(partitions) == 5
    for partition in partitions:
        names = [
            name
            for file in sorted(partition.glob("*.parquet"))
            for name in pq.read_table(file)["name"].to_pylist()
        ]
        assert len(names) == 17 and names == sorted(names, key=str.encode)
    assert len(pq.read_table(tmp_path / "rejected_inventory_lines")) > 0
    with pytest.raises(FileExistsError):
        fleet.inventory_report(spark, awkward_folder, str(tmp_path))


def test_non_comparable_packages_are_reported_with_reason(spark, inputs, tmp_path):
    folder = inputs(
        packages=[
            ("a", "u", "PKGBUILD", None),
            ("b", "dead", "PKGBUILD", "r"),
            ("c", "u", "PKGBUILD", "x"),
            ("d", "u", "PKGBUILD", "r"),
        ],
        head_fetches=[(1, "u", "head", june_timestamp())],
        tree_files=[("u", "r", "PKGBUILD", b"")],
    )
    assert updates.upstream_changes(spark, folder, str(tmp_path)).isEmpty()
    assert to_multiset(
        pq.read_table(tmp_path / "not_comparable"), "name", "obstacle"
    ) == to_multiset(
        [
            ("a", "no_pin"),
            ("b", "no_head"),
            ("c", "pin_not_exported"),
            ("d", "head_not_exported"),
        ]
    )


@pytest.mark.parametrize(("added", "may_commit"), [("bee", True), ("ant", False)])
def test_only_constraint_violations_block_load(
    spark, inputs, tmp_path, added, may_commit
):
    folder = inputs(
        packages=[("ant", "u", "PKGBUILD", None)],
        catalog_journal=[
            (
                1,
                added,
                "add",
                "u",
                "PKGBUILD",
                "unknown",
                june_timestamp(),
                june_timestamp(),
            )
        ],
    )
    catalog.catalog_violations(spark, folder, str(tmp_path))
    assert to_multiset(
        pq.read_table(tmp_path / "verdict"), "may_commit"
    ) == to_multiset([(may_commit,)])


def test_artifact_audit_lists_files_without_deleting_them(
    spark, inputs, tmp_path_factory
):
    root = tmp_path_factory.mktemp("files")
    output = tmp_path_factory.mktemp("audit")
    current, outdated, malformed = (
        str(root / name)
        for name in ("ant-2-1-any.pkg.tar.xz", "ant-1-1-any.pkg.tar.xz", "junk")
    )
    write_files(root, dict.fromkeys([current, outdated, malformed], b""))
    folder = inputs(
        repo_lines=[(1, "local ant 2-1")],
        artifacts=[(current, 5), (outdated, 7), (malformed,)],
    )
    assert to_multiset(
        builds.artifact_audit(spark, folder, str(output))
    ) == to_multiset([("ant", "2-1", 1, 1, 7, "ok")])
    assert to_multiset(pq.read_table(output / "surplus_files"), "path") == to_multiset(
        [(outdated,)]
    )
    assert to_multiset(
        pq.read_table(output / "malformed_paths"), "path"
    ) == to_multiset([(malformed,)])
    assert Path(outdated).exists()


def test_settings_default_to_session_config(spark, inputs):
    session = spark.newSession()
    session.conf.set("spark.pinfold.lock_at", "2025-06-02")
    entries = [
        (
            seq,
            "ant",
            "update",
            "u",
            "PKGBUILD",
            f"r{seq}",
            june_timestamp(seq),
            june_timestamp(9),
        )
        for seq in (1, 2, 3)
    ]
    folder = inputs(catalog_journal=entries)
    assert to_multiset(
        catalog.catalog_as_of(session, folder), "pinned_rev"
    ) == to_multiset([("r1",)])
    assert to_multiset(
        catalog.catalog_as_of(session, folder, point=2), "pinned_rev"
    ) == to_multiset([("r2",)])
