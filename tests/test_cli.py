"""End-to-end CLI tests, from argument parsing to output tables."""

import pyarrow.parquet as pq
import pytest

from pinfold.cli import main
from pinfold.functions.logs import SIGNATURE_FAILURE
from tests import test_commands as zoo
from tests.support import to_multiset, june_timestamp


@pytest.fixture
def call(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_cli


@pytest.fixture
def where(call, inputs, tmp_path):
    """Initialize a store and return its `--store` and `--input` options."""
    input_dir = inputs(
        packages=[
            (name, f"https://registry.test/{name}.git", "PKGBUILD", "r1")
            for name in ("ant", "bee")
        ],
        repo_lines=[(1, "local ant 1-1")],
        fleet_hosts=[("one",)],
        inventory_lines=[("one", june_timestamp(), "ant 0-1", True, june_timestamp())],
        requests=[(1, 1, "install", "ant", None, None, None, june_timestamp())],
    )
    options = "--store", tmp_path / "store", "--input", input_dir
    assert call("init", *options)[0] == 0
    return options


def test_store_state_persists_across_commands(call, where, tmp_path):
    exit_code, output = call("install", "--queued", *where)
    assert exit_code == 0 and "install_list" in output and "catalog" not in output
    assert call("drop", "bee", *where)[0] == 0
    assert call("list", *where, "--output", tmp_path / "listed")[0] == 0
    assert to_multiset(
        pq.read_table(tmp_path / "listed/report/for_host=one")
    ) == to_multiset([("one", "ant", "AUR", "1-1", "0-1")])
    assert "1-1" in call("show", "fleet", *where[:2])[1]
    assert "bee" not in call("show", "catalog", *where[:2])[1]
    assert "bee" in call("show", "catalog", "--at-version", 0, *where[:2])[1]


def test_invalid_commands_print_error_and_commit_nothing(call, where):
    for invalid_args in (
        ["init"],
        ["build"],
        ["remove", "ant", "--all"],
        ["install", "ant", "--queued"],
        ["add"],
    ):
        exit_code, output = call(*invalid_args, *where)
        assert exit_code == 1 and f"pinfold {invalid_args[0]}: " in output
    assert call("show", *where[:2])[1].startswith("version 0\n")


def test_report_writes_job_output(call, where, tmp_path):
    assert "source_usage: " in call("jobs")[1]
    for job, table in (("source_usage", "source_usage"), ("ingest_built", "built")):
        assert call("report", job, *where[2:], "--output", tmp_path / "out")[0] == 0
        assert len(pq.read_table(tmp_path / "out" / table)) > 0


def test_ingested_listing_is_valid_report_input(call, tmp_path):
    (tmp_path / "listing.txt").write_text("local ant 1-1\nlocal ant 2-1\n")
    assert (
        call(
            "ingest", "listing", tmp_path / "listing.txt", "--output", tmp_path / "in"
        )[0]
        == 0
    )
    assert (
        call(
            "report",
            "ingest_built",
            "--input",
            tmp_path / "in",
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert to_multiset(pq.read_table(tmp_path / "out/built")) == to_multiset(
        [("ant", "2-1", 2)]
    )


def test_exit_code_distinguishes_success_failure_and_waiting(call, inputs, tmp_path):
    results = [
        zoo.step(1, "build", "bee", "1-1"),
        zoo.step(2, "build", "cat", log=SIGNATURE_FAILURE),
    ]
    options = (
        "--store",
        tmp_path / "store",
        "--input",
        inputs(**zoo.TABLES, run_results=results),
    )
    call("init", *options)
    exit_code, output = call("build", "--all", "--since", "2025-06-01", *options)
    assert (
        exit_code == 1
        and "verdict: partial\nfailed: cat (build_failed; import the signing key"
        in output
    )
    assert call("build", "--all", "--run", output.split()[1], *options)[0] == 1
    assert call("build", "bee", "--bare", *options)[0] == 0
    exit_code, output = call("upgrade", "ant", "--approve", "r2", *options)
    assert exit_code == 75 and "verdict: waiting" in output
    exit_code, output = call("install", "cat", "--requirements", *options)
    assert exit_code == 1 and "blocked by: cat" in output


def test_reports_every_unknown_package_with_failure_reason(call, inputs, tmp_path):
    options = "--store", tmp_path / "store", "--input", inputs(**zoo.TABLES)
    call("init", *options)
    unknown_names = [f"typo{index:02d}" for index in range(30)]
    for command in ("add", "install", "update", "remove", "drop"):
        reason = {"add": "registry_error", "install": "unavailable"}.get(
            command, "not_found"
        )
        exit_code, output = call(
            command, *unknown_names, *["ant"] * (command == "install"), *options
        )
        assert (
            exit_code == 0
            and "".join(f"failed: {name} ({reason})\n" for name in unknown_names)
            in output
        )
        assert ("nothing supplies: lib" in output) == (command == "install")


def test_dependency_graph_requires_listing_with_requirements(call, tmp_path):
    for name, text, expected_exit_code in (
        ("bare", "local ant 1-1\n", 1),
        ("full", "local ant 1-1 [x] requires: bee>=2 lib\n", 0),
    ):
        (tmp_path / f"{name}.txt").write_text(text)
        call("ingest", "listing", tmp_path / f"{name}.txt", "--output", tmp_path / name)
        assert (
            call(
                "report",
                "ingest_depends",
                "--input",
                tmp_path / name,
                "--output",
                tmp_path / "out",
            )[0]
            == expected_exit_code
        )
    assert to_multiset(pq.read_table(tmp_path / "out/ingest_depends")) == to_multiset(
        [("ant", "bee", False), ("ant", "lib", False)]
    )
