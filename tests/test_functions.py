"""Example-based tests for the column functions that parse domain-specific formats."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from pinfold.functions import (
    locators,
    logs,
    package_files,
    recipes,
    replies,
    text,
    times,
)
from tests.support import evaluate_expression

REPO = "https://forge.test/u/r"


def check(spark, expression, cases, input_type="string"):
    assert (
        dict(
            zip(cases, evaluate_expression(spark, expression, list(cases), input_type))
        )
        == cases
    )


def test_parses_locator_into_source_path_and_name_hint(spark):
    def parse_locator(locator):
        return F.array(
            locators.source(locator),
            locators.recipe_path(locator),
            locators.name_hint(locator),
        )

    cases = {
        "": ["", "PKGBUILD", None],
        "yak": ["yak", "PKGBUILD", None],
        "yak#d!n": ["yak", "d/PKGBUILD", "n"],
        "yak#//!": ["yak", "PKGBUILD", None],
        "yak#d\n": ["yak", "d\n/PKGBUILD", None],
        "http://forge.test/u/r": ["http://forge.test/u/r", "PKGBUILD", None],
        REPO: [f"{REPO}.git", "PKGBUILD", None],
        f"{REPO}/": [f"{REPO}/.git", "PKGBUILD", None],
        f"{REPO}#a/v1.0/PKGBUILD": [f"{REPO}.git", "a/v1.0/PKGBUILD", None],
        f"{REPO}.git#/a/b/!Foo": [f"{REPO}.git", "a/b/PKGBUILD", "Foo"],
        f"{REPO}#myPKGBUILD": [f"{REPO}.git", "my/PKGBUILD", None],
        f"{REPO}#d!a!b": [f"{REPO}.git", "d!a/PKGBUILD", "a!b"],
        f"{REPO}!n#d": [f"{REPO}.git", "PKGBUILD", "n#d"],
    }
    check(spark, parse_locator, cases)


def test_only_ssh_git_and_https_locators_are_urls(spark):
    cases = {
        "ssh://h": False,
        "git://h": False,
        "https://h": False,
        "http://h": True,
        "HTTPS://h": True,
        "": True,
    }
    check(spark, locators.names_registry_package, cases)


def test_origin_is_case_insensitive_and_slug_is_case_sensitive(spark):
    cases = {
        "https://Registry.TEST/y.git": "AUR",
        f"{REPO}.git": "Github (u/r)",
        "https://FORGE.test/u/r.git": "Github (RGE.test/u/r)",
        "forge.test": "Github ()",
        "ssh://forgeXtest/r.git": "Git (ssh://forgeXtest/r.git)",
    }
    check(
        spark,
        lambda url: locators.origin_label(url, "registry.test", "forge.test"),
        cases,
    )


def test_extracts_path_prefixes_and_parent_directory(spark):
    cases = {"x": [""], "a/b/x": ["", "a/", "a/b/"], "/a//x": ["", "/", "/a/", "/a//"]}
    check(spark, locators.enclosing_prefixes, cases)
    check(spark, locators.folder_name, {"x": ".", "a/b/x": "a/b", "/x": ""})


def test_extracts_raw_and_literal_assignment_values(spark):
    def extract_raw_and_literal(recipe):
        raw = recipes.assigned_text(recipe, "pkgname")
        return F.array(raw, recipes.literal_value(raw))

    cases = {
        "pkgname=foo": ["foo", "foo"],
        "_pkgname=x\npkgname=foo": ["foo", "foo"],
        "# pkgname=foo": [None, None],
        "pkgname=": [None, None],
        "pkgname=foo # c": ["foo ", "foo"],
        "pkgname='foo'\r\n": ["'foo'\r", "foo"],
        "pkgname='a#b'": ["'a", None],
        "pkgname=(a b)": ["(a b)", None],
        "pkgname=a\npkgname=b": ["a\nb", None],
        "_pkgname=a; pkgname=b": ["a; pkgname=b", None],
        "#\rpkgname=a": [None, None],
        "épkgname=a": ["a", "a"],
    }
    check(spark, extract_raw_and_literal, cases)


def test_static_version_keeps_zero_epoch_and_rejects_non_literal_epoch(spark):
    cases = {
        "": "1.0-1",
        "epoch=": "1.0-1",
        "epoch=0": "0:1.0-1",
        "epoch='2'": "2:1.0-1",
        "epoch=$e": None,
    }
    check(
        spark,
        lambda epoch: recipes.static_version(
            F.concat(F.lit("pkgver=1.0\npkgrel=1\n"), epoch)
        ),
        cases,
    )


def test_detects_vcs_packages_by_suffix(spark):
    cases = {
        "a-git": True,
        "a-hg": True,
        "a-github": False,
        "git": False,
        "a-GIT": False,
        "a-svn\n": False,
    }
    check(spark, recipes.is_vcs, cases)


def test_splits_package_filename_on_last_three_hyphens(spark):
    def parse_package_path(path):
        extractors = (
            package_files.stem,
            package_files.package_name,
            package_files.version,
            package_files.tail,
        )
        return F.when(
            package_files.is_well_formed(path),
            F.array(*(extract(path) for extract in extractors)),
        )

    cases = {
        "/my-p/é-ng-2:0.1-1-any.pkg.tar.zst": [
            "/my-p/é-ng",
            "é-ng",
            "2:0.1-1",
            "any.pkg.tar.zst",
        ],
        "--1-1-x": ["-", "-", "1-1", "x"],
        **dict.fromkeys(
            ["-1-1-x", "/p/-1-1-x", "/a-b/c-1-x", "a--1-x", "a-1-1-", "a-1-1-x/y", None]
        ),
    }
    check(spark, parse_package_path, cases)


def test_splits_lines_on_line_feeds_only(spark):
    cases = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\n\nb\n": ["a\r", "", "b"],
        "a\n\n": ["a", ""],
        None: None,
    }
    check(spark, text.lines, cases)
    check(
        spark,
        text.line_count,
        {
            content: None if lines is None else len(lines)
            for content, lines in cases.items()
        },
    )


def test_is_text_requires_valid_utf8_without_null_bytes(spark):
    cases = {
        b"": True,
        "é".encode(): True,
        b"a\0": False,
        b"\xe9": False,
        b"\xc0\x80": False,
        b"\xed\xa0\x80": False,
    }
    check(spark, text.is_text, cases, "binary")


def test_is_json_requires_exactly_one_valid_json_value(spark):
    valid = ["null", "1", " {}\n", '{"a":1,"a":2}', '["]"]']
    invalid = [
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
        '{"a":NaN}',
        "[1,]",
        '"\t"',
        '{"a":',
    ]
    check(
        spark,
        replies.is_json,
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )


def test_package_base_requires_non_empty_string_in_first_result(spark):
    cases = {
        '{"results":[{"PackageBase":"\\u00e9"},5]}': "é",
        '{"x":1,"x":2,"results":[{"PackageBase":"b"}]}': "b",
        '{"results":[{},{"PackageBase":"b"}]}': None,
        '{"results":[{"PackageBase":5}]}': None,
        '{"results":[{"PackageBase":""}]}': None,
        '{"Results":[{"PackageBase":"b"}]}': None,
        '{"v":1,"v":2,"results":[{"PackageBase":"12"}]}': "12",
        '{"v":1,"v":2,"results":[{"PackageBase":12}]}': None,
        '{"v":1,"v":2,"results":[{"PackageBase":{"b":"c"}}]}': None,
        '{"v":1,"v":2,"results":[{"PackageBase":["b"]}]}': None,
        '{"results":{"PackageBase":"b"}}': None,
        '[{"results":[{"PackageBase":"b"}]}]': None,
    }
    check(spark, replies.package_base, cases)


def test_normalizes_ansi_codes_numbers_and_whitespace_in_log_messages(spark):
    check(
        spark, logs.messages, {"\x1b[1;31m step 12\x1b[0m3 \r\n\t\nx": ["step 0", "x"]}
    )


def test_key_id_requires_exactly_sixteen_hex_digits(spark):
    # The key IDs are synthetic test data.
    log = "unknown key 00112233aabbccdd, unknown key 00112233AABBCCDD unknown key 00112233AABBCCDDE"
    check(spark, logs.unknown_keys, {log: ["00112233AABBCCDD"]})


@pytest.mark.parametrize(
    ("expression", "expected"),
    [(times.utc_date, date(2025, 3, 1)), (times.utc_month, "2025-03")],
)
def test_utc_date_and_month_ignore_session_time_zone(
    cluster_like, expression, expected
):
    check(
        cluster_like,
        expression,
        {datetime(2025, 3, 1, tzinfo=UTC): expected},
        "timestamp",
    )
