"""Tests for resolving a recipe's shell variables statically, without executing it."""

import random

import pytest
from pyspark.sql import functions as F

from pinfold.commands.build import schedule_builds
from pinfold.functions import shell
from pinfold.plans.recipes import recipe_depends, resolve_computed_recipes
from tests.support import to_multiset, evaluate_expression, records, run_reference_sql

# Maps each script to the elements of x after a shell executes it.
RESOLVABLE_CASES = {
    "": [],
    "x=1": ["1"],
    "x=": [""],
    "x=1\r\nx+=.p2\r\n": ["1.p2"],
    "a=1; x=${a}_$a # x=2": ["1_1"],
    "a=1\nx='$a'\"$a\"\\$": ["$a1$"],
    'x="a # b;c"': ["a # b;c"],
    "x=a#b": ["a#b"],
    "x=$never_set-1": ["-1"],
    "a=1\nx=$a\na=2": ["1"],
    "export x=1": ["1"],
    "b=k\nx=($b \"$b-doc\"  # it's split\n  'c d')": ["k", "k-doc", "c d"],
    "b=k\nx=($b{,-doc})\nx+=(z)": ["k", "k-doc", "z"],
    'a=(p q)\nx=("${a[@]}" ${a[1]} $a)': ["p", "q", "q", "p"],
    "x=(p q)\nx=r": ["r", "q"],
    "a=v1.2.3\nx=(${a#v} ${a##*.} ${a%.*} ${a%%.*})": ["1.2.3", "3", "v1.2", "v1"],
    "a=v1.2.3\nx=(${a//./_} ${a/./} ${a^^})": ["v1_2_3", "v12.3", "V1.2.3"],
    "a=1\nx=${a:-2}${b:-3}${a:+4}${b:+5}": ["134"],
    'x=1\n[ -n "$n" ] && x=2': ["1"],
    'n=y\nx=1\n[ -n "$n" ] && x=2': ["2"],
    'x=1\n[ -n "$n" ] && x=2 || x=3': ["3"],
    "a=k\nif [[ $a == j ]]; then x=1; elif [[ $a != j ]]; then x=2; else x=3; fi": [
        "2"
    ],
    "if true; then\n if false; then\n  x=1\n else\n  x=2\n fi\nelse\n x=3\nfi": ["2"],
    "x=1\nbuild() {\n  x=2\n}\npackage_a-b() { x=3; }\nfunction f {\n x=4\n}\nx+=5": [
        "15"
    ],
    "x=1\nbuild() {\n  make\n  }\nx=2\npackage() {\n  :\n}": ["2"],
    "x=1\nbuild() {\n  cat <<'END' > conf\nit's {\n}\nx=9\nEND\n}": ["1"],
    "x=1\nbuild() {\n  make || {\n    echo '\n}' {a,b} # it's }\n}\n  x=9\n}": ["1"],
    "x=1\nbuild() {\n" + "a || {\n" * 40 + "x=9\n" + "}\n" * 41 + "x+=2": ["12"],
    "x=1\nbuild() {\n  inner() { { x=8; } }\n  x=9\n}\nx+=2": ["12"],
    "x=1\nbuild() (\n  x=$(date)\n)\nx+=2": ["12"],
    "y=$(date)\nx=1": ["1"],
    "x=$(date)\nx=1": ["1"],
    "for i in 1 2; do y=$i; done\nx=1": ["1"],
    "x=\\\n1": ["1"],
}

UNRESOLVABLE_CASES = [
    "x=$(date)",
    "x=`date`",
    "x=$((1 + 1))",
    "a=$(date)\nx=v$a",
    "x=(a $(date))",
    "x=$CARCH",
    "x=1\n[ -e /etc ] && x=2",
    "x=1\nif grep -q a b; then x=2; fi",
    "x=1\nfor i in 1 2; do x=$i; done",
    "for i in 1 2; do :; done\nx=$i",
    "x=1\ncase $a in\n  b) x=2 ;;\nesac",
    "x=1\nsource ./versions",
    "x=1\nprintf -v x %s 2",
    "declare -i n; n=1+1; x=$n",
    "x=1\nbuild() {\n  make\nx=2",
    "x=1\nbuild() (\n  case $a in\n    b) y=1 ;;\n  esac\n  x=2\n)",
    "eval y\nx=$y",
    "a=123\nx=${a:1}",
    "x=(a)\nx[1]=b",
    "x=1\nbump() {\n  x=2\n}\nbump",
]

# Scripts in which some elements of x cannot be resolved (shown as None).
PARTIALLY_RESOLVABLE_CASES = {
    "x=(a $(date) b)": ["a", None, "b"],
    "x=(a)\n[[ $CARCH == arm ]] && x+=(b)\nx+=(c)": ["a", None, "c"],
    "x=(a)\nfor i in 1 2; do x+=($i); done": ["a", None],
    'y=("p=$(date)" q)\nx=("${y[@]}" r)': [None, "q", "r"],
    "x=(a)\n[ -e /etc ] && x=(b)": [None],
    "x=(a)\nsource ./more\nx+=(b)": [None, "b"],
}


def words_of(script):
    return shell.elements(shell.final_variables(script, ["x"]), F.lit("x"))


@pytest.fixture(scope="module")
def words_of_x(spark):
    scripts = [*RESOLVABLE_CASES, *UNRESOLVABLE_CASES]
    return dict(zip(scripts, evaluate_expression(spark, words_of, scripts)))


@pytest.mark.parametrize("script", RESOLVABLE_CASES)
def test_constant_folding_matches_shell_semantics(words_of_x, script):
    assert words_of_x[script] == RESOLVABLE_CASES[script]


@pytest.mark.parametrize("script", UNRESOLVABLE_CASES)
def test_unresolvable_variable_is_null(words_of_x, script):
    assert words_of_x[script] is None


def test_unresolved_array_element_does_not_affect_other_elements(spark):
    def extract_known_elements(script):
        return shell.known_elements(shell.final_variables(script, ["x"]), F.lit("x"))

    assert evaluate_expression(
        spark, extract_known_elements, list(PARTIALLY_RESOLVABLE_CASES)
    ) == list(PARTIALLY_RESOLVABLE_CASES.values())


def test_extracts_literal_dependencies_despite_conditionals_or_nested_braces(
    spark, inputs, tmp_path
):
    base_recipe = "pkgver=1\npkgrel=1\ndepends=(ghost zlib)\n"
    recipe_texts = {
        "picky": base_recipe + "[[ $CARCH == x86_64 ]] && makedepends+=(nasm)",
        "deep": base_recipe + "build() {\n" + "{\n" * 4 + "make\n" + "}\n" * 5,
    }
    input_dir = inputs(
        packages=[(name, "u", f"{name}/PKGBUILD", "r") for name in recipe_texts],
        tree_files=[
            ("u", "r", f"{name}/PKGBUILD", text.encode())
            for name, text in recipe_texts.items()
        ],
        repo_lines=[(1, "core zlib 1-1", [])],
    )
    dependencies_df = recipe_depends(spark, input_dir, str(tmp_path))
    assert to_multiset(dependencies_df, "name", "requirement") == to_multiset(
        [(name, dep) for name in recipe_texts for dep in ("ghost", "zlib")]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "unreadable"))) == to_multiset(
        [("picky", "literal")]
    )
    assert to_multiset(schedule_builds(spark, input_dir)) == to_multiset(
        [(name, "unbuilt", 0, "ghost", "blocked") for name in recipe_texts]
    )


def test_resolves_recipe_outputs_and_version_per_package(spark, inputs):
    recipe_texts = {
        "split": "_v=2\npkgbase=zoo\npkgname=(split $pkgbase-doc)\nepoch=1\npkgver=$_v.0\npkgrel=3",
        "plain": "pkgname=other\npkgver=1\npkgrel=1",
        "moving": "pkgname=moving\npkgver=0\npkgrel=1\npkgver() {\n  describe\n}",
        "boxed": "pkgname=boxed\npkgver=0\npkgrel=1\npkgver() ( describe )",
        "dated": "pkgname=dated\npkgver=$(date)\npkgrel=1",
    }
    input_dir = inputs(
        packages=[
            (name, "u", f"{name}/PKGBUILD", "r") for name in [*recipe_texts, "lost"]
        ],
        tree_files=[
            ("u", "r", f"{name}/PKGBUILD", text.encode())
            for name, text in recipe_texts.items()
        ]
        * 2,
    )
    assert to_multiset(resolve_computed_recipes(spark, input_dir)) == to_multiset(
        [
            ("split", "zoo", ("split", "zoo-doc"), True, "1:2.0-3", "computed"),
            ("plain", "other", ("other",), False, "1-1", "literal"),
            ("moving", "moving", ("moving",), True, "0-1", "dynamic"),
            ("boxed", "boxed", ("boxed",), True, "0-1", "dynamic"),
            ("dated", "dated", ("dated",), True, None, "unresolved"),
            ("lost", None, None, None, None, "recipe_missing"),
        ]
    )


def test_resolved_versions_match_observed_versions(spark, sample_folder):
    versions = records(run_reference_sql(sample_folder, "recipe_versions"))
    observed = {
        row["name"]: row["version"] for row in versions if row["basis"] == "observed"
    }
    resolved = [
        row
        for row in records(resolve_computed_recipes(spark, sample_folder))
        if row["name"] in observed
    ]
    for resolution in ("literal", "computed"):
        matching_rows = [row for row in resolved if row["resolution"] == resolution]
        assert len(matching_rows) >= 10
        assert all(row["version"] == observed[row["name"]] for row in matching_rows)


def test_long_or_malformed_scripts_do_not_fail_job(spark):
    # The scripts are deliberately corrupted for the test.
    rng = random.Random(3)
    fragments = [
        *"x=$'\"`\\(){}[]#;&|*?/%, \n",
        "x=",
        "x+=(",
        "${x",
        "${x//",
        "if ",
        "then ",
        "fi",
        "[ -n ",
        "[0]",
        "é",
    ]
    scripts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1_500)
    ]
    long_script = (
        "a=(" + "'word' " * 20_000 + ')\nb="' + "\\$" * 20_000 + '"\nx=${a[19999]}'
    )
    results = evaluate_expression(spark, words_of, [*scripts, long_script])
    assert results[-1] == ["word"]
