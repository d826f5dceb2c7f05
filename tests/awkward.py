"""Small input tables sampled from pools of edge-case values, with many ties, duplicates and nulls.

All data is synthetic, including the key IDs and the deliberately corrupted text.
"""

import json
import random
from datetime import timedelta

from tests.support import june_timestamp

NAMES = [
    "ant",
    "ant-docs",
    "bee",
    "bee-git",
    "cat-svn",
    "cat-github",
    "Dog",
    "dog",
    "élan",
    "elan",
    "eel",
    "fox-hg",
]
NAMES += ["gnu", "gnu2", "hen", "ibis", "jay", "🐝kit", "kit", "lark"]
UNKNOWN_NAMES = [
    "",
    " ant",
    "ANT",
    "ÉLAN",
    "newt",
    "owl",
    "pika",
    "an",
    "bea",
    "lrak",
    "quail-git",
]
VERSIONS = ["1.0-1", "1.0-2", "0:1.0-1", "10-1"]
HOSTS = ["alpha", "beta", "007", "sëven/up", "vm1", "vm2", "vm3", "vm4", "vm5", "vm6"]
REVS = ["r1", "r2", "r3"]
URLS = [
    "https://registry.test/ant.git",
    "https://registry.test/newt.git",
    "https://forge.test/zoo/all.git",
]
URLS += ["https://FORGE.test/zoo/one.git", "ssh://h/r.git"]
RECIPE_PATHS = ["PKGBUILD", "pkgs/a/PKGBUILD", "pkgs/a2/PKGBUILD", "my é/PKGBUILD"]
OTHER_PATHS = [
    "pkgs/a/fix.patch",
    "pkgs/a/deep/x",
    "pkgs/a2/icon",
    "oldPKGBUILD",
    "README",
]
OTHER_CONTENTS = [
    b"",
    b"\n",
    b"a\nb",
    b"a\nb\n",
    b"b\na\n",
    b"a\r\nb\r\n",
    b"a\na\n\nb\n",
    b"\x00\x01",
    b"\xff\xfe",
    b"\xed\xa0\x80",
]
SIGNATURE_FAILURE = "One or more PGP signatures could not be verified"
LOG_LINES = [
    SIGNATURE_FAILURE,
    SIGNATURE_FAILURE.lower(),
    "unknown key 00112233aabbccdd",
    "unknown key 00112233AABBCCDD.",
    "unknown key 00112233AABBCCDDE",
    "unknown key ffffffffffffffff",
    "\x1b[1;31merror\x1b[0m 404 at 1\x1b[m2\r",
    " \t",
    " out of space ",
]
REPLY_BODIES = [
    None,
    "",
    "<html>",
    '{"results":[{"Pack',
    "[]",
    "null",
    '{"results":[]}',
    '{"results":[{"PackageBase":7}]}',
]
REPLY_BODIES += [
    '{"results":[{"PackageBase":"ant"}]} junk',
    '{"results":[{"packagebase":"ant"}]}',
    '{"results":[3]}',
]


class RandomValueGenerator(random.Random):
    """Random generator for values shared by several tables."""

    def maybe(self, value, null_probability=0.12):
        return None if self.random() < null_probability else value

    def name(self):
        return self.choice(NAMES if self.random() < 0.8 else UNKNOWN_NAMES)

    def instant(self):
        day = self.choice([-84, -83, -61, -60, -31, -30, 0, 1, 2, 3])
        return june_timestamp(
            day,
            minutes=self.choice([0, 0, 30, 60, 91, 720, 1439]),
            microseconds=self.choice([0, 0, 0, 1]),
        )

    def some(self, value_factory, max_length):
        return self.maybe(
            [
                self.maybe(value_factory(), 0.05)
                for _ in range(self.randint(0, max_length))
            ]
        )

    def package_file(self, name=None):
        if self.random() < 0.1:
            return self.choice(
                [
                    "junk",
                    "/p/-1-1-any.pkg.tar.zst",
                    "/a-b/c-1-any",
                    "/p/ant--1-any",
                    "/p/ant-1-1-",
                ]
            )
        suffix = self.choice(
            ["any.pkg.tar.zst"] * 4 + ["any.pkg.tar.xz", "any.pkg.tar.zst.sig"]
        )
        directory = self.choice(["/p/", "/p/", "/p/", "/old-p/", ""])
        return f"{directory}{name or self.name()}-{self.choice(VERSIONS)}-{suffix}"

    def spaced(self, *fields):
        fields = self.choice([fields] * 8 + [fields[:-1], (), (*fields, "[installed]")])
        return self.maybe(
            self.choice(["", " "])
            + self.choice([" ", "\t", "  "]).join(fields)
            + self.choice(["", "\r"]),
            0.04,
        )

    def recipe(self):
        name = self.choice(NAMES + ["newt", "owl", "Pika"])
        lines = [
            self.choice(
                [
                    f"pkgname={name}",
                    f"pkgname='{name}' # x",
                    "pkgname=$_n",
                    f"_pkgname=x; pkgname={name}",
                ]
            ),
            self.choice(["", "", "", "pkgbase=zoo", "#pkgbase=zoo", "pkgbase="]),
            self.choice(
                [
                    "pkgver=1.0",
                    "pkgver=1.0",
                    ' pkgver="10"\r',
                    "pkgver=1\npkgver=2",
                    "pkgver='1.0\"",
                ]
            ),
            self.choice(["pkgrel=1", "pkgrel=1", "pkgrel=2\t"]),
            self.choice(["", "", "epoch=", "epoch=0", "epoch=$e"]),
            f"source=(https://{self.choice(['a.test', 'A.test', 'b.test', ''])}/x) # ftp://c.test",
            f"depends=('{NAMES[len(name) % len(NAMES)]}>=1' {name} {name} '')",
            f"validpgpkeys=('{'ab' * len(name)}00112233aabbccdd' # {'f' * 16}\n {'e' * 4 * len(name)})",
        ]
        return "\n".join(lines).encode() if self.random() < 0.95 else b"pkgname=\x00"

    def locator(self):
        source = self.choice(
            [
                self.name(),
                self.choice(UNKNOWN_NAMES),
                self.choice(URLS),
                self.choice(URLS)[:-4],
                "http://x",
            ]
        )
        path_fragment = self.choice(
            [
                "",
                "",
                "",
                "#",
                "#/",
                "#pkgs/a",
                "#/pkgs/a2/PKGBUILD",
                "#my é/",
                "#oldPKGBUILD",
            ]
        )
        return (
            source
            + path_fragment
            + self.choice(["", "", "", "!", "!Owl", "!a!b", "!n#d"])
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_request(rng, seq):
    kind = rng.choice(
        ["add"] * 5
        + ["recipe"] * 3
        + ["vcs"] * 3
        + ["build"] * 3
        + ["install"] * 2
        + ["other"]
    )
    if seq % 60 == 30:
        kind = "remove"
    argument = rng.locator() if kind == "add" else rng.name()
    offered = rng.maybe(rng.choice(REVS if kind == "recipe" else VERSIONS))
    approved = rng.choice([True, True, False, None])
    forced = rng.choice([True, False, False, None])
    return seq * 7, seq // 4, kind, argument, offered, approved, forced, rng.instant()


def _random_result(rng, run_id, position):
    name = rng.name()
    files = rng.some(lambda: rng.package_file(rng.choice([name, name, None])), 3)
    log = rng.maybe("\n".join(rng.choices(LOG_LINES, k=rng.randint(0, 6))))
    command = rng.choice(["build", "build", "upgrade", "install"])
    builder = rng.maybe(rng.choice(HOSTS[:2]))
    duration = rng.maybe(rng.choice([0, 5, 900, 70_000]))
    return (
        run_id,
        position,
        command,
        name,
        rng.choice([0, 0, 2, -1]),
        log,
        files,
        builder,
        rng.instant(),
        duration,
    )


def _random_dump(rng, host):
    captured_at = rng.instant()
    names = (
        NAMES[:9] + [rng.name() for _ in range(2)]
        if host.startswith("vm")
        else [rng.name() for _ in range(22)]
    )
    return [
        (
            host,
            captured_at,
            rng.spaced(name, rng.choice(VERSIONS)),
            rng.maybe(rng.random() < 0.55),
            rng.instant(),
        )
        for name in names + names[:9]
    ]


def _random_journal_entry(rng, seq):
    lock_fields = (
        rng.maybe(value, 0.06)
        for value in (rng.choice(URLS[1:3]), RECIPE_PATHS[0], rng.choice(REVS))
    )
    op = rng.choice(["add", "add", "update", "update", "update", "remove", "Add"])
    return seq * 3, rng.name(), op, *lock_fields, rng.instant(), rng.instant()


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = RandomValueGenerator(seed)
    trees = [(url, rev) for url in URLS for rev in REVS if rng.random() < 0.92]
    valid_replies = [
        json.dumps({"results": [{"PackageBase": base}, 1]}, indent=1)
        for base in ("ant", "newt", "é")
    ]
    empty_dump_row = (
        "vm6",
        june_timestamp(9),
        " ",
        True,
        june_timestamp(9) + timedelta(days=3),
    )
    return {
        "packages": [
            (
                name,
                rng.choice(URLS),
                rng.choice(RECIPE_PATHS * 3 + ["oldPKGBUILD"]),
                rng.maybe(rng.choice(REVS)),
            )
            for name in rng.sample(NAMES, 17)
        ],
        "fleet_hosts": [
            *zip(HOSTS[:4], ["north", None, "", "north"]),
            ("silent", "south"),
        ],
        "inventory_lines": rng.with_copies(
            [row for host in HOSTS * 3 for row in _random_dump(rng, host)]
            + [empty_dump_row]
        ),
        "repo_lines": [
            (
                line_no,
                rng.spaced(
                    rng.choice(["local"] * 4 + ["Local", "core"]),
                    rng.name(),
                    rng.choice(VERSIONS),
                ),
                rng.some(lambda: rng.name() + rng.choice(["", "", ">=1", "=2<3"]), 3),
            )
            for line_no in range(50)
        ],
        "requests": [_random_request(rng, seq) for seq in range(300)],
        "registry_replies": [
            (
                reply_id,
                rng.choice(NAMES + UNKNOWN_NAMES * 2),
                rng.choice(REPLY_BODIES + valid_replies * 7),
                rng.instant(),
            )
            for reply_id in range(70)
        ],
        "tree_files": rng.with_copies(
            [
                (*tree, path, rng.recipe())
                for tree in trees
                for path in RECIPE_PATHS
                if rng.random() < 0.9
            ]
            + [
                (*tree, path, rng.choice(OTHER_CONTENTS))
                for tree in trees
                for path in OTHER_PATHS
                if rng.random() < 0.7
            ]
        ),
        "head_fetches": [
            (
                fetch_id,
                rng.choice([*URLS, "git://gone"]),
                rng.maybe(rng.choice(REVS), 0.6 if fetch_id < 120 else 0.1),
                rng.instant(),
            )
            for fetch_id in range(140)
        ],
        "recipe_probes": [
            (
                probe_id,
                rng.name(),
                rng.choice(REVS),
                rng.maybe(rng.choice([*VERSIONS, ""])),
                rng.some(rng.package_file, 4),
                rng.instant(),
            )
            for probe_id in range(70)
        ],
        "run_results": rng.with_copies(
            [
                _random_result(rng, run_id, position)
                for run_id in range(60)
                for position in range(rng.randint(1, 5))
            ]
        ),
        "artifacts": [
            (path, rng.maybe(rng.choice([0, 5_000_000_000])), None)
            for path in sorted({rng.package_file() for _ in range(150)})
        ],
        "catalog_journal": rng.with_copies(
            [_random_journal_entry(rng, seq) for seq in range(120)]
        ),
    }
