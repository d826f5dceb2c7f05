"""Static metadata extraction from build recipes. Recipes are untrusted code and are never executed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinfold.functions.text import capture, matches, null_if_empty

RECIPE_FILE = "PKGBUILD"

# Variables that define a package's name and version.
IDENTITY_VARIABLES = ("pkgname", "pkgbase", "pkgver", "pkgrel", "epoch")

# Variables that list a package's runtime, build and test dependencies.
REQUIREMENT_VARIABLES = ("depends", "makedepends", "checkdepends")

# Name suffixes of packages whose version tracks a version control repository.
VCS_SUFFIXES = ("bzr", "git", "hg", "svn")


def is_recipe(path: Column) -> Column:
    """Return whether a path is a recipe file. Both conditions support Parquet predicate pushdown."""
    return (path == RECIPE_FILE) | path.endswith("/" + RECIPE_FILE)


def is_vcs(name: Column) -> Column:
    """Return whether a package name has a VCS suffix, meaning its version tracks a source repository."""
    return name.rlike(rf"-(?:{'|'.join(VCS_SUFFIXES)})\z")


def strip_comments(text: Column) -> Column:
    """Remove everything from the first ``#`` to the end of each line."""
    return F.regexp_replace(text, r"#[^\n]*", "")


def assigned_text(text: Column, variable: str) -> Column:
    """Return the text after the first ``variable=`` on each assignment line, joined by newlines, or null.

    A line counts as an assignment if that occurrence or a later one starts at a word boundary. The
    pattern begins with a literal prefix so the regex engine can skip ahead. It consumes the rest of
    the line in either case, so no line is scanned twice.
    """
    assignment = f"{variable}="
    word_boundary = rf"(?<!\w{assignment})|(?=[^\n]*?(?<!\w){assignment})"
    values = matches(
        strip_comments(text), rf"{assignment}(?:(?:{word_boundary})([^\n]*)|[^\n]*)", 1
    )
    return null_if_empty(F.array_join(F.array_remove(values, ""), "\n"))


def literal_value(raw_value: Column) -> Column:
    """Return a single-word literal with its quotes removed, or null if it requires shell evaluation."""
    return capture(
        raw_value, r"""\A[ \t\r]*(["']?)([A-Za-z0-9@._+~-]+)\1[ \t\r]*\z""", 2
    )


def full_version(
    has_epoch: Column, epoch: Column, pkgver: Column, pkgrel: Column
) -> Column:
    """Build ``[epoch:]pkgver-pkgrel``, or return null if a required component is null."""
    prefix = F.when(~has_epoch, "").otherwise(F.concat(epoch, F.lit(":")))
    return F.concat(prefix, pkgver, F.lit("-"), pkgrel)


def static_version(text: Column) -> Column:
    """Extract a recipe's literal version, or null if any component is computed."""
    epoch, pkgver, pkgrel = (
        assigned_text(text, variable) for variable in ("epoch", "pkgver", "pkgrel")
    )
    return full_version(
        epoch.isNotNull(), *(literal_value(part) for part in (epoch, pkgver, pkgrel))
    )


def download_hosts(text: Column) -> Column:
    """Extract the distinct URL hosts in lowercase, ignoring comments."""
    hosts = matches(strip_comments(text), r"://([A-Za-z0-9.-]+)", 1)
    return F.array_distinct(F.transform(hosts, lambda host: F.lower(host)))


def signing_keys(text: Column) -> Column:
    """Extract a recipe's trusted signing key IDs. A key ID is the last 16 hex digits of its fingerprint."""
    declared_keys = F.array_join(
        matches(strip_comments(text), r"(?<!\w)validpgpkeys\+?=\(([^)]*)\)", 1), " "
    )
    return F.array_distinct(
        matches(F.upper(declared_keys), r"[0-9A-F]{16}(?![0-9A-F])")
    )
