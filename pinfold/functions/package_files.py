"""Expressions for parsing package file paths: ``/folder/name-pkgver-pkgrel-arch.extension``.

The last three hyphens separate the stem (folder and name), ``pkgver``, ``pkgrel`` and the tail
(architecture and extension). Parsed components are valid only when :func:`is_well_formed` is true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions of installable archives. Excludes signatures and leftover files.
ARCHIVE_SUFFIX = r"\.pkg\.tar\.(?:zst|xz)\z"


def is_well_formed(path: Column) -> Column:
    """Return whether a path has all four components; false for null."""
    return path.isNotNull() & path.rlike(r"[^/]-[^-/]++-[^-/]++-[^-/]++\z")


def is_installable(path: Column) -> Column:
    """Return whether a path has a package archive extension."""
    return path.rlike(ARCHIVE_SUFFIX)


def stem(path: Column) -> Column:
    """Extract the folder and package name."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "-", -3)) - 1)


def package_name(path: Column) -> Column:
    """Extract the package name without its folder."""
    return F.substring_index(stem(path), "/", -1)


def version(path: Column) -> Column:
    """Extract ``pkgver-pkgrel``, including the epoch if present."""
    return F.substring_index(F.substring_index(path, "-", -3), "-", 2)


def tail(path: Column) -> Column:
    """Extract the architecture and extension."""
    return F.substring_index(path, "-", -1)
