"""Expressions for parsing locators (``source[#folder][!name]``), source URLs and repository paths."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinfold.functions.recipes import RECIPE_FILE
from pinfold.functions.text import capture, null_if_empty

# URL schemes that identify a locator as a Git URL. Any other locator is a registry package name.
GIT_SCHEMES = ("ssh", "git", "https")


def names_registry_package(locator: Column) -> Column:
    """Return whether the locator's source is a registry package name rather than a URL."""
    return ~locator.rlike(rf"\A(?:{'|'.join(GIT_SCHEMES)})://")


def source(locator: Column) -> Column:
    """Extract the registry package name or Git URL, appending ``.git`` to URLs that lack it."""
    raw_source = F.regexp_extract(locator, r"\A[^#!]*", 0)
    is_normalized = names_registry_package(locator) | raw_source.endswith(".git")
    return F.when(is_normalized, raw_source).otherwise(
        F.concat(raw_source, F.lit(".git"))
    )


def name_hint(locator: Column) -> Column:
    """Extract the name of the package selected from a split recipe, or null if absent."""
    return capture(locator, r"(?s)!(.*)")


def recipe_path(locator: Column) -> Column:
    """Return the recipe's path within its repository. The locator may specify the folder or the file."""
    without_hint = F.regexp_replace(locator, r"![^!]*\z", "")
    raw_folder = F.regexp_extract(without_hint, rf"(?s)#(.*?)(?:{RECIPE_FILE})?\z", 1)
    folder = null_if_empty(F.regexp_replace(raw_folder, r"\A/|/\z", ""))
    return F.concat_ws("/", folder, F.lit(RECIPE_FILE))


def folder_prefix(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string at the repository root."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def folder_name(path: Column) -> Column:
    """Return the path before its last slash, or ``.`` at the repository root."""
    return F.when(~path.contains("/"), ".").otherwise(
        F.regexp_extract(path, r"(?s)\A(.*)/", 1)
    )


def enclosing_prefixes(path: Column) -> Column:
    """Return every ancestor :func:`folder_prefix` of a path, so prefix matching can use an equi-join."""
    depths = F.sequence(F.lit(0), F.regexp_count(path, F.lit("/")))

    def get_prefix(depth: Column) -> Column:
        folder = F.call_function("substring_index", path, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(folder, F.lit("/")))

    return F.transform(depths, get_prefix)


def registry_url(base: Column, registry_host: str) -> Column:
    """Build the registry's Git URL for a recipe base."""
    return F.concat(F.lit(f"https://{registry_host}/"), base, F.lit(".git"))


def registry_base(git_url: Column, registry_host: str) -> Column:
    """Extract the recipe base from a :func:`registry_url`, or return null for any other URL."""
    pattern = rf"(?s)\Ahttps://{re.escape(registry_host)}/(.*)\.git\z"
    return F.when(git_url.rlike(pattern), F.regexp_extract(git_url, pattern, 1))


def origin_label(git_url: Column, registry_host: str, forge_host: str) -> Column:
    """Format a source for reports as ``AUR``, ``Github (owner/repo)`` or ``Git (URL)``."""

    def contains_host(host: str) -> Column:
        return git_url.rlike("(?i)" + re.escape(host))

    without_suffix = F.left(git_url, F.length(git_url) - len(".git"))
    slug = F.substr(
        without_suffix, F.instr(git_url, forge_host) + len(forge_host + "/")
    )
    return (
        F.when(contains_host(registry_host), "AUR")
        .when(contains_host(forge_host), F.concat(F.lit("Github ("), slug, F.lit(")")))
        .otherwise(F.concat(F.lit("Git ("), git_url, F.lit(")")))
    )
