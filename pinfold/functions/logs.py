"""Expressions for parsing and normalizing build logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinfold.functions.text import matches

# Error printed by the build tool when a source's signing key is missing on the builder.
SIGNATURE_FAILURE = "One or more PGP signatures could not be verified"
UNKNOWN_KEY = r"unknown key ([0-9A-Fa-f]{16})(?![0-9A-Fa-f])"
COLOUR_CODE = r"\x1b\[[0-9;]*m"


def needs_key(log: Column) -> Column:
    """Return whether a log contains the signature verification error; false for a null log."""
    return F.coalesce(log.contains(SIGNATURE_FAILURE), F.lit(False))


def unknown_keys(log: Column) -> Column:
    """Extract the distinct key IDs that a log reports as unknown, in uppercase."""
    return F.array_distinct(
        F.transform(matches(log, UNKNOWN_KEY, 1), lambda key: F.upper(key))
    )


def normalize_log(log: Column) -> Column:
    """Strip ANSI colour codes from a log and replace every number with 0."""
    return F.regexp_replace(F.regexp_replace(log, COLOUR_CODE, ""), "[0-9]+", "0")


def messages(log: Column) -> Column:
    """Return the trimmed, non-blank lines of a log after applying :func:`normalize_log`."""
    return matches(normalize_log(log), r"[^ \t\r\n](?:[^\n]*[^ \t\r\n])?")


def extract_bigrams(log: Column) -> Column:
    """Extract distinct word bigrams after applying :func:`normalize_log`. Bigrams do not span lines."""
    normalized_log = normalize_log(F.replace(log, F.lit("\r")))
    return F.array_distinct(matches(normalized_log, r"(?<!\S)(?=(\S++[ \t]++\S++))", 1))
