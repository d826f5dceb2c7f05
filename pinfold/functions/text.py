"""General-purpose text expressions.

Patterns in this package anchor with ``\\A`` and ``\\z``, because ``$`` also matches before a trailing
newline.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD = r"[^ \t\r\n]+"


def null_if_empty(text: Column) -> Column:
    """Convert an empty string to null. Avoids ``nullif``, which evaluates its input twice inside a conditional."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def capture(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def fields(line: Column) -> Column:
    """Split text into non-empty fields on spaces, tabs and line breaks."""
    return matches(line, FIELD)


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, regardless of how many downstream filters use it.

    The optimizer inlines a projected expression into every filter that it pushes down. Wrapping the
    expression in a generator blocks this predicate pushdown.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside conditionals or lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def is_text(content: Column) -> Column:
    """Return whether the content is valid UTF-8 with no NUL bytes."""
    text = content.cast("string")
    return F.is_valid_utf8(text) & ~text.contains("\0")


def as_text(content: Column) -> Column:
    """Decode the content as UTF-8, or return null for a binary file."""
    return F.when(is_text(content), content.cast("string"))


def lines(text: Column) -> Column:
    """Split text on line feeds, ignoring one trailing line feed. Carriage returns are preserved."""
    split_lines = F.split(F.regexp_replace(text, r"\n\z", ""), "\n")
    return F.when(text == "", F.array()).otherwise(split_lines)


def line_count(text: Column) -> Column:
    """Count the lines that :func:`lines` would return, without building the array."""
    n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return n_newlines + has_unterminated_line.cast("long")


def digest(content: Column) -> Column:
    """Compute the SHA-256 hash used to compare file contents."""
    return F.sha2(content, 256)
