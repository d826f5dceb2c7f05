"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa

from tests.support import frame

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ra", "ti", "vo", "ür", "én", "sha", "ble"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Ünï\u00a0cödé 😀 İ \u2028 \0 \x1c end",
    "a " * 300,
    "w" * 5000,
]

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "node",
    "size",
    "score",
    "hits",
    "name",
    "leaf",
    "variant",
    "n_words",
    "epoch",
    "odd.name",
]
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def tokenize(text, pattern=r"[^\x20\x09-\x0D]+", lower=False):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER if lower else {}))


def get_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def table(session, rows, schema=DOCUMENTS_SCHEMA):
    """Create a three-partition DataFrame with extra columns whose names could collide with an operator's own."""
    df = frame(session, schema, rows)
    extra_columns = [
        f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).repartition(3)


def strings(texts):
    return pa.array(texts, pa.string())
