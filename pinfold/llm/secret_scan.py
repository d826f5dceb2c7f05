"""Detect and redact credentials, including those inside nested URL, Unicode, base64 and compressed encodings.

The scan is a single pass with no shuffle. A linear-time prefilter over each chunk skips the texts that no rule or
decoder could match. The remaining texts are decoded, every layer is scanned with all rules, and findings are
mapped back to their offsets in the original text.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm.decoding import MAY_BE_ENCODED, Layer, decode_layers
from pinfold.llm.tasks import Columns, make_text_udf


class Rule(NamedTuple):
    """A detection rule. A match is reported if its capture ``group`` has at least ``min_length`` characters."""

    pattern: re.Pattern
    min_length: int = 0
    group: int = 0


def _compile_rule(pattern: str, min_length: int = 0, group: int = 0) -> Rule:
    return Rule(re.compile(pattern, re.ASCII), min_length, group)


# An ASCII-armoured private key: a BEGIN marker, optional headers, base64 lines and, unless truncated, an END marker.
# Its lines may also be separated by spaces or by the escaped newlines of a string literal.
PEM_LABEL_SUFFIX = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
BREAK = r"(?:\s|\\+[rn])"
KEY_DIGIT = "[A-Za-z0-9+/=]"
KEY_HEADER = r"(?:Proc-Type|DEK-Info): [^\s\\]+|(?:Version|Comment|Hash|Charset|MessageID): [^\r\n\\]{0,200}"
PRIVATE_KEY = (
    f"-----BEGIN {PEM_LABEL_SUFFIX}(?:{BREAK}+(?:{KEY_HEADER})){{0,4}}"
    f"{BREAK}*{KEY_DIGIT}{{24,}}(?:{BREAK}+{KEY_DIGIT}{{24,}})*"
    f"(?:(?:{BREAK}+{KEY_DIGIT}+){{0,2}}{BREAK}*-----END {PEM_LABEL_SUFFIX})?"
)
# Credential patterns by kind. Findings with the same start offset are listed in this order.
RULES = {
    "assign": _compile_rule(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        group=2,
    ),
    "access": _compile_rule(r"AKIA[A-Z0-9]+", 16),
    "hex": _compile_rule(r"[0-9a-f]{32,}"),
    "private_key": _compile_rule(PRIVATE_KEY),
    "bearer": _compile_rule(r"Bearer [A-Za-z0-9._~+/=-]{20,}"),
}
KINDS = list(RULES)
PREFILTER_PATTERN = "|".join(
    [MAY_BE_ENCODED, *(rule.pattern.pattern for rule in RULES.values())]
)
FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)


class Finding(NamedTuple):
    """A span of the original text (in code points, end exclusive) and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def _scan_layer(layer: Layer) -> Iterator[Finding]:
    for kind, rule in RULES.items():
        for match in rule.pattern.finditer(layer.text):
            if len(match[rule.group]) >= rule.min_length:
                yield Finding(kind, *layer.origin(*match.span()), layer.path)


def scan_text(text: str) -> list[Finding]:
    """Return all findings sorted by start and kind, deduplicated across layers by keeping the outermost."""
    findings_by_key = {}
    for layer in decode_layers(text):
        for finding in _scan_layer(layer):
            findings_by_key.setdefault(
                (finding.start, KINDS.index(finding.kind), finding.end), finding
            )
    return [findings_by_key[key] for key in sorted(findings_by_key)]


def _scan(texts: pa.Array) -> Columns:
    findings = [[]] * len(texts)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN).fill_null(False)
    ):
        findings[row] = scan_text(texts[row].as_py())
    return {"findings": findings}


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def _redact(texts: pa.Array, mask: str) -> Columns:
    row_findings = enumerate(_scan(texts)["findings"])
    return {
        "text": [
            _mask_findings(texts[row].as_py(), findings, mask) if findings else None
            for row, findings in row_findings
        ]
    }


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, each with ``kind``, ``start``, ``end`` and enclosing ``layers``.

    Within a layer, matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Encodings
    of any depth and size are decoded in bounded memory, so run time grows with the decoded size. A secret inside an
    archive is reported with the span of the whole archive.

    A null or empty text has no findings, and texts are scanned in full regardless of length. Duplicate rows and rows
    with a null ID are scanned as usual, other columns are ignored, and empty input returns no rows.
    """
    scan_udf = make_text_udf(_scan, f"findings {FINDINGS_TYPE}")
    return documents.select(
        "doc_id",
        scan_udf(F.make_valid_utf8(F.col("text").cast("string"))).findings.alias(
            "findings"
        ),
    )


def redact_secrets(documents: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping spans share one mask. Texts without findings, including nulls, are returned unchanged.
    """
    text = F.col("text").cast("string")
    redact_udf = make_text_udf(partial(_redact, mask=mask), "text string")
    return documents.withColumn(
        "text", F.coalesce(redact_udf(F.make_valid_utf8(text)).text, text)
    )
