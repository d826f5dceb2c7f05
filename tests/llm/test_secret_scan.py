"""Tests for detecting plaintext secrets and secrets in nested encodings. All credentials are fake."""

import base64
import bz2
import gzip
import json
import lzma
import random
import re
import tracemalloc
import zlib
from dataclasses import replace
from types import SimpleNamespace
from urllib.parse import quote

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinfold.llm import decoding
from pinfold.llm.decoding import decode_layers
from pinfold.llm.secret_scan import (
    PREFILTER_PATTERN,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, strings, table
from tests.support import to_multiset, records

SECRET = "password=made.up.1234"


def packed(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "light url": lambda text: quote(text, safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: re.sub(
        "[!-~]", lambda match: chr(ord(match[0]) + 0xFEE0), text
    ),
    "invisible": lambda text: "\u200b".join(text),
    "base64": packed(bytes),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    **{module.__name__: packed(module.compress) for module in (gzip, zlib, bz2, lzma)},
}


def reference_findings(text):
    assign_pattern = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


@given(st.lists(st.sampled_from(list(ENCODERS)), max_size=4))
@settings(deadline=None, max_examples=150, derandomize=True)
def test_detects_secret_in_nested_encodings_with_source_offsets(encodings):
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    text = f"é😀 {encoded} and so on\nnext line"
    assert ("assign", 3, 3 + len(encoded)) in [
        finding[:3] for finding in scan_text(text)
    ]
    assert pc.match_substring_regex(strings([text]), PREFILTER_PATTERN)[0].as_py()


def test_base64_span_covers_only_the_secret():
    encoded = base64.encodebytes(
        f"{'é' * 59} ({SECRET}) {'tail ' * 20}".encode()
    ).decode()
    (finding,) = scan_text(f"data/{encoded}")
    assert finding.layers == ("base64",)
    assert (
        base64.b64decode(f"data/{encoded}"[finding.start : finding.end] + "=").decode()
        == SECRET
    )


def test_detects_secret_across_base64_line_breaks():
    encoded = base64.encodebytes(f"{'x' * 50} {SECRET}".encode()).decode()
    assert [finding.kind for finding in scan_text(encoded)] == ["assign"]


def test_nesting_has_no_depth_limit():
    finding = scan_text("token%" + "25" * 200 + "3Dmade.up.1234")[0]
    assert (finding.kind, finding.layers) == ("assign", ("url",) * 201)


def test_cyclic_decoding_terminates():
    def reverse_text(layer):
        yield replace(layer, text=layer.text[::-1])

    assert [layer.text for layer in decode_layers("abc", [reverse_text])] == [
        "abc",
        "cba",
    ]


def test_self_containing_archive_is_decompressed_once(monkeypatch):
    identity_decompressor = SimpleNamespace(
        decompress=lambda data, _: data, unused_data=b"", eof=True
    )
    monkeypatch.setitem(decoding.DECOMPRESSORS, b"\x1f", lambda: identity_decompressor)
    assert [layer.path for layer in decode_layers("%1f%8b%08")] == [(), ("url",)]


def test_detects_secret_at_end_of_20mb_archive_in_bounded_memory():
    gzip_bomb = ENCODERS["gzip"](" " * 20_000_000 + SECRET)
    tracemalloc.start()
    findings = scan_text(f"see {gzip_bomb} there")
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [finding[:3] for finding in findings] == [
        ("assign", 4, 4 + len(gzip_bomb))
    ] and peak_bytes < 8_000_000


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(decoding, "PIECE_BYTES", 401)
    monkeypatch.setattr(decoding, "OVERLAP", 200)


@pytest.mark.parametrize("archive", ["gzip", "zlib", "bz2", "lzma"])
def test_detects_secret_across_archive_chunk_boundaries(small_pieces, archive):
    for padding in range(300, 410):
        for payload in (SECRET, ENCODERS["url"](SECRET), ENCODERS["gzip"](SECRET)):
            text = ENCODERS[archive](f"{'.' * padding} {payload} {'é' * 300}")
            assert [finding.kind for finding in scan_text(text)] == ["assign"]


@pytest.mark.parametrize(
    "between", ["light url", "url", "unicode", "entities", "base64", "bz2"]
)
def test_nested_archive_spanning_many_chunks_is_fully_scanned(small_pieces, between):
    inner = ENCODERS["gzip"](f"{generate_text(random.Random(0), 2000)} {SECRET}")
    text = ENCODERS["zlib"](f"first {ENCODERS[between](inner)} last")
    assert len(inner) > 10 * decoding.PIECE_BYTES and [
        finding[:3] for finding in scan_text(text)
    ] == [("assign", 0, len(text))]


def test_detects_secret_in_concatenated_archives_embedded_in_text():
    clean_archive, secret_archive = (
        quote(gzip.compress(text.encode(), mtime=0))
        for text in ("Nothing to see here.", SECRET)
    )
    prefix = f"see ?data={clean_archive}"
    (finding,) = scan_text(f"{prefix}{secret_archive} and so on")
    assert finding[:3] == ("assign", len(prefix), len(prefix + secret_archive))


def test_long_line_is_decoded_only_around_benign_escapes(session):
    url = "https://site.test/a b?c=d"
    nested_json = "say hello"
    filler = generate_text(random.Random(1), 70_000)
    for _ in range(8):
        url = quote(url, safe="")
        nested_json = json.dumps({"it": nested_json})
    line = f"{filler} {url} {filler} {nested_json} {filler}"
    assert sum(len(layer.text) for layer in decode_layers(line)) < 1.02 * len(
        line
    ) and not scan_text(line)
    assert redact_secrets(table(session, [(1, line)])).first().text == line


@pytest.mark.parametrize("line_break", ["\n", "\r\n", " ", "\\n"])
@pytest.mark.parametrize(
    "headers", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", ""]]
)
def test_private_key_is_single_span_excluding_surrounding_text(line_break, headers):
    body = base64.encodebytes(random.Random(2).randbytes(575)).decode().split()
    lines = [
        "-----BEGIN RSA PRIVATE KEY-----",
        *headers,
        *body,
        "-----END RSA PRIVATE KEY-----",
    ]
    for key in (
        line_break.join(lines),
        line_break.join(lines[:-2]),
        line_break.join(lines).replace("+", "%2B"),
    ):
        findings = scan_text(f"It is {key}\nand a well-known story goes on.")
        assert max(finding[:3] for finding in findings) == (
            "private_key",
            6,
            6 + len(key),
        )


def test_ignores_pem_markers_without_key_material():
    prose = generate_text(random.Random(3), 2000)
    assert not scan_text(
        f"Look for -----BEGIN PRIVATE KEY----- and -----END PRIVATE KEY----- in {prose}"
    )
    assert not scan_text(
        f"-----BEGIN PRIVATE KEY-----\n{prose}\n-----END PRIVATE KEY-----"
    )


def test_benign_and_malformed_encodings_produce_no_findings():
    benign = [
        encode("Nothing to see here, move along.") for encode in ENCODERS.values()
    ]
    malformed = [
        "%zz %E9%80 \\ud800x \\u{fffff} &#9999999; 100%",
        ENCODERS["gzip"](SECRET)[:20],
        "x%9C\\ud800%00",
    ]
    assert not [text for text in benign + malformed if scan_text(text)]


def test_plaintext_findings_match_regex_reference(session):
    rng = random.Random(5)
    parts = ["token", "PassWd", "api_key", "ſecret", "=", ": ", '"', " ", "\n", "😀"]
    parts += ["AKIA", "ABC123", "0123abcd" * 2]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(rng, 350_000)} {SECRET}"]
    rows = [*enumerate(texts), (None, SECRET), (0, texts[0])]
    actual = [
        (
            row["doc_id"],
            *(
                (finding["kind"], finding["start"], finding["end"])
                for finding in row["findings"]
                if not finding["layers"]
            ),
        )
        for row in records(find_secrets(table(session, rows)))
    ]
    assert to_multiset(actual) == to_multiset(
        [(doc_id, *reference_findings(text)) for doc_id, text in rows]
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(session):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "token=short", "en", "a"),
        (None, "token=short", "en", "a"),
    ]
    input_df = table(
        session,
        [*clean_rows, (20, f"é token={'ab' * 20} and {ENCODERS['gzip'](SECRET)}.")],
    )
    result_df = redact_secrets(input_df, mask="#")
    assert result_df.columns == input_df.columns and to_multiset(
        result_df
    ) == to_multiset(table(session, [*clean_rows, (20, "é # and #.")]))
    assert (
        find_secrets(table(session, [])).isEmpty()
        and redact_secrets(table(session, [])).isEmpty()
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "%",
                "25",
                "3D",
                "%1f%8b",
                "\\",
                "u0025",
                "&#37;",
                "H4sIAAAAAAAA",
                "=",
                "\n",
                "é",
            ]
        )
    )
)
@settings(deadline=None)
def test_layer_offsets_stay_within_source_text_for_arbitrary_escapes(fragments):
    text = "".join(fragments)
    for layer in decode_layers(text):
        assert len(layer.starts) == len(layer.ends) == len(layer.text)
        assert (
            (0 <= layer.starts)
            & (layer.starts < layer.ends)
            & (layer.ends <= len(text))
        ).all()
