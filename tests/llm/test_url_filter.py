"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from pinfold.llm.jobs import SITE_RULES
from pinfold.llm.url_filter import (
    find_candidate_rules,
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import ASCII_LOWER, generate_text, table
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id long, url string"
SITES = "action string, host string, path string"
PATTERNS = "action string, pattern string"


def parse_url_parts(url):
    host, path, query = re.match(
        "([^/?#]*)([^?#]*)([^#]*)", (url or "").partition("://")[2]
    ).groups()
    return host.translate(ASCII_LOWER), path, query


def reference_site_verdict(url, site_rules):
    host, path, _ = parse_url_parts(url)
    matching_rules = [
        (len(site + path_prefix), action, site + path_prefix)
        for action, site, path_prefix in site_rules
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    return max(matching_rules, default=(0, None, None))[1:]


def matches_at_start(pattern, text):
    if pattern in ("", "|"):
        return not pattern or not text
    if pattern[0] == "*":
        return any(
            matches_at_start(pattern[1:], text[offset:])
            for offset in range(len(text) + 1)
        )
    first_char_matches = (
        not re.match(r"[\w.%-]", text, re.ASCII)
        if pattern[0] == "^"
        else text.startswith(pattern[0])
    )
    return first_char_matches and matches_at_start(pattern[1:], text[1:])


def matches(pattern, url):
    host = parse_url_parts(url)[0]
    address = "".join(parse_url_parts(url))
    starts = (
        [0, *(index + 1 for index, char in enumerate(host) if char == ".")]
        if pattern.startswith("||")
        else [0]
    )
    starts = starts if pattern.startswith("|") else range(len(address) + 1)
    return any(
        matches_at_start(pattern.lstrip("|"), address[start:]) for start in starts
    )


def test_verdicts_match_brute_force_reference(session):
    rng = random.Random(7)
    host_labels = ["ad", "ads", "Bad", "example", "net", "com", "org"]
    path_parts = ["ad", "en", "de", "fr", "/", "/", ".", "?", "+"]

    def join_random_parts(parts, max_parts, separator=""):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    urls = [
        f"http://{join_random_parts(host_labels, 3, '.')}{rng.choice(['/', '/', ''])}{join_random_parts([*path_parts, '#'], 5)}"
        for _ in range(600)
    ]
    urls += [
        None,
        "",
        "a.net/",
        "://",
        "x://A.NET",
        "x://a.net:80/",
        "x://a.net\n/",
        "x://É.net/?u=y://b.org/fr/",
    ]
    pattern_rules = [
        (
            rng.choice(["allow", "block"]),
            rng.choice(["", "|", "||"]) + body + rng.choice(["", "", "|"]),
        )
        for body in (
            join_random_parts(host_labels + path_parts + ["*", "^"], 4)
            for _ in range(150)
        )
        if len(body) > 3
    ]
    site_rules = [
        *SITE_RULES,
        ("allow", "ad.com", "/e"),
        ("block", "ad.com", "/e"),
        ("block", "ads.org", ""),
    ]
    rules_df = compile_site_rules(
        frame(session, SITES, [*site_rules, ("block", None, "/"), (None, "com", "/")])
    )
    rules_df = rules_df.union(
        compile_pattern_rules(
            frame(
                session, PATTERNS, [*pattern_rules, pattern_rules[0], ("block", None)]
            )
        )
    )

    def compute_expected(url):
        action, site = reference_site_verdict(url, site_rules)
        matching_rules = [
            (len(pattern), verdict, pattern)
            for verdict, pattern in pattern_rules
            if matches(pattern, url)
        ]
        _, verdict, pattern = (
            (0, action, None)
            if site
            else max(matching_rules, default=(0, "allow", None))
        )
        return *parse_url_parts(url)[:2], verdict, site, pattern

    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    assert to_multiset(
        classify_urls(table(session, rows, PAGES_SCHEMA), rules_df)
    ) == to_multiset([(page_id, *compute_expected(url)) for page_id, url in rows])


def test_rules_are_indexed_by_rarest_whole_token_with_ngram_fallback(session):
    addresses_df = frame(
        session,
        "address string",
        [("shop.test/news/",), ("shop.test/cart/news",), ("a.test/",)],
    )
    expected_tokens = {
        "||shop.test/cart/": "cart",
        "||shop.test/car": "shop",
        "||shop.test/x*/": "shop",
        "/unseen/": "unseen",
    }
    expected_tokens |= {"test/car": "est/c", "/ne*ca^": "/ne", "*^": ""}
    rules_df = compile_pattern_rules(
        frame(session, PATTERNS, [("block", pattern) for pattern in expected_tokens])
    )
    assert to_multiset(
        index_rules(rules_df, addresses_df).select("rank.rule", "token")
    ) == to_multiset(list(expected_tokens.items()))


@pytest.mark.parametrize(
    "openings", [["", "/"], [".test/"]], ids=["no whole token", "only a common one"]
)
def test_keyword_rules_produce_no_candidates_for_unrelated_urls(session, openings):
    rng = random.Random(8)
    keywords = [
        "".join(rng.choices("bcdfgjpqwxyz😀", k=rng.randint(4, 9))) for _ in range(500)
    ]
    rules_df = compile_pattern_rules(
        frame(
            session,
            PATTERNS,
            [("block", rng.choice(openings) + word) for word in keywords],
        )
    )
    unrelated = [
        f"{generate_text(rng, 1)}.test/{generate_text(rng, 6).replace(' ', '/')}"
        for _ in range(1000)
    ]
    blocked = [f"a.test/{word}s" for word in keywords[:20]]
    candidates_df = find_candidate_rules(
        frame(session, "address string", zip(unrelated + blocked)), rules_df
    )
    assert (
        set(to_multiset(candidates_df, "address")) == set(zip(blocked))
        and candidates_df.count() < 30
    )
    pages_df = table(
        session,
        [
            (page_id, f"http://{address}")
            for page_id, address in enumerate(blocked + unrelated)
        ],
        PAGES_SCHEMA,
    )
    assert to_multiset(
        classify_urls(pages_df, rules_df).where("verdict = 'block'"), "page_id"
    ) == to_multiset(list(zip(range(20))))


def test_long_urls_and_empty_tables(session):
    rules_df = compile_pattern_rules(frame(session, PATTERNS, [("block", ".exe|")]))
    pages_df = table(
        session, [(1, f"http://a.test/{'part/' * 100_000}run.exe")], PAGES_SCHEMA
    )
    assert to_multiset(classify_urls(pages_df, rules_df), "verdict") == to_multiset(
        [("block",)]
    )
    assert to_multiset(
        classify_urls(pages_df, rules_df.limit(0)), "verdict"
    ) == to_multiset([("allow",)])
    assert classify_urls(table(session, [], PAGES_SCHEMA), rules_df).isEmpty()
