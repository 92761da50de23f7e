"""Tests for the indexed secret scan, compared with a full regex scan. All credentials are fake."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import queries
from rowferry.llm.trigrams import (
    TrigramQuery,
    regex_to_trigram_query,
    search_postings,
    build_trigram_index,
)
from tests.llm.documents import documents
from tests.support import get_physical_plan, collect_dicts

SECRET_SAMPLES = [
    f"🙂 é API_KEY='{'ab12' * 6}' and Passwd : short",
    "token=token: abcdefgh secret=abcde password=abcdef",
    f"AKIA{'X' * 15} AKIA{'X' * 16}AKIA {'f' * 23} {'0' * 24}",
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
    f"Authorization: Bearer eyJ{'a' * 9}.eyJ{'b' * 9}.{'c' * 9}",
    f"db://user:made-up@host ghp_{'x' * 36} xoxb-{'y' * 12} sk_live_{'z' * 16}",
    *(f"{'x' * (65_536 - shift)} AKIA{'Q' * 16}" for shift in range(5)),
    "secret=abcdefg " * 3000,
]


def find_expected_spans(text: str | None, rules) -> list[tuple[str, int, int]]:
    spans = [
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def collect_detected_spans(scanned_df) -> list[tuple]:
    rows = collect_dicts(scanned_df)
    return [
        (row["doc_id"], [tuple(span.values()) for span in row["secrets"]])
        for row in rows
    ]


def matches_query(text: str, query: str | TrigramQuery) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_only_queried_posting_lists_are_shuffled(spark):
    postings_df = build_trigram_index(documents(spark, [(1, "pin")]))
    plan_lines = get_physical_plan(
        search_postings(postings_df, [regex_to_trigram_query("pins")])
    ).splitlines()
    explode_index = next(i for i, line in enumerate(plan_lines) if "Generate" in line)
    assert (
        "Filter" in plan_lines[explode_index - 1]
        and "hash(" in plan_lines[explode_index - 1]
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api pik ike key pi_ i_k _ke"),
        (r"(?:abc\d+|xyz)+(?:def)*", "abc xyz"),
        ("[0-9a-f]{24,}", ""),
        ("abc|x", ""),
        (r"abc\p{L}", ""),
        ("[a[b]]cde", ""),
        ("(?iu)secret", ""),
    ],
)
def test_extracts_trigrams_from_regex(pattern, trigrams):
    assert regex_to_trigram_query(pattern).trigrams() == set(trigrams.split())


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cab", "[ab]", "[^a]", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=200)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBx"))
    assert matches_query(text, regex_to_trigram_query(pattern))
