"""Tests for strict JSON validation and field extraction, with Python's parser as the reference."""

from __future__ import annotations

import json
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.functions.json_text import (
    get_integer_member,
    is_json,
    prepare_json_document,
    get_string_member,
)
from tests.support import make_multiset, frame, collect_multiset

JSON_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    max_leaves=8,
).map(json.dumps)


def is_parseable_json(text: str) -> bool:
    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def assert_is_json_matches_python(spark, texts: list[str]) -> None:
    df = frame(spark, "text STRING", [(text,) for text in texts])
    expected = make_multiset(*[(text, is_parseable_json(text)) for text in texts])
    assert collect_multiset(df.select("text", is_json(F.col("text")))) == expected


def test_is_json_on_syntax_edge_cases(spark):
    # Synthetic documents, most of them intentionally malformed.
    texts = [
        "",
        " ",
        "s",
        "v",
        "[s]",
        "null",
        " 1 ",
        "01",
        "1.",
        "-",
        "+1",
        "1e5",
        "NaN",
        "nul",
    ]
    texts += [
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        "[1,]",
        "[,1]",
        "{1:2}",
        '{"a"}',
        "[1 2]",
        "[1] x",
    ]
    texts += [
        "1] [2",
        "{}{}",
        '"\t"',
        '"\\x"',
        '"\\u12g4"',
        '"a\\"',
        "﻿1",
        "1 ",
        '"[,]"',
    ]
    assert_is_json_matches_python(spark, texts)


def test_is_json_on_random_token_sequences(spark):
    rng = random.Random(2)
    tokens = [
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        '"a"',
        '"a":',
        "0",
        "1",
        "-",
        ".",
        "e",
        " ",
        '"',
        "\\",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(20_000)}
    assert_is_json_matches_python(spark, sorted(texts))


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_STRATEGY, min_size=5, max_size=30))
def test_is_json_on_complete_and_truncated_documents(spark, documents):
    assert_is_json_matches_python(spark, documents + [text[:-1] for text in documents])


def test_is_json_on_large_and_deeply_nested_documents(spark):
    large_document = json.dumps(["x\n" * 200_000, *[{"n": 1}] * 20_000])
    texts = [large_document, "[" * 1500 + "]" * 1500, "1" * 5000]
    df = frame(
        spark, "whole STRING, torn STRING", [(text, text + ",") for text in texts]
    )
    result_df = df.select(is_json(F.col("whole")), is_json(F.col("torn")))
    assert collect_multiset(result_df) == make_multiset(*[(True, False)] * 3)


def test_member_extraction_does_not_coerce_types(spark):
    cases = [
        (
            '{"kind":"a\\n\\u00e9\\ud83d\\ude00","size":-7,"place":{"zone":""}}',
            "a\né😀",
            -7,
            "",
        ),
        ('{"kind":12,"size":"12","place":"zone"}', None, None, None),
        ('{"kind":"12","size":1.0,"place":{"zone":["z"]}}', "12", None, None),
        ('{"kind":null,"size":1e2,"place":[{"zone":"z"}]}', None, None, None),
        (
            '{"kind":{"kind":"a"},"size":true,"place":"{\\"zone\\":\\"z\\"}"}',
            None,
            None,
            None,
        ),
        (f'{{"Kind":"a","size":{2**63}}}', None, None, None),
        (
            f' {{ "\\u006bind" : "null" , "size" : {2**63 - 1} }} ',
            "null",
            2**63 - 1,
            None,
        ),
        ('{"kind":"same","kind":"same","skind":"other"}', "same", None, None),
        ('[{"kind":"a"}]', None, None, None),
        ('{"kind":"a"} tail', None, None, None),
        (None, None, None, None),
    ]
    document = prepare_json_document(F.col("text"))
    members_df = frame(spark, "text STRING", [case[:1] for case in cases]).select(
        "text",
        get_string_member(document, "kind"),
        get_integer_member(document, "size"),
        get_string_member(document, "place", "zone"),
    )
    assert collect_multiset(members_df) == make_multiset(*cases)


def test_member_extraction_tolerates_oversized_sibling_members(spark):
    oversized_members = [
        '"x":' + "[" * 1500 + "]" * 1500,
        '"x":' + "1" * 5000,
        f'"{"n" * 60_000}" :1',
    ]
    texts = [
        f'{{{member},"kind":"a","size":7,"place":{{{member},"zone":"z"}}}}'
        for member in oversized_members
    ]
    texts.append(f'{{"size":{"1" * 1100},"kind":"a","place":{{"zone":"z"}}}}')
    document = prepare_json_document(F.col("text"))
    members_df = frame(spark, "text STRING", zip(texts)).select(
        get_string_member(document, "kind"),
        get_integer_member(document, "size"),
        get_string_member(document, "place", "zone"),
    )
    assert collect_multiset(members_df) == make_multiset(
        *[("a", 7, "z")] * 3, ("a", None, "z")
    )


def test_is_json_on_nested_documents_with_single_character_edits(spark):
    # Intentionally corrupt the document at each position in turn.
    valid_json = '[{"a":' * 4 + "[1,[]]" + "},2]" * 4
    edits = ["", *"[]{},:1"]
    texts = {
        valid_json[:pos] + edit + valid_json[pos + 1 :]
        for pos in range(len(valid_json) + 1)
        for edit in edits
    }
    assert_is_json_matches_python(spark, sorted(texts))


def test_is_json_runtime_is_not_quadratic_in_nesting_depth(spark):
    nested_json = "[" * 50_000 + "]" * 50_000
    start_time = time.monotonic()
    df = frame(spark, "text STRING", zip([nested_json, nested_json[:-1] + "}"]))
    assert collect_multiset(df.select(is_json(F.col("text")))) == make_multiset(
        True, False
    )
    assert time.monotonic() - start_time < 60
