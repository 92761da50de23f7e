"""Tests that PII pseudonyms are valid, consistent, one-to-one and reversible. All values are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.feistel import FeistelCipher
from rowferry.llm.pii import pseudonymise, depseudonymise
from tests.llm.documents import EDGE_CASE_DOCUMENTS, documents
from tests.support import (
    make_multiset,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)

VALID_PII = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4222222222222",
    ],
    "phone": ["+1 (202) 555-0143", "202.555.0143", "+12025550143", "+44 20 7946 0958"],
    "ssn": ["078-05-1120", "667-01-0001", "899-99-9999"],
    "ipv4": ["192.0.2.44", "203.000.113.255"],
    "date": [
        "1984-02-29",
        "02/29/1984",
        "29.02.1984",
        "1984/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "email": [
        "zoë.doe7@mail.example.com",
        "ZOË.DOE7@MAIL.EXAMPLE.COM",
        "straße_1@example.org",
    ],
}
INVALID_PII = ["4111111111111112", "666-05-1120", "192.0.2.256", "1.2.3.4.5"]
INVALID_PII += ["1985-02-29", "1899-12-31", "version 4.0", "a@b"]
INVALID_PII += ["DE88370400440532013000", "x4111111111111111", "0.4111111111111111"]
VALUES = [*(value for values in VALID_PII.values() for value in values), *INVALID_PII]


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "aA"[c.isupper()] if c.isalpha() else c for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, tuple[str, list]]:
    docs_df = documents(
        spark, enumerate(f"🙂 ({value})." for value in VALUES), "pii_spans"
    )
    rows = collect_dicts(pseudonymise(docs_df, "key"))
    assert all(
        row["text"].startswith("🙂 (") and row["text"].endswith(").") for row in rows
    )
    return {
        VALUES[row["doc_id"]]: (row["text"][3:-2], row["pii_spans"]) for row in rows
    }


@pytest.mark.parametrize("kind", VALID_PII)
def test_replaces_values_and_preserves_format(replaced, kind):
    for value in VALID_PII[kind]:
        pseudonym, spans = replaced[value]
        assert pseudonym != value and shape(pseudonym) == shape(value)
        assert spans == [{"kind": kind, "start": 3, "end": 3 + len(value)}]


def test_invalid_candidates_are_unchanged(replaced):
    assert [replaced[value] for value in INVALID_PII] == [
        (value, []) for value in INVALID_PII
    ]


def test_pseudonyms_are_valid_and_consistent_across_formats(replaced):
    pseudonyms = {
        kind: [replaced[value][0] for value in values]
        for kind, values in VALID_PII.items()
    }
    assert all(map(passes_luhn, pseudonyms["card"])) and pseudonyms["card"][
        0
    ] == extract_digits(pseudonyms["card"][1])
    assert len({extract_digits(phone)[-10:] for phone in pseudonyms["phone"][:3]}) == 1
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", ssn) for ssn in pseudonyms["ssn"]
    )
    assert ipaddress.ip_address(pseudonyms["ipv4"][0])
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%Y/%m/%d"]
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1
    ibans = [iban.replace(" ", "") for iban in pseudonyms["iban"]]
    assert ibans[0] == ibans[1]
    assert all(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )
    assert pseudonyms["email"][0] == pseudonyms["email"][1].lower() and pseudonyms[
        "email"
    ][0].endswith(".com")


def test_pseudonymise_round_trips_without_python_udfs_or_shuffles(spark):
    dates_text = " ".join(
        str(date(1990, 1, 1) + timedelta(offset)) for offset in range(3000)
    )
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, " ".join(VALUES)),
        (2, dates_text),
        (3, f"{EDGE_CASE_DOCUMENTS[-1][1]} 192.0.2.44"),
    ]
    pseudonymised_df = pseudonymise(documents(spark, rows), "key")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(pseudonymised_df))
    pseudonymised_rows = collect_multiset(pseudonymised_df.select("doc_id", "text"))
    assert {doc_id for doc_id, _ in pseudonymised_rows - make_multiset(*rows)} == {
        1,
        2,
        3,
    }
    restored_df = depseudonymise(documents(spark, pseudonymised_rows.elements()), "key")
    assert collect_multiset(restored_df.select("doc_id", "text")) == make_multiset(
        *rows
    )


def test_each_key_and_tweak_produces_distinct_permutation(spark):
    digits = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    key_tweak_pairs = [("one", "a"), ("one", "b"), ("two", "a")]
    permuted_cols = [
        FeistelCipher(key).permute(digits, F.lit([7, 10, 3]), F.lit(tweak))
        for key, tweak in key_tweak_pairs
    ]
    domain, *permutations = zip(
        *collect_multiset(spark.range(210).select(digits, *permuted_cols)), strict=True
    )
    assert all(set(permutation) == set(domain) for permutation in permutations)
    assert len({domain, *permutations}) == 4


def test_replaces_corpus_pii_and_leaves_other_documents_unchanged(
    spark, corpus, corpus_rows
):
    pii_pattern = (
        r"\S+@\S+\.(?i:com)|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    pseudonymised_rows = collect_dicts(queries.pseudonymised_documents(spark, corpus))
    rows_by_id = {row["doc_id"]: row for row in pseudonymised_rows}
    assert any(row["n_pii"] for row in rows_by_id.values())
    for doc_id, text in set(corpus_rows) - set(EDGE_CASE_DOCUMENTS):
        pii_values = [
            v
            for v in re.findall(pii_pattern, text)
            if not v.isdigit() or passes_luhn(v)
        ]
        assert not any(value in rows_by_id[doc_id]["text"] for value in pii_values)
        assert rows_by_id[doc_id]["n_pii"] == len(pii_values)
        assert pii_values or rows_by_id[doc_id]["text"] == text


def test_handles_empty_input(spark):
    assert not collect_multiset(pseudonymise(documents(spark, []), "key"))
