"""Tests for language identification, using held-out documents and an unhashed naive Bayes reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest

from rowferry import JobError
from rowferry.llm import queries
from rowferry.llm.language import fit_language_model, identify_languages
from tests.llm.documents import documents, given
from tests.support import make_multiset, frame, collect_dicts, collect_multiset

LABELLED_DDL = "text string, lang string"


def extract_char_ngrams(text: str) -> list[str]:
    padded = f" {text} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_predicts_language_of_held_out_documents(spark, corpus, corpus_rows):
    predictions = collect_dicts(queries.document_languages(spark, corpus))
    labels = dict(given("documents", "doc_id", "lang"))
    assert make_multiset(*[row["doc_id"] for row in predictions]) == make_multiset(
        *[doc_id for doc_id, _ in corpus_rows]
    )
    for row in predictions:
        fold = zlib.crc32(str(row["doc_id"]).encode()) % 4
        assert row["held_out"] == (row["doc_id"] is not None and fold == 2)
        assert 0 <= row["score"] <= 1
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )
    assert {row["doc_id"] for row in predictions if row["lang_pred"] == "und"} == {
        -1,
        -2,
        -3,
        None,
    }


def test_posterior_matches_naive_bayes(spark):
    training_rows = [("ab ab", "x"), ("ba", "x"), ("abb a", "y"), ("bbbb", None)]
    model = fit_language_model(frame(spark, LABELLED_DDL, training_rows), smoothing=1)
    joint_probs = {}
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            ngram
            for text, label in training_rows
            if label == lang
            for ngram in extract_char_ngrams(text)
        )
        likelihoods = [
            (counts[ngram] + 1) / (counts.total() + 2**16)
            for ngram in extract_char_ngrams("ab a")
        ]
        joint_probs[lang] = prior * math.prod(likelihoods)
    docs_df = documents(
        spark, [(1, "AB, 12 a!"), (2, "12 ́ ½ 🙂")], "score", "lang_pred", "lang"
    )
    predictions = collect_dicts(identify_languages(docs_df, model))
    predictions_by_id = {
        row["doc_id"]: (row["lang_pred"], row["score"]) for row in predictions
    }
    assert predictions_by_id[1] == (
        "x",
        pytest.approx(joint_probs["x"] / sum(joint_probs.values()), rel=1e-4),
    )
    assert predictions_by_id[2] == ("und", 0)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    training_rows = [("same", "b"), ("same", "a"), (None, "a"), ("", "b")]
    model = fit_language_model(frame(spark, LABELLED_DDL, training_rows))
    predictions_df = identify_languages(documents(spark, [(1, "same")]), model)
    assert collect_multiset(
        predictions_df.select("lang_pred", "score")
    ) == make_multiset(("a", 0.5))
    with pytest.raises(JobError, match="over 1 languages"):
        fit_language_model(frame(spark, LABELLED_DDL, training_rows), max_languages=1)


def test_handles_empty_input(spark):
    model = fit_language_model(frame(spark, LABELLED_DDL, []))
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert collect_multiset(
        predictions_df.select("lang_pred", "score")
    ) == make_multiset(("und", 0.0))
    assert not collect_multiset(identify_languages(documents(spark, []), model))
