"""Tests for text statistics (against brute force) and likelihood ratio scores (against held-out labels)."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import queries
from rowferry.llm.blocks import TextBlock
from rowferry.llm.corpus import read_table, select_trusted_documents
from rowferry.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_log_ratios,
    score_quality,
)
from rowferry.llm.text_stats import STATISTIC_NAMES, compute_text_statistics
from tests.llm.documents import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import (
    make_multiset,
    get_data_folder,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)


def statistics_of(text: str | None, ngram_size: int = 8) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(ngram_size)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark, corpus, corpus_rows):
    expected = [(doc_id, *statistics_of(text)) for doc_id, text in corpus_rows]
    expected = [(*row, row[1] < 20 or 100 * row[-1] > 30 * row[1]) for row in expected]
    actual = collect_dicts(queries.quality_scores(spark, corpus))
    columns = ["doc_id", *STATISTIC_NAMES, "base_failed"]
    assert make_multiset(
        *[tuple(row[name] for name in columns) for row in actual]
    ) == make_multiset(*expected)
    assert all(
        row["kept"] == (not row["base_failed"] and row["score"] >= -0.2)
        for row in actual
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé|  \n\r", max_size=40), min_size=1), st.integers(1, 4))
def test_statistics_do_not_leak_between_adjacent_texts(texts, ngram_size):
    actual = compute_text_statistics(
        TextBlock(pa.array([text.encode() for text in texts])), ngram_size
    )
    assert list(zip(*actual.values(), strict=True)) == [
        statistics_of(t, ngram_size) for t in texts
    ]


def test_predictions_agree_with_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    log_ratios = fit_log_ratios(
        select_trusted_documents(docs_df, labels_df.where("doc_id % 2 = 0")), docs_df
    )
    scored_df = score_quality(docs_df, log_ratios).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        scored_df.where("NOT base_failed").select("quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0


def test_scores_are_length_normalised_and_min_score_is_inclusive(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 20)),
            (2, generate_text(2, 2000)),
            (3, generate_text(3, 19)),
            (4, None),
        ],
    )
    scored_df = score_quality(docs_df, np.full(16, -0.5), QualityRules(min_score=-0.5))
    assert collect_multiset(
        scored_df.select("doc_id", "score", "kept")
    ) == make_multiset(
        (1, -0.5, True), (2, -0.5, True), (3, -0.5, False), (4, 0.0, False)
    )
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_is_log_ratio_of_trusted_to_raw_multinomial(spark):
    trusted_df = documents(spark, [(1, "good")] * 3 + [(None, "bad")])
    raw_df = documents(spark, [(1, "good")] * 4 + [(2, "bad")] * 4 + [(3, None)])
    scored_df = score_quality(
        raw_df, fit_log_ratios(trusted_df, raw_df, smoothing=1e-9)
    )
    scores = {row["text"]: row["score"] for row in collect_dicts(scored_df)}
    assert scores == pytest.approx({"good": np.log(1.5), "bad": np.log(0.5), None: 0})


def test_filter_preserves_conflicting_columns_and_evaluates_udf_once(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_DOCUMENTS[:-1], (None, generate_text(1, 30))],
        "kept",
        "score",
        "n_words",
    )
    filtered_df = drop_low_quality(docs_df, np.zeros(16))
    assert filtered_df.columns == docs_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert collect_multiset(
        filtered_df.select("text", "kept", "score")
    ) == make_multiset((generate_text(1, 30), "extra", "extra"))


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    non_empty_df = documents(spark, [(1, "some text")])
    assert not fit_log_ratios(empty_df, non_empty_df).any()
    assert not collect_multiset(
        score_quality(empty_df, fit_log_ratios(non_empty_df, empty_df))
    )
