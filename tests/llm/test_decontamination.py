"""Tests for phrase index decontamination, compared with a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

from rowferry.llm import queries
from rowferry.llm.decontamination import (
    drop_contaminated,
    measure_contamination,
    summarise_matches,
)
from rowferry.llm.phrase_index import PhraseIndex
from tests.llm.documents import EDGE_CASE_DOCUMENTS, documents, given
from tests.support import make_multiset, frame, collect_multiset

ITEMS_DDL = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def build_ngram_index(items: list[tuple], ngram_size: int) -> dict[tuple, set[str]]:
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1) if words else ():
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_key
            )
    return ngram_index


def find_exact_matches(words: tuple, ngram_index: dict) -> tuple[int, list[str]]:
    matched_positions, matched_ids = set(), set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if item_ids := ngram_index.get(words[start : start + ngram_size]):
                matched_positions.update(range(start, start + ngram_size))
                matched_ids |= item_ids
    return len(matched_positions), sorted(matched_ids)


def find_items_within_slop(words: tuple, ngram_index: dict, slop: int) -> set[str]:
    def contains_subsequence(span: tuple, ngram: tuple) -> bool:
        remaining = iter(span)
        return all(word in remaining for word in ngram)

    def has_match(ngram: tuple) -> bool:
        return any(
            contains_subsequence(words[i : i + len(ngram) + slop], ngram)
            for i in range(len(words))
        )

    return set().union(
        *(item_ids for ngram, item_ids in ngram_index.items() if has_match(ngram))
    )


def test_overlap_matches_brute_force(spark, corpus, corpus_rows):
    ngram_index = build_ngram_index(given("benchmark", "item_id", "text"), 10)
    expected = []
    for doc_id, text in corpus_rows:
        n_hit, item_ids = find_exact_matches(tokenize_words(text), ngram_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (doc_id, len(tokenize_words(text)), n_hit, len(item_ids), digest, n_hit > 0)
        )
    assert any(row[-1] for row in expected)
    assert collect_multiset(
        queries.benchmark_overlap(spark, corpus).drop("n_near_items")
    ) == make_multiset(*expected)


def test_finds_exact_and_near_matches_across_segments_and_blocks(
    spark, tmp_path, either_join
):
    rng = random.Random(3)

    def make_random_text(word_limit: int) -> str:
        return ", ".join(
            rng.choices(["a", "B", "c", "é", "e9", "f"], k=rng.randrange(word_limit))
        )

    rows = [*((i, make_random_text(30)) for i in range(150)), *EDGE_CASE_DOCUMENTS[:-1]]
    items = [(i // 2, make_random_text(9)) for i in range(24)]
    items += [(None, "Comes TWICE"), (50, None), (51, "?!"), (52, "a a a a a a")]
    index = PhraseIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    matches_df = index.search(
        frame(spark, ITEMS_DDL, items), window=4, slop=2, windows_per_block=30
    )

    ngram_index = build_ngram_index(items, 4)
    expected = []
    for doc_id, text in rows:
        n_hit, exact_ids = find_exact_matches(tokenize_words(text), ngram_index)
        near_ids = find_items_within_slop(tokenize_words(text), ngram_index, 2) - set(
            exact_ids
        )
        expected.append(
            (doc_id, len(tokenize_words(text)), n_hit, exact_ids, sorted(near_ids))
        )
    assert len(ngram_index) > 30 and any(row[-1] for row in expected)
    assert collect_multiset(
        summarise_matches(index, matches_df).drop("spans")
    ) == make_multiset(*expected)


def test_matches_report_offsets_and_do_not_cross_document_boundaries(spark, tmp_path):
    rows = [(1, "x a b c d y a b z c"), (2, "ends with a b"), (3, "c d begins")]
    index = PhraseIndex.build(
        documents(spark, rows).coalesce(1), str(tmp_path / "index")
    )
    matches_df = index.search(
        frame(spark, ITEMS_DDL, [(7, "a b c d")]), window=3, slop=1
    )
    spans_df = matches_df.select("key.doc_id", "item_id", "start", "end", "exact")
    assert collect_multiset(spans_df) == make_multiset(
        (1, "7", 1, 5, True), (1, "7", 6, 10, False)
    )


def test_item_longer_than_block_is_fully_searched(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[-4:])), (3, " ".join(words[::2]))]
    index = PhraseIndex.build(documents(spark, rows), str(tmp_path / "index"))
    items_df = frame(spark, ITEMS_DDL, [(7, " ".join(words))] * 2)
    summary_df = summarise_matches(
        index, index.search(items_df, window=4, windows_per_block=16)
    )
    assert collect_multiset(
        summary_df.select("doc_id", "n_hit", "item_ids")
    ) == make_multiset((1, 100, ("7",)), (2, 4, ("7",)), (3, 0, ()))


def test_drop_contaminated_handles_duplicate_ids_and_preserves_columns(
    spark, either_join
):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS[:-1], "item_id", "segment")
    items_df = frame(
        spark, ITEMS_DDL, [(1, "its second text"), (2, "without an id"), (3, "twice")]
    )
    clean_df = drop_contaminated(docs_df, items_df)
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS[:-1]
        if not re.search("second|without|twice", row[1] or "")
    ]
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df.select("doc_id", "text")) == make_multiset(
        *expected
    )


def test_handles_empty_input(spark):
    result_df = measure_contamination(
        documents(spark, [(1, None)]), frame(spark, ITEMS_DDL, [])
    )
    assert collect_multiset(result_df) == make_multiset((1, 0, (), 0, (), ()))
    assert not collect_multiset(
        measure_contamination(documents(spark, []), frame(spark, ITEMS_DDL, [(1, "a")]))
    )
