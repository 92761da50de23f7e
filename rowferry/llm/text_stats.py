"""Exact per-text word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np

from rowferry.llm.blocks import (
    NON_WHITESPACE,
    TextSpans,
    TextBlock,
    build_byte_class_table,
    byte_lengths,
    mix_bits,
)

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Each UTF-8 code point has exactly one non-continuation byte.
_WORD_CHARACTER = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOL = build_byte_class_table(rb"[#*$%&|<>]")
_NON_NEWLINE = build_byte_class_table(rb"[^\n]")
_WINDOW_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_text_statistics(block: TextBlock, ngram_size: int) -> dict[str, np.ndarray]:
    """Compute the `STATISTIC_NAMES` metrics for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any n-gram of ``ngram_size`` words that occurs more than once in the text.
    """
    words = block.runs(NON_WHITESPACE)
    counts = (
        words.counts(),
        block.count(_WORD_CHARACTER),
        block.count(_SYMBOL),
        _count_duplicate_lines(block.runs(_NON_NEWLINE), words),
        _count_repeated_ngram_words(words, ngram_size),
    )
    return dict(zip(STATISTIC_NAMES, counts, strict=True))


def _assign_span_ids(spans: TextSpans) -> np.ndarray:
    """Return one ID per distinct span in each text, with the text index in the high 32 bits."""
    return spans.owners() << 32 | spans.values.dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(lines: TextSpans, words: TextSpans) -> np.ndarray:
    ends = lines.offsets + byte_lengths(lines.values)
    has_word = np.searchsorted(words.offsets, lines.offsets) < np.searchsorted(
        words.offsets, ends
    )
    sorted_ids = np.sort(_assign_span_ids(lines)[has_word])
    duplicate_ids = sorted_ids[1:][sorted_ids[1:] == sorted_ids[:-1]]
    return np.bincount(duplicate_ids >> 32, minlength=len(lines.bounds) - 1)


def _count_repeated_ngram_words(words: TextSpans, ngram_size: int) -> np.ndarray:
    """Count words in repeated n-grams by sorting on hash and verifying matches word by word."""
    word_ids = _assign_span_ids(words)
    n_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    word_hashes = mix_bits(word_ids.view(np.uint64))
    hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _WINDOW_MULTIPLIER
        hashes += word_hashes[offset : offset + n_ngrams]
    order = np.argsort(hashes)
    candidates = np.flatnonzero(np.diff(hashes[order]) == 0)
    left = order[candidates]
    right = order[candidates + 1]
    is_match = np.ones(len(candidates), bool)
    for offset in range(ngram_size):
        is_match &= word_ids[left + offset] == word_ids[right + offset]
    # An n-gram that crosses a text boundary never matches, since word IDs include the text index.
    is_repeat_start = np.zeros(n_ngrams, bool)
    is_repeat_start[left[is_match]] = is_repeat_start[right[is_match]] = True
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(ngram_size):
        is_covered[offset : offset + n_ngrams] |= is_repeat_start
    return np.bincount(word_ids[is_covered] >> 32, minlength=len(words.bounds) - 1)
