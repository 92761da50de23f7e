"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list with one symbol per byte. A heap holds the mergeable adjacent
pairs, and the lowest-ranked pair (leftmost on ties) is merged until none remain. Each merge
replaces two symbols with one, so the token count is the initial symbol count minus the merges.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.errors import JobError
from rowferry.llm.blocks import sizes_to_offsets, apply_text_udf
from rowferry.llm.pieces import (
    PIECE_BLOCK_BYTES,
    PieceCache,
    WordSplitter,
    get_added_tokens,
    load_tokenizer,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "byte_fallback",
    "ignore_merges",
    "continuing_subword_prefix",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizers library would produce for each text.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer, local to the driver.
    BOS and EOS tokens are not added, and a special token inside a text counts as one token.

    All rows are kept and counted independently, with no shuffle. Null or empty text has zero
    tokens, and any n-byte word takes O(n log n) time. An existing ``n_tokens`` column is replaced.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(
        _TokenCounter(Path(tokenizer_path).read_text("utf-8"))
    )
    counts = apply_text_udf(
        spark, lambda texts: counter.value.count(texts), "long", PIECE_BLOCK_BYTES
    )
    return docs.withColumn("n_tokens", counts)


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of BPE merges applied to a word. Mutates ``symbols`` in place."""
    size = len(symbols)
    get_rank = ranks.get
    # The empty sentinel never merges. It is also at index -1, so it terminates both list ends.
    symbols.append("")
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))
    pair_ranks = [*map(get_rank, zip(symbols, symbols[1:])), None]
    heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        if pair_ranks[pos] != rank:
            continue
        n_merges += 1
        removed_pos = next_pos[pos]
        left, right = prev_pos[pos], next_pos[removed_pos]
        merged = symbols[pos] = symbols[pos] + symbols[removed_pos]
        next_pos[pos], prev_pos[right], pair_ranks[removed_pos] = right, pos, None
        rank = pair_ranks[left] = get_rank((symbols[left], merged))
        if rank is not None:
            heappush(heap, (rank, left))
        rank = pair_ranks[pos] = get_rank((merged, symbols[right]))
        if rank is not None:
            heappush(heap, (rank, pos))
    return n_merges


class _BpeVocabulary:
    """A tokenizer's merge ranks and pre-tokenization rules."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.tokenizer = load_tokenizer(tokenizer_json)
        self._rules = WordSplitter(self.tokenizer)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_pattern = "|".join(map(re.escape, get_added_tokens(self.tokenizer)))
        self._special = re.compile(special_pattern or "(?!)")

    def count(self, text: str) -> int:
        if word := self._rules.plain_word(text):
            return self._count_word(word)
        segments = self._special.split(text)
        words = chain.from_iterable(map(self._rules.words, segments))
        return len(segments) - 1 + sum(map(self._count_word, words))

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return len(word) - count_merges(symbols, self._ranks)


class _TokenCounter:
    """Token counter broadcast as tokenizer JSON; each Python worker builds its own cache."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        if (
            config["model"]["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(map(config["model"].get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[name]
                for token in config["added_tokens"]
                for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
        ):
            raise JobError(
                "Tokens can only be counted for a plain byte-level BPE tokenizer"
            )
        self._definition = tokenizer_json

    def count(self, texts: pa.Array) -> pa.Array:
        pieces = self._cache.look_up(texts)
        cumulative_counts = sizes_to_offsets(
            np.array(pieces.results, np.int64)[pieces.numbers]
        )
        return pa.array(np.diff(cumulative_counts[pieces.bounds]))

    @cached_property
    def _cache(self) -> PieceCache:
        vocabulary = _BpeVocabulary(self._definition)
        return PieceCache(vocabulary.tokenizer, vocabulary.count)
