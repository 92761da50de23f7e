"""Cached tokenisation that processes each distinct word once rather than once per occurrence.

Common tokenizers never merge across the space before a word, or between a letter and a following
period or comma. Texts are split into pieces at these boundaries, and results are cached per piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowferry.errors import JobError
from rowferry.llm.blocks import (
    build_byte_class_table,
    byte_lengths,
    to_binary_array,
    binary_to_numpy,
    sizes_to_offsets,
)

# Never split before a space that is followed by a byte of the fourth class: control characters,
# and the leading bytes of special tokens and non-ASCII whitespace.
_BYTE_CLASSES = build_byte_class_table(
    rb"[A-Za-z]", rb"[.,;:!?]", rb"[ \n]", rb"[\x00-\x1F<\[\xC2\xE1-\xE3]"
)
_LETTER, _STOP, _SPACE = 1, 2, 3

# Covers every type of split boundary, along with the contexts that could affect tokenisation there.
_PROBE_TEXT = "It's so, e.g. this: one;two!  Three?\n\nfour \n 5.6 (x.y) a...  \xa0b \u0301c ΟΣ.Σ é."

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

# Larger blocks contain more duplicates, and each distinct piece needs one cache lookup per block.
PIECE_BLOCK_BYTES = 1 << 21
_CACHE_BYTES = 128 << 20
# Python's memory overhead for a dict entry and its key and value objects, excluding their contents.
_CACHE_ENTRY_BYTES = 110


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise JobError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from a JSON string, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordSplitter:
    """Applies a tokenizer's normalizer and pre-tokenizer to split text into words for its model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        char_map = {letter: "".join(self.words(letter)) for letter in _LATIN_LETTERS}
        char_map[" "] = "".join(self.words(" a")).removesuffix(char_map["a"])
        self._forms = str.maketrans(char_map)
        self._is_plain = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch
        probes = (_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}")
        maps_per_char = all(
            self.words(probe) == [probe.translate(self._forms)] for probe in probes
        )
        self._has_shortcut = maps_per_char and not any(
            map(self._is_plain, get_added_tokens(tokenizer))
        )

    def words(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text, which must not contain special tokens."""
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return (
            [w for w, _ in self._splitter.pre_tokenize_str(text)]
            if self._splitter
            else [text]
        )

    def plain_word(self, piece: str) -> str | None:
        """Return the single word of a Latin-letter piece, or None if this fast path can't be used."""
        if self._has_shortcut and self._is_plain(piece):
            return piece.translate(self._forms)
        return None


def get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the tokenizer's special and added tokens as strings, longest first."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return sorted((token.content for token in added_tokens), key=len, reverse=True)


@dataclass(frozen=True)
class PieceBatch:
    """Dictionary-encoded piece results for a block of texts.

    Attributes:
        results: the computed result for each distinct piece.
        numbers: the index into ``results`` of every piece, in order.
        bounds: the offset of each text's first piece, followed by the total piece count.
    """

    results: list[Any]
    numbers: np.ndarray
    bounds: np.ndarray


class PieceCache:
    """Caches one result per piece, and clears the cache when it exceeds its memory limit.

    If splitting would change the tokenizer's output, each whole text is treated as one piece.
    """

    def __init__(self, tokenizer: Tokenizer, compute: Callable[[str], Any]) -> None:
        self._may_cut = _is_split_invariant(tokenizer)
        self._compute = compute
        self._known: dict[bytes, Any] = {}
        self._bytes = 0

    def look_up(self, texts: pa.Array) -> PieceBatch:
        """Split texts into pieces and return their results, computing any cache misses."""
        pieces, bounds = (
            _split_into_pieces(texts)
            if self._may_cut
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = pieces.dictionary_encode()
        distinct_pieces = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        results = list(map(self._known.get, distinct_pieces))
        for i in [i for i, result in enumerate(results) if result is None]:
            piece = distinct_pieces[i]
            results[i] = self._known[piece] = self._compute(
                piece.decode(errors="replace")
            )
            self._bytes += _CACHE_ENTRY_BYTES + 2 * len(piece)
        return PieceBatch(results, encoded.indices.to_numpy(), bounds)


def _split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data = binary_to_numpy(texts).tobytes()
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (current_class == _SPACE) & (next_class < _SPACE)
    is_start[1:-1] |= (current_class == _LETTER) & (next_class == _STOP)
    text_offsets = sizes_to_offsets(byte_lengths(texts))
    # Don't treat a text's trailing space as preceding the first word of the next text.
    is_start[text_offsets - 1] = False
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return to_binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


def _is_split_invariant(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = _PROBE_TEXT + "".join(
        f"  {token} a\n\n{token}" for token in get_added_tokens(tokenizer)
    )
    pieces = _split_into_pieces(pa.array([probe.encode()]))[0].to_pylist()
    return encode(probe) == [
        token_id for piece in pieces for token_id in encode(piece.decode())
    ]
