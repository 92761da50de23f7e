"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is normalised by lower-casing it, keeping letters and marks, and collapsing each run of other
characters to one space. Its n-grams of one to three characters are hashed into buckets. The model
is a matrix of log-probabilities with one row per language and one column per bucket. It is
broadcast and multiplied by each block's sparse matrix of n-gram counts.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.llm.blocks import (
    byte_lengths,
    slice_by_size,
    sizes_to_offsets,
    apply_text_udf,
    text_bytes,
)
from rowferry.llm.columns import with_struct_fields
from rowferry.llm.workers import distribute_package

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A prime close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1
# Smaller than the usual block size, because each character expands to several numeric values.
_BLOCK_BYTES = 1 << 16
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted languages, log priors and per-bucket log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_docs: DataFrame, *, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    ``smoothing`` is added to every count. The model takes 256 KB per language, so exceeding
    ``max_languages`` raises an error. With no labelled rows, the model has no languages.
    """
    distribute_package(labelled_docs.sparkSession)
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), text_bytes()
    ).dropna()
    docs_per_language = dict(
        sorted(examples.groupBy("lang").count().take(max_languages + 1))
    )
    if len(docs_per_language) > max_languages:
        raise JobError(f"There are over {max_languages} languages; raise max_languages")
    languages = tuple(docs_per_language)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for block in slice_by_size(byte_lengths(batch["text"]), _BLOCK_BYTES):
                text_indices, buckets, counts = _count_ngrams(batch["text"][block])
                np.add.at(
                    totals, labels[block][text_indices] * _NUM_BUCKETS + buckets, counts
                )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    partial_counts = examples.mapInArrow(count_partition_ngrams, "cell long, n long")
    cell_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count_matrix = np.full((len(languages), _NUM_BUCKETS), smoothing, np.float64)
    count_matrix.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["n"].to_numpy()
    doc_counts = np.array(list(docs_per_language.values()), np.float64)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(count_matrix / count_matrix.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its posterior ``score``.

    Predictions depend only on the text, so duplicates get the same result, and no shuffle is
    needed. Ties resolve to the first language in code point order. Null text or text without
    letters yields ``und`` and 0, as does all text if the model has no languages. Existing columns
    with these names are replaced.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    return_schema = "lang_pred string, score double"
    return with_struct_fields(
        docs,
        apply_text_udf(
            spark,
            lambda texts: _predict(broadcast_model.value, texts),
            return_schema,
            _BLOCK_BYTES,
        ),
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    lang_indices = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    text_indices, buckets, counts = _count_ngrams(texts)
    if model.languages and len(text_indices):
        run_starts = _find_run_starts(text_indices)
        log_likelihoods = [
            np.add.reduceat(row.take(buckets) * counts, run_starts)
            for row in model.log_probabilities
        ]
        log_joint = np.array(log_likelihoods) + model.log_priors[:, None]
        lang_indices[text_indices[run_starts]] = log_joint.argmax(axis=0)
        scores[text_indices[run_starts]] = 1 / np.exp(
            log_joint - log_joint.max(axis=0)
        ).sum(axis=0)
    predictions = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return pa.record_batch(
        {"lang_pred": predictions, "score": scores}
    ).to_struct_array()


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram counts as a sparse COO matrix: (text indices, buckets, counts)."""
    code_points, text_indices = _normalised_code_points(texts)
    hashes = np.zeros(len(code_points), np.uint32)
    cells = []
    for offset in range(_MAX_NGRAM_SIZE):
        num_ngrams = len(code_points[offset:])
        hashes = (hashes[:num_ngrams] ^ code_points[offset:]) * _HASH_MULTIPLIER
        cell_ids = text_indices[:num_ngrams] << _BUCKET_BITS | hashes >> (
            32 - _BUCKET_BITS
        )
        cells.append(cell_ids[text_indices[:num_ngrams] == text_indices[offset:]])
    sorted_cells = np.sort(np.concatenate(cells))
    run_starts = _find_run_starts(sorted_cells)
    unique_cells = sorted_cells[run_starts].astype(np.int64)
    return (
        unique_cells >> _BUCKET_BITS,
        unique_cells & (_NUM_BUCKETS - 1),
        np.diff(run_starts, append=len(sorted_cells)),
    )


def _normalised_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points and their text indices, skipping texts without letters."""
    padded = [
        f" {text.decode(errors='replace').lower()} " for text in texts.to_pylist()
    ]
    lengths = np.array(list(map(len, padded)))
    text_starts = sizes_to_offsets(lengths)[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_classes = _build_char_class_table().take(code_points)
    in_word = char_classes != _OTHER
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    keep_mask &= np.repeat(
        np.maximum.reduceat(char_classes, text_starts) == _LETTER, lengths
    )
    text_indices = np.arange(
        len(texts), dtype=np.min_scalar_type(len(texts) * _NUM_BUCKETS)
    )
    return (
        np.maximum(code_points * in_word, ord(" "))[keep_mask],
        np.repeat(text_indices, lengths)[keep_mask],
    )


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


@cache
def _build_char_class_table() -> np.ndarray:
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    major_classes = np.fromiter(categories, "U1")
    return np.select(
        [major_classes == "L", major_classes == "M"], [_LETTER, _MARK], _OTHER
    ).astype(np.uint8)
