"""Document quality scoring by similarity to trusted text relative to the raw corpus.

Unigrams and bigrams of words and punctuation runs are hashed into buckets. The trusted texts and
the raw corpus each define a multinomial over those buckets, as in data selection via importance
resampling (Xie et al., 2023). A document's score is the mean log-likelihood ratio of its n-grams
under the two distributions. There is no sampling: documents are filtered by a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowferry.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    build_byte_class_table,
    byte_lengths,
    slice_by_size,
    mix_bits,
    apply_text_udf,
    text_bytes,
)
from rowferry.llm.columns import with_struct_fields
from rowferry.llm.text_stats import STATISTIC_NAMES, compute_text_statistics
from rowferry.llm.workers import distribute_package

_WORD_OR_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z_\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter. All limits are inclusive.

    Attributes:
        min_words: the minimum word count.
        repeat_window: the number of consecutive words that must occur twice to count as repeated.
        max_repeat_percent: the maximum percentage of repeated words.
        min_score: the minimum score, in nats per n-gram. The default is negative because a clean
            corpus resembles its trusted subset, so its scores are spread around zero.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.2


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    *,
    bucket_bits: int = 16,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the trusted texts to the raw corpus.

    All rows of both tables are counted, including duplicates. Each task emits one count per bucket.
    ``smoothing`` is added to both the trusted count and the count expected from the raw corpus,
    which shrinks rare buckets towards zero. If either input has no n-grams, all log ratios are 0.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for texts in (batch["text"] for batch in batches):
            for rows in slice_by_size(byte_lengths(texts), BLOCK_BYTES):
                buckets, _ = _hash_ngrams(TextBlock(texts[rows]), bucket_bits)
                counts += np.bincount(buckets, minlength=len(counts))
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    def collect_bucket_counts(docs: DataFrame) -> np.ndarray:
        partial_counts = docs.select(text_bytes()).mapInArrow(
            count_ngrams, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(
            totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << bucket_bits
        )

    distribute_package(raw_df.sparkSession)
    trusted_counts = collect_bucket_counts(trusted_df)
    raw_counts = collect_bucket_counts(raw_df)
    if not raw_counts.any():
        return np.zeros(1 << bucket_bits)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the `compute_text_statistics` columns, ``score``, ``base_failed`` and ``kept``.

    ``base_failed`` is true for rows with too few words or too many repeated words. ``kept`` is true
    for the other rows whose score under ``log_ratios`` (from `fit_log_ratios`) meets the threshold.

    Each row is scored independently and in full, with no shuffle, so duplicates get the same result
    and ids are ignored. Null and empty texts get zero for all counts and the score. Existing
    columns with the same names are overwritten.
    """
    spark = docs.sparkSession
    broadcast_ratios = spark.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_metrics(texts: pa.Array) -> pa.Array:
        block = TextBlock(texts)
        buckets, text_indices = _hash_ngrams(block, bucket_bits)
        log_ratio_sums = np.bincount(
            text_indices, broadcast_ratios.value.take(buckets), len(texts)
        )
        scores = log_ratio_sums / np.bincount(text_indices, minlength=len(texts)).clip(
            1
        )
        statistics = compute_text_statistics(block, rules.repeat_window)
        return pa.record_batch({**statistics, "score": scores}).to_struct_array()

    schema = ", ".join([*(f"{name} long" for name in STATISTIC_NAMES), "score double"])
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return with_struct_fields(
        docs, apply_text_udf(spark, compute_metrics, schema)
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= rules.min_score),
        }
    )


def drop_low_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `score_quality`, preserving input columns even if names collide."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    return score_quality(nested_df, log_ratios, rules).where("kept").select("row.*")


def _hash_ngrams(block: TextBlock, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram."""
    tokens = block.runs(_WORD_OR_PUNCTUATION)
    encoded = tokens.values.dictionary_encode()
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
    unigrams = np.fromiter(map(xxh64_intdigest, distinct_tokens), np.uint64).take(
        encoded.indices
    )
    text_indices = tokens.owners()
    same_text = text_indices[:-1] == text_indices[1:]
    bigrams = mix_bits(3 * unigrams[:-1] + unigrams[1:])[same_text]
    buckets = np.concatenate([unigrams, bigrams]) >> (64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][same_text]]
    )
