"""Predefined jobs, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm import corpus
from rowferry.llm.chat import format_chats
from rowferry.llm.corpus import read_table
from rowferry.llm.curriculum import plan_mix
from rowferry.llm.decontamination import measure_contamination
from rowferry.llm.language import fit_language_model, identify_languages
from rowferry.llm.pieces import resolve_tokenizer_path
from rowferry.llm.pii import pseudonymise
from rowferry.llm.quality import fit_log_ratios, score_quality
from rowferry.llm.simhash import find_near_duplicate_groups
from rowferry.llm.text_stats import STATISTIC_NAMES
from rowferry.llm.token_counts import count_tokens
from rowferry.llm.token_shards import read_token_shards, write_token_shards
from rowferry.scratch import new_scratch_path

PSEUDONYM_KEY_CONF = "spark.rowferry.pseudonym.secret"
# This key is public, so anyone can reverse its pseudonyms. Set PSEUDONYM_KEY_CONF for real data.
_EXAMPLE_KEY = "example key"
_MAX_CONTEXT_TOKENS = 512


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token shards in id order, then read them back with token checksums."""
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    tokenizer_name = corpus.SHARD_TOKENIZER
    write_token_shards(
        docs,
        output_dir,
        resolve_tokenizer_path(tokenizer_name),
        end_id=corpus.EOS_TOKEN_ID,
    )
    return corpus.with_token_checksums(read_token_shards(spark, output_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark, and which items it matches.

    ``n_near_items`` counts the additional items that match with up to two inserted words.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark, window=10, slop=2).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, score against documents labelled good, and filter result."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs, fit_log_ratios(corpus.select_trusted_documents(docs, labels), docs)
    )
    return scored_df.select("doc_id", *STATISTIC_NAMES, "base_failed", "kept", "score")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default curriculum takes from each document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, corpus.build_default_curriculum(docs))
    return plan.select(
        F.explode(F.array_repeat("key.doc_id", F.col("copies").cast("int"))).alias(
            "doc_id"
        ),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the maximal conversations as ChatML, with assistant spans as ``start:end,...``."""
    rendered_df = format_chats(read_table(spark, data_dir, "conversations"))
    return rendered_df.withColumn(
        "loss_spans", _format_spans(F.col("loss_spans"), "start", "end")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance 2.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replaced PII."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, _EXAMPLE_KEY)
    return pseudonymise(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_pii"),
        _format_spans(F.col("pii_spans"), "kind", "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json")).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > _MAX_CONTEXT_TOKENS).alias("over_limit"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
