"""Pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix, tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER SHARD_FOLDER

Each stage reads the previous stage's output, materialized as Parquet. All stages but the last
preserve their input columns, whatever their names, and empty input always yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry import build_session
from rowferry.llm import corpus
from rowferry.llm.curriculum import mix_sources
from rowferry.llm.decontamination import drop_contaminated
from rowferry.llm.pieces import resolve_tokenizer_path
from rowferry.llm.quality import drop_low_quality, fit_log_ratios
from rowferry.llm.simhash import drop_near_duplicates
from rowferry.llm.token_shards import (
    read_token_shards,
    input_file_order,
    write_token_shards,
)
from rowferry.scratch import materialize, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or dissimilar to trusted text."""
    trusted_df = corpus.select_trusted_documents(
        docs, corpus.read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, fit_log_ratios(trusted_df, docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark"), window=10
    )


def apply_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample, repeat and order documents according to the curriculum, dropping any with no words."""
    return mix_sources(docs, corpus.build_default_curriculum(docs), position=None)


def tokenize_to_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token shards in input order, then read them back with checksums."""
    folder = folder or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path(corpus.SHARD_TOKENIZER)
    eos_token_id = corpus.EOS_TOKEN_ID
    write_token_shards(
        docs, folder, tokenizer_path, end_id=eos_token_id, order_by=input_file_order()
    )
    return corpus.with_token_checksums(read_token_shards(spark, folder))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate_documents),
    ("source_mixing", apply_curriculum),
    ("token_output", tokenize_to_shards),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on a corpus folder, writing shards to ``shard_folder`` or a scratch path."""
    *transform_stages, (_, write_stage) = STAGES
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return write_stage(spark, docs, sf_dir, shard_folder)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into token shards."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark in Parquet"
    )
    parser.add_argument("shards", help="new folder for the token shards")
    options = parser.parse_args()
    output_df = run(build_session(), options.corpus, options.shards)
    output_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
