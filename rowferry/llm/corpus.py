"""Corpus table helpers and default settings for the built-in jobs."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.curriculum import Curriculum, Schedule, list_sources
from rowferry.llm.keys import broadcast_if_small

SHARD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# Mean weights are 3, 1 and 2: the highest-weighted sources ramp down and the lowest ramp up from 0.
_SCHEDULES = (Schedule.ramp(4, 2), Schedule.ramp(0, 2), Schedule.ramp(2, 2))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a label with ``quality`` 1."""
    trusted_ids = labels.where("quality = 1").select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "semi")


def build_default_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum of 1.5x the corpus in at most two passes, with round-robin schedules."""
    schedules = dict(zip(list_sources(docs), cycle(_SCHEDULES), strict=False))
    return Curriculum(schedules, volume=1.5, max_passes=2)


def with_token_checksums(shard_docs: DataFrame) -> DataFrame:
    """Replace the token ids of documents read from token shards with a CRC32 checksum."""
    return shard_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
