"""Document keys for joining narrow per-document results back to the full documents.

A document is identified by its id and a hash of its text. When ids are unique, the id is enough.
When they are null or duplicated, the hash distinguishes different texts and reduces join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.columns import unique_column_name
from rowferry.plan_facts import get_broadcast_threshold, is_deterministic_scan
from rowferry.scratch import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# This many narrow numeric rows make a hash table of about 50 MB. Broadcasting it avoids shuffling
# the document text.
_MAX_BROADCAST_ROWS = 500_000


def document_key(*extra_cols: str) -> Column:
    """Return a struct named ``key`` that identifies a document. Null fields compare as equal."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"), *extra_cols).alias(
        "key"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of narrow, fixed-width rows if its row count is small.

    If there are too many rows, or the session disables broadcasts, joins fall back to a shuffle.
    """
    stable_df = df if is_deterministic_scan(df) else materialize(df)
    broadcast_enabled = get_broadcast_threshold(df.sparkSession) >= 0
    return (
        F.broadcast(stable_df)
        if broadcast_enabled and stable_df.count() <= _MAX_BROADCAST_ROWS
        else stable_df
    )


def join_on_document_key(
    docs: DataFrame, lookup: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join documents to a narrow lookup table on `document_key`, then drop the join key.

    The other column names in ``lookup`` must not collide with those in ``docs``.
    """
    key_col = unique_column_name(docs, "_key")
    lookup = broadcast_if_small(lookup.withColumnRenamed("key", key_col))
    return docs.join(lookup, document_key(*extra_cols) == F.col(key_col), how).drop(
        key_col
    )
