"""Near-duplicate detection using SimHash.

Texts are hashed to 64-bit fingerprints, which are shuffled in place of the text. Fingerprints are
deduplicated before the search, so exact duplicates add no search cost. `rowferry.llm.hamming` then
finds the edges between distinct fingerprints.

Null and empty texts have fingerprint zero and are matched like any other. Texts are hashed in full.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rowferry.llm.blocks import (
    NON_WHITESPACE,
    TextBlock,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from rowferry.llm.columns import unique_column_name
from rowferry.llm.components import connected_components
from rowferry.llm.hamming import find_spanning_edges
from rowferry.llm.keys import document_key, join_on_document_key
from rowferry.llm.pigeonhole import SearchPlan
from rowferry.operators.joins import skew_aware_join
from rowferry.scratch import materialize

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(spark: SparkSession, shingle_words: int = 3) -> Column:
    """Return the SimHash of ``text`` as a signed 64-bit integer column.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words if there are fewer. A bit is set if it is
    set in the XXH64 hash (seed 42) of more than half the shingles, counting duplicates.
    """
    return apply_text_udf(spark, partial(_compute_simhashes, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum id in the row's connected component, and is null only if all ids
    in the component are null. Duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints_df = materialize(_fingerprint_documents(docs, shingle_words))
    representatives = _find_group_representatives(fingerprints_df, max_distance).select(
        "fingerprint", "leader.key.doc_id"
    )
    joined_df = skew_aware_join(
        fingerprints_df, representatives, ["fingerprint"], not_null=["fingerprint"]
    )
    return joined_df.select(
        "key.doc_id", "fingerprint", F.col("doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by the smallest text hash.
    Any remaining ties are broken arbitrarily.
    """
    fingerprints_df = materialize(_fingerprint_documents(docs, shingle_words))
    representatives = (
        _find_group_representatives(fingerprints_df, max_distance)
        .where("first = leader")
        .select("leader.key")
    )
    retained_df = join_on_document_key(docs, representatives, "semi")
    duplicate_keys = materialize(
        fingerprints_df.groupBy("key").count().where("count > 1").select("key")
    )
    if not duplicate_keys.count():
        return retained_df
    key_col = unique_column_name(docs, "_identity")
    duplicates_df = join_on_document_key(
        retained_df, duplicate_keys, "semi"
    ).withColumn(key_col, document_key())
    return join_on_document_key(retained_df, duplicate_keys, "anti").union(
        duplicates_df.dropDuplicates([key_col]).drop(key_col)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint(docs.sparkSession, shingle_words)
    return docs.select(document_key(), fingerprint_col.alias("fingerprint"))


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``first`` document and representative (``leader``)."""
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_spanning_edges(distinct_df, SearchPlan.fit(distinct_df, max_distance))
    components = connected_components(edges).toDF("fingerprint", "root")
    connected_df = materialize(distinct_df.join(components, "fingerprint"))
    representatives = connected_df.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = skew_aware_join(
        connected_df, representatives, ["root"], not_null=["root"]
    ).select("fingerprint", "leader")
    joined_df = distinct_df.join(assignments, "fingerprint", "left")
    return joined_df.withColumn("leader", F.coalesce("leader", "first"))


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TextBlock(texts, lower_ascii=True).runs(NON_WHITESPACE)
    widths = words.counts().clip(max=shingle_words)
    n_shingles = np.where(widths > 0, words.counts() - widths + 1, 0)
    shingle_sizes = np.repeat(widths, n_shingles)
    flat_words = words.values.take(
        concat_ranges(concat_ranges(words.bounds[:-1], n_shingles), shingle_sizes)
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(sizes_to_offsets(shingle_sizes), flat_words), b" "
    )
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)

    # Building a histogram per byte takes 8 passes, whereas counting each bit would take 64.
    row_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    histograms = (
        np.bincount(row_offsets + values, minlength=len(texts) * 256)
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
