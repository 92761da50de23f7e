"""Tokenize a corpus into compact binary shards and read them back.

Texts are tokenized once into a staging table. Tokens are ranked by corpus-wide frequency so that
the 256 most frequent take one data byte. Documents are then range-partitioned and sorted, and each
partition is streamed to one file in the `rowferry.llm.shard_files` format.

Each task attempt writes to a unique file name, and Spark commits one manifest row per shard.
Readers only open files in the manifest, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.errors import JobError
from rowferry.llm.blocks import (
    BLOCK_BYTES,
    PACKED_TABLE_OPTIONS,
    byte_lengths,
    to_binary_array,
    slice_by_size,
    binary_to_numpy,
    sizes_to_offsets,
    apply_text_udf,
)
from rowferry.llm.pieces import (
    PIECE_BLOCK_BYTES,
    PieceCache,
    WordSplitter,
    load_tokenizer,
)
from rowferry.llm.shard_files import TokenBlock, read_shard, write_shard
from rowferry.llm.workers import distribute_package
from rowferry.scratch import temporary_folder
from rowferry.sources.files import HadoopPath

_MANIFEST_SCHEMA = "shard int, file string, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    order_by: Sequence[Column] | None = None,
) -> None:
    """Write each text's token IDs, followed by ``end_id``, to shards in a new folder.

    Args:
        docs: rows with ``doc_id`` and ``text``. Other columns are only used by ``order_by``.
        folder: a path accessible to both Spark and Arrow: a shared mount, HDFS or an object store.
        tokenizer_path: a JSON file for the tokenizers library, local to the driver.
        end_id: the EOS token appended to each document. No other special tokens are added.
        order_by: the document sort order; defaults to ``doc_id``, nulls first.

    All rows are written, including duplicates, with ties broken by ``doc_id`` and a text hash.
    Null or empty text yields only the EOS token, and long text is never truncated. Empty input
    produces a manifest with no shards.
    """
    spark = docs.sparkSession
    output_path = HadoopPath(spark, folder)
    if output_path.names():
        raise JobError(f"Token shards need a new folder, and {folder} is not empty")
    encoder = _TokenEncoder(Path(tokenizer_path).read_text("utf-8"), end_id)
    encoder_bc = spark.sparkContext.broadcast(encoder)
    sort_keys = [*(order_by or []), F.col("doc_id"), F.xxhash64("text")]
    sort_cols = {f"order_{i}": key for i, key in enumerate(sort_keys)}
    ids = apply_text_udf(
        spark, lambda texts: encoder_bc.value.encode(texts), "binary", PIECE_BLOCK_BYTES
    )
    # Evaluate sort keys before the UDF, since the scan reads ahead of the rows Python returns.
    keyed_df = docs.select(
        "doc_id", "text", *(key.alias(name) for name, key in sort_cols.items())
    )
    tokenized_df = keyed_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids"), *sort_cols
    )
    with temporary_folder(spark) as staging_dir:
        tokenized_df.write.options(**PACKED_TABLE_OPTIONS).parquet(f"{staging_dir}/ids")
        staged_df = spark.read.schema(tokenized_df.schema).parquet(f"{staging_dir}/ids")
        ids_by_rank = _rank_tokens_by_frequency(
            staged_df, encoder.id_type, encoder.id_limit
        )
        write_fn = partial(
            _write_partition, output_path.absolute(), encoder.id_type, ids_by_rank
        )
        sorted_df = staged_df.orderBy(*sort_cols).select("doc_id", "ids")
        sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the total token count of all preceding documents. ``token_ids`` holds little-endian
    unsigned 32-bit integers, including the EOS token.
    """
    distribute_package(spark)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # This global window is small: one row per shard, at most one per write shuffle partition.
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards_df = manifest_df.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding))
    )
    read_fn = partial(_read_shard_files, HadoopPath(spark, folder).absolute())
    return shards_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_fn, _DOCUMENTS_SCHEMA
    )


def input_file_order() -> list[Column]:
    """Return an ``order_by`` that preserves the row order in a sorted table's files."""
    return [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


class _TokenEncoder:
    """Token encoder broadcast as tokenizer JSON; each Python worker builds its own cache."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._definition = tokenizer_json
        self._end_id = end_id
        self.id_limit = (
            max(end_id, *load_tokenizer(tokenizer_json).get_vocab().values()) + 1
        )
        self.id_type = "H" if self.id_limit <= 1 << 16 else "I"

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = self._cache.look_up(texts)
        piece_ids = pa.array(pieces.results, pa.binary()).take(pieces.numbers)
        ids = binary_to_numpy(piece_ids, self.id_type)
        offsets = (
            sizes_to_offsets(byte_lengths(piece_ids))[pieces.bounds] // ids.itemsize
        )
        ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
        return to_binary_array(
            ids_with_eos, (offsets + np.arange(len(offsets))) * ids.itemsize
        )

    @cached_property
    def _cache(self) -> PieceCache:
        tokenizer = load_tokenizer(self._definition)
        id_type = self.id_type
        plain_word = WordSplitter(tokenizer).plain_word
        tokenize = tokenizer.model.tokenize

        def encode_piece(piece: str) -> bytes:
            if word := plain_word(piece):
                return array(id_type, [token.id for token in tokenize(word)]).tobytes()
            return array(
                id_type, tokenizer.encode(piece, add_special_tokens=False).ids
            ).tobytes()

        return PieceCache(tokenizer, encode_piece)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(byte_lengths(batch["ids"]), BLOCK_BYTES)
        )


def _rank_tokens_by_frequency(
    staged_df: DataFrame, id_type: str, id_limit: int
) -> np.ndarray:
    """Return observed token IDs, most frequent first. Collects at most one row per token ID."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for block in _iter_blocks(batches):
            counts += np.bincount(
                binary_to_numpy(block["ids"], id_type), minlength=id_limit
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen_ids, "n": counts[seen_ids]})

    partial_counts_df = staged_df.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return totals.sort_by([("n", "descending"), ("id", "ascending")])["id"].to_numpy()


def _write_partition(
    folder: str,
    id_type: str,
    ids_by_rank: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_token_block(block: pa.RecordBatch) -> TokenBlock:
        tokens = binary_to_numpy(block["ids"], id_type)
        return TokenBlock(
            block["doc_id"], byte_lengths(block["ids"]) // tokens.itemsize, tokens
        )

    blocks = map(to_token_block, _iter_blocks(batches))
    if first_block := next(blocks, None):
        shard_id = TaskContext.get().partitionId()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.svb"
        n_tokens = write_shard(
            f"{folder}/{filename}", ids_by_rank, chain([first_block], blocks)
        )
        yield pa.record_batch(
            {"shard": np.int32([shard_id]), "file": [filename], "n_tokens": [n_tokens]}
        )


def _read_shard_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        for doc_ids, lengths, tokens in read_shard(f"{folder}/{shard['file']}"):
            offsets = sizes_to_offsets(lengths)
            columns = [
                doc_ids,
                start + offsets[:-1],
                lengths,
                to_binary_array(tokens, 4 * offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])
            start += len(tokens)
        if start != shard["start"] + shard["n_tokens"]:
            raise JobError(f"The token shard {shard['file']} differs from its manifest")
