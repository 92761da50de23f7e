"""Vectorized text processing within a task, in size-bounded blocks of UTF-8 bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.workers import distribute_package

# Small enough that a block's working arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 19

# Parquet options for tables of packed bytes, which don't benefit from dictionary encoding.
PACKED_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary").alias("text")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of `text_bytes` as an Arrow UDF. No other column leaves the JVM."""
    distribute_package(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = slice_by_size(byte_lengths(texts), block_bytes)
        return pa.concat_arrays([func(texts[block]) for block in blocks])

    return F.arrow_udf(process_batch, return_type)(text_bytes())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each totalling under ``limit`` excluding its last row."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each binary value."""
    return pc.binary_length(values).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item when concatenated, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = sizes_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and value offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_to_numpy(values: pa.Array, dtype: str = "u1") -> np.ndarray:
    """Return a zero-copy NumPy view of the concatenated binary values as ``dtype``."""
    _, offsets_buffer, data = values.buffers()
    offset_dtype = np.int64 if values.type == pa.large_binary() else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, values.offset + len(values) + 1
    )
    return np.frombuffer(data or b"", np.uint8)[
        offsets[values.offset] : offsets[-1]
    ].view(dtype)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table from byte to the 1-based index of its first matching pattern, or 0."""

    def classify(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify(bytes([value])) for value in range(256))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


NON_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class TextSpans:
    """The spans, such as words or lines, of all texts in a block, in order.

    Attributes:
        values: the bytes of each span.
        offsets: the start offset of each span in the block.
        bounds: the index of each text's first span, followed by the total span count.
    """

    values: pa.Array
    offsets: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class TextBlock:
    """Concatenated texts, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array, *, lower_ascii: bool = False) -> None:
        data = b"\n".join([*texts.to_numpy(zero_copy_only=False), b""])
        self._data = data.lower() if lower_ascii else data
        self._offsets = sizes_to_offsets(byte_lengths(texts) + 1)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the matching bytes per text, given a single-pattern `build_byte_class_table`."""
        return np.add.reduceat(
            self._classify(class_table), self._offsets[:-1], dtype=np.int64
        )

    def runs(self, class_table: bytes) -> TextSpans:
        """Return maximal runs of same-class bytes. Class 0 is skipped and must include newline."""
        class_ids = self._classify(class_table)
        starts = np.flatnonzero(
            np.concatenate([[True], class_ids[1:] != class_ids[:-1]])
        )
        run_indices = np.flatnonzero(class_ids[starts] != 0)
        values = to_binary_array(self._data, np.append(starts, len(class_ids))).take(
            run_indices
        )
        offsets = starts[run_indices]
        return TextSpans(values, offsets, np.searchsorted(offsets, self._offsets))

    def _classify(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self._data.translate(class_table), np.uint8)
