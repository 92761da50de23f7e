"""A positional inverted index of a corpus, for exact and proximity phrase search.

The index is partitioned by document, as in a search engine. Each task converts a few megabytes of
text at a time into a segment, with one row per word holding its posting list of positions. Building
it needs no shuffle, and frequent words get a short list per segment instead of one huge list.

To search, tasks split the query phrases into blocks of bounded size, also with one row per word. A
join on the word fetches the posting lists that each block needs from each segment. For each phrase,
the rarest word's list generates candidate start positions. These are filtered against the other
words' lists, rarest first, each shifted by that word's offset in the phrase.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.blocks import (
    PACKED_TABLE_OPTIONS,
    TextBlock,
    build_byte_class_table,
    byte_lengths,
    to_binary_array,
    slice_by_size,
    binary_to_numpy,
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
)
from rowferry.llm.keys import KEY_TYPE, document_key
from rowferry.llm.workers import distribute_package
from rowferry.plan_facts import get_broadcast_threshold
from rowferry.scratch import materialize_and_measure
from rowferry.session import get_shuffle_partitions

_Window = tuple[str, tuple[bytes, ...]]

_WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_IN_WORD = build_byte_class_table(_WORD_PATTERN)

# ``gaps`` holds delta-encoded positions. The empty word never occurs in text, so its row is a
# sentinel that lists the segment's documents instead. Its word id, 0, also pads short phrases.
_INDEX_SCHEMA = (
    "segment long, word binary, gaps binary, "
    f"documents array<struct<key: {KEY_TYPE}, n_words: long>>"
)
# Here the sentinel row holds the block's windows: ``numbers`` has their word ids, and ``items``
# has each window's index into ``item_ids``.
_QUERY_SCHEMA = (
    "block long, word binary, number long, "
    "windows struct<numbers: binary, items: binary, item_ids: array<string>>"
)
_MATCHES_SCHEMA = f"key {KEY_TYPE}, item_id string, start long, end long, exact boolean"

_SEGMENT_BYTES = 1 << 22
_MAX_BROADCAST_BYTES = 1 << 26
# Estimated hash table overhead per row, and average size of a word including its trailing space.
_ROW_BYTES, _WORD_BYTES = 96, 5
_CANDIDATE_BATCH_SIZE = 1 << 19
# Packs two values below this limit into the high and low halves of one 64-bit sort key.
_HIGH_HALF_UNIT = 1 << 32


class PhraseIndex:
    """A phrase index stored in a folder by `PhraseIndex.build`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        distribute_package(spark)
        self._rows = spark.read.schema(_INDEX_SCHEMA).parquet(folder)

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, segment_bytes: int = _SEGMENT_BYTES
    ) -> PhraseIndex:
        """Index every word of every row into a new folder. Texts never span segments."""
        distribute_package(docs.sparkSession)
        index_texts = partial(_index_texts, segment_bytes)
        index_rows = docs.select(document_key(), text_bytes()).mapInArrow(
            index_texts, _INDEX_SCHEMA
        )
        index_rows.write.options(**PACKED_TABLE_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return the ``key`` and ``n_words`` of every indexed row."""
        return self._rows.select(F.inline("documents"))

    def search(
        self,
        items: DataFrame,
        *,
        window: int,
        slop: int = 0,
        windows_per_block: int = 250_000,
    ) -> DataFrame:
        """Find where documents contain ``window`` consecutive words of an item's ``text``.

        A shorter, non-empty item is treated as a single window. A match is either ``exact`` or has
        the window's words in order with one to ``slop`` other words between them. Overlapping
        matches with the same item and ``exact`` value are merged into one row. Each row has the
        document's ``key``, the ``item_id`` as a string (empty for null), and zero-based word
        offsets ``start`` (inclusive) and ``end`` (exclusive).

        A task holds only one segment and ``windows_per_block`` windows at a time, so the total
        number of windows is not limited by memory.
        """
        query_blocks, size_bytes = _build_query_blocks(items, window, windows_per_block)
        if (
            size_bytes <= _MAX_BROADCAST_BYTES
            and get_broadcast_threshold(items.sparkSession) >= 0
        ):
            postings = self._rows.join(F.broadcast(query_blocks), "word")
        else:
            postings = self._join_in_shares(query_blocks)
        grouped = postings.drop("word").groupBy("segment", "block")
        return grouped.applyInArrow(
            lambda rows: _search_segment(rows, window, slop), _MATCHES_SCHEMA
        )

    def _join_in_shares(self, query_blocks: DataFrame) -> DataFrame:
        """Salt the join by segment, so that no task gets every posting list of a frequent word."""
        num_salts = get_shuffle_partitions(query_blocks.sparkSession)
        salted = self._rows.withColumn(
            "share", F.pmod(F.hash("segment"), F.lit(num_salts))
        )
        replicated = query_blocks.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return salted.join(replicated.hint("merge"), ["word", "share"]).drop("share")


def _index_texts(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId() * _HIGH_HALF_UNIT
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), segment_bytes):
            yield _index_segment(segment_id, batch[row_slice])
            segment_id += 1


def _index_segment(segment: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    tokens = TextBlock(docs["text"], lower_ascii=True).runs(_IN_WORD)
    encoded = tokens.values.dictionary_encode()
    vocabulary = pa.concat_arrays([pa.array([b""]), encoded.dictionary])
    word_ids = encoded.indices.to_numpy().astype(np.int64) + 1
    offsets = sizes_to_offsets(np.bincount(word_ids, minlength=1))
    positions = np.sort(word_ids * _HIGH_HALF_UNIT + np.arange(len(word_ids))).astype(
        "<u4"
    )
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[1:-1]] = positions[offsets[1:-1]]
    doc_metadata = pa.record_batch({"key": docs["key"], "n_words": tokens.counts()})
    doc_list_offsets = np.minimum(
        np.arange(len(vocabulary) + 1, dtype=np.int32), 1
    ) * len(docs)
    return pa.record_batch(
        {
            "segment": np.full(len(vocabulary), segment),
            "word": vocabulary,
            "gaps": to_binary_array(gaps, offsets * gaps.itemsize),
            "documents": pa.ListArray.from_arrays(
                doc_list_offsets, doc_metadata.to_struct_array()
            ),
        }
    )


def _build_query_blocks(
    items: DataFrame, width: int, windows_per_block: int
) -> tuple[DataFrame, int]:
    """Return the items' windows grouped into blocks, and their estimated memory size in bytes."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    texts = items.select(item_id.alias("item_id"), text_bytes())
    (text_size,) = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()
    # Every block is searched against every segment, so compact many small files into few blocks.
    compacted = texts.repartition(1 + text_size // (_WORD_BYTES * windows_per_block))
    query_blocks = compacted.mapInArrow(
        partial(_iter_query_blocks, width, windows_per_block), _QUERY_SCHEMA
    )
    payload_cols = (
        "word",
        "windows.numbers",
        "windows.items",
        F.array_join("windows.item_ids", ""),
    )
    row_size = sum(
        (F.zeroifnull(F.octet_length(col)) for col in payload_cols), F.lit(_ROW_BYTES)
    )
    return materialize_and_measure(query_blocks, F.coalesce(F.sum(row_size), F.lit(0)))


def _iter_query_blocks(
    width: int, windows_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = chain.from_iterable(batch.to_pylist() for batch in batches)
    windows = chain.from_iterable(_iter_windows(**item, width=width) for item in items)
    block_id = TaskContext.get().partitionId() * _HIGH_HALF_UNIT
    while block_windows := list(islice(windows, windows_per_block)):
        yield _encode_query_block(block_id, block_windows, width)
        block_id += 1


def _iter_windows(item_id: str, text: bytes, width: int) -> Iterator[_Window]:
    if words := tuple(re.findall(_WORD_PATTERN, text.lower())):
        starts = range(max(len(words) - width, 0) + 1)
        yield from dict.fromkeys(
            (item_id, words[start : start + width]) for start in starts
        )


def _encode_query_block(
    block_id: int, windows: list[_Window], width: int
) -> pa.RecordBatch:
    item_ids, phrases = zip(*windows, strict=True)
    padded = chain.from_iterable(
        phrase + (b"",) * (width - len(phrase)) for phrase in phrases
    )
    words = pa.array([b"", *padded]).dictionary_encode()
    items = pa.array(item_ids).dictionary_encode()
    packed_windows = {
        "numbers": words.indices.to_numpy()[1:].astype("<i4").tobytes(),
        "items": items.indices.to_numpy().astype("<i4").tobytes(),
        "item_ids": items.dictionary.to_pylist(),
    }
    n_words = len(words.dictionary)
    sentinel_indices = pa.array(
        np.zeros(n_words, np.int32), mask=np.arange(n_words) > 0
    )
    return pa.record_batch(
        {
            "block": np.full(n_words, block_id),
            "word": words.dictionary,
            "number": np.arange(n_words),
            "windows": pa.RecordBatch.from_pylist([packed_windows])
            .to_struct_array()
            .take(sentinel_indices),
        }
    )


class _PostingLists:
    """The posting lists of one segment, stored as a sorted array of packed (word id, position)."""

    def __init__(self, segment: pa.Table, n_words: int) -> None:
        word_ids = segment["number"].to_numpy()
        gaps = segment["gaps"].combine_chunks()
        self.sizes = np.zeros(n_words, np.int64)
        self.sizes[word_ids] = byte_lengths(gaps) // 4
        self._firsts = sizes_to_offsets(self.sizes)[:-1]
        prefix_sums = sizes_to_offsets(binary_to_numpy(gaps, "<u4"))
        bases = np.repeat(
            np.arange(n_words) * _HIGH_HALF_UNIT - prefix_sums[self._firsts], self.sizes
        )
        # Append a sentinel far above all entries. It also covers backward lookups that wrap to -1.
        self._entries = np.append(
            bases + prefix_sums[1:], (n_words + 1) * _HIGH_HALF_UNIT
        )

    def positions(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given words."""
        return (
            self._entries[concat_ranges(self._firsts[word_ids], self.sizes[word_ids])]
            % _HIGH_HALF_UNIT
        )

    def distance(
        self, word_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the distance from each position to its word's nearest occurrence in ``direction``.

        Use 1 to search forward and -1 backward. The distance is very large if there is none.
        """
        search_keys = word_ids * _HIGH_HALF_UNIT + positions
        if direction > 0:
            return (
                self._entries[np.searchsorted(self._entries, search_keys)] - search_keys
            )
        return np.abs(
            self._entries[np.searchsorted(self._entries, search_keys, "right") - 1]
            - search_keys
        )


def _search_segment(rows: pa.Table, width: int, slop: int) -> pa.Table:
    """Return the matches of one query block's windows in one segment."""
    rows = rows.sort_by("number")
    documents = rows["documents"][0].values
    windows = rows["windows"][0]
    phrases = _unpack_int32(windows["numbers"]).reshape(-1, width)
    item_indices = _unpack_int32(windows["items"])
    doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
    postings = _PostingLists(rows, phrases.max() + 1)
    posting_sizes = np.where(phrases > 0, postings.sizes[phrases], _HIGH_HALF_UNIT)
    phrase_lengths = np.count_nonzero(phrases, axis=1)
    spans = np.empty((2, 0), np.int64)
    for chunk in slice_by_size(posting_sizes.min(axis=1), _CANDIDATE_BATCH_SIZE):
        phrase_indices, first, last = _intersect_postings(
            postings, phrases[chunk], posting_sizes[chunk], slop
        )
        extra_words = last - first + 1 - phrase_lengths[chunk][phrase_indices]
        is_valid = (extra_words <= slop) & (
            last < doc_offsets[np.searchsorted(doc_offsets, first, "right")]
        )
        group_key = (
            2 * item_indices[chunk][phrase_indices] + (extra_words == 0)
        ) * _HIGH_HALF_UNIT
        spans = _merge_overlapping_spans(
            np.hstack([spans, (group_key + [first, last + 1])[:, is_valid]])
        )
    group_key, (start, end) = spans[0] // _HIGH_HALF_UNIT, spans % _HIGH_HALF_UNIT
    doc_indices = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "key": documents.field("key").take(doc_indices),
            "item_id": windows["item_ids"].values.take(group_key // 2),
            "start": start - doc_offsets[doc_indices],
            "end": end - doc_offsets[doc_indices],
            "exact": group_key % 2 == 1,
        }
    )


def _unpack_int32(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<i4").astype(np.int64)


def _intersect_postings(
    postings: _PostingLists, phrases: np.ndarray, posting_sizes: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the tightest candidate match around each occurrence of a phrase's rarest word.

    Return the phrase index, first position and last position of each candidate.
    """
    by_rarity = np.argsort(posting_sizes, axis=1, kind="stable")
    rarest_words = np.take_along_axis(phrases, by_rarity[:, :1], axis=1).ravel()
    phrase_indices = np.repeat(np.arange(len(phrases)), postings.sizes[rarest_words])
    starts = postings.positions(rarest_words) - by_rarity[phrase_indices, 0]
    for offsets in by_rarity.T[1:]:
        word_ids = phrases[phrase_indices, offsets[phrase_indices]]
        in_range = (word_ids == 0) | (
            postings.distance(word_ids, starts + offsets[phrase_indices] - slop, 1)
            <= 2 * slop
        )
        phrase_indices = phrase_indices[in_range]
        starts = starts[in_range]
    # The filter above is enough without slop. With slop, word order must also be enforced, so scan
    # outwards from the anchor word.
    anchors = by_rarity[phrase_indices, 0]
    boundaries = []
    for direction in (-1, 1):
        boundary = starts + anchors
        for offset in range(phrases.shape[1])[::direction]:
            word_ids = phrases[phrase_indices, offset]
            active = (word_ids > 0) & ((offset - anchors) * direction > 0)
            skipped = postings.distance(
                word_ids[active], boundary[active] + direction, direction
            )
            boundary[active] += direction * (1 + skipped.clip(max=slop + 1))
        boundaries.append(boundary)
    return phrase_indices, *boundaries


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    starts, ends = np.sort(spans, axis=1)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return np.array([starts[is_new_span], ends[np.roll(is_new_span, -1)]])
