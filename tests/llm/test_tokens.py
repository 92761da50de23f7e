"""Tests for token counts and token shards, using the tokenizers library as the reference."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from rowferry import JobError
from rowferry.llm import pieces, queries, stream_vbyte
from rowferry.llm.pieces import PieceCache, resolve_tokenizer_path
from rowferry.llm.shard_files import TokenBlock, read_shard, write_shard
from rowferry.llm.token_counts import count_merges, count_tokens
from rowferry.llm.token_shards import read_token_shards, write_token_shards
from tests import support
from tests.llm.documents import documents, generate_text
from tests.support import (
    make_multiset,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*"aZéÿİΣß1²'.,:!?-<|>_ \n\t\r\x0b\x1c\x85\xa0  　̸́’語🙂"]
FRAGMENTS += ["  ", "\n\n", "'s", "'LL", " the", "Word"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


def encode_with_reference_tokenizer(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_edge_case_texts() -> list[str]:
    rng = np.random.default_rng(1)
    random_texts = [
        "".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(3000)
    ]
    return [*random_texts, "a" * 20_000, " " * 5000 + "x"]


def test_token_counts_match_reference_tokenizer(spark, corpus, corpus_rows):
    counts = map(
        len,
        encode_with_reference_tokenizer(BYTE_BPE, [text for _, text in corpus_rows]),
    )
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512)
        for (doc_id, text), count in zip(corpus_rows, counts, strict=True)
    ]
    counts_df = queries.token_counts(spark, corpus)
    assert collect_multiset(counts_df) == make_multiset(*expected)
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_edge_case_token_counts_match_reference_tokenizer(spark, name):
    texts = make_edge_case_texts()
    counts_df = count_tokens(
        documents(spark, enumerate(texts), "n_tokens"), resolve_tokenizer_path(name)
    )
    expected = enumerate(map(len, encode_with_reference_tokenizer(name, texts)))
    assert collect_multiset(counts_df.select("doc_id", "n_tokens")) == make_multiset(
        *expected
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges([], {}) == 0


def test_count_tokens_rejects_unsupported_tokenizer(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, "?")).save(str(tmp_path / "words.json"))
    with pytest.raises(JobError, match="byte-level BPE"):
        count_tokens(documents(spark, []), str(tmp_path / "words.json"))


def test_text_is_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "s": 2, "s ": 3}, [("s", " ")]))
    assert PieceCache(tokenizer, str).look_up(pa.array([b"s e s"])).results == ["s e s"]


def test_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 300)
    cache_misses = []
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    cache = PieceCache(tokenizer, lambda piece: cache_misses.append(piece) or piece)
    for text in (b"a b", b"a b c", b"a"):
        cache.look_up(pa.array([text]))
    assert cache_misses == ["a", " b", " c", "a"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_stream_vbyte_round_trips_with_minimal_bytes(values):
    control, data = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(max(1, (value.bit_length() + 7) // 8) for value in values)


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0B])
    )
    assert (control, data) == (bytes([0b11100100, 0]), bytes(range(1, 12)))


def test_shards_contain_all_documents_in_id_order(spark, corpus, corpus_rows, tmp_path):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with support.override_conf(spark, no_coalesce_conf):
        rows = collect_dicts(
            queries.token_shards(spark, corpus, str(tmp_path / "with space"))
        )
    rows.sort(key=lambda row: row["start"])
    encoded = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(
            WORD_BPE, [text for _, text in corpus_rows]
        )
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, _), ids in zip(corpus_rows, encoded, strict=True)
    ]
    assert make_multiset(
        *[(r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows]
    ) == make_multiset(*expected)
    assert [r["start"] for r in rows] == [
        0,
        *accumulate(r["n_tokens"] for r in rows[:-1]),
    ]
    doc_ids = [row["doc_id"] for row in rows]
    assert doc_ids == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
    )

    shard_paths = sorted((tmp_path / "with space").glob("*.svb"))
    blocks = [block for path in shard_paths for block in read_shard(str(path))]
    assert len(shard_paths) > 1
    assert [
        doc_id for block in blocks for doc_id in block.doc_ids.to_pylist()
    ] == doc_ids
    frequencies = Counter(token for ids in encoded for token in ids)
    stored_ranking = np.fromfile(
        shard_paths[0], "<u4", len(frequencies), offset=12
    ).tolist()
    assert stored_ranking == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )


def test_edge_case_texts_round_trip_with_custom_sort_order(spark, tmp_path):
    texts = make_edge_case_texts()
    output_dir = str(tmp_path / "shards")
    end_id = 70_000
    docs_df = documents(spark, enumerate(texts), "ids", "order_0", "start")
    write_token_shards(
        docs_df,
        output_dir,
        resolve_tokenizer_path(WORD_BPE),
        end_id=end_id,
        order_by=[-F.col("doc_id")],
    )
    Path(output_dir, "shard-000000-lostattempt.svb").write_bytes(b"half written")
    rows = sorted(
        collect_dicts(read_token_shards(spark, output_dir)),
        key=lambda row: -row["start"],
    )
    decoded = [np.frombuffer(row["token_ids"], "<u4").tolist() for row in rows]
    assert decoded == [
        [*ids, end_id] for ids in encode_with_reference_tokenizer(WORD_BPE, texts)
    ]
    with pytest.raises(JobError, match="new folder"):
        write_token_shards(
            docs_df, output_dir, resolve_tokenizer_path(WORD_BPE), end_id=end_id
        )


def test_read_shard_rejects_corrupt_file(tmp_path):
    path = tmp_path / "shard.svb"
    block = TokenBlock(pa.array([1]), np.array([3]), np.array([5, 5, 7]))
    write_shard(str(path), np.array([5, 7]), [block])
    # Drop the last byte to simulate a truncated file.
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(JobError, match="cut short"):
        list(read_shard(str(path)))
    path.write_text(generate_text(1, 20))
    with pytest.raises(JobError, match="not a token shard"):
        list(read_shard(str(path)))


def test_handles_empty_input(spark, tmp_path):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path / "shards")
    assert not collect_multiset(
        count_tokens(empty_df, resolve_tokenizer_path(BYTE_BPE))
    )
    write_token_shards(empty_df, output_dir, resolve_tokenizer_path(WORD_BPE), end_id=2)
    assert not collect_multiset(read_token_shards(spark, output_dir))
