"""End-to-end tests for the corpus pipeline, using documents with injected synthetic defects."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from rowferry.llm.corpus import read_table
from rowferry.scratch import materialize
from tests.llm.documents import EDGE_CASE_DOCUMENTS, given
from tests.support import get_data_folder, frame, collect_dicts, override_conf


def test_stages_drop_expected_rows_and_shards_preserve_order(spark):
    data_dir = get_data_folder("sf0.001")
    high_quality_ids = {
        doc_id for doc_id, quality in given("labels", "doc_id", "quality") if quality
    }
    texts = [
        text
        for doc_id, text in given("documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    clean_texts = sorted((" ".join(text.split()[::-1]) for text in texts), key=len)
    injected_rows = [
        (1000, clean_texts[-1]),
        (1001, clean_texts[-1]),
        (1002, f"{clean_texts[-2]} {given('benchmark', 'text')[0][0]}"),
        (1003, clean_texts[-3].replace(" ", "$$$ ")),
        (None, clean_texts[-4]),
        (None, clean_texts[-4]),
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    docs_df = read_table(spark, data_dir, "documents").unionByName(
        frame(spark, "doc_id long, text string", injected_rows),
        allowMissingColumns=True,
    )
    conflicting_columns = [
        "kept",
        "score",
        "key",
        "fingerprint",
        "position",
        "size",
        "ids",
        "start",
    ]
    docs_df = materialize(
        docs_df.withColumns({name: F.lit("extra") for name in conflicting_columns})
    )

    *transform_stages, (_, write_stage) = corpus_pipeline.STAGES
    input_columns, ids_by_stage = docs_df.columns, []
    with override_conf(spark, {"spark.sql.files.maxRecordsPerFile": "60"}):
        for _, stage in transform_stages:
            docs_df = materialize(stage(spark, docs_df, data_dir))
            assert docs_df.columns == input_columns
            ordered_ids_df = docs_df.orderBy(
                "_metadata.file_path", "_metadata.row_index"
            ).select("doc_id")
            ids_by_stage.append(
                [row["doc_id"] for row in collect_dicts(ordered_ids_df)]
            )
    injected_id_counts = [
        Counter(i for i in ids if i is None or not 0 <= i < 1000)
        for ids in ids_by_stage
    ]
    assert injected_id_counts[0] == Counter([1000, 1001, 1002, None, None])
    assert injected_id_counts[1] == Counter([1000, 1002, None])
    assert injected_id_counts[2] == Counter([1000, None])
    assert (
        set(ids_by_stage[3]) <= set(ids_by_stage[2])
        and max(Counter(ids_by_stage[3]).values()) == 2
    )
    written_rows = sorted(
        collect_dicts(write_stage(spark, docs_df, data_dir)),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in written_rows] == ids_by_stage[3]


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, get_data_folder("sf0.001"), table_name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "shards"))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert not result_df.count() and not list((tmp_path / "shards").glob("*.svb"))
