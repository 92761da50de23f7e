"""Tests for curriculum source mixing: targets, sampled amounts and training positions."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowferry import JobError
from rowferry.llm import queries
from rowferry.llm.curriculum import (
    Curriculum,
    Schedule,
    list_sources,
    mix_sources,
    plan_mix,
)
from rowferry.llm.totals import with_exclusive_running_sum
from tests.llm.documents import EDGE_CASE_DOCUMENTS, documents, given
from tests.support import make_multiset, collect_dicts, collect_multiset, override_conf

UNIFORM_SCHEDULE = Schedule.ramp(1, 1)


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (volume * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * weights[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def make_sized_documents(spark, count: int):
    """Create documents with token counts, half of them from source ``a``."""
    source = F.element_at(
        F.lit(["a", "a", "b", "c"]), (F.col("id") % 4 + 1).cast("int")
    )
    columns = {"doc_id": F.col("id"), "text": F.lit("x"), "source": source}
    return spark.range(count).withColumns({**columns, "tokens": F.col("id") % 7 + 1})


def test_standard_mix_meets_targets(spark, corpus):
    rows = [
        *given("documents", "doc_id", "text", "source"),
        *((*row, None) for row in EDGE_CASE_DOCUMENTS),
    ]
    doc_sizes = [
        (i, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), s) for i, text, s in rows
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    weights = dict(
        zip([*sorted(filter(None, source_sizes)), None], cycle([3, 1, 2]), strict=False)
    )
    targets = compute_expected_targets(source_sizes, weights, 1.5, 2)
    source_by_doc_id = {doc_id: source for doc_id, _, source in doc_sizes}

    actual = collect_dicts(queries.curriculum_mix(spark, corpus))
    assert make_multiset(
        *[(r["doc_id"], r["size"], r["source_size"]) for r in actual]
    ) == make_multiset(
        *[(doc_id, size, source_sizes[source]) for doc_id, size, source in doc_sizes]
    )
    for row in actual:
        assert row["target"] == pytest.approx(targets[source_by_doc_id[row["doc_id"]]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[source_by_doc_id[row["doc_id"]]] += row["taken"]
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(n for _, n, s in doc_sizes if s == source) / 2
        )


def test_cumulative_tokens_follow_schedules_throughout_training(spark):
    late_start = Schedule(((0, 0), (0.5, 0), (0.5, 2), (1, 2)))
    schedules = {"a": Schedule.ramp(2, 0), "b": Schedule.ramp(0, 2), "c": late_start}
    expected_cdfs = {
        "a": lambda t: 1 - (1 - t) ** 2,
        "b": lambda t: t**2,
        "c": lambda t: max(2 * t - 1, 0),
    }
    docs_df = make_sized_documents(spark, 4200)
    mixed_rows = collect_dicts(
        mix_sources(docs_df, Curriculum(schedules), F.col("tokens"))
    )
    positions = [row["position"] for row in mixed_rows]
    assert positions == sorted(positions) and 0 < positions[0] and positions[-1] <= 1
    for progress in (0.1, 0.3, 0.5, 0.8, 1):
        for source, cdf in expected_cdfs.items():
            token_counts = [
                r["tokens"]
                for r in mixed_rows
                if r["source"] == source and r["position"] <= progress
            ]
            assert sum(token_counts) == pytest.approx(
                cdf(progress) * 4 * 4200 / 3, abs=3.5 * (progress < 1)
            )


def test_plan_does_not_depend_on_partitioning(spark):
    docs_df = make_sized_documents(spark, 300)
    curriculum = Curriculum({"a": UNIFORM_SCHEDULE, "b": UNIFORM_SCHEDULE}, volume=0.9)
    expected = collect_multiset(
        plan_mix(docs_df, curriculum).select("key.doc_id", "source", "positions")
    )
    with override_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        actual_df = plan_mix(docs_df.repartition(5), curriculum)
        assert (
            collect_multiset(actual_df.select("key.doc_id", "source", "positions"))
            == expected
        )
    assert {source for _, source, _ in expected} == {"a", "b"}


def test_mix_handles_edge_case_rows_and_preserves_columns(spark, either_join):
    docs_df = documents(
        spark, EDGE_CASE_DOCUMENTS[:-1], "position", "_position", "size", "mass"
    )
    docs_df = docs_df.withColumn("source", F.lit(None).cast("string"))
    mixed_df = mix_sources(
        docs_df, Curriculum({None: UNIFORM_SCHEDULE}, volume=5), position=None
    )
    non_blank_rows = [row for row in EDGE_CASE_DOCUMENTS[:-1] if (row[1] or "").strip()]
    assert mixed_df.columns == docs_df.columns
    assert collect_multiset(mixed_df.select("doc_id", "text")) == make_multiset(
        *non_blank_rows, *non_blank_rows
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 200, "c": 1000, "d": 0, "e": 50}
    weights = {"a": 3, "b": 3, "c": 1, "d": 2, "e": 0}
    curriculum = Curriculum(
        {s: Schedule.ramp(w, w) for s, w in weights.items()}, volume=1.5
    )
    assert curriculum.targets(sizes) == compute_expected_targets(sizes, weights, 1.5, 2)


@pytest.mark.parametrize("knots", [(), ((0, 1),), ((0, 1), (2, 1)), ((0, -1), (1, 1))])
def test_rejects_malformed_schedules(knots):
    with pytest.raises(JobError, match="schedule"):
        Schedule(knots)


def test_rejects_too_many_sources(spark):
    with pytest.raises(JobError, match="over 2 sources"):
        list_sources(make_sized_documents(spark, 8), most=2)


def test_partitioned_running_sum_matches_single_window(spark):
    df = make_sized_documents(spark, 200).withColumn("part", F.floor(F.col("id") / 16))
    df = df.withColumn("source", F.nullif("source", F.lit("c")))
    actual_df = with_exclusive_running_sum(
        df, "t", value="tokens", key="source", part="part", order=["id"]
    )
    expected_sum = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("id")
    ) - F.col("tokens")
    assert collect_multiset(actual_df.select("id", "t")) == collect_multiset(
        df.select("id", expected_sum)
    )


def test_empty_table(spark):
    assert not collect_multiset(
        mix_sources(make_sized_documents(spark, 0), Curriculum({"a": UNIFORM_SCHEDULE}))
    )
