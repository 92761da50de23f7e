"""Tests for physical plans: shuffles, predicate pushdown and skew handling."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry import (
    ChangeFeed,
    ChangeSet,
    CopyJob,
    History,
    Screening,
    TableSpec,
    WriteMode,
    write_changes,
)
from rowferry.operators.joins import skew_aware_join
from rowferry.operators.sequences import add_running_max
from rowferry.operators.skew import flag_first_per_key, measure_key_distribution
from rowferry.sources.buckets import write_buckets
from rowferry.sources.query import SourceQuery
from tests.support import frame, get_physical_plan, collect_multiset, override_conf

ROW_COUNT = 30_000
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
WIDE = TableSpec("wide", "k BIGINT NOT NULL, a STRING, b STRING", ("k",))


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which a third of the rows have key 0.

    Automatic broadcast joins and AQE are disabled so that they cannot mask a bad plan.
    """
    with override_conf(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        yield spark.range(ROW_COUNT, numPartitions=32).selectExpr(
            "if(id % 3 = 0, 0, id) AS k", "id"
        )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toArrow()[
        "task"
    ]
    assert len(partition_ids) == ROW_COUNT
    return (
        max(count.as_py() for count in partition_ids.value_counts().field("counts"))
        / ROW_COUNT
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS k", "id AS found")
    assert get_max_partition_fraction(skewed.join(lookup_df, "k")) > 0.33
    assert (
        get_max_partition_fraction(
            skew_aware_join(skewed.select("k"), lookup_df, ["k"], "inner")
        )
        < 0.12
    )


def test_ranking_spreads_hot_key_across_partitions(skewed):
    keys_df = skewed.select("k")
    flagged_df = flag_first_per_key(
        keys_df, measure_key_distribution(keys_df, ["k"]), [F.col("k")], "first"
    )
    assert get_max_partition_fraction(flagged_df) < 0.12
    assert flagged_df.where("first").count() == keys_df.distinct().count()


def test_running_max_spreads_hot_key_across_partitions(skewed):
    position = F.col("id")
    result_df = add_running_max(skewed, WIDE, position, position, "previous")
    assert get_max_partition_fraction(result_df) < 0.12
    assert (
        result_df.where("previous <=> if(k = 0 AND id > 0, id - 3, NULL)").count()
        == ROW_COUNT
    )


def test_aqe_splits_skewed_partition_in_sql_join(spark, database, make_table):
    make_table(TableSpec("owners", "owner BIGINT NOT NULL, zone BIGINT", ("owner",)))
    make_table(TableSpec("owned", "k BIGINT NOT NULL, owner BIGINT", ("k",)))
    ids_df = spark.range(ROW_COUNT, numPartitions=32)
    database.write_snapshot("owners", ids_df.selectExpr("id AS owner", "id AS zone"))
    database.write_snapshot(
        "owned", ids_df.selectExpr("id AS k", "if(id % 3 = 0, 0, id) AS owner")
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with override_conf(spark, low_threshold_conf):
        query = SourceQuery(
            database, "SELECT k, zone FROM owned JOIN owners USING (owner)"
        )
        assert get_max_partition_fraction(query.rows) < 0.12
        with override_conf(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
            assert get_max_partition_fraction(query.rows) > 0.33


def test_hot_key_salting_is_deterministic_across_task_retries(spark, skewed):
    existing_df = spark.range(1, 100).selectExpr("id AS k")
    outcomes_df = Screening(
        existing_df, ChangeSet(skewed.select("k"), "INSERT"), WIDE
    ).outcomes
    baseline = Counter(outcomes_df.collect())

    # Simulate executor loss by removing one map output from every shuffle.
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        if len(map_statuses := shuffle.mapStatuses()) and map_statuses[0]:
            shuffle.removeMapOutput(0, map_statuses[0].location())

    assert Counter(outcomes_df.collect()) == baseline
    assert (baseline.total(), baseline[0, "APPLIED", None]) == (ROW_COUNT, 1)


def test_keyed_table_copy_avoids_shuffle(database, make_table):
    make_table(WIDE, [(1, "a", "b")])
    target = make_table(WIDE.renamed("copy"))
    job = CopyJob(
        database, "SELECT k, a FROM wide WHERE a > 'm'", database, "copy", "INSERT"
    )
    plan = get_physical_plan(Screening(target.read(), job.changes(), target.spec).table)
    assert "Exchange" not in plan
    assert "GreaterThan(a,m)" in plan
    assert "ReadSchema: struct<k:bigint,a:string>" in plan


@pytest.mark.parametrize("mode", WriteMode)
def test_small_change_set_does_not_shuffle_large_table_values(spark, make_table, mode):
    table = make_table(WIDE)
    existing_df = spark.range(ROW_COUNT).selectExpr(
        "id AS k", "uuid() AS a", "uuid() AS b"
    )
    table.database.write_snapshot("wide", existing_df)
    changes_df = frame(spark, "k BIGINT, a STRING", [(1, "changed"), (-1, "new")])
    changes_df = changes_df.select("k") if mode is WriteMode.DELETE else changes_df
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10KB",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_conf(spark, conf):
        merged_df = Screening(table.read(), ChangeSet(changes_df, mode), WIDE).table
        plan = merged_df._jdf.queryExecution().executedPlan()
    assert "b" not in get_shuffled_columns(plan)
    assert not re.search("Python|NestedLoop|Cartesian", plan.toString())


@pytest.mark.parametrize("mode", WriteMode)
def test_write_does_not_shuffle_bucketed_table(spark, make_table, monkeypatch, mode):
    existing_rows = [(key, "a", "b") for key in range(40)]
    table = make_table(replace(WIDE, buckets=4), existing_rows)
    changes_df = spark.range(20, 60).selectExpr("id AS k", "'changed' AS a")
    changes = ChangeSet(
        changes_df.select("k") if mode is WriteMode.DELETE else changes_df, mode
    )
    expected = collect_multiset(
        Screening(frame(spark, WIDE.schema, existing_rows), changes, WIDE).table
    )
    shuffled_columns = set()

    def spy_write_buckets(df, spec, path):
        shuffled_columns.update(
            get_shuffled_columns(df._jdf.queryExecution().executedPlan())
        )
        write_buckets(df, spec, path)

    monkeypatch.setattr("rowferry.sources.parquet.write_buckets", spy_write_buckets)
    with override_conf(spark, NO_BROADCAST_NO_AQE_CONF):
        write_changes(table, changes)
    assert shuffled_columns
    assert "b" not in shuffled_columns
    assert collect_multiset(table.read()) == expected
    assert len(table.read().inputFiles()) == 4
    assert not spark.sql("SHOW TABLES IN default LIKE 'rowferry*'").count()


@pytest.mark.parametrize(
    ("sql", "is_unique"),
    [
        ("SELECT * FROM wide WHERE a > 'm'", True),
        ("SELECT x.k, y.a FROM wide x LEFT JOIN wide y ON length(x.a) = y.k", True),
        ("SELECT length(a) AS k, max(b) AS b FROM wide GROUP BY 1", True),
        ("SELECT k % 2 AS k FROM wide", False),
        ("SELECT x.k FROM wide x JOIN wide y USING (a)", False),
        ("SELECT DISTINCT length(a) AS k, b FROM wide", False),
        ("SELECT k FROM wide UNION ALL SELECT k FROM wide", False),
        ("SELECT k FROM wide GROUP BY CUBE (k, a)", False),
        ("SELECT a FROM wide", False),
    ],
)
def test_duplicate_key_check_is_skipped_only_when_provably_unique(
    database, sql, is_unique
):
    database.create_table(WIDE)
    database.write_snapshot("wide", frame(database.spark, WIDE.schema, [(1, "a", "b")]))
    assert SourceQuery(database, sql).is_unique_by(["k"]) is is_unique


def get_shuffled_columns(plan) -> set[str]:
    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    exchange_columns = {
        column.name()
        for column in to_list(plan.output())
        if plan.nodeName() == "Exchange"
    }
    return exchange_columns.union(*map(get_shuffled_columns, to_list(plan.children())))


def test_point_in_time_read_uses_pushdown_and_partial_aggregation(spark, tmp_path):
    columns = "id AS k", "now() AS commit_ts", "false AS is_deleted", "'x' AS unrelated"
    spark.range(3).selectExpr(*columns).write.parquet(str(tmp_path / "versions"))
    spec = TableSpec(
        "t", "k BIGINT, commit_ts TIMESTAMP", ("k",), history=History("versions")
    )
    feed = ChangeFeed.of(spark.read.parquet(str(tmp_path / "versions")), spec)
    plan = get_physical_plan(feed.state_at("2022-01-01T00:00:00Z"))
    assert "LessThanOrEqual(commit_ts," in plan
    assert "partial_max" in plan
    assert plan.count("Exchange") == 1
    assert "unrelated" not in plan


def test_hot_key_count_is_not_capped(spark):
    with override_conf(spark, {"spark.sql.shuffle.partitions": "200"}):
        distribution = measure_key_distribution(
            spark.range(ROW_COUNT).selectExpr("id % 300 AS k"), ["k"]
        )
    assert len(distribution.hot_hashes) == 300


def test_multi_table_snapshot_read_does_not_coalesce_partitions(database, make_table):
    for name in ("one", "two"):
        make_table(WIDE.renamed(name), [(1, "a", "b")])
    dfs_by_table = database.read_together(
        ["one", "two"], database.snapshots("two").newest().at
    )
    assert "Coalesce" not in get_physical_plan(dfs_by_table["one"])


def test_insert_ranks_duplicate_keys_once_for_table_and_log(spark, make_table):
    run = write_changes(
        make_table(WIDE), ChangeSet(spark.sql("VALUES 1, 1, 2 AS t(k)"), "INSERT")
    )
    assert not re.search("Exchange|Window", get_physical_plan(run.rejected))
    assert (run.rejected.count(), run.target.read().count()) == (1, 2)
