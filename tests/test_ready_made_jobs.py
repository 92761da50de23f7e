"""Tests for the built-in jobs on full tables, checked against reference SQL or error bounds."""

from __future__ import annotations

import inspect
import json
import math
import re
from collections import Counter

import pytest

from rowferry.plans import (
    accounts,
    get_expected_sql,
    monitoring,
    discover_jobs,
    reconciliation,
    rejects,
)
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    connect_duckdb,
    collect_dicts,
    collect_multiset,
)

JOBS = discover_jobs()

_SOURCE_ROWS = "FROM source_rows"
_STAGED_ROWS = "FROM staged_rows"
_MATCHED_ROWS_SQL = "FROM source_rows SEMI JOIN dest_rows USING (row_key)"
_UNMATCHED_ROWS_SQL = "FROM source_rows ANTI JOIN dest_rows USING (row_key)"
_NO_ROWS_SQL = "FROM range(0)"


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def ask(folder):
    with connect_duckdb(folder) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def count_query_rows(run_query, sql: str) -> int:
    return run_query(f"SELECT count(*) FROM ({sql})")[0][0]


def test_load_staged_rows_persists_counts(spark, folder, ask, tmp_path):
    rejects.load_staged_rows(spark, folder, folder=str(tmp_path))
    (counts_file,) = tmp_path.glob("counts/*.json")
    counts = json.loads(counts_file.read_text())
    assert (
        counts.pop("attempted")
        == count_query_rows(ask, _STAGED_ROWS)
        == sum(counts.values())
    )
    assert all(counts.values())


def test_invalid_values_are_quarantined(spark, folder, tmp_path):
    validated_df = rejects.reject_invalid_values(spark, folder, folder=str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*").select(
        "stage_id", "bad_column"
    )
    assert collect_multiset(quarantined_df) == collect_multiset(
        validated_df.select(*quarantined_df.columns).dropna()
    )


def test_checksum_compare(spark, folder):
    sql = """
        SELECT owner_id, count(*) FILTER (ours) AS source_count,
               count(*) FILTER (NOT ours) AS dest_count, bool_and(sides = 2) AS in_sync
        FROM (
            SELECT *, count(*) OVER (
                PARTITION BY owner_id, book, entry_no, quantity, memo, posted_on
            ) AS sides
            FROM (SELECT *, true AS ours FROM source_entries
                  UNION ALL SELECT *, false FROM dest_entries)
        )
        GROUP BY owner_id
    """
    result_df = reconciliation.checksum_compare(spark, folder)
    assert_matches_sql(result_df.drop("source_checksum", "dest_checksum"), sql, folder)


def test_partitioned_read(spark, folder):
    result_df = accounts.partitioned_read(spark, folder)
    assert_matches_sql(
        result_df.drop("range_no"), "SELECT * FROM source_entries", folder
    )
    sorted_df = result_df.orderBy("owner_id", "book", "entry_no")
    range_numbers = [row["range_no"] for row in collect_dicts(sorted_df)]
    assert range_numbers == sorted(range_numbers)
    assert set(range_numbers) == set(range(16))
    assert max(Counter(range_numbers).values()) <= 1.25 * len(range_numbers) / 16 + 1


def test_sampled_test_copy(spark, folder, ask):
    all_owners = ask("""
        SELECT owner_id,
               (SELECT count(*) FROM source_rows r WHERE r.owner_id = o.owner_id),
               (SELECT count(*) FROM source_entries e WHERE e.owner_id = o.owner_id)
        FROM owners o
        """)
    sample_10_pct = set(collect_multiset(accounts.sampled_test_copy(spark, folder)))
    sample_50_pct = set(
        collect_multiset(accounts.sampled_test_copy(spark, folder, chance=0.5))
    )
    assert sample_10_pct < sample_50_pct < set(all_owners)
    assert (
        abs(len(sample_10_pct) - len(all_owners) / 10)
        <= 1.5 * math.sqrt(len(all_owners)) + 1
    )


def test_sampled_copy_check(spark, folder, ask):
    finding_by_action = {
        "inserted": "missing",
        "deleted": "extra",
        "updated": "changed",
        "unchanged": "same",
    }
    action_counts = ask(
        f"SELECT action, count(*) FROM ({get_expected_sql('mirror_sync')}) GROUP BY action"
    )
    exact_counts = Counter(
        {finding_by_action[action]: count for action, count in action_counts}
    )
    result = collect_dicts(reconciliation.sampled_copy_check(spark, folder))
    sample_size = sum(row["sampled_keys"] for row in result)
    assert {row["finding"] for row in result} == set(finding_by_action.values())
    assert (
        abs(sample_size - exact_counts.total() / 10)
        <= 1.5 * math.sqrt(exact_counts.total()) + 1
    )
    for row in result:
        assert abs(
            row["share"] - exact_counts[row["finding"]] / exact_counts.total()
        ) <= 2.5 / math.sqrt(sample_size)


def test_approx_hot_keys(spark, folder):
    sql = """
        SELECT column_name, hot_id, count(*) AS estimated_rows
        FROM (UNPIVOT source_versions ON row_key, owner_id INTO NAME column_name VALUE hot_id)
        GROUP BY ALL
        HAVING 100 * count(*) >= (SELECT count(*) FROM source_versions)
    """
    assert_matches_sql(monitoring.approx_hot_keys(spark, folder), sql, folder)


def test_approx_key_overlap(spark, folder, ask):
    def get_distinct_keys(table: str) -> set:
        return set(ask(f"SELECT row_key FROM {table} WHERE row_key IS NOT NULL"))

    result = collect_multiset(monitoring.approx_key_overlap(spark, folder))
    assert {row[0] for row in result} == {"staged_rows", "source_rows"}
    for table, *estimates in result:
        source_keys = get_distinct_keys(table)
        dest_keys = get_distinct_keys("dest_rows")
        assert estimates == pytest.approx(
            [len(source_keys), len(dest_keys), len(source_keys & dest_keys)], rel=0.02
        )


def test_approx_recovery_size(spark, folder, ask):
    result = collect_multiset(monitoring.approx_recovery_size(spark, folder))
    assert len(result) == 7
    for read_ts, *estimates in result:
        (exact_counts,) = ask(
            "SELECT count(DISTINCT row_key), count(DISTINCT owner_id) FROM source_versions"
            f" WHERE commit_ts > '{read_ts.isoformat()}'"
        )
        assert estimates == pytest.approx(exact_counts, rel=0.02)


def test_approx_value_lengths(spark, folder, ask):
    result = collect_multiset(monitoring.approx_value_lengths(spark, folder))
    assert len(result) == 15
    for table, permille, count, length in result:
        sql = (
            f"SELECT length(row_value) AS n FROM {table} WHERE n IS NOT NULL ORDER BY n"
        )
        lengths = [value for (value,) in ask(sql)]
        rank_tolerance = 0 if permille == 1000 else count / 2000 + 1
        ranks = [rank for rank, value in enumerate(lengths, start=1) if value == length]
        assert count == len(lengths)
        assert (
            min(abs(rank - count * permille / 1000) for rank in ranks) <= rank_tolerance
        )


def test_detect_damaging_commits(spark, folder):
    """Commits from the faulty jobs rank first, even though the model is given no labels."""
    ranked_commits = collect_dicts(monitoring.detect_damaging_commits(spark, folder))
    is_corrupt = [
        commit["txn_tag"] in ("reprice_job", "cleanup_job") for commit in ranked_commits
    ]
    assert sum(is_corrupt[: sum(is_corrupt)]) >= 0.9 * sum(is_corrupt) > 0


def test_detect_slow_corruption(spark, folder):
    """Inflated amounts and truncated strings rank above nightly interest runs and benign jumps."""
    corrupt_versions = connect_duckdb(folder).sql(
        """SELECT epoch_us(commit_ts), txn_tag,
            old_amount <> 0 AND round(amount / old_amount, 6) IN (10, 100, 1000, 10000) AS inflated,
            old_value <> row_value AND starts_with(old_value, row_value) AS cut
        FROM (
            SELECT *, lag(amount) OVER by_key AS old_amount, lag(row_value) OVER by_key AS old_value
            FROM (SELECT DISTINCT * FROM balance_versions)
            WINDOW by_key AS (PARTITION BY row_key ORDER BY commit_ts)
        )
        WHERE inflated OR cut"""
    )
    corrupt_commits = {(micros, tag) for micros, tag, *_ in corrupt_versions.fetchall()}
    ranked_df = monitoring.detect_slow_corruption(spark, folder)
    top_commits = ranked_df.selectExpr("unix_micros(commit_ts)", "txn_tag").take(
        len(corrupt_commits)
    )
    assert (
        len(corrupt_commits & set(map(tuple, top_commits)))
        >= 0.95 * len(corrupt_commits)
        > 0
    )
