"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from rowferry import read_log
from rowferry.cli import main
from tests.support import make_multiset, get_data_folder, frame, collect_multiset

TABLE = {"name": "people", "ddl": "id BIGINT NOT NULL, name VARCHAR(3)", "key": ["id"]}


def test_create_table_and_copy_commands(spark, database, tmp_path, capsys):
    source_config = tmp_path / "source.json"
    failure_log = str(tmp_path / "failures")
    source_config.write_text(json.dumps({"root": str(tmp_path)}))
    names_df = frame(spark, "id BIGINT, name STRING", [(1, "ok"), (2, "too long")])
    names_df.write.parquet(str(tmp_path / "names.parquet"))

    assert main(["create-table", database.root, json.dumps(TABLE)]) == 0
    copy_args = [
        "copy",
        "--source",
        str(source_config),
        "--sql",
        "SELECT * FROM names",
        "--mode",
        "INSERT",
    ]
    copy_args += [
        "--destination",
        database.root,
        "--failure-log",
        failure_log,
        "--counts",
    ]
    assert main([*copy_args, "--table", "people"]) == 0
    counts = json.loads(capsys.readouterr().out)
    assert counts == {"attempted": 2, "applied": 1, "superseded": 0, "rejected": 1}
    assert collect_multiset(database.read("people")) == make_multiset((1, "ok"))
    assert collect_multiset(read_log(spark, failure_log)) == make_multiset(
        "insert(people{id=2,name=too long})"
    )

    assert main([*copy_args, "--table", "absent"]) == 1
    assert "No keyed table named absent" in capsys.readouterr().err
    assert main([*copy_args, "--table", "people", "--sql", "SELEC 1"]) == 1
    assert "PARSE_SYNTAX_ERROR" in capsys.readouterr().err
    assert main(["create-table", database.root, json.dumps({**TABLE, "uniq": []})]) == 1
    assert "uniq" in capsys.readouterr().err


def test_exits_on_missing_required_options():
    with pytest.raises(SystemExit):
        main(["copy", "--source", "somewhere"])


def test_lists_and_runs_built_in_jobs(spark, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "preview_mode_impact: " in capsys.readouterr().out
    output_path = str(tmp_path / "impact")
    run_args = [
        "run",
        "preview_mode_impact",
        "--data",
        get_data_folder("sf0.001"),
        "--output",
        output_path,
    ]
    assert main(run_args) == 0
    assert spark.read.parquet(output_path).count() == 5
