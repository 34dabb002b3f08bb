"""Tests for the CLI and packaging."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from spinledger.cli import main
from spinledger.plans.catalog import all_jobs
from spinledger.sources.topics import open_log
from tests.support.compare import collect_sorted_rows
from tests.support.messages import make_round, as_json, round_records
from tests.support.tables import make_table_df

REPOSITORY = Path(__file__).parents[1]


@pytest.mark.parametrize("cap", ["", "--max-bytes 1"])
def test_ledger_is_independent_of_batch_size(
    spark, ledger, inbox, progress, monkeypatch, cap
):
    monkeypatch.setattr("spinledger.cli.build_session", lambda *_: spark)
    for log_record in reversed(
        round_records([make_round(bet_amount=10), make_round(bet_amount=99)])
    ):
        inbox.add([log_record])
    command = f"ledger-sink --log {inbox.source.path} --ledger {ledger.name} --progress {progress}"
    main(f"{command} --dead-letters {progress}_dead {cap}".split())
    assert collect_sorted_rows(ledger.read(), "bet_amount") == [(10,)]


def test_source_commands_ingest_each_row_once(spark, database, tmp_path, monkeypatch):
    monkeypatch.setattr("spinledger.cli.build_session", lambda *_: spark)
    rounds_df = make_table_df(
        spark, "settled_rounds", [make_round(row_seq=1), make_round(row_seq=2)]
    )
    database.insert(rounds_df.toDF(*map(str.upper, rounds_df.columns)), "settled")
    (tmp_path / "arrivals").mkdir()
    (tmp_path / "arrivals" / "1.jsonl").write_bytes(as_json(make_round(row_seq=1)))
    for command in 2 * (
        f"poll --jdbc-url {database.url} --source settled --log ~/log --topic polled",
        "ingest-folder --folder ~/arrivals --log ~/log --topic filed --progress ~/progress",
    ):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
    log_df = open_log(spark, str(tmp_path / "log")).read()
    assert dict(log_df.groupBy("topic").count().collect()) == {"polled": 2, "filed": 1}


def test_discovers_jobs_in_spark_submit_zip(tmp_path):
    archive = shutil.make_archive(tmp_path / "package", "zip", REPOSITORY, "spinledger")
    command = [sys.executable, "-m", "spinledger", "run-job", "--help"]
    path = os.pathsep.join([archive, *sys.path])
    output = subprocess.check_output(
        command, cwd=tmp_path, env={**os.environ, "PYTHONPATH": path}
    )
    assert all(f"  {name}: " in output.decode() for name in all_jobs())


def test_all_jobs_are_documented():
    jobs_doc = (REPOSITORY / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"| `{name}` |" not in jobs_doc] == []
