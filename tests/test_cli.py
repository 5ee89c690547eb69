import json
import os

from pyspark.sql import SparkSession

from tessera.__main__ import main


def test_cli_runs_a_job_on_a_text_file(spark, scratch, capsys):
    with open(f"{scratch}/ages.txt", "w") as f:
        f.write("1 20\n2 40\n")
    assert main(["average_age", f"{scratch}/ages.txt"]) == 0
    assert "30.0" in capsys.readouterr().out


def test_cli_keeps_the_submitted_master(monkeypatch, sf001):
    from tessera import __main__ as cli
    from tessera import session
    asked = []
    monkeypatch.setattr(cli.SparkSession, "getActiveSession", lambda: None)
    monkeypatch.setattr(session, "build_session", lambda *a, **k: asked.append((a, k)) or SparkSession.builder.getOrCreate())
    assert main(["word_count", sf001, "--show", "1"]) == 0
    assert asked == [((), {})]
