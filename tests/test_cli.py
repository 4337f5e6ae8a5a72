"""The command line runs a job over a table folder."""

from __future__ import annotations

from closingbell import jobs
from closingbell.__main__ import main


def test_list_and_run(spark, sf001, capsys):
    assert main(["--list"]) == 0
    assert "load_bulk" in capsys.readouterr().out
    assert main(["ticker_count", sf001, "--show", "3"]) == 0
    assert "ticker_cnt" in capsys.readouterr().out
    assert main(["exchange_info", sf001, "--param", "exchange=US"]) == 0
    assert "US" in capsys.readouterr().out


def test_history_loads_list_failed_requests(spark, sf001, caplog, monkeypatch):
    from pyspark.sql import functions as F

    read = jobs._t
    # made up: every body is an error page
    monkeypatch.setattr(jobs, "_t", lambda *a: read(*a).withColumn("body", F.lit("<p>error</p>")) if a[2] == "responses" else read(*a))
    jobs.load_history(spark, sf001)
    listed = spark.read.parquet(caplog.messages[-1].split()[-1])
    expected = jobs.history_load_failures(spark, sf001).select(listed.columns)
    assert sorted(map(str, listed.collect())) == sorted(map(str, expected.collect())) != []
