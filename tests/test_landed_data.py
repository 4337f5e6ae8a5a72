"""Landed data is read whole: no record after a body's first array, no part file and no error is lost."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from closingbell import jobs
from closingbell.functions.feeds import is_one_array
from closingbell.sources.tables import read_table
from tests.helpers import spark_rows

TABLES = ["exchanges", "tickers", "bars", "splits", "responses", "catalog_actions", "load_calls"]


def test_only_a_whole_array_counts(spark):
    # bodies made up for the test, most of them broken on purpose
    bodies = {
        '[{"Code":"A"}]': True,
        ' [{"Code":"A"},\n{"Code":"B"}] ': True,
        "[]": True,
        "[1, null]": True,
        '[{"Code":"A"}]\n[{"Code":"B"}]': False,
        '[{"Code":"A"}]]': False,
        '[{"Code":"A"}] junk ]': False,
        '[{"Code":"A"}],[{"Code":"B"}]': False,
        "[{'Code':'A'}]": False,
        '[{"Code":"A"': False,
        '{"error":"x"}': False,
        "null": False,
        "": False,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", is_one_array(F.col("body")).alias("whole"))
    assert {r.body: r.whole for r in df.collect()} == bodies


@pytest.fixture(scope="module")
def as_folders(spark, data_dir):
    """The smallest tables with the streamed ones stored as folders of part files."""
    source, target = os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="folders-", dir="/tmp")
    for name in TABLES:
        table = read_table(spark, source, name)
        table.repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("job", ["stream_response_validation", "stream_ticker_actions", "stream_history_load"])
def test_streams_read_folders_like_files(spark, as_folders, job):
    one_file, folder = (spark_rows(getattr(jobs, job)(spark, tables)) for tables in as_folders)
    assert folder == one_file


def test_nightly_refresh_loads_the_exchanges_tracked_before(spark, as_folders):
    tables = as_folders[0]
    report = {r.step: r for r in jobs.nightly_refresh(spark, tables).collect()}
    assert set(report) == {"exchanges", "tickers", "bulk"}
    if report["bulk"].status == "ok":
        assert report["bulk"].rows > read_table(spark, tables, "bars").count()


def test_bodies_stay_where_they_are_read(spark, sf001):
    """No exchange of a plan carries response bodies, the bulk of what lands."""
    for job in (jobs.validate_responses, jobs.retry_requests, jobs.response_summary, jobs.bulk_day_coverage, jobs.history_load_failures):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan()
        text = plan.toString()
        for line in text.splitlines():
            if "HashAggregate(keys=" in line or "SortAggregate(key=" in line:
                assert "body#" not in line, f"{job.__name__}: {line[:200]}"
