"""Landed backfill runs against the same runs carried out day by day in Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pandas as pd
import pytest

from closingbell import jobs, schemas
from closingbell.plans import backfill_runs

from . import models
from .builders import bars_df, bulk_bar, d, empty
from .helpers import rows, spark_rows


def answer(number, run, exchange, day, records, status=200):
    body = json.dumps(records) if records is not None else None
    return (number, run, exchange, d(day), dt.datetime(2024, 3, 1) + dt.timedelta(seconds=number), status, body, None)


# made-up runs: a stale record, a retried failure, a stop, an answer landed twice, an empty day
LANDED = [
    answer(1, 7, "xa", "2024-01-08", [bulk_bar("AAA", "2024-01-05", 2.0), bulk_bar("bbb", "2024-01-08", 5.0)]),
    answer(2, 7, "XA", "2024-01-09", None, status=500),
    answer(3, 7, "XA", "2024-01-09", [bulk_bar("AAA", "2024-01-09", 3.0), bulk_bar("bbb", "2024-01-08", 6.0)]),
    answer(3, 7, "XA", "2024-01-09", [bulk_bar("AAA", "2024-01-09", 3.0), bulk_bar("bbb", "2024-01-08", 6.0)]),
    answer(4, 7, "XB", "2024-01-10", []),
    answer(5, 7, "XA", "2024-01-11", [bulk_bar("AAA", "2024-01-11", 4.0)]),
    answer(6, 7, "XB", "2024-01-11", None, status=404),
    answer(7, 7, "XA", "2024-01-12", [bulk_bar("AAA", "2024-01-12", 4.0)]),
    answer(8, 3, "XA", "2024-01-09", [bulk_bar("AAA", "2024-01-09", 9.0)]),
    answer(9, 3, "XA", "2024-01-10", [bulk_bar("AAA", "2024-01-10", 9.5)]),
    answer(10, 4, "XC", "2024-01-10", None, status=500),
]
STORED = [("XA", "AAA", "2024-01-05", "D", 1.0)]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.001"])
def test_report_equals_runs_made_day_by_day(spark, data_dir, size):
    tables = os.path.join(data_dir, size)
    _, want = models.backfills(models.read(tables, "bars"), models.read(tables, "backfill_responses"), alone=True)
    assert spark_rows(jobs.bulk_load_report(spark, tables)) == rows(want)


def test_report_of_stale_records_and_stopped_runs(spark):
    landed = spark.createDataFrame(LANDED, schemas.BACKFILL_RESPONSES)
    got = backfill_runs.bulk_load_report(landed, bars_df(spark, STORED)).collect()
    assert rows(got) == rows([(7, 3, 4, 2, d("2024-01-11")), (3, 2, 2, 0, None), (4, 0, 0, 0, d("2024-01-10"))])
    frame = pd.DataFrame(LANDED, columns=schemas.BACKFILL_RESPONSES.fieldNames())
    assert rows(got) == rows(models.backfills(bars_df(spark, STORED).toPandas(), frame, alone=True)[1])
    assert backfill_runs.bulk_load_report(empty(spark, "backfill_responses"), empty(spark, "bars")).collect() == []


def table_rows(table):
    return rows([tuple(r[c] for c in schemas.BARS.fieldNames()) for r in table.values()])


def test_all_runs_equal_those_made_day_by_day(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    want, _ = models.backfills(models.read(tables, "bars"), models.read(tables, "backfill_responses"))
    assert spark_rows(jobs.load_backfills(spark, tables)) == table_rows(want)
