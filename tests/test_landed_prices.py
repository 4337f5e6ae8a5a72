"""Everything landed, applied in fetch order, against a replay of one response at a time."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from closingbell import jobs, schemas
from closingbell.plans.landed import load_landed_prices

from . import models
from .builders import bar, bars_df, bulk_bar, empty, response, responses_df
from .helpers import rows, spark_rows

COLUMNS = schemas.BARS.fieldNames()


def table_rows(table):
    return rows([tuple(r[c] for c in COLUMNS) for r in table.values()])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.001"])
def test_equals_a_replay_of_one_response_at_a_time(spark, data_dir, size):
    tables = os.path.join(data_dir, size)
    want = models.landed_prices(models.read(tables, "bars"), models.read(tables, "responses"))
    assert spark_rows(jobs.load_landed_prices(spark, tables).select(*COLUMNS)) == table_rows(want)


def test_later_loads_see_earlier_ones_of_either_kind(spark):
    # made-up responses, in the order they are fetched
    landed = [
        response("bulk", [bulk_bar("AAA", "2024-01-08", 1.0), bulk_bar("bbb", "2024-01-08", 5.0)], exchange="xa", request_date="2024-01-08"),
        response("splits", [{"date": "2024-01-02", "split": "2/1"}], exchange="XA", symbol="aaa"),
        response("history", [bar("2024-01-08", 2.0), bar("2024-01-09", 3.0)], exchange="XA", symbol="aaa", freq="d"),
        response("bulk", [bulk_bar("AAA", "2024-01-10", 4.0), bulk_bar("bbb", "2024-01-10", 6.0)], exchange="XA", request_date="2024-01-10"),
        response("history", [bar("2024-01-08", 9.0)], exchange="XA", symbol="CCC", freq="d"),
        response("splits", None, exchange="XA", symbol="DDD", status=500),
        response("history", [bar("2024-01-09", 9.0)], exchange="XA", symbol="DDD", freq="d"),
        response("bulk", [bulk_bar("AAA", "2024-01-10", 4.5)], exchange="XA", request_date="2024-01-10"),
        response("bulk", [bulk_bar("EEE", "2024-01-10", 4.5)], exchange=None, request_date="2024-01-10"),
    ]
    stored = bars_df(spark, [("XA", "AAA", "2024-01-05", "D", 0.5)])
    done = load_landed_prices(stored, empty(spark, "splits"), responses_df(spark, landed + landed[:4]))
    got = {(r.symbol, r.tradedate.isoformat()): (r.closepx, r.prevclose) for r in done.bars.collect()}
    assert got == {
        ("AAA", "2024-01-05"): (0.5, None), ("AAA", "2024-01-08"): (2.0, None), ("bbb", "2024-01-08"): (5.0, None),
        ("AAA", "2024-01-09"): (3.0, 2.0), ("AAA", "2024-01-10"): (4.5, 3.0), ("bbb", "2024-01-10"): (6.0, None),
    }
    assert [(r.symbol, r.ratio) for r in done.splits.collect()] == [("AAA", "2/1")]
    assert {(r.feed, r.symbol, r.outcome) for r in done.not_stored.collect()} == {
        ("splits", "DDD", "failed"), ("history", "DDD", "skipped"), ("history", "CCC", "skipped")}
    want = models.landed_prices(stored.toPandas(), pd.DataFrame(landed, columns=schemas.RESPONSES.fieldNames()))
    assert spark_rows(done.bars) == table_rows(want)


def test_nothing_landed_leaves_the_tables(spark):
    stored = bars_df(spark, [("XA", "AAA", "2024-01-05", "D", 0.5)])
    done = load_landed_prices(stored, empty(spark, "splits"), empty(spark, "responses"))
    assert spark_rows(done.bars) == spark_rows(stored) and done.not_stored.count() == 0


def _reads(df, name):
    return df._jdf.queryExecution().executedPlan().toString().count(f"_staging/{name}")
