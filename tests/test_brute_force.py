"""The loads against plain-Python models over whole test tables."""

from __future__ import annotations

import os

import pytest

from closingbell import jobs

from . import models
from .helpers import rows


def _as_rows(table):
    cols = ["exchange", "symbol", "tradedate", "freq", "openpx", "closepx", "high", "low", "prevclose",
            "tottrdqty", "adjclosepx"]
    return rows([tuple(r[c] for c in cols) for r in table.values()])


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_history_load_matches_model(spark, tables_dir):
    expected = models.history_load(models.read(tables_dir, "bars"), models.read(tables_dir, "responses"))
    got = jobs.load_history(spark, tables_dir)
    assert rows(got.collect()) == _as_rows(expected)


def test_bulk_load_matches_day_by_day_model(spark, tables_dir):
    exchange = "CDX"
    expected = models.bulk_day_by_day(
        models.read(tables_dir, "bars"), models.read(tables_dir, "exchanges"), models.read(tables_dir, "responses"),
        exchange,
    )
    got = jobs.load_bulk(spark, tables_dir, exchange=exchange)
    assert rows(got.collect()) == _as_rows(expected)


def test_bulk_all_exchanges_matches_model(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    expected = models.bulk_day_by_day(
        models.read(tables_dir, "bars"), models.read(tables_dir, "exchanges"), models.read(tables_dir, "responses"),
        "ALL",
    )
    got = jobs.load_bulk(spark, tables_dir, exchange="all")
    assert rows(got.collect()) == _as_rows(expected)


def test_day_by_day_run_equals_one_plan(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    one = rows(jobs.load_bulk(spark, tables_dir, exchange="ALL").collect())
    daily = rows(jobs.bulk_day_by_day(spark, tables_dir, exchange="ALL").select(*jobs.load_bulk(
        spark, tables_dir, exchange="ALL").columns).collect())
    assert one == daily
