"""Bars built or repaired from other bars, on rows made up for the tests."""

from __future__ import annotations

from closingbell import schemas
from closingbell.operators import bars as ob
from closingbell.operators import catalog

from .builders import bars_df, d


def test_adjusted_closes_use_every_later_split(spark):
    bars = bars_df(spark, [
        ("US", "abc", "2024-01-01", "D", 60.0), ("US", "ABC", "2024-01-05", "D", 30.0), ("US", "ABC", "2024-01-09", "D", 10.0),
        ("US", "ODD", "2024-01-01", "D", 5.0), ("US", "NONE", "2024-01-01", "W", None),
    ])
    splits = spark.createDataFrame([
        {"exchange": "US", "symbol": "ABC", "tradedate": d("2024-01-05"), "ratio": " 2:1 "},
        {"exchange": "US", "symbol": "ABC", "tradedate": d("2024-01-08"), "ratio": "3.000/1.0"},
        {"exchange": "US", "symbol": "ODD", "tradedate": d("2024-01-08"), "ratio": "0/1"},
    ], schemas.SPLITS)
    got = {(r.symbol, r.tradedate.day): (r.split_adjclosepx, r.vendor_ratio) for r in ob.split_adjusted_closes(bars, splits).collect()}
    assert got == {("abc", 1): (10.0, 6.0), ("ABC", 5): (10.0, 3.0), ("ABC", 9): (10.0, 1.0), ("ODD", 1): (None, None), ("NONE", 1): (None, None)}


def test_weeks_and_months_pass_over_missing_prices(spark):
    bars = bars_df(spark, [
        ("US", "A", "2024-01-30", "D", 1.0), ("US", "A", "2024-02-01", "D", 2.0), ("US", "A", "2024-02-02", "D", None),
        ("US", "A", "2024-02-05", "D", 4.0), ("US", "A", "2024-02-06", "W", 9.0),
    ])
    got = {(r.freq, r.tradedate.isoformat()): (r.openpx, r.closepx, r.prevclose, r.tottrdqty) for r in ob.resample_bars(bars).collect()}
    assert got == {
        ("W", "2024-02-02"): (1.0, 2.0, None, 3.0), ("W", "2024-02-05"): (4.0, 4.0, 2.0, 1.0),
        ("M", "2024-01-30"): (1.0, 1.0, None, 1.0), ("M", "2024-02-05"): (2.0, 4.0, 1.0, 3.0),
    }


def test_repaired_series_have_nothing_to_audit(spark):
    bars = bars_df(spark, [("US", "A", "2024-01-01", "D", 1.0, 0.0), ("US", "A", "2024-01-03", "D", None, 7.0), ("US", "A", "2024-01-04", "D", 3.0, 1.0)])
    mended = ob.repair_prevclose(bars)
    assert [r.prevclose for r in mended.orderBy("tradedate").collect()] == [None, 1.0, None]
    assert ob.prevclose_audit(mended).count() == 0


def test_single_commands(spark):
    tickers = spark.createDataFrame([("US", "A", "Name", None, None, None, "N"), ("US", "a", None, None, None, None, "N")], schemas.TICKERS)
    tracked = catalog.command(tickers, "ticker/track", exchange="US", symbol="A")
    assert sorted((r.symbol, r.name, r.track) for r in tracked.collect()) == [("A", "Name", "Y"), ("a", None, "N")]
    assert catalog.command(tracked, "ticker/delete", exchange="US", symbol="A").count() == 1
    assert catalog.command(tickers, "ticker/untrack", exchange="X", symbol="B").count() == 3
