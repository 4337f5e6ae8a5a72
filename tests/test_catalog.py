"""Catalog commands, refreshes and reads on small made-up catalogs."""

from __future__ import annotations

import datetime as dt

from closingbell import schemas
from closingbell.operators import catalog

from .builders import empty


def _tickers(spark, rows):
    return spark.createDataFrame(rows, schemas.TICKERS)


def _actions(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, t0 + dt.timedelta(minutes=m), route, ex, sym) for i, (m, route, ex, sym) in enumerate(rows, start=1)],
        schemas.CATALOG_ACTIONS)


def test_track_untrack_delete_and_stub(spark):
    tickers = _tickers(spark, [("XA", "AAA", "Aaa", "USA", "USD", "Common Stock", "N"),
                               ("XA", "BBB", "Bbb", "USA", "USD", "ETF", "N")])
    acts = _actions(spark, [
        (1, "ticker/track", "XA", "AAA"), (2, "ticker/untrack", "XA", "AAA"),
        (3, "ticker/track", "XA", "ZZZ"),
        (4, "ticker/delete", "XA", "BBB"), (5, "ticker/track", "XA", "BBB"),
        (6, "ticker/track", "xa", "aaa"), (6, "ticker/delete", "xa", "aaa"),
        (7, "ticker/track", "XA", None),
    ])
    got = {(r.exchange, r.symbol): (r.name, r.type, r.track) for r in catalog.apply_ticker_actions(tickers, acts).collect()}
    assert got == {
        ("XA", "AAA"): ("Aaa", "Common Stock", "N"),
        ("XA", "ZZZ"): (None, None, "Y"),
        ("XA", "BBB"): (None, None, "Y"),
    }


def test_out_of_order_log_gives_same_catalog(spark):
    tickers = _tickers(spark, [("XA", "AAA", "Aaa", "USA", "USD", "Common Stock", "N")])
    ordered = _actions(spark, [(1, "ticker/track", "XA", "AAA"), (2, "ticker/delete", "XA", "AAA")])
    shuffled = ordered.orderBy("action_id", ascending=False)
    assert catalog.apply_ticker_actions(tickers, ordered).collect() == \
        catalog.apply_ticker_actions(tickers, shuffled).collect() == []


def test_eligible_types_are_exact(spark):
    types = ["Common Stock", "INDEX", "Currency", "Index", "ETF", None, "common stock", "Common Stock "]
    tickers = _tickers(spark, [("XA", f"S{i}", None, None, None, t, "N") for i, t in enumerate(types)])
    assert sorted(r.type for r in catalog.ticker_list(tickers, "XA").collect()) == ["Common Stock", "Currency", "INDEX"]
    assert [tuple(r) for r in catalog.ticker_count(tickers).collect()] == [("XA", 3)]


def test_single_commands_on_key_sets(spark):
    tickers = _tickers(spark, [("XA", "AAA", "Aaa", "USA", "USD", "Common Stock", "N")])
    keys = spark.createDataFrame([("XA", "AAA"), ("XA", "ZZZ")], "exchange string, symbol string")
    tracked = {(r.symbol, r.name, r.track) for r in catalog.ticker_track(tickers, keys).collect()}
    assert tracked == {("AAA", "Aaa", "Y"), ("ZZZ", None, "Y")}
    untracked = catalog.ticker_untrack(catalog.ticker_track(tickers, keys), keys.limit(1))
    assert {(r.symbol, r.name, r.track) for r in untracked.collect()} == {("AAA", "Aaa", "N"), ("ZZZ", None, "Y")}
    assert catalog.ticker_delete(tickers, keys).count() == 0
    exchanges = spark.createDataFrame([("XA", "Alpha", None, None, None, "N")], schemas.EXCHANGES)
    codes = spark.createDataFrame([("XA",), ("xa",)], "exchange string")
    assert {(r.exchange, r.name, r.track) for r in catalog.exchange_track(exchanges, codes).collect()} == {
        ("XA", "Alpha", "Y"), ("xa", None, "Y")}
    assert catalog.exchange_untrack(exchanges, codes.limit(1)).collect()[0].track == "N"
    assert catalog.exchange_delete(exchanges, codes).count() == 0
