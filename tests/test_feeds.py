"""Validation and parsing of vendor bodies. Every body here is made up for the tests."""

from __future__ import annotations

from closingbell.operators import feeds as pf

from .builders import bar, bulk_bar, response, responses_df


def test_history_numbers_and_positions(spark):
    body = [bar("2024-01-05", "12.5"), bar("2024-01-04", 10.0, volume=123456789)]
    out = pf.parse_history_feed(responses_df(spark, [
        response("history", body, exchange="xa", symbol="aaa", freq="w", response_id=1)])).collect()
    got = sorted((r.pos, r.exchange, r.symbol, r.freq, r.tradedate.isoformat(), r.closepx, r.tottrdqty) for r in out)
    assert got == [(0, "XA", "AAA", "W", "2024-01-05", 12.5, 100.0),
                   (1, "XA", "AAA", "W", "2024-01-04", 10.0, 123456789.0)]


def test_bulk_keeps_code_case_and_record_date(spark):
    out = pf.parse_bulk_feed(responses_df(spark, [
        response("bulk", [bulk_bar("bbb", "2024-01-09", 1.0)], exchange="xa", request_date="2024-01-10")])).collect()
    assert [(r.exchange, r.symbol, r.tradedate.isoformat(), r.request_date.isoformat(), r.freq) for r in out] == [
        ("XA", "bbb", "2024-01-09", "2024-01-10", "D")]


def test_ticker_feed_keeps_both_exchanges_and_text(spark):
    recs = [{"Code": "AAA", "Name": " Ünïcode Name ", "Exchange": "XA", "Type": "Common Stock ", "Isin": None}]
    out = pf.parse_ticker_feed(responses_df(spark, [response("tickers", recs, exchange="US")])).collect()
    assert [(r.requested_exchange, r.exchange, r.symbol, r.name, r.type, r.country) for r in out] == [
        ("US", "XA", "AAA", " Ünïcode Name ", "Common Stock ", None)]


def test_split_ratio_verbatim_and_after_end_date(spark):
    out = pf.parse_split_feed(responses_df(spark, [response("splits", [
        {"date": "2030-02-01", "split": " 2/1 "}, {"date": "2024-02-01"}], exchange="xa", symbol="aaa")])).collect()
    assert sorted((r.tradedate.isoformat(), r.ratio) for r in out) == [("2024-02-01", None), ("2030-02-01", " 2/1 ")]
