"""The two previous-close definitions, on a small made-up exchange 'XA'.

AAA trades 01-04, 01-05, 01-08 (no close), 01-09; BBB skips Friday 01-05.
History takes the preceding record of the same body; bulk takes the close on
the exchange's previous trading date, so BBB on 01-08 differs.
"""

from __future__ import annotations

from closingbell.operators import prices

from .builders import bar, bulk_bar, d, empty, response, responses_df

DAYS = ["2024-01-04", "2024-01-05", "2024-01-08", "2024-01-09"]
CLOSES = {
    "AAA": {"2024-01-04": 10.0, "2024-01-05": 11.0, "2024-01-08": None, "2024-01-09": 13.0},
    "BBB": {"2024-01-04": 20.0, "2024-01-08": 22.0, "2024-01-09": 23.0},
}
HISTORY_EXPECTED = {
    ("AAA", "2024-01-04"): None, ("AAA", "2024-01-05"): 10.0, ("AAA", "2024-01-08"): 11.0,
    ("AAA", "2024-01-09"): None, ("BBB", "2024-01-04"): None, ("BBB", "2024-01-08"): 20.0,
    ("BBB", "2024-01-09"): 22.0,
}
BULK_EXPECTED = dict(HISTORY_EXPECTED)
BULK_EXPECTED[("BBB", "2024-01-08")] = None


def _bulk_responses():
    out = []
    for day in DAYS:
        recs = [bulk_bar(sym, day, closes[day]) for sym, closes in CLOSES.items() if day in closes]
        out.append(response("bulk", recs, exchange="XA", request_date=day))
    return out


def _history_responses():
    out = []
    for sym, closes in CLOSES.items():
        out.append(response("splits", [], exchange="XA", symbol=sym))
        out.append(response("history", [bar(day, c) for day, c in closes.items()], exchange="XA", symbol=sym,
                            freq="d"))
    return out


def _prev(df):
    return {(r.symbol, r.tradedate.isoformat()): r.prevclose for r in df.collect()}


def test_definitions_diff_shows_where_the_loads_disagree(spark):
    resp = responses_df(spark, _bulk_responses() + _history_responses())
    out = {(r.symbol, r.tradedate.isoformat()): (r.history_prevclose, r.bulk_prevclose, r.same)
           for r in prices.prevclose_definitions_diff(empty(spark, "bars"), resp).collect()}
    assert out[("BBB", "2024-01-08")] == (20.0, None, False)
    assert out[("AAA", "2024-01-05")] == (10.0, 10.0, True)
    assert len(out) == 7
