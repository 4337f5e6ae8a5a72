"""Series-wide jobs on small bars made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from closingbell import schemas
from closingbell.operators.bars import symbol_case_conflicts
from closingbell.operators.symbols import merge_symbol_cases, symbol_risk
from closingbell.operators.versions import bars_as_known, delivered_versions
from closingbell.sources.tables import stage

from .builders import bar, bars_df, bulk_bar, d, empty, response, responses_df
from .helpers import spark_rows

BARS = [
    ("XA", "AbC", "2024-01-02", "D", 1.0, 9.0), ("XA", "ABC", "2024-01-03", "D", 2.0, 9.0), ("XA", "abc", "2024-01-03", "D", 3.0, 9.0),
    ("XA", "abc", "2024-01-04", "D", None, 9.0), ("XA", "AbC", "2024-01-04", "D", 5.0, 9.0), ("XA", "abc", "2024-01-05", "D", 6.0, 9.0),
    ("XA", "ABC ", "2024-01-05", "D", 7.0, 9.0), ("XA", "abc", "2024-01-05", "W", 8.0, 9.0), ("XB", "abc", "2024-01-05", "D", 8.0, 9.0),
]


@pytest.mark.parametrize("rows", ["2000000", "0"])  # the list of joined series broadcast, and shuffled
def test_spellings_become_one_series(spark, rows):
    spark.conf.set("spark.closingbell.broadcastRows", rows)
    try:
        merged = merge_symbol_cases(bars_df(spark, BARS), stage)
        got = {(r.exchange, r.symbol, r.tradedate.day, r.freq): (r.closepx, r.prevclose) for r in merged.collect()}
        assert got == {
            ("XA", "ABC", 2, "D"): (1.0, None), ("XA", "ABC", 3, "D"): (2.0, 1.0), ("XA", "ABC", 4, "D"): (5.0, 2.0), ("XA", "ABC", 5, "D"): (6.0, 5.0),
            ("XA", "ABC ", 5, "D"): (7.0, 9.0), ("XA", "ABC", 5, "W"): (8.0, 9.0), ("XB", "ABC", 5, "D"): (8.0, 9.0),
        }
        assert symbol_case_conflicts(merged).isEmpty()
        assert spark_rows(merge_symbol_cases(merged, stage)) == spark_rows(merged)
        assert merge_symbol_cases(empty(spark, "bars"), stage).isEmpty()
    finally:
        spark.conf.unset("spark.closingbell.broadcastRows")


def test_risk_of_symbols(spark):
    closes = {"A": [100.0, 75.0, None, 150.0], "B": [10.0, 11.0, 12.0, 6.0], "NEW": [5.0], "BAD": [0.0, -1.0, math.inf, math.nan]}
    rows = [("XA", s, f"2024-01-0{i + 1}", "D", c) for s, cs in closes.items() for i, c in enumerate(cs)]
    got = {r.symbol: r for r in symbol_risk(bars_df(spark, rows), stage).collect()}
    assert got.keys() == {"A", "B", "NEW"}
    assert (got["A"].n_changes, got["A"].max_drawdown) == (2, 0.25)
    assert got["B"].max_drawdown == 0.5
    assert got["NEW"][2:] == (0, None, None, 0.0)
    market = [(-0.25 + 0.1) / 2, (1.0 - 0.5) / 2]  # dates on which A has a change
    assert got["A"].beta == pytest.approx((1.0 + 0.25) / (market[1] - market[0]))


def test_versions_of_a_bar(spark):
    first, later = dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 2)
    day = "2024-01-05"
    landed = [
        response("history", [bar(day, 1.0), bar(day, 2.0)], exchange="xa", symbol="aaa", freq="d", fetched_at=first, response_id=1),
        response("bulk", [bulk_bar("AAA", day, 2.0), bulk_bar("aaa", day, 2.0)], exchange="XA", fetched_at=later, response_id=2),
        response("bulk", [bulk_bar("AAA", day, 4.0)], exchange="XA", fetched_at=later, response_id=3),
        response("bulk", [bulk_bar("AAA", day, 9.0)], fetched_at=later, response_id=4),
    ]
    stored = bars_df(spark, [("XA", "AAA", day, "D", 1.0), ("XA", "OLD", "1999-01-05", "D", 1.0)])
    known = bars_as_known(stored, stage(delivered_versions(responses_df(spark, [*landed, landed[0]])), "versions"))
    assert known.columns[:6] == [*schemas.BAR_KEY, "known_from", "known_to"]
    assert sorted(((r.symbol, r.tradedate, r.known_from, r.known_to, r.closepx) for r in known.collect()), key=str) == sorted([
        ("AAA", d(day), None, first, 1.0), ("AAA", d(day), first, later, 2.0), ("AAA", d(day), later, None, 4.0),
        ("aaa", d(day), later, None, 2.0), ("OLD", d("1999-01-05"), None, None, 1.0),
    ], key=str)
