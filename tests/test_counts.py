"""Counts kept up to date against counting everything again."""

from __future__ import annotations

import json
import math

from closingbell import jobs
from closingbell.operators import counts as oc
from closingbell.operators.bars import bars_count
from closingbell.operators.prices import bars_upsert
from closingbell.sources.tables import read_table, stage

from . import models
from .builders import bars_df, bulk_bar, response, responses_df


def near(estimate, exact):
    return abs(estimate - exact) <= math.ceil(exact / 20)


def test_counts_after_each_load_equal_full_counts(spark, sf001):
    held = {}
    for (exchange, symbol, day, freq) in models._table(models.read(sf001, "bars")):
        held.setdefault(exchange, set()).add((symbol, day, freq))
    landed = models.landed(models.read(sf001, "responses"))
    landed = landed[landed["feed"] == "bulk"]
    got = {(r.exchange, r.request_date): r for r in jobs.bars_count_by_load(spark, sf001).collect()}
    seen = set()
    for r in landed.sort_values("request_date").to_dict("records"):
        if models.reason("bulk", r["status"], r["body"]) is None:
            keys = held.setdefault(r["exchange"].upper(), set())
            keys.update((rec["code"], models._date(rec["date"]), "D") for rec in json.loads(r["body"]))
            seen.add((r["exchange"].upper(), r["request_date"]))
            last = landed[(landed["exchange"].str.upper() == r["exchange"].upper()) & (landed["request_date"] == r["request_date"])]
            if len(last) == 1:
                row = got[(r["exchange"].upper(), r["request_date"])]
                assert row.data_cnt == len(keys) and near(row.sym_cnt, len({k[0] for k in keys}))
    assert set(got) == seen


def test_ten_loads_count_only_what_they_touched(spark, sf001):
    bars = read_table(spark, sf001, "bars")
    counts = oc.count_slices(bars)
    for i in range(10):
        loaded = bars_df(spark, [("US", f"NEW{i}{j}", f"20{14 + i}-03-04", "D", 1.0) for j in range(i + 1)])
        bars = stage(bars_upsert(bars, loaded), "counted_bars")
        counts = spark.createDataFrame(oc.recount(counts, bars, loaded).collect(), counts.schema)
    exact = {r.exchange: r for r in bars_count(bars).collect()}
    got = {r.exchange: r for r in oc.exchange_counts(counts).collect()}
    assert set(got) == set(exact)
    assert all(got[x].data_cnt == r.data_cnt and near(got[x].sym_cnt, r.sym_cnt) for x, r in exact.items())


def test_empty_days_and_new_exchanges(spark):
    # made-up answers
    landed = [response("bulk", [], exchange="xn", request_date="2024-01-08"),
              response("bulk", [bulk_bar("A", "2024-01-09", 1.0), bulk_bar("a", "2024-01-09", 1.0)], exchange="XN", request_date="2024-01-09"),
              response("bulk", [bulk_bar("A", "2024-01-09", 2.0)], exchange="XA", request_date="2024-01-09"),
              response("bulk", None, exchange="XA", request_date="2024-01-10", status=500)]
    bars = bars_df(spark, [("XA", "A", "2024-01-09", "D", 1.0), ("XA", "A", "2024-01-09", "W", 1.0)])
    got = oc.counts_by_load(oc.count_slices(bars), bars, responses_df(spark, landed)).collect()
    assert {(r.exchange, r.request_date.day, r.sym_cnt, r.data_cnt) for r in got} == {("XN", 8, 0, 0), ("XN", 9, 2, 2), ("XA", 9, 1, 2)}
