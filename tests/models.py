"""Plain-Python models of the loads, written from their definitions, for brute-force checks.

They read whole test tables through pandas and loop row by row, day by day:
slow, obvious, and independent of the Spark plans they check.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
KEYS = {"exchanges": ["Code"], "tickers": ["Code", "Exchange"], "history": ["date"],
        "bulk": ["code", "date"], "splits": ["date"]}
NUMS = ["open", "high", "low", "close", "adjusted_close", "volume"]


def _date(v):
    if v is None:
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    if not ISO.match(s):
        return "bad"
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return "bad"


def _num(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bad"
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v)
    return "bad"


def reason(feed, status, body):
    if status is None or pd.isna(status) or int(status) != 200:
        return "status"
    if body is None or not isinstance(body, str) or not body.strip():
        return "not_array"
    try:
        recs = json.loads(body)
    except ValueError:
        return "not_array"
    if not isinstance(recs, list):
        return "not_array"
    if any(not isinstance(r, dict) or any(r.get(k) is None for k in KEYS.get(feed, [])) for r in recs):
        return "null_key"
    if feed in ("history", "bulk", "splits") and any(_date(r.get("date")) == "bad" for r in recs):
        return "bad_date"
    if feed in ("history", "bulk") and any(_num(r.get(f)) == "bad" for r in recs for f in NUMS):
        return "bad_number"
    return None


def read(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def landed(responses):
    return responses.drop_duplicates("response_id")


def _bar_row(exchange, symbol, day, freq, rec, prevclose):
    return {"exchange": exchange, "symbol": symbol, "tradedate": day, "freq": freq,
            "openpx": _num(rec.get("open")), "closepx": _num(rec.get("close")), "high": _num(rec.get("high")),
            "low": _num(rec.get("low")), "prevclose": prevclose, "tottrdqty": _num(rec.get("volume")),
            "adjclosepx": _num(rec.get("adjusted_close"))}


def _table(bars):
    out = {}
    for r in bars.to_dict("records"):
        r = {k: _none(v) for k, v in r.items()}
        out[(r["exchange"], r["symbol"], r["tradedate"], r["freq"])] = r
    return out


def bulk_day_by_day(bars, exchanges, responses, exchange, start=dt.date(2012, 1, 1), end=dt.date(2032, 1, 1)):
    """The bulk backfill as a loop over request dates, committing each day."""
    if exchange.upper() == "ALL":
        codes = {e.upper() for e, t in zip(exchanges["exchange"], exchanges["track"]) if t == "Y"}
    else:
        codes = {exchange.upper()}
    resp = landed(responses[responses["feed"] == "bulk"])
    resp = resp[resp["exchange"].map(lambda e: isinstance(e, str) and e.upper() in codes)]
    resp = resp[(resp["request_date"] >= start) & (resp["request_date"] <= end)]
    for _, grp in resp.groupby("request_id"):
        last = grp.sort_values(["fetched_at", "response_id"]).iloc[-1]
        if reason("bulk", last["status"], last["body"]) is not None:
            raise RuntimeError("failed day")
    table = _table(bars)
    for day in sorted(set(resp["request_date"])):
        todays = resp[resp["request_date"] == day].sort_values(["fetched_at", "response_id"])
        dates = {}
        for (ex, _, d, f) in table:
            if f == "D" and d < day:
                dates[ex] = max(dates.get(ex, d), d)
        writes = []
        for r in todays.to_dict("records"):
            if reason("bulk", r["status"], r["body"]) is not None:
                continue
            ex = r["exchange"].upper()
            p = dates.get(ex)
            for rec in json.loads(r["body"]):
                prev_row = table.get((ex, rec["code"], p, "D")) if p else None
                prev = prev_row["closepx"] if prev_row else None
                writes.append(_bar_row(ex, rec["code"], _date(rec["date"]), "D", rec, prev))
        for w in writes:
            table[(w["exchange"], w["symbol"], w["tradedate"], w["freq"])] = w
    return table


def history_load(bars, responses):
    """Every usable, gated history response applied in fetch order."""
    resp = landed(responses[responses["feed"].isin(["history", "splits"])])
    resp = resp.sort_values(["fetched_at", "response_id"])
    table = _table(bars)
    splits = resp[resp["feed"] == "splits"]
    for r in resp[resp["feed"] == "history"].to_dict("records"):
        if reason("history", r["status"], r["body"]) is not None:
            continue
        same = splits[(splits["exchange"] == r["exchange"]) & (splits["symbol"] == r["symbol"])
                      & (splits["request_date"] == r["request_date"]) & (splits["fetched_at"] <= r["fetched_at"])]
        if _none(r["exchange"]) is None or _none(r["symbol"]) is None or same.empty:
            continue
        gate = same.sort_values(["fetched_at", "response_id"]).iloc[-1]
        if reason("splits", gate["status"], gate["body"]) is not None:
            continue
        prev = None
        ex, sym = r["exchange"].upper(), r["symbol"].upper()
        freq = r["freq"].upper() if isinstance(r["freq"], str) else None
        for rec in json.loads(r["body"]):
            row = _bar_row(ex, sym, _date(rec["date"]), freq, rec, prev)
            table[(ex, sym, row["tradedate"], freq)] = row
            prev = _num(rec.get("close"))
    return table


def stream_bulk(bars, responses):
    """Bulk responses applied one at a time in fetch order, each against the table as it stands."""
    resp = landed(responses[responses["feed"] == "bulk"]).sort_values(["fetched_at", "response_id"])
    table = _table(bars)
    for r in resp.to_dict("records"):
        if reason("bulk", r["status"], r["body"]) is not None:
            continue
        ex = r["exchange"].upper()
        days = [d for (e, _, d, f) in table if e == ex and f == "D" and d < r["request_date"]]
        p = max(days) if days else None
        writes = []
        for rec in json.loads(r["body"]):
            prev_row = table.get((ex, rec["code"], p, "D")) if p else None
            writes.append(_bar_row(ex, rec["code"], _date(rec["date"]), "D", rec,
                                   prev_row["closepx"] if prev_row else None))
        for w in writes:
            table[(w["exchange"], w["symbol"], w["tradedate"], w["freq"])] = w
    return table


def landed_prices(bars, responses):
    """Histories and bulk days applied one response at a time in fetch order."""
    resp = landed(responses[responses["feed"].isin(["history", "splits", "bulk"])]).sort_values(["fetched_at", "response_id"])
    splits = resp[resp["feed"] == "splits"].to_dict("records")
    table = _table(bars)
    days = {}
    for ex, _, day, freq in table:
        if freq == "D":
            days.setdefault(ex, set()).add(day)
    for r in resp.to_dict("records"):
        if r["feed"] == "splits" or _none(r["exchange"]) is None or reason(r["feed"], r["status"], r["body"]) is not None:
            continue
        ex, writes = r["exchange"].upper(), []
        if r["feed"] == "history":
            same = [s for s in splits if (s["exchange"], s["symbol"], s["request_date"]) == (r["exchange"], r["symbol"], r["request_date"])
                    and s["fetched_at"] <= r["fetched_at"]]
            if _none(r["symbol"]) is None or not same or reason("splits", same[-1]["status"], same[-1]["body"]) is not None:
                continue
            prev = None
            freq = r["freq"].upper() if isinstance(r["freq"], str) else None
            for rec in json.loads(r["body"]):
                writes.append(_bar_row(ex, r["symbol"].upper(), _date(rec["date"]), freq, rec, prev))
                prev = _num(rec.get("close"))
        else:
            p = max((d for d in days.get(ex, ()) if d < r["request_date"]), default=None)
            for rec in json.loads(r["body"]):
                before = table.get((ex, rec["code"], p, "D"))
                writes.append(_bar_row(ex, rec["code"], _date(rec["date"]), "D", rec, before and before["closepx"]))
        for w in writes:
            table[(w["exchange"], w["symbol"], w["tradedate"], w["freq"])] = w
            if w["freq"] == "D":
                days.setdefault(ex, set()).add(w["tradedate"])
    return table


def _upper(v):
    v = _none(v)
    return v.upper() if isinstance(v, str) else None


def load_calls(calls, bulk, history, bars, splits, responses):
    """Calls carried out one after another; ``bulk`` and ``history`` are the requests of exchange calls.

    Returns the outcomes as (call_id, feed, exchange, symbol, request_date, outcome, n_records), the bars and the splits.
    """
    answers = {}
    for r in landed(responses).sort_values(["fetched_at", "response_id"]).to_dict("records"):
        if r["feed"] in ("bulk", "history", "splits"):
            key = (r["feed"], _upper(r["exchange"]), None if r["feed"] == "bulk" else _upper(r["symbol"]),
                   _upper(r["freq"]) if r["feed"] == "history" else None, r["request_date"] if r["feed"] == "bulk" else None)
            answers[key] = (r["status"], r["body"])
    table, split_table, out = _table(bars), {(s["exchange"], s["symbol"], s["tradedate"]): s["ratio"] for s in splits.to_dict("records")}, []

    def ask(feed, exchange, symbol=None, freq=None, day=None):
        status, body = answers.get((feed, _upper(exchange), _upper(symbol), _upper(freq), day), (200, "[]"))
        return json.loads(body) if reason(feed, status, body) is None else None

    for call in calls.sort_values(["called_at", "call_id"]).to_dict("records"):
        cid = call["call_id"]
        if call["route"] == "bulk/range":
            own = bulk[bulk["call_id"] == cid].sort_values("request_date").to_dict("records")
            got = [(r["exchange"], r["request_date"], ask("bulk", r["exchange"], day=r["request_date"])) for r in own]
            broken = any(recs is None for _, _, recs in got)
            for ex, day, recs in got:
                outcome = "failed" if recs is None else "skipped" if broken else "stored"
                out.append((cid, "bulk", ex, None, day, outcome, len(recs) if outcome == "stored" else None))
            for ex, day, recs in [] if broken else got:
                if not recs:
                    continue
                p = max((d for (e, _, d, f) in table if e == ex and f == "D" and d < day), default=None)
                before = {s: row["closepx"] for (e, s, d, f), row in table.items() if e == ex and f == "D" and d == p}
                for rec in recs:
                    table[(ex, rec["code"], _date(rec["date"]), "D")] = _bar_row(ex, rec["code"], _date(rec["date"]), "D", rec, before.get(rec["code"]))
            continue
        if call["route"] == "history/symbol":
            named = _none(call["exchange"]) is not None and _none(call["symbol"]) is not None
            own = [(_upper(call["exchange"]), _upper(call["symbol"]), _none(call["freq"]) or "d")] if named else []
        else:
            own = history[history["call_id"] == cid][["exchange", "symbol", "freq"]].itertuples(index=False)
        for ex, symbol, freq in own:
            ratios, recs = ask("splits", ex, symbol), ask("history", ex, symbol, freq)
            out.append((cid, "splits", ex, symbol, None, "failed" if ratios is None else "stored", None if ratios is None else len(ratios)))
            outcome = "skipped" if ratios is None else "failed" if recs is None else "stored"
            out.append((cid, "history", ex, symbol, None, outcome, len(recs) if outcome == "stored" else None))
            for s in ratios or []:
                split_table[(ex, symbol.upper(), _date(s["date"]))] = s.get("split")
            prev = None
            for rec in recs if outcome == "stored" else []:
                row = _bar_row(ex, symbol.upper(), _date(rec["date"]), freq.upper(), rec, prev)
                table[(ex, symbol.upper(), row["tradedate"], freq.upper())] = row
                prev = _num(rec.get("close"))
    return out, table, split_table


def _runs(responses):
    """Each backfill run's answers by request date, in the order in which runs are loaded."""
    resp = landed(responses).sort_values(["fetched_at", "response_id"])
    first = resp.groupby("backfill_id")["fetched_at"].min()
    for run in sorted(first.index, key=lambda b: (first[b], b)):
        own = resp[resp["backfill_id"] == run]
        yield run, [(day, own[own["request_date"] == day].to_dict("records")) for day in sorted(set(own["request_date"]))]


def backfills(bars, responses, alone=False):
    """Backfill runs one after another, day by day; with ``alone`` each on the stored bars, for its report.

    Returns the table and, per run, (id, days committed, records stored, stale symbols, stopped on).
    """
    table, report = _table(bars), []
    for run, days in _runs(responses):
        table = _table(bars) if alone else table
        committed, stored, stale, stopped = 0, 0, set(), None
        for day, answers in days:
            good = [(r, reason("bulk", r["status"], r["body"]) is None) for r in answers]
            latest = {r["exchange"].upper(): ok for r, ok in good}
            if not all(latest.values()):
                stopped = day
                break
            writes = []
            for ex in latest:
                p = max((d for (e, _, d, f) in table if e == ex and f == "D" and d < day), default=None)
                for r in [r for r, ok in good if ok and r["exchange"].upper() == ex]:
                    for rec in json.loads(r["body"]):
                        before, own = table.get((ex, rec["code"], p, "D")), _date(rec["date"])
                        close = before and before["closepx"]
                        writes.append(_bar_row(ex, rec["code"], own, "D", rec, close))
                        if own < day and close is not None and p >= own:
                            stale.add((ex, rec["code"]))
            for w in writes:
                table[(w["exchange"], w["symbol"], w["tradedate"], w["freq"])] = w
            committed, stored = committed + 1, stored + len(writes)
        report.append((run, committed, stored, len(stale), stopped))
    return table, report
