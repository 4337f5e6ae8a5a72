"""Small hand-made tables for tests. Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from itertools import count

from closingbell import schemas

_ids = count(1000)
D = dt.date
T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def response(feed, body, *, exchange=None, symbol=None, freq=None, request_date="2024-01-10",
             fetched_at=None, status=200, response_id=None, request_id=None, country=None):
    """One landed responses row; ``body`` may be a list (encoded as JSON) or raw text."""
    rid = next(_ids) if response_id is None else response_id
    text = json.dumps(body) if isinstance(body, list) else body
    return (
        rid,
        request_id or f"{feed}|{exchange}|{symbol}|{freq}|{request_date}",
        feed, exchange, symbol, country, freq, None, None, d(request_date),
        f"file:///made-up/{feed}", fetched_at or (T0 + dt.timedelta(seconds=rid)), status, text, None,
    )


def responses_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def bars_df(spark, rows):
    """Rows of (exchange, symbol, tradedate, freq, closepx[, prevclose])."""
    full = []
    for r in rows:
        ex, sym, day, freq, close = r[:5]
        prev = r[5] if len(r) > 5 else None
        full.append((ex, sym, d(day), freq, close, close, close, close, prev, 1.0, close))
    return spark.createDataFrame(full, schemas.BARS)


def empty(spark, name):
    return spark.createDataFrame([], schemas.TABLES[name])


def bar(day, close, **extra):
    rec = {"date": day, "open": close, "high": close, "low": close, "close": close,
           "adjusted_close": close, "volume": 100}
    rec.update(extra)
    return rec


def bulk_bar(code, day, close, **extra):
    rec = {"code": code, "exchange_short_name": "XA"}
    rec.update(bar(day, close, **extra))
    return rec
