"""Declared schemas, keys and fixed vocabularies of the market-data tables.

Every table is read with an explicit schema and never inferred, so a partition
value such as ``007`` stays a string and a missing column reads as null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
F64 = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXCHANGES = _struct(
    ("exchange", S), ("name", S), ("mic", S), ("country", S), ("currency", S), ("track", S)
)
EXCHANGE_KEY = ["exchange"]

TICKERS = _struct(
    ("exchange", S), ("symbol", S), ("name", S), ("country", S), ("currency", S),
    ("type", S), ("track", S),
)
TICKER_KEY = ["exchange", "symbol"]

PRICE_COLUMNS = ["openpx", "closepx", "high", "low", "prevclose", "tottrdqty", "adjclosepx"]
BARS = _struct(
    ("exchange", S), ("symbol", S), ("tradedate", D), ("freq", S),
    *[(c, F64) for c in PRICE_COLUMNS],
)
BAR_KEY = ["exchange", "symbol", "tradedate", "freq"]

SPLITS = _struct(("exchange", S), ("symbol", S), ("tradedate", D), ("ratio", S))
SPLIT_KEY = ["exchange", "symbol", "tradedate"]

RESPONSES = _struct(
    ("response_id", T.LongType()), ("request_id", S), ("feed", S), ("exchange", S),
    ("symbol", S), ("country", S), ("freq", S), ("start_date", D), ("end_date", D),
    ("request_date", D), ("url", S), ("fetched_at", T.TimestampType()),
    ("status", T.IntegerType()), ("body", S), ("error", S),
)
REQUEST_COLUMNS = [
    "request_id", "feed", "exchange", "symbol", "country", "freq", "start_date",
    "end_date", "request_date", "url",
]

CATALOG_ACTIONS = _struct(
    ("action_id", T.LongType()), ("issued_at", T.TimestampType()), ("route", S),
    ("exchange", S), ("symbol", S),
)

LOAD_CALLS = _struct(
    ("call_id", T.LongType()), ("called_at", T.TimestampType()), ("route", S),
    ("exchange", S), ("symbol", S), ("from_date", D), ("to_date", D), ("freq", S),
    ("today", D),
)

BACKFILL_RESPONSES = _struct(
    ("response_id", T.LongType()), ("backfill_id", T.LongType()), ("exchange", S), ("request_date", D),
    ("fetched_at", T.TimestampType()), ("status", T.IntegerType()), ("body", S), ("error", S),
)

TABLES = {
    "exchanges": EXCHANGES,
    "tickers": TICKERS,
    "bars": BARS,
    "splits": SPLITS,
    "responses": RESPONSES,
    "catalog_actions": CATALOG_ACTIONS,
    "load_calls": LOAD_CALLS,
    "backfill_responses": BACKFILL_RESPONSES,
}

# Ticker types that the price loads and the ticker list consider, compared as exact text.
ELIGIBLE_TYPES = ["Common Stock", "INDEX", "Currency"]

# Flag values stored in the track column.
TRACKED = "Y"
UNTRACKED = "N"

# Daily frequency code as stored in bars.
DAILY = "D"

# Route defaults: history and bulk loads start at this date when none is given;
# history ends at the first date, single-symbol history and bulk at the second.
DEFAULT_START = "2012-01-01"
DEFAULT_HISTORY_END = "2032-05-01"
DEFAULT_BULK_END = "2032-01-01"
DEFAULT_FREQ = "d"

# The word that selects every tracked exchange in price loads (any letter case).
ALL_EXCHANGES = "ALL"

# Country whose tickers the vendor serves under the single exchange code below.
US_COUNTRY = "USA"
US_VENDOR_EXCHANGE = "US"
