"""Which days of many backfill runs can be committed together.

A day reads the closes of one earlier trading day for each of its exchanges, and nothing else. So it
has to wait only for the days before it that brought bars of those trading days. Days are put into
rounds accordingly: no day reads another of its own round, and all that it reads was committed in
earlier rounds. The calendar bounds the number of rounds, however many runs have landed.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.bars import daily


@dataclass(frozen=True)
class Day:
    """A day of a run: its place among all days, its round, and the trading day it reads for each exchange."""

    place: int
    round: int
    previous: dict[str, _dt.date]


def in_rounds(dates: dict[str, list[_dt.date]], days: Iterable[tuple[_dt.date, list[tuple[str, _dt.date]]]]) -> list[Day]:
    """The ``days`` of all runs in their order, each given as request date and the exchanges and dates it brings.

    ``dates`` has the sorted trading dates of each exchange before the first of them.
    """
    dates = {exchange: list(own) for exchange, own in dates.items()}
    last_round: dict[tuple[str, _dt.date], int] = {}
    out = []
    for place, (request_date, brought) in enumerate(days):
        previous = {}
        for exchange in {x for x, _ in brought}:
            own = dates.get(exchange, [])
            at = bisect_left(own, request_date)
            if at:
                previous[exchange] = own[at - 1]
        number = 1 + max((last_round.get(read, -1) for read in previous.items()), default=-1)
        for exchange, date in brought:
            own = dates.setdefault(exchange, [])
            at = bisect_left(own, date)
            if at == len(own) or own[at] != date:
                insort(own, date)
            last_round[exchange, date] = max(number, last_round.get((exchange, date), -1))
        out.append(Day(place, number, previous))
    return out


def with_stored_closes(records: DataFrame, bars: DataFrame, asked: DataFrame) -> DataFrame:
    """``records`` with ``stored_close``, the close of their symbol on ``prev_date`` before any run.

    ``asked`` lists the exchanges and trading dates that records ask about.
    """
    closes = daily(bars).join(asked, ["exchange", "tradedate"], "left_semi").groupBy("exchange", "symbol", F.col("tradedate").alias("prev_date")) \
        .agg(F.max("closepx").alias("stored_close"))
    return records.join(closes, ["exchange", "symbol", "prev_date"], "left")


def priced(records: DataFrame, committed: DataFrame) -> DataFrame:
    """The ``records`` of one round with ``prevclose``, as the days before them in ``place`` left the table.

    Records and ``committed`` bars share one timeline per symbol and trading day, on which each record
    takes the last close before its own place.
    """
    read = committed.select("exchange", "symbol", F.col("tradedate").alias("prev_date"), "place", F.struct("closepx").alias("_close"))
    rest = [c for c in records.columns if c not in ("exchange", "symbol", "prev_date", "place")]
    asks = records.withColumn("_row", F.struct(*rest)).drop(*rest)
    line = asks.unionByName(read, allowMissingColumns=True)
    earlier = Window.partitionBy("exchange", "symbol", "prev_date").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_close", F.last("_close", ignorenulls=True).over(earlier)).where("_row is not null")
    close = F.when(F.col("_close").isNull(), F.col("_row.stored_close")).otherwise(F.col("_close.closepx"))
    return found.select("exchange", "symbol", "place", "_row.*", close.alias("prevclose"))
