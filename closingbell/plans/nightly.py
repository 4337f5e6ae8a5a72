"""The nightly refresh: exchanges, then tickers of tracked exchanges, then the day's bulk bars."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.plans import loads
from closingbell.plans.requests import planned_requests
from closingbell.sources.tables import stage

Fetcher = Callable[[DataFrame], DataFrame]


def nightly_refresh(spark: SparkSession, exchanges: DataFrame, tickers: DataFrame, bars: DataFrame,
                    responses: DataFrame, day: _dt.date | None = None,
                    fetcher: Fetcher | None = None, vendor_root: str = "") -> DataFrame:
    """Run the three steps in order and return one report row per step.

    With a ``fetcher`` the day's bulk requests of all tracked exchanges are
    fetched and landed first; without one, the responses already landed for
    ``day`` (default: the latest bulk day landed) are loaded. A failed ticker
    refresh is reported and does not block the bars, which do not depend on
    it; a failed bulk day writes nothing, as in every bulk load.
    """
    report = []
    # the refresh resets tracking, so the exchanges tracked before it are the ones to load
    new_exchanges = loads.load_exchanges(exchanges, responses)
    report.append(("exchanges", "ok", None, new_exchanges.count()))
    try:
        new_tickers = loads.load_tickers_tracked(tickers, exchanges, responses)
        report.append(("tickers", "ok", None, new_tickers.count()))
    except loads.LoadRejected as exc:
        report.append(("tickers", "rejected", str(exc), None))
    if day is None:
        day = responses.where(F.col("feed") == "bulk").agg(F.max("request_date")).collect()[0][0]
    if fetcher is not None and day is not None:
        calls = spark.createDataFrame(
            [(0, None, "bulk/range", "ALL", None, day, day, None, day)],
            "call_id bigint, called_at timestamp, route string, exchange string, symbol string, "
            "from_date date, to_date date, freq string, today date",
        )
        # landed once: each later read would fetch again
        fresh = stage(fetcher(planned_requests(calls, exchanges, tickers, vendor_root)), "fetched")
        responses = responses.unionByName(fresh)
    if day is None:
        report.append(("bulk", "skipped", "no bulk day landed", None))
    else:
        try:
            new_bars = loads.load_bulk(bars, exchanges, responses, "ALL", day, day)
            report.append(("bulk", "ok", day.isoformat(), new_bars.count()))
        except loads.LoadRejected as exc:
            report.append(("bulk", "rejected", str(exc), None))
    return spark.createDataFrame(report, "step string, status string, detail string, rows bigint")
