"""Fetching what the logged price calls still lack, over as many stops and failures as it takes."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.merge import key_match
from closingbell.operators.responses import with_reason
from closingbell.plans.requests import planned_requests, price_requests
from closingbell.sources.responses import fetch_order
from closingbell.sources.tables import read_path, stage

# What tells one price request from another; columns that a feed does not ask by are null.
QUESTION = ["feed", "exchange", "symbol", "freq", "start_date", "end_date", "request_date"]


def _as_question(requests: DataFrame) -> DataFrame:
    """``requests`` (or responses) with the columns of ``QUESTION`` upper-cased, and null where they do not matter."""
    bulk, history = F.col("feed") == "bulk", F.col("feed") == "history"
    return requests.withColumns({
        "exchange": F.upper("exchange"),
        "symbol": F.when(~bulk, F.upper("symbol")),
        "freq": F.when(history, F.upper("freq")),
        "start_date": F.when(~bulk, F.col("start_date")),
        "end_date": F.when(history, F.col("end_date")),
        "request_date": F.when(bulk, F.col("request_date")),
    })


def open_requests(load_calls: DataFrame, exchanges: DataFrame, tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests of the price calls without a usable latest answer: ``QUESTION``, ``n_tried`` and ``last_reason``."""
    needed = _as_question(price_requests(load_calls, exchanges, tickers)).select(*QUESTION).distinct()
    landed = _as_question(with_reason(responses.where(F.col("feed").isin("history", "bulk", "splits"))).drop("body"))
    latest = F.max(F.struct(fetch_order().alias("at"), "reason")).alias("last")
    tried = landed.groupBy(*QUESTION).agg(F.count_distinct("response_id").alias("n_tried"), latest)
    both = needed.alias("n").join(tried.alias("t"), key_match("n", "t", QUESTION), "left")
    return both.where(F.col("t.last").isNull() | F.col("t.last.reason").isNotNull()).select(
        "n.*", F.coalesce("t.n_tried", F.lit(0)).cast("long").alias("n_tried"), F.col("t.last.reason").alias("last_reason"))


def resume_price_fetches(load_calls: DataFrame, exchanges: DataFrame, tickers: DataFrame, responses: DataFrame,
                         fetch: Callable[[DataFrame], DataFrame], landing: str, vendor_root: str = "", attempts: int = 4,
                         first_wait: float = 30, wave: int = 5000) -> DataFrame:
    """Ask the vendor for every open request and return those still open after ``attempts`` passes.

    Answers are appended to the folder ``landing`` after each ``wave`` of requests, so a stop loses one
    wave at most and the next run asks only for the rest. What failed is asked again in the next pass,
    after a wait that doubles each time. ``fetch`` keeps the rate limit over all of its tasks.
    """
    spark = load_calls.sparkSession
    planned = _as_question(planned_requests(load_calls, exchanges, tickers, vendor_root).withColumn("_asked", F.struct("*")))
    planned = stage(planned.dropDuplicates(QUESTION), "price_requests")
    spark.createDataFrame([], responses.schema).write.mode("append").parquet(landing)

    def still_open() -> DataFrame:
        return stage(open_requests(load_calls, exchanges, tickers, responses.unionByName(read_path(spark, landing, "responses"))), "open_requests")

    rest = still_open()
    for attempt in range(attempts):
        number = rest.count()
        if not number:
            break
        if attempt:
            time.sleep(first_wait * 2 ** (attempt - 1))
        todo = planned.alias("p").join(rest.alias("r"), key_match("p", "r", QUESTION), "left_semi").select("_asked.*")
        waves = -(-number // wave)
        for i in range(waves):
            part = todo.where(F.pmod(F.xxhash64("request_id"), F.lit(waves)) == i)
            fetch(part).write.mode("append").parquet(landing)
        rest = still_open()
    return rest
