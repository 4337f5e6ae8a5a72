"""Logged catalog loads and user commands carried out as one sequence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import catalog, catalog_log
from closingbell.operators.feeds import decoded
from closingbell.plans.requests import catalog_requests
from closingbell.sources.fetch import land
from closingbell.sources.tables import new_version_path, save_new_version, stage

Fetcher = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CatalogResults:
    """Both catalogs after the whole log, and the calls that changed nothing, with the reason."""

    exchanges: DataFrame
    tickers: DataFrame
    failed: DataFrame


def run_catalog_calls(load_calls: DataFrame, actions: DataFrame, exchanges: DataFrame, tickers: DataFrame,
                      fetch: Fetcher, vendor_root: str = "") -> CatalogResults:
    """Carry out catalog loads and track, untrack and delete commands in the order users gave them.

    The order matters, as a reload resets tracking and tracking decides which ticker lists a later call
    asks for. Each list is fetched once, however many calls ask for it, and lands before it is parsed. A
    call with an unusable answer changes nothing.
    """
    spark = load_calls.sparkSession
    calls = load_calls.withColumn("at", catalog_log.place("called_at", "call_id", command=False))
    of_all, of_one, of_tracked = (calls.where(F.col("route") == r) for r in ("exchanges/all", "tickers/exchange", "tickers/tracked"))

    # the exchange list first: what it holds decides which exchanges are tracked later
    lists = of_all.agg(F.max("today").alias("request_date")).where("request_date is not null")
    lists = lists.select(F.lit("exchanges").alias("feed"), F.lit(None).cast("string").alias("exchange"), "request_date")
    listed = land(fetch(catalog_requests(lists, vendor_root)), new_version_path(spark, "responses"))
    refused = decoded(listed, "exchanges", usable_only=False).where("_reason is not null").select(F.lit("exchanges/all").alias("route"), F.col("_reason").alias("reason"))
    # one answer holds the records, which bounds them
    records = catalog.source_exchanges(listed).drop("track").withColumn("route", F.lit("exchanges/all"))
    loads = of_all.select("route", "at").join(F.broadcast(records), "route").select(
        *(c for c in schemas.EXCHANGES.fieldNames() if c != "track"), F.lit("load").alias("verb"),
        F.col("at").withField("pos", F.col("_order.pos").cast("int")).alias("at"))
    events = stage(loads.unionByName(catalog_log.exchange_commands(actions)), "exchange_events")
    new_exchanges = save_new_version(catalog_log.after_events(exchanges, events, schemas.EXCHANGE_KEY), "exchanges")

    asked = catalog_log.tracked_at(of_tracked, exchanges, events).unionByName(
        of_one.where("exchange is not null").select("call_id", "at", "exchange"))
    asked = stage(asked.join(load_calls.select("call_id", "today"), "call_id"), "asked_lists")
    wanted = asked.groupBy("exchange").agg(F.max("today").alias("request_date")).withColumn("feed", F.lit("tickers"))
    answers = land(fetch(catalog_requests(wanted, vendor_root)), new_version_path(spark, "responses"))
    unusable = decoded(answers, "tickers", usable_only=False).where("_reason is not null").select("exchange", F.col("_reason").alias("reason"))

    failed = asked.join(unusable, "exchange").select("call_id", "exchange", "reason").unionByName(
        of_one.where("exchange is null").select("call_id", "exchange", F.lit("no_exchange").alias("reason"))).unionByName(
        of_all.select("call_id", "exchange", "route").join(F.broadcast(refused), "route").drop("route"))
    failed = stage(failed.join(load_calls.select("call_id", "called_at", "route"), "call_id"), "failed_catalog_calls")

    # a list is the same whenever it is asked for, so only its last good call can leave a trace
    last = asked.join(failed.select("call_id"), "call_id", "left_anti").groupBy(F.col("exchange").alias("asked")).agg(F.max("at").alias("at"))
    found = catalog.source_tickers(answers).join(last, "asked")
    loads = found.select(
        *(c for c in schemas.TICKERS.fieldNames() if c != "track"), F.lit("load").alias("verb"),
        F.col("at").withField("asked", F.col("asked")).withField("pos", F.col("_order.pos").cast("int")).alias("at"))
    events = loads.unionByName(catalog_log.ticker_commands(actions))
    new_tickers = save_new_version(catalog_log.after_events(tickers, events, schemas.TICKER_KEY), "tickers")
    return CatalogResults(new_exchanges, new_tickers, failed)
