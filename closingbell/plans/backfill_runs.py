"""Backfill runs that have landed: what each one fetched, where it stopped and what it commits.

A run asks for the bulk days of some exchanges, one request date after the other. It ends before the
first date on which an exchange's latest answer is unusable; the dates before that are committed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators import landed as ol
from closingbell.operators.timeline import with_previous_closes
from closingbell.sources.responses import fetch_order, latest_per
from closingbell.sources.tables import stage


@dataclass(frozen=True)
class Runs:
    """``records`` and ``answers`` of the committed dates of every run, and one row per run in ``runs``."""

    runs: DataFrame  # backfill_id, started_at, stopped_on
    answers: DataFrame
    records: DataFrame


def read_runs(backfill_responses: DataFrame) -> Runs:
    """Decode the landed answers once and keep what each run commits."""
    text = F.lit(None).cast("string")
    as_bulk = backfill_responses.withColumns({"feed": F.lit("bulk"), "request_id": text, "symbol": text, "freq": text})
    landed = stage(ol.landed_records(as_bulk, "backfill_id"), "backfill_records").withColumn("exchange", F.upper("exchange"))
    heads = stage(ol.response_heads(landed, "backfill_id"), "backfill_heads")
    latest = latest_per(heads, ["backfill_id", "exchange", "request_date"], fetch_order())
    failed = F.when(F.col("reason").isNotNull(), F.col("request_date"))
    runs = latest.groupBy("backfill_id").agg(F.min(failed).alias("stopped_on")).join(
        heads.groupBy("backfill_id").agg(F.min("fetched_at").alias("started_at")), "backfill_id")
    runs = stage(runs, "backfill_runs")

    def committed(rows: DataFrame) -> DataFrame:
        before = F.col("stopped_on").isNull() | (F.col("request_date") < F.col("stopped_on"))
        return rows.join(runs, "backfill_id").where(before).drop("stopped_on")

    return Runs(runs, committed(heads), committed(landed.where("pos is not null")))


def bulk_load_report(backfill_responses: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per run, each priced alone on the stored bars: what it committed and which closes were stale.

    A bulk answer may hold records of an earlier day than the one asked for. If such a record's previous
    close was read from its own date or a later one, it is no previous close at all; ``stale_symbols``
    counts the symbols to which that happened. All runs are priced in one plan.
    """
    found = read_runs(backfill_responses)
    answers = found.answers.groupBy("backfill_id").agg(
        F.count_distinct("request_date").alias("days_committed"),
        F.sum(F.when(F.col("reason").isNull(), F.col("n_records"))).alias("records_stored"))

    seen = F.struct("request_date").alias("_vis")
    records = found.records.select("backfill_id", "exchange", F.col("code").alias("symbol"), "request_date", "tradedate",
                                   F.lit("D").alias("freq"), "closepx", seen, fetch_order("pos").alias("_place"))
    versions = records.withColumn("_order", F.struct("request_date", "_place"))
    key = ["backfill_id", "exchange", "symbol", "request_date"]
    late = records.where("tradedate < request_date").groupBy(*key, "_vis").agg(F.min("tradedate").alias("tradedate"))
    priced = with_previous_closes(bars, versions, late, key, scope=["backfill_id"])
    stale = priced.where("prevclose is not null and prev_date >= tradedate").groupBy("backfill_id").agg(
        F.count_distinct("exchange", "symbol").alias("stale_symbols"))

    def number(column: str):
        return F.coalesce(column, F.lit(0)).cast("long").alias(column)

    return found.runs.join(answers, "backfill_id", "left").join(stale, "backfill_id", "left").select(
        "backfill_id", number("days_committed"), number("records_stored"), number("stale_symbols"), "stopped_on")
