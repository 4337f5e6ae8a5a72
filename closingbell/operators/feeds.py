"""Staging rows from the five vendor feeds.

Each parser keeps only usable responses (see ``closingbell.functions.feeds``),
then turns every record of a body into one row, keeping its 0-based array
position ``pos``. Field names are matched case-sensitively; unknown fields are
ignored and absent or JSON-null fields give null. Text is kept as sent.

Parsing is a narrow transformation: a body never leaves the task that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions import feeds as ff
from closingbell.sources.responses import of_feeds


def decoded(responses: DataFrame, feed: str, *, usable_only: bool = True, once: bool = True) -> DataFrame:
    """Responses of ``feed`` (each fetch once) with ``_recs`` and ``_reason`` columns.

    With ``usable_only`` the records of failed responses are nulled rather than
    filtered out, so exploding them yields no rows; a filter would be pushed
    below the decoding and decode every body twice.
    """
    df = ff.with_checks(of_feeds(responses, feed, once=once), feed)
    if usable_only:
        df = df.withColumn("_recs", F.when(F.col("_reason").isNull(), F.col("_recs")))
    return df


def exploded(df: DataFrame) -> DataFrame:
    """One row per record of ``_recs``: request columns plus ``pos`` and ``r``.

    The outer form is used and its empty rows dropped afterwards: for the inner
    form the optimizer infers a non-empty-array filter and pushes it below the
    decoding, which would decode every body again inside the filter.
    """
    out = df.select("*", F.posexplode_outer("_recs").alias("pos", "r"))
    return out.where(F.col("pos").isNotNull()).drop("_recs", "_reason")


def _price_columns() -> list:
    r = F.col("r")
    return [
        ff.to_number(r["open"]).alias("openpx"),
        ff.to_number(r["close"]).alias("closepx"),
        ff.to_number(r["high"]).alias("high"),
        ff.to_number(r["low"]).alias("low"),
        ff.to_number(r["volume"]).alias("tottrdqty"),
        ff.to_number(r["adjusted_close"]).alias("adjclosepx"),
    ]


def parse_exchange_feed(responses: DataFrame) -> DataFrame:
    """One staging row per exchange record of every usable exchange-list response."""
    r = F.col("r")
    return exploded(decoded(responses, "exchanges")).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        r["Code"].alias("exchange"),
        r["Name"].alias("name"),
        r["OperatingMIC"].alias("mic"),
        r["Country"].alias("country"),
        r["Currency"].alias("currency"),
    )


def parse_ticker_feed(responses: DataFrame) -> DataFrame:
    """One staging row per ticker record, with both the requested and the record's exchange."""
    r = F.col("r")
    return exploded(decoded(responses, "tickers")).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("exchange").alias("requested_exchange"),
        r["Exchange"].alias("exchange"),
        r["Code"].alias("symbol"),
        r["Name"].alias("name"),
        r["Country"].alias("country"),
        r["Currency"].alias("currency"),
        r["Type"].alias("type"),
    )


def history_records(responses: DataFrame, *, once: bool = True) -> DataFrame:
    """Usable history records with request and fetch columns, before projection.

    ``prev_close_text`` is the close of the preceding record of the same body
    in array order; it is read from the array itself, so no shuffle or window
    is needed.
    """
    df = decoded(responses, "history", once=once)
    closes = F.transform("_recs", lambda rec: rec["close"])
    n = F.size("_recs")
    before = F.when(n > 0, F.concat(F.array(F.lit(None).cast("string")), F.slice(closes, 1, n - 1))) \
        .otherwise(closes)
    paired = F.arrays_zip(F.col("_recs").alias("rec"), before.alias("prev_close"))
    out = exploded(df.withColumn("_recs", paired))
    return out.withColumn("prev_close_text", F.col("r")["prev_close"]).withColumn("r", F.col("r")["rec"])


def parse_history_feed(responses: DataFrame) -> DataFrame:
    """One staging bar per record of every usable price-history response.

    Keyed by the request's exchange, symbol and frequency, upper-cased, and the
    record's date; records keep their array position even when dates repeat.
    """
    return _history_rows(history_records(responses)).drop("prevclose", "fetched_at", "request_date")


def _history_rows(df: DataFrame) -> DataFrame:
    r = F.col("r")
    return df.select(
        "response_id",
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.upper("exchange").alias("exchange"),
        F.upper("symbol").alias("symbol"),
        F.upper("freq").alias("freq"),
        ff.to_date(r["date"]).alias("tradedate"),
        *_price_columns(),
        ff.to_number(F.col("prev_close_text")).alias("prevclose"),
        "fetched_at",
        "request_date",
    )


def source_history_bars(responses: DataFrame, *, once: bool = True) -> DataFrame:
    """History staging bars with ``prevclose`` and the fetch order columns.

    ``once=False`` keeps the records of copies landed twice (see ``of_feeds``).
    """
    return _history_rows(history_records(responses, once=once))


def source_bulk_bars(responses: DataFrame, *, once: bool = True) -> DataFrame:
    """Bulk staging bars with the fetch order columns ``fetched_at`` kept."""
    r = F.col("r")
    return exploded(decoded(responses, "bulk", once=once)).select(
        "response_id",
        "request_id",
        "request_date",
        F.col("pos").cast("int").alias("pos"),
        F.upper("exchange").alias("exchange"),
        r["code"].alias("symbol"),
        ff.to_date(r["date"]).alias("tradedate"),
        F.lit("D").alias("freq"),
        *[c for c in _price_columns()],
        "fetched_at",
    )


def parse_bulk_feed(responses: DataFrame) -> DataFrame:
    """One staging daily bar per record of every usable bulk day response.

    Keyed by the requested exchange (upper-cased), the code exactly as sent and
    the record's own date, which may differ from the day asked for.
    """
    return source_bulk_bars(responses).drop("fetched_at")


def source_splits(responses: DataFrame, *, once: bool = True) -> DataFrame:
    """Split staging rows with the fetch order columns kept."""
    r = F.col("r")
    return exploded(decoded(responses, "splits", once=once)).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.upper("exchange").alias("exchange"),
        F.upper("symbol").alias("symbol"),
        ff.to_date(r["date"]).alias("tradedate"),
        r["split"].alias("ratio"),
        "fetched_at",
        "request_date",
        F.col("exchange").alias("request_exchange"),
        F.col("symbol").alias("request_symbol"),
    )


def parse_split_feed(responses: DataFrame) -> DataFrame:
    """One staging split row per record of every usable split list, ratio as sent."""
    return source_splits(responses).select("response_id", "pos", "exchange", "symbol", "tradedate", "ratio")
