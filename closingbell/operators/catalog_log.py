"""The catalogs under one log of reloads and user commands.

An event is a row with the catalog's key, a ``verb`` ('load', 'track', 'untrack' or 'delete'), its
place ``at`` in the log and, for a load, the record's values. A row's last state depends only on its
last event, its last load and its last delete, so a log of any length folds into one row per key
before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators.catalog import ticker_action_rows
from closingbell.operators.merge import key_match

VERBS = ("track", "untrack", "delete")


def place(time: str, number: str, *, command: bool, asked: Column | None = None, pos: Column | None = None) -> Column:
    """Where an event stands: by time, calls before commands, by id, then by answer and record."""
    return F.struct(
        F.col(time).alias("time"), F.lit(int(command)).alias("command"), F.col(number).cast("long").alias("id"),
        (F.lit("") if asked is None else asked).alias("asked"), (F.lit(0) if pos is None else pos.cast("int")).alias("pos"))


def _commands(actions: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    values = [F.lit(None).cast("string").alias(c) for c in cols if c not in (*key, "track")]
    return actions.select(
        *key, *values, F.split_part("route", F.lit("/"), F.lit(2)).alias("verb"), place("issued_at", "action_id", command=True).alias("at")
    ).where(F.col("verb").isin(*VERBS))


def exchange_commands(actions: DataFrame) -> DataFrame:
    """The logged exchange commands as events."""
    return _commands(actions.where(F.col("route").startswith("exchange/")), schemas.EXCHANGE_KEY, schemas.EXCHANGES.fieldNames())


def ticker_commands(actions: DataFrame) -> DataFrame:
    """The logged ticker commands as events."""
    return _commands(ticker_action_rows(actions), schemas.TICKER_KEY, schemas.TICKERS.fieldNames())


def after_events(catalog: DataFrame, events: DataFrame, key: list[str]) -> DataFrame:
    """``catalog`` after all ``events``, in their order.

    A load stores the record untracked; a command on an unknown or deleted key leaves a row with no
    values but its key and ``track``.
    """
    cols = catalog.columns
    values = [c for c in cols if c not in (*key, "track")]
    folded = events.groupBy(*key).agg(
        F.max(F.struct("at", "verb")).alias("last"),
        F.max(F.when(F.col("verb") == "delete", F.col("at"))).alias("deleted"),
        F.max(F.when(F.col("verb") == "load", F.struct("at", *values))).alias("loaded"),
    )
    both = catalog.alias("c").join(folded.alias("e"), key_match("c", "e", key), "full_outer")
    verb, deleted, loaded = F.col("e.last.verb"), F.col("e.deleted"), F.col("e.loaded")
    fresh = loaded.isNotNull() & (deleted.isNull() | (loaded["at"] > deleted))
    track = F.when(verb.isNull(), F.col("c.track")).when(verb == "track", schemas.TRACKED).otherwise(schemas.UNTRACKED)

    def column(c: str) -> Column:
        if c in key:
            return F.coalesce(f"c.{c}", f"e.{c}")
        return track if c == "track" else F.when(fresh, loaded[c]).when(deleted.isNull(), F.col(f"c.{c}"))

    return both.where(verb.isNull() | (verb != "delete")).select(*(column(c).alias(c) for c in cols))


def tracked_at(calls: DataFrame, exchanges: DataFrame, events: DataFrame) -> DataFrame:
    """For each of ``calls`` (``call_id``, ``at``), the exchanges that are tracked when it is made.

    Each exchange's tracked spans are laid out by day and met by the calls of that day, so the work
    grows with the calendar and not with calls times events.
    """
    day = F.to_date("at.time")
    first, last = calls.agg(F.min(day), F.max(day)).first()
    stored = exchanges.select("exchange", F.lit(None).cast(events.schema["at"].dataType).alias("at"), (F.col("track") == schemas.TRACKED).alias("on"))
    turns = stored.unionByName(events.select("exchange", "at", (F.col("verb") == "track").alias("on")))
    spans = turns.withColumn("until", F.lead("at").over(Window.partitionBy("exchange").orderBy(F.col("at").asc_nulls_first()))).where("on")
    begin = F.greatest(F.to_date("at.time"), F.lit(first).cast("date"))
    end = F.least(F.to_date("until.time"), F.lit(last).cast("date"))
    days = F.when(begin <= end, F.sequence(begin, end))  # greatest and least pass over an open side
    spans = spans.select("exchange", F.col("at").alias("since"), "until", F.explode(days).alias("day"))
    met = calls.select("call_id", "at", day.alias("day")).join(spans, "day")
    return met.where((F.col("since").isNull() | (F.col("since") < F.col("at"))) & (F.col("until").isNull() | (F.col("at") < F.col("until")))) \
        .select("call_id", "at", "exchange")
