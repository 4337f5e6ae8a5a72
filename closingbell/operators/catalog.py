"""The exchange and ticker catalogs: reads, feed refreshes, and user commands.

Keys compare as exact text everywhere: case and blanks matter, so a stub
``'us'`` is a different exchange from ``'US'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import feeds as pf
from closingbell.operators.merge import delete, last_per_key, upsert

_E = schemas.EXCHANGES.fieldNames()
_T = schemas.TICKERS.fieldNames()


def is_eligible(type_col: str = "type"):
    """Ticker types that price loads consider: exact text, null excluded."""
    return F.col(type_col).isin(*schemas.ELIGIBLE_TYPES)


def is_tracked(track_col: str = "track"):
    return F.col(track_col) == F.lit(schemas.TRACKED)


# ---- reads -----------------------------------------------------------------

def exchange_list(exchanges: DataFrame) -> DataFrame:
    """The whole exchange catalog, stubs and untracked rows included."""
    return exchanges.select(*_E)


def exchange_tracked(exchanges: DataFrame) -> DataFrame:
    """Exchanges whose track is exactly 'Y': the set that 'ALL' means in price loads."""
    return exchanges.where(is_tracked()).select(*_E)


def exchange_info(exchanges: DataFrame, exchange: str) -> DataFrame:
    """The exchange with exactly this code (zero or one row)."""
    return exchanges.where(F.col("exchange") == F.lit(exchange)).select(*_E)


def ticker_list(tickers: DataFrame, exchange: str) -> DataFrame:
    """The exchange's eligible tickers, whatever their tracking flag."""
    return tickers.where((F.col("exchange") == F.lit(exchange)) & is_eligible()).select(*_T)


def ticker_info(tickers: DataFrame, exchange: str, symbol: str) -> DataFrame:
    """The ticker with exactly this exchange and symbol, of any type (zero or one row)."""
    return tickers.where(
        (F.col("exchange") == F.lit(exchange)) & (F.col("symbol") == F.lit(symbol))
    ).select(*_T)


def ticker_tracked(tickers: DataFrame) -> DataFrame:
    """Every ticker whose track is exactly 'Y', of any type and exchange."""
    return tickers.where(is_tracked()).select(*_T)


def ticker_count(tickers: DataFrame) -> DataFrame:
    """Eligible tickers per exchange, ascending by exchange (code point order)."""
    return (
        tickers.where(is_eligible())
        .groupBy("exchange")
        .agg(F.count("*").alias("ticker_cnt"))
        .orderBy("exchange")
    )


def ticker_type_counts(tickers: DataFrame) -> DataFrame:
    """Tickers per exchange and exact type text, with tracked count and eligibility."""
    return tickers.groupBy("exchange", "type").agg(
        F.count("*").alias("n_tickers"),
        F.count(F.when(is_tracked(), 1)).alias("n_tracked"),
    ).withColumn("eligible", F.coalesce(is_eligible(), F.lit(False)))


def orphan_tickers(tickers: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Tickers whose exchange matches no exchange-catalog row exactly."""
    return tickers.join(exchanges.select("exchange"), "exchange", "left_anti").select(*_T)


# ---- refreshes from the feeds ---------------------------------------------

def source_exchanges(responses: DataFrame) -> DataFrame:
    """Exchange catalog rows from usable exchange-list responses, with their order.

    ``track`` is 'N' for every record: a refresh resets tracking.
    """
    r = F.col("r")
    return pf.exploded(pf.decoded(responses, "exchanges")).select(
        r["Code"].alias("exchange"),
        r["Name"].alias("name"),
        r["OperatingMIC"].alias("mic"),
        r["Country"].alias("country"),
        r["Currency"].alias("currency"),
        F.lit(schemas.UNTRACKED).alias("track"),
        F.struct("fetched_at", "response_id", "pos").alias("_order"),
    )


def exchange_upsert(exchanges: DataFrame, incoming: DataFrame) -> DataFrame:
    """The exchange catalog with ``source_exchanges`` rows applied.

    Responses apply in fetch order and records in array order; the last record
    per code wins and replaces every stored column. Stored rows that no record
    names stay unchanged.
    """
    latest = last_per_key(incoming, schemas.EXCHANGE_KEY, F.col("_order")).drop("_order")
    return upsert(exchanges.select(*_E), latest, schemas.EXCHANGE_KEY)


def source_tickers(responses: DataFrame) -> DataFrame:
    """Ticker catalog rows from usable ticker-list responses, with their order.

    Each record is stored under its own ``Exchange``, whatever was requested;
    every type is kept and ``track`` is 'N'. ``asked`` is the exchange that was requested.
    """
    r = F.col("r")
    return pf.exploded(pf.decoded(responses, "tickers")).select(
        F.col("exchange").alias("asked"),
        r["Exchange"].alias("exchange"),
        r["Code"].alias("symbol"),
        r["Name"].alias("name"),
        r["Country"].alias("country"),
        r["Currency"].alias("currency"),
        r["Type"].alias("type"),
        F.lit(schemas.UNTRACKED).alias("track"),
        F.struct("fetched_at", "response_id", "pos").alias("_order"),
    )


def ticker_upsert(tickers: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ticker catalog with ``source_tickers`` rows applied: last per (exchange, symbol) wins."""
    latest = last_per_key(incoming.select(*_T, "_order"), schemas.TICKER_KEY, F.col("_order"))
    return upsert(tickers.select(*_T), latest, schemas.TICKER_KEY)


# ---- user commands ----------------------------------------------------------

def _apply_actions(catalog: DataFrame, actions: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Replay track, untrack and delete commands, in order of (issued_at, action_id).

    The final state of a key depends only on its last command and on whether
    any delete came before it, so the log folds into one summary per key with a
    map-side-combined aggregate (no ordering of the whole log, no per-key
    group collected in one task):

    * last command delete: the row is gone;
    * last command track or untrack: ``track`` is 'Y' or 'N'; the other columns
      are the stored ones if the key was stored and never deleted, else null.
    """
    summary = action_summary(actions, key)
    return apply_action_summary(catalog, summary, key, cols)


def apply_action_summary(catalog: DataFrame, summary: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Apply per-key command summaries (see ``action_summary``) to a catalog."""
    c = catalog.select(*cols).withColumn("_stored", F.lit(True)).alias("c")
    s = summary.alias("s")
    joined = c.join(s, [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in key], "full_outer")
    last = F.col("s.last.verb")
    keep_stored = F.col("c._stored").isNotNull() & (F.coalesce(F.col("s.any_delete"), F.lit(0)) == 0)
    track_value = F.when(last == "track", F.lit(schemas.TRACKED)).when(last == "untrack", F.lit(schemas.UNTRACKED))
    out = []
    for col in cols:
        if col in key:
            out.append(F.coalesce(F.col(f"c.{col}"), F.col(f"s.{col}")).alias(col))
        elif col == "track":
            out.append(F.when(last.isNull(), F.col("c.track")).otherwise(track_value).alias("track"))
        else:
            out.append(F.when(last.isNull() | keep_stored, F.col(f"c.{col}")).alias(col))
    alive = last.isNull() | (last != "delete")
    present = F.col("c._stored").isNotNull() | last.isin("track", "untrack")
    return joined.where(alive & present).select(*out)


def apply_exchange_actions(exchanges: DataFrame, actions: DataFrame) -> DataFrame:
    """The exchange catalog after replaying every 'exchange/...' command."""
    acts = actions.where(F.col("route").startswith("exchange/"))
    return _apply_actions(exchanges, acts, schemas.EXCHANGE_KEY, _E)


def ticker_action_rows(actions: DataFrame) -> DataFrame:
    """The ticker commands: routes starting with 'ticker/' that name a symbol."""
    return actions.where(F.col("route").startswith("ticker/") & F.col("symbol").isNotNull())


def apply_ticker_actions(tickers: DataFrame, actions: DataFrame) -> DataFrame:
    """The ticker catalog after replaying every 'ticker/...' command."""
    return _apply_actions(tickers, ticker_action_rows(actions), schemas.TICKER_KEY, _T)


_VERBS = ["track", "untrack", "delete"]


def action_summary(actions: DataFrame, key: list[str]) -> DataFrame:
    """Per key: ``last`` = (issued_at, action_id, verb) of the last command, and
    ``any_delete`` = 1 when a delete was issued. Summaries of two parts of a log
    combine by taking the greater ``last`` and the greater ``any_delete``.
    """
    verb = F.regexp_extract("route", r"/(.*)$", 1)
    acts = actions.select(*key, verb.alias("verb"), "issued_at", "action_id").where(F.col("verb").isin(*_VERBS))
    return acts.groupBy(*key).agg(
        F.max(F.struct("issued_at", "action_id", "verb")).alias("last"),
        F.max((F.col("verb") == "delete").cast("int")).alias("any_delete"),
    )


def command(catalog: DataFrame, route: str, **key: str) -> DataFrame:
    """The catalog after one command, such as 'ticker/track', on the row with exactly this ``key``."""
    commands = {
        "exchange/track": exchange_track, "exchange/untrack": exchange_untrack, "exchange/delete": exchange_delete,
        "ticker/track": ticker_track, "ticker/untrack": ticker_untrack, "ticker/delete": ticker_delete,
    }
    if route not in commands:
        raise ValueError(f"unknown command {route}")
    keys = catalog.sparkSession.range(1).select(*(F.lit(v).alias(k) for k, v in key.items()))
    return commands[route](catalog, keys)


# ---- single commands on a set of keys ---------------------------------------------

def _set_track(catalog: DataFrame, keys: DataFrame, key: list[str], cols: list[str], verb: str) -> DataFrame:
    summary = keys.select(*key).distinct().select(
        *key, F.struct(F.lit(verb).alias("verb")).alias("last"), F.lit(0).alias("any_delete"))
    return apply_action_summary(catalog, summary, key, cols)


def exchange_track(exchanges: DataFrame, keys: DataFrame) -> DataFrame:
    """Set ``track`` to 'Y' on the listed exchanges; an unknown code gets a stub row."""
    return _set_track(exchanges, keys, schemas.EXCHANGE_KEY, _E, "track")


def exchange_untrack(exchanges: DataFrame, keys: DataFrame) -> DataFrame:
    """Set ``track`` to 'N' on the listed exchanges; an unknown code gets a stub row."""
    return _set_track(exchanges, keys, schemas.EXCHANGE_KEY, _E, "untrack")


def ticker_track(tickers: DataFrame, keys: DataFrame) -> DataFrame:
    """Set ``track`` to 'Y' on the listed (exchange, symbol) keys; unknown keys get stubs."""
    return _set_track(tickers, keys, schemas.TICKER_KEY, _T, "track")


def ticker_untrack(tickers: DataFrame, keys: DataFrame) -> DataFrame:
    """Set ``track`` to 'N' on the listed (exchange, symbol) keys; unknown keys get stubs."""
    return _set_track(tickers, keys, schemas.TICKER_KEY, _T, "untrack")


def exchange_delete(exchanges: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the listed exchanges; their tickers, bars and splits stay."""
    return delete(exchanges.select(*_E), keys, schemas.EXCHANGE_KEY)


def ticker_delete(tickers: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the listed (exchange, symbol) keys; their bars and splits stay."""
    return delete(tickers.select(*_T), keys, schemas.TICKER_KEY)
