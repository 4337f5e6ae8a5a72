"""Price loads: previous closes, the splits gate, and merges into bars and splits.

Two definitions of ``prevclose`` coexist, as in the loads that produce them:

* **history**: the close of the preceding record of the same response body,
  in array order (see ``closingbell.operators.feeds.history_records``);
* **bulk**: the symbol's close on the exchange's previous trading date, as the
  bars table stood when the day was loaded.

``closingbell.operators.timeline`` computes the bulk definition for all days at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import feeds as pf
from closingbell.operators.merge import fits_broadcast, last_per_key, upsert
from closingbell.functions.feeds import with_checks
from closingbell.operators.landed import gated, landed_records, requests_not_stored, response_heads
from closingbell.operators.timeline import priced_winners
from closingbell.sources.responses import of_feeds

_B = schemas.BARS.fieldNames()
_PRICES = ["openpx", "closepx", "high", "low", "tottrdqty", "adjclosepx"]


# ---- bulk ------------------------------------------------------------------

def bulk_records(responses: DataFrame, *, by_request_date: bool = True) -> DataFrame:
    """Usable bulk records as incoming bars with visibility and winning order.

    Copies landed twice are kept: they repeat a record with the same order, so
    every maximum taken over the records is unchanged.
    """
    rows = pf.source_bulk_bars(responses, once=False)
    vis = F.struct("request_date") if by_request_date else F.struct("fetched_at", "response_id")
    order = F.struct("request_date", "fetched_at", "response_id", "pos") if by_request_date \
        else F.struct("fetched_at", "response_id", "pos")
    return rows.select(
        *[F.col(c) for c in schemas.BAR_KEY],
        *_PRICES,
        F.lit(None).cast("double").alias("prevclose"),
        "request_date",
        vis.alias("_vis"),
        order.alias("_order"),
    )


def bars_upsert(bars: DataFrame, incoming: DataFrame) -> DataFrame:
    """``bars`` with incoming bars (one per key) inserted or replacing stored rows.

    The incoming bars are counted (callers stage them first). If their keys fit a
    broadcast, stored bars are read once and filtered where they are read. Otherwise
    only the stored (exchange, freq, year) slices that the batch touches are shuffled
    to meet them; the rest of the table passes through untouched.
    """
    if fits_broadcast(incoming):
        return _not_replaced(bars, incoming).unionByName(incoming.select(*_B))
    in_touched, untouched = touched_split(bars, incoming)
    return untouched.unionByName(upsert(in_touched, incoming.select(*_B), schemas.BAR_KEY))


def _not_replaced(bars: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored bars whose key no incoming bar has; a missing symbol is a symbol, other missing key parts match nothing."""
    keys = F.broadcast(incoming.select(*schemas.BAR_KEY)).alias("k")
    same = [F.col(f"b.{c}") == F.col(f"k.{c}") for c in ("exchange", "tradedate", "freq")]
    return bars.select(*_B).alias("b").join(keys, [*same, F.col("b.symbol").eqNullSafe(F.col("k.symbol"))], "left_anti")


def merged_slices(in_touched: DataFrame, incoming: DataFrame) -> DataFrame:
    """The touched slices, whole, after the incoming bars replaced or joined them."""
    return upsert(in_touched, incoming.select(*_B), schemas.BAR_KEY, small_incoming=fits_broadcast(incoming))


def touched_split(bars: DataFrame, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored bars in the (exchange, freq, year) slices ``incoming`` touches, and the rest.

    The touched-slice list has at most one row per exchange, frequency and
    year; it is counted and broadcast when it fits, so the stored table is
    split where it is read, without a shuffle.
    """
    slice_cols = [F.col("exchange"), F.col("freq"), F.year("tradedate").alias("_y")]
    touched = incoming.select(*slice_cols).distinct()
    touched = F.broadcast(touched) if fits_broadcast(touched) else touched
    stored = bars.select(*_B, F.year("tradedate").alias("_y"))
    slice_key = ["exchange", "freq", "_y"]
    in_touched = stored.join(touched, slice_key, "left_semi").select(*_B)
    untouched = stored.join(touched, slice_key, "left_anti").select(*_B)
    return in_touched, untouched


# ---- history ---------------------------------------------------------------

def history_gate(responses: DataFrame) -> DataFrame:
    """Each landed history response with ``gated``.

    ``gated`` is true when the latest splits response of the same exchange,
    symbol and request date fetched no later than it is usable. Both feeds'
    responses share one per-request timeline (a few rows per symbol and day),
    splits first on equal fetch times; the last usable flag of a splits
    response before each history response decides.
    """
    heads = ["response_id", "request_id", "feed", "exchange", "symbol", "request_date", "fetched_at"]
    splits = with_checks(of_feeds(responses, "splits", once=False), "splits").select(*heads, F.col("_reason").alias("reason"))
    # history bodies are not decoded here: only usable ones ever yield bars
    history = of_feeds(responses, "history", once=False).select(*heads, F.lit(None).cast("string").alias("reason"))
    return gated(splits.unionByName(history).dropDuplicates(["response_id"]))


def history_incoming(responses: DataFrame) -> DataFrame:
    """Bars from history responses that apply: usable and gated by their splits."""
    gate = history_gate(responses).where(F.col("gated")).select("response_id")
    recs = pf.source_history_bars(responses, once=False).join(gate, "response_id", "left_semi")
    winners = last_per_key(
        recs.withColumn("_order", F.struct("fetched_at", "response_id", "pos")),
        schemas.BAR_KEY, F.col("_order"),
    )
    return winners.select(*_B)


def load_history_bars(bars: DataFrame, responses: DataFrame, *, stage_as=None) -> DataFrame:
    """The bars table with every applying history response merged in.

    ``stage_as`` (a function writing a DataFrame and reading it back) is applied
    to the incoming bars, which the merge reads three times.
    """
    incoming = history_incoming(responses)
    return bars_upsert(bars, stage_as(incoming) if stage_as else incoming)


def history_load_failures(responses: DataFrame) -> DataFrame:
    """History and splits requests a history load could not store: ``failed``, or ``skipped`` for their splits.

    Bodies are decoded where they are read; only what is known of a response goes on.
    """
    landed = landed_records(responses.where(F.col("feed").isin("history", "splits")))
    return requests_not_stored(response_heads(landed))


# ---- splits ----------------------------------------------------------------

def splits_incoming(responses: DataFrame) -> DataFrame:
    """Split rows from usable split lists, last per key in fetch and array order."""
    rows = pf.source_splits(responses, once=False).withColumn("_order", F.struct("fetched_at", "response_id", "pos"))
    return last_per_key(rows.select(*schemas.SPLITS.fieldNames(), "_order"), schemas.SPLIT_KEY, F.col("_order")) \
        .select(*schemas.SPLITS.fieldNames())


def splits_upsert(splits: DataFrame, incoming: DataFrame) -> DataFrame:
    """``splits`` with incoming split rows (one per key) inserted or replacing stored rows."""
    return upsert(splits.select(*schemas.SPLITS.fieldNames()), incoming, schemas.SPLIT_KEY)


def load_splits_table(splits: DataFrame, responses: DataFrame) -> DataFrame:
    """The splits table with every usable split list merged in."""
    return splits_upsert(splits, splits_incoming(responses))


def prevclose_definitions_diff(bars: DataFrame, responses: DataFrame) -> DataFrame:
    """For daily bars delivered by both feeds, the previous close each load definition gives.

    History: the preceding record's close in the winning history record's body.
    Bulk: the close on the exchange's previous trading date as seen at the
    winning bulk record's request date, over every usable bulk response.
    ``same`` compares the two null-safely.
    """
    hist = pf.source_history_bars(responses).where(F.col("freq") == F.lit(schemas.DAILY))
    hist = last_per_key(
        hist.withColumn("_order", F.struct("fetched_at", "response_id", "pos")), schemas.BAR_KEY, F.col("_order")
    ).select(*schemas.BAR_KEY, F.col("prevclose").alias("history_prevclose"))
    bulk = priced_winners(bars, bulk_records(responses)) \
        .select(*schemas.BAR_KEY, F.col("prevclose").alias("bulk_prevclose"))
    both = hist.join(bulk, schemas.BAR_KEY, "inner")
    return both.select(
        "exchange", "symbol", "tradedate", "history_prevclose", "bulk_prevclose",
        F.col("history_prevclose").eqNullSafe(F.col("bulk_prevclose")).alias("same"),
    )
