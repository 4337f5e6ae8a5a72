"""Reports over the stored price bars and their fit with the catalogs.

Bars are the largest table and one exchange may hold a large share of them,
so every report here aggregates with map-side combining (hash aggregates) and
keeps windows to per-symbol or per-exchange-date tables whose size is bounded
by the calendar, not by the number of bars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators.catalog import is_eligible, is_tracked
from closingbell.operators.merge import fits_broadcast

_B = schemas.BARS.fieldNames()


def daily(bars: DataFrame) -> DataFrame:
    """Bars with freq exactly 'D'."""
    return bars.where(F.col("freq") == F.lit(schemas.DAILY))


def bars_count(bars: DataFrame) -> DataFrame:
    """Per exchange: exact distinct symbols (case-sensitive, all frequencies) and rows."""
    return bars.groupBy("exchange").agg(
        F.count_distinct("symbol").alias("sym_cnt"),
        F.count("*").alias("data_cnt"),
    )


def bars_count_approx(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exchange: a HyperLogLog++ estimate of distinct symbols and exact rows.

    One pass and one small shuffle of sketches; ``rsd`` is the sketch's relative
    standard deviation (0.01 keeps estimates well inside a 5% error).
    """
    return bars.groupBy("exchange").agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("sym_cnt"),
        F.count("*").alias("data_cnt"),
    )


def bars_size_by_year(bars: DataFrame) -> DataFrame:
    """Rows and distinct symbols per exchange, frequency and calendar year."""
    return bars.groupBy("exchange", "freq", F.year("tradedate").alias("year")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("symbol").alias("n_symbols"),
    )


def exchange_day_counts(bars: DataFrame) -> DataFrame:
    """Daily bars per exchange and trading date, and how many lack a close."""
    return daily(bars).groupBy("exchange", "tradedate").agg(
        F.count("*").alias("n_symbols"),
        F.count(F.when(F.col("closepx").isNull(), 1)).alias("n_null_close"),
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Each symbol's daily bar with the greatest trade date, all columns unchanged."""
    others = [c for c in _B if c not in ("exchange", "symbol")]
    best = F.max(F.struct(F.col("tradedate").alias("_d"), *[F.col(c) for c in others])).alias("_b")
    return daily(bars).groupBy("exchange", "symbol").agg(best).select(
        "exchange", "symbol", *[F.col("_b")[c].alias(c) for c in others]
    ).select(*_B)


def symbol_spans(bars: DataFrame) -> DataFrame:
    """Per (exchange, symbol): bar count and first and last trade date."""
    return bars.groupBy("exchange", "symbol").agg(
        F.count("*").alias("n_bars"),
        F.min("tradedate").alias("first_date"),
        F.max("tradedate").alias("last_date"),
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct (exchange, tradedate) of daily bars: the exchange's trading days."""
    return daily(bars).select("exchange", "tradedate").distinct()


def missing_days(bars: DataFrame) -> DataFrame:
    """Gaps in each symbol's daily history, counted in its exchange's trading days.

    Trading days are numbered per exchange once (a window over distinct dates,
    one row per exchange and day); each bar takes its day's number, and a
    symbol's missing days are the numbered days from its first to its last bar
    minus its own days. The numbered-day table is sized by the calendar, and it
    is broadcast when its counted size fits.
    """
    d = daily(bars)
    days = trading_days(d).withColumn(
        "day_no", F.row_number().over(Window.partitionBy("exchange").orderBy("tradedate"))
    )
    numbered = d.join(F.broadcast(days) if fits_broadcast(days) else days, ["exchange", "tradedate"])
    spans = numbered.groupBy("exchange", "symbol").agg(
        F.count("*").alias("n_bars"),
        F.count_distinct("tradedate").alias("_n_days"),
        F.min("tradedate").alias("first_date"),
        F.max("tradedate").alias("last_date"),
        F.min("day_no").alias("_first_no"),
        F.max("day_no").alias("_last_no"),
    )
    return spans.select(
        "exchange", "symbol", "first_date", "last_date", "n_bars",
        (F.col("_last_no") - F.col("_first_no") + 1 - F.col("_n_days")).cast("long").alias("n_missing"),
    )


def prevclose_audit(bars: DataFrame) -> DataFrame:
    """Daily bars whose prevclose differs from the close of the symbol's previous daily bar.

    Two nulls agree; a null differs from any number, 0.0 included. The window is
    per symbol, so its size is bounded by the length of one symbol's history.
    """
    w = Window.partitionBy("exchange", "symbol").orderBy("tradedate")
    d = daily(bars).withColumn("expected_prevclose", F.lag("closepx").over(w))
    return d.where(~F.col("prevclose").eqNullSafe(F.col("expected_prevclose"))).select(
        "exchange", "symbol", "tradedate", "prevclose", "expected_prevclose"
    )


def repair_prevclose(bars: DataFrame) -> DataFrame:
    """``bars`` with each previous close taken from the series' preceding bar, whatever was stored."""
    series = Window.partitionBy("exchange", "symbol", "freq").orderBy("tradedate")
    return bars.withColumn("prevclose", F.lag("closepx").over(series)).select(*_B)


def resample_bars(bars: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars built from the daily ones.

    Prices missing on some days are taken from the period's other days; ``prevclose`` is the close of
    the symbol's preceding period.
    """
    periods = F.explode(F.array(*(
        F.struct(F.lit(freq).alias("freq"), F.trunc("tradedate", unit).alias("start"))
        for freq, unit in (("W", "week"), ("M", "month"))
    )))

    def day_of(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("tradedate"))

    merged = daily(bars).withColumn("_p", periods).groupBy("exchange", "symbol", "_p.freq", "_p.start").agg(
        F.max("tradedate").alias("tradedate"),
        F.min_by("openpx", day_of("openpx")).alias("openpx"),
        F.max_by("closepx", day_of("closepx")).alias("closepx"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("tottrdqty").alias("tottrdqty"),
        F.max_by("adjclosepx", day_of("adjclosepx")).alias("adjclosepx"),
    )
    return repair_prevclose(merged.withColumn("prevclose", F.lit(None).cast("double")))


_NUMBER = r"(\d+\.?\d*|\.\d+)"
_RATIO = rf"^\s*{_NUMBER}\s*[/:]\s*{_NUMBER}\s*$"


def split_adjusted_closes(bars: DataFrame, splits: DataFrame) -> DataFrame:
    """Each bar's close adjusted by the stored splits after it, beside the vendor's adjusted close.

    A ratio 'new/old' or 'new:old' divides earlier closes by new/old. A later split without a readable
    ratio makes the adjusted close null. A symbol's splits, a few at most, travel as one list to its bars.
    """
    new, old = (F.regexp_extract("ratio", _RATIO, i).try_cast("double") for i in (1, 2))
    factor = F.when((new > 0) & (old > 0), old / new)
    lists = splits.groupBy(F.col("exchange").alias("_x"), F.col("symbol").alias("_s")).agg(
        F.collect_list(F.struct(F.col("tradedate").alias("day"), factor.alias("factor"))).alias("_splits"))
    joined = bars.join(lists, (F.upper("exchange") == F.col("_x")) & (F.upper("symbol") == F.col("_s")), "left")
    later = F.filter(F.coalesce("_splits", F.array()), lambda s: s["day"] > F.col("tradedate"))
    adjusted = F.col("closepx") * F.aggregate(later, F.lit(1.0), lambda total, s: total * s["factor"])
    return joined.withColumn("split_adjclosepx", adjusted).select(
        "exchange", "symbol", "tradedate", "freq", "closepx", "adjclosepx", "split_adjclosepx",
        F.try_divide("adjclosepx", "split_adjclosepx").alias("vendor_ratio"),
    )


def symbol_case_conflicts(bars: DataFrame) -> DataFrame:
    """Symbols stored under more than one letter case on the same exchange."""
    return (
        bars.groupBy("exchange", F.upper("symbol").alias("symbol_upper"))
        .agg(
            F.sort_array(F.collect_set("symbol")).alias("spellings"),
            F.count("*").alias("n_bars"),
        )
        .where(F.size("spellings") >= 2)
    )


def uncatalogued_symbols(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Symbols with stored bars but no ticker row of exactly the same exchange and symbol."""
    return symbol_spans(bars).join(
        tickers.select("exchange", "symbol"), ["exchange", "symbol"], "left_anti"
    ).select("exchange", "symbol", "n_bars", "first_date", "last_date")


def catalog_coverage(exchanges: DataFrame, tickers: DataFrame, bars: DataFrame) -> DataFrame:
    """Per exchange found in any table: catalog status, eligible and covered tickers, bar span.

    Bars are reduced once to one row per symbol; everything else joins on that
    reduced table.
    """
    spans = symbol_spans(bars)
    per_exchange_bars = spans.groupBy("exchange").agg(
        F.sum("n_bars").alias("bar_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    eligible = tickers.where(is_eligible()).select("exchange", "symbol")
    covered = eligible.join(spans.select("exchange", "symbol", F.lit(1).alias("_has")), ["exchange", "symbol"], "left")
    per_exchange_tickers = covered.groupBy("exchange").agg(
        F.count("*").alias("eligible_tickers"),
        F.count("_has").alias("covered_tickers"),
    )
    catalog = exchanges.groupBy("exchange").agg(
        F.lit(True).alias("in_catalog"),
        F.max(is_tracked().cast("int")).alias("_tracked"),
    )
    all_codes = (
        exchanges.select("exchange")
        .union(tickers.select("exchange"))
        .union(per_exchange_bars.select("exchange"))
        .distinct()
    )
    out = (
        all_codes.join(catalog, "exchange", "left")
        .join(per_exchange_tickers, "exchange", "left")
        .join(per_exchange_bars, "exchange", "left")
    )
    return out.select(
        "exchange",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        (F.coalesce("_tracked", F.lit(0)) == 1).alias("tracked"),
        F.coalesce("eligible_tickers", F.lit(0)).cast("long").alias("eligible_tickers"),
        F.coalesce("covered_tickers", F.lit(0)).cast("long").alias("covered_tickers"),
        F.coalesce("bar_rows", F.lit(0)).cast("long").alias("bar_rows"),
        "first_date",
        "last_date",
    )


def stale_tracked_symbols(tickers: DataFrame, exchanges: DataFrame, bars: DataFrame) -> DataFrame:
    """Eligible tickers of tracked exchanges whose daily bars stop before the exchange's last day."""
    tracked = exchanges.where(is_tracked()).select("exchange").distinct()
    candidates = tickers.where(is_eligible()).select("exchange", "symbol").join(tracked, "exchange", "left_semi")
    d = daily(bars)
    per_symbol = d.groupBy("exchange", "symbol").agg(F.max("tradedate").alias("last_date"))
    per_exchange = per_symbol.groupBy("exchange").agg(F.max("last_date").alias("exchange_last_date"))
    out = candidates.join(per_symbol, ["exchange", "symbol"], "left").join(per_exchange, "exchange", "left")
    return out.where(
        F.col("last_date").isNull() | (F.col("last_date") < F.col("exchange_last_date"))
    ).select("exchange", "symbol", "last_date", "exchange_last_date")


def prev_trade_date(bars: DataFrame, exchange: str, before: _dt.date | str) -> DataFrame:
    """One row: the exchange's latest daily trade date before ``before`` (null if none)."""
    return daily(bars).where(
        (F.col("exchange") == F.lit(exchange)) & (F.col("tradedate") < F.lit(before).cast("date"))
    ).agg(F.max("tradedate").alias("prev_date"))


def prev_day_snapshot(bars: DataFrame, exchange: str, before: _dt.date | str) -> DataFrame:
    """All daily bars of ``exchange`` on its last trading date before ``before``.

    The date is a scalar subquery, so it reaches the Parquet scan as a filter, like the exchange.
    """
    day = prev_trade_date(bars, exchange, before).scalar()
    return daily(bars).where((F.col("exchange") == F.lit(exchange)) & (F.col("tradedate") == day)).select(*_B)


def prev_trade_dates(bars: DataFrame, asked: DataFrame) -> DataFrame:
    """For each (exchange, request_date) in ``asked``, the exchange's previous stored daily date.

    Stored trading days and asked days are put on one per-exchange timeline,
    asked days first on ties, and a running maximum of stored days gives each
    asked day its strictly earlier trading day. The timeline has one row per
    exchange and day, however many bars there are.
    """
    days = trading_days(bars).select("exchange", F.col("tradedate").alias("d"), F.lit(1).alias("_kind"))
    ask = asked.select("exchange", F.col("request_date").alias("d"), F.lit(0).alias("_kind")).distinct()
    w = Window.partitionBy("exchange").orderBy("d", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    line = days.unionByName(ask).withColumn(
        "prev_date", F.max(F.when(F.col("_kind") == 1, F.col("d"))).over(w)
    )
    return line.where(F.col("_kind") == 0).select(
        "exchange", F.col("d").alias("request_date"), "prev_date"
    )
