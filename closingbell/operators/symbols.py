"""Whole-series work on stored bars: one series per symbol whatever its spelling, and each symbol's risk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators.bars import daily
from closingbell.operators.merge import fits_broadcast

Stage = Callable[[DataFrame, str], DataFrame]
_B = schemas.BARS.fieldNames()
SERIES = ["exchange", "freq", "symbol"]


def merge_symbol_cases(bars: DataFrame, stage: Stage) -> DataFrame:
    """The bars with every symbol in upper case, and series stored in several spellings joined into one.

    Where spellings share a trade date the bar stored in upper case stays, else the one whose spelling
    sorts first. Joined series get their previous closes anew, since each bar may now follow another
    one. All other series only have their symbol upper-cased, where they are read: ``stage`` writes the
    list of joined series, whose rows alone are shuffled if the list can be broadcast.
    """
    upper = bars.select(*_B).withColumn("_stored", F.col("symbol")).withColumn("symbol", F.upper("symbol"))
    joined = upper.groupBy(*SERIES).agg(F.min("_stored").alias("_a"), F.max("_stored").alias("_b")).where("_a <> _b").select(*SERIES)
    joined = stage(joined, "joined_series")
    listed = F.broadcast(joined) if fits_broadcast(joined) else joined

    others = [c for c in _B if c not in schemas.BAR_KEY]
    first = F.min_by(F.struct(*others), F.struct(F.col("_stored") != F.col("symbol"), "_stored")).alias("_bar")
    one_a_day = upper.join(listed, SERIES, "left_semi").groupBy(*schemas.BAR_KEY).agg(first).select(*schemas.BAR_KEY, "_bar.*")
    before = F.lag("closepx").over(Window.partitionBy(*SERIES).orderBy("tradedate"))
    return upper.join(listed, SERIES, "left_anti").select(*_B).unionByName(one_a_day.withColumn("prevclose", before))


def symbol_risk(bars: DataFrame, stage: Stage) -> DataFrame:
    """Each symbol's volatility, beta and deepest fall, from the changes of its adjusted daily closes.

    Closes that are missing, not finite or not above 0 are passed over: a change spans the gap. The
    market of an exchange is the plain mean of its symbols' changes on a date. ``volatility`` and
    ``beta`` are null with fewer than two changes, ``beta`` also where the market stood still.
    ``stage`` writes the markets, one row per exchange and date.
    """
    price = F.col("adjclosepx")
    past = Window.partitionBy("exchange", "symbol").orderBy("tradedate")
    priced = daily(bars).where((price > 0) & (price < float("inf"))).select(
        "exchange", "symbol", "tradedate",
        (price / F.lag(price).over(past) - 1).alias("change"),
        (1 - price / F.max(price).over(past)).alias("fall"),
    )
    market = priced.groupBy("exchange", "tradedate").agg(F.avg("change").alias("market"))
    market = stage(market.where("market is not null"), "market_changes")
    beside = priced.join(F.broadcast(market) if fits_broadcast(market) else market, ["exchange", "tradedate"], "left")
    # the market counts only on dates on which the symbol has a change as well
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    spread = F.var_samp(moved)
    return beside.groupBy("exchange", "symbol").agg(
        F.count("change").alias("n_changes"),
        F.stddev_samp("change").alias("volatility"),
        F.when(spread >= 1e-12, F.covar_samp("change", "market") / spread).alias("beta"),
        F.max("fall").alias("max_drawdown"),
    )
