"""Symbol and bar counts that are kept up to date while bars are loaded.

Counts are held per slice of the bars table (exchange, frequency, year): the number of bars, and a
sketch of the symbols that merges with others. A load changes few slices; only those are counted
again, and an exchange's counts are merged from all of its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.bars import daily
from closingbell.operators.landed import landed_records, response_heads
from closingbell.operators.merge import fits_broadcast
from closingbell.operators.prices import touched_split
from closingbell.sources.tables import stage

# log2 of the sketch's size: estimates are about 1.6 % off.
SKETCH = 12


def count_slices(bars: DataFrame) -> DataFrame:
    """``exchange, freq, year, n_bars, symbols`` of every slice; ``symbols`` is a sketch."""
    return bars.groupBy("exchange", "freq", F.year("tradedate").alias("year")).agg(
        F.count("*").alias("n_bars"), F.hll_sketch_agg("symbol", SKETCH).alias("symbols"))


def recount(counts: DataFrame, bars: DataFrame, loaded: DataFrame) -> DataFrame:
    """``counts`` after ``loaded`` bars were merged into ``bars``: only slices they touched are counted again."""
    in_touched, _ = touched_split(bars, loaded)
    new = count_slices(in_touched)
    slices = loaded.select("exchange", "freq", F.year("tradedate").alias("year")).distinct()
    return counts.join(slices, ["exchange", "freq", "year"], "left_anti").unionByName(new)


def exchange_counts(counts: DataFrame) -> DataFrame:
    """Estimated distinct symbols and exact bars of each exchange, from the counts of its slices."""
    merged = counts.groupBy("exchange").agg(F.hll_union_agg("symbols").alias("symbols"), F.sum("n_bars").alias("data_cnt"))
    return merged.select("exchange", F.hll_sketch_estimate("symbols").alias("sym_cnt"), "data_cnt")


def counts_by_load(counts: DataFrame, bars: DataFrame, responses: DataFrame) -> DataFrame:
    """Each exchange's counts after every landed bulk day: ``exchange, request_date, sym_cnt, data_cnt``.

    A bar counts from the first day that brings it, unless it is stored already. Stored bars are read
    only on the dates that the days bring; what they number in all comes from ``counts``.
    """
    landed = stage(landed_records(responses.where("feed = 'bulk' and exchange is not null")), "count_records")
    landed = landed.withColumn("exchange", F.upper("exchange")).where("reason is null")
    loads = response_heads(landed).select("exchange", "request_date").distinct()
    records = landed.where("pos is not null").select("exchange", F.col("code").alias("symbol"), "tradedate", "request_date")

    days = records.select("exchange", "tradedate").distinct()
    days = F.broadcast(days) if fits_broadcast(days) else days
    key = ["exchange", "symbol", "tradedate"]
    stored = daily(bars).join(days, ["exchange", "tradedate"], "left_semi").select(*key)
    first = records.groupBy(*key).agg(F.min("request_date").alias("request_date")).join(stored, key, "left_anti")
    added = first.groupBy("exchange", "request_date").agg(F.count("*").alias("added"))
    symbols = records.groupBy("exchange", "request_date").agg(F.hll_sketch_agg("symbol", SKETCH).alias("brought"))

    # one row per exchange and day asked for
    so_far = Window.partitionBy("exchange").orderBy("request_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = loads.join(added, ["exchange", "request_date"], "left").join(symbols, ["exchange", "request_date"], "left")
    before = counts.groupBy("exchange").agg(F.hll_union_agg("symbols").alias("held"), F.sum("n_bars").alias("n_bars"))
    line = line.withColumns({"added": F.sum("added").over(so_far), "brought": F.hll_union_agg("brought").over(so_far)}).join(before, "exchange", "left")
    both = F.when(F.col("held").isNull(), F.col("brought")).when(F.col("brought").isNull(), F.col("held")).otherwise(F.hll_union("held", "brought"))
    return line.select(
        "exchange", "request_date", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("long").alias("sym_cnt"),
        (F.coalesce("n_bars", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("data_cnt"))
