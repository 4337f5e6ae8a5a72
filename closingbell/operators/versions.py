"""Every version of each bar, with the time in which it was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import feeds
from closingbell.operators.prices import touched_split
from closingbell.sources.responses import latest_per

VALUES = [c for c in schemas.PRICE_COLUMNS if c != "prevclose"]


def delivered_versions(responses: DataFrame) -> DataFrame:
    """One version of each bar per fetch time: the last record of the last response fetched then.

    Responses without an exchange, and histories without symbol or frequency, name no bar.
    """
    columns = [*schemas.BAR_KEY, *VALUES, "fetched_at", "response_id", "pos"]
    records = feeds.source_history_bars(responses, once=False).select(*columns).unionByName(
        feeds.source_bulk_bars(responses, once=False).select(*columns))
    records = records.where("exchange is not null and symbol is not null and freq is not null")
    last = latest_per(records, [*schemas.BAR_KEY, "fetched_at"], F.struct("response_id", "pos"))
    return last.select(*schemas.BAR_KEY, F.col("fetched_at").alias("known_from"), *VALUES)


def bars_as_known(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored bars and their later ``versions`` with the time span in which each was current.

    The stored bar is the oldest version and known since ever (``known_from`` null); the newest is known
    until now (``known_to`` null). A version that changes no value is dropped. Bars in years that no
    version touches have one version and pass through without a shuffle. ``versions`` is read twice.
    """
    touched, untouched = touched_split(bars, versions)

    def stored(rows: DataFrame) -> DataFrame:
        return rows.select(*schemas.BAR_KEY, F.lit(None).cast("timestamp").alias("known_from"), *VALUES)

    line = Window.partitionBy(*schemas.BAR_KEY).orderBy(F.col("known_from").asc_nulls_first())
    values = F.struct(*VALUES)
    changed = stored(touched).unionByName(versions).withColumn("_same", values.eqNullSafe(F.lag(values).over(line))).where("not _same").drop("_same")
    known = changed.withColumn("known_to", F.lead("known_from").over(line))
    return known.unionByName(stored(untouched).withColumn("known_to", F.lit(None).cast("timestamp"))).select(
        *schemas.BAR_KEY, "known_from", "known_to", *VALUES)
