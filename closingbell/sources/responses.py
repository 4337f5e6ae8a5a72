"""The landed-responses table: one row per vendor fetch, possibly landed twice.

A restarted landing run can land the same fetch again; such rows share their
``response_id`` and are exact copies, so every reader first keeps one of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell import schemas


def landed_once(responses: DataFrame) -> DataFrame:
    """One row per ``response_id`` (copies landed by restarted runs removed)."""
    return responses.dropDuplicates(["response_id"])


def of_feeds(responses: DataFrame, *feeds: str, once: bool = True) -> DataFrame:
    """Responses of the given feeds, each fetch once.

    ``once=False`` keeps copies landed twice: for readers that only keep the
    greatest version of each key, where an exact copy can never change the
    result, this saves shuffling every body by its id.
    """
    chosen = responses.where(F.col("feed").isin(*feeds))
    return landed_once(chosen) if once else chosen


def fetch_order(*cols: str) -> Column:
    """Sort key ``(fetched_at, response_id, ...)``: later fetches compare greater."""
    return F.struct(F.col("fetched_at"), F.col("response_id"), *[F.col(c) for c in cols])


def latest_per(df: DataFrame, keys: Iterable[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` per ``keys``, all columns kept.

    Planned as a hash aggregate of ``max(struct(order, row))`` rather than a
    window, so each task first keeps its own best row per key (map-side
    combine): a key that holds a large share of the rows never lands whole in
    one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(order.alias("_o"), *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in others]) \
        .select(*df.columns)


def latest_responses(responses: DataFrame) -> DataFrame:
    """The most recent landed response of each request, failed or not.

    Latest means greatest ``fetched_at``, ties broken by greatest ``response_id``.
    Copies landed twice are equal rows, so the maximum already keeps one.
    """
    return latest_per(responses, ["request_id"], fetch_order()) \
        .select(*schemas.RESPONSES.fieldNames())
