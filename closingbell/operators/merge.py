"""Keyed writes on Parquet tables, expressed as DataFrame merges.

Parquet has no ``MERGE``, ``UPDATE`` or ``DELETE``; each write here returns the
table's new state, which the caller saves as a new version.

* ``upsert``: incoming rows replace stored rows with the same key, every
  column included (an incoming null replaces a stored value); stored rows
  that no incoming row names stay as they are.
* ``delete``: removes the stored rows whose key is listed.

Keys compare null-safely, so a null key part matches only a null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.sources.responses import latest_per


def key_match(left: str, right: str, key: Sequence[str]) -> Column:
    """Null-safe equality of ``key`` between the frames aliased ``left`` and ``right``."""
    cond = None
    for k in key:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def last_per_key(incoming: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """The incoming row with the greatest ``order`` for each key (last wins)."""
    return latest_per(incoming, key, order)


# Row limit under which a side whose size was counted is broadcast.
BROADCAST_ROWS_CONF = "spark.closingbell.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame) -> bool:
    """Count ``df`` (meant for staged or small inputs) and say whether it is small enough to broadcast."""
    return df.count() <= broadcast_limit(df)


def upsert(target: DataFrame, incoming: DataFrame, key: Sequence[str], *, small_incoming: bool = False) -> DataFrame:
    """``target`` with every row of ``incoming`` (already one per key) inserted or replacing.

    With ``small_incoming`` (the caller counted it) the incoming keys are
    broadcast and the target is filtered where it is read, without a shuffle;
    otherwise the adaptive planner chooses between a broadcast and a shuffle
    join after measuring both sides.
    """
    cols = target.columns
    inc = incoming.select(*cols)
    keys = inc.select(*key)
    keys = (F.broadcast(keys) if small_incoming else keys).alias("_k")
    kept = target.alias("_t").join(keys, key_match("_t", "_k", key), "left_anti")
    return kept.select(*cols).unionByName(inc)


def delete(target: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """``target`` without the rows whose key appears in ``keys``."""
    k = keys.select(*key).alias("_k")
    return target.alias("_t").join(k, key_match("_t", "_k", key), "left_anti").select(*target.columns)
