"""Merging bars into the stored table: what is replaced, and how often the plan reads its inputs."""

from __future__ import annotations

import pytest

from closingbell.operators import prices
from closingbell.operators.merge import BROADCAST_ROWS_CONF
from closingbell.sources.tables import save_new_version, stage

from .builders import bars_df, d, empty
from .helpers import spark_rows


def _bars(spark, rows):
    """Made-up bars whose key parts may be missing."""
    dated = bars_df(spark, [(x, s, day or "2024-01-01", f, close) for x, s, day, f, close in rows]).collect()
    return spark.createDataFrame([(r[0], r[1], day and d(day), *r[3:]) for r, (_, _, day, _, _) in zip(dated, rows)], prices.schemas.BARS)


STORED = [
    ("XA", "AAA", "2024-01-04", "D", 1.0), ("XA", "AAA", "2024-01-05", "D", 2.0), ("XA", "AAA", "2023-01-05", "D", 3.0),
    ("XA", "AAA", "2024-01-04", "W", 4.0), ("XB", "AAA", "2024-01-04", "D", 5.0), ("XB", "AAA", "2024-01-04", "D", 5.5),
    ("XA", None, "2024-01-04", "D", 6.0), (None, "AAA", "2024-01-04", "D", 7.0), ("XA", "AAA", None, "D", 8.0), ("XA", "AAA", "2024-01-04", None, 9.0),
]
INCOMING = [(*row[:4], row[4] * 10) for row in STORED if row[:4] != ("XA", "AAA", "2024-01-05", "D") and row[4] != 5.5]


@pytest.mark.parametrize("broadcast_rows", ["2000000", "0"])
def test_merge_replaces_equal_keys_whatever_the_number_of_incoming_bars(spark, broadcast_rows):
    spark.conf.set(BROADCAST_ROWS_CONF, broadcast_rows)
    try:
        merged = spark_rows(prices.bars_upsert(_bars(spark, STORED), stage(_bars(spark, INCOMING), "test_bars")).select("closepx"))
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)
    # a missing symbol is replaced like any other; bars without an exchange, date or frequency stay beside the new ones
    assert sorted(c for c, in merged) == [2.0, 7.0, 8.0, 9.0, 10.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0, 90.0]


def test_merge_and_write_read_stored_bars_once(spark):
    stored, incoming = stage(_bars(spark, STORED), "test_stored"), stage(_bars(spark, INCOMING), "test_bars")
    merged = prices.bars_upsert(stored, incoming)
    assert merged._jdf.queryExecution().executedPlan().toString().count("_staging/test_stored") == 1

    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        runs.add(1)
        yield from batches

    one_task = merged.coalesce(1).mapInPandas(counted, merged.schema)
    assert spark_rows(save_new_version(one_task, "bars").select("closepx")) == spark_rows(merged.select("closepx"))
    assert runs.value == 1
