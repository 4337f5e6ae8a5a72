"""Streams end where the batch jobs end, and a restarted stream applies nothing twice."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from closingbell import jobs, schemas
from closingbell.sources.tables import read_table
from closingbell.streaming import jobs as sj

from . import models
from .helpers import rows, spark_rows


def _cols(df, like):
    return df.select(*like.columns)


def test_validation_stream_equals_batch(spark, sf001):
    streamed = jobs.stream_response_validation(spark, sf001)
    batch = jobs.validate_responses(spark, sf001)
    assert spark_rows(_cols(streamed, batch)) == spark_rows(batch)


def test_ticker_command_stream_equals_replay(spark, sf001):
    streamed = jobs.stream_ticker_actions(spark, sf001)
    batch = jobs.apply_ticker_actions(spark, sf001)
    assert spark_rows(_cols(streamed, batch)) == spark_rows(batch)


def test_history_stream_equals_batch_load(spark, sf001):
    streamed = jobs.stream_history_load(spark, sf001)
    batch = jobs.load_history(spark, sf001)
    assert spark_rows(_cols(streamed, batch)) == spark_rows(batch)


def test_bulk_stream_matches_one_at_a_time_model(spark, sf001):
    expected = models.stream_bulk(models.read(sf001, "bars"), models.read(sf001, "responses"))
    got = jobs.stream_bulk_load(spark, sf001)
    cols = ["exchange", "symbol", "tradedate", "freq", "openpx", "closepx", "high", "low", "prevclose",
            "tottrdqty", "adjclosepx"]
    assert spark_rows(got.select(*cols)) == rows([tuple(r[c] for c in cols) for r in expected.values()])


def test_restarted_stream_resumes_without_repeats(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out_dir = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    responses = read_table(spark, sf001, "responses").where("feed = 'history' or feed = 'splits'")
    first = responses.where("fetched_at < timestamp'2024-09-01'")
    second = responses.where("fetched_at >= timestamp'2024-09-01'")
    first.write.parquet(os.path.join(landing, "part1"))
    bars = read_table(spark, sf001, "bars")

    def run():
        return sj.stream_history_load(spark, bars, sj.read_stream(spark, landing + "/*", "responses"), out_dir)

    run()
    second.write.parquet(os.path.join(landing, "part2"))
    resumed = run()
    again = run()
    batch = jobs.load_history(spark, sf001)
    assert spark_rows(_cols(resumed, batch)) == spark_rows(batch) == spark_rows(_cols(again, batch))


def test_history_stream_does_not_depend_on_its_batches(spark, sf001):
    """Split lists that land after their histories, and copies that land again, give the batch load's tables."""
    responses, bars, splits = (read_table(spark, sf001, n) for n in ("responses", "bars", "splits"))
    wanted = responses.where("feed in ('history', 'splits')")
    ids = sorted({r.response_id for r in wanted.select("response_id").collect()})
    out_dir = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    random.Random(5).shuffle(ids)
    for number, part in enumerate([ids[::2], ids[1::2], ids[:9]]):
        state = sj.HistoryStream(spark, out_dir)  # as after a restart
        for _ in range(2):
            state.apply(wanted.where(F.col("response_id").isin(part)), number)
    assert spark_rows(state.bars(bars)) == spark_rows(jobs.load_history(spark, sf001))
    assert spark_rows(state.splits(splits)) == spark_rows(jobs.load_splits(spark, sf001))


def test_bulk_stream_does_not_depend_on_its_batches(spark, sf001):
    """Late responses, corrections and copies that land again give the table that fetch order gives."""
    responses = read_table(spark, sf001, "responses").where("feed = 'bulk'").toPandas()
    bars = read_table(spark, sf001, "bars").where("exchange in ('US', 'CDX')")
    responses = responses[responses["exchange"].str.upper().isin(["US", "CDX"])]
    want = models.stream_bulk(bars.toPandas(), responses)
    for seed in (1, 2):
        shuffled = responses.sample(frac=1, random_state=seed)
        parts = [shuffled[i::3] for i in range(3)] + [shuffled[:10]]
        out_dir = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
        for number, part in enumerate(parts):
            state = sj.BulkStream(spark, bars, out_dir)  # as after a restart
            batch = read_table(spark, sf001, "responses").where(F.col("response_id").isin(part["response_id"].tolist()))
            state.apply(batch, number)
            state.apply(batch, number)
        assert spark_rows(state.current()) == rows([tuple(r[c] for c in schemas.BARS.fieldNames()) for r in want.values()])
