"""Structured Streaming versions of the catalog, validation and price loads.

Each stream reads landed Parquet files from a folder, processes micro-batches
with ``foreachBatch``, and keeps its progress in a checkpoint folder, so a
restarted stream resumes after the last committed batch and never applies a
row twice. Every batch's output is written to a folder named after its batch
id with overwrite, so replaying a batch after a crash rewrites the same files
instead of adding copies. ``current`` readers fold the per-batch outputs into
the state the stream has reached.

Runs here use ``availableNow`` triggers: process everything landed, then stop.
A long-running deployment uses a processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from closingbell import schemas
from closingbell.operators import catalog, prices
from closingbell.operators.responses import with_reason
from closingbell.operators.landed import landed_records, let_in, price_versions, response_heads, split_rows
from closingbell.operators.timeline import with_previous_closes
from closingbell.sources.commits import CommitLog
from closingbell.sources.responses import fetch_order, latest_per
from closingbell.sources.tables import new_version_path, stage


def read_stream(spark: SparkSession, folder: str, name: str, file_glob: str | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` landing in ``folder``.

    ``file_glob`` restricts which file names count (default: any file).
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _run(stream: DataFrame, out_dir: str, handler: Callable[[DataFrame, int], None],
         output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _batch_path(out_dir: str, part: str, batch_id: int) -> str:
    return f"{out_dir}/{part}/batch={batch_id:012d}"


def _read_batches(spark: SparkSession, out_dir: str, part: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}/{part}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# ---- response validation ---------------------------------------------------------

def stream_response_validation(spark: SparkSession, source: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Classify landed responses as they arrive; usable and failed ones land apart.

    A response landed twice is validated twice with the same result; readers
    keep one row per ``response_id``.
    """
    out_dir = out_dir or new_version_path(spark, "response_validation")
    cols = ["response_id", "request_id", "feed", "ok", "reason", "n_records"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = with_reason(batch.dropDuplicates(["response_id"])).select(*cols).cache()
        v.where(F.col("ok")).write.mode("overwrite").parquet(_batch_path(out_dir, "usable", batch_id))
        v.where(~F.col("ok")).write.mode("overwrite").parquet(_batch_path(out_dir, "quarantine", batch_id))
        v.unpersist()

    _run(source, out_dir, handle)
    return validated_responses(spark, out_dir)


def validated_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every response classified so far by a validation stream writing to ``out_dir``."""
    parts = [p for p in (_read_batches(spark, out_dir, "usable"), _read_batches(spark, out_dir, "quarantine")) if p]
    if not parts:
        return spark.createDataFrame([], "response_id bigint, request_id string, feed string, ok boolean, "
                                         "reason string, n_records int")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.drop("batch").dropDuplicates(["response_id"])


# ---- ticker commands ----------------------------------------------------------------

def stream_ticker_actions(spark: SparkSession, tickers: DataFrame, source: DataFrame,
                          out_dir: str | None = None) -> DataFrame:
    """Keep the ticker catalog current as commands arrive, in any arrival order.

    A streaming aggregate keeps, per key, the last command by (issued_at,
    action_id) and whether any delete was issued; its state store makes a
    late command that was issued earlier fall into place. Each batch writes the
    updated summaries of the keys it touched.
    """
    out_dir = out_dir or new_version_path(spark, "ticker_actions")
    acts = catalog.ticker_action_rows(source)
    summary = catalog.action_summary(acts, schemas.TICKER_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(out_dir, "summary", batch_id))

    _run(summary, out_dir, handle, output_mode="update")
    return current_tickers(spark, tickers, out_dir)


def current_tickers(spark: SparkSession, tickers: DataFrame, out_dir: str) -> DataFrame:
    """The ticker catalog with every command summarised so far applied."""
    written = _read_batches(spark, out_dir, "summary")
    if written is None:
        return tickers.select(*schemas.TICKERS.fieldNames())
    latest = latest_per(written, schemas.TICKER_KEY, F.col("batch")).drop("batch")
    return catalog.apply_action_summary(tickers, latest, schemas.TICKER_KEY, schemas.TICKERS.fieldNames())


# ---- bulk days ----------------------------------------------------------------------

class BulkStream:
    """The bars table under a stream of bulk responses, as if they were applied one by one in fetch order.

    Responses may arrive late or twice. Three logs under ``out_dir`` keep what was applied: the answers,
    their records as versions, and the bars these gave. A batch prices its exchanges again from its
    first fetch on, since every later load may have seen other closes; in the usual case, in which
    nothing later has been applied, that is the batch alone.
    """

    def __init__(self, spark: SparkSession, bars: DataFrame, out_dir: str):
        place = StructType.fromDDL("_vis struct<fetched_at: timestamp, response_id: bigint>, "
                                   "_order struct<fetched_at: timestamp, response_id: bigint, pos: int>")
        order = StructType([place["_order"]])
        days = StructType([StructField("request_date", DateType())])
        self.bars = bars
        self.answers = CommitLog(spark, f"{out_dir}/answers", "response_id long, request_id string, exchange string, request_date date, reason string")
        self.versions = CommitLog(spark, f"{out_dir}/versions", StructType(schemas.BARS.fields + days.fields + place.fields), ("exchange", "tradedate"))
        self.priced = CommitLog(spark, f"{out_dir}/bars", StructType(schemas.BARS.fields + order.fields), ("exchange", "tradedate"))

    def apply(self, batch: DataFrame, number: int) -> None:
        """Apply one batch; doing so again after a stop changes nothing."""
        if number in self.answers:
            return
        known = self.answers.rows().select("response_id")
        landed = stage(landed_records(batch), "stream_records").join(known, "response_id", "left_anti")
        self.versions.add(number, price_versions(landed, fetch_order(), fetch_order("pos")))
        versions = self.versions.rows()
        since = versions.where(F.col("step") == number).groupBy("exchange").agg(F.min("_vis").alias("_since"))
        versions = versions.join(since, "exchange")
        winners = latest_per(versions.where("_vis >= _since"), schemas.BAR_KEY, F.col("_order")).drop("step", "_since")
        self.priced.add(number, with_previous_closes(self.bars, versions, winners, schemas.BAR_KEY))
        self.answers.add(number, response_heads(landed))

    def skipped(self) -> DataFrame:
        """The unusable responses, which changed nothing."""
        return self.answers.rows().where("reason is not null").drop("step")

    def current(self) -> DataFrame:
        """The bars table with everything applied so far."""
        last = latest_per(self.priced.rows(), schemas.BAR_KEY, F.struct("_order", "step"))
        return prices.bars_upsert(self.bars, last.select(*schemas.BARS.fieldNames()))


def stream_bulk_load(spark: SparkSession, bars: DataFrame, source: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply bulk responses to bars as they land; however they are dealt into batches, the end is the same.

    Each is priced against the table as the responses fetched before it leave it. With ``out_dir`` a
    stopped stream goes on where it was.
    """
    out_dir = out_dir or new_version_path(spark, "bulk_stream")
    state = BulkStream(spark, bars, out_dir)
    _run(source.where(F.col("feed") == "bulk"), out_dir, state.apply)
    return state.current()


# ---- history --------------------------------------------------------------------------

class HistoryStream:
    """The price histories and split lists that a stream has seen, as a log of their decoded records.

    A split list that lands late can let in or hold back histories of earlier batches, so what counts is
    decided when the tables are read. A batch only adds its own records and reads nothing of the past.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        schema = landed_records(spark.createDataFrame([], schemas.RESPONSES)).schema
        self.records = CommitLog(spark, f"{out_dir}/records", schema, ("exchange", "symbol"))

    def apply(self, batch: DataFrame, number: int) -> None:
        """Store one batch; doing so again after a stop changes nothing."""
        self.records.add(number, landed_records(batch))

    def bars(self, stored: DataFrame) -> DataFrame:
        """``stored`` bars with every history that its splits let in applied in fetch order."""
        records = self.records.rows().drop("step")
        versions = price_versions(let_in(records.where("feed = 'history'"), response_heads(records)), fetch_order(), fetch_order("pos"))
        incoming = latest_per(versions, schemas.BAR_KEY, F.col("_order")).select(*schemas.BARS.fieldNames())
        return prices.bars_upsert(stored, stage(incoming, "stream_bars"))

    def splits(self, stored: DataFrame) -> DataFrame:
        """``stored`` splits with every usable split list applied in fetch order."""
        return prices.splits_upsert(stored, split_rows(self.records.rows(), fetch_order("pos")))


def stream_history_load(spark: SparkSession, bars: DataFrame, source: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply landed histories and splits as they arrive, in any order; the end state equals the batch load.

    With ``out_dir`` a stopped stream goes on where it was, and ``HistoryStream`` gives the splits table.
    """
    out_dir = out_dir or new_version_path(spark, "history_stream")
    state = HistoryStream(spark, out_dir)
    _run(source.where(F.col("feed").isin("history", "splits")), out_dir, state.apply)
    return state.bars(bars)
