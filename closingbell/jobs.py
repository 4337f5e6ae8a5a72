"""Runnable jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``exchanges.parquet``, ``bars.parquet``, ...). Jobs that load
data write the new table version under the session's table root (see
``closingbell.sources.tables.table_root``) and return it read back. Lookups and
loads that need a parameter take it as a keyword with a default, so the same
functions serve the command line (``python -m closingbell``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import bars as ob
from closingbell.operators import catalog as oc
from closingbell.operators import counts as ocn
from closingbell.operators import feeds as of
from closingbell.operators import prices as op
from closingbell.operators import responses as orr
from closingbell.operators import symbols as osy
from closingbell.operators import versions as ov
from closingbell.plans import backfill_runs, fetching, loads, nightly, requests
from closingbell.plans import backfill as pb
from closingbell.plans.calls import run_load_calls as carry_out_calls
from closingbell.plans.catalog_calls import run_catalog_calls as carry_out_catalog_calls
from closingbell.plans.landed import load_landed_prices as apply_landed_prices
from closingbell.sources import responses as sr
from closingbell.sources.fetch import fetch_payloads, land
from closingbell.sources.replay import vendor_from
from closingbell.sources.tables import is_folder, new_version_path, read_table, save_new_version, stage, table_path
from closingbell.streaming import jobs as sj
from closingbell.streaming.jobs import read_stream


_log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---- catalog reads -----------------------------------------------------------

def exchange_list(spark, tables_dir):
    """The whole exchange catalog."""
    return oc.exchange_list(_t(spark, tables_dir, "exchanges"))


def exchange_tracked(spark, tables_dir):
    """Tracked exchanges: the set 'ALL' means in price loads."""
    return oc.exchange_tracked(_t(spark, tables_dir, "exchanges"))


def exchange_info(spark, tables_dir, exchange: str = "US"):
    """One exchange by exact code."""
    return oc.exchange_info(_t(spark, tables_dir, "exchanges"), exchange)


def ticker_list(spark, tables_dir, exchange: str = "US"):
    """An exchange's eligible tickers."""
    return oc.ticker_list(_t(spark, tables_dir, "tickers"), exchange)


def ticker_info(spark, tables_dir, exchange: str = "US", symbol: str = "AAAAA"):
    """One ticker by exact exchange and symbol."""
    return oc.ticker_info(_t(spark, tables_dir, "tickers"), exchange, symbol)


def ticker_tracked(spark, tables_dir):
    """Every tracked ticker."""
    return oc.ticker_tracked(_t(spark, tables_dir, "tickers"))


def ticker_count(spark, tables_dir):
    """Eligible tickers per exchange, ordered by exchange."""
    return oc.ticker_count(_t(spark, tables_dir, "tickers"))


def ticker_type_counts(spark, tables_dir):
    """Tickers per exchange and exact type text."""
    return oc.ticker_type_counts(_t(spark, tables_dir, "tickers"))


def orphan_tickers(spark, tables_dir):
    """Tickers whose exchange is missing from the exchange catalog."""
    return oc.orphan_tickers(_t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "exchanges"))


def apply_exchange_actions(spark, tables_dir):
    """Replay exchange commands onto the exchange catalog and save the result."""
    new = oc.apply_exchange_actions(_t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "catalog_actions"))
    return save_new_version(new, "exchanges")


def apply_ticker_actions(spark, tables_dir):
    """Replay ticker commands onto the ticker catalog and save the result."""
    new = oc.apply_ticker_actions(_t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "catalog_actions"))
    return save_new_version(new, "tickers")


def exchange_command(spark, tables_dir, route: str = "exchange/track", exchange: str = "US"):
    """Track, untrack or delete one exchange, save the catalog and return the exchange's row."""
    new = save_new_version(oc.command(_t(spark, tables_dir, "exchanges"), route, exchange=exchange), "exchanges")
    return new.where(F.col("exchange") == F.lit(exchange))


def ticker_command(spark, tables_dir, route: str = "ticker/track", exchange: str = "US", symbol: str = "AAAAA"):
    """Track, untrack or delete one ticker, save the catalog and return the ticker's row."""
    new = save_new_version(oc.command(_t(spark, tables_dir, "tickers"), route, exchange=exchange, symbol=symbol), "tickers")
    return new.where((F.col("exchange") == F.lit(exchange)) & (F.col("symbol") == F.lit(symbol)))


# ---- bars reports --------------------------------------------------------------

def bars_count(spark, tables_dir):
    """Distinct symbols and bars per exchange, over all frequencies."""
    return ob.bars_count(_t(spark, tables_dir, "bars"))


def bars_count_approx(spark, tables_dir):
    """Per exchange: estimated distinct symbols (HyperLogLog) and exact bar count."""
    return ob.bars_count_approx(_t(spark, tables_dir, "bars"))


def bars_count_by_load(spark, tables_dir):
    """Symbols (estimated) and bars of an exchange after each of its landed bulk days."""
    bars = _t(spark, tables_dir, "bars")
    counts = stage(ocn.count_slices(bars), "bar_counts")
    return ocn.counts_by_load(counts, bars, _t(spark, tables_dir, "responses"))


def bars_size_by_year(spark, tables_dir):
    """Rows and distinct symbols per exchange, frequency and year."""
    return ob.bars_size_by_year(_t(spark, tables_dir, "bars"))


def exchange_day_counts(spark, tables_dir):
    """Daily bars and bars without a close per exchange and trading date."""
    return ob.exchange_day_counts(_t(spark, tables_dir, "bars"))


def latest_bars(spark, tables_dir):
    """Each symbol's most recent daily bar."""
    return ob.latest_bars(_t(spark, tables_dir, "bars"))


def missing_days(spark, tables_dir):
    """Per symbol, the exchange trading days inside its daily range with no bar."""
    return ob.missing_days(_t(spark, tables_dir, "bars"))


def prevclose_audit(spark, tables_dir):
    """Daily bars whose prevclose differs from the previous daily bar's close."""
    return ob.prevclose_audit(_t(spark, tables_dir, "bars"))


def symbol_case_conflicts(spark, tables_dir):
    """Symbols stored under more than one letter case on one exchange."""
    return ob.symbol_case_conflicts(_t(spark, tables_dir, "bars"))


def uncatalogued_symbols(spark, tables_dir):
    """Symbols with bars but no ticker row."""
    return ob.uncatalogued_symbols(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "tickers"))


def catalog_coverage(spark, tables_dir):
    """Per exchange: catalog status, eligible and covered tickers, bar rows and span."""
    return ob.catalog_coverage(
        _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "bars")
    )


def stale_tracked_symbols(spark, tables_dir):
    """Eligible tickers of tracked exchanges whose daily bars stop early or are missing."""
    return ob.stale_tracked_symbols(
        _t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "bars")
    )


def repair_prevclose(spark, tables_dir):
    """Rewrite every previous close from the bar before it; returns the new bars."""
    return save_new_version(ob.repair_prevclose(_t(spark, tables_dir, "bars")), "bars")


def merge_symbol_cases(spark, tables_dir):
    """Join series stored under several letter cases of one symbol; returns the new bars."""
    return save_new_version(osy.merge_symbol_cases(_t(spark, tables_dir, "bars"), stage), "bars")


def symbol_risk(spark, tables_dir):
    """Each symbol's volatility, beta against its exchange's market and deepest fall."""
    return osy.symbol_risk(_t(spark, tables_dir, "bars"), stage)


def bars_as_known(spark, tables_dir):
    """Every version of each bar with the time span in which it was the current one."""
    versions = stage(ov.delivered_versions(_t(spark, tables_dir, "responses")), "bar_versions")
    return ov.bars_as_known(_t(spark, tables_dir, "bars"), versions)


def resample_bars(spark, tables_dir):
    """Weekly and monthly bars built from the stored daily bars."""
    return ob.resample_bars(_t(spark, tables_dir, "bars"))


def split_adjusted_closes(spark, tables_dir):
    """Closes adjusted by the stored splits, beside the vendor's adjusted closes."""
    return ob.split_adjusted_closes(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "splits"))


def prev_day_snapshot(spark, tables_dir, exchange: str = "US", before: str = "2024-07-01"):
    """All daily bars of ``exchange`` on its last trading date before ``before``."""
    return ob.prev_day_snapshot(_t(spark, tables_dir, "bars"), exchange, before)


def prev_trade_dates(spark, tables_dir):
    """Previous stored trading date for every (exchange, day) asked for by bulk responses."""
    asked = _t(spark, tables_dir, "responses").where(F.col("feed") == "bulk").select(
        F.upper("exchange").alias("exchange"), "request_date"
    )
    return ob.prev_trade_dates(_t(spark, tables_dir, "bars"), asked)


# ---- landed responses ------------------------------------------------------------

def latest_responses(spark, tables_dir):
    """The most recent landed response of each request."""
    return sr.latest_responses(_t(spark, tables_dir, "responses"))


def validate_responses(spark, tables_dir):
    """Each landed response classified as usable or failed, with the reason."""
    return orr.validate_responses(_t(spark, tables_dir, "responses"))


def retry_requests(spark, tables_dir):
    """Requests whose latest landed response failed, to fetch again."""
    return orr.retry_requests(_t(spark, tables_dir, "responses"))


def response_summary(spark, tables_dir):
    """Record count and date span of every usable response."""
    return orr.response_summary(_t(spark, tables_dir, "responses"))


def bulk_day_coverage(spark, tables_dir):
    """Per exchange and requested day: responses landed and whether the latest is usable."""
    return orr.bulk_day_coverage(_t(spark, tables_dir, "responses"))


def bulk_corrections(spark, tables_dir):
    """Bulk bars that re-deliveries of the same day changed, first and last close."""
    return orr.bulk_corrections(_t(spark, tables_dir, "responses"))


def ticker_feed_mismatches(spark, tables_dir):
    """Ticker records whose own exchange differs from the one requested."""
    return orr.ticker_feed_mismatches(_t(spark, tables_dir, "responses"))


def history_prevclose(spark, tables_dir):
    """Each usable history record with the close of the record before it."""
    return orr.history_prevclose(_t(spark, tables_dir, "responses"))


def parse_exchange_feed(spark, tables_dir):
    """Staging rows from usable exchange-list responses."""
    return of.parse_exchange_feed(_t(spark, tables_dir, "responses"))


def parse_ticker_feed(spark, tables_dir):
    """Staging rows from usable ticker-list responses."""
    return of.parse_ticker_feed(_t(spark, tables_dir, "responses"))


def parse_history_feed(spark, tables_dir):
    """Staging bars from usable price-history responses."""
    return of.parse_history_feed(_t(spark, tables_dir, "responses"))


def parse_bulk_feed(spark, tables_dir):
    """Staging daily bars from usable bulk day responses."""
    return of.parse_bulk_feed(_t(spark, tables_dir, "responses"))


def parse_split_feed(spark, tables_dir):
    """Staging split rows from usable split-list responses."""
    return of.parse_split_feed(_t(spark, tables_dir, "responses"))


def history_load_failures(spark, tables_dir):
    """History and splits requests a history load could not store (failed or skipped)."""
    return op.history_load_failures(_t(spark, tables_dir, "responses"))


# ---- work lists --------------------------------------------------------------------

def history_requests(spark, tables_dir):
    """History load calls expanded into one request per eligible ticker."""
    return requests.history_requests(
        _t(spark, tables_dir, "load_calls"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "tickers")
    )


def bulk_requests(spark, tables_dir):
    """Bulk load calls expanded into one request per exchange and business date.

    Calls without an exchange give no requests; all of them are written as rows to a
    table of argument errors, whose path the log names.
    """
    calls = _t(spark, tables_dir, "load_calls")
    path = new_version_path(spark, "bulk_argument_errors")
    requests.bulk_argument_errors(calls).write.parquet(path)
    errors = spark.read.parquet(path).count()
    if errors:
        _log.warning("%d bulk calls without an exchange (argument errors), listed in %s", errors, path)
    return requests.bulk_requests(calls, _t(spark, tables_dir, "exchanges"))


# ---- loads ---------------------------------------------------------------------------

def load_exchanges(spark, tables_dir):
    """Refresh the exchange catalog from landed exchange lists; returns the new catalog."""
    return loads.load_exchanges(_t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "responses"))


def load_tickers(spark, tables_dir):
    """Refresh the ticker catalog from landed ticker lists; returns the new catalog."""
    return loads.load_tickers(_t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "responses"))


def load_tickers_exchange(spark, tables_dir, exchange: str = "US"):
    """Refresh the tickers of one exchange; returns its eligible tickers."""
    return loads.load_tickers_exchange(_t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "responses"), exchange)


def load_tickers_tracked(spark, tables_dir):
    """Refresh tickers of tracked exchanges, all or nothing; returns the new catalog."""
    return loads.load_tickers_tracked(
        _t(spark, tables_dir, "tickers"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "responses")
    )


def load_splits(spark, tables_dir):
    """Store every usable landed split list; returns the new splits table."""
    return loads.load_splits(_t(spark, tables_dir, "splits"), _t(spark, tables_dir, "responses"))


def _load_history(spark, tables_dir, responses):
    """Load the histories in ``responses``; returns the new bars.

    Failed and skipped requests are written as rows to a table beside the new
    bars, whose path the log names.
    """
    new_bars, _, failures = loads.load_history(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "splits"), responses)
    path = new_version_path(spark, "history_failures")
    failures.write.parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        _log.warning("%d history and splits requests failed or were skipped, listed in %s", n, path)
    return new_bars


def load_history(spark, tables_dir):
    """All landed histories into bars (splits stored first); returns the new bars."""
    return _load_history(spark, tables_dir, _t(spark, tables_dir, "responses"))


def load_history_symbol(spark, tables_dir, exchange: str = "us", symbol: str = "aaaaa"):
    """One symbol's landed history and splits; returns that symbol's rows of the new bars."""
    chosen = loads.history_responses_for_symbol(_t(spark, tables_dir, "responses"), exchange, symbol)
    return _load_history(spark, tables_dir, chosen).where(
        (F.col("exchange") == F.lit(exchange.upper())) & (F.col("symbol") == F.lit(symbol.upper()))
    )


def load_history_exchange(spark, tables_dir, exchange: str = "ALL"):
    """Landed histories of every eligible ticker of one exchange (or 'ALL'); returns new bars."""
    chosen = loads.history_responses_for_exchange(
        _t(spark, tables_dir, "responses"), _t(spark, tables_dir, "exchanges"),
        _t(spark, tables_dir, "tickers"), exchange,
    )
    return _load_history(spark, tables_dir, chosen)


def _report(rows: DataFrame, name: str, what: str) -> None:
    """Write rows that a job returns beside its result, and log how many there are and where."""
    path = new_version_path(rows.sparkSession, name)
    rows.write.parquet(path)
    n = rows.sparkSession.read.parquet(path).count()
    if n:
        _log.warning("%d %s, listed in %s", n, what, path)


def load_landed_prices(spark, tables_dir):
    """All landed histories and bulk days in the order they were fetched; returns the new bars.

    Failed and skipped responses are written as rows to a table whose path the log names.
    """
    loaded = apply_landed_prices(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "splits"), _t(spark, tables_dir, "responses"))
    _report(loaded.not_stored, "landed_failures", "responses failed or were skipped")
    return loaded.bars


def load_bulk(spark, tables_dir, exchange: str = "ALL", start: str | None = None, end: str | None = None):
    """Backfill daily bars of whole exchanges from landed bulk responses; returns new bars."""
    return loads.load_bulk(
        _t(spark, tables_dir, "bars"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "responses"),
        exchange, start, end,
    )


def bulk_prevclose(spark, tables_dir, exchange: str = "ALL", start: str | None = None, end: str | None = None):
    """Incoming bulk bars with their previous close (the load's staging rows)."""
    bars = _t(spark, tables_dir, "bars")
    selected = loads.select_bulk(_t(spark, tables_dir, "responses"), _t(spark, tables_dir, "exchanges"),
                                 exchange, start, end)
    loads.check_bulk_selection(selected)
    return loads.bulk_prevclose(bars, selected).select(*schemas.BARS.fieldNames())


def bulk_day_by_day(spark, tables_dir, exchange: str = "ALL", start: str | None = None,
                    end: str | None = None, run_dir: str | None = None):
    """The bulk backfill one committed day at a time (resumable with ``run_dir``)."""
    return pb.BulkBackfill(spark, run_dir).run(
        _t(spark, tables_dir, "bars"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "responses"),
        exchange, start, end,
    )


def load_backfills(spark, tables_dir, run_dir: str | None = None):
    """All landed backfill runs, day by day; returns the new bars (resumable with ``run_dir``).

    Runs that ended early are written as rows to a table whose path the log names.
    """
    new_bars, ended = pb.load_backfills(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "backfill_responses"), run_dir)
    _report(ended, "ended_backfills", "backfill runs ended early")
    return new_bars


def bulk_load_report(spark, tables_dir):
    """What each landed backfill run committed, where it stopped and which previous closes were stale."""
    return backfill_runs.bulk_load_report(_t(spark, tables_dir, "backfill_responses"), _t(spark, tables_dir, "bars"))


# ---- streams: with ``out_dir`` a stopped stream goes on where it was ------------------------

def _stream_source(spark, tables_dir, name):
    """The table as a stream of files, whether it is a folder of part files or a single file."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return read_stream(spark, path, name)
    return read_stream(spark, tables_dir, name, f"{name}.parquet")


def stream_response_validation(spark, tables_dir, out_dir: str | None = None):
    """Validate landed responses as a stream; returns every response classified."""
    return sj.stream_response_validation(spark, _stream_source(spark, tables_dir, "responses"), out_dir)


def stream_ticker_actions(spark, tables_dir, out_dir: str | None = None):
    """Apply ticker commands as a stream; returns the current ticker catalog."""
    return sj.stream_ticker_actions(spark, _t(spark, tables_dir, "tickers"),
                                    _stream_source(spark, tables_dir, "catalog_actions"), out_dir)


def stream_bulk_load(spark, tables_dir, out_dir: str | None = None):
    """Apply bulk responses to bars as a stream; returns the bars after the stream."""
    return sj.stream_bulk_load(spark, _t(spark, tables_dir, "bars"), _stream_source(spark, tables_dir, "responses"), out_dir)


def stream_history_load(spark, tables_dir, out_dir: str | None = None):
    """Apply landed histories and splits as a stream; returns the bars after the stream."""
    return sj.stream_history_load(spark, _t(spark, tables_dir, "bars"), _stream_source(spark, tables_dir, "responses"), out_dir)


# ---- fetching, nightly run, definitions ------------------------------------------------

VENDOR_ROOT_CONF = "spark.closingbell.vendorRoot"


def fetch_responses(spark, tables_dir):
    """Plan every request the logged load calls ask for and fetch each one in parallel.

    The vendor's API root comes from ``spark.closingbell.vendorRoot``; without it
    the addresses stay relative and every request lands as a failed fetch, so
    no network is touched.
    """
    root = spark.conf.get(VENDOR_ROOT_CONF, "") or ""
    planned = requests.planned_requests(
        _t(spark, tables_dir, "load_calls"), _t(spark, tables_dir, "exchanges"), _t(spark, tables_dir, "tickers"),
        root,
    )
    return land(fetch_payloads(planned), new_version_path(spark, "responses"))


def _vendor(spark, tables_dir):
    """The vendor if its API root is set, else a stand-in that repeats the landed responses."""
    root = spark.conf.get(VENDOR_ROOT_CONF, "") or ""
    return root, fetch_payloads if root else vendor_from(_t(spark, tables_dir, "responses"))


def resume_price_fetches(spark, tables_dir, landing: str | None = None, per_second: float = 10):
    """The requests of the logged price calls that have no usable answer yet.

    If the vendor's API root is set they are fetched, at ``per_second`` requests a second, and land in
    ``landing``; those that stay open are returned. Repeat with the same ``landing`` to go on after a stop.
    """
    tables = [_t(spark, tables_dir, n) for n in ("load_calls", "exchanges", "tickers", "responses")]
    root = spark.conf.get(VENDOR_ROOT_CONF, "") or ""
    if not root:
        return fetching.open_requests(*tables)
    return fetching.resume_price_fetches(*tables, lambda r: fetch_payloads(r, per_second=per_second),
                                         landing or new_version_path(spark, "responses"), root)


def run_load_calls(spark, tables_dir):
    """Plan, fetch, land and load every logged price call; returns the outcome of each request.

    The new bars and splits tables are written under the table root.
    """
    root, fetch = _vendor(spark, tables_dir)
    names = ("load_calls", "exchanges", "tickers", "bars", "splits")
    return carry_out_calls(*(_t(spark, tables_dir, n) for n in names), fetch, root).outcomes


def run_catalog_calls(spark, tables_dir):
    """Carry out logged catalog loads and user commands in the order they were given; returns the new tickers.

    The new exchanges are written as well, and failed calls to a table whose path the log names.
    """
    root, fetch = _vendor(spark, tables_dir)
    names = ("load_calls", "catalog_actions", "exchanges", "tickers")
    done = carry_out_catalog_calls(*(_t(spark, tables_dir, n) for n in names), fetch, root)
    _report(done.failed, "failed_catalog_calls", "answers failed catalog calls")
    return done.tickers


def nightly_refresh(spark, tables_dir):
    """Refresh exchanges, tickers of tracked exchanges and the latest bulk day, fetched anew if the vendor's API root is set."""
    root = spark.conf.get(VENDOR_ROOT_CONF, "") or ""
    return nightly.nightly_refresh(spark, *(_t(spark, tables_dir, n) for n in ("exchanges", "tickers", "bars", "responses")),
                                   fetcher=fetch_payloads if root else None, vendor_root=root)


def prevclose_definitions_diff(spark, tables_dir):
    """Bars delivered by both feeds with the history and the bulk previous close side by side."""
    return op.prevclose_definitions_diff(_t(spark, tables_dir, "bars"), _t(spark, tables_dir, "responses"))
