"""Jobs that load quotes into price tables and audit the load."""

import logging
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import feed, ingest, quality, quote_files
from lockstep.session import run_concurrently
from lockstep.sources import tables
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize
from lockstep.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a load fails validation. The price table is left unchanged."""


class QuoteLoader:
    """Runs a full load of the downloaded quotes, optionally limited to those fetched on or before `fetched_by`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        settings: Settings,
        fetched_by: date | None = None,
    ):
        quotes = read_input(spark, source, "quotes", settings)
        self._quotes = (
            quotes.filter(F.col("fetched_at").cast("date") <= fetched_by)
            if fetched_by
            else quotes
        )
        self._assets = read_input(spark, source, "assets", settings)
        self._period = settings.as_of, settings.years
        self._anchor = settings.anchor

    @cached_property
    def summary(self) -> DataFrame:
        """Download summary for each configured asset."""
        return materialize(
            ingest.summarize_downloads(self._quotes, self._assets, *self._period)
        )

    @cached_property
    def prices(self) -> DataFrame:
        """Rows to write to the raw price table."""
        bars = ingest.scan_quotes(self._quotes, *self._period, tickers=self._assets)
        return ingest.ingest_prices(bars, self.summary).select(tables.PRICES.columns)

    def store(self, warehouse: Warehouse, validate_for_models: bool = False) -> None:
        """Overwrite the raw price table, report tickers without data, and write the load audit.

        Nothing is written if the load is empty. `validate_for_models` also requires unique (ticker, date) keys and
        a clean price for the anchor ticker, without which every model would be empty and every check would pass.
        """
        n_loadable, n_missing, has_anchor = self.summary.agg(
            F.count_if("loads"),
            F.count_if(~F.col("loads")),
            F.bool_or(F.col("is_clean") & (F.col("ticker") == self._anchor)),
        ).first()
        if not n_loadable:
            raise LoadError("no configured ticker has a usable quote")
        if validate_for_models and not has_anchor:
            raise LoadError(f"the load has no clean price of the anchor {self._anchor}")

        write_prices = partial(
            warehouse.replace,
            tables.PRICES,
            self.prices,
            _require_unique_key if validate_for_models else None,
        )
        write_missing = partial(
            warehouse.replace,
            tables.MISSING_TICKERS,
            ingest.find_missing_tickers(self.summary),
        )
        run_concurrently(warehouse.spark, [write_prices, write_missing])
        if n_missing:
            log.warning(
                "skipped %d configured tickers without data; see audit.missing_tickers",
                n_missing,
            )
        warehouse.replace(
            tables.LOAD_AUDIT, ingest.summarize_load(warehouse.read(tables.PRICES))
        )


def _require_unique_key(prices: DataFrame) -> None:
    if duplicate := quality.check_unique(prices, ["ticker", "date"]).first():
        raise LoadError(
            f"{duplicate.ticker} has {duplicate.n_rows} prices on {duplicate.date}"
        )


def ingest_prices(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the raw price table with the latest download of every configured asset.

    The job is idempotent. Assets without data are skipped and reported; if none has data, nothing is written.
    """
    warehouse = Warehouse.open(spark, settings).begin()
    QuoteLoader(spark, source, settings).store(warehouse)
    warehouse.commit(f"load as of {settings.as_of}")
    return warehouse.read(tables.PRICES)


def missing_tickers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List configured assets that have no loadable quotes, with the reason for each."""
    quotes, assets = (
        read_input(spark, source, name, settings) for name in ("quotes", "assets")
    )
    return ingest.find_missing_tickers(
        ingest.summarize_downloads(quotes, assets, settings.as_of, settings.years)
    )


def ingest_quote_files(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the file-sourced price table from the landed CSV files, and quarantine malformed lines."""
    lines = materialize(
        quote_files.parse_lines(read_input(spark, source, "quote_files", settings))
    )
    assets = read_input(spark, source, "assets", settings)
    if ingest.attach_asset_meta(lines.filter("reason IS NULL"), assets).isEmpty():
        raise LoadError("no configured ticker has a good line")
    warehouse = Warehouse.open(spark, settings)
    warehouse.replace(tables.REJECTED_LINES, quote_files.get_rejected_lines(lines))
    return warehouse.store(
        tables.FILE_PRICES, quote_files.extract_prices(lines, assets)
    )


def quote_file_rejects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine every malformed line of the landed CSV files, with its source location and rejection reason."""
    lines = quote_files.parse_lines(read_input(spark, source, "quote_files", settings))
    return Warehouse.open(spark, settings).store(
        tables.REJECTED_LINES, quote_files.get_rejected_lines(lines)
    )


def feed_daily_closes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate quote feed messages into the latest close per ticker and local trading day."""
    return feed.aggregate_daily_closes(
        read_input(spark, source, "quote_feed", settings)
    )


def approx_quote_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a low-cost download audit with daily row counts and approximate distinct counts of tickers and bars."""
    return ingest.estimate_quote_counts(read_input(spark, source, "quotes", settings))
