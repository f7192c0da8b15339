"""Data quality jobs for quotes, prices and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import ASSET_CLASSES, DEFAULTS, Settings
from lockstep.operators import (
    correlation,
    diagnostics,
    ingest,
    matrix,
    quality,
    returns,
)
from lockstep.plans.loading import QuoteLoader
from lockstep.plans.market import load_report_market, read_prices, load_whole_market
from lockstep.sources import tables
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize
from lockstep.sources.warehouse import Warehouse


def load_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the row count, date range and ticker count of the raw price table."""
    return ingest.summarize_load(read_prices(spark, source, settings))


def ticker_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each ticker's date coverage in the raw price table."""
    return ingest.compute_ticker_coverage(read_prices(spark, source, settings))


def check_not_null(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List downloaded quotes with nulls in columns that the raw price table requires."""
    violations = quality.check_not_null(
        read_input(spark, source, "quotes", settings), ["date", "ticker", "close"]
    )
    return violations.select("column_name", "fetch_id", "ticker", "date")


def check_unique(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate (ticker, date) keys in the raw price table and count their distinct closes."""
    n_closes = F.count_distinct("adj_close").alias("n_closes")
    return quality.check_unique(
        read_prices(spark, source, settings), ["ticker", "date"], n_closes
    )


def check_accepted_values(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find asset classes in the raw price table that are not on the accepted list."""
    n_tickers = F.count_distinct("ticker").alias("n_tickers")
    prices = read_prices(spark, source, settings)
    return quality.check_accepted_values(
        prices, "asset_class", ASSET_CLASSES, n_tickers
    )


def check_correlation_bounds(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that every correlation is between -1 and 1, and store violations for review."""
    correlations = correlation.with_corr_key(
        load_report_market(spark, source, settings).correlations
    )
    summary = materialize(
        quality.summarize_bounds_check(correlations, settings.bounds_tolerance)
    )
    violations = quality.check_correlation_bounds(
        correlations, settings.bounds_tolerance
    )
    # If there are no violations, the filter is a constant false and Spark skips the second scan.
    any_failed = F.lit(not summary.filter("NOT passed").isEmpty())
    Warehouse.open(spark, settings).replace(
        tables.OUT_OF_BOUNDS, violations.filter(any_failed)
    )
    return summary


def calendar_gaps(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each ticker's missing trading days, which cause its next return to span multiple days."""
    market = load_whole_market(spark, source, settings)
    return diagnostics.find_calendar_gaps(market.closes, market.sessions)


def stale_price_runs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find runs of unchanged prices, which cause null correlations and failed checks."""
    market = load_whole_market(spark, source, settings)
    return diagnostics.find_stale_price_runs(
        market.returns, shortest_window=min(settings.windows)
    )


def return_outliers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag outlier returns, e.g. from incorrectly scaled closes, which can distort rolling windows for months."""
    return diagnostics.find_return_outliers(
        load_whole_market(spark, source, settings).returns
    )


def excluded_members(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List members missing from their universe's latest heatmap, with the reason for each."""
    market = load_report_market(spark, source, settings.with_window())
    matrix_tickers = matrix.get_matrix_tickers(market.latest_matrix)
    return diagnostics.find_excluded_members(
        market.members, market.returns, matrix_tickers, settings.report_window
    )


def price_restatements(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a new load with the raw price table to find added, removed and restated prices."""
    incoming_prices = returns.clean_prices(QuoteLoader(spark, source, settings).prices)
    return diagnostics.find_price_restatements(
        load_whole_market(spark, source, settings).closes, incoming_prices
    )
