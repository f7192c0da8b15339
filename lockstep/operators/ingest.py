"""Transform downloaded quotes into the raw price table.

Each download restates a ticker's history for the dividends and splits known at the time, so closes from
different downloads must not be mixed. Only a ticker's latest download is considered, even if it is unusable.
"""

from collections.abc import Collection, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.quotes import fill_volume, is_usable_close, local_trade_date

# 2^14 buckets per distinct-count sketch give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def union_quotes(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union quotes from multiple sources by column name."""
    return reduce(DataFrame.unionByName, dfs)


def project_quotes(quotes: DataFrame) -> DataFrame:
    """Map quotes to the price table's column names and types. Unparseable dates become null."""
    return quotes.select(
        local_trade_date(F.col("date")).alias("date"),
        "ticker",
        F.col("close").alias("adj_close"),
        fill_volume(F.col("volume")).alias("volume"),
        "fetched_at",
    )


def _has_close() -> Column:
    return F.expr("adj_close IS NOT NULL AND NOT isnan(adj_close)")


def _in_period(as_of: date, years: int) -> Column:
    return F.col("date").between(F.add_months(F.lit(as_of), -12 * years), as_of)


def drop_missing_close(bars: DataFrame) -> DataFrame:
    """Drop null and NaN closes. Zero and negative closes are kept for validation in staging."""
    return bars.filter(_has_close())


def scan_quotes(
    quotes: DataFrame,
    as_of: date = DEFAULTS.as_of,
    years: int = DEFAULTS.years,
    tickers: DataFrame | Collection[str] | None = None,
) -> DataFrame:
    """Return bars with a close in the `years` up to `as_of`, optionally filtered to `tickers`."""
    if isinstance(tickers, DataFrame):
        quotes = quotes.join(tickers, "ticker", "left_semi")
    elif tickers is not None:
        quotes = quotes.filter(F.col("ticker").isin(*tickers))
    return drop_missing_close(project_quotes(quotes)).filter(_in_period(as_of, years))


def summarize_downloads(
    quotes: DataFrame,
    assets: DataFrame,
    as_of: date = DEFAULTS.as_of,
    years: int = DEFAULTS.years,
) -> DataFrame:
    """Return each configured asset's `n_quotes`, latest `fetched_at` and download status.

    `loads` is true if the latest download has any close in the period, and `is_clean` if it has a usable one.
    """

    def latest_download_has(close_condition: Column) -> Column:
        return F.max(
            F.when(close_condition & _in_period(as_of, years), F.col("fetched_at"))
        ) == F.max("fetched_at")

    downloads = (
        project_quotes(quotes)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_quotes"),
            F.max("fetched_at").alias("fetched_at"),
            latest_download_has(_has_close()).alias("loads"),
            latest_download_has(is_usable_close(F.col("adj_close"))).alias("is_clean"),
        )
    )
    return assets.join(downloads, "ticker", "left").fillna(
        {"n_quotes": 0, "loads": False, "is_clean": False}
    )


def find_missing_tickers(summary: DataFrame) -> DataFrame:
    """Return the configured assets that have no loadable quotes, with the reason."""
    reason = "IF(n_quotes = 0, 'no_quotes', 'no_usable_quotes') AS reason"
    return summary.filter("NOT loads").selectExpr(
        "ticker", "name", "asset_class", "n_quotes", reason
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one bar per ticker and date, preferring the latest download, then highest close, then highest volume.

    Partial aggregation runs before the shuffle, so even the anchor's shuffled rows are bounded by the number of dates.
    """
    preferred_bar = F.max(F.struct("fetched_at", "adj_close", "volume")).alias("best")
    return (
        bars.groupBy("date", "ticker")
        .agg(preferred_bar)
        .select("date", "ticker", "best.*")
    )


def attach_asset_meta(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Add each ticker's name and asset class, dropping tickers that are not configured."""
    return df.join(assets, "ticker")


def ingest_prices(bars: DataFrame, latest_downloads: DataFrame) -> DataFrame:
    """Build the price table from the deduplicated bars of each configured asset's latest download."""
    assets = latest_downloads.selectExpr(
        "ticker", "name", "asset_class", "fetched_at AS latest"
    )
    return (
        attach_asset_meta(deduplicate_bars(bars), assets)
        .filter("fetched_at = latest")
        .select(
            "date", "ticker", "name", "asset_class", "adj_close", "volume", "fetched_at"
        )
    )


def summarize_load(prices: DataFrame) -> DataFrame:
    """Return one row with the table's row count, date range and exact distinct ticker count."""
    return prices.selectExpr(
        "count(*) AS n_rows",
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(DISTINCT ticker) AS n_tickers",
    )


def compute_ticker_coverage(prices: DataFrame) -> DataFrame:
    """Compute each ticker's row count and date range."""
    return prices.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def estimate_quote_counts(quotes: DataFrame) -> DataFrame:
    """Count rows per download date, and estimate distinct tickers, distinct bars and cumulative distinct bars.

    Only fixed-size HyperLogLog sketches are shuffled. The running total merges one sketch per day.
    """
    bar_hash = "IF(date IS NULL, NULL, xxhash64(ticker, substring(date, 1, 10)))"
    daily_sketches = quotes.groupBy(F.expr("date(fetched_at) AS fetch_date")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("ticker"), HLL_LG_CONFIG_K).alias("tickers"),
        F.hll_sketch_agg(F.expr(bar_hash), HLL_LG_CONFIG_K).alias("bars"),
    )
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("fetch_date"))
    return daily_sketches.select(
        "fetch_date",
        "n_rows",
        F.hll_sketch_estimate("tickers").alias("approx_tickers"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_bars_so_far"),
    )
