"""Jobs that expose intermediate steps between quotes and marts, for tracing a value back to its inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.functions import quotes, signals
from lockstep.operators import (
    catalogue,
    correlation,
    decoupling,
    feed,
    ingest,
    matrix,
    quality,
    quote_files,
    regimes,
    returns,
    series,
    trailing,
)
from lockstep.operators.pairs import PAIR_KEYS
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.plans import measures, stress
from lockstep.plans.market import (
    load_derived_market,
    load_report_market,
    load_whole_market,
)
from lockstep.sources.inputs import read_input


def union_quotes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the valid bars from downloads, files and the feed, tagged by channel for comparison."""
    parsed_lines = quote_files.parse_lines(
        read_input(spark, source, "quote_files", settings)
    )
    bars_by_channel = {
        "download": drop_missing_close(spark, source, settings).filter(
            "date IS NOT NULL"
        ),
        "file": parsed_lines.filter("reason IS NULL"),
        "feed": feed.get_latest_price_updates(
            read_input(spark, source, "quote_feed", settings)
        ),
    }
    return ingest.union_quotes(
        bars.select(
            F.lit(channel).alias("channel"), "date", "ticker", "adj_close", "volume"
        )
        for channel, bars in bars_by_channel.items()
    )


def project_quotes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every downloaded quote with its local date and integer volume, as parsed by the loader."""
    return ingest.project_quotes(read_input(spark, source, "quotes", settings))


def drop_missing_close(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the downloaded bars that have a closing price."""
    return ingest.drop_missing_close(project_quotes(spark, source, settings))


def scan_quotes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the configured tickers' downloaded bars that have a closing price and fall within the load's date range."""
    downloads, assets = (
        read_input(spark, source, name, settings) for name in ("quotes", "assets")
    )
    return ingest.scan_quotes(downloads, settings.as_of, settings.years, assets)


def attach_asset_meta(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the loadable bars for the configured assets, enriched with asset name and class."""
    assets = read_input(spark, source, "assets", settings)
    return ingest.attach_asset_meta(scan_quotes(spark, source, settings), assets)


def local_trade_date(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct date string in the downloads with its quote count and parsed date."""
    quotes_by_date = read_input(spark, source, "quotes", settings).groupBy(
        F.col("date").alias("date_text")
    )
    return quotes_by_date.agg(F.count("*").alias("n_quotes")).withColumn(
        "date", quotes.local_trade_date(F.col("date_text"))
    )


def fill_volume(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the quotes whose volume is filled in or truncated by the loader."""
    filled_quotes = read_input(spark, source, "quotes", settings).withColumn(
        "loaded", quotes.fill_volume(F.col("volume"))
    )
    return filled_quotes.filter("volume IS DISTINCT FROM loaded").select(
        "fetch_id", "ticker", "date", "volume", "loaded"
    )


def iso_date(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each trading day with the ISO date string used in correlation keys."""
    return load_whole_market(spark, source, settings).calendar.withColumn(
        "text", quotes.format_iso_date(F.col("price_date"))
    )


def align_to_calendar(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned prices filtered to the anchor's trading calendar."""
    market = load_whole_market(spark, source, settings)
    return returns.align_to_calendar(market.clean, market.calendar)


def log_returns(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each ticker's log returns on its own trading days, for comparison with calendar-aligned returns."""
    return returns.compute_log_returns(
        load_whole_market(spark, source, settings).closes
    )


def stack_windows(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return correlations only for dates that have one for every window, so the windows are comparable."""
    by_window = correlation.correlations_by_window(
        load_derived_market(spark, source, settings).paired(), settings.windows
    )
    return trailing.stack_windows(by_window, settings.windows).withColumnRenamed(
        "corr", "correlation"
    )


def full_windows_only(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rolling sums for windows with enough observations to compute a correlation."""
    return correlation.drop_partial_windows(
        measures.rolling_moments(spark, source, settings)
    )


def pearson_from_moments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each Pearson correlation with its underlying rolling sums."""
    moments = correlation.rolling_moments(
        load_derived_market(spark, source, settings).paired(), settings.windows
    )
    pearson = correlation.centred_pearson().alias("correlation")
    full_windows = correlation.drop_partial_windows(moments)
    return full_windows.select(
        "price_date", *PAIR_KEYS, "window_days", *correlation.MOMENT_COLUMNS, pearson
    )


def corr_key(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate correlation keys and the pairs whose hyphenated tickers cause the collisions."""
    correlations = correlation.with_corr_key(
        load_report_market(spark, source, settings).correlations
    )
    # Repartition first: nearly all keys are unique, so map-side aggregation would only add a second sort.
    keys_df = repartition_by_keys(
        correlations.select("corr_key", F.concat_ws("-", *PAIR_KEYS).alias("tickers")),
        "corr_key",
    )
    return quality.check_unique(
        keys_df, ["corr_key"], F.min("tickers").alias("tickers")
    )


def select_window(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the correlation mart filtered to the report window."""
    correlations = load_report_market(
        spark, source, settings.with_window()
    ).correlations
    return correlation.with_corr_key(
        series.select_window(correlations, settings.report_window)
    )


def daily_corr_stats(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily correlation statistics for each universe."""
    return load_report_market(spark, source, settings).gauge


def trailing_stats(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trailing mean, standard deviation and row count used for each day's stress z-score."""
    return regimes.with_trailing_stats(
        daily_corr_stats(spark, source, settings), settings.stress_lookback
    )


def stress_zscore(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's stress z-score for every lookback in the threshold sweep."""
    gauge = daily_corr_stats(spark, source, settings).select(
        "universe_id", "price_date", "window_days", "avg_corr"
    )
    return regimes.compute_zscores_by_lookback(
        gauge, stress.SWEEP_LOOKBACKS, settings.stress_min_rows
    )


def regime_label(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's regime label for every lookback in the threshold sweep."""
    label = signals.regime_label(F.col("corr_zscore"), settings.stress_threshold)
    return stress_zscore(spark, source, settings).withColumn("regime", label)


def directed_pairs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairwise correlations that contribute to each member's daily average."""
    directed = decoupling.to_directed_pairs(
        load_report_market(spark, source, settings).universe_correlations
    )
    return directed.select(
        "universe_id", "price_date", "window_days", "ticker", "correlation"
    )


def asset_avg_corr(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each member's daily mean correlation with the rest of its universe."""
    return decoupling.asset_avg_corr(
        load_report_market(spark, source, settings).member_totals
    )


def lagged_baseline(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the baseline mean and standard deviation used to score each member's average correlation."""
    return decoupling.with_lagged_baseline(
        asset_avg_corr(spark, source, settings), settings.baseline_lookback
    )


def drop_warmup(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily member rows that have a baseline and can therefore be scored."""
    return series.drop_warmup(lagged_baseline(spark, source, settings), "baseline_corr")


def decoupling_scores(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each member's deviation from its baseline, for dates that have a baseline."""
    return load_report_market(spark, source, settings).scores


def rank_decouplers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each member's daily rank by decoupling score."""
    return decoupling.rank_decouplers(decoupling_scores(spark, source, settings))


def signal_flags(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only the daily member rows flagged for decoupling or contagion."""
    flags = signals.signal_flags(F.col("decoupling_zscore"), settings.signal_threshold)
    return (
        decoupling_scores(spark, source, settings)
        .select("*", *flags)
        .filter("decoupling_flag OR contagion_flag")
    )


def signal_bucket(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each member's days by signal: decoupling, contagion or neutral."""
    signal = signals.signal_bucket(
        F.col("decoupling_zscore"), settings.signal_threshold
    ).alias("signal")
    grouped_scores = decoupling_scores(spark, source, settings).groupBy(
        *regimes.GAUGE_KEYS, "ticker", signal
    )
    return grouped_scores.agg(F.count("*").alias("n_days"))


def latest_snapshot(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return member scores on the latest date for each universe and window."""
    return load_report_market(spark, source, settings).latest_scores


def label_assets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the chart label for each priced ticker."""
    tickers = (
        load_whole_market(spark, source, settings).prices.select("ticker").distinct()
    )
    return catalogue.label_assets(
        tickers, read_input(spark, source, "assets", settings)
    )


def latest_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs included in each universe's latest correlation matrix."""
    last_correlations = load_report_market(spark, source, settings).last_correlations(
        by_universe=True
    )
    return matrix.get_latest_correlations(last_correlations).select(
        *matrix.MATRIX_KEYS, *PAIR_KEYS, "correlation"
    )


def mirror_pairs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the off-diagonal entries of the latest correlation matrices."""
    return matrix.mirror_pairs(latest_correlations(spark, source, settings))


def matrix_tickers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tickers in each of the latest correlation matrices."""
    return matrix.get_matrix_tickers(mirror_pairs(spark, source, settings))


def matrix_diagonal(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the diagonal entries of the latest correlation matrices."""
    return matrix.build_matrix_diagonal(matrix_tickers(spark, source, settings))


def complete_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest correlation matrices in full, without overwriting the stored ones."""
    return matrix.build_symmetric_matrix(latest_correlations(spark, source, settings))
