"""Dashboard views and summary reports built from the marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.signals import signal_bucket
from lockstep.operators.catalogue import label_assets
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.sources.scratch import materialize


def get_pair_history(
    correlations: DataFrame, first_ticker: str, second_ticker: str
) -> DataFrame:
    """Return the correlation history of one pair. The tickers may be given in either order."""
    ticker_a, ticker_b = sorted([first_ticker, second_ticker])
    pair_correlations = correlations.filter(
        (F.col("ticker_a") == ticker_a) & (F.col("ticker_b") == ticker_b)
    )
    return pair_correlations.select("price_date", "window_days", "correlation")


def get_regime_timeline(regimes: DataFrame) -> DataFrame:
    """Return the daily gauge and its regime. Expects rows for a single window."""
    return regimes.select(
        "universe_id",
        "price_date",
        "avg_corr",
        "corr_dispersion",
        "corr_zscore",
        "regime",
    )


def get_regime_markers(regimes: DataFrame) -> DataFrame:
    """Return the STRESS and CALM days. Expects rows for a single window."""
    markers = regimes.filter("regime IN ('STRESS', 'CALM')")
    return markers.select("universe_id", "price_date", "regime", "avg_corr")


def build_decoupling_snapshot(
    latest_scores: DataFrame,
    assets: DataFrame,
    threshold: float = DEFAULTS.signal_threshold,
) -> DataFrame:
    """Return the latest z-scores with each asset's label and signal."""
    signal = signal_bucket(F.col("decoupling_zscore"), threshold).alias("signal")
    return label_assets(materialize(latest_scores), assets, "universe_id").select(
        "universe_id", "price_date", "ticker", "label", "decoupling_zscore", signal
    )


def find_peak_stress_days(regimes: DataFrame, k: int = 1) -> DataFrame:
    """Return the top `k` days by z-score for each universe and window, breaking ties by earliest date."""
    rank_window = Window.partitionBy(*GAUGE_KEYS).orderBy(
        F.desc("corr_zscore"), "price_date"
    )
    return (
        regimes.filter("corr_zscore IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .select(*GAUGE_KEYS, "price_date", "avg_corr", "corr_zscore")
    )


def compute_regime_share(regimes: DataFrame) -> DataFrame:
    """Compute the number and share of days in each regime, including WARMUP."""
    counts = regimes.groupBy(*GAUGE_KEYS, "regime").agg(F.count("*").alias("n_days"))
    return counts.withColumn(
        "share", F.col("n_days") / F.sum("n_days").over(Window.partitionBy(*GAUGE_KEYS))
    )


def compute_yearly_avg_corr(gauge: DataFrame) -> DataFrame:
    """Compute the gauge's mean per calendar year, weighting all days equally."""
    return gauge.groupBy(*GAUGE_KEYS, F.year("price_date").alias("price_year")).agg(
        F.count("*").alias("n_days"), F.avg("avg_corr").alias("mean_corr")
    )


def count_top_decoupler_days(flags: DataFrame) -> DataFrame:
    """Count the days per year each asset was its universe's top decoupler, and rank assets by that count."""
    counts = (
        flags.filter("decoupling_rank = 1 AND decoupling_zscore IS NOT NULL")
        .groupBy(*GAUGE_KEYS, F.year("price_date").alias("price_year"), "ticker")
        .agg(F.count("*").alias("n_days"))
    )
    rank_window = Window.partitionBy(*GAUGE_KEYS, "price_year").orderBy(
        F.desc("n_days")
    )
    return counts.withColumn("year_rank", F.rank().over(rank_window).cast("long"))


def compute_stress_breadth(regimes: DataFrame, flags: DataFrame) -> DataFrame:
    """Count stressed universes and distinct flagged assets per day and window."""
    keys = ["price_date", "window_days"]
    universe_counts = regimes.groupBy(*keys).agg(
        F.expr("count_if(regime != 'WARMUP') AS n_universes"),
        F.expr("count_if(regime = 'STRESS') AS n_stress"),
    )
    asset_counts = (
        flags.filter("decoupling_flag OR contagion_flag")
        .groupBy(*keys, "ticker")
        .agg(
            F.max("decoupling_flag").alias("decouples"),
            F.max("contagion_flag").alias("is_pulled_in"),
        )
        .groupBy(*keys)
        .agg(
            F.count_if("decouples").alias("n_decoupling"),
            F.count_if("is_pulled_in").alias("n_contagion"),
        )
    )
    return (
        universe_counts.withColumn(
            "stress_share", F.try_divide("n_stress", "n_universes")
        )
        .join(asset_counts, keys, "left")
        .fillna(0, ["n_decoupling", "n_contagion"])
    )


def estimate_correlation_quantiles(correlations: DataFrame) -> DataFrame:
    """Estimate the monthly 5th, 50th and 95th percentiles using mergeable sketches with a rank error of 0.1%."""
    monthly_stats = correlations.groupBy(
        "window_days", F.trunc("price_date", "month").alias("month_start")
    ).agg(
        F.expr("count(correlation) AS n_values"),
        F.expr("approx_percentile(correlation, array(0.05, 0.5, 0.95), 1000) AS cuts"),
    )
    return monthly_stats.filter("n_values > 0").selectExpr(
        "window_days",
        "month_start",
        "n_values",
        "cuts[0] AS p05",
        "cuts[1] AS p50",
        "cuts[2] AS p95",
    )


def find_regime_revisions(old_regimes: DataFrame, new_regimes: DataFrame) -> DataFrame:
    """Return the days present in both builds of the regime mart whose regime label changed."""
    join_keys = [*GAUGE_KEYS, "price_date"]
    before = old_regimes.selectExpr(
        *join_keys, "regime AS old_regime", "corr_zscore AS old_zscore"
    )
    after = new_regimes.selectExpr(
        *join_keys, "regime AS new_regime", "corr_zscore AS new_zscore"
    )
    revised = before.join(after, join_keys).filter("old_regime != new_regime")
    return revised.select(
        *join_keys, "old_regime", "new_regime", "old_zscore", "new_zscore"
    )


def build_daily_overview(
    regimes: DataFrame, flags: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join the daily gauge and regime with scored and flagged member counts, plus matrix stats for the latest day."""
    keys = [*GAUGE_KEYS, "price_date"]
    signal_stats = flags.groupBy(keys).agg(
        F.count("*").alias("n_scored"),
        F.count_if("decoupling_flag").alias("n_decoupling"),
        F.count_if("contagion_flag").alias("n_contagion"),
        F.min("decoupling_score").alias("min_score"),
    )
    matrix_stats = cells.groupBy(keys).agg(
        F.count("*").alias("n_cells"),
        F.expr("max(correlation) FILTER (WHERE ticker_a != ticker_b) AS max_cell"),
    )
    return (
        regimes.select(*keys, "n_pairs", "avg_corr", "corr_zscore", "regime")
        .join(signal_stats, keys, "left")
        .join(matrix_stats, keys, "left")
        .fillna(0, ["n_scored", "n_decoupling", "n_contagion", "n_cells"])
    )
