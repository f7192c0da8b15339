"""Jobs that compute co-movement measures beyond those in the main correlation mart."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import correlation, reports
from lockstep.operators.pairs import PAIR_KEYS
from lockstep.plans.market import (
    load_derived_market,
    load_report_market,
    load_whole_market,
)


def rolling_moments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's rolling sums, used to derive correlation, covariance and hedge ratios."""
    moments = correlation.rolling_moments(
        load_derived_market(spark, source, settings).paired(), settings.windows
    )
    return moments.select(
        "price_date", *PAIR_KEYS, "window_days", *correlation.MOMENT_COLUMNS
    )


def weighted_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's exponentially weighted correlation, which reacts faster than a fixed window."""
    return correlation.weighted_correlations(
        load_derived_market(spark, source, settings).paired()
    )


def lead_lag_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's cross-correlation at lags of up to five sessions to test whether one asset leads."""
    market = load_derived_market(spark, source, settings)
    return correlation.lead_lag_correlations(market.histories, market.listed_pairs)


def rolling_anchor_beta(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every ticker's rolling correlation and beta against the anchor, a proxy for the broad market."""
    returns = load_whole_market(spark, source, settings).returns
    return correlation.rolling_anchor_beta(
        returns, settings.anchor, settings.report_window
    )


def correlation_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of each month's pairwise correlations."""
    return reports.estimate_correlation_quantiles(
        load_report_market(spark, source, settings).correlations
    )
