"""Jobs that measure how well hedges and diversification hold up under market stress."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import correlation, hedges
from lockstep.plans.market import (
    load_derived_market,
    load_report_market,
    load_whole_market,
)
from lockstep.sources.inputs import read_input


def pair_corr_extremes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pair's minimum and maximum correlation, with their dates."""
    return hedges.compute_pair_corr_extremes(
        load_report_market(spark, source, settings).correlations
    )


def hedge_flips(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the dates on which a pair's correlation changed sign, indicating a lost or restored hedge."""
    return hedges.find_correlation_sign_changes(
        load_report_market(spark, source, settings.with_window()).correlations
    )


def window_divergence(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dates when a pair's short- and long-window correlations diverge, an early sign of correlation breakdown."""
    short_window = min(settings.windows)
    long_window = max(settings.windows)
    if short_window == long_window:
        raise ValueError("a divergence needs two windows")
    correlations = correlation.correlations_by_window(
        load_derived_market(spark, source, settings).paired(),
        [short_window, long_window],
    )
    return hedges.find_window_divergence(correlations, short_window, long_window)


def class_correlations(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily correlation within and between asset classes, such as stocks versus bonds."""
    market = load_report_market(spark, source, settings)
    classified_pairs = hedges.with_class_pair(
        market.listed_pairs, read_input(spark, source, "assets", settings)
    )
    return hedges.compute_class_correlations(market.correlations_of(classified_pairs))


def correlation_by_regime(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's mean correlation by regime to identify diversifiers that fail under stress."""
    return hedges.compute_correlation_by_regime(
        load_report_market(spark, source, settings).labelled_correlations()
    )


def tail_dependence(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pair's tail dependence to detect joint extreme losses that overall correlation can hide."""
    market = load_derived_market(spark, source, settings)
    return hedges.compute_tail_dependence(market.returns, market.listed_pairs)


def effective_breadth(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the effective number of independent assets in each universe's portfolio."""
    market = load_derived_market(spark, source, settings)
    return hedges.compute_effective_breadth(
        market.returns, market.members, settings.windows
    )


def drawdown_protection(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute asset returns during each broad market drawdown."""
    market = load_whole_market(spark, source, settings)
    drawdowns = hedges.find_anchor_drawdowns(market.closes, settings.anchor)
    return hedges.compute_drawdown_returns(market.clean, drawdowns, settings.anchor)


def stress_loss_backtest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest whether regimes predict losses, using the portfolio's value-at-risk breach rate after each regime."""
    market = load_report_market(spark, source, settings)
    return hedges.backtest_var_by_regime(market.returns, market.members, market.regimes)
