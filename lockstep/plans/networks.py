"""Jobs for graph and spectral analysis of the correlation structure."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import graph, repair, series, spectral
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.plans.market import load_report_market
from lockstep.sources.scratch import materialize


def _get_latest_network(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    last_correlations = load_report_market(
        spark, source, settings.with_window()
    ).last_correlations()
    return series.filter_to_latest_date(last_correlations, ["window_days"])


def correlation_clusters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster correlated assets at each month end, to show how clusters merge under stress."""
    month_end_correlations = load_report_market(
        spark, source, settings.with_window()
    ).month_end_correlations()
    return graph.find_correlation_clusters(
        series.filter_to_month_ends(month_end_correlations, ["window_days"])
    )


def contagion_paths(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find paths in the correlation graph along which a shock to the anchor could reach each asset."""
    return graph.find_contagion_paths(
        materialize(_get_latest_network(spark, source, settings)), settings.anchor
    )


def correlation_spanning_tree(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the maximum spanning forest of the latest correlation graph."""
    return graph.build_max_spanning_forest(_get_latest_network(spark, source, settings))


def market_mode_share(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure stress as the variance share of a universe's first principal component, so opposite signs don't cancel."""
    mode_shares = spectral.compute_market_mode_share(
        load_report_market(spark, source, settings).monthly_matrix
    )
    return mode_shares.select(
        *GAUGE_KEYS, "price_date", "n_assets", "top_eigenvalue", "mode_share"
    )


def nearest_valid_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each latest matrix to the nearest valid correlation matrix for risk models, as pairs use different dates."""
    return repair.compute_nearest_correlation_matrix(
        load_report_market(spark, source, settings).latest_matrix
    ).drop("price_date")
