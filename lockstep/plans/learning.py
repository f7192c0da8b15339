"""Machine learning jobs: factor analysis, clustering, asset classification and regime modelling."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.learning import classes, factors, forecast, hidden_states, segments
from lockstep.plans.market import load_report_market, load_whole_market
from lockstep.sources.inputs import read_input


def return_factors(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the top three common return factors and how much of each ticker's variance they explain."""
    return factors.compute_factor_loadings(
        load_whole_market(spark, source, settings).profiles, settings.report_window
    )


def asset_segments(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group tickers into five clusters by return similarity, as an alternative to the configured asset classes."""
    return segments.cluster_assets(load_whole_market(spark, source, settings).profiles)


def asset_class_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict asset classes from returns to impute missing labels and flag assets that don't match their label."""
    profiles = load_whole_market(spark, source, settings).profiles
    return classes.predict_asset_classes(
        profiles, read_input(spark, source, "assets", settings)
    )


def stress_forecast(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each universe's probability of stress within five trading days from its shortest-window gauge."""
    regimes = load_report_market(
        spark, source, settings.with_window(min(settings.windows))
    ).regimes
    return forecast.predict_stress_probability(regimes, settings.train_until)


def hidden_state_regimes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer persistent calm, normal and stress regimes per gauge using an HMM instead of fixed z-score thresholds."""
    return hidden_states.infer_hmm_regimes(
        load_report_market(spark, source, settings).gauge
    )
