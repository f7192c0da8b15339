"""Jobs that cover every priced ticker, regardless of universe membership."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import profiles, similarity
from lockstep.plans.market import load_whole_market
from lockstep.sources.scratch import materialize


def market_wide_gauge(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact daily mean pairwise correlation across all tickers."""
    market = load_whole_market(spark, source, settings)
    return profiles.compute_market_avg_corr(
        market.histories, market.sessions, settings.windows
    )


def market_wide_decouplers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank every ticker by how strongly it is decoupling from the whole market on the latest date."""
    market = load_whole_market(spark, source, settings)
    histories = materialize(market.histories)
    averages = profiles.compute_recent_asset_avg_corr(
        histories, settings.report_window, settings.baseline_lookback + 1
    )
    return profiles.rank_market_decouplers(
        averages, market.sessions, settings.signal_threshold
    )


def approx_market_peers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each ticker's five most correlated peers in the whole market."""
    return similarity.find_top_k_peers(
        load_whole_market(spark, source, settings).profiles
    )


def lookalike_assets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find near-duplicate assets, which add no diversification and inflate the stress gauge."""
    return similarity.find_near_duplicate_assets(
        load_whole_market(spark, source, settings).profiles
    )
