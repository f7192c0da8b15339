"""Jobs for stress analysis: frequency, severity, decoupling order and accuracy of the stress rule."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import episodes, feed, regimes, replay, reports
from lockstep.plans.loading import QuoteLoader
from lockstep.plans.market import Market, load_report_market, read_report_members
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize

SWEEP_LOOKBACKS = (126, 252, 504)
SWEEP_THRESHOLDS = (0.5, 1.0, 1.5, 2.0)


def peak_stress(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the peak stress day for each universe and window."""
    return reports.find_peak_stress_days(
        load_report_market(spark, source, settings).regimes
    )


def regime_share(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the share of trading days that each universe spends in each regime."""
    return reports.compute_regime_share(
        load_report_market(spark, source, settings).regimes
    )


def yearly_avg_corr(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean pairwise correlation per year, to compare calm and stressed years."""
    return reports.compute_yearly_avg_corr(
        load_report_market(spark, source, settings).gauge
    )


def top_decoupler_days(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank assets by the number of days per year they were their universe's top decoupler."""
    return reports.count_top_decoupler_days(
        load_report_market(spark, source, settings).reported_flags()
    )


def stress_breadth(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count stressed universes and flagged assets per day to distinguish local from systemic stress."""
    return reports.compute_stress_breadth(
        *load_report_market(spark, source, settings).regimes_and_flags()
    )


def stress_episodes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group daily stress labels into episodes with a start, end, duration and peak."""
    return episodes.find_stress_episodes(
        load_report_market(spark, source, settings).regimes
    )


def regime_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count regime transitions to show each regime's persistence and whether stress follows normal or calm days."""
    return episodes.count_regime_transitions(
        load_report_market(spark, source, settings).regimes
    )


def decoupling_order(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the assets in each stress episode by when they first decoupled."""
    return episodes.rank_by_first_decoupling(
        *load_report_market(spark, source, settings).regimes_and_flags()
    )


def decoupling_followers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often one asset's decoupling is followed within a week by another's."""
    return episodes.count_decoupling_followers(
        load_report_market(spark, source, settings).reported_flags()
    )


def event_review(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the stress gauge detected each known market event, and which asset decoupled first."""
    market = load_report_market(spark, source, settings)
    event_days = episodes.expand_event_days(
        read_input(spark, source, "market_events", settings), market.calendar
    )
    return episodes.summarize_events(
        *market.regimes_and_flags(), materialize(event_days)
    )


def threshold_sweep(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grid-search the stress rule's lookback and threshold, scoring each combination against known events."""
    market = load_report_market(spark, source, settings)
    event_days = episodes.expand_event_days(
        read_input(spark, source, "market_events", settings), market.calendar
    )
    gauge = market.gauge.select(*regimes.GAUGE_KEYS, "price_date", "avg_corr")
    zscores = regimes.compute_zscores_by_lookback(
        gauge, SWEEP_LOOKBACKS, settings.stress_min_rows
    )
    return episodes.sweep_thresholds(
        zscores, event_days, settings.windows, SWEEP_LOOKBACKS, SWEEP_THRESHOLDS
    )


def regime_revisions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the published regime labels that would change if the quotes were reloaded."""
    published = load_report_market(spark, source, settings)
    fresh_prices = materialize(QuoteLoader(spark, source, settings).prices)
    refreshed = Market(fresh_prices, published.members, settings, one_price_a_day=True)
    return reports.find_regime_revisions(published.regimes, refreshed.regimes)


def realtime_signal_replay(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest real-time stress detection by comparing each evening's latest point-in-time regime with the final one.

    One run is simulated for each weekday with feed messages, using the source prices and the messages sent by
    18:00 New York time. A row is `revised` if the complete feed yields a different regime for its date.
    """
    prices, messages = (
        read_input(spark, source, name, settings) for name in ("prices", "quote_feed")
    )
    run_dates = replay.run_dates(messages)
    returns_by_run = materialize(
        replay.compute_returns_by_run(
            feed.build_close_history(prices, messages), run_dates, settings.anchor
        )
    )
    market = Market(None, read_report_members(spark, source, settings), settings)
    market.returns = replay.get_final_returns(returns_by_run)
    final_regimes = materialize(market.regimes)
    first_diff_dates = materialize(
        replay.find_first_diff_dates(returns_by_run, market.members, len(run_dates))
    )
    revised_sums = replay.compute_revised_partial_sums(
        returns_by_run, market.universe_pairs, first_diff_dates, settings.windows
    )
    return replay.compare_with_final_signals(
        replay.compute_latest_signals(
            final_regimes, revised_sums, first_diff_dates, settings
        ),
        final_regimes,
        run_dates,
    )
