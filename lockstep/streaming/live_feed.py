"""Streaming jobs that consume the live quote feed.

A correction can apply to any past date, and a late close for the anchor adds a day to every ticker's
calendar, so state is kept in a table of closes. Each batch is merged into that table, and only the
affected tickers or universes are recomputed, starting at their earliest changed date. Reads go back only
to the months leading up to that date, so the cost of a daily batch does not grow with the stored history.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import correlation, decoupling, episodes, feed, matrix, regimes
from lockstep.operators.lead_in import rows_since, with_lead_in, within
from lockstep.operators.partitioning import salted_join
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.plans.market import Market, read_prices
from lockstep.plans.updates import LiveCloses
from lockstep.sources import tables
from lockstep.sources.inputs import compute_input_fingerprint, read_input
from lockstep.sources.scratch import materialize
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.stream import Stream


def revise_returns(
    warehouse: Warehouse, closes: LiveCloses, _: Market, changed: DataFrame
) -> None:
    """Recompute and upsert the returns of the changed tickers."""
    warehouse.upsert_since(tables.LIVE_RETURNS, changed, closes.returns_since(changed))


def revise_matrices(
    warehouse: Warehouse, closes: LiveCloses, market: Market, changed: DataFrame
) -> None:
    """Upsert the latest matrices affected by a change. Correlation rows are never deleted, so the rest stay valid."""
    stale = StaleUniverses(warehouse, closes, market, changed)
    last_corr_df = correlation.last_correlations(
        closes.last_paired(stale.live_pairs), market.settings.windows
    )
    latest_df = materialize(
        matrix.get_latest_correlations(rows_since(last_corr_df, stale.universes))
    )
    warehouse.upsert(
        tables.LIVE_MATRIX,
        latest_df.select(GAUGE_KEYS).distinct(),
        matrix.build_symmetric_matrix(latest_df),
    )


def revise_alerts(
    warehouse: Warehouse, closes: LiveCloses, market: Market, changed: DataFrame
) -> None:
    """Insert, update and retract alerts for universes with a changed ticker, from their earliest change onward."""
    stale = StaleUniverses(warehouse, closes, market, changed)
    start_dates_df = stale.pairs.groupBy("universe_id").agg(F.min("born").alias("born"))
    # Alerts compare against the previous day's regime, which requires a full lookback window.
    gauge_df = stale.catch_up(
        tables.LIVE_GAUGE,
        regimes.daily_corr_stats,
        start_dates_df,
        market.settings.stress_lookback,
    )
    alerts_df = episodes.build_regime_alerts(market.regimes_of(gauge_df))
    warehouse.upsert_since(
        tables.LIVE_ALERTS, stale.universes, rows_since(alerts_df, stale.universes)
    )


def revise_leaderboards(
    warehouse: Warehouse, closes: LiveCloses, market: Market, changed: DataFrame
) -> None:
    """Recompute and upsert the leaderboards affected by a change."""
    stale = StaleUniverses(warehouse, closes, market, changed)
    start_dates_df = (
        decoupling.to_directed_pairs(stale.pairs)
        .groupBy("universe_id", "ticker")
        .agg(F.min("born").alias("born"))
    )
    lookback = market.settings.baseline_lookback
    totals_df = stale.catch_up(
        tables.LIVE_MEMBER_TOTALS, decoupling.member_totals, start_dates_df, lookback
    )
    latest_df = decoupling.get_latest_snapshot(
        rows_since(market.scores_of(totals_df), stale.universes)
    )

    # A correction that makes closes constant can invalidate a leaderboard's date; the last score may be years older.
    outdated_df = rows_since(
        warehouse.read(tables.LIVE_LEADERBOARD, missing_ok=True), stale.universes
    )
    fallback_keys_df = materialize(
        outdated_df.select("universe_id").subtract(latest_df.select("universe_id"))
    )
    upsert_keys_df = latest_df.select("universe_id").union(fallback_keys_df).distinct()
    if not fallback_keys_df.isEmpty():
        history_df = warehouse.read_buckets(
            tables.LIVE_MEMBER_TOTALS, fallback_keys_df
        ).join(fallback_keys_df, "universe_id")
        latest_df = latest_df.unionByName(
            decoupling.get_latest_snapshot(market.scores_of(history_df))
        )
    leaderboard_df = decoupling.build_decoupling_leaderboard(
        latest_df, market.settings.signal_threshold
    )
    warehouse.upsert(tables.LIVE_LEADERBOARD, upsert_keys_df, leaderboard_df)


class StaleUniverses:
    """The `universes` with at least one changed pair, each with its earliest change date in `since`.

    `pairs` holds the dated pairs of all universes; `live_pairs`, those of stale universes that end on or after `since`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        closes: LiveCloses,
        market: Market,
        changed: DataFrame,
    ):
        self._warehouse, self._closes = warehouse, closes
        self.pairs = closes.dated(market.universe_pairs, changed)
        agg_exprs = F.min("since").alias("since"), F.count("*").alias("n_pairs")
        universe_stats_df = materialize(
            self.pairs.groupBy("universe_id").agg(*agg_exprs).dropna()
        )
        self.universes = universe_stats_df.drop("n_pairs")
        joined_df = salted_join(
            self.pairs.drop("since"),
            universe_stats_df,
            ["universe_id"],
            "tile",
            size="n_pairs",
        )
        self.live_pairs = materialize(
            joined_df.filter("ended >= since").drop("n_pairs")
        )

    def catch_up(
        self,
        table: tables.Table,
        aggregate: Callable[[DataFrame], DataFrame],
        start_dates_df: DataFrame,
        n_rows: int,
    ) -> DataFrame:
        """Incrementally update a daily correlation aggregate, and return its rows as `leading_up` does."""
        updates_df = aggregate(self._closes.correlations_since(self.live_pairs))
        # On the initial load there is nothing to diff against and no history to read.
        if not self._warehouse.exists(table):
            return self._warehouse.store(table, updates_df)
        self._warehouse.upsert_since(table, self.universes, updates_df)
        return self.leading_up(table, start_dates_df, n_rows)

    def leading_up(
        self, table: tables.Table, start_dates_df: DataFrame, n_rows: int
    ) -> DataFrame:
        """Return the updated rows of a daily aggregate, plus at least `n_rows` preceding rows per series."""
        read_range = partial(
            within, rows_between=partial(self._warehouse.read_days, table)
        )
        return with_lead_in(read_range, self.universes, start_dates_df, n_rows)


def _run_incremental_stream(
    spark: SparkSession,
    source: str,
    settings: Settings,
    table: tables.Table,
    revise: Callable[[Warehouse, LiveCloses, Market, DataFrame], None],
) -> DataFrame:
    stream = Stream(spark, source, "quote_feed", table.name, settings)
    closes = LiveCloses(stream.warehouse, settings)
    static_inputs = ["universe_members"] if "universe_id" in table.columns else []
    market = Market(
        None,
        (
            read_input(spark, source, "universe_members", settings)
            if static_inputs
            else None
        ),
        settings,
    )
    # Restarting with different universes or rules preserves the closes but rebuilds all derived tables.
    warehouse = Warehouse(
        spark,
        stream.warehouse.root,
        compute_input_fingerprint(spark, source, static_inputs, settings),
    )

    def process_batch(messages: DataFrame) -> None:
        updates = closes.merge(messages)
        changed = (
            closes.changed_by(updates)
            if warehouse.exists(table)
            else closes.all_changed()
        )
        revise(warehouse, closes, market, changed)

    closes.start_from(read_prices(spark, source, settings))
    stream.run(process_batch)
    if not warehouse.exists(table):
        revise(warehouse, closes, market, closes.all_changed())
    return warehouse.read(table)


def stream_price_upsert(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the feed into the closes table exactly once, despite redeliveries, late corrections and restarts."""
    stream = Stream(spark, source, "quote_feed", "closes", settings)
    closes = LiveCloses(stream.warehouse, settings)
    closes.start_from(read_prices(spark, source, settings))
    stream.run(closes.merge)
    return closes.read().select("ticker", "date", "adj_close", "volume", "message_id")


def stream_returns(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain calendar-aligned log returns, recomputing them for late-arriving closes or anchor dates."""
    return _run_incremental_stream(
        spark, source, settings, tables.LIVE_RETURNS, revise_returns
    )


def stream_correlation_matrix(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally maintain the latest correlation matrix for each universe."""
    return _run_incremental_stream(
        spark, source, settings, tables.LIVE_MATRIX, revise_matrices
    )


def stream_regime_alerts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit an alert when a universe enters or exits a stress regime, and retract it if a correction invalidates it."""
    return _run_incremental_stream(
        spark, source, settings, tables.LIVE_ALERTS, revise_alerts
    )


def stream_decoupling_leaderboard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally maintain the decoupling leaderboard for each universe."""
    return _run_incremental_stream(
        spark,
        source,
        settings.with_window(),
        tables.LIVE_LEADERBOARD,
        revise_leaderboards,
    )


def store_health(warehouse: Warehouse, messages: DataFrame) -> None:
    """Merge messages into the seen-messages table and recompute hourly health metrics for the affected days.

    A redelivered message keeps its original `sent_at`, so it is deduplicated within the same day's partition
    however late it arrives. The streaming query itself is therefore stateless.
    """
    incoming_df = materialize(feed.flag_message_health(messages))

    def merge(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .distinct()
            .withColumn("day", F.to_date("hour_start"))
            .hint("rebalance", "day")
        )

    hourly_df = materialize(
        feed.aggregate_hourly_health(
            warehouse.revise(tables.SEEN_MESSAGES, incoming_df, merge)
        )
    )
    warehouse.upsert(tables.FEED_HEALTH, hourly_df.select("hour_start"), hourly_df)


def stream_feed_health(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Monitor the feed's hourly message volume, invalid messages and late bars."""
    stream = Stream(spark, source, "quote_feed", "feed_health", settings)
    stream.run(partial(store_health, stream.warehouse))
    return stream.warehouse.read(tables.FEED_HEALTH, missing_ok=True)
