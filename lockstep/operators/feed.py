"""Validation, upserts and change detection for the live feed of daily bars.

Messages are deduplicated per ticker and day by latest `sent_at`, with ties broken by highest `message_id`.
This is a total order, so results are unaffected by batching or redelivery.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.quotes import fill_volume, is_usable_close, to_local_trade_date
from lockstep.operators.pairs import with_ticker_attributes
from lockstep.operators.returns import (
    align_to_calendar,
    clean_prices,
    deduplicate_daily_closes,
    build_trading_calendar,
)

LATE_AFTER_HOURS = 48

_CLOSE_KEY = ["ticker", "date"]


def validate_messages(feed: DataFrame) -> DataFrame:
    """Add each message's local trade `date` and a rejection `reason`, which is null for valid messages."""
    reason = (
        F.when(F.isnull("ticker"), "no_ticker")
        .when(F.isnull("bar_at"), "no_bar_time")
        .when(F.isnull("date"), "bad_time_zone")
        .when(~is_usable_close(F.col("close")).eqNullSafe(True), "bad_close")
    )
    return feed.withColumn("date", to_local_trade_date("bar_at", "tz")).withColumn(
        "reason", reason
    )


def get_rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid messages with their rejection reason."""
    return validate_messages(feed).filter("reason IS NOT NULL").drop("date").distinct()


def _get_valid_messages(feed: DataFrame) -> DataFrame:
    version = F.struct(
        "sent_at",
        "message_id",
        F.col("close").alias("adj_close"),
        fill_volume(F.col("volume")).alias("volume"),
    )
    return (
        validate_messages(feed)
        .filter("reason IS NULL")
        .select("ticker", "date", version.alias("version"))
    )


def get_latest_price_updates(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each ticker and local date."""
    latest = (
        _get_valid_messages(feed)
        .groupBy("ticker", "date")
        .agg(F.max("version").alias("winner"))
    )
    return latest.select("ticker", "date", "winner.*")


def aggregate_daily_closes(feed: DataFrame) -> DataFrame:
    """Return the latest close and the number of valid versions for each ticker and local date."""
    latest = (
        _get_valid_messages(feed)
        .groupBy("ticker", "date")
        .agg(
            F.max("version").alias("winner"),
            F.count_distinct("version.message_id").alias("n_versions"),
        )
    )
    return latest.select(
        "ticker",
        "date",
        "winner.adj_close",
        "winner.volume",
        "winner.message_id",
        "n_versions",
    )


def build_initial_closes(prices: DataFrame) -> DataFrame:
    """Build the initial merge target for the feed, with one clean close per ticker and date."""
    return deduplicate_daily_closes(clean_prices(prices), "volume").selectExpr(
        "ticker",
        "price_date AS date",
        "adj_close",
        "volume",
        "NULL::long AS message_id",
        "NULL::timestamp_ntz AS sent_at",
        "'kept' AS origin",
        "0 AS revision",
    )


def merge_updates(closes: DataFrame, updates: DataFrame, revision: int) -> DataFrame:
    """Upsert updates into closes, unless a stored close comes from a later message. Set `revision` on changed rows.

    `origin` is relative to the initial table rather than the previous merge, so the merge is idempotent.
    """
    is_newer = (
        "new.sent_at IS NOT NULL AND "
        "(old.sent_at IS NULL OR (new.sent_at, new.message_id) > (old.sent_at, old.message_id))"
    )
    value_cols = "adj_close", "volume", "message_id", "sent_at"
    # A full outer join always shuffles, so restrict it to closes that have a matching update.
    joined = (
        closes.join(updates, _CLOSE_KEY, "left_semi")
        .alias("old")
        .join(updates.alias("new"), _CLOSE_KEY, "full")
    )
    merged = joined.selectExpr(
        *_CLOSE_KEY,
        *(f"IF({is_newer}, new.{name}, old.{name}) AS {name}" for name in value_cols),
        "CASE WHEN old.origin IS NULL THEN 'inserted' "
        "WHEN old.origin = 'kept' AND new.sent_at IS NOT NULL THEN 'updated' "
        "ELSE old.origin END AS origin",
        f"IF({is_newer}, {revision}, old.revision) AS revision",
    )
    return closes.join(updates, _CLOSE_KEY, "left_anti").unionByName(merged)


def build_close_history(prices: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each close, with versions numbered from 1 and their validity periods.

    Raw prices supply the first version. A message creates a new version if its close differs from the current one.
    Messages are first deduplicated per ticker, date and `sent_at`, so repeated deliveries don't create a hot key.
    """
    grouped = _get_valid_messages(feed).groupBy(
        *_CLOSE_KEY, F.col("version.sent_at").alias("valid_from")
    )
    messages = grouped.agg(F.max("version").alias("last")).select(
        *_CLOSE_KEY, "last.adj_close", "last.message_id", "valid_from"
    )
    initial_versions = (
        build_initial_closes(prices)
        .select(*_CLOSE_KEY, "adj_close", "message_id", "sent_at")
        .toDF(*messages.columns)
    )
    version_window = Window.partitionBy(*_CLOSE_KEY).orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        initial_versions.union(messages)
        .withColumn("standing", F.lag("adj_close").over(version_window))
        .filter("adj_close IS DISTINCT FROM standing")
        .withColumns(
            {
                "version": F.row_number().over(version_window),
                "valid_to": F.lead("valid_from").over(version_window),
            }
        )
        .drop("standing")
    )


def find_changed_tickers(
    updates: DataFrame,
    merged: DataFrame,
    calendar: DataFrame,
    anchor: str = DEFAULTS.anchor,
) -> DataFrame:
    """Find tickers whose returns the updates may change, with the earliest affected date as `since`.

    `merged` and `calendar` are the post-merge state. `merged` must cover at least the anchor's update dates, and
    `calendar` all update dates. An anchor close on a new date affects every ticker with a close on that date. The
    pre-merge state isn't needed, so replaying a batch after a crash detects the same changes.
    """
    anchor_updates = updates.filter(F.col("ticker") == anchor)
    new_dates = merged.filter("origin = 'inserted'").join(
        anchor_updates, ["ticker", "date"], "left_semi"
    )
    key_exprs = "ticker", "date AS price_date"
    new_session_closes = align_to_calendar(
        merged.selectExpr(*key_exprs), new_dates.selectExpr("date AS price_date")
    )
    updated_closes = align_to_calendar(updates.selectExpr(*key_exprs), calendar)
    return (
        new_session_closes.unionByName(updated_closes)
        .groupBy("ticker")
        .agg(F.min("price_date").alias("since"))
    )


def get_ticker_date_ranges(
    closes: DataFrame, existing_ranges: DataFrame | None = None
) -> DataFrame:
    """Return the `first_date` and `last_date` of each ticker's closes, merged with any `existing_ranges`."""
    ranges = closes.selectExpr("ticker", "date AS first_date", "date AS last_date")
    agg_exprs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return (
        (ranges.unionByName(existing_ranges) if existing_ranges else ranges)
        .groupBy("ticker")
        .agg(*agg_exprs)
    )


def filter_unapplied_updates(updates: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep updates that are newer than the message, if any, already applied to their close in `prices`."""
    current_versions = prices.filter("sent_at IS NOT NULL").selectExpr(
        *_CLOSE_KEY, "(sent_at, message_id) AS standing"
    )
    joined = updates.join(current_versions, _CLOSE_KEY, "left")
    return joined.filter("standing IS NULL OR standing < (sent_at, message_id)").drop(
        "standing"
    )


def find_earliest_changes(
    updates: DataFrame, prices: DataFrame, anchor: str = DEFAULTS.anchor
) -> DataFrame:
    """Find the earliest date (`since`) on which the updates change each ticker's returns.

    `prices` is the pre-update state and must cover at least the update dates. Closes outside the trading calendar
    are ignored. An anchor close on a new date affects every ticker with a close on that date.
    """
    old_closes = clean_prices(prices).select("ticker", "price_date")
    new_closes = updates.selectExpr("ticker", "date AS price_date")
    old_sessions, updated_sessions = (
        build_trading_calendar(closes, anchor) for closes in (old_closes, new_closes)
    )
    new_session_closes = align_to_calendar(
        old_closes, updated_sessions.subtract(old_sessions)
    )
    updated_closes = align_to_calendar(new_closes, old_sessions.union(updated_sessions))
    return (
        new_session_closes.union(updated_closes)
        .groupBy("ticker")
        .agg(F.min("price_date").alias("since"))
    )


def with_pair_date_ranges(pairs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Add each pair's overlapping date range (`born` to `ended`) and earliest changed date (`since`).

    `tickers` must have `first_date`, `last_date` and `since`. Pairs with an unpriced ticker are dropped.
    `since` is null if either ticker's history ends before the change.
    """
    enriched = with_ticker_attributes(
        pairs, tickers.selectExpr("ticker", "(first_date, last_date, since)")
    )
    since = "least(fact_a.since, fact_b.since)"
    end_date = "least(fact_a.last_date, fact_b.last_date)"
    return enriched.dropna(subset=["fact_a", "fact_b"]).selectExpr(
        *pairs.columns,
        "greatest(fact_a.first_date, fact_b.first_date) AS born",
        f"{end_date} AS ended",
        f"IF({since} <= {end_date}, {since}, NULL) AS since",
    )


def flag_message_health(feed: DataFrame) -> DataFrame:
    """Flag invalid and late messages and truncate `sent_at` to the hour. A redelivery produces an identical row."""
    return validate_messages(feed).selectExpr(
        "message_id",
        "ticker",
        "timestampadd(HOUR, hour(sent_at), date(sent_at)::timestamp_ntz) AS hour_start",
        "reason IS NOT NULL AS is_unusable",
        f"sent_at > bar_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
    )


def aggregate_hourly_health(messages: DataFrame) -> DataFrame:
    """Count total, invalid and late messages and exact distinct tickers per hour. Expects deduplicated messages."""
    return messages.groupBy("hour_start").agg(
        F.count("*").alias("n_messages"),
        F.count_if("is_unusable").alias("n_unusable"),
        F.count_if("is_late").alias("n_late"),
        F.count_distinct("ticker").alias("n_tickers"),
    )
