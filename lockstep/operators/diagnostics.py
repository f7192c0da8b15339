"""Data quality checks for price issues that distort correlations: gaps, stale closes, outliers and restatements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.operators.partitioning import join_group_aggregates
from lockstep.operators.returns import align_to_calendar
from lockstep.operators.series import window_by_date, with_run_start


def find_calendar_gaps(closes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find runs of missing trading days between each ticker's consecutive closes."""
    ticker_window = window_by_date("ticker")
    return (
        align_to_calendar(closes, sessions)
        .select(
            "ticker",
            F.lag("price_date").over(ticker_window).alias("last_seen"),
            F.col("price_date").alias("next_seen"),
            (F.lag("sessions_ago").over(ticker_window) - F.col("sessions_ago") - 1)
            .cast("long")
            .alias("n_missing"),
        )
        .filter("n_missing > 0")
    )


def find_stale_price_runs(
    returns: DataFrame, min_days: int = 5, shortest_window: int = min(DEFAULTS.windows)
) -> DataFrame:
    """Find runs of unchanged closes. A run spanning a whole window has zero variance, so its correlation is null."""
    is_unchanged = F.col("log_return") == 0
    return (
        with_run_start(returns, ["ticker"], is_unchanged)
        .filter(is_unchanged)
        .groupBy("ticker", "start_date")
        .agg(
            F.max("price_date").alias("end_date"),
            F.count("*").alias("n_days"),
            F.max("adj_close").alias("adj_close"),
            (F.count("*") >= shortest_window).alias("voids_window"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def find_return_outliers(returns: DataFrame, max_deviations: float = 10.0) -> DataFrame:
    """Find returns more than `max_deviations` median absolute deviations (MAD) from their ticker's median.

    Both medians are exact. They reuse the existing partitioning by ticker, and group size is bounded by the calendar.
    """
    ticker_window = Window.partitionBy("ticker")
    deviation = F.col("log_return") - F.col("median_return")
    return (
        returns.select("ticker", "price_date", "log_return")
        .withColumn("median_return", F.median("log_return").over(ticker_window))
        .withColumn("mad", F.median(F.abs(deviation)).over(ticker_window))
        .filter((F.col("mad") > 0) & (F.abs(deviation) > max_deviations * F.col("mad")))
        .withColumn("score", F.try_divide(deviation, "mad"))
    )


def find_excluded_members(
    members: DataFrame, returns: DataFrame, matrix_tickers: DataFrame, window_days: int
) -> DataFrame:
    """Find members missing from their universe's `matrix_tickers`, with the first applicable exclusion `reason`."""
    return_stats = returns.groupBy("ticker").agg(
        F.count("*").alias("n_returns"), F.max("price_date").alias("last_return")
    )
    matrix_dates = matrix_tickers.groupBy("universe_id").agg(
        F.max("price_date").alias("matrix_date")
    )
    excluded = (
        members.select("universe_id", "ticker")
        .distinct()
        .join(matrix_tickers, ["universe_id", "ticker"], "left_anti")
    )
    reason = (
        F.when(F.col("n_returns") == 0, "no_returns")
        .when(F.col("n_returns") < window_days, "short_history")
        .when(F.col("last_return") < F.col("matrix_date"), "stale")
        .otherwise("too_few_common_days")
    )
    enriched = join_group_aggregates(
        join_group_aggregates(excluded, return_stats, ["ticker"], "left"),
        matrix_dates,
        ["universe_id"],
        "left",
    )
    return enriched.fillna(0, ["n_returns"]).withColumn("reason", reason)


def find_price_restatements(old_closes: DataFrame, new_closes: DataFrame) -> DataFrame:
    """Count added, removed, unchanged and restated closes per ticker, with the restated date range and median ratio."""
    old = old_closes.selectExpr("ticker", "price_date", "adj_close AS old")
    new = new_closes.selectExpr("ticker", "price_date", "adj_close AS new")
    return (
        old.join(new, ["ticker", "price_date"], "full")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(old IS NULL) AS n_added"),
            F.expr("count_if(new IS NULL) AS n_removed"),
            F.expr("count_if(old = new) AS n_same"),
            F.expr("count_if(old != new) AS n_restated"),
            F.expr("min(price_date) FILTER (WHERE old != new) AS first_restated"),
            F.expr("max(price_date) FILTER (WHERE old != new) AS last_restated"),
            F.expr("median(new / old) FILTER (WHERE old != new) AS median_ratio"),
        )
    )
