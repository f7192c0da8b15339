"""Compute pair returns for only the most recent part of each history, for latest-day reports.

A pair's history ends no later than the earlier of its tickers' last closes. Before that, its gaps are limited to the
sessions that either ticker missed. Each ticker's last session and missed-session count therefore give a date range
guaranteed to contain the pair's latest rows, even after a multi-year trading halt. Prices outside a ticker's overall
date range are filtered out before returns are computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators import returns
from lockstep.operators.pairs import (
    PAIR_KEYS,
    join_pair_histories,
    join_pair_returns_for_years,
)
from lockstep.sources.scratch import materialize


def _compute_session_coverage(prices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each ticker's `first` and `last` session and the number `missed` between. Bitmaps deduplicate closes."""
    bucket_stats = (
        returns.align_to_calendar(prices, sessions)
        .groupBy("ticker", F.expr("sessions_ago DIV 64"))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, sessions_ago % 64))) AS n_closes"),
            F.max("sessions_ago").alias("first"),
            F.min("sessions_ago").alias("last"),
        )
    )
    stats_sql = "struct(max(first) AS first, min(last) AS last, max(first) - min(last) + 1 - sum(n_closes) AS missed)"
    return bucket_stats.groupBy("ticker").agg(F.expr(stats_sql).alias("returns"))


def find_recent_date_ranges(
    prices: DataFrame, sessions: DataFrame, pairs: DataFrame, n_rows: int
) -> DataFrame:
    """Add a `first_day` and `last_day` to each tiled pair, covering the closes needed for its last `n_rows` returns."""
    coverage = join_pair_histories(
        _compute_session_coverage(prices, sessions), pairs
    ).withColumnsRenamed({"returns_a": "a", "returns_b": "b"})
    last_sql = "greatest(a.last, b.last)"
    first_sql = f"int(least({last_sql} + {n_rows} + a.missed + b.missed, greatest(a.first, b.first)))"
    passthrough_cols = [name for name in pairs.columns if name != "tile"]
    # A lane number is also a valid tile ID that maps back to the same lane.
    date_ranges = coverage.selectExpr(
        "lane AS tile",
        *passthrough_cols,
        f"{first_sql} AS first",
        f"{last_sql} AS last",
    )
    for bound in "first", "last":
        date_lookup = sessions.selectExpr(
            f"sessions_ago AS {bound}", f"price_date AS {bound}_day"
        )
        date_ranges = date_ranges.join(F.broadcast(date_lookup), bound).drop(bound)
    return date_ranges


def filter_prices_to_date_ranges(
    prices: DataFrame, date_ranges: DataFrame
) -> DataFrame:
    """Filter each ticker's cleaned prices to the overall date range required by its pairs."""
    bounds = (
        date_ranges.selectExpr(
            "explode(array(ticker_a, ticker_b)) AS ticker", "first_day", "last_day"
        )
        .groupBy("ticker")
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    )
    return (
        prices.join(bounds, "ticker")
        .filter("price_date BETWEEN first_day AND last_day")
        .select(prices.columns)
    )


def get_recent_pair_returns(
    prices: DataFrame, sessions: DataFrame, pairs: DataFrame, n_rows: int
) -> DataFrame:
    """Return each tiled pair's latest `join_pair_returns` rows: at least `n_rows`, or all rows if it has fewer."""
    # Collect the calendar once, since it is bounded in size and used several times.
    sessions = sessions.sparkSession.createDataFrame(sessions.toArrow())
    date_ranges = materialize(find_recent_date_ranges(prices, sessions, pairs, n_rows))
    closes = returns.deduplicate_daily_closes(
        filter_prices_to_date_ranges(prices, date_ranges)
    )
    years_sql = "explode(sequence(trunc(first_day, 'year'), last_day, INTERVAL 1 YEAR)) AS new_year"
    pair_years = date_ranges.selectExpr("tile AS lane", *PAIR_KEYS, years_sql)
    pair_returns = join_pair_returns_for_years(
        returns.compute_aligned_returns(closes, sessions.select("price_date")),
        date_ranges,
        pair_years,
    )
    return pair_returns.filter("price_date > first_day").drop("first_day", "last_day")
