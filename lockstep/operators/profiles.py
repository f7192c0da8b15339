"""Correlate every priced ticker with the whole market without generating pairs.

A ticker's profile is its return vector over a window of consecutive sessions, zero-filled, mean-centred
and L2-normalized. The correlation of two tickers is then the dot product of their profiles.
The sum of one ticker's correlations therefore follows from its dot product with the market's summed
profile, and the sum over all pairs follows from the norm of that summed profile.

A ticker has a profile if it has a return on the window's last session and one on or before its first,
and its returns are not constant. `histories` are return arrays indexed by `sessions_ago`.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.signals import signal_bucket, zscore
from lockstep.functions.vectors import from_matrix, squared_l2_norm, vector_sum
from lockstep.operators.ranking import with_overall_rank
from lockstep.operators.returns import (
    align_to_calendar,
    compute_log_returns,
    pack_returns,
)

_TICKER_BATCH_SIZE = 1_000
_PROFILE_BATCH_SIZE = 20_000


def compute_latest_profiles(
    clean_prices: DataFrame, sessions: DataFrame, length: int = DEFAULTS.report_window
) -> DataFrame:
    """Compute each ticker's `profile` and underlying `returns` over the last `length` sessions, newest first."""
    # Reduce older history before the shuffle to its last close and its first date, which shows if an earlier return exists.
    grouped_by_slot = align_to_calendar(clean_prices, sessions).groupBy(
        "ticker", F.expr(f"least(sessions_ago, {length}) AS slot")
    )
    slot_bounds = grouped_by_slot.agg(
        F.expr("max(struct(price_date, adj_close)) AS last"),
        F.expr("min(price_date) AS first_date"),
    )
    closes = slot_bounds.selectExpr(
        "ticker",
        "slot",
        "last.adj_close",
        "explode(array_distinct(array(first_date, last.price_date))) AS price_date",
    )
    # Subtract the first return before centring to preserve precision for near-constant series such as cash.
    return (
        pack_returns(compute_log_returns(closes), "slot")
        .filter(f"returns[0] IS NOT NULL AND size(returns) >= {length}")
        .withColumn(
            "returns",
            F.expr(
                f"transform(slice(returns, 1, {length}), value -> coalesce(value, 0))"
            ),
        )
        .filter("array_min(returns) < array_max(returns)")
        .withColumn(
            "profile", F.expr("transform(returns, value -> value - returns[0])")
        )
        .withColumn(
            "mean",
            F.expr(
                f"aggregate(profile, 0D, (total, value) -> total + value) / {length}"
            ),
        )
        .withColumn(
            "profile",
            F.expr(
                f"zip_with(profile, array_repeat(mean, {length}), (value, by) -> value - by)"
            ),
        )
        .withColumn("norm", F.sqrt(squared_l2_norm(F.col("profile"))))
        .withColumn(
            "profile",
            F.expr(
                f"zip_with(profile, array_repeat(norm, {length}), (value, by) -> value / by)"
            ),
        )
        .select("ticker", "returns", "profile")
    )


class _ProfileWindows:
    """Index of all windows that have a profile in a batch of histories, by `ticker` (row index) and `session`."""

    def __init__(self, histories: pa.ListArray, length: int):
        returns = histories.flatten().to_numpy(zero_copy_only=False)
        ticker_indices = pc.list_parent_indices(histories).to_numpy()
        sizes = histories.value_lengths().to_numpy()
        sessions_ago = (
            np.arange(len(returns)) - (sizes.cumsum() - sizes)[ticker_indices]
        )
        self._length = length
        self._returns = np.nan_to_num(returns)
        n_changes = np.cumsum(np.diff(self._returns, prepend=0) != 0)
        starts = np.flatnonzero(
            ~np.isnan(returns) & (sessions_ago + length <= sizes[ticker_indices])
        )
        self._starts = starts[n_changes[starts + length - 1] > n_changes[starts]]
        self.ticker, self.session = (
            ticker_indices[self._starts],
            sessions_ago[self._starts],
        )

    def latest(self, sessions: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and 0-based recency of the last `n` windows in `sessions`, per ticker with one at session 0."""
        indices = np.flatnonzero(np.isin(self.session, sessions))
        latest_positions = np.searchsorted(self.ticker[indices], self.ticker[indices])
        recency = np.arange(len(indices)) - latest_positions
        mask = (recency < n) & (self.session[indices][latest_positions] == 0)
        return indices[mask], recency[mask]

    def profiles(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the given window indices and their profiles in chunks of up to _PROFILE_BATCH_SIZE."""
        for offset in range(0, len(indices), _PROFILE_BATCH_SIZE):
            chunk = indices[offset : offset + _PROFILE_BATCH_SIZE]
            centred = self._returns[self._starts[chunk, None] + np.arange(self._length)]
            centred = centred - centred[:, :1]
            centred -= centred.mean(axis=1, keepdims=True)
            yield chunk, centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(i, _TICKER_BATCH_SIZE)
        for batch in batches
        for i in range(0, len(batch), _TICKER_BATCH_SIZE)
    )


def aggregate_market_profiles(
    histories: DataFrame, windows: Sequence[int], sessions: np.ndarray | None = None
) -> DataFrame:
    """Count (`n_tickers`) and sum (`total`) profiles per window and `sessions_ago`, optionally limited to `sessions`.

    Each task pre-aggregates its profiles before the shuffle. Sessions with fewer than two profiles are dropped.
    """

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, length in (
            (batch, length) for batch in _split_batches(batches) for length in windows
        ):
            profile_windows = _ProfileWindows(batch["returns"], length)
            sorted_indices = np.argsort(profile_windows.session, kind="stable")
            if sessions is not None:
                sorted_indices = sorted_indices[
                    np.isin(profile_windows.session[sorted_indices], sessions)
                ]
            for chunk, profiles in profile_windows.profiles(sorted_indices):
                end_sessions, group_starts, counts = np.unique(
                    profile_windows.session[chunk].astype(np.int32),
                    True,
                    return_counts=True,
                )
                columns = [
                    np.full_like(end_sessions, length),
                    end_sessions,
                    counts,
                    from_matrix(np.add.reduceat(profiles, group_starts)),
                ]
                yield pa.record_batch(
                    columns, ["window_days", "sessions_ago", "n_tickers", "total"]
                )

    return (
        histories.select("returns")
        .mapInArrow(
            sum_profiles,
            "window_days int, sessions_ago int, n_tickers long, total array<double>",
        )
        .groupBy("window_days", "sessions_ago")
        .agg(
            F.sum("n_tickers").alias("n_tickers"),
            vector_sum("total", max(windows)).alias("total"),
        )
        .filter("n_tickers >= 2")
    )


def compute_market_avg_corr(
    histories: DataFrame, sessions: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute the exact daily mean correlation over all pairs of tickers that have a profile."""
    n = F.col("n_tickers")
    daily_totals = aggregate_market_profiles(histories, windows).join(
        F.broadcast(sessions), "sessions_ago"
    )
    return daily_totals.select(
        "price_date",
        "window_days",
        "n_tickers",
        F.expr("n_tickers * (n_tickers - 1) DIV 2 AS n_pairs"),
        ((squared_l2_norm(F.col("total")) / n - 1) / (n - 1)).alias("avg_corr"),
    )


def _find_sessions_with_min_count(
    histories: DataFrame,
    length: int,
    select_sessions: Callable[[_ProfileWindows], np.ndarray],
    min_count: int,
) -> np.ndarray:
    """Collect the sessions that `select_sessions` returns at least `min_count` times. Bounded by the calendar length."""

    def count_sessions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            session_counts = np.unique(
                select_sessions(_ProfileWindows(batch["returns"], length)),
                return_counts=True,
            )
            yield pa.record_batch(list(session_counts), ["session", "n"])

    counts = (
        histories.select("returns")
        .mapInArrow(count_sessions, "session long, n long")
        .groupBy("session")
        .sum("n")
    )
    return counts.filter(F.col("sum(n)") >= min_count).toArrow()["session"].to_numpy()


def compute_recent_asset_avg_corr(
    histories: DataFrame, length: int, n_values: int
) -> DataFrame:
    """Compute the last `n_values` of `asset_avg_corr`, by 0-based `recency`, for tickers with one on the latest session.

    The required sessions are identified first, so profiles are only built for those sessions.
    """
    active_histories = histories.filter("returns[0] IS NOT NULL")
    shared_sessions = _find_sessions_with_min_count(
        histories, length, lambda windows: windows.session, 2
    )
    required_sessions = _find_sessions_with_min_count(
        active_histories,
        length,
        lambda windows: windows.session[windows.latest(shared_sessions, n_values)[0]],
        1,
    )
    counts = np.zeros(required_sessions.max(initial=0) + 1)
    totals = np.zeros((required_sessions.max(initial=0) + 1, length))
    for row in aggregate_market_profiles(
        histories, [length], required_sessions
    ).collect():
        counts[row.sessions_ago], totals[row.sessions_ago] = row.n_tickers, row.total

    def compute_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            profile_windows = _ProfileWindows(batch["returns"], length)
            indices, recency = profile_windows.latest(shared_sessions, n_values)
            for chunk, profiles in profile_windows.profiles(indices):
                end_sessions = profile_windows.session[chunk]
                avg_corrs = ((profiles * totals[end_sessions]).sum(axis=1) - 1) / (
                    counts[end_sessions] - 1
                )
                columns = [
                    batch["ticker"].take(profile_windows.ticker[chunk]),
                    recency[np.searchsorted(indices, chunk)],
                    avg_corrs,
                ]
                yield pa.record_batch(columns, ["ticker", "recency", "asset_avg_corr"])

    return active_histories.mapInArrow(
        compute_averages, "ticker string, recency long, asset_avg_corr double"
    )


def rank_market_decouplers(
    avg_corrs: DataFrame,
    sessions: DataFrame,
    threshold: float = DEFAULTS.signal_threshold,
) -> DataFrame:
    """Rank all tickers by the z-score of their latest average correlation against their earlier values."""
    ticker_stats = avg_corrs.groupBy("ticker").agg(
        F.expr("min(recency) AS sessions_ago"),
        F.expr("max(asset_avg_corr) FILTER (WHERE recency = 0) AS asset_avg_corr"),
        F.expr("avg(asset_avg_corr) FILTER (WHERE recency > 0) AS baseline_corr"),
        F.expr(
            "stddev_samp(asset_avg_corr) FILTER (WHERE recency > 0) AS baseline_std"
        ),
    )
    scored = (
        ticker_stats.filter("baseline_corr IS NOT NULL")
        .join(F.broadcast(sessions), "sessions_ago")
        .withColumn(
            "decoupling_zscore",
            zscore(*map(F.col, ["asset_avg_corr", "baseline_corr", "baseline_std"])),
        )
    )
    return with_overall_rank(scored, "decoupling_zscore", "decoupling_rank").select(
        "price_date",
        "ticker",
        "asset_avg_corr",
        "baseline_corr",
        "decoupling_zscore",
        "decoupling_rank",
        signal_bucket(F.col("decoupling_zscore"), threshold).alias("signal"),
    )
