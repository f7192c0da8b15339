"""Decoupling and contagion signals for the assets in a universe.

Each asset's mean correlation with the other members is compared with its own trailing baseline.
A sharp drop signals decoupling and a sharp rise signals contagion.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.signals import decoupling_scores, signal_flags
from lockstep.operators.correlation import drop_partial_windows
from lockstep.operators.pairs import PAIR_KEYS
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.operators.ranking import rank_within
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.series import (
    drop_warmup,
    get_last_n_rows,
    filter_to_latest_date,
)
from lockstep.operators.trailing import stack_windows, with_trailing_mean_and_std

MEMBER_KEY = ["ticker", *GAUGE_KEYS]
LEADERBOARD_COLUMNS = [
    "universe_id",
    "price_date",
    "decoupling_rank",
    "ticker",
    "asset_avg_corr",
    "baseline_corr",
    "decoupling_score",
    "decoupling_zscore",
    "decoupling_flag",
    "contagion_flag",
]


def to_directed_pairs(correlations: DataFrame) -> DataFrame:
    """Unpivot each pair into two rows, one with each asset as the `ticker`."""
    return correlations.selectExpr("*", "stack(2, ticker_a, ticker_b) AS ticker").drop(
        *PAIR_KEYS
    )


def member_totals(correlations: DataFrame) -> DataFrame:
    """Compute the daily sum and count of each member's non-null correlations with the other members."""
    return (
        to_directed_pairs(correlations)
        .groupBy("universe_id", "price_date", "window_days", "ticker")
        .agg(
            F.sum("correlation").alias("total_corr"),
            F.count("correlation").alias("n_known"),
        )
    )


def member_totals_from_wide(
    correlations: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute `member_totals` from `wide_correlations`, aggregating and shuffling all of a day's windows in one row."""
    agg_exprs = []
    for n in windows:
        full_window_corr = F.when(F.col(f"n_{n}") == n, F.col(f"correlation_{n}"))
        agg_exprs += [
            F.sum(full_window_corr).alias(f"total_corr_{n}"),
            F.count(full_window_corr).alias(f"n_known_{n}"),
        ]
        agg_exprs.append(F.max(f"n_{n}").alias(f"n_{n}"))
    wide_totals = (
        to_directed_pairs(correlations)
        .groupBy("universe_id", "price_date", "ticker")
        .agg(*agg_exprs)
    )
    totals = drop_partial_windows(stack_windows(wide_totals, windows))
    return totals.select(
        "universe_id", "price_date", "window_days", "ticker", "total_corr", "n_known"
    )


def asset_avg_corr(totals: DataFrame) -> DataFrame:
    """Compute each member's daily mean correlation with the other members, or null if all are null."""
    return totals.withColumn(
        "asset_avg_corr", F.try_divide("total_corr", "n_known")
    ).drop("total_corr", "n_known")


def with_lagged_baseline(
    averages: DataFrame, lookback: int = DEFAULTS.baseline_lookback
) -> DataFrame:
    """Add `baseline_corr` and `baseline_std` over the `lookback` rows preceding the current row.

    A universe's members share a partition, so daily ranking needs no further shuffle. Even in a large universe, the
    member count is only about the square root of the pair count, and the pairs were distributed across all tasks.
    """
    stats = with_trailing_mean_and_std(
        repartition_by_keys(averages, *GAUGE_KEYS),
        MEMBER_KEY,
        "asset_avg_corr",
        [lookback],
        include_today=False,
    )
    return stats.selectExpr(
        *averages.columns, "mean AS baseline_corr", "std AS baseline_std"
    )


def get_latest_baselines(
    averages: DataFrame, lookback: int = DEFAULTS.baseline_lookback
) -> DataFrame:
    """Compute each member's latest `with_lagged_baseline` row using a simple aggregation of the preceding rows."""
    return (
        get_last_n_rows(averages, MEMBER_KEY, lookback + 1)
        .groupBy(MEMBER_KEY)
        .agg(
            F.max("price_date").alias("price_date"),
            F.expr("max(asset_avg_corr) FILTER (WHERE recency = 1) AS asset_avg_corr"),
            F.expr("avg(asset_avg_corr) FILTER (WHERE recency > 1) AS baseline_corr"),
            F.expr(
                "stddev_samp(asset_avg_corr) FILTER (WHERE recency > 1) AS baseline_std"
            ),
        )
        .select(*averages.columns, "baseline_corr", "baseline_std")
    )


def score_decoupling(baselines: DataFrame) -> DataFrame:
    """Score each row's deviation from its baseline, dropping warm-up rows that have none."""
    scores = decoupling_scores(
        *map(F.col, ["asset_avg_corr", "baseline_corr", "baseline_std"])
    )
    return (
        drop_warmup(baselines, "baseline_corr")
        .select("*", *scores)
        .drop("baseline_std")
    )


def rank_decouplers(scores: DataFrame) -> DataFrame:
    """Add the daily `decoupling_rank` within each universe, where 1 is the sharpest drop."""
    # Sorting only compares full rows when the first key ties, so use a packed key that distinguishes most groups.
    sort_prefix = F.expr(
        "shiftleft(window_days::long, 52) ^ shiftleft(unix_date(price_date)::long, 32) ^ universe_id"
    )
    rank = rank_within(["packed", "price_date", *GAUGE_KEYS], "decoupling_zscore")
    return (
        scores.withColumn("packed", sort_prefix)
        .withColumn("decoupling_rank", rank)
        .drop("packed")
    )


def add_decoupling_flags(
    scores: DataFrame, threshold: float = DEFAULTS.signal_threshold
) -> DataFrame:
    """Add the daily rank and the decoupling and contagion flags to scored rows."""
    return rank_decouplers(scores).select(
        "*", *signal_flags(F.col("decoupling_zscore"), threshold)
    )


def get_latest_snapshot(scores: DataFrame) -> DataFrame:
    """Return the member rows for the latest date of each universe and window."""
    return filter_to_latest_date(
        get_last_n_rows(scores, MEMBER_KEY, 1).drop("recency"), GAUGE_KEYS
    )


def build_decoupling_leaderboard(
    latest_scores: DataFrame, threshold: float = DEFAULTS.signal_threshold
) -> DataFrame:
    """Rank and flag the latest scores for a single window."""
    return add_decoupling_flags(latest_scores, threshold).select(*LEADERBOARD_COLUMNS)
