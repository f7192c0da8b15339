"""The stress gauge: a universe's mean pairwise correlation, compared with its own trailing year.

In a crisis, assets that usually offset each other fall together, so the mean rises far above its baseline.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.signals import regime_label, stress_zscore
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.operators.trailing import with_trailing_mean_and_std

GAUGE_KEYS = ["universe_id", "window_days"]


def daily_corr_stats(correlations: DataFrame) -> DataFrame:
    """Compute daily correlation statistics per universe and window. Only `n_pairs` includes null correlations."""
    return correlations.groupBy("universe_id", "price_date", "window_days").agg(
        F.expr("avg(correlation) AS avg_corr"),
        F.expr("stddev_samp(correlation) AS corr_dispersion"),
        F.expr("min(correlation) AS min_corr"),
        F.expr("max(correlation) AS max_corr"),
        F.expr("count(*) AS n_pairs"),
    )


def compute_avg_corr_from_totals(member_totals: DataFrame) -> DataFrame:
    """Compute the daily `avg_corr` from per-member totals, which count every pair twice."""
    return member_totals.groupBy("universe_id", "price_date", "window_days").agg(
        F.expr("try_divide(sum(total_corr), sum(n_known)) AS avg_corr")
    )


def with_trailing_stats(
    gauge: DataFrame, lookback: int = DEFAULTS.stress_lookback
) -> DataFrame:
    """Add `roll_mean`, `roll_std` and `roll_n` over the last `lookback` rows, including the current row."""
    stats = with_trailing_mean_and_std(
        repartition_by_keys(gauge, *GAUGE_KEYS), GAUGE_KEYS, "avg_corr", [lookback]
    )
    return stats.selectExpr(
        *gauge.columns, "mean AS roll_mean", "std AS roll_std", "n AS roll_n"
    )


def classify_stress_regimes(
    gauge: DataFrame,
    lookback: int = DEFAULTS.stress_lookback,
    min_rows: int = DEFAULTS.stress_min_rows,
    threshold: float = DEFAULTS.stress_threshold,
) -> DataFrame:
    """Add the trailing statistics, the z-score and the regime to the daily gauge."""
    zscore = stress_zscore(
        *map(F.col, ["avg_corr", "roll_mean", "roll_std", "roll_n"]), min_rows
    )
    return (
        with_trailing_stats(gauge, lookback)
        .withColumn("corr_zscore", zscore)
        .withColumn("regime", regime_label(F.col("corr_zscore"), threshold))
        .drop("roll_n")
    )


def compute_zscores_by_lookback(
    gauge: DataFrame, lookbacks: Sequence[int], min_rows: int = DEFAULTS.stress_min_rows
) -> DataFrame:
    """Compute the gauge's `corr_zscore` for each `lookback` in a single pass over the series."""
    stats = with_trailing_mean_and_std(
        repartition_by_keys(gauge, *GAUGE_KEYS), GAUGE_KEYS, "avg_corr", lookbacks
    )
    zscore = stress_zscore(*map(F.col, ["avg_corr", "mean", "std", "n"]), min_rows)
    return stats.select(*gauge.columns, "lookback", zscore.alias("corr_zscore"))
