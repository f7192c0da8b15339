"""Analysis of stress episodes, decoupling leaders and followers, and known market events."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.operators.decoupling import MEMBER_KEY
from lockstep.operators.partitioning import salted_join
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.series import window_by_date, with_run_start
from lockstep.sources.scratch import materialize

EPISODE_KEY = [*GAUGE_KEYS, "start_date"]


def _filter_stress_days(regimes: DataFrame) -> DataFrame:
    is_stress = F.col("regime") == "STRESS"
    with_last_flag = regimes.withColumn(
        "is_last", F.lead("price_date").over(window_by_date(*GAUGE_KEYS)).isNull()
    )
    return with_run_start(with_last_flag, GAUGE_KEYS, is_stress).filter(is_stress)


def find_stress_episodes(regimes: DataFrame) -> DataFrame:
    """Group consecutive STRESS rows into episodes, with each episode's peak and whether it is still open."""
    return (
        _filter_stress_days(regimes)
        .groupBy(*EPISODE_KEY)
        .agg(
            F.expr("max(price_date) AS end_date"),
            F.expr("count(*) AS n_days"),
            F.expr("min_by(price_date, (-corr_zscore, price_date)) AS peak_date"),
            F.expr("max(corr_zscore) AS peak_zscore"),
            F.expr("max(is_last) AS is_open"),
        )
    )


def build_regime_alerts(regimes: DataFrame) -> DataFrame:
    """Return an alert for each day on which a universe enters or leaves STRESS."""
    return (
        regimes.withColumn(
            "previous_regime", F.lag("regime").over(window_by_date(*GAUGE_KEYS))
        )
        .filter("(regime = 'STRESS') != (previous_regime = 'STRESS')")
        .withColumn(
            "alert", F.expr("IF(regime = 'STRESS', 'stress_start', 'stress_end')")
        )
        .select(
            *GAUGE_KEYS,
            "price_date",
            "alert",
            "previous_regime",
            "regime",
            "corr_zscore",
        )
    )


def count_regime_transitions(regimes: DataFrame) -> DataFrame:
    """Count regime transitions between consecutive rows. `share` is the fraction of all transitions from that regime."""
    transitions = (
        regimes.withColumn(
            "next_regime", F.lead("regime").over(window_by_date(*GAUGE_KEYS))
        )
        .filter("regime != 'WARMUP' AND next_regime != 'WARMUP'")
        .groupBy(*GAUGE_KEYS, "regime", "next_regime")
        .agg(F.count("*").alias("n_days"))
    )
    return transitions.withColumn(
        "share",
        F.col("n_days")
        / F.sum("n_days").over(Window.partitionBy(*GAUGE_KEYS, "regime")),
    )


def rank_by_first_decoupling(regimes: DataFrame, flags: DataFrame) -> DataFrame:
    """Rank the assets flagged during each episode by the date of their first decoupling flag in it."""
    # Episodes per gauge are bounded by the calendar, so scanning them per flag is cheap. A hash join avoids sorting flags.
    episodes = (
        find_stress_episodes(regimes)
        .select(*EPISODE_KEY, "end_date")
        .hint("shuffle_hash")
    )
    episode_flags = (
        flags.filter("decoupling_flag")
        .join(episodes, GAUGE_KEYS)
        .filter("price_date BETWEEN start_date AND end_date")
    )
    decouplers = episode_flags.groupBy(*EPISODE_KEY, "ticker").agg(
        F.expr("min(price_date) AS first_flag_date"),
        F.expr("datediff(min(price_date), start_date) AS days_after_start"),
        F.expr("count(*) AS n_flag_days"),
    )
    rank_window = Window.partitionBy(*EPISODE_KEY).orderBy("first_flag_date")
    return decouplers.withColumn("move_order", F.rank().over(rank_window).cast("long"))


def count_decoupling_followers(flags: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Count how often one asset's decoupling onset is followed by another's within `max_lag_days` calendar days.

    To allow an equi-join, each onset is exploded into its preceding days, back to the asset's previous onset at most.
    A leader's onset therefore matches only each follower's next onset. Nothing that scales with the onsets is broadcast.
    """
    member_window = window_by_date(*MEMBER_KEY)
    onsets = materialize(
        flags.withColumn(
            "was_flagged", F.lag("decoupling_flag", default=False).over(member_window)
        )
        .filter("decoupling_flag AND NOT was_flagged")
        .select(
            *MEMBER_KEY,
            "price_date",
            F.datediff("price_date", F.lag("price_date").over(member_window)).alias(
                "pause"
            ),
            F.count("*").over(Window.partitionBy(*MEMBER_KEY)).alias("n_onsets"),
        )
    )
    leaders = onsets.selectExpr(
        *GAUGE_KEYS, "ticker AS leader", "price_date AS onset_date", "n_onsets"
    )
    followers = onsets.selectExpr(
        *GAUGE_KEYS,
        "ticker AS follower",
        "price_date",
        f"explode(sequence(1, least(pause, {max_lag_days}))) AS lag_days",
    ).withColumn("onset_date", F.expr("price_date - lag_days"))
    follow_stats = (
        salted_join(
            leaders,
            followers,
            [*GAUGE_KEYS, "onset_date"],
            salt_by="leader",
            multiplies=True,
        )
        .filter("leader != follower")
        .groupBy(*GAUGE_KEYS, "leader", "follower", "n_onsets")
        .agg(F.count("*").alias("n_followed"), F.avg("lag_days").alias("avg_lag_days"))
    )
    return follow_stats.selectExpr(
        *GAUGE_KEYS,
        "leader",
        "follower",
        "n_onsets",
        "n_followed",
        "n_followed / n_onsets AS follow_rate",
        "avg_lag_days",
    )


def expand_event_days(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each event into its trading days. A null end date is open-ended; a null start date yields no rows.

    Events and days are binned by decade to turn the range join into an equi-join.
    """
    periods = events.selectExpr(
        "event_id", "start_date", "nvl(end_date, DATE '9999-12-31') AS end_date"
    )
    by_decade = periods.filter("start_date <= end_date").withColumn(
        "decade",
        F.expr("explode(sequence(year(start_date) DIV 10, year(end_date) DIV 10))"),
    )
    return (
        by_decade.join(
            F.broadcast(
                calendar.withColumn("decade", F.expr("year(price_date) DIV 10"))
            ),
            "decade",
        )
        .filter("price_date BETWEEN start_date AND end_date")
        .select("event_id", "price_date")
    )


def summarize_events(
    regimes: DataFrame, flags: DataFrame, event_days: DataFrame
) -> DataFrame:
    """Summarize the stress gauge over each event's days and identify the first asset to decouple."""
    group_keys = ["event_id", *GAUGE_KEYS]
    stress_stats = (
        regimes.join(event_days, "price_date")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(regime = 'STRESS') AS n_stress_days"),
            F.expr(
                "min(price_date) FILTER (WHERE regime = 'STRESS') AS first_stress_date"
            ),
            F.expr("max(corr_zscore) AS peak_zscore"),
        )
    )
    first_decouplers = (
        flags.filter("decoupling_flag")
        .join(event_days, "price_date")
        .groupBy(*group_keys)
        .agg(
            F.expr(
                "min((price_date, decoupling_rank, ticker)).ticker AS first_decoupler"
            )
        )
    )
    return stress_stats.join(first_decouplers, group_keys, "left")


def sweep_thresholds(
    scores: DataFrame,
    event_days: DataFrame,
    windows: Sequence[int],
    lookbacks: Sequence[int],
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute precision and recall of stress days against event days, with a row for every parameter combination."""
    param_cols = ["window_days", "lookback", "threshold"]
    # Small enough to broadcast: at most one row per calendar date.
    event_labels = F.broadcast(
        event_days.selectExpr("price_date", "true AS in_event").distinct()
    )
    counts = (
        scores.filter("corr_zscore IS NOT NULL")
        .join(event_labels, "price_date", "left")
        .withColumn(
            "threshold",
            F.explode(F.lit([float(threshold) for threshold in thresholds])),
        )
        .groupBy(*param_cols)
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("count_if(corr_zscore >= threshold) AS n_stress"),
            F.expr("count_if(in_event) AS n_event"),
            F.expr("count_if(in_event AND corr_zscore >= threshold) AS n_hits"),
        )
    )
    values_sql = ", ".join(
        f"({w}, {n}, {t}D)" for w, n, t in product(windows, lookbacks, thresholds)
    )
    param_grid = scores.sparkSession.sql(f"VALUES {values_sql}").toDF(*param_cols)
    return (
        param_grid.join(counts, param_cols, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(n_hits, n_stress) AS hit_precision",
            "try_divide(n_hits, n_event) AS hit_recall",
        )
    )
