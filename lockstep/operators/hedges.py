"""Hedge effectiveness metrics: correlation extremes, sign changes and behavior under market stress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.labels import normalize_asset_class
from lockstep.operators.correlation import drop_partial_windows
from lockstep.operators.pairs import (
    PAIR_KEYS,
    join_pair_returns,
    get_series_keys,
    with_ticker_attributes,
)
from lockstep.operators.partitioning import salted_join, repartition_by_keys
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.series import window_by_date
from lockstep.operators.trailing import (
    split_high_low,
    stack_windows,
    with_trailing_sums,
)
from lockstep.sources.scratch import materialize

# Tolerance within which two correlations are treated as equal.
CORRELATION_EPSILON = 1e-9
# Kept low because the join expands each holding to one row per day of its ticker's history.
_HOLDINGS_PER_SALT = 100


def compute_pair_corr_extremes(correlations: DataFrame) -> DataFrame:
    """Return each pair's minimum and maximum correlation per window, with the first date each was reached."""
    keys = [*get_series_keys(correlations), "window_days"]
    pair_window = Window.partitionBy(*keys)
    with_bounds = correlations.filter("correlation IS NOT NULL").withColumns(
        {
            "low": F.min("correlation").over(pair_window),
            "high": F.max("correlation").over(pair_window),
        }
    )
    extremes = with_bounds.groupBy(*keys).agg(
        F.expr("min(low) AS min_corr"),
        F.expr(
            f"min(price_date) FILTER (WHERE correlation - low <= {CORRELATION_EPSILON}) AS min_date"
        ),
        F.expr("max(high) AS max_corr"),
        F.expr(
            f"min(price_date) FILTER (WHERE high - correlation <= {CORRELATION_EPSILON}) AS max_date"
        ),
    )
    return extremes.select(
        *PAIR_KEYS, "window_days", "min_corr", "min_date", "max_corr", "max_date"
    )


def find_correlation_sign_changes(correlations: DataFrame) -> DataFrame:
    """Return the dates on which each pair's correlation changed sign. Expects rows for a single window length."""
    pair_window = window_by_date(*get_series_keys(correlations))
    sign_changes = (
        correlations.filter(F.abs("correlation") > CORRELATION_EPSILON)
        .withColumns(
            {
                "previous_corr": F.lag("correlation").over(pair_window),
                "row": F.row_number().over(pair_window),
            }
        )
        .filter("sign(correlation) != sign(previous_corr)")
    )
    return sign_changes.select(
        *PAIR_KEYS,
        "price_date",
        "previous_corr",
        "correlation",
        F.expr("IF(correlation > 0, 'hedge_lost', 'hedge_regained') AS direction"),
        (F.col("row") - F.lag("row", default=1).over(pair_window))
        .cast("long")
        .alias("n_days_before"),
    )


def find_window_divergence(
    by_window: DataFrame, fast: int, slow: int, threshold: float = 0.4
) -> DataFrame:
    """Return the days on which a pair's fast- and slow-window correlations differ by at least `threshold`."""
    return (
        by_window.withColumn("gap", F.expr(f"corr_{fast} - corr_{slow}"))
        .filter(F.abs("gap") >= threshold)
        .withColumn("direction", F.expr("IF(gap < 0, 'decoupling', 'contagion')"))
    )


def with_class_pair(pairs: DataFrame, assets: DataFrame) -> DataFrame:
    """Add both tickers' asset classes in alphabetical order. Unknown classes default to 'other'."""
    asset_classes = assets.select("ticker", normalize_asset_class(F.col("asset_class")))
    class_exprs = "nvl(fact_a, 'other'), nvl(fact_b, 'other')"
    with_classes = with_ticker_attributes(pairs, asset_classes)
    return with_classes.selectExpr(
        *pairs.columns,
        f"least({class_exprs}) AS class_a",
        f"greatest({class_exprs}) AS class_b",
    )


def compute_class_correlations(classified_correlations: DataFrame) -> DataFrame:
    """Compute the daily mean correlation within and between asset classes."""
    return classified_correlations.groupBy(
        "price_date", "window_days", "class_a", "class_b"
    ).agg(F.count("*").alias("n_pairs"), F.avg("correlation").alias("avg_corr"))


def compute_correlation_by_regime(correlations: DataFrame) -> DataFrame:
    """Compute each pair's mean correlation by universe `regime`. A hedge fails if negative in CALM and positive in STRESS."""
    regime_means = [
        F.expr(
            f"avg(correlation) FILTER (WHERE regime = '{regime}') AS {regime.lower()}_corr"
        )
        for regime in ("STRESS", "NORMAL", "CALM")
    ]
    valid_correlations = correlations.filter(
        "correlation IS NOT NULL AND regime != 'WARMUP'"
    )
    return (
        valid_correlations.groupBy(*get_series_keys(valid_correlations), "window_days")
        .agg(F.expr("count_if(regime = 'STRESS') AS n_stress_days"), *regime_means)
        .select(
            *GAUGE_KEYS,
            *PAIR_KEYS,
            "n_stress_days",
            "stress_corr",
            "normal_corr",
            "calm_corr",
        )
        .withColumn(
            "hedge_fails", F.expr("(calm_corr < 0 AND stress_corr > 0) IS TRUE")
        )
    )


def compute_tail_dependence(
    returns: DataFrame, pairs: DataFrame, n_quantiles: int = 20, min_rows: int = 60
) -> DataFrame:
    """Measure how often both assets of each tiled pair have a tail loss on the same day.

    A tail loss is a negative return in the ticker's lowest 1 / `n_quantiles` of returns. `lift` is the ratio of
    joint tail losses to the number expected under independence; null if either asset has none on their common dates.
    """
    ticker_window = Window.partitionBy("ticker")
    in_lower_tail = F.rank().over(
        ticker_window.orderBy("log_return")
    ) * n_quantiles <= F.count("*").over(ticker_window)
    # The pair join accepts any numeric value per ticker and day, so replace the return with a 0/1 flag.
    tail_flags = returns.withColumn(
        "log_return", (in_lower_tail & (F.col("log_return") < 0)).cast("byte")
    )
    pair_flags = join_pair_returns(tail_flags, pairs)
    counts = pair_flags.groupBy(*get_series_keys(pair_flags)).agg(
        F.expr("count(*) AS n_obs"),
        F.expr("sum(return_a) AS n_worst_a"),
        F.expr("sum(return_b) AS n_worst_b"),
        F.expr("sum(return_a * return_b) AS n_joint"),
    )
    lift = "try_divide(n_joint * n_obs, n_worst_a * n_worst_b) AS lift"
    return counts.filter(f"n_obs >= {min_rows}").selectExpr(
        *PAIR_KEYS, "n_obs", "n_worst_a", "n_worst_b", "n_joint", lift
    )


def _group_portfolio_returns(returns: DataFrame, members: DataFrame) -> GroupedData:
    """Deduplicate members and group their returns by universe and date."""
    holdings = materialize(members.select("universe_id", "ticker").distinct())
    daily_returns = returns.select("ticker", "price_date", "log_return")
    holding_returns = salted_join(
        holdings,
        daily_returns,
        ["ticker"],
        "universe_id",
        _HOLDINGS_PER_SALT,
        multiplies=True,
    )
    return holding_returns.groupBy("universe_id", "price_date")


def backtest_var_by_regime(
    returns: DataFrame,
    members: DataFrame,
    regimes: DataFrame,
    lookback: int = 252,
    min_rows: int = 60,
    n_quantiles: int = 20,
) -> DataFrame:
    """Count value at risk (VaR) breaches for each universe's equal-weighted portfolio, by the previous day's regime.

    VaR is the loss reached on the worst 1 / `n_quantiles` of the last `lookback` days, excluding the current day.
    Only days with returns for at least two members count, and only those with `min_rows` prior observations are tested.
    """
    daily_losses = _group_portfolio_returns(returns, members).agg(
        F.expr("-avg(log_return) AS loss"), F.expr("count(*) AS n_assets")
    )
    universe_window = window_by_date("universe_id")
    with_var = (
        repartition_by_keys(daily_losses.filter("n_assets >= 2"), "universe_id")
        .select(
            "universe_id",
            "loss",
            F.lag("price_date").over(universe_window).alias("price_date"),
            F.collect_list("loss")
            .over(universe_window.rowsBetween(-lookback, -1))
            .alias("past"),
        )
        .filter(f"size(past) >= {min_rows}")
        .withColumn(
            "at_risk",
            F.expr(
                f"element_at(sort_array(past), -int(ceil(size(past) / {n_quantiles})))"
            ),
        )
    )
    return (
        with_var.join(regimes, ["universe_id", "price_date"])
        .groupBy(*GAUGE_KEYS, "regime")
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr("count_if(loss > at_risk) AS n_breaches"),
            F.expr("count_if(loss > at_risk) / count(*) AS breach_rate"),
            F.expr("avg(at_risk) AS avg_value_at_risk"),
            F.expr("avg(loss) FILTER (WHERE loss > at_risk) AS avg_breach_loss"),
        )
    )


def compute_effective_breadth(
    returns: DataFrame, members: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute the effective number of independent assets in each universe's equal-weighted portfolio, per full window.

    This is the ratio of the members' mean squared return to the portfolio's. It falls toward 1 as correlation rises.
    """
    daily_stats = _group_portfolio_returns(returns, members).agg(
        F.expr("count(*) AS n_assets"),
        F.expr("avg(log_return * log_return) AS member_square"),
        F.expr("pow(avg(log_return), 2) AS portfolio_square"),
    )
    terms = {
        "members": split_high_low("member_square"),
        "portfolio": split_high_low("portfolio_square"),
    }
    sums = stack_windows(
        with_trailing_sums(
            repartition_by_keys(daily_stats, "universe_id"),
            ["universe_id"],
            terms,
            windows,
        ),
        windows,
    )
    return drop_partial_windows(sums).selectExpr(
        "universe_id",
        "price_date",
        "window_days",
        "n_assets",
        "try_divide(members, portfolio) AS n_effective",
    )


def find_anchor_drawdowns(
    closes: DataFrame, anchor: str = DEFAULTS.anchor, min_drawdown: float = 0.05
) -> DataFrame:
    """Find the anchor's drawdowns, each from a record close to the lowest close before the next record."""
    ticker_window = window_by_date("ticker")
    is_peak = F.col("adj_close") >= F.col("peak_close")
    return (
        closes.filter(F.col("ticker") == anchor)
        .withColumn("peak_close", F.max("adj_close").over(ticker_window))
        .withColumn(
            "peak_date", F.max(F.when(is_peak, F.col("price_date"))).over(ticker_window)
        )
        .filter(~is_peak)
        .groupBy("ticker", "peak_date")
        .agg(
            F.expr("min_by(price_date, (adj_close, price_date)) AS trough_date"),
            F.expr("min(adj_close) / max(peak_close) - 1 AS anchor_return"),
        )
        .filter(F.col("anchor_return") <= -min_drawdown)
        .drop("ticker")
    )


def compute_drawdown_returns(
    clean_prices: DataFrame, drawdowns: DataFrame, anchor: str = DEFAULTS.anchor
) -> DataFrame:
    """Compute every non-anchor ticker's return between each drawdown's peak and trough."""
    # Safe to broadcast: a date is an endpoint of at most one drawdown, so there is at most one row per date.
    endpoints = F.broadcast(
        drawdowns.withColumn(
            "price_date", F.explode(F.array("peak_date", "trough_date"))
        )
    )
    close_on = "max(adj_close) FILTER (WHERE price_date = {})".format
    return (
        clean_prices.filter(F.col("ticker") != anchor)
        .join(endpoints, "price_date")
        .groupBy("peak_date", "trough_date", "ticker", "anchor_return")
        .agg(
            F.expr(
                f"{close_on('trough_date')} / {close_on('peak_date')} - 1 AS asset_return"
            )
        )
        .filter("asset_return IS NOT NULL")
        .withColumn("protected", F.col("asset_return") > 0)
    )
