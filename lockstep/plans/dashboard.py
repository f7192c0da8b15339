"""Jobs that build the dashboard datasets: catalogue, heatmap, charts and leaderboard."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.functions.quotes import format_iso_date
from lockstep.functions.signals import signal_bucket
from lockstep.operators import catalogue, decoupling, matrix, reports
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.plans import builds
from lockstep.plans.market import (
    load_report_market,
    read_report_members,
    get_published_build,
)
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize


def _sort_result(df: DataFrame, *order: str | Column) -> DataFrame:
    """Materialize and sort a result. A global sort samples its input, which would otherwise be computed twice."""
    return materialize(df).orderBy(*order)


def asset_universe(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the loader's asset list and the display catalogues into one labelled dimension table."""
    assets = read_input(spark, source, "assets", settings)
    return catalogue.asset_universe(
        read_report_members(spark, source, settings), assets
    )


def assets_by_class(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each universe's tickers and names, grouped by class heading in display order."""
    return catalogue.assets_by_class(asset_universe(spark, source, settings))


def correlation_matrix_wide(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each universe's latest matrix in wide format for the heatmap, with both axes in display order."""
    market = load_report_market(spark, source, settings.with_window())
    return matrix.to_wide_matrix(market.latest_matrix, market.members).drop(
        "window_days"
    )


def latest_dates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date of the latest correlation matrix for each universe and window."""
    dates = load_report_market(spark, source, settings).matrix_dates
    return dates.select(
        *GAUGE_KEYS, format_iso_date(F.col("price_date")).alias("latest_date")
    )


def pair_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the selected pair's full correlation history across all windows, for the pair chart."""
    correlations = load_report_market(spark, source, settings).correlations_among(
        settings.pair
    )
    # A pair has only one row per date and window, so the result is small enough to sort in a single partition.
    history = reports.get_pair_history(correlations, *settings.pair).repartition(1)
    return history.sortWithinPartitions("price_date", "window_days")


def regime_timeline(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each universe's correlation gauge and regime by date, for the regime chart."""
    timeline = reports.get_regime_timeline(
        load_report_market(spark, source, settings.with_window()).regimes
    )
    return _sort_result(timeline, "universe_id", "price_date")


def regime_markers(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dates that the regime chart marks as stressed or calm."""
    return reports.get_regime_markers(
        load_report_market(spark, source, settings.with_window()).regimes
    )


def decoupling_leaderboard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each universe's assets by decoupling score on its latest date."""
    latest_scores = load_report_market(
        spark, source, settings.with_window()
    ).latest_scores
    leaderboard = decoupling.build_decoupling_leaderboard(
        latest_scores, settings.signal_threshold
    )
    return leaderboard.orderBy("universe_id", "decoupling_rank", "ticker")


def decoupling_snapshot(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest decoupling z-scores with labels and signals, for the bar chart."""
    latest_scores = load_report_market(
        spark, source, settings.with_window()
    ).latest_scores
    assets = read_input(spark, source, "assets", settings)
    snapshot = reports.build_decoupling_snapshot(
        latest_scores, assets, settings.signal_threshold
    )
    return snapshot.orderBy(
        "universe_id", F.asc_nulls_last("decoupling_zscore"), "ticker"
    )


def _resolve_build_settings(
    spark: SparkSession, source: str, settings: Settings
) -> Settings:
    """Return settings that pin mart reads to a single commit, building the marts first if needed."""
    build = get_published_build(spark, settings)
    if not (settings.from_marts or all(map(build.exists, builds.MARTS.values()))):
        build = builds.finished_build(spark, source, settings).warehouse
    return replace(
        settings, warehouse=build.root, from_marts=True, commit=build.base.number
    )


def _build_panel(
    name: str, df: DataFrame, order: list[str | Column], *select_exprs: str
) -> DataFrame:
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("universe_id").orderBy(*order)),
    )
    return numbered.selectExpr(
        "universe_id",
        f"'{name}' AS panel",
        "position",
        "price_date",
        "window_days",
        *select_exprs,
    )


def universe_dashboard(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one universe's heatmap, pair chart, regime chart and leaderboard from the marts of one completed build.

    Uses the configured universe, defaulting to the lowest ID that contains both tickers of the pair.
    Each row is one data point.
    """
    build_settings = _resolve_build_settings(spark, source, settings)
    members = load_report_market(spark, source, build_settings).members
    if settings.universe is None:
        pair_members = members.filter(F.col("ticker").isin(*settings.pair)).groupBy(
            "universe_id"
        )
        members = pair_members.agg(F.count_distinct("ticker").alias("n_listed")).filter(
            "n_listed = 2"
        )
    (universe_id,) = members.agg(F.min("universe_id")).first()

    market = load_report_market(
        spark, source, replace(build_settings.with_window(), universe=universe_id)
    )
    display_order = market.members.groupBy("universe_id", "ticker").agg(
        F.min("display_order")
    )
    cells = market.latest_matrix
    for side in "ab":
        join_keys = ["universe_id", f"ticker_{side}"]
        cells = cells.join(display_order.toDF(*join_keys, f"place_{side}"), join_keys)
    ticker_a, ticker_b = sorted(settings.pair)
    pair_correlations = load_report_market(
        spark, source, replace(build_settings, universe=None)
    ).correlations_among(settings.pair)
    history = reports.get_pair_history(pair_correlations, *settings.pair)
    key_cols = {
        "universe_id": F.lit(universe_id).cast("long"),
        "ticker_a": F.lit(ticker_a),
        "ticker_b": F.lit(ticker_b),
    }
    leaderboard = catalogue.label_assets(
        decoupling.rank_decouplers(market.latest_scores),
        read_input(spark, source, "assets", settings),
    ).withColumn(
        "signal", signal_bucket(F.col("decoupling_zscore"), settings.signal_threshold)
    )

    pair_exprs = "ticker_a", "ticker_b", "correlation AS value"
    leaderboard_exprs = (
        "ticker AS ticker_a",
        "decoupling_zscore AS value",
        "signal",
        "label",
    )
    panels = [
        _build_panel(
            "heatmap",
            cells,
            ["place_a", "ticker_a", "place_b", "ticker_b"],
            *pair_exprs,
        ),
        _build_panel(
            "pair",
            history.withColumns(key_cols),
            ["price_date", "window_days"],
            *pair_exprs,
        ),
        _build_panel(
            "regime",
            market.regimes,
            ["price_date"],
            "avg_corr AS value",
            "regime AS signal",
        ),
        _build_panel(
            "decoupling", leaderboard, ["decoupling_rank", "ticker"], *leaderboard_exprs
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), panels
    ).filter(F.lit(universe_id is not None))
