"""The model pipeline from prices to marts, shared by the jobs."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import (
    correlation,
    decoupling,
    matrix,
    pairs,
    profiles,
    recent,
    regimes,
    returns,
    series,
    shares,
)
from lockstep.operators.pairs import PAIR_KEYS, HistoryRange
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.sources import tables
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize
from lockstep.sources.warehouse import Warehouse

_RANK_AND_FLAG_COLUMNS = "decoupling_rank", "decoupling_flag", "contagion_flag"
_MEMBER_DAY_KEYS = "universe_id", "price_date", "window_days", "ticker"
_BASELINE_COLUMNS = "baseline_corr", "baseline_std"


class Market:
    """Lazily computed models for one price table and one set of universes.

    Set `one_price_a_day` if prices are already unique by ticker and date to skip the deduplication shuffle.
    """

    def __init__(
        self,
        prices: DataFrame | None,
        members: DataFrame | None = None,
        settings: Settings = DEFAULTS,
        one_price_a_day: bool = False,
    ):
        self.prices = prices
        self.members = members
        self.settings = settings
        self.one_price_a_day = one_price_a_day

    @cached_property
    def clean(self) -> DataFrame:
        """Prices with invalid rows removed."""
        return returns.clean_prices(self.prices)

    @cached_property
    def closes(self) -> DataFrame:
        """Closing prices, deduplicated by ticker and date."""
        return (
            self.clean
            if self.one_price_a_day
            else returns.deduplicate_daily_closes(self.clean)
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The trading calendar, built from the anchor ticker's dates."""
        return returns.build_trading_calendar(self.clean, self.settings.anchor)

    @cached_property
    def sessions(self) -> DataFrame:
        """The trading calendar with a `sessions_ago` index."""
        return returns.with_sessions_ago(self.calendar)

    @cached_property
    def returns(self) -> DataFrame:
        """Log returns aligned to the trading calendar."""
        return returns.compute_aligned_returns(self.closes, self.calendar)

    @cached_property
    def histories(self) -> DataFrame:
        """Each ticker's returns packed into one array by `sessions_ago`."""
        return returns.pack_returns(
            returns.compute_aligned_returns(self.closes, self.sessions), "sessions_ago"
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """Each ticker's return profile over the latest sessions, materialized for reuse."""
        return materialize(
            profiles.compute_latest_profiles(
                self.clean, self.sessions, self.settings.report_window
            )
        )

    @cached_property
    def named_returns(self) -> DataFrame:
        """Log returns with the asset name and class from the deduplicated price row."""
        metadata_columns = "asset_name", "asset_class"
        closes = (
            self.clean
            if self.one_price_a_day
            else returns.deduplicate_daily_closes(self.clean, *metadata_columns)
        )
        aligned_returns = returns.compute_aligned_returns(closes, self.calendar)
        return aligned_returns.select(
            "ticker", *metadata_columns, "price_date", "adj_close", "log_return"
        )

    @cached_property
    def universe_pairs(self) -> DataFrame:
        """The ticker pairs in each universe."""
        return pairs.universe_pairs(self.members)

    @cached_property
    def listed_pairs(self) -> DataFrame:
        """The distinct ticker pairs across all universes."""
        return pairs.listed_pairs(self.universe_pairs)

    def paired(
        self, by_universe: bool = False, history_range: HistoryRange | None = None
    ) -> DataFrame:
        """Join both tickers' returns to each pair, optionally per universe, over at least `history_range` (default: all)."""
        return pairs.join_pair_returns(
            self.returns,
            self.universe_pairs if by_universe else self.listed_pairs,
            history_range,
        )

    @cached_property
    def correlations(self) -> DataFrame:
        """Rolling correlations for each distinct pair."""
        return self.correlations_of(self.listed_pairs)

    @cached_property
    def universe_correlations(self) -> DataFrame:
        """Rolling correlations for each universe's pairs.

        Recomputing a shared pair for each universe is cheaper than shuffling its rows, and lets
        downstream aggregations do most of their work map-side.
        """
        return self.correlations_of(self.universe_pairs)

    def correlations_of(self, selected_pairs: DataFrame) -> DataFrame:
        """Return rolling correlations for the given tiled pairs, preserving any extra columns."""
        return correlation.rolling_correlations(
            pairs.join_pair_returns(self.returns, selected_pairs), self.settings.windows
        )

    def correlations_among(self, tickers: Sequence[str]) -> DataFrame:
        """Return at least the correlations among `tickers`, reading only their prices and the anchor's."""
        prices = self.prices.filter(
            F.col("ticker").isin(*tickers, self.settings.anchor)
        )
        members = self.members.filter(F.col("ticker").isin(*tickers))
        return Market(prices, members, self.settings, self.one_price_a_day).correlations

    def last_correlations(self, by_universe: bool = False) -> DataFrame:
        """Return each pair's last correlation per window."""
        windows = self.settings.windows
        return correlation.last_correlations(
            self.paired(by_universe, HistoryRange(max(windows))), windows
        ).drop("lane")

    def month_end_correlations(self, by_universe: bool = False) -> DataFrame:
        """Return each pair's last correlation per window and month."""
        return correlation.month_end_correlations(
            self.paired(by_universe), self.settings.windows
        ).drop("lane")

    @cached_property
    def gauge(self) -> DataFrame:
        """The stress gauge: daily correlation statistics for each universe."""
        return regimes.daily_corr_stats(self.universe_correlations)

    @cached_property
    def regimes(self) -> DataFrame:
        """The stress gauge with its z-score and regime label."""
        return self.regimes_of(self.gauge)

    def regimes_of(self, gauge: DataFrame) -> DataFrame:
        """Classify each day of `gauge` into a regime using the configured stress parameters."""
        stress_params = (
            self.settings.stress_lookback,
            self.settings.stress_min_rows,
            self.settings.stress_threshold,
        )
        return regimes.classify_stress_regimes(gauge, *stress_params)

    def labelled_correlations(self) -> DataFrame:
        """Join the daily `regime` to each universe's correlations, replicating the smaller label table to each `lane`."""
        universe_lanes = (
            pairs.with_lane(self.universe_pairs)
            .select("universe_id", "lane")
            .distinct()
        )
        labels = materialize(
            self.regimes.select(*GAUGE_KEYS, "price_date", "regime")
        ).join(universe_lanes, "universe_id")
        # Use a shuffle hash join to avoid sorting each partition's correlations a second time.
        partitioned_labels = pairs.repartition_by_lane(labels).hint("shuffle_hash")
        return self.universe_correlations.join(
            partitioned_labels, [*GAUGE_KEYS, "price_date", "lane"]
        )

    @cached_property
    def member_totals(self) -> DataFrame:
        """The sum and count of each member's correlations with the rest of its universe."""
        windows = self.settings.windows
        wide_correlations = correlation.wide_correlations(
            self.paired(by_universe=True), windows
        )
        return decoupling.member_totals_from_wide(wide_correlations, windows)

    @cached_property
    def scores(self) -> DataFrame:
        """Decoupling scores: each member's deviation from its baseline correlation."""
        return self.scores_of(self.member_totals)

    @cached_property
    def latest_scores(self) -> DataFrame:
        """Decoupling scores on the latest date for each universe and window.

        A member's latest score needs only the correlations within the baseline lookback, so older returns are skipped.
        Full history is read only for universes where no member has a baseline on the last day (e.g. stale closes).
        """
        windows = self.settings.windows
        lookback = self.settings.baseline_lookback
        pair_returns = recent.get_recent_pair_returns(
            self.clean, self.sessions, self.universe_pairs, max(windows) + lookback
        )
        totals = decoupling.member_totals(
            correlation.rolling_correlations(pair_returns, windows)
        )
        baselines = materialize(
            decoupling.get_latest_baselines(decoupling.asset_avg_corr(totals), lookback)
        )
        latest_date_expr = F.expr(
            "max(struct(price_date, baseline_corr IS NOT NULL AS is_scored)) AS end"
        )
        latest_dates = materialize(
            baselines.groupBy(GAUGE_KEYS)
            .agg(latest_date_expr)
            .select(*GAUGE_KEYS, "end.*")
        )
        scores = decoupling.score_decoupling(
            baselines.join(latest_dates, [*GAUGE_KEYS, "price_date"]).select(
                baselines.columns
            )
        )
        unscored = latest_dates.filter("NOT is_scored")
        if unscored.isEmpty():
            return scores
        members = self.members.join(unscored, "universe_id", "left_semi")
        fallback_scores = decoupling.get_latest_snapshot(
            self.narrowed(members, members).scores
        )
        return scores.unionByName(
            fallback_scores.join(unscored, GAUGE_KEYS, "left_semi")
        )

    def scores_of(self, member_totals: DataFrame) -> DataFrame:
        """Compute decoupling scores from `member_totals` using the configured baseline lookback."""
        averages = decoupling.asset_avg_corr(member_totals)
        return decoupling.score_decoupling(
            decoupling.with_lagged_baseline(averages, self.settings.baseline_lookback)
        )

    @cached_property
    def flags(self) -> DataFrame:
        """Decoupling scores with ranks and signal flags."""
        return decoupling.add_decoupling_flags(
            self.scores, self.settings.signal_threshold
        )

    @cached_property
    def kept_shares(self) -> DataFrame:
        """Per-tile partial sums of `member_totals`, computed on arrays and materialized in scratch space."""
        return shares.compute_partial_sums(
            self.returns, self.universe_pairs, self.settings.windows
        )

    @cached_property
    def kept_totals(self) -> DataFrame:
        """The same rows as `member_totals`, aggregated from the materialized partial sums."""
        return self._kept_days.drop(*_BASELINE_COLUMNS)

    @cached_property
    def _kept_days(self) -> DataFrame:
        daily_totals = shares.compute_totals_with_baselines(
            self.kept_shares, self.settings.baseline_lookback
        )
        return daily_totals.select(
            *_MEMBER_DAY_KEYS, "total_corr", "n_known", *_BASELINE_COLUMNS
        )

    def reported_flags(self) -> DataFrame:
        """Compute flags from the partial sums, shuffling only the rows and columns that reports need."""
        baselines = decoupling.asset_avg_corr(self._kept_days).select(
            *_MEMBER_DAY_KEYS, "asset_avg_corr", *_BASELINE_COLUMNS
        )
        scores = repartition_by_keys(
            decoupling.score_decoupling(baselines), *GAUGE_KEYS
        )
        return decoupling.add_decoupling_flags(scores, self.settings.signal_threshold)

    def regimes_and_flags(self) -> tuple[DataFrame, DataFrame]:
        """Compute stress regimes and decoupling flags in a single pass over the pairs."""
        return (
            self.regimes_of(
                regimes.compute_avg_corr_from_totals(
                    shares.compute_gauge_totals(self.kept_shares)
                )
            ),
            self.reported_flags(),
        )

    @cached_property
    def latest_matrix(self) -> DataFrame:
        """Each universe's correlation matrix on its latest date."""
        return matrix.build_symmetric_matrix(
            matrix.get_latest_correlations(self.last_correlations(by_universe=True))
        )

    @cached_property
    def matrix_dates(self) -> DataFrame:
        """The date of the latest correlation matrix for each universe and window."""
        return series.get_latest_dates(
            self.last_correlations(by_universe=True), GAUGE_KEYS
        )

    @cached_property
    def monthly_matrix(self) -> DataFrame:
        """Each universe's correlation matrix at every month end."""
        return matrix.build_symmetric_matrix(
            series.filter_to_month_ends(
                self.month_end_correlations(by_universe=True), GAUGE_KEYS
            )
        )

    def narrowed(
        self, tickers: DataFrame, members: DataFrame | None = None
    ) -> "Market":
        """Return a market restricted to the given tickers and universes, with the same trading calendar."""
        prices = self.prices.join(
            tickers.select("ticker").distinct(), "ticker", "left_semi"
        )
        filtered_market = Market(prices, members, self.settings, self.one_price_a_day)
        filtered_market.calendar = self.calendar
        return filtered_market


class StoredCorrelations(Market):
    """A market that reads correlations from the stored mart and derives downstream models from them."""

    def __init__(self, warehouse: Warehouse, market: Market):
        super().__init__(
            market.prices, market.members, market.settings, market.one_price_a_day
        )
        self.warehouse = warehouse

    @cached_property
    def correlations(self) -> DataFrame:
        return self._read(tables.CORRELATIONS).drop("corr_key")

    @cached_property
    def universe_pairs(self) -> DataFrame:
        return materialize(pairs.universe_pairs(self.members))

    @cached_property
    def universe_correlations(self) -> DataFrame:
        return pairs.expand_by_universe(self.correlations, self.universe_pairs)

    @cached_property
    def member_totals(self) -> DataFrame:
        return decoupling.member_totals(self.universe_correlations)

    @cached_property
    def kept_totals(self) -> DataFrame:
        return materialize(self.member_totals)

    def reported_flags(self) -> DataFrame:
        return decoupling.add_decoupling_flags(
            self.scores_of(self.kept_totals), self.settings.signal_threshold
        )

    def regimes_and_flags(self) -> tuple[DataFrame, DataFrame]:
        return (
            self.regimes_of(regimes.compute_avg_corr_from_totals(self.kept_totals)),
            self.reported_flags(),
        )

    def correlations_of(self, selected_pairs: DataFrame) -> DataFrame:
        return self.correlations.join(
            materialize(selected_pairs.drop("tile")), PAIR_KEYS
        )

    def correlations_among(self, tickers: Sequence[str]) -> DataFrame:
        return self.correlations

    def last_correlations(self, by_universe: bool = False) -> DataFrame:
        return self._last_in(F.lit("ever"), by_universe)

    def month_end_correlations(self, by_universe: bool = False) -> DataFrame:
        return self._last_in(F.trunc("price_date", "month"), by_universe)

    def labelled_correlations(self) -> DataFrame:
        join_keys = [*GAUGE_KEYS, "price_date"]
        return self.universe_correlations.join(
            self.regimes.select(*join_keys, "regime"), join_keys
        )

    def _last_in(self, period: Column, by_universe: bool) -> DataFrame:
        last_per_period = (
            self.correlations.groupBy(*PAIR_KEYS, "window_days", period.alias("period"))
            .agg(
                F.expr("max(price_date) AS price_date"),
                F.expr("max_by(correlation, price_date) AS correlation"),
            )
            .drop("period")
        )
        return (
            pairs.expand_by_universe(last_per_period, self.universe_pairs)
            if by_universe
            else last_per_period
        )

    @cached_property
    def latest_flags(self) -> DataFrame:
        """The stored flags on each universe's latest date. Only the partitions for those dates are read in full."""
        latest_dates = materialize(
            series.get_latest_dates(self.warehouse.read(tables.FLAGS), GAUGE_KEYS)
        )
        return _read_for_dates(
            latest_dates,
            lambda partition_filter: self.warehouse.read(
                tables.FLAGS, parts=partition_filter
            ),
        )

    def _read(self, table: tables.Table) -> DataFrame:
        return self._chosen(self.warehouse.read(table))

    def _chosen(self, df: DataFrame) -> DataFrame:
        return series.select_window(df, *self.settings.windows)


def _read_for_dates(
    target_dates: DataFrame,
    read_partitions: Callable[[Callable[[int], bool]], DataFrame],
) -> DataFrame:
    """Read rows matching `target_dates` with partition pruning. The trading calendar bounds the number of dates collected."""
    dates = target_dates.agg(F.collect_set("price_date")).first()[0]
    months = {day.replace(day=1) for day in dates}
    df = read_partitions(
        lambda partition_id: any(
            tables.overlaps_date_range(partition_id, month, month) for month in months
        )
    )
    return (
        df.filter(F.col("price_date").isin(dates))
        .join(target_dates, target_dates.columns, "left_semi")
        .select(df.columns)
    )


class RoutedCorrelations(StoredCorrelations):
    """A market backed by a correlation mart built for the same universes. Each model reads only the partitions it needs."""

    @cached_property
    def universe_pairs(self) -> DataFrame:
        return self.warehouse.read(tables.PAIRS).drop("shelf")

    @cached_property
    def universe_correlations(self) -> DataFrame:
        return self._in_universes(lambda partition_id: True)

    @cached_property
    def gauge(self) -> DataFrame:
        return shares.compute_daily_corr_stats(self.universe_correlations)

    @cached_property
    def member_totals(self) -> DataFrame:
        return shares.member_totals(self.universe_correlations, self.universe_pairs)

    def correlations_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return each universe's correlations from `start_date` to `end_date`, inclusive."""
        df = self._in_universes(
            lambda partition_id: tables.overlaps_date_range(
                partition_id, start_date, end_date
            )
        )
        return df.filter(F.col("price_date").between(start_date, end_date))

    @cached_property
    def latest_matrix(self) -> DataFrame:
        """Each universe's correlation matrix on its latest date in the stored regimes table."""
        latest_dates = materialize(
            series.get_latest_dates(self.warehouse.read(tables.REGIMES), GAUGE_KEYS)
        )
        return matrix.build_symmetric_matrix(
            materialize(_read_for_dates(latest_dates, self._in_universes))
        )

    def _in_universes(self, partition_filter: Callable[[int], bool]) -> DataFrame:
        def read_partitions(shared: bool) -> DataFrame:
            mart = self.warehouse.read(
                tables.ROUTED_CORRELATIONS,
                parts=lambda p: p % 2 == shared and partition_filter(p),
            )
            return mart.drop("corr_key", "shelf")

        single_universe_df = read_partitions(shared=False).withColumnRenamed(
            "sole_universe", "universe_id"
        )
        return single_universe_df.unionByName(
            pairs.expand_by_universe(
                read_partitions(shared=True).drop("sole_universe"), self.universe_pairs
            )
        )


class StoredMarts(StoredCorrelations):
    """A market that reads all four marts from one published build, as a dashboard would."""

    def _chosen(self, df: DataFrame) -> DataFrame:
        df = super()._chosen(df)
        if self.settings.universe is None:
            return df
        if "universe_id" in df.columns:
            return df.filter(F.col("universe_id") == self.settings.universe)
        return df.join(self.universe_pairs, PAIR_KEYS, "left_semi").select(df.columns)

    def correlations_among(self, tickers: Sequence[str]) -> DataFrame:
        """Return at least the correlations among `tickers`, using the build's pairs table to prune buckets if possible."""
        if not all(
            map(self.warehouse.is_current, [tables.PAIRS, tables.ROUTED_CORRELATIONS])
        ):
            return self.correlations
        selected_pairs = self.warehouse.read(tables.PAIRS).filter(
            F.col(PAIR_KEYS[0]).isin(*tickers) & F.col(PAIR_KEYS[1]).isin(*tickers)
        )
        pruned_df = self.warehouse.read_buckets(
            tables.ROUTED_CORRELATIONS, pairs.route_pairs(selected_pairs)
        )
        return self._chosen(pruned_df.drop("corr_key", *pairs.ROUTING_COLUMNS))

    @cached_property
    def regimes(self) -> DataFrame:
        return self._read(tables.REGIMES)

    @cached_property
    def gauge(self) -> DataFrame:
        return self.regimes.drop("roll_mean", "roll_std", "corr_zscore", "regime")

    @cached_property
    def flags(self) -> DataFrame:
        return self._read(tables.FLAGS)

    @cached_property
    def scores(self) -> DataFrame:
        return self.flags.drop(*_RANK_AND_FLAG_COLUMNS)

    @cached_property
    def latest_scores(self) -> DataFrame:
        """Scores from the build's latest-flags table, or from the flags table if it was overwritten separately."""
        is_current = self.warehouse.is_current(tables.LATEST_FLAGS)
        latest_flags = (
            self.warehouse.read(tables.LATEST_FLAGS)
            if is_current
            else self.latest_flags
        )
        return self._chosen(latest_flags).drop(*_RANK_AND_FLAG_COLUMNS)

    @cached_property
    def matrix_dates(self) -> DataFrame:
        return series.get_latest_dates(self.latest_matrix, GAUGE_KEYS)

    def reported_flags(self) -> DataFrame:
        return self.flags

    def regimes_and_flags(self) -> tuple[DataFrame, DataFrame]:
        return self.regimes, self.flags

    @cached_property
    def latest_matrix(self) -> DataFrame:
        return self._read(tables.LATEST_MATRIX)


def read_prices(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """Read committed raw prices from the warehouse if `from_marts` is set and they exist, otherwise from the source."""
    if settings.from_marts:
        warehouse = (
            Warehouse.open(spark, settings)
            if settings.commit is None
            else get_published_build(spark, settings)
        )
        if warehouse.exists(tables.PRICES):
            return warehouse.read(tables.PRICES)
    return read_input(spark, source, "prices", settings)


def load_whole_market(spark: SparkSession, source: str, settings: Settings) -> Market:
    """Load a market without universes, for jobs that cover every priced ticker."""
    return Market(read_prices(spark, source, settings), settings=settings)


def load_derived_market(spark: SparkSession, source: str, settings: Settings) -> Market:
    """Load a market with its universes, for jobs that derive their models from prices."""
    members = read_input(spark, source, "universe_members", settings)
    return Market(read_prices(spark, source, settings), members, settings)


def _filter_to_selected_universe(members: DataFrame, settings: Settings) -> DataFrame:
    return (
        members
        if settings.universe is None
        else members.filter(F.col("universe_id") == settings.universe)
    )


def read_report_members(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Read universe members, filtered to `settings.universe` if set."""
    return _filter_to_selected_universe(
        read_input(spark, source, "universe_members", settings), settings
    )


def get_published_build(spark: SparkSession, settings: Settings) -> Warehouse:
    """Return a snapshot of the published build, isolated from later commits."""
    return Warehouse.open(spark, settings).served(settings.commit)


def load_stored_market(warehouse: Warehouse, source: str, settings: Settings) -> Market:
    """Load a market from the warehouse's raw tables, falling back to the source for any missing table."""
    prices, members = (
        (
            warehouse.read(table)
            if warehouse.exists(table)
            else read_input(warehouse.spark, source, table.name, settings)
        )
        for table in (tables.PRICES, tables.MEMBERS)
    )
    return Market(prices, members, settings)


def load_report_market(spark: SparkSession, source: str, settings: Settings) -> Market:
    """Load a market for reports on the selected universe (default: all), from marts if `from_marts` is set, else prices."""
    if not settings.from_marts:
        return Market(
            read_prices(spark, source, settings),
            read_report_members(spark, source, settings),
            settings,
        )
    build = get_published_build(spark, settings)
    full_market = load_stored_market(build, source, settings)
    return StoredMarts(
        build,
        Market(
            full_market.prices,
            _filter_to_selected_universe(full_market.members, settings),
            settings,
        ),
    )
