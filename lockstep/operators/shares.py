"""Aggregate daily correlations in a single shuffle, using partial aggregates packed into arrays.

Trailing statistics need all of a gauge's days in one partition. A plain aggregation would shuffle a row per day to
sum it, and again to repartition by gauge. Instead, each task pre-aggregates its own correlations and shuffles the
partial aggregates directly to the gauge's partition, as one row per year with an array per column.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.operators import share_arrays, tile_arrays, total_arrays
from lockstep.operators.decoupling import MEMBER_KEY
from lockstep.operators.pairs import PAIR_KEYS, repartition_by_lane, with_lane
from lockstep.operators.partitioning import MAX_SALTED_KEYS, repartition_by_keys
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.sources.scratch import materialize

# A universe with more pairs spans so many tasks that its partials are merged by member before the shuffle by gauge.
WIDE_PAIR_THRESHOLD = 2_000
_ROWS_PER_CHUNK = 1 << 19
_TOTALS_SCHEMA = "universe_id long, window_days int, price_date array<date>, total_corr array<double>, n_known array<long>"
_MEMBER_PARTIALS_SCHEMA = f"ticker string, {_TOTALS_SCHEMA}"
_BASELINES_SCHEMA = f"{_MEMBER_PARTIALS_SCHEMA}, baseline_corr array<double>, baseline_std array<double>"
_TILE_PARTIALS_SCHEMA = "ticker string, universe_id long, window_days int, price_date binary, total_corr binary, n_known binary"
_GAUGE_PARTIALS_SCHEMA = (
    "universe_id long, window_days int, price_date array<date>, mean array<double>, variance array<double>, "
    "min_corr array<double>, max_corr array<double>, n_known array<long>, n_pairs array<long>"
)


def compute_daily_corr_stats(correlations: DataFrame) -> DataFrame:
    """Compute the same rows as `regimes.daily_corr_stats`, partitioned by gauge."""
    df = correlations.select(*GAUGE_KEYS, "price_date", "correlation")
    daily_keys = ["universe_id", "price_date", "window_days"]
    total, n_known = (
        F.sum(F.expr(term)).over(Window.partitionBy(daily_keys))
        for term in ("n_known * mean", "n_known")
    )
    sum_squares_sql = (
        "sum(n_known * (variance + (mean - avg_corr) * (mean - avg_corr)))"
    )
    return (
        _repartition_and_explode(
            _aggregate_in_chunks(df, share_arrays.gauge_shares, _GAUGE_PARTIALS_SCHEMA),
            GAUGE_KEYS,
        )
        .withColumn("avg_corr", F.try_divide(total, n_known))
        .groupBy(daily_keys)
        .agg(
            F.expr("max(avg_corr) AS avg_corr"),
            F.expr(
                f"sqrt(try_divide({sum_squares_sql}, sum(n_known) - 1)) AS corr_dispersion"
            ),
            F.expr("min(min_corr) AS min_corr"),
            F.expr("max(max_corr) AS max_corr"),
            F.expr("sum(n_pairs) AS n_pairs"),
        )
    )


def member_totals(correlations: DataFrame, pairs_by_universe: DataFrame) -> DataFrame:
    """Compute the same rows as `decoupling.member_totals`, partitioned by gauge."""
    pair_counts = (
        pairs_by_universe.groupBy("universe_id")
        .count()
        .filter(F.col("count") > WIDE_PAIR_THRESHOLD)
    )
    wide_universes = F.broadcast(
        materialize(pair_counts.orderBy(F.desc("count")).limit(MAX_SALTED_KEYS))
    )
    df = correlations.select(*GAUGE_KEYS, *PAIR_KEYS, "price_date", "correlation")
    narrow_partials, wide_partials = (
        _aggregate_in_chunks(
            df.join(wide_universes, "universe_id", how),
            share_arrays.member_shares,
            _MEMBER_PARTIALS_SCHEMA,
        )
        for how in ("left_anti", "left_semi")
    )
    return (
        _repartition_and_explode(
            narrow_partials.union(_merge_partials(wide_partials)), MEMBER_KEY
        )
        .groupBy("universe_id", "price_date", "window_days", "ticker")
        .agg(F.sum("total_corr").alias("total_corr"), F.sum("n_known").alias("n_known"))
    )


def compute_partial_sums(
    returns: DataFrame, pairs_by_universe: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute each tile's partial sums of rolling correlations per member and day, materialized for reuse.

    Each lane correlates its tiles as arrays and sums them immediately, so no per-pair daily rows are built or sorted.
    """

    def aggregate_lane(pairs: pa.Table, histories: pa.Table) -> pa.Table:
        return tile_arrays.compute_lane_partials(pairs, histories, windows)

    pairs = with_lane(pairs_by_universe, keep_tile=True)
    lane_tickers = pairs.selectExpr(
        "lane", "explode(array(ticker_a, ticker_b)) AS ticker"
    ).distinct()
    packed_returns = returns.groupBy("ticker").agg(
        F.expr("collect_list((unix_date(price_date) AS day, log_return)) AS own")
    )
    histories = lane_tickers.join(packed_returns, "ticker").selectExpr(
        "lane AS lane", "ticker", "own.day", "own.log_return"
    )
    cogrouped = (
        repartition_by_lane(pairs)
        .groupBy("lane")
        .cogroup(repartition_by_lane(histories).groupBy("lane"))
    )
    return materialize(cogrouped.applyInArrow(aggregate_lane, _TILE_PARTIALS_SCHEMA))


def compute_gauge_totals(tile_partials: DataFrame) -> DataFrame:
    """Sum daily totals across members, partitioned by gauge. The sums are partial, so a day may have several rows."""
    return _repartition_and_explode(
        tile_partials.drop("ticker").mapInArrow(
            total_arrays.gauge_totals, _TOTALS_SCHEMA
        ),
        GAUGE_KEYS,
    )


def compute_totals_with_baselines(tile_partials: DataFrame, lookback: int) -> DataFrame:
    """Compute the rows of `decoupling.member_totals` with the columns added by `decoupling.with_lagged_baseline`.

    A member's partials are merged in one task. Baselines are computed before exploding the arrays, avoiding a row sort.
    """
    partials = F.collect_list(F.struct(*total_arrays.PACKED_DTYPES)).alias("shares")
    members = (
        repartition_by_keys(tile_partials, *MEMBER_KEY)
        .groupBy(MEMBER_KEY)
        .agg(partials)
    )
    return _explode_days(
        members.mapInArrow(
            partial(total_arrays.member_baselines, lookback=lookback), _BASELINES_SCHEMA
        ),
        MEMBER_KEY,
    )


def _aggregate_in_chunks(
    df: DataFrame, aggregate_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Compute partial aggregates within each partition, in chunks to bound memory use."""
    chunk_size = _ROWS_PER_CHUNK

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= chunk_size:
                yield from aggregate_fn(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_buffered = [], 0
        if n_buffered:
            yield from aggregate_fn(pa.Table.from_batches(buffer)).to_batches()

    return df.mapInArrow(aggregate_partition, schema)


def _merge_partials(partials: DataFrame) -> DataFrame:
    """Sum partial aggregates into one row per member and year."""
    array_cols = [name for name in partials.columns if name not in MEMBER_KEY]
    members = (
        repartition_by_keys(partials, *MEMBER_KEY)
        .groupBy(MEMBER_KEY)
        .agg(F.collect_list(F.struct(array_cols)).alias("shares"))
    )
    flattened = members.select(
        *MEMBER_KEY, *(F.flatten(f"shares.{name}").alias(name) for name in array_cols)
    )
    return flattened.mapInArrow(share_arrays.merge_days, _MEMBER_PARTIALS_SCHEMA)


def _repartition_and_explode(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by gauge and explode to daily rows. Presorting the few partials makes the later row sort cheaper."""
    return _explode_days(
        repartition_by_keys(partials, *GAUGE_KEYS).sortWithinPartitions(
            *keys, F.col("price_date")[0]
        ),
        keys,
    )


def _explode_days(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Explode the array columns into one row per day."""
    array_cols = [
        name for name in partials.columns if name not in (*keys, "price_date")
    ]
    exploded = partials.selectExpr("*", "posexplode(price_date) AS (place, day)")
    return exploded.selectExpr(
        *keys, "day AS price_date", *(f"{name}[place] AS {name}" for name in array_cols)
    )
