"""Generate each universe's ticker pairs and join them to their returns.

Pair-day rows far outnumber price rows, so they are generated in the task that consumes them and are
never shuffled. Two sources of skew remain:

- Large universes. Members are hashed into blocks of about BLOCK_SIZE, and each pair of blocks forms a `tile`
  of a few dozen pairs. A universe of up to two blocks stays in one tile, so one task aggregates all its pairs.
- The anchor, which is in most universes. Tiles are assigned to a `lane` (a partition ID), which salts
  the joins. A ticker's returns are shuffled once per lane that needs them, not once per pair.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.operators.partitioning import salted_join, repartition_by_keys
from lockstep.operators.returns import pack_returns
from lockstep.session import get_shuffle_partitions
from lockstep.sources.scratch import materialize

PAIR_KEYS = ["ticker_a", "ticker_b"]
ROUTING_COLUMNS = ["shelf", "sole_universe"]
BLOCK_SIZE = 8
# Number of days covered by one word of a bitmask.
DAYS_PER_MASK_WORD = 32


def universe_pairs(members: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Generate each universe's unordered pairs with their `tile`, ignoring duplicate members."""
    members = members.select("universe_id", "ticker")
    n_blocks = f"round(approx_count_distinct(ticker, 0.15) / {block_size})::long"
    block_counts = members.groupBy("universe_id").agg(
        F.expr(f"IF({n_blocks} > 2, {n_blocks}, 1) AS n_blocks")
    )
    # Each member is replicated once per block, so repartition to spread large universes before the explode.
    replicated_members = repartition_by_keys(
        members.join(block_counts, "universe_id"), "universe_id", "ticker"
    ).selectExpr(
        "universe_id",
        "ticker",
        "pmod(xxhash64(ticker), n_blocks) AS block",
        "explode(sequence(0, n_blocks - 1)) AS facing",
    )
    tiles = replicated_members.groupBy(
        "universe_id",
        F.expr("least(block, facing) AS low"),
        F.expr("greatest(block, facing) AS high"),
    ).agg(F.expr("collect_set(struct(ticker, block, facing)) AS seats"))
    return (
        tiles.selectExpr("*", "explode(seats) AS one")
        .selectExpr("*", "explode(seats) AS other")
        .filter("one.facing = other.block AND one.ticker < other.ticker")
        .selectExpr(
            "xxhash64(universe_id, low, high) AS tile",
            "universe_id",
            "one.ticker AS ticker_a",
            "other.ticker AS ticker_b",
        )
    )


def listed_pairs(pairs_by_universe: DataFrame) -> DataFrame:
    """Deduplicate pairs across universes, keeping the lowest tile ID."""
    return pairs_by_universe.groupBy(*PAIR_KEYS).agg(F.min("tile").alias("tile"))


def route_pairs(pairs_with_shelf: DataFrame, *attribute_cols: str) -> DataFrame:
    """Deduplicate pairs, keeping `attribute_cols`, the lowest `tile` and its `shelf`, and `sole_universe` (null if shared)."""
    return pairs_with_shelf.groupBy(*PAIR_KEYS, *attribute_cols).agg(
        F.min("tile").alias("tile"),
        F.min_by("shelf", "tile").alias("shelf"),
        F.expr("IF(count(*) = 1, min(universe_id), NULL) AS sole_universe"),
    )


def get_series_keys(df: DataFrame) -> list[str]:
    """Return the key columns of a pair's time series. Including `lane` lets Spark avoid a shuffle."""
    return [
        name
        for name in ("ticker_b", "ticker_a", "universe_id", "run", "lane")
        if name in df.columns
    ]


def with_lane(pairs: DataFrame, keep_tile: bool = False) -> DataFrame:
    """Add the `lane` partition ID to tiled pairs, dropping `tile` unless `keep_tile` is set."""
    assigned_pairs = pairs.withColumn(
        "lane", F.expr(f"pmod(tile, {get_shuffle_partitions(pairs.sparkSession)})::int")
    )
    return assigned_pairs if keep_tile else assigned_pairs.drop("tile")


def repartition_by_lane(df: DataFrame) -> DataFrame:
    """Repartition using `lane` as the partition ID, so joins whose keys include `lane` need no further shuffle."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "lane")


def join_pair_histories(
    packed_returns: DataFrame,
    pairs: DataFrame,
    *period_cols: str,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Add `lane` to tiled pairs, along with the packed `returns_a` and `returns_b` for their common periods.

    If given, `wanted` lists the periods each pair requires, by lane, and only those periods are shuffled.
    """
    pairs = with_lane(pairs)
    period_keys = period_cols if wanted else ()
    required_keys = (
        (wanted or pairs)
        .selectExpr(
            "lane", *period_keys, "explode(array(ticker_a, ticker_b)) AS ticker"
        )
        .distinct()
    )
    # Sort-merge joins preserve the lane partitioning and spill to disk if a partition exceeds memory.
    lane_returns = repartition_by_lane(
        required_keys.join(packed_returns, ["ticker", *period_keys])
    ).hint("merge")
    side_a, side_b = (
        lane_returns.selectExpr(
            "lane",
            *period_cols,
            f"ticker AS ticker_{side}",
            f"returns AS returns_{side}",
        )
        for side in "ab"
    )
    return (
        repartition_by_lane(pairs)
        .join(side_a, ["ticker_a", "lane"])
        .join(side_b, ["ticker_b", "lane", *period_cols])
    )


@dataclass(frozen=True)
class HistoryRange:
    """Required lookback per pair: `n_rows` before the end of its history, or before its `since` date if present."""

    n_rows: int


def _with_year(returns: DataFrame) -> DataFrame:
    return returns.withColumn("new_year", F.trunc("price_date", "year"))


def join_pair_returns(
    returns: DataFrame, pairs: DataFrame, history_range: HistoryRange | None = None
) -> DataFrame:
    """Join tiled pairs to both tickers' returns on their common dates, with `lane` and the pairs' other columns.

    With a `history_range`, years that no pair in a lane requires are pruned before shuffling and unpacking.
    """
    return join_pair_returns_for_years(
        returns,
        pairs,
        history_range
        and find_required_years(_with_year(returns), pairs, history_range),
    )


def join_pair_returns_for_years(
    returns: DataFrame, pairs: DataFrame, wanted: DataFrame | None
) -> DataFrame:
    """Return the `join_pair_returns` rows for at least the years (`new_year`) that `wanted` lists per pair and lane."""
    packed_returns = pack_returns(
        _with_year(returns), "datediff(price_date, new_year)", "new_year"
    )
    passthrough_cols = [name for name in pairs.columns if name != "tile"]
    return (
        join_pair_histories(packed_returns, pairs, "new_year", wanted=wanted)
        .selectExpr("*", "posexplode_outer(returns_a) AS (day, return_a)")
        .selectExpr(
            "lane",
            "new_year + day AS price_date",
            *passthrough_cols,
            "return_a",
            "get(returns_b, day) AS return_b",
        )
        .filter("return_a IS NOT NULL AND return_b IS NOT NULL")
    )


def find_required_years(
    returns_with_year: DataFrame, pairs: DataFrame, history_range: HistoryRange
) -> DataFrame:
    """Find each pair's exact years within `history_range`, using bitmasks of about 100 bytes per ticker and year.

    Each bitmask has one word per 32 days, with a bit set for each day that has a return.
    """
    day_offset = "datediff(price_date, new_year)"
    grouped_by_word = returns_with_year.groupBy(
        "ticker",
        "new_year",
        F.expr(f"{day_offset} DIV {DAYS_PER_MASK_WORD} AS stretch"),
    )
    mask_words = grouped_by_word.agg(
        F.expr(f"bit_or(shiftleft(1L, {day_offset} % {DAYS_PER_MASK_WORD})) AS bits")
    )
    word_exprs = ", ".join(
        f"max(IF(stretch = {word_index}, bits, NULL))"
        for word_index in range(366 // DAYS_PER_MASK_WORD + 1)
    )
    masks = mask_words.groupBy("ticker", "new_year").agg(
        F.expr(f"array({word_exprs}) AS returns")
    )

    cutoff_condition = (
        f"new_year + {DAYS_PER_MASK_WORD} * (i + 1) <= since"
        if "since" in pairs.columns
        else "true"
    )
    common_day_counts = f"transform(returns_a, (a, i) -> IF({cutoff_condition}, bit_count(a & returns_b[i]), 0))"
    pair_years = join_pair_histories(masks, pairs, "new_year")
    newest_first = Window.partitionBy(*get_series_keys(pair_years)).orderBy(
        F.desc("new_year")
    )
    n_later_rows = F.sum(
        F.expr(
            f"aggregate({common_day_counts}, 0, (total, n) -> total + coalesce(n, 0))"
        )
    ).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return pair_years.withColumn("n_later", n_later_rows).filter(
        f"coalesce(n_later, 0) < {history_range.n_rows}"
    )


def expand_by_universe(df: DataFrame, pairs_by_universe: DataFrame) -> DataFrame:
    """Replicate each pair's rows for every universe that contains it, adding `universe_id`."""
    return salted_join(
        pairs_by_universe.select("universe_id", *PAIR_KEYS),
        df,
        PAIR_KEYS,
        salt_by="universe_id",
    )


def with_ticker_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Add each ticker's attribute to the pairs as `fact_a` and `fact_b`. Joins are salted to handle anchor skew."""
    with_attribute_a = salted_join(
        materialize(pairs),
        attributes.toDF("ticker_a", "fact_a"),
        ["ticker_a"],
        "ticker_b",
        how="left",
    )
    return salted_join(
        with_attribute_a,
        attributes.toDF("ticker_b", "fact_b"),
        ["ticker_b"],
        "ticker_a",
        how="left",
    )
