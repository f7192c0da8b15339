"""Compute log returns from raw prices on a shared trading calendar: clean, align, then lag.

Cryptocurrencies trade every day and each exchange has its own holidays. Returns are comparable only if they
span the same intervals, so every ticker is filtered to the dates on which the anchor ticker traded.
A calendar has at most one row per day regardless of data volume, so it is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.operators.series import window_by_date, drop_warmup

# Defined as SQL so the catalog's staging views can reuse these rules. Spark orders NaN above infinity.
VALID_CLOSE_SQL = "adj_close > 0 AND adj_close < double('Infinity')"
CLEAN_COLUMNS = (
    "date AS price_date",
    "ticker",
    "name AS asset_name",
    "asset_class",
    "adj_close",
    "volume",
)
# The ratio form is more precise, but extreme closes can overflow it.
LOG_RETURN_SQL = "IF(adj_close / previous BETWEEN 1e-300 AND 1e300, ln(adj_close / previous), ln(adj_close) - ln(previous))"
# Convert sorted `entries` to an array with each return at index `slot`. Making the array non-nullable stops
# Spark from evaluating it a second time for a null check.
PACKED_ENTRIES_SQL = (
    "coalesce(flatten(transform(entries, (entry, i) -> "
    "array_repeat(NULL, entry.slot - coalesce(get(entries, i - 1).slot, -1) - 1) || array(entry.log_return))), array())"
)


def clean_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive close and apply the staging column names. Does not deduplicate."""
    return prices.filter(VALID_CLOSE_SQL).selectExpr(*CLEAN_COLUMNS)


def compute_ticker_date_ranges(
    cleaned_prices: DataFrame, existing_ranges: DataFrame | None = None
) -> DataFrame:
    """Return each ticker's `first_date`, `last_date` and latest name and class, merged with any `existing_ranges`."""
    ranges = cleaned_prices.groupBy(
        "ticker", F.col("asset_name").alias("name"), "asset_class"
    ).agg(
        F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")
    )
    return (
        (ranges.unionByName(existing_ranges) if existing_ranges else ranges)
        .groupBy("ticker")
        .agg(
            F.min("first_date").alias("first_date"),
            F.expr("max((last_date, name, asset_class)) AS latest"),
        )
        .select("ticker", "first_date", "latest.*")
    )


def deduplicate_daily_closes(
    cleaned_prices: DataFrame, *tiebreak_cols: str
) -> DataFrame:
    """Keep one row per ticker and date: the highest close, then the greatest `tiebreak_cols`, with nulls lowest.

    Partitioning by ticker avoids a second shuffle when computing returns. Each task holds one row per ticker and day,
    no matter how many times the ticker was loaded.
    """
    grouped = repartition_by_keys(cleaned_prices, "ticker").groupBy(
        "ticker", "price_date"
    )
    if not tiebreak_cols:
        return grouped.agg(F.max("adj_close").alias("adj_close"))
    deduplicated = grouped.agg(
        F.max(F.struct("adj_close", *tiebreak_cols)).alias("best")
    )
    return deduplicated.select("ticker", "price_date", "best.*")


def build_trading_calendar(
    cleaned_prices: DataFrame, anchor: str = DEFAULTS.anchor
) -> DataFrame:
    """Return the distinct dates on which the anchor ticker has a valid price."""
    return (
        cleaned_prices.filter(F.col("ticker") == anchor).select("price_date").distinct()
    )


def with_sessions_ago(calendar: DataFrame) -> DataFrame:
    """Add `sessions_ago`, which numbers the calendar dates in reverse order, starting at 0 for the latest."""
    dates = calendar.selectExpr("sort_array(collect_set(price_date), false) AS dates")
    return dates.selectExpr("posexplode(dates) AS (sessions_ago, price_date)")


def align_to_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows that fall on calendar dates and add any other calendar columns."""
    return df.join(F.broadcast(calendar), "price_date")


def compute_log_returns(closes: DataFrame) -> DataFrame:
    """Add ln(close / previous close) per ticker, spanning any date gaps. Drops each ticker's first row."""
    # The filter depends only on dates, so a downstream count does not have to shuffle closes or names.
    lag_exprs = {"previous": F.lag("adj_close"), "follows": F.lag(F.lit(True))}
    lagged = repartition_by_keys(closes, "ticker").withColumns(
        {name: lag.over(window_by_date("ticker")) for name, lag in lag_exprs.items()}
    )
    return drop_warmup(lagged, "follows").selectExpr(
        *closes.columns, f"{LOG_RETURN_SQL} AS log_return"
    )


def compute_aligned_returns(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Align daily closes to the calendar and compute their log returns."""
    return compute_log_returns(align_to_calendar(closes, calendar))


def pack_returns(returns: DataFrame, slot_col: str, *period_cols: str) -> DataFrame:
    """Collect one `returns` array per ticker and `period_cols`, with each return at the index in `slot_col`.

    Slots without a return are null, and the calendar bounds the array length. A packed return costs about
    ten bytes in a shuffle instead of a full row, and is looked up by index instead of with a join.
    """
    entries = F.expr(
        f"sort_array(collect_list(struct({slot_col} AS slot, log_return))) AS entries"
    )
    packed_sql = f"{PACKED_ENTRIES_SQL} AS returns"
    return (
        returns.groupBy("ticker", *period_cols)
        .agg(entries)
        .selectExpr("ticker", *period_cols, packed_sql)
    )
