"""Time series transformations.

A series has one row per `price_date`, so the calendar bounds its length. No series becomes a hot key,
regardless of data volume or how often a ticker is duplicated in the raw tables.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lockstep.operators.partitioning import join_group_aggregates
from lockstep.sources.scratch import materialize


def window_by_date(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `price_date`."""
    return Window.partitionBy(*keys).orderBy("price_date")


def drop_warmup(df: DataFrame, column: str) -> DataFrame:
    """Drop each series' warm-up rows, identified by a null in `column`."""
    return df.filter(F.col(column).isNotNull())


def select_window(mart: DataFrame, *window_days: int) -> DataFrame:
    """Filter a mart to the given window lengths."""
    return mart.filter(F.col("window_days").isin(*window_days))


def with_run_start(df: DataFrame, keys: list[str], state: Column) -> DataFrame:
    """Add `start_date`, the first date of each run of consecutive rows with the same `state`."""
    window = window_by_date(*keys)
    change_date = F.when(
        ~state.eqNullSafe(F.lag(state).over(window)), F.col("price_date")
    )
    return df.withColumn("start_date", change_date).withColumn(
        "start_date", F.max("start_date").over(window)
    )


def get_last_n_rows(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Return the last `n` rows of each series, with a `recency` rank where 1 is the latest."""
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("price_date"))
    return df.withColumn("recency", F.row_number().over(newest_first)).filter(
        f"recency <= {n}"
    )


def get_month_end_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the last row of each month for each series."""
    is_month_end = F.lead("price_date").over(window_by_date(*keys)) > F.last_day(
        "price_date"
    )
    return (
        df.withColumn("month_is_over", is_month_end)
        .filter("month_is_over IS NOT FALSE")
        .drop("month_is_over")
    )


def filter_since_with_lookback(
    df: DataFrame, keys: list[str], since_col: str, lookback_rows: int
) -> DataFrame:
    """Keep each series' rows on or after the date in `since_col`, plus the preceding `lookback_rows` rows."""
    in_range = F.lead("price_date", lookback_rows).over(window_by_date(*keys)) >= F.col(
        since_col
    )
    return (
        df.withColumn("in_reach", in_range)
        .filter("in_reach IS NOT FALSE")
        .drop("in_reach")
    )


def get_latest_dates(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest `price_date` for each group."""
    return df.groupBy(*keys).agg(F.max("price_date").alias("price_date"))


def filter_to_latest_date(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows on each group's latest date."""
    df = materialize(df)
    return join_group_aggregates(
        df, get_latest_dates(df, keys), [*keys, "price_date"], "left_semi"
    ).select(df.columns)


def filter_to_month_ends(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the rows on each group's latest date in each month."""
    return filter_to_latest_date(
        df.withColumn("month", F.trunc("price_date", "month")), [*keys, "month"]
    ).drop("month")
