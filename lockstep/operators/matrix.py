"""Correlation matrices, stored in long format (one row per cell) because tickers make poor column names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.operators.pairs import PAIR_KEYS
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.series import filter_to_latest_date

MATRIX_KEYS = ["universe_id", "price_date", "window_days"]


def get_latest_correlations(correlations: DataFrame) -> DataFrame:
    """Return pair correlations on the latest date per universe and window, without forward-filling."""
    return filter_to_latest_date(correlations, GAUGE_KEYS)


def mirror_pairs(correlations: DataFrame) -> DataFrame:
    """Expand each pair into the two cells (a, b) and (b, a)."""
    stack_expr = (
        "stack(2, ticker_a, ticker_b, ticker_b, ticker_a) AS (ticker_a, ticker_b)"
    )
    return correlations.selectExpr(*MATRIX_KEYS, stack_expr, "correlation")


def get_matrix_tickers(cells: DataFrame) -> DataFrame:
    """Return the distinct tickers in each symmetric matrix."""
    return cells.selectExpr(*MATRIX_KEYS, "ticker_a AS ticker").distinct()


def build_matrix_diagonal(tickers: DataFrame) -> DataFrame:
    """Build the diagonal cell (t, t, 1.0) for each ticker."""
    return tickers.selectExpr(
        *MATRIX_KEYS, "ticker AS ticker_a", "ticker AS ticker_b", "1D AS correlation"
    )


def build_symmetric_matrix(correlations: DataFrame) -> DataFrame:
    """Build symmetric matrices with a unit diagonal from pair correlations."""
    mirrored = mirror_pairs(correlations)
    return mirrored.unionByName(build_matrix_diagonal(get_matrix_tickers(mirrored)))


def to_wide_matrix(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per matrix and ticker, with its cells as an array and both axes in display order.

    Only a matrix's n tickers are sorted in a single task. Its n^2 cells are
    aggregated per matrix row.
    """
    display_orders = members.groupBy("universe_id", "ticker").agg(
        F.min("display_order").alias("display_order")
    )
    ordered_window = Window.partitionBy(*MATRIX_KEYS).orderBy("display_order", "ticker")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    axis = (
        get_matrix_tickers(cells)
        .join(display_orders, ["universe_id", "ticker"])
        .select(
            *MATRIX_KEYS,
            "ticker",
            F.row_number().over(ordered_window),
            F.count("*").over(unbounded_window).cast("int"),
        )
    )
    row_axis = axis.toDF(*MATRIX_KEYS, PAIR_KEYS[0], "axis_position", "size")
    column_axis = axis.toDF(*MATRIX_KEYS, PAIR_KEYS[1], "column", "size").drop("size")
    return (
        cells.join(column_axis, [*MATRIX_KEYS, "ticker_b"])
        .groupBy(*MATRIX_KEYS, "ticker_a")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(column, correlation))) AS by_column"
            )
        )
        .join(row_axis, [*MATRIX_KEYS, "ticker_a"])
        .selectExpr(
            *MATRIX_KEYS,
            "axis_position",
            "ticker_a AS ticker",
            "transform(sequence(1, size), column -> by_column[column]) AS correlations",
        )
    )
