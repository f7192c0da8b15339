"""Pairwise correlations over rolling windows.

Window length is measured in rows common to both tickers, not days. If either series is constant, the
row is kept with a null correlation. `pair_returns` must have `price_date`, both tickers, `return_a` and
`return_b`; other columns are passed through. Input from `join_pair_returns` needs no further shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.functions.exact import (
    product_rounding_error,
    round_to_binary_places,
    upper_half,
)
from lockstep.functions.labels import corr_key
from lockstep.functions.signals import pearson_from_moments
from lockstep.operators.pairs import PAIR_KEYS, join_pair_histories, get_series_keys
from lockstep.operators.series import (
    window_by_date,
    get_last_n_rows,
    get_month_end_rows,
    filter_since_with_lookback,
)
from lockstep.operators.trailing import stack_windows, with_trailing_sums

_SUMS = {"sx": "return_a", "sy": "return_b"}
_PRODUCTS = {
    "sxx": "return_a * return_a",
    "syy": "return_b * return_b",
    "sxy": "return_a * return_b",
}
MOMENT_COLUMNS = ["n", *_SUMS, *_PRODUCTS]
# Sums of products of deviations from the window means.
CENTRED_MOMENT_COLUMNS = ["cxx", "cyy", "cxy"]

# Roughly the smallest weight that can multiply a squared return without underflowing a double.
_MIN_WEIGHT = 1e-270


def _extended_precision_sums(
    pair_returns: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Compute rolling sums to about 30 digits of precision, split into components such as `xy0_30` to `xy2_30`.

    `x_since` and `y_since` hold the `row` number at which each series last changed value.
    """
    keys = get_series_keys(pair_returns)
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY price_date)"
    return_cols = {"x": "return_a", "y": "return_b"}
    lag_exprs = [
        f"lag({column}) {over_clause} AS {side}_before"
        for side, column in return_cols.items()
    ]
    numbered = (
        pair_returns.selectExpr("*", f"row_number() {over_clause} AS row", *lag_exprs)
        .selectExpr(
            "*",
            *(
                f"coalesce({column}, 0D) AS {side}"
                for side, column in return_cols.items()
            ),
        )
        .selectExpr("*", *map(upper_half, return_cols))
    )
    terms = {}
    for side in return_cols:
        terms |= {
            f"{side}0": [round_to_binary_places(side, 30)],
            f"{side}1": [f"{side} - {round_to_binary_places(side, 30)}"],
        }
    for u, v in "xx", "yy", "xy":
        high = round_to_binary_places(f"{u} * {v}", 30)
        error = product_rounding_error(u, v)
        mid = round_to_binary_places(f"{u} * {v} - {high} + {error}", 68)
        low = f"{u} * {v} - {high} - {mid} + {error}"
        terms |= {f"{u}{v}0": [high], f"{u}{v}1": [mid], f"{u}{v}2": [low]}
    last_change_exprs = {
        f"{side}_since": f"max(IF({side} = {side}_before, 0, row))"
        for side in return_cols
    }
    return with_trailing_sums(numbered, keys, terms, windows, so_far=last_change_exprs)


def _centred_product_sum_sql(u: str, v: str, length: int) -> str:
    """Build SQL for the centred sum of u * v. Numerically stable even for low-variance returns, such as cash."""
    n = f"n_{length}"
    su = f"s{u}_{length}"
    sv = f"s{v}_{length}"
    high, mid, low = (f"{n} * {u}{v}{part}_{length}" for part in range(3))
    rounding_error = (
        f"{product_rounding_error(su, sv)} + {su} * {sv}_lost + {su}_lost * {sv}"
    )
    centred_sum = f"({high} - {su} * {sv} + {mid} + ({low} - ({rounding_error}))) / {n}"
    return f"IF(row - least({u}_since, {v}_since) + 1 >= {n}, 0D, {centred_sum}) AS c{u}{v}_{length}"


def moments_by_window(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute raw and centred moments for all windows in wide format (`n_30`, `sx_30`, `cxy_30`, etc.)."""
    sum_exprs, split_exprs, moment_exprs = [], [], []
    for length in windows:
        moment_exprs += [f"n_{length}", f"sx_{length}", f"sy_{length}"]
        for side in "xy":
            total = f"s{side}_{length}"
            high = f"{side}0_{length}"
            low = f"{side}1_{length}"
            sum_exprs.append(f"{high} + {low} AS {total}")
            split_exprs += [
                upper_half(total),
                f"{high} - {total} + {low} AS {total}_lost",
            ]
        for u, v in "xx", "yy", "xy":
            moment_exprs.append(
                f"{' + '.join(f'{u}{v}{part}_{length}' for part in range(3))} AS s{u}{v}_{length}"
            )
            moment_exprs.append(_centred_product_sum_sql(u, v, length))
    passthrough_cols = [
        name for name in pair_returns.columns if name not in _SUMS.values()
    ]
    return (
        _extended_precision_sums(pair_returns, windows)
        .selectExpr("*", *sum_exprs)
        .selectExpr("*", *split_exprs)
        .selectExpr(*passthrough_cols, *moment_exprs)
    )


def rolling_moments(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute the row count, sums of x, y, x*x, y*y and x*y, and centred sums per window, including partial windows."""
    return stack_windows(moments_by_window(pair_returns, windows), windows)


def drop_partial_windows(moments: DataFrame) -> DataFrame:
    """Drop the partial windows at the start of each series."""
    return moments.filter("n = window_days")


def centred_pearson(suffix: str = "") -> Column:
    """Compute the Pearson correlation from the centred moment columns ending in `suffix`."""
    return pearson_from_moments(
        F.lit(1.0),
        F.lit(0.0),
        F.lit(0.0),
        *(F.col(name + suffix) for name in CENTRED_MOMENT_COLUMNS),
    )


def _with_window_correlations(
    pair_returns: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Replace the return columns with `n_<length>` and `correlation_<length>` for each window."""
    passthrough_cols = [
        name for name in pair_returns.columns if name not in _SUMS.values()
    ]
    window_cols = [
        column
        for n in windows
        for column in (f"n_{n}", centred_pearson(f"_{n}").alias(f"correlation_{n}"))
    ]
    return moments_by_window(pair_returns, windows).select(
        *passthrough_cols, *window_cols
    )


def _unpivot_full_windows(wide_df: DataFrame, windows: Sequence[int]) -> DataFrame:
    return drop_partial_windows(stack_windows(wide_df, windows)).drop("n")


def rolling_correlations(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute the Pearson correlation for every full window."""
    return _unpivot_full_windows(
        _with_window_correlations(pair_returns, windows), windows
    )


def wide_correlations(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Return `rolling_correlations` in wide format. `correlation_<length>` is valid only if `n_<length>` = length."""
    return _with_window_correlations(pair_returns, windows).filter(
        f"n_{min(windows)} = {min(windows)}"
    )


def month_end_correlations(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Return each pair's last correlation in every month."""
    return _unpivot_full_windows(
        get_month_end_rows(
            _with_window_correlations(pair_returns, windows),
            get_series_keys(pair_returns),
        ),
        windows,
    )


def correlations_since(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute each pair's correlations on or after the date in its `since` column, skipping older windows."""
    recent_returns = filter_since_with_lookback(
        pair_returns, get_series_keys(pair_returns), "since", max(windows) - 1
    )
    return (
        rolling_correlations(recent_returns, windows)
        .filter("price_date >= since")
        .drop("since")
    )


def last_correlations(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Compute each pair's latest correlation per window by aggregating its last rows, shifted by the latest return."""
    keys = get_series_keys(pair_returns)
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("price_date"))
    shifted_cols = {
        name: F.col(name) - F.first(name).over(recency_window)
        for name in _SUMS.values()
    }
    agg_exprs = [F.max("price_date").alias("price_date")]
    for length in windows:
        sum_exprs = [
            "count(*)",
            *(f"sum({term})" for term in (_SUMS | _PRODUCTS).values()),
        ]
        moments = [
            F.expr(f"{sum_expr} FILTER (WHERE recency <= {length})")
            for sum_expr in sum_exprs
        ]
        agg_exprs += [
            moments[0].alias(f"n_{length}"),
            pearson_from_moments(*moments).alias(f"correlation_{length}"),
        ]
    recent_returns = get_last_n_rows(pair_returns, keys, max(windows)).withColumns(
        shifted_cols
    )
    return _unpivot_full_windows(recent_returns.groupBy(*keys).agg(*agg_exprs), windows)


def correlations_by_window(
    pair_returns: DataFrame, windows: Sequence[int] = DEFAULTS.windows
) -> DataFrame:
    """Return one correlation column per window (`corr_30`, etc.) for rows where the longest window is full."""
    full_windows = _with_window_correlations(pair_returns, windows).filter(
        f"n_{max(windows)} = {max(windows)}"
    )
    # As in `stack_windows`, this blocks predicate pushdown into the correlation expressions.
    stack_expr = f"stack(1, {', '.join(f'correlation_{n}' for n in windows)})"
    return full_windows.selectExpr("price_date", *PAIR_KEYS, stack_expr).toDF(
        "price_date", *PAIR_KEYS, *(f"corr_{n}" for n in windows)
    )


def with_corr_key(correlations: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a generated `corr_key`, followed by the correlation mart columns and any `extra_cols`."""
    key = corr_key(*map(F.col, [*PAIR_KEYS, "window_days", "price_date"])).alias(
        "corr_key"
    )
    return correlations.select(
        key, "price_date", *PAIR_KEYS, "window_days", "correlation", *extra_cols
    )


def weighted_correlations(
    pair_returns: DataFrame, decay: float = 0.94, min_rows: int = 30
) -> DataFrame:
    """Compute the zero-mean exponentially weighted correlation over each pair's history, weighting lag k by decay^k.

    Scaling later weights up gives the same ratio as decaying earlier ones, so cumulative sums are sufficient.
    To avoid overflow, weights are rescaled in each new `era`, which also includes the previous era's rows.
    At the default decay an era spans forty years, and weights for anything older would underflow a double.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1, not {decay}")
    keys = get_series_keys(pair_returns)
    rows_per_era = int(math.log(_MIN_WEIGHT, decay))
    unbounded_window = window_by_date(*keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = pair_returns.withColumns(
        {
            "row": F.row_number().over(window_by_date(*keys)),
            "n_rows": F.count("*").over(unbounded_window),
        }
    )
    weighted = numbered.withColumn(
        "era",
        F.expr(
            f"explode(sequence(row DIV {rows_per_era}, least(row + {rows_per_era}, n_rows) DIV {rows_per_era}))"
        ),
    ).withColumn("weight", F.expr(f"pow({decay}D, era * {rows_per_era} - row)"))

    cumulative_window = window_by_date(*keys, "era").rowsBetween(
        Window.unboundedPreceding, 0
    )
    xx, yy, xy = (
        F.sum(F.expr(f"weight * {term}")).over(cumulative_window)
        for term in _PRODUCTS.values()
    )
    return (
        weighted.withColumn("correlation", F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))
        .filter(f"row >= {min_rows} AND era = row DIV {rows_per_era}")
        .select("price_date", *PAIR_KEYS, "correlation")
    )


def lead_lag_correlations(
    histories: DataFrame, pairs: DataFrame, max_lag: int = 5, min_rows: int = 30
) -> DataFrame:
    """Compute each tiled pair's full-history correlation of ticker_a with ticker_b `lag_days` sessions later.

    `histories` holds return arrays indexed by `sessions_ago`.
    """
    aligned_returns = (
        join_pair_histories(histories, pairs)
        .selectExpr("*", f"explode(sequence({-max_lag}, {max_lag})) AS lag_days")
        .selectExpr("*", "posexplode_outer(returns_a) AS (sessions_ago, x)")
        .withColumn("y", F.expr("get(returns_b, sessions_ago - lag_days)"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    correlation = F.expr(
        "try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))) AS correlation"
    )
    return (
        aligned_returns.groupBy(*get_series_keys(aligned_returns), "lag_days")
        .agg(F.count("*").alias("n_obs"), correlation)
        .filter(f"n_obs >= {min_rows}")
        .select(*PAIR_KEYS, "lag_days", "n_obs", "correlation")
    )


def rolling_anchor_beta(
    returns: DataFrame,
    anchor: str = DEFAULTS.anchor,
    window_days: int = DEFAULTS.report_window,
) -> DataFrame:
    """Compute each non-anchor ticker's correlation and beta against the anchor for every full window."""
    is_anchor = F.col("ticker") == anchor
    asset_returns = returns.filter(~is_anchor).selectExpr(
        "price_date", "ticker AS ticker_a", "log_return AS return_a"
    )
    # Small enough to broadcast: one row per calendar date.
    anchor_returns = F.broadcast(
        returns.filter(is_anchor).selectExpr("price_date", "log_return AS return_b")
    )
    moments = drop_partial_windows(
        rolling_moments(asset_returns.join(anchor_returns, "price_date"), [window_days])
    )
    return moments.select(
        F.col("ticker_a").alias("ticker"),
        "price_date",
        centred_pearson().alias("correlation"),
        F.try_divide("cxy", "cyy").alias("beta"),
    )
