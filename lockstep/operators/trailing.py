"""Trailing window statistics with a per-row cost that is independent of the window length.

Spark recomputes a sliding frame for every row, but evaluates running totals incrementally. Each window
sum is therefore computed as the difference of two running totals. In plain floating point, one outlier
would then reduce the precision of every later window in its series. To avoid this, terms are split into
fixed-point components whose totals can be represented exactly as doubles.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from lockstep.functions.exact import round_to_binary_places

# Correlations are split at these binary places into three fixed-point digits whose products sum exactly.
DIGIT_PLACES = (16, 33, 50)


def split_high_low(term: str) -> list[str]:
    """Split a SQL expression into a multiple of 2^-30, which sums exactly, and a remainder whose sums stay small."""
    high = round_to_binary_places(term, 30)
    return [high, f"{term} - {high}"]


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    terms: Mapping[str, Sequence[str]],
    lengths: Sequence[int],
    include_today: bool = True,
    so_far: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the row count `n_<length>` and sums `<term>_<length>` for each window length, including partial windows.

    `terms` maps each name to the SQL expressions for its components. `so_far` defines named cumulative aggregates
    over all rows up to the end of the window. All windows and aggregates share one sort and one pass per series.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY price_date"
    end_offset = 0 if include_today else 1

    def build_over_clause(offset: int) -> str:
        frame_end = f"{offset} PRECEDING" if offset else "CURRENT ROW"
        return f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def build_window_sum(name: str, length: int) -> str:
        return " + ".join(
            f"(coalesce({name}{i}_until{end_offset}, 0) - coalesce({name}{i}_until{end_offset + length}, 0))"
            for i in range(len(terms[name]))
        )

    running_exprs = [
        f"sum({part}) {build_over_clause(offset)} AS {name}{i}_until{offset}"
        for offset in (end_offset, *(end_offset + length for length in lengths))
        for name, parts in terms.items()
        for i, part in enumerate(parts)
    ]
    trailing_exprs = []
    for length in lengths:
        trailing_exprs.append(f"least(n_so_far, {length}) AS n_{length}")
        trailing_exprs += [
            f"{build_window_sum(name, length)} AS {name}_{length}" for name in terms
        ]
    # Sort first to keep the component columns, which are wider than the input rows, out of the sort.
    sorted_df = df.sortWithinPartitions(*keys, "price_date")
    running_aggs = {"n_so_far": "count(*)", **(so_far or {})}
    running_exprs += [
        f"{agg} {build_over_clause(end_offset)} AS {name}"
        for name, agg in running_aggs.items()
    ]
    return sorted_df.selectExpr("*", *running_exprs).selectExpr(
        *df.columns, *(so_far or ()), *trailing_exprs
    )


def stack_windows(
    wide_df: DataFrame, lengths: Sequence[int], length_col: str = "window_days"
) -> DataFrame:
    """Unpivot the `<name>_<length>` columns into one row per window length, identified by `length_col`.

    Even a single length is unpivoted. This prevents predicate pushdown into the large expressions behind the
    columns, where Spark's constraint propagation takes minutes.
    """
    suffix = f"_{lengths[0]}"
    names = [
        column.removesuffix(suffix)
        for column in wide_df.columns
        if column.endswith(suffix)
    ]
    cols_by_length = {
        length: [f"{name}_{length}" for name in names] for length in lengths
    }
    id_cols = [
        column
        for column in wide_df.columns
        if not any(column in cols for cols in cols_by_length.values())
    ]
    stack_args = [
        arg for length, cols in cols_by_length.items() for arg in (str(length), *cols)
    ]
    return wide_df.selectExpr(
        *id_cols, f"stack({len(lengths)}, {', '.join(stack_args)})"
    ).toDF(*id_cols, length_col, *names)


def with_trailing_mean_and_std(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    lookbacks: Sequence[int],
    include_today: bool = True,
) -> DataFrame:
    """Return each row once per `lookback`, with the row count `n` and a correlation's trailing `mean` and sample `std`.

    Nulls count only towards `n`. Correlations can stay near 0.999, where rounding error would dominate a variance
    computed from raw sums. Digit decomposition avoids this and gives exactly zero variance for a constant series.
    """
    rounded = [
        "0",
        *(round_to_binary_places(column, places) for places in DIGIT_PLACES),
    ]
    digits = {
        name: f"({fine} - {coarse})"
        for name, coarse, fine in zip("abc", rounded, rounded[1:])
    }
    digit_pairs = list(combinations_with_replacement(digits, 2))
    terms = {"known": [f"int({column} IS NOT NULL)"]}
    terms |= {f"s{name}": [digit] for name, digit in digits.items()}
    terms |= {f"s{i}{j}": [f"{digits[i]} * {digits[j]}"] for i, j in digit_pairs}
    sums = stack_windows(
        with_trailing_sums(df, keys, terms, lookbacks, include_today),
        lookbacks,
        "lookback",
    )

    variance_numerator = " + ".join(
        f"{1 if i == j else 2} * (known * s{i}{j} - s{i} * s{j})"
        for i, j in digit_pairs
    )
    return sums.selectExpr(
        *df.columns,
        "lookback",
        "n",
        "try_divide(sa + sb + sc, known) AS mean",
        f"sqrt(try_divide(greatest({variance_numerator}, 0), known * (known - 1))) AS std",
    )
