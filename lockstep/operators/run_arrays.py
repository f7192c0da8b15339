"""Per-task NumPy computations for the replay, on arrays with one row per run and one column per day.

NaN represents null, and dates are days since the Unix epoch. A gauge's `sums` are three such arrays: the sum of the
non-null correlations, their count, and the number of pairs with a full window.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# Guards against catastrophic cancellation: a result below this fraction of its terms is recomputed from the raw window.
_CANCELLATION_THRESHOLD = 1e-3


def _demean_windows(values: np.ndarray, length: int, mask: np.ndarray) -> np.ndarray:
    """Subtract the mean from each sliding window selected by `mask`. A constant window becomes exactly zero."""
    windows = sliding_window_view(values, length)[mask]
    windows = windows - windows[:, -1:]
    return windows - windows.mean(axis=1, keepdims=True)


def _compute_rolling_correlation(
    x: np.ndarray, y: np.ndarray, prefix_sums: np.ndarray, length: int
) -> np.ndarray:
    """Compute the correlation of every full window from the prefix sums of x, y and their products."""
    sx, sy, sxx, syy, sxy = prefix_sums[..., length:] - prefix_sums[..., :-length]
    cxx = sxx - sx * sx / length
    cyy = syy - sy * sy / length
    with np.errstate(invalid="ignore", divide="ignore"):
        result = (sxy - sx * sy / length) / np.sqrt(cxx * cyy)
        unstable = (cxx <= _CANCELLATION_THRESHOLD * prefix_sums[2, :, length:]) | (
            cyy <= _CANCELLATION_THRESHOLD * prefix_sums[3, :, length:]
        )
        unstable |= np.abs(result) > 1 - _CANCELLATION_THRESHOLD
        for run in np.flatnonzero(unstable.any(axis=1)):
            u, v = (
                _demean_windows(series[run], length, unstable[run]) for series in (x, y)
            )
            result[run, unstable[run]] = (u * v).sum(axis=1) / np.sqrt(
                (u * u).sum(axis=1) * (v * v).sum(axis=1)
            )
    return result


def compute_pair_sums(
    a: np.ndarray, b: np.ndarray, windows: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one pair's `sums` for each window length. Windows count only the days on which a run has both returns."""
    both_valid = ~np.isnan(a + b)
    running_count = both_valid.cumsum(axis=1)
    positions = np.arange(a.shape[1])
    filled = positions < running_count[:, -1:]
    x, y = np.full((2, *a.shape), np.nan)
    x[filled], y[filled] = a[both_valid], b[both_valid]
    prefix_sums = np.zeros((5, len(x), len(positions) + 1))
    for prefix_sum, term in zip(prefix_sums, (x, y, x * x, y * y, x * y)):
        term.cumsum(axis=1, out=prefix_sum[:, 1:])
    for length in windows:
        sums = np.zeros((3, *a.shape))
        has_full_window = both_valid & (running_count >= length)
        correlations = _compute_rolling_correlation(x, y, prefix_sums, length)[
            filled[:, length - 1 :]
        ]
        is_valid = ~np.isnan(correlations)
        sums[0][has_full_window], sums[1][has_full_window], sums[2] = (
            np.where(is_valid, correlations, 0),
            is_valid,
            has_full_window,
        )
        yield sums


def _group_append_only_runs(
    a: np.ndarray, b: np.ndarray, both_valid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group consecutive runs that only append valid days to a pair. Return each group's last run and each run's group."""
    in_history = np.logical_or.accumulate(both_valid[:, ::-1], axis=1)[:, ::-1]
    differs = (both_valid[:-1] | both_valid[1:]) & (
        (a[:-1] != a[1:]) | (b[:-1] != b[1:])
    )
    is_last = np.append((differs & in_history[:-1]).any(axis=1), True)
    return np.flatnonzero(is_last), is_last.cumsum() - is_last


def _to_numpy_arrays(lists: pa.ChunkedArray) -> list[np.ndarray]:
    return [item.values.to_numpy(zero_copy_only=False) for item in lists]


def _get_point_in_time_returns(
    indices: np.ndarray, days: np.ndarray, returns: np.ndarray, n_runs: int
) -> np.ndarray:
    """Look up the returns at `indices` as of each run. Revised days store one value per run plus a hindsight value."""
    n_unrevised = len(days) - (len(returns) - len(days)) // n_runs
    offsets = indices + np.maximum(indices - n_unrevised, 0) * n_runs
    return returns[offsets + np.arange(n_runs)[:, None] * (indices >= n_unrevised)]


def sum_correlations(members: pa.Table, windows: Sequence[int]) -> pa.Table:
    """Aggregate `sums` per window over the pairs that the given members of one universe form with their `partners`."""
    since = members["since"][0].value
    n_runs = members["n_runs"][0].as_py()
    tickers = members["ticker"].to_pylist()
    days, returns = (
        dict(zip(tickers, _to_numpy_arrays(members[name])))
        for name in ("days", "returns")
    )
    calendar = np.unique(
        np.concatenate(
            [ticker_days[ticker_days >= since] for ticker_days in days.values()]
        )
    )
    totals = np.zeros((len(windows), len(calendar), 3, n_runs))
    for ticker, partners in sorted(zip(tickers, members["partners"].to_pylist())):
        for partner in sorted(days.keys() & partners):
            common_days, *indices = np.intersect1d(
                days[ticker], days[partner], assume_unique=True, return_indices=True
            )
            n_before = np.searchsorted(common_days, since)
            if n_before == len(common_days):
                continue
            start, columns = max(n_before - max(windows) + 1, 0), np.searchsorted(
                calendar, common_days[n_before:]
            )
            a, b = (
                _get_point_in_time_returns(idx[start:], days[t], returns[t], n_runs)
                for t, idx in zip((ticker, partner), indices)
            )
            both_valid = ~np.isnan(a + b)
            output_slice = slice(n_before - start, None)
            last_runs, group_ids = _group_append_only_runs(a, b, both_valid)
            for total, sums in zip(
                totals, compute_pair_sums(a[last_runs], b[last_runs], windows)
            ):
                total[columns] += np.moveaxis(
                    sums[:, group_ids, output_slice] * both_valid[:, output_slice],
                    -1,
                    0,
                )
    return pa.table(
        {
            "universe_id": pa.repeat(members["universe_id"][0], len(windows)),
            "window_days": pa.array(windows, pa.int32()),
            "days": pa.array([calendar] * len(windows), pa.list_(pa.int32())),
            "sums": [np.moveaxis(total, 0, -1).tobytes() for total in totals],
        }
    ).slice(0, len(windows) if len(calendar) else 0)


def _merge_gauge_sums(
    shared_history: pa.Table, partials: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a gauge's days and `sums`, merging the history common to all runs with the later per-lane `partials`."""
    parts = [
        (days, np.frombuffer(sums.as_buffer()).reshape(3, -1, len(days)))
        for days, sums in zip(_to_numpy_arrays(partials["days"]), partials["sums"])
    ]
    if len(shared_history):
        days, mean, n_pairs = (
            shared_history[name].to_numpy() for name in ("day", "avg_corr", "n_pairs")
        )
        single_run_sums = np.stack([np.nan_to_num(mean), ~np.isnan(mean), n_pairs])[
            :, None
        ]
        parts.append(
            (days, single_run_sums.repeat(shared_history["n_runs"][0].as_py(), axis=1))
        )
    calendar = np.unique(np.concatenate([days for days, _ in parts]))
    total = np.zeros((*parts[0][1].shape[:2], len(calendar)))
    for days, sums in parts:
        total[..., np.searchsorted(calendar, days)] += sums
    return calendar, total


def compute_latest_gauge_stats(
    gauge_key: tuple[pa.Scalar, ...],
    shared_history: pa.Table,
    partials: pa.Table,
    lookback: int,
) -> pa.Table:
    """Return a gauge's latest row per run, with the `mean` and `std` of the trailing `n` rows, including that row."""
    days, (total, n_known, n_pairs) = _merge_gauge_sums(
        shared_history.sort_by([("day", "descending")])[:lookback], partials
    )
    recency = (n_pairs > 0)[:, ::-1].cumsum(axis=1)[:, ::-1] * (n_pairs > 0)
    runs, latest_idx = np.nonzero(recency == 1)
    in_lookback = ((recency > 0) & (recency <= lookback))[runs]
    is_valid = in_lookback & (n_known[runs] > 0)
    with np.errstate(invalid="ignore"):
        avg_corr = total[runs] / n_known[runs]
        n_valid = is_valid.sum(axis=1)
        mean = np.where(is_valid, avg_corr, 0).sum(axis=1) / n_valid
        sum_squares = (np.where(is_valid, avg_corr - mean[:, None], 0) ** 2).sum(axis=1)
        std = np.sqrt(sum_squares / np.maximum(n_valid - 1, 0))
    stats = {
        "avg_corr": avg_corr[np.arange(len(runs)), latest_idx],
        "mean": mean,
        "std": std,
    }
    return pa.table(
        {
            name: pa.repeat(value, len(runs))
            for name, value in zip(("universe_id", "window_days"), gauge_key)
        }
        | {
            "run": runs,
            "day": days[latest_idx],
            "n_pairs": n_pairs[runs, latest_idx].astype(np.int64),
        }
        | {name: pa.array(column, from_pandas=True) for name, column in stats.items()}
        | {"n": in_lookback.sum(axis=1)}
    )
