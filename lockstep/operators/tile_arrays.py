"""Rolling correlations for a lane's tiles, summed per member. NaN represents null, and dates are Unix epoch days."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lockstep.operators.total_arrays import PACKED_DTYPES

# To avoid catastrophic cancellation, recompute a window from its values when its centered sum of squares
# falls below this fraction of the raw sum of squares.
_CANCELLATION_THRESHOLD = 0.05
_VALUES_PER_BATCH = 1 << 19
_PARTIALS_SCHEMA = pa.schema(
    {"ticker": pa.string(), "universe_id": pa.int64(), "window_days": pa.int32()}
    | dict.fromkeys(PACKED_DTYPES, pa.binary())
)


def _compute_window_sums(values: np.ndarray, length: int) -> np.ndarray:
    """Sum each full window as a block's suffix plus the next block's prefix, so outside values add no rounding error."""
    blocks = np.zeros((len(values) // length + 1, length))
    blocks.ravel()[: len(values)] = values
    sums = np.empty((len(blocks) - 1, length))
    blocks[:-1, ::-1].cumsum(axis=1, out=sums[:, ::-1])
    sums[:, 1:] += blocks[1:, :-1].cumsum(axis=1)
    return sums.ravel()[: len(values) - length + 1]


def _compute_rolling_correlation(
    x: np.ndarray, y: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the correlation for each window beginning at `starts`, or NaN where either series is constant."""
    sx, sy, sxx, syy, sxy = (
        _compute_window_sums(term, length)[starts]
        for term in (x, y, x * x, y * y, x * y)
    )
    cxx = sxx - sx * sx / length
    cyy = syy - sy * sy / length
    cxy = sxy - sx * sy / length
    unstable_idx = np.flatnonzero(
        (cxx < _CANCELLATION_THRESHOLD * sxx) | (cyy < _CANCELLATION_THRESHOLD * syy)
    )
    for batch in np.array_split(
        unstable_idx, len(unstable_idx) * length // _VALUES_PER_BATCH + 1
    ):
        u, v = (sliding_window_view(series, length)[starts[batch]] for series in (x, y))
        for windows in u, v:
            windows -= windows[:, -1:].copy()
            windows -= windows.mean(axis=1, keepdims=True)
        cxx[batch], cyy[batch], cxy[batch] = (
            (u * u).sum(axis=1),
            (v * v).sum(axis=1),
            (u * v).sum(axis=1),
        )
    denominator = np.sqrt(cxx * cyy)
    return cxy / np.where(denominator > 0, denominator, np.nan)


def _compute_member_sums(
    returns: np.ndarray, pairs: np.ndarray, windows: Sequence[int]
) -> np.ndarray:
    """Return the sum, non-null count and total count of correlations per window, member and day."""
    n_days = returns.shape[1]
    has_return = ~np.isnan(returns)
    sums = np.zeros((len(windows), 3, returns.size))
    for batch in np.array_split(pairs, len(pairs) * n_days // _VALUES_PER_BATCH + 1):
        # Concatenate each pair's common days. Windows that would cross into the previous pair are skipped.
        pair_idx, day_idx = np.divmod(
            np.flatnonzero(has_return[batch[:, 0]] & has_return[batch[:, 1]]), n_days
        )
        n_preceding = (
            np.arange(len(pair_idx))
            - np.searchsorted(pair_idx, np.arange(len(batch)))[pair_idx]
        )
        flat_indices = [
            member_idx[pair_idx] * n_days + day_idx for member_idx in batch.T
        ]
        x, y = (returns.ravel()[indices] for indices in flat_indices)
        for length, totals in zip(windows, sums):
            ends = np.flatnonzero(n_preceding >= length - 1)
            if not len(ends):
                continue
            correlations = _compute_rolling_correlation(x, y, ends - length + 1, length)
            is_valid = ~np.isnan(correlations)
            correlations[~is_valid] = 0
            for output_idx in (indices[ends] for indices in flat_indices):
                for total, weights in zip(totals, (correlations, is_valid, None)):
                    total += np.bincount(output_idx, weights, returns.size)
    return sums.reshape(len(windows), 3, *returns.shape)


def _compute_tile_partials(
    universe_id: int, pairs: list, histories: dict, windows: Sequence[int]
) -> Iterator[dict]:
    """Yield partial aggregates for each member of a tile, covering the days when any of its pairs has a full window."""
    ticker_index = {
        ticker: i
        for i, ticker in enumerate(
            sorted({ticker for pair in pairs for ticker in pair})
        )
    }
    calendar = np.unique(
        np.concatenate([histories[ticker][0] for ticker in ticker_index])
    )
    returns = np.full((len(ticker_index), len(calendar)), np.nan)
    for row, (days, values) in zip(returns, map(histories.get, ticker_index)):
        row[np.searchsorted(calendar, days)] = values
    # Drop days with only one return, which no pair can use (e.g. when one member has a much longer history).
    has_overlap = np.count_nonzero(~np.isnan(returns), axis=0) > 1
    calendar = calendar[has_overlap]
    returns = returns.compress(has_overlap, axis=1)
    sums = _compute_member_sums(
        returns,
        np.array([(ticker_index[a], ticker_index[b]) for a, b in pairs]),
        windows,
    )
    for length, (total, n_valid, n_full_windows) in zip(windows, sums):
        for ticker, has_full_window, *totals in zip(
            ticker_index, n_full_windows > 0, total, n_valid
        ):
            if has_full_window.any():
                arrays = zip(PACKED_DTYPES.items(), (calendar, *totals))
                packed = {
                    name: values[has_full_window].astype(dtype).tobytes()
                    for (name, dtype), values in arrays
                }
                yield {
                    "ticker": ticker,
                    "universe_id": universe_id,
                    "window_days": length,
                } | packed


def compute_lane_partials(
    pairs: pa.Table, histories: pa.Table, windows: Sequence[int]
) -> pa.Table:
    """Compute per-member partial aggregates for each tile of pairs from the tickers' `day` and `log_return` arrays."""
    arrays = (
        [scalar.values.to_numpy() for scalar in histories[name]]
        for name in ("day", "log_return")
    )
    history_by_ticker = dict(zip(histories["ticker"].to_pylist(), zip(*arrays)))
    aggregations = [("ticker_a", "list"), ("ticker_b", "list")]
    batches = []
    for tile in (
        pairs.group_by(["universe_id", "tile"], use_threads=False)
        .aggregate(aggregations)
        .to_pylist()
    ):
        tile_pairs = zip(tile["ticker_a_list"], tile["ticker_b_list"])
        if valid_pairs := sorted(
            (a, b)
            for a, b in tile_pairs
            if a in history_by_ticker and b in history_by_ticker
        ):
            partials = list(
                _compute_tile_partials(
                    tile["universe_id"], valid_pairs, history_by_ticker, windows
                )
            )
            batches.append(pa.RecordBatch.from_pylist(partials, _PARTIALS_SCHEMA))
    return pa.Table.from_batches(batches, _PARTIALS_SCHEMA).combine_chunks()
