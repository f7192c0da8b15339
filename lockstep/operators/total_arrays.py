"""Daily totals and baselines from per-tile partial aggregates, serialized as bytes. Dates are Unix epoch days."""

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lockstep.operators.trailing import DIGIT_PLACES

PACKED_DTYPES = {
    "price_date": np.dtype("<i4"),
    "total_corr": np.dtype("<f8"),
    "n_known": np.dtype("<i4"),
}
# Sized so that the arrays built from one batch of partial aggregates fit in the CPU cache.
_BATCH_BYTES = 1 << 19


def _sum_partials(
    partials: pa.StructArray, series_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge partial aggregates by series and day, returning series offsets, sorted days, sums and non-null counts."""
    days, totals, counts = (
        np.frombuffer(b"".join(partials.field(name).to_pylist()), PACKED_DTYPES[name])
        for name in PACKED_DTYPES
    )
    n_days = pc.binary_length(partials.field("price_date")).to_numpy() // days.itemsize
    group_keys = np.repeat(series_ids.astype(np.int64) << 32, n_days) + (
        days - days.min()
    )
    order = np.argsort(group_keys, kind="stable")
    is_first = np.diff(group_keys[order], prepend=-1) > 0
    group_ids = is_first.cumsum() - 1
    first_idx = order[is_first]
    offsets = np.searchsorted(
        group_keys[first_idx] >> 32, np.arange(series_ids.max() + 2)
    ).astype(np.int32)
    return (
        offsets,
        days[first_idx],
        np.bincount(group_ids, totals[order]),
        np.bincount(group_ids, counts[order]),
    )


def _compute_lagged_mean_and_std(
    values: np.ndarray, offsets: np.ndarray, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation of up to `lookback` preceding values within each series.

    Uses the same digit decomposition as `trailing`. NaN represents null.
    """
    window_starts = np.maximum(
        np.arange(len(values)) - lookback, np.repeat(offsets[:-1], np.diff(offsets))
    )

    def sum_preceding(terms: np.ndarray) -> np.ndarray:
        prefix_sums = terms.cumsum() - terms
        return (prefix_sums - prefix_sums[window_starts]).astype(np.float64)

    is_valid = ~np.isnan(values)
    rounded = [
        0,
        *(
            np.rint(np.where(is_valid, values, 0) * 2.0**places) * 2.0**-places
            for places in DIGIT_PLACES
        ),
    ]
    scales = [2.0**-places for places in DIGIT_PLACES]
    digits = [
        ((fine - coarse) / scale).astype(np.int64)
        for (coarse, fine), scale in zip(pairwise(rounded), scales)
    ]
    counts = sum_preceding(is_valid)
    sums = [sum_preceding(digit) * scale for digit, scale in zip(digits, scales)]
    variance_numerator = sum(
        (1 if i == j else 2)
        * (
            counts * sum_preceding(digits[i] * digits[j]) * (scales[i] * scales[j])
            - sums[i] * sums[j]
        )
        for i, j in combinations_with_replacement(range(len(digits)), 2)
    )
    return sum(sums) / counts, np.sqrt(
        np.maximum(variance_numerator, 0) / (counts * (counts - 1))
    )


def _to_list_arrays(
    offsets: np.ndarray,
    days: np.ndarray,
    totals: np.ndarray,
    counts: np.ndarray,
    **extra_columns: np.ndarray
) -> dict:
    """Build Arrow list arrays of dates, totals, counts and any extra float64 columns, with one list per series."""
    columns = {
        "price_date": pa.array(days, pa.date32()),
        "total_corr": pa.array(np.where(counts > 0, totals, np.nan), from_pandas=True),
        "n_known": pa.array(counts.astype(np.int64)),
    } | {
        name: pa.array(values, from_pandas=True)
        for name, values in extra_columns.items()
    }
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_size = len(batch) * _BATCH_BYTES // batch.nbytes + 1
        yield from (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        )


def gauge_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum consecutive partial aggregates with the same universe and window, such as those from a single tile."""
    for partials in _split_batches(batches):
        keys = {
            name: partials[name].to_numpy() for name in ("universe_id", "window_days")
        }
        is_first = np.append(
            True, np.any([key[1:] != key[:-1] for key in keys.values()], axis=0)
        )
        totals = _to_list_arrays(
            *_sum_partials(partials.to_struct_array(), is_first.cumsum() - 1)
        )
        yield pa.record_batch(
            {name: key[is_first] for name, key in keys.items()} | totals
        )


def member_baselines(
    batches: Iterator[pa.RecordBatch], lookback: int
) -> Iterator[pa.RecordBatch]:
    """Compute each member's daily totals and mean-correlation baseline from its partial aggregates (`shares`)."""
    for members in _split_batches(batches):
        keys = {name: members[name] for name in members.column_names}
        partials = keys.pop("shares")
        offsets, days, totals, counts = _sum_partials(
            partials.flatten(), partials.value_parent_indices().to_numpy()
        )
        with np.errstate(invalid="ignore"):
            mean, std = _compute_lagged_mean_and_std(totals / counts, offsets, lookback)
        yield pa.record_batch(
            keys
            | _to_list_arrays(
                offsets, days, totals, counts, baseline_corr=mean, baseline_std=std
            )
        )
