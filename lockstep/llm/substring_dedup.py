"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Most word windows are unique, and a count-min sketch proves this without shuffling them. The sketch keys each window
by its minimizer, the n-gram in it with the lowest hash. Identical windows have the same minimizer at the same
offset, so a window's count is never underestimated. About a dozen adjacent windows share one occurrence of a
minimizer, so they need only one entry.

Each partition builds a sparse sketch of its own documents. The sketches are merged per shard, and the shard count
scales with the corpus, so the sketch neither saturates nor has to fit on one machine. A second pass groups only the
candidate duplicate windows, by a 128-bit fingerprint of all their words.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, compress, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lockstep.llm.corpus import get_document_texts, materialize_and_free_shuffle
from lockstep.llm.hashing import NgramHasher, mix64
from lockstep.llm.tasks import Rows, batch_by_size, map_partition_rows
from lockstep.session import get_shuffle_partitions

SKETCH_DEPTH = 3
_CELLS_PER_ENTRY = 4
_BYTES_PER_WORD = 5
_ENTRIES_PER_SKETCH = 1_000_000

# A sketch entry. `span` packs the windows of `doc_id` that it covers as first_window * 2**32 + window_count.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("count", "u1"), ("doc_id", "<i8"), ("span", "<i8")]
)


def _minimizer_width(window: int) -> int:
    return (window + 2) // 3


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `window_size` values."""
    indices, current_size = np.arange(len(values)), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_size += step
    return indices


def _emit_minimizer_entries(rows: Rows, window: int) -> Iterator[bytes]:
    """Yield each document's serialized entries, one per run of windows that share a minimizer."""
    width = _minimizer_width(window)
    hash_ngrams = NgramHasher(width)
    for doc_id, text in rows:
        if len(words := text.split()) >= window:
            hashes = hash_ngrams(words)
            positions = sliding_argmin(hashes, window - width + 1)
            bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(positions[1:] != positions[:-1]) + 1,
                    [len(positions)],
                ]
            )
            entries = np.empty(len(bounds) - 1, _ENTRY_DTYPE)
            entries["key"], entries["doc_id"] = hashes[positions[bounds[:-1]]], doc_id
            entries["span"] = bounds[:-1] << 32 | bounds[1:] - bounds[:-1]
            yield entries.tobytes()


def _build_partition_sketches(rows: Rows, window: int, n_shards: int) -> Rows:
    """Yield a partition's sparse sketches by shard. Each has one entry per key, with its count capped at two."""
    for chunks in batch_by_size(
        _emit_minimizer_entries(rows, window),
        len,
        _ENTRIES_PER_SKETCH * _ENTRY_DTYPE.itemsize,
    ):
        entries = np.frombuffer(b"".join(chunks), _ENTRY_DTYPE)
        # Minimizer hashes are skewed low, so rehash them for a uniform distribution.
        keys, first_indices, counts = np.unique(
            mix64(entries["key"]), return_index=True, return_counts=True
        )
        entries = entries[first_indices]
        entries["key"], entries["count"] = keys, np.minimum(counts, 2)
        shards, starts = np.unique((keys >> 32) * n_shards >> 32, return_index=True)
        yield from zip(
            shards.tolist(),
            (
                shard_entries.tobytes()
                for shard_entries in np.split(entries, starts[1:])
            ),
        )


def _merge_sketches(rows: Rows, width: int) -> Rows:
    """Merge each shard's sketches and yield the window spans with an estimated count of one.

    Estimates never decrease, so an entry is dropped as soon as it reaches two. Every retained entry has at least one
    counter to itself, which bounds memory use.
    """

    def get_counter_indices(entries: np.ndarray) -> np.ndarray:
        sketch_rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        return (
            mix64(entries["key"] + sketch_rows) % width + sketch_rows * width
        ).astype(np.int64)

    for _, sketches in groupby(rows, itemgetter(0)):
        counters = np.zeros(SKETCH_DEPTH * width, np.int32)
        unique_entries = np.empty(0, _ENTRY_DTYPE)
        for chunks in batch_by_size(
            map(itemgetter(1), sketches),
            len,
            _ENTRIES_PER_SKETCH * _ENTRY_DTYPE.itemsize // 4,
        ):
            entries = np.frombuffer(b"".join(chunks), _ENTRY_DTYPE)
            for indices in get_counter_indices(entries):
                np.add.at(counters, indices, entries["count"].astype(np.int32))
            unique_entries = np.concatenate([unique_entries, entries])
            unique_entries = unique_entries[
                counters[get_counter_indices(unique_entries)].min(axis=0) == 1
            ]
        yield unique_entries["doc_id"].copy(), unique_entries["span"].copy()


def _candidate_window_mask(
    n_windows: int, unique_spans: np.ndarray | None
) -> np.ndarray:
    """Return a mask of the windows outside the spans known to be unique."""
    spans = np.empty(0, np.int64) if unique_spans is None else unique_spans
    deltas = np.zeros(max(n_windows, 0) + 1, np.int32)
    deltas[spans >> 32] = 1
    deltas[(spans >> 32) + (spans & 0xFFFFFFFF)] -= 1
    return deltas.cumsum()[:-1] == 0


def _fingerprint_candidates(rows: Rows, window: int) -> Rows:
    for doc_id, text, unique_spans in rows:
        words = text.split()
        starts = np.flatnonzero(
            _candidate_window_mask(len(words) - window + 1, unique_spans)
        )
        if len(starts):
            joined, cum_lengths = b" ".join(words), [0, *accumulate(map(len, words))]
            passages = (
                joined[cum_lengths[i] + i : cum_lengths[i + window] + i + window - 1]
                for i in starts.tolist()
            )
            hash_halves = np.frombuffer(
                b"".join(map(xxh3_128_digest, passages)), np.int64
            )
            yield doc_id, starts.astype(np.int32), hash_halves


def _remove_repeats(rows: Rows, window: int) -> Rows:
    for doc_id, text, unique_spans, false_positives in rows:
        words = text.split()
        is_duplicate = _candidate_window_mask(len(words) - window + 1, unique_spans)
        if false_positives is not None:
            is_duplicate[false_positives] = False
        starts, spans = np.flatnonzero(is_duplicate), []
        keep_mask = np.ones(len(words), bool)
        for run in (
            np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
            if len(starts)
            else ()
        ):
            spans.append((int(run[0]), int(run[-1]) + window))
            keep_mask[slice(*spans[-1])] = False
        remaining_words = compress(words, keep_mask.tolist()) if spans else words
        yield doc_id, len(words), sum(
            end - start for start, end in spans
        ), spans, b" ".join(remaining_words)


def find_unique_spans(texts_df: DataFrame, window: int, sketch_width: int) -> DataFrame:
    """Return the window spans that the merged sketch proves unique, per document, in the `cleared` column."""
    n_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    n_entries = (
        2 * n_bytes // (_BYTES_PER_WORD * (window - _minimizer_width(window) + 2))
    )
    n_tasks = max(
        get_shuffle_partitions(texts_df.sparkSession), n_entries // _ENTRIES_PER_SKETCH
    )
    n_shards = max(8 * n_tasks, _CELLS_PER_ENTRY * n_entries // sketch_width)
    width = min(sketch_width, 4 * _CELLS_PER_ENTRY * n_entries // n_shards + 1)
    build_sketches = partial(
        _build_partition_sketches, window=window, n_shards=n_shards
    )
    sketches_df = map_partition_rows(
        texts_df, build_sketches, "shard int, entries binary"
    )
    sharded_df = sketches_df.repartition(n_tasks, "shard").sortWithinPartitions("shard")
    unique_spans_df = map_partition_rows(
        sharded_df,
        partial(_merge_sketches, width=width),
        "doc_id array<long>, span array<long>",
    )
    return (
        unique_spans_df.selectExpr("inline(arrays_zip(doc_id, span))")
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("cleared"))
    )


def remove_repeated_passages(
    documents_df: DataFrame, window: int = 35, sketch_width: int = 1 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs at another position in any document.

    Returns `doc_id, n_words, n_removed`, the `removed` word spans, and the remaining `text` joined by single spaces.
    Words are split on ASCII whitespace and compared without normalization. All occurrences of a passage are removed,
    so no tie-breaking is needed. `sketch_width` limits the counters per shard; it affects cost but never the result.

    Null text is treated as empty, and text shorter than a window keeps all its words. Long texts are not truncated.
    Null and duplicate ids are handled by `deduplicate_by_id`, other columns are ignored, and empty input returns no
    rows.
    """
    texts_df = get_document_texts(documents_df).selectExpr(
        "doc_id", "CAST(text AS binary) AS text"
    )
    with_spans_df = texts_df.join(
        materialize_and_free_shuffle(find_unique_spans(texts_df, window, sketch_width)),
        "doc_id",
        "left",
    )
    candidates_df = (
        map_partition_rows(
            with_spans_df,
            partial(_fingerprint_candidates, window=window),
            "doc_id long, starts array<int>, halves array<long>",
        )
        .selectExpr("doc_id", "halves", "posexplode(starts) AS (index, start)")
        .selectExpr(
            "doc_id",
            "start",
            "halves[2 * index] AS high",
            "halves[2 * index + 1] AS low",
        )
    )
    # Join back only the sketch's false positives, so the occurrences of a frequent window are never collected.
    false_positives_df = (
        candidates_df.groupBy("high", "low")
        .agg(
            F.count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
        )
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("unique"))
    )
    return map_partition_rows(
        with_spans_df.join(
            materialize_and_free_shuffle(false_positives_df), "doc_id", "left"
        ),
        partial(_remove_repeats, window=window),
        "doc_id long, n_words long, n_removed long, removed array<struct<first: long, end: long>>, text binary",
    ).withColumn("text", F.col("text").cast("string"))
