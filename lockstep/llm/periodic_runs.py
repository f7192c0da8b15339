"""Find and collapse periodic runs (tandem repeats) of words, which are common in generated text and broken pages.

Some rotation of a run's period is a Lyndon word. Under one of two opposite word orderings, it is also the longest
Lyndon word starting at that position (Bannai et al., 2017), so each position has only two candidate periods. The
document's suffix tree gives a candidate's longest extension to the right, and the reversed document's tree gives its
extension to the left. Runtime is roughly linear in the word count for any repetition pattern, and the corpus is not
shuffled.
"""

from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.corpus import get_document_texts
from lockstep.llm.suffix_tree import SuffixTree
from lockstep.llm.tasks import Rows, batch_by_size, map_partition_rows

# Short documents are batched up to about this many words to amortize the overhead of each array operation.
_BATCH_WORDS = 8192

Run = tuple[int, int, int]


def _find_lyndon_ends(suffix_ranks: np.ndarray) -> np.ndarray:
    """Return the end of the longest Lyndon word at each position, which is the start of the next smaller suffix."""
    n = len(suffix_ranks)
    ranks = [*suffix_ranks.tolist(), int(suffix_ranks.min())]
    ends = [n] * n
    for position in range(n - 1, -1, -1):
        rank, end = ranks[position], position + 1
        while ranks[end] > rank:
            end = ends[end]
        ends[position] = end
    return np.array(ends)


def _find_runs(symbols: list[int], min_words: int, min_repeats: int) -> np.ndarray:
    """Return the runs as sorted (start, period, length) rows. The first and last symbols must be unique sentinels."""
    n = len(symbols)
    forward_tree = SuffixTree(symbols)
    reverse_tree = SuffixTree(symbols[::-1])
    runs = []
    for suffix_ranks in forward_tree.order, -forward_tree.order:
        ends = _find_lyndon_ends(suffix_ranks)
        starts = np.flatnonzero(ends[1:] < n) + 1
        ends = ends[starts]
        period = ends - starts
        left_extension = reverse_tree.common_length(n - starts, n - ends)
        length = left_extension + period + forward_tree.common_length(starts, ends)
        is_run = length >= np.maximum(min_words, min_repeats * period)
        runs.append(
            np.stack(
                [(starts - left_extension)[is_run], period[is_run], length[is_run]],
                axis=1,
            )
        )
    return np.unique(np.concatenate(runs), axis=0)


def find_document_runs(
    documents: list[list[bytes]], min_words: int, min_repeats: int
) -> list[list[Run]]:
    """Return each tokenized document's runs as (start, length, period), sorted by start and then period.

    Each document gets its own symbols and end sentinel, so documents form disjoint subtrees of one suffix tree.
    """
    symbols, doc_offsets = [0], []
    for words in documents:
        doc_offsets.append(len(symbols))
        symbols += map({}.setdefault, words, count(len(symbols)))
        symbols.append(len(symbols))
    runs_by_doc: list[list[Run]] = [[] for _ in documents]
    runs = _find_runs(symbols, min_words, min_repeats)
    for doc_index, (start, period, length) in zip(
        np.searchsorted(doc_offsets, runs[:, 0], "right") - 1, runs.tolist()
    ):
        runs_by_doc[doc_index].append((start - doc_offsets[doc_index], length, period))
    return runs_by_doc


def _collapse_words(words: list[bytes], runs: list[Run]) -> bytes:
    output_words, cursor = [], 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        output_words += words[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return b" ".join(output_words + words[cursor:])


def _collapse_rows(rows: Rows, min_words: int, min_repeats: int) -> Rows:
    tokenized_docs = ((doc_id, text.split()) for doc_id, text in rows)
    for batch in batch_by_size(
        tokenized_docs, lambda document: len(document[1]) + 1, _BATCH_WORDS
    ):
        for (doc_id, words), runs in zip(
            batch,
            find_document_runs([words for _, words in batch], min_words, min_repeats),
        ):
            yield doc_id, len(words), runs, _collapse_words(words, runs)


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each document's `n_words`, `runs`, and `text` with every run collapsed to its first period.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Retained words are joined by one space.
    A run has a `start`, a `length` and a minimal `period`. It spans at least `min_words` words and `min_repeats`
    periods, and cannot be extended in either direction. Runs may overlap or nest, and are sorted by start, then period.

    Null, empty or blank text has no words or runs. Text is never truncated and needs a few hundred bytes of memory per
    word. Null and duplicate ids are handled by `deduplicate_by_id`. Other columns are not read, and empty input returns
    no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    collapsed_df = map_partition_rows(
        get_document_texts(documents).selectExpr("doc_id", "CAST(text AS binary)"),
        partial(_collapse_rows, min_words=min_words, min_repeats=min_repeats),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary",
    )
    return collapsed_df.withColumn("text", F.col("text").cast("string"))


def most_repeated_run(runs_col: str = "runs") -> Column:
    """Return the run with the highest exact length-to-period ratio, or null if there are none. Ties go to the first."""
    is_better_sql = "run.length * best.period > best.length * run.period"
    return F.expr(
        f"aggregate({runs_col}, get({runs_col}, 0), (best, run) -> IF({is_better_sql}, run, best))"
    )
