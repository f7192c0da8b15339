"""Pack documents into training sequences, ordered by document id.

The documents' token ids are concatenated into one stream. Dynamic programming picks the cut points that minimize total
padding plus a penalty for each cut inside a document. The stream is packed in evenly sized shards of a few megabytes.
Shard boundaries come from a prefix sum of document sizes, so the result is the same on any cluster.
"""

from collections import deque
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.byte_bpe import ByteBpe
from lockstep.llm.corpus import get_document_texts
from lockstep.llm.prefix_sums import with_exclusive_prefix_sum
from lockstep.llm.tasks import WorkerSingleton, Rows, map_partition_rows
from lockstep.session import get_shuffle_partitions
from lockstep.sources.scratch import materialize

# Added to each document's text size to limit the number of short documents in a shard.
_DOCUMENT_OVERHEAD_BYTES = 200
_SHARDS_PER_TASK = 8
# Capped because each task's first doc_id is broadcast. At the cap, tasks process more shards; sharding is unaffected.
_MAX_TASKS = 1 << 20


@dataclass(frozen=True)
class CutPenalties:
    """Penalties for cutting inside a document, measured in padding tokens. Cuts between documents have no penalty.

    A sentence longer than `long_sentence` tokens may also be cut at each multiple of that length.
    """

    between_sentences: int = 8
    inside_sentence: int = 64
    long_sentence: int = 64


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Return the minimum-cost subset of `positions` that includes both endpoints and has no gap larger than `length`.

    A sequence from i to j costs `length - (positions[j] - positions[i]) + penalties[j]`. The best i is therefore the
    one in range that minimizes `cost[i] + positions[i]`, which a monotonic queue finds in amortized constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        min_score, _, predecessors[index] = queue[0]
        score = min_score + length + penalties[index]
        while queue and queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _find_sequence_boundaries(
    doc_bounds: np.ndarray,
    sentence_ends: np.ndarray,
    length: int,
    penalties: CutPenalties,
) -> np.ndarray:
    """Return the sequence boundaries for a token stream with document boundaries at `doc_bounds`."""
    natural_cuts = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    step = min(length, penalties.long_sentence)
    long_sentences = np.flatnonzero(np.diff(natural_cuts) > step)
    fallback_cuts = [
        np.arange(natural_cuts[index] + step, natural_cuts[index + 1], step)
        for index in long_sentences
    ]
    positions = np.concatenate([doc_bounds, sentence_ends, *fallback_cuts])
    costs = np.full(len(positions), penalties.inside_sentence)
    costs[: len(natural_cuts)] = penalties.between_sentences
    costs[: len(doc_bounds)] = 0
    order = np.argsort(positions, kind="stable")
    return np.array(
        choose_cuts(positions[order].tolist(), costs[order].tolist(), length)
    )


def _pack_shards(
    rows: Rows,
    tokenizer: WorkerSingleton,
    length: int,
    end_id: int,
    penalties: CutPenalties,
) -> Rows:
    bpe = tokenizer.get()
    end_token = np.array([end_id], np.uint32)
    for shard, shard_rows in groupby(rows, itemgetter(0)):
        doc_ids, encoded_docs = zip(
            *((doc_id, bpe.encode(text)) for _, doc_id, text in shard_rows)
        )
        stream = np.concatenate(
            [part for ids in encoded_docs for part in (ids, end_token)]
        ).astype("<u4", copy=False)
        doc_bounds = np.cumsum([0, *(len(ids) + 1 for ids in encoded_docs)])
        sentence_ends = np.concatenate(
            [
                bpe.sentence_ends(ids) + start
                for ids, start in zip(encoded_docs, doc_bounds)
            ]
        )
        cuts = _find_sequence_boundaries(doc_bounds, sentence_ends, length, penalties)
        yield from _split_into_segments(
            np.array(doc_ids), stream, doc_bounds, cuts, shard << 32
        )


def _split_into_segments(
    doc_ids: np.ndarray,
    stream: np.ndarray,
    doc_bounds: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> Rows:
    """Split the token stream into segments that each belong to one document and one sequence."""
    segment_bounds = np.union1d(doc_bounds, cuts)
    starts = segment_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    columns = (
        doc_ids[doc_indices],
        starts - doc_bounds[doc_indices],
        np.diff(segment_bounds),
        np.diff(doc_bounds)[doc_indices],
        first_sequence_id + sequence_indices,
        starts - cuts[sequence_indices],
    )
    return zip(
        *(column.tolist() for column in columns),
        (ids.tobytes() for ids in np.split(stream, segment_bounds[1:-1])),
    )


def _assign_shards(texts_df: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each document to the `shard` it starts in. A shard exceeds `shard_bytes` by at most its last document."""
    sizes_df = texts_df.selectExpr(
        "doc_id", f"octet_length(text) + {_DOCUMENT_OVERHEAD_BYTES}L AS size"
    )
    offsets_df = with_exclusive_prefix_sum(sizes_df, ["doc_id"], "size")
    return materialize(
        offsets_df.selectExpr("doc_id", f"before DIV {shard_bytes} AS shard")
    )


def _repartition_by_shard(texts_df: DataFrame, shards_df: DataFrame) -> DataFrame:
    """Join texts to their `shard`, sorted by id. Partitions are id ranges of whole shards, so one shuffle is enough."""
    n_shards = (shards_df.agg(F.max("shard")).first()[0] or 0) + 1
    n_tasks = min(
        max(
            get_shuffle_partitions(texts_df.sparkSession), n_shards // _SHARDS_PER_TASK
        ),
        _MAX_TASKS,
    )
    bounds_df = shards_df.groupBy(F.expr(f"shard * {n_tasks} DIV {n_shards}")).agg(
        F.min("doc_id").alias("first")
    )
    lower_bounds = materialize(
        bounds_df.selectExpr("sort_array(collect_list(first)) AS firsts")
    ).scalar()
    steps = ", ".join(
        str(1 << level) for level in reversed(range(n_tasks.bit_length()))
    )
    binary_search_sql = f"aggregate(array({steps}), 0, (task, step) -> IF(get(firsts, task + step) <= doc_id, task + step, task))"

    def repartition_by_task(df: DataFrame) -> DataFrame:
        assigned_df = df.withColumn("firsts", lower_bounds).selectExpr(
            *df.columns, f"{binary_search_sql} AS found"
        )
        # stack() prevents Spark from inferring filters that repeat the binary search on the other side of the join.
        return assigned_df.selectExpr(
            *df.columns, "stack(1, found) AS task"
        ).repartitionById(n_tasks, "task")

    joined_df = repartition_by_task(texts_df).join(
        repartition_by_task(shards_df).hint("merge"), ["task", "doc_id"]
    )
    return joined_df.sortWithinPartitions("task", "doc_id").select(
        "shard", "doc_id", "text"
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of at most `length` tokens.

    Returns one row per document segment: `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    its `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian 32-bit integers. Sequence ids
    increase with document ids but are not consecutive. Ties between cuts go to the later one.

    Null text is treated as empty and produces only `end_id`. A long text spans as many sequences as it needs. Null and
    duplicate ids are handled by `deduplicate_by_id`. Other columns are not read, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts_df = get_document_texts(documents)
    tokenizer = WorkerSingleton(
        spark, partial(ByteBpe, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return map_partition_rows(
        _repartition_by_shard(texts_df, _assign_shards(texts_df, shard_bytes)),
        partial(
            _pack_shards,
            tokenizer=tokenizer,
            length=length,
            end_id=end_id,
            penalties=penalties,
        ),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
