"""Exact deduplication using content-defined chunking.

A text is split wherever the rolling hash of its last few bytes is small, so identical passages produce identical
chunks regardless of offset. Chunks are shuffled once to check for digest collisions. After that, each document is
represented by its recipe: the ordered list of its chunk identifiers, about 1% of the document's size.
"""

import hashlib
from bisect import bisect_left
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lockstep.llm.corpus import get_document_texts, materialize_and_free_shuffle
from lockstep.llm.tasks import Rows, map_partition_rows
from lockstep.operators.partitioning import salted_join

WHITESPACE = b" \t\n\v\f\r"

# The number of preceding bytes that determine a chunk boundary, and odd multipliers that hash the window's two halves.
_ROLLING_HASH_WINDOW = 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def split_chunks(content: bytes, target_size: int) -> list[bytes]:
    """Split into chunks of 1/4 to 4 times `target_size`; the last may be shorter. Empty content gives one chunk."""
    min_size = max(target_size // 4, _ROLLING_HASH_WINDOW)
    max_size = max(4 * target_size, _ROLLING_HASH_WINDOW)
    if len(content) <= min_size:
        return [content]
    half_windows = np.ndarray(len(content) - 7, "<u8", content, strides=1)
    hashes = (
        half_windows[:-8] * _HASH_MULTIPLIERS[0]
        + half_windows[8:] * _HASH_MULTIPLIERS[1]
    )
    boundaries = [
        *(
            np.flatnonzero(hashes < 2**64 // target_size) + _ROLLING_HASH_WINDOW
        ).tolist(),
        len(content),
    ]
    chunks, start = [], 0
    while start < len(content):
        end = min(
            boundaries[
                bisect_left(boundaries, start + min_size, hi=len(boundaries) - 1)
            ],
            start + max_size,
        )
        chunks.append(content[start:end])
        start = end
    return chunks


def _chunk_documents(
    rows: Rows, ignored: bytes, chunk_bytes: int, digest_bytes: int
) -> Rows:
    for doc_id, n_chars, text in rows:
        content = text.translate(None, ignored)
        sha256 = hashlib.sha256(content).digest()
        for chunk_index, chunk in enumerate(split_chunks(content, chunk_bytes)):
            yield doc_id, n_chars, sha256, chunk_index, xxh3_128_digest(chunk)[
                :digest_bytes
            ], chunk


def build_chunk_recipes(
    documents: DataFrame,
    ignored: bytes = WHITESPACE,
    chunk_bytes: int = 1024,
    digest_bytes: int = 12,
) -> DataFrame:
    """Return each document's `recipe`, original `n_chars`, and `text_sha256` after removing the `ignored` bytes.

    Two chunk identifiers are equal if and only if their chunks are. An identifier is the chunk's digest, with the
    chunk itself appended on a digest collision, so `digest_bytes` affects only the size of the recipes.
    """
    texts = get_document_texts(documents).selectExpr(
        "doc_id", "length(text)", "CAST(text AS binary)"
    )
    chunks = map_partition_rows(
        texts,
        partial(
            _chunk_documents,
            ignored=ignored,
            chunk_bytes=chunk_bytes,
            digest_bytes=digest_bytes,
        ),
        "doc_id long, n_chars long, sha256 binary, place int, digest binary, content binary",
    )
    distinct_chunks = chunks.select("digest", "content").distinct()
    collisions = materialize_and_free_shuffle(
        distinct_chunks.groupBy("digest")
        .agg(F.count("*").alias("n_contents"))
        .filter("n_contents > 1")
    )
    chunks_with_ids = chunks.join(collisions, "digest", "left").withColumn(
        "chunk", F.expr("IF(n_contents IS NULL, digest, concat(digest, content))")
    )
    return (
        chunks_with_ids.groupBy("doc_id", "n_chars", "sha256")
        .agg(F.expr("sort_array(collect_list(struct(place, chunk))).chunk AS recipe"))
        .selectExpr("doc_id", "n_chars", "lower(hex(sha256)) AS text_sha256", "recipe")
    )


def find_exact_duplicates(
    documents: DataFrame,
    ignored: bytes = WHITESPACE,
    chunk_bytes: int = 1024,
    digest_bytes: int = 12,
) -> DataFrame:
    """Group documents whose texts are identical after removing the `ignored` ASCII characters.

    Returns `doc_id, keep_id, group_size, kept, text_sha256` for every document. Each group keeps the document with the
    most characters, breaking ties by smallest id. Null, empty and blank texts form one group. Texts are never
    truncated. Null and duplicate ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input
    returns an empty result.
    """
    recipes = materialize_and_free_shuffle(
        build_chunk_recipes(documents, ignored, chunk_bytes, digest_bytes)
    )
    groups = recipes.groupBy("recipe").agg(
        F.expr("min(struct(-n_chars, doc_id)).doc_id AS keep_id"),
        F.count("*").alias("group_size"),
    )
    return salted_join(
        recipes,
        materialize_and_free_shuffle(groups),
        ["recipe"],
        "doc_id",
        size="group_size",
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
    )
