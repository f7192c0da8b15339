"""Tests that sequence packing preserves all token IDs in order and chooses minimum-cost split points."""

import zlib
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lockstep.llm import queries
from lockstep.llm.byte_bpe import ByteBpe
from lockstep.llm.corpus import read_table
from lockstep.llm.packing import choose_cuts, pack_sequences
from tests.llm.texts import collect_by_id, make_documents_df, random_text

FRAGMENTS = [
    *" \n\u00a0\x1c\u2003'.é×🙂",
    "  ",
    "it",
    "'s",
    "?!",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library(byte_vocabulary):
    return Tokenizer.from_file(byte_vocabulary)


@pytest.fixture(scope="module")
def bpe(byte_vocabulary):
    return ByteBpe(Path(byte_vocabulary).read_text(encoding="utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
        "".join
    )
)
def test_byte_bpe_matches_reference_tokenizer(bpe, library, text):
    assert (
        bpe.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    )


def test_choose_cuts_minimizes_cost(rng):
    for _ in range(200):
        positions = np.cumsum([0, *(rng.randint(1, 6) for _ in range(8))]).tolist()
        penalties = {pos: rng.choice([0, 2, 9]) for pos in positions}
        candidates = (
            [0, *inner, positions[-1]]
            for n in range(8)
            for inner in combinations(positions[1:-1], n)
        )
        costs = {
            tuple(cuts): sum(
                10 - (end - start) + penalties[end] for start, end in pairwise(cuts)
            )
            for cuts in candidates
            if np.diff(cuts).max() <= 10
        }
        assert costs[
            tuple(choose_cuts(positions, list(penalties.values()), 10))
        ] == min(costs.values())


def test_sequences_preserve_token_order_regardless_of_partitioning(
    spark, rng, library, byte_vocabulary
):
    texts = [
        *(random_text(rng, rng.randint(1, 150)) for _ in range(80)),
        None,
        "",
        "x" * 5000,
        "la " * 900,
    ]
    options = {"tokenizer_path": byte_vocabulary, "length": 128, "shard_bytes": 4000}
    segments = (
        pack_sequences(make_documents_df(spark, texts), **options)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    token_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    assert token_ids == [
        token for text in texts for token in (*library.encode(text or "").ids, 0)
    ]
    assert len({segment.sequence_id >> 32 for segment in segments}) > 3
    repartitioned_df = pack_sequences(
        make_documents_df(spark, texts).repartition(5), **options
    )
    assert repartitioned_df.orderBy("sequence_id", "offset").collect() == segments


def test_shards_are_balanced_with_skewed_doc_ids(spark, rng, byte_vocabulary):
    rows = [
        (i**6 - 2**40, random_text(rng, 300)[:800].encode("ascii", "replace").decode())
        for i in range(200)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    segments_df = pack_sequences(docs_df, byte_vocabulary, shard_bytes=20_000)
    shard_sizes_df = (
        segments_df.selectExpr("shiftright(sequence_id, 32) AS shard", "doc_id")
        .distinct()
        .groupBy("shard")
        .count()
    )
    assert collect_by_id(shard_sizes_df, "count") == dict.fromkeys(range(10), 20)


def test_no_extra_shuffle_after_partitioning_documents(
    spark, small, byte_vocabulary, capsys
):
    pack_sequences(read_table(spark, small, "documents"), byte_vocabulary).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan


def test_splits_at_sentence_boundaries(spark, library, byte_vocabulary):
    texts = ["One two three. " * n + "The end." for n in range(30)]
    segments = pack_sequences(
        make_documents_df(spark, texts), byte_vocabulary, length=50
    ).collect()
    non_final_segments = [
        segment
        for segment in segments
        if segment.start + segment.length < segment.doc_tokens
    ]
    assert {
        library.decode(np.frombuffer(segment.ids, "<u4").tolist())[-1]
        for segment in non_final_segments
    } == {"."}


def test_job_packs_every_token_once_with_little_padding(spark, small, library):
    texts = collect_by_id(read_table(spark, small, "documents"), "text")
    encodings = library.encode_batch([*texts.values()])
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    segments = queries.packing(spark, small).orderBy("sequence_id", "offset").collect()
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    seq_lengths = []
    for _, sequence in groupby(segments, lambda segment: segment.sequence_id):
        seq_lengths.append(0)
        for segment in sequence:
            tokens = tokens_by_doc[segment.doc_id]
            assert (segment.start, segment.offset, segment.doc_tokens) == (
                doc_offsets[segment.doc_id],
                seq_lengths[-1],
                len(tokens),
            )
            assert segment.ids_crc32 == zlib.crc32(
                tokens[segment.start : segment.start + segment.length]
            )
            doc_offsets[segment.doc_id] += segment.length
            seq_lengths[-1] += segment.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(seq_lengths) <= 1024 and np.mean(seq_lengths) > 0.97 * 1024
