"""Test prefix token counts against the SentencePiece tokenizer."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lockstep.llm import queries
from lockstep.llm.corpus import read_table
from lockstep.llm.token_counts import (
    PrefixCounter,
    chars_within_budget,
    count_prefix_tokens,
    tokens_after_truncation,
)
from tests.llm.texts import collect_by_id, make_documents_df, random_text

FRAGMENTS = [*" ▁\n\r;\ta-é梦🙂7", "  ", " " * 17, "the", "ing", "aaaa", "==", "<s>"]


@pytest.fixture(scope="module")
def library(piece_vocabulary):
    return SentencePieceProcessor(model_file=piece_vocabulary)


@pytest.fixture(scope="module")
def counter(piece_vocabulary):
    return PrefixCounter(Path(piece_vocabulary).read_bytes())


@settings(max_examples=400, deadline=None, database=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_prefix_counts_match_sentencepiece(counter, library, text):
    assert counter.counts(text).tolist() == [
        len(library.encode(text[:end])) for end in range(len(text) + 1)
    ]


def test_truncation_and_budget_lookups_match_sentencepiece(
    spark, rng, library, piece_vocabulary
):
    texts = [
        random_text(rng, 40),
        "internationalization of information",
        "",
        None,
        "🙂🙂🙂",
    ]
    counts_df = count_prefix_tokens(make_documents_df(spark, texts), piece_vocabulary)
    result_df = counts_df.select(
        "doc_id",
        tokens_after_truncation(11).alias("cut"),
        chars_within_budget(2).alias("fits"),
    )
    for doc_id, actual in collect_by_id(result_df, "cut", "fits").items():
        text = texts[doc_id] or ""
        max_chars = max(
            end for end in range(len(text) + 1) if len(library.encode(text[:end])) <= 2
        )
        assert actual == (len(library.encode(text[:11])), max_chars)


def test_token_counts_job_matches_sentencepiece(spark, small, library):
    texts = collect_by_id(read_table(spark, small, "documents"), "text")
    actual = collect_by_id(
        queries.token_counts(spark, small),
        "n_bytes",
        "n_tokens",
        "over_limit",
        "chars_within_limit",
    )
    assert actual.keys() == texts.keys() and any(
        over_limit for _, _, over_limit, _ in actual.values()
    )
    for doc_id, (n_bytes, n_tokens, over_limit, max_chars) in actual.items():
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(library.encode(text)),
            n_tokens > 4096,
        )
        assert (
            len(library.encode(text[: max_chars + 1])) > 4096
            if over_limit
            else max_chars == len(text)
        )
