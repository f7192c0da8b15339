"""Tests for auditing single-part, multi-part and corrupted formatted conversations."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lockstep.llm.chat import audit_conversations, format_conversations
from lockstep.llm.corpus import SCHEMAS, vocabulary_path
from lockstep.llm.queries import BYTE_VOCABULARY
from lockstep.sources.scratch import materialize

# Synthetic chat turns.
TURNS = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", "hé"),
    *((2, turn, "assistant", "ab" * 20) for turn in range(6)),
]


@pytest.fixture(scope="module")
def formatted(spark):
    turns_df = spark.createDataFrame(TURNS, SCHEMAS["conversations"])
    return materialize(
        format_conversations(turns_df, vocabulary_path(BYTE_VOCABULARY), part_bytes=100)
    )


def collect_audit(df) -> dict:
    audit_df = audit_conversations(df.coalesce(1), vocabulary_path(BYTE_VOCABULARY))
    return {
        row.conv_id: (row.n_turns, row.loss_chars, row.loss_sha256)
        for row in audit_df.collect()
    }


def test_digest_matches_text_for_single_and_multi_part_conversations(formatted):
    assert {(row.conv_id, row.is_whole) for row in formatted.collect()} == {
        (1, True),
        (2, False),
    }
    assert collect_audit(formatted) == {
        1: (2, 2, sha256("hé".encode()).hexdigest()),
        2: (6, 240, sha256(b"ab" * 120).hexdigest()),
    }


def test_audit_counts_duplicate_rows_and_skips_rows_with_nulls(formatted):
    corrupted_df = formatted.union(formatted).union(
        formatted.withColumn("input_ids", F.lit(None))
    )
    assert {
        conv_id: counts[:2] for conv_id, counts in collect_audit(corrupted_df).items()
    } == {1: (4, 4), 2: (12, 480)}
    assert collect_audit(formatted.limit(0)) == {}
