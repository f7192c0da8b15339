"""Tests for every document operator and pipeline stage on dirty input: nulls, duplicates and conflicting columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lockstep.llm.corpus import SCHEMAS, read_table
from lockstep.llm.decontamination import flag_contamination
from lockstep.llm.exact_dedup import find_exact_duplicates
from lockstep.llm.jaccard import find_near_duplicates
from lockstep.llm.licenses import scan_licenses
from lockstep.llm.packing import pack_sequences
from lockstep.llm.periodic_runs import collapse_periodic_runs
from lockstep.llm.quality import score_quality
from lockstep.llm.substring_dedup import remove_repeated_passages
from lockstep.llm.token_counts import count_prefix_tokens
from lockstep.session import run_concurrently
from lockstep.sources.scratch import materialize
from tests.llm.texts import random_text

BENCHMARK_ITEM = "which of these made up words comes last"
LONG_TEXT = f"{random_text(random.Random(1), 120_000)} MIT License. {BENCHMARK_ITEM}"
CLEAN_ROWS = [
    (-1, "", "en", "a", 0),
    (2, "", None, None, None),
    (3, "same words twice", "en", "a", 16),
    (4, "same words twice", "en", "b", 16),
    (5, "the greater text", "en", None, 16),
    (2**62, LONG_TEXT, None, "a", 1),
]
DIRTY_ROWS = [
    (-1, None, "en", "a", 0),
    *CLEAN_ROWS[1:],
    CLEAN_ROWS[2],
    (5, "a lesser text", "en", "a", 13),
    (None, LONG_TEXT[:900], "en", "a", 900),
]
CONFLICTING_COLUMNS = "count key words keep kept row shard start digest component_id n_words label runs".split()

# Each operator is paired with a predicate on its output, to check that the long document is processed to the end.
OPERATORS = {
    "licenses": (lambda df, inputs: scan_licenses(df), "last_word = 120000"),
    "substrings": (lambda df, inputs: remove_repeated_passages(df), "n_words = 120010"),
    "packing": (
        lambda df, inputs: pack_sequences(df, inputs["bytes"]),
        "start > 120000",
    ),
    "jaccard": (lambda df, inputs: find_near_duplicates(df), "n_shingles > 119000"),
    "benchmark": (
        lambda df, inputs: flag_contamination(df, inputs["benchmark"]),
        "contaminated",
    ),
    "quality": (
        lambda df, inputs: score_quality(df, inputs["labels"]),
        "quality_score BETWEEN 0 AND 1",
    ),
    "tokens": (
        lambda df, inputs: count_prefix_tokens(df, inputs["pieces"]),
        f"size(prefix_counts) = {len(LONG_TEXT) + 1}",
    ),
    "copies": (lambda df, inputs: find_exact_duplicates(df), "kept"),
    "runs": (
        lambda df, inputs: collapse_periodic_runs(df),
        "n_words = 120010 AND endswith(text, 'comes last')",
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table_rows = {
        "benchmark": [(None, BENCHMARK_ITEM), (1, None)],
        "labels": [(3, 1, 0), (4, 1, None), (5, 1, 0), (None, 0, 1)],
    }
    for name, rows in table_rows.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark):
    """Return a dirty DataFrame with conflicting column names, its clean equivalent and an empty DataFrame."""
    dirty_df, clean_df, empty_df = (
        spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)
        for rows in (DIRTY_ROWS, CLEAN_ROWS, [])
    )
    return [
        materialize(df)
        for df in (
            dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))),
            clean_df,
            empty_df,
        )
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_output_matches_for_dirty_and_clean_input(
    spark, source, tables, byte_vocabulary, piece_vocabulary, name
):
    operator, long_text_predicate = OPERATORS[name]
    inputs = {
        table: read_table(spark, source, table) for table in ("benchmark", "labels")
    }
    inputs |= {"bytes": byte_vocabulary, "pieces": piece_vocabulary}
    dirty_df, clean_df, empty_df = run_concurrently(
        spark, [lambda df=df: materialize(operator(df, inputs)) for df in tables]
    )
    assert sorted(dirty_df.collect()) == sorted(clean_df.collect())
    assert {row.doc_id for row in dirty_df.select("doc_id").collect()} == {
        row[0] for row in CLEAN_ROWS
    }
    assert not dirty_df.filter(f"doc_id = {2**62} AND {long_text_predicate}").isEmpty()
    assert empty_df.columns == dirty_df.columns and empty_df.isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", []),
        ("exact_dedup", [2, 4]),
        ("jaccard_join", [4]),
        ("decontamination", [2**62]),
        ("packing", []),
    ],
)
def test_stage_leaves_retained_rows_unchanged(spark, source, tables, name, dropped):
    stage, (dirty_df, _, empty_df) = dict(corpus_pipeline.STAGES)[name], tables
    jobs = [
        lambda df=df: stage(spark, df, source).collect() for df in (dirty_df, empty_df)
    ]
    retained_rows, empty_result = run_concurrently(spark, jobs)
    assert empty_result == []
    assert {row.doc_id for row in retained_rows} == {
        row[0] for row in CLEAN_ROWS
    } - set(dropped)
    if name != "packing":
        assert sorted(retained_rows) == [
            (*row, *"x" * len(CONFLICTING_COLUMNS))
            for row in DIRTY_ROWS[:6]
            if row[0] not in dropped
        ]
