"""Tests that operator results are unchanged when every Python task fails once after producing its output."""

import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from lockstep.llm import tasks
from lockstep.llm.chat import format_conversations
from lockstep.llm.corpus import SCHEMAS
from lockstep.llm.embedding_dedup import find_near_duplicate_vectors
from lockstep.llm.exact_dedup import find_exact_duplicates
from lockstep.llm.jaccard import find_near_duplicates
from lockstep.llm.packing import pack_sequences
from lockstep.llm.periodic_runs import collapse_periodic_runs
from lockstep.llm.substring_dedup import remove_repeated_passages
from lockstep.llm.vector_codes import compress_vectors
from lockstep.llm.warc import list_archives, read_warc, write_warc
from lockstep.session import build_session
from lockstep.sources.scratch import materialize
from tests.llm.texts import make_documents_df, apply_random_edits, random_text
from tests.llm.vectors import make_clustered_vectors, embeddings


def collect_operator_results(
    spark: SparkSession, folder: Path, vocabulary: str
) -> dict[str, list[tuple]]:
    rng = random.Random(3)
    texts = [random_text(rng, 150) for _ in range(20)]
    texts += [*texts[:4], *(apply_random_edits(rng, text, 1) for text in texts[2:8])]
    docs_df = materialize(make_documents_df(spark, texts).coalesce(2))
    pages_df = spark.createDataFrame(
        [(page_id, None, text) for page_id, text in enumerate(texts)], SCHEMAS["pages"]
    )
    write_warc(materialize(pages_df.coalesce(2)), f"{folder}/archives")
    records_df = read_warc(list_archives(spark, f"{folder}/archives"))
    # Reuse the document texts as synthetic conversation turns.
    turns_df = docs_df.selectExpr(
        "doc_id % 3 AS conv_id", "doc_id AS turn", "'assistant' AS role", "text"
    )
    embeddings_df = embeddings(
        spark, make_clustered_vectors(np.random.default_rng(0), [30, 10, 1, 1], 16, 0.2)
    )
    results = {
        "conversations": format_conversations(turns_df, vocabulary, part_bytes=4000),
        "runs": collapse_periodic_runs(
            docs_df.selectExpr("doc_id", "repeat(text || ' ', 3) AS text")
        ),
        "codes": compress_vectors(embeddings_df, n_iterations=1)[0],
        "near vectors": find_near_duplicate_vectors(embeddings_df),
        "copies": find_exact_duplicates(docs_df),
        "near copies": find_near_duplicates(docs_df),
        "passages": remove_repeated_passages(docs_df),
        "sequences": pack_sequences(docs_df, vocabulary),
        "records": records_df.select(
            "page_id", "record_type", "refers_to", "payload_digest"
        ),
    }
    return {name: sorted(map(tuple, df.collect())) for name, df in results.items()}


def results_despite_failures(folder: Path, vocabulary: str) -> dict[str, list[tuple]]:
    """Collect results with injected task failures. Needs its own process, as the shared session does not retry tasks."""
    to_batches = tasks._to_batches

    def fail_once(rows, fields):
        yield from to_batches(rows, fields)
        if TaskContext.get().attemptNumber() == 0:
            (folder / f"{uuid4().hex}.failure").touch()
            raise OSError("a failure that is made up for the test")

    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    with build_session(
        "local[2,2]", conf
    ) as spark, pytest.MonkeyPatch.context() as patch:
        spark.sparkContext.setLogLevel("OFF")
        patch.setattr(tasks, "_to_batches", fail_once)
        return collect_operator_results(spark, folder, vocabulary)


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, tmp_path_factory, byte_vocabulary
):
    baseline_dir = tmp_path_factory.mktemp("calm")
    retry_dir = tmp_path_factory.mktemp("troubled")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(results_despite_failures, retry_dir, byte_vocabulary)
        expected = collect_operator_results(spark, baseline_dir, byte_vocabulary)
        assert retry_future.result() == expected
    assert all(expected.values())
    assert len(list(retry_dir.glob("*.failure"))) >= len(expected)
