"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last are filters that preserve the input schema and
values, including null and empty texts. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
row with the greatest text. Empty input yields empty output. See each operator for edge cases and tie-breaking.
"""

from pyspark.sql import DataFrame, SparkSession

from lockstep.llm.corpus import deduplicate_by_id, read_table, vocabulary_path
from lockstep.llm.decontamination import find_benchmark_passages
from lockstep.llm.exact_dedup import find_exact_duplicates
from lockstep.llm.jaccard import find_near_duplicates
from lockstep.llm.packing import pack_sequences
from lockstep.llm.quality import score_quality
from lockstep.llm.queries import BYTE_VOCABULARY
from lockstep.sources.scratch import IterationStore, materialize
from lockstep.sources.sizing import scale_shuffle_partitions

# Compressed input bytes per shuffle partition, on the order of 100 MB of uncompressed text.
PARTITION_BYTES = 32 << 20


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate by id and drop the rejected ids, which are materialized so Spark broadcasts them only if small."""
    return (
        deduplicate_by_id(docs)
        .join(materialize(rejected.select("doc_id")), "doc_id", "left_anti")
        .select(docs.columns)
    )


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as low quality or toxic by classifiers trained on the `labels` table."""
    return _exclude_rejected(
        docs,
        score_quality(docs, read_table(spark, sf_dir, "labels")).filter("NOT keep"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return _exclude_rejected(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    return _exclude_rejected(
        docs,
        find_near_duplicates(docs, width=5, threshold=0.8).filter(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return _exclude_rejected(
        docs, find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning each chunk's token ids and position."""
    return pack_sequences(docs, vocabulary_path(BYTE_VOCABULARY), length=1024)


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared storage for the next stage to read.

    Shuffles use at least one partition per `partition_bytes` of input, so task size doesn't grow with the corpus.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_store = IterationStore()
    with scale_shuffle_partitions(
        spark, [f"{sf_dir}/documents.parquet"], partition_bytes
    ):
        for _, stage in STAGES:
            docs = stage_store.store(stage(spark, docs, sf_dir))
    return docs
