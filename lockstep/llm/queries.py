"""Corpus jobs. Each takes a SparkSession and the directory of the corpus tables, and reads its input tables in full."""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm.corpus import read_table, vocabulary_path
from lockstep.llm.decontamination import flag_contamination
from lockstep.llm.embedding_dedup import find_near_duplicate_vectors
from lockstep.llm.exact_dedup import find_exact_duplicates
from lockstep.llm.jaccard import find_near_duplicates
from lockstep.llm.licenses import scan_licenses
from lockstep.llm.packing import pack_sequences
from lockstep.llm.periodic_runs import collapse_periodic_runs, most_repeated_run
from lockstep.llm.quality import score_quality
from lockstep.llm.substring_dedup import remove_repeated_passages
from lockstep.llm.token_counts import chars_within_budget, count_prefix_tokens
from lockstep.llm.vector_codes import compress_vectors
from lockstep.llm.vectors import deduplicate_embeddings
from lockstep.llm.warc import read_warc, write_warc
from lockstep.operators.partitioning import salted_join
from lockstep.sources.scratch import materialize, create_scratch_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def statement(job_name: str) -> str:
    """Load a job's reference DuckDB SQL, a readable specification that the tests compare results against."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, source, "documents"))


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, source, "documents"), window=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packing(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each segment's position and a checksum of its token ids."""
    segments_df = pack_sequences(
        read_table(spark, source, "documents"),
        vocabulary_path(BYTE_VOCABULARY),
        length=1024,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), width=3, threshold=0.9
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write the pages to WARC archives in a scratch directory, read them back and return the verified records."""
    archives = write_warc(
        read_table(spark, source, "pages"), create_scratch_dir(spark, "archives").path
    )
    records_df = read_warc(archives, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return flag_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def quality_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it."""
    return score_quality(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    counts_df = count_prefix_tokens(
        read_table(spark, source, "documents"), vocabulary_path(PIECE_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        chars_within_budget(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, source, "documents"))


def vector_codes(spark: SparkSession, source: str) -> DataFrame:
    """Product-quantize embeddings (8 codebooks of 16). Return codes, vector and label errors, and a codebook digest."""
    vectors_df = deduplicate_embeddings(
        read_table(spark, source, "embeddings"), "label"
    )
    codes_df, codebooks = compress_vectors(
        vectors_df, n_parts=8, n_entries=16, n_iterations=6, scale=4096
    )
    # Wrap the label in a struct to make it a null-safe join key.
    labelled_df = materialize(
        codes_df.join(
            vectors_df.selectExpr("vec_id", "struct(label) AS label"), "vec_id"
        )
    )
    label_stats_df = labelled_df.groupBy("label").agg(
        F.sum("error").alias("label_error"), F.count("*").alias("n_vectors")
    )
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return salted_join(
        labelled_df, materialize(label_stats_df), ["label"], "vec_id", size="n_vectors"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Link and cluster embeddings that share a label and have a cosine similarity of at least 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), threshold=0.93
    )


def report_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's most repeated run of words, with digests of all its runs and of its collapsed text."""
    collapsed_df = collapse_periodic_runs(documents, min_words=24, min_repeats=3)
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return collapsed_df.withColumn("best", most_repeated_run()).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
    )
