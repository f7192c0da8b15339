"""Corpus table schemas, and the null and duplicate handling shared by all operators."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.session import setting
from lockstep.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file. `folder` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and deduplicate on it, keeping the row with the greatest `content` value.

    If there are no duplicates, only the keys are shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    record = F.struct("*")
    return (
        df.groupBy(key)
        .agg(F.max_by(record, F.struct(content, record.cast("string"))).alias("row"))
        .select("row.*")
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and `text`, deduplicated with `deduplicate_by_id`. Null text becomes an empty string."""
    texts = deduplicate_by_id(
        documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    )
    return texts.selectExpr("doc_id", "coalesce(text, '') AS text")


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the small result of a corpus scan and clean up its shuffle files immediately.

    Text is sent to Python in small Arrow batches because both the JVM and Python buffer several times the batch size.
    """
    with (
        setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
        setting(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"),
    ):
        return materialize(df)
