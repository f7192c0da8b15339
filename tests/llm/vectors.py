"""Test helpers for building small embedding tables from synthetic vectors."""

from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import queries
from lockstep.llm.corpus import SCHEMAS
from lockstep.sources.scratch import materialize

INVALID_VECTORS = [
    None,
    [None] * 16,
    [nan] + [1.0] * 15,
    [1.0] * 15 + [inf],
    [1.0, None] * 8,
    [-inf] * 16,
]
CONFLICTING_COLUMNS = "code error count row space cell part crowd root n_links n_dims n_vectors kept component_id salt".split()


def make_clustered_vectors(
    rng: np.random.Generator, sizes: list[int], n_dims: int, noise: float
) -> np.ndarray:
    """Generate shuffled float32 vectors in clusters of the given sizes around random centroids."""
    centroids = rng.normal(size=(len(sizes), n_dims)).repeat(sizes, axis=0)
    return rng.permutation(centroids + noise * rng.normal(size=centroids.shape)).astype(
        np.float32
    )


def embeddings(spark: SparkSession, vectors, labels=None) -> DataFrame:
    """Create an embeddings DataFrame, using each vector's index as its ID. Labels default to 0."""
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    rows = list(
        zip(range(len(vectors)), vectors, labels or [0] * len(vectors), strict=True)
    )
    return materialize(spark.createDataFrame(rows, SCHEMAS["embeddings"]).coalesce(3))


def make_dirty_embeddings(clean_df: DataFrame) -> DataFrame:
    """Add duplicate rows, null embeddings for existing IDs, rows with null IDs and conflicting column names."""
    null_embedding_df, null_id_df = (
        clean_df.withColumn(name, F.lit(None)) for name in ("embedding", "vec_id")
    )
    dirty_df = clean_df.union(clean_df).union(null_embedding_df).union(null_id_df)
    return materialize(
        dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))).coalesce(2)
    )


def run_job_and_sql(
    embeddings_df: DataFrame, job_name: str, folder
) -> tuple[DataFrame, pa.Table]:
    """Run a Spark job and its reference SQL in DuckDB on the same embeddings, and return both results."""
    embeddings_df.write.parquet(f"{folder}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet/*.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.statement(job_name)).to_arrow_table()
    return getattr(queries, job_name)(embeddings_df.sparkSession, str(folder)), expected
