"""Test the salted join against an unsalted join."""

import pytest
from pyspark.sql import functions as F

from lockstep.operators.partitioning import salted_join
from lockstep.session import setting


@pytest.fixture
def sides(spark):
    """Return skewed join inputs (90% of rows on key 0) with null keys, unmatched keys and different key types."""
    large_df = spark.range(2000).selectExpr(
        "id", "nullif(IF(id < 1800, 0, id % 20), 19) AS key"
    )
    small_df = (
        large_df.filter("key != 7")
        .groupBy(F.col("key").cast("int").alias("key"))
        .agg(F.count("*").alias("n"))
    )
    return large_df, small_df


@pytest.mark.parametrize("size", [None, "n"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, sides, how, size
):
    large_df, small_df = sides
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        joined_df = salted_join(
            large_df, small_df, ["key"], "id", rows_per_salt=100, how=how, size=size
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = large_df.join(small_df, "key", how).collect()
    assert sorted((row.id, row.key, row.n) for row in actual) == sorted(
        (row.id, row.key, row.n) for row in expected
    )
    assert len({row.task for row in actual if row.key == 0}) > 2
