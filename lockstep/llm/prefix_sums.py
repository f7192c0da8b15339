"""Distributed prefix sums (running totals) that avoid moving the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.sources.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str | Column], value_col: str
) -> DataFrame:
    """Add a `before` column with the sum of `value_col` over all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned and materialized. Each partition adds the total of earlier partitions to its local sums.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    # Only these totals, one per shuffle partition, are sorted in a single partition and broadcast.
    totals_df = partitioned_df.groupBy("range").agg(F.sum(value_col).alias("total"))
    offsets_df = totals_df.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("offset"),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.col("offset") + F.sum(value_col).over(running_window) - F.col(value_col)
    )
    return partitioned_df.join(F.broadcast(offsets_df), "range").select(
        *df.columns, prefix_sum.alias("before")
    )
