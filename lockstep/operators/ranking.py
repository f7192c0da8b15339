"""Rank computed scores in ascending order from 1, with nulls last and gaps after ties.

Mathematically equal scores can differ by floating-point error, so scores within a tolerance are treated as ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.session import get_shuffle_partitions
from lockstep.sources.scratch import materialize

TIE_TOLERANCE = 1e-10
MAX_RANGES = 512


def _scale_by_tolerance(score_col: str) -> Column:
    """Scale the score to units of the tie tolerance, which is absolute near zero and relative for large values."""
    return F.asinh(score_col) / TIE_TOLERANCE


def rank_within(keys: list[str], score_col: str) -> Column:
    """Return the rank within a group: one plus the number of scores that are lower by at least the tolerance."""
    window = Window.partitionBy(*keys).orderBy(
        _scale_by_tolerance(score_col).asc_nulls_last()
    )
    return (
        F.count(score_col).over(window.rangeBetween(Window.unboundedPreceding, -1)) + 1
    )


def with_overall_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a global rank with the same semantics as `rank_within`, avoiding a single-partition sort.

    Each score gets a probe one tolerance below it. Scores and probes are bucketed into ranges of roughly
    equal size, and each probe counts the preceding scores in its own range and in all lower ranges.
    """
    scaled = materialize(
        df.withColumn(
            "level", F.coalesce(_scale_by_tolerance(score_col), F.lit(float("inf")))
        )
    )
    score_counts = scaled.groupBy("level").agg(F.count(score_col).alias("n_scores"))
    points = score_counts.selectExpr(
        "level",
        "stack(2, level, n_scores, false, level - 1, 0L, true) AS (point, weight, is_probe)",
    )

    n_ranges = min(get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    boundaries = score_counts.approxQuantile(
        "level", [(i + 1) / n_ranges for i in range(n_ranges)], 0.1 / n_ranges
    )
    points = points.withColumn("range", _get_range_index(F.col("point"), boundaries))

    # Only the offsets (one row per range) are sorted in a single partition or broadcast.
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = points.groupBy("range").agg(
        F.sum(F.sum("weight")).over(preceding_ranges).alias("offset")
    )

    running_count = F.sum("weight").over(Window.partitionBy("range").orderBy("point"))
    ranks = (
        points.withColumn("so_far", running_count)
        .filter("is_probe")
        .join(F.broadcast(offsets), "range")
        .selectExpr("level", f"coalesce(offset, 0) + so_far + 1 AS {rank_col}")
    )
    return scaled.join(ranks, "level").drop("level")


def _get_range_index(point: Column, boundaries: list[float]) -> Column:
    return F.size(
        F.filter(
            F.lit(boundaries).cast("array<double>"), lambda boundary: boundary < point
        )
    )
