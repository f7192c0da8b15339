"""Statistical scores and threshold-based labels. All thresholds are inclusive."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS

# For correlations, a standard deviation below this is just floating-point noise.
MIN_STDDEV = 1e-12


def scaled_variance_from_moments(n: Column, sx: Column, sxx: Column) -> Column:
    """Compute n^2 times the variance from the sum and sum of squares; null if it is zero within rounding error."""
    scaled_variance = n * sxx - sx * sx
    return F.when(
        scaled_variance > 2 * sys.float_info.epsilon * sx * sx, scaled_variance
    )


def pearson_from_moments(
    n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column
) -> Column:
    """Compute the Pearson correlation from sums about any origin; null if either series is constant.

    An origin close to the values reduces catastrophic cancellation. The operators use the window's mean or
    one of its values, so the sums of a constant series are exactly zero.
    """
    variance_product = scaled_variance_from_moments(
        n, sx, sxx
    ) * scaled_variance_from_moments(n, sy, syy)
    return F.try_divide(n * sxy - sx * sy, F.sqrt(variance_product))


def zscore(value: Column, mean: Column, deviation: Column) -> Column:
    """Compute the z-score; null if the standard deviation is null or effectively zero."""
    return F.when(deviation > MIN_STDDEV, F.try_divide(value - mean, deviation))


def stress_zscore(
    value: Column,
    mean: Column,
    deviation: Column,
    n_rows: Column,
    min_rows: int = DEFAULTS.stress_min_rows,
) -> Column:
    """Compute the stress gauge's z-score; null if the window has fewer than `min_rows` rows."""
    return F.when(n_rows >= min_rows, zscore(value, mean, deviation))


def regime_label(z: Column, threshold: float = DEFAULTS.stress_threshold) -> Column:
    """Classify a z-score as STRESS, CALM or NORMAL, or as WARMUP if it is null."""
    return (
        F.when(z >= threshold, "STRESS")
        .when(z <= -threshold, "CALM")
        .when(z.isNotNull(), "NORMAL")
        .otherwise("WARMUP")
    )


def decoupling_scores(
    value: Column, baseline: Column, deviation: Column
) -> tuple[Column, Column]:
    """Return the difference between an asset's correlation and its baseline, both raw and as a z-score."""
    return (
        (value - baseline).alias("decoupling_score"),
        zscore(value, baseline, deviation).alias("decoupling_zscore"),
    )


def signal_flags(
    z: Column, threshold: float = DEFAULTS.signal_threshold
) -> tuple[Column, Column]:
    """Return the decoupling and contagion flags. Both are false if the z-score is null."""
    return (
        F.coalesce(z <= -threshold, F.lit(False)).alias("decoupling_flag"),
        F.coalesce(z >= threshold, F.lit(False)).alias("contagion_flag"),
    )


def signal_bucket(z: Column, threshold: float = DEFAULTS.signal_threshold) -> Column:
    """Classify a z-score as decoupling, contagion or neutral, consistent with `signal_flags`."""
    return (
        F.when(z <= -threshold, "decoupling")
        .when(z >= threshold, "contagion")
        .otherwise("neutral")
    )
