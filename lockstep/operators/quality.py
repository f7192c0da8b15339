"""Data quality checks. Each check returns its violations and passes when the result is empty."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS
from lockstep.operators.partitioning import repartition_by_keys
from lockstep.session import get_shuffle_partitions
from lockstep.sources.scratch import materialize

_RANGES_PER_TASK = 64
_HASH_BATCH_SIZE = 1 << 22


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with a leading `column_name` identifying the null column."""
    any_null = reduce(Column.__or__, map(F.isnull, columns))
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in columns))
    )
    return df.filter(any_null).select(F.explode(null_columns).alias("column_name"), "*")


def check_unique(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with `n_rows` and any extra aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *extra_aggs)
        .filter("n_rows > 1")
    )


def check_accepted_values(
    df: DataFrame, column: str, accepted: Sequence, *extra_aggs: Column
) -> DataFrame:
    """Return values not in `accepted`, with `n_rows` and any extra aggregates. Nulls are ignored."""
    return (
        df.filter(_is_not_accepted(column, accepted))
        .groupBy(column)
        .agg(F.count("*").alias("n_rows"), *extra_aggs)
    )


def get_correlation_bounds(
    tolerance: float = DEFAULTS.bounds_tolerance,
) -> tuple[float, float]:
    """Return the lower and upper bounds of a valid correlation."""
    return -1 - tolerance, 1 + tolerance


def check_correlation_bounds(
    correlations: DataFrame, tolerance: float = DEFAULTS.bounds_tolerance
) -> DataFrame:
    """Return the key and value of every out-of-bounds correlation."""
    violations = correlations.filter(
        _is_out_of_bounds("correlation", get_correlation_bounds(tolerance))
    )
    return violations.select("corr_key", "correlation")


def summarize_bounds_check(
    correlations: DataFrame, tolerance: float = DEFAULTS.bounds_tolerance
) -> DataFrame:
    """Return the row, null and out-of-bounds counts, min, max and pass status for each window."""
    n_out_of_bounds = F.count_if(
        _is_out_of_bounds("correlation", get_correlation_bounds(tolerance))
    )
    return correlations.groupBy("window_days").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("correlation")).alias("n_null"),
        n_out_of_bounds.alias("n_out_of_bounds"),
        F.min("correlation").alias("min_corr"),
        F.max("correlation").alias("max_corr"),
        (n_out_of_bounds == 0).alias("passed"),
    )


def _is_not_accepted(column: str, accepted: Sequence) -> Column:
    return ~F.col(column).isin(*accepted)


def _is_out_of_bounds(column: str, bounds: Sequence[float]) -> Column:
    return ~F.col(column).between(*bounds)


@dataclass(frozen=True)
class Check:
    """A declarative check on one column. `values` holds the accepted values or the lower and upper bounds.

    not_null and in_bounds count failing rows. unique and accepted_values count distinct failing values.
    """

    column: str
    name: str
    values: tuple = ()


def quality_report(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return the failure count of each check. All checks share one scan, plus one hashing scan per unique key."""
    if any(check.name == "unique" for check in checks):
        results = _compute_grouped_check_results(df, checks)
    else:
        results = _aggregate_check_results(
            df, F.count("*"), {check: _count_failures(check) for check in checks}
        )
    return results.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "check_name",
        "n_rows",
        "n_failures",
        F.expr("n_failures = 0 AS passed"),
    )


def _compute_grouped_check_results(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute check results from row counts grouped by violation. Valid rows collapse into a single group."""
    checks_by_alias = {f"offence_{i}": check for i, check in enumerate(checks)}
    violations = df.select(
        *(
            _build_violation_expr(check).alias(alias)
            for alias, check in checks_by_alias.items()
        )
    )
    for alias, check in checks_by_alias.items():
        if check.name == "unique":
            violations = _keep_duplicate_candidates(violations, alias)
    counts = materialize(
        violations.groupBy(*checks_by_alias).agg(F.count("*").alias("n_rows"))
    )
    failure_counts = {
        check: _count_grouped_failures(counts, alias, check)
        for alias, check in checks_by_alias.items()
    }
    return _aggregate_check_results(
        counts, F.zeroifnull(F.sum("n_rows")), failure_counts
    )


def _count_grouped_failures(counts: DataFrame, column: str, check: Check) -> Column:
    match check.name:
        case "unique":
            exploded = counts.filter(F.isnotnull(column)).selectExpr(
                column, "explode(sequence(1, least(n_rows, 2)))"
            )
            return F.lit(check_unique(exploded, [column]).count()).cast("long")
        case "accepted_values":
            return F.count_distinct(column)
    return F.zeroifnull(F.expr(f"sum(n_rows) FILTER (WHERE {column})"))


def _keep_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Set `column` to null unless its hash is duplicated. Only four bytes are shuffled per non-candidate value."""
    n_hashes = _RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession) << 32
    value_hash = F.pmod(F.xxhash64(column), n_hashes)
    duplicates = materialize(
        _find_duplicate_hashes(
            df.filter(F.isnotnull(column)).select(value_hash.alias("value_hash"))
        )
    )
    joined = df.join(duplicates, value_hash == F.col("value_hash"), "left")
    return joined.withColumn(
        column, F.when(F.isnotnull("value_hash"), F.col(column))
    ).drop("value_hash")


def _find_duplicate_hashes(hashes: DataFrame) -> DataFrame:
    """Return each duplicate `value_hash`. Hashes sharing their high 32 bits are shuffled as one array of low bits."""

    def pack_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(buffer), return_counts=True)
        # Two copies are enough to detect a duplicate, and the cap keeps frequent values from becoming hot keys.
        values = values.repeat(np.minimum(counts, 2))
        high_bits, offsets = np.unique(values >> 32, return_index=True)
        low_bits = pa.ListArray.from_arrays(
            np.append(offsets, len(values)).astype(np.int32), values.astype(np.int32)
        )
        return pa.record_batch([high_bits, low_bits], ["upper", "lowers"])

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch["value_hash"].to_numpy())
            n_buffered += len(batch)
            if n_buffered >= _HASH_BATCH_SIZE:
                yield pack_buffer(buffer)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield pack_buffer(buffer)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high_bits = (
                batch["upper"]
                .to_numpy()
                .repeat(batch["lowers"].value_lengths().to_numpy())
            )
            values = np.sort(
                high_bits << 32 | batch["lowers"].flatten().to_numpy().view(np.uint32)
            )
            yield pa.record_batch(
                [np.unique(values[1:][values[1:] == values[:-1]])], ["value_hash"]
            )

    packed = repartition_by_keys(
        hashes.mapInArrow(pack_batches, "upper long, lowers array<int>"), "upper"
    )
    hash_ranges = packed.groupBy("upper").agg(
        F.flatten(F.collect_list("lowers")).alias("lowers")
    )
    return hash_ranges.mapInArrow(find_duplicates, "value_hash long")


def _build_violation_expr(check: Check) -> Column:
    """Return a per-row failure flag, or the potentially failing value for checks that count values."""
    match check.name:
        case "not_null":
            return F.isnull(check.column)
        case "in_bounds":
            return _is_out_of_bounds(check.column, check.values)
        case "accepted_values":
            return F.when(
                _is_not_accepted(check.column, check.values), F.col(check.column)
            )
        case "unique":
            return F.col(check.column)
    raise ValueError(f"unknown check {check.name!r}")


def _count_failures(check: Check) -> Column:
    count_fn = F.count_distinct if check.name == "accepted_values" else F.count_if
    return count_fn(_build_violation_expr(check))


def _aggregate_check_results(
    df: DataFrame, n_rows: Column, failure_counts: dict[Check, Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            count.alias("n_failures"),
        )
        for check, count in failure_counts.items()
    ]
    totals = df.agg(n_rows.alias("n_rows"), F.array(*results).alias("outcomes"))
    return totals.select("n_rows", F.inline("outcomes"))
