"""Partitioning and skew handling for work whose cost Spark cannot estimate from shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.session import get_shuffle_partitions
from lockstep.sources.scratch import materialize

ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 100_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before expensive work, with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates when group sizes may be skewed.

    A window function or a direct join to the aggregates would put a skewed group in one task. Materializing
    the aggregates lets Spark broadcast them if they are small, or otherwise split the skewed group.
    """
    return df.join(materialize(aggregates), keys, how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
    how: str = "inner",
    size: str | None = None,
    multiplies: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys in `skewed_df` such as the anchor.

    Spark's skew join optimization only considers input size, and is skipped if splitting would add a shuffle.
    Here a hot key's rows in `skewed_df` are salted by `salt_by`, and its rows in `lookup_df` are replicated per salt.
    If a column of `lookup_df` holds each key's row count in `skewed_df`, pass its name as `size` to skip counting.
    Set `multiplies` for fan-out joins to repartition both sides by key and salt regardless of estimated size.
    A broadcast would defeat the salting, and could be far larger than Spark estimates from the stored data.

    Only the hashes of the hottest keys are broadcast, up to MAX_SALTED_KEYS. Any other key has
    less than 1 / MAX_SALTED_KEYS of the rows, or at most `rows_per_salt`, and is joined unsalted.
    """
    # Equal keys only produce the same hash if their data types also match.
    schema = skewed_df.schema.toNullable()
    key_hash = F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))
    key_counts = (
        lookup_df.select(key_hash, size)
        if size
        else skewed_df.groupBy(key_hash).count()
    )
    hot_keys = F.broadcast(
        key_counts.toDF("key_hash", "n_rows")
        .filter(f"n_rows > {rows_per_salt}")
        .orderBy(F.desc("n_rows"), "key_hash")
        .limit(MAX_SALTED_KEYS)
        .groupBy("key_hash")
        .agg(
            F.expr(
                f"least(ceil(max(n_rows) / {rows_per_salt}), {get_shuffle_partitions(skewed_df.sparkSession)}) AS n_salts"
            )
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return df.join(hot_keys, key_hash == F.col("key_hash"), "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )

    salted_df = with_salt(skewed_df, f"pmod(xxhash64({salt_by}), coalesce(n_salts, 1))")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(n_salts, 1) - 1))"
    )
    if multiplies:
        salted_df, replicated_df = (
            repartition_by_keys(side, *keys, "salt").hint("merge")
            for side in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
