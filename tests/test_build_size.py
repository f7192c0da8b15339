"""Test that the dashboard build has low storage and shuffle overhead."""

import pyarrow.parquet as pq

from lockstep.operators import pairs
from lockstep.sources import tables
from lockstep.sources.warehouse import Warehouse
from tests.samples import make_df, member_rows


def test_typical_universe_fits_in_one_tile(spark):
    members_df = make_df(
        spark, member_rows([f"T{n}" for n in range(16)]), tables.MEMBERS.schema
    )
    assert [
        row["count"]
        for row in pairs.universe_pairs(members_df).groupBy("tile").count().collect()
    ] == [120]


def test_compressed_key_averages_under_17_bytes(spark, tmp_path):
    key_exprs = (
        "DATE '2025-01-01' AS price_date",
        "'A' AS ticker_a",
        "string(id) AS ticker_b",
        "30 AS window_days",
    )
    df = spark.range(0, 20_000, 1, 1).selectExpr(*key_exprs, "sin(id) AS correlation")
    (file,) = (
        Warehouse(spark, str(tmp_path)).store(tables.CORRELATIONS, df).inputFiles()
    )
    key_metadata = pq.read_metadata(file.removeprefix("file://")).row_group(0).column(0)
    assert key_metadata.total_compressed_size < 17 * key_metadata.num_values
