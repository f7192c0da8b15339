"""Streaming ingestion of downloaded quotes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.operators import ingest
from lockstep.sources import tables
from lockstep.sources.inputs import read_input
from lockstep.sources.scratch import materialize
from lockstep.sources.warehouse import Warehouse
from lockstep.streaming.stream import Stream


def load_batch(
    warehouse: Warehouse, assets: DataFrame, settings: Settings, quotes: DataFrame
) -> None:
    """Merge a batch of quotes into the price table. The merge is idempotent and independent of batch order.

    Each ticker's latest download is tracked separately from its prices, because a download with no valid
    close produces no price rows but must still supersede older downloads that arrive after it.
    """
    latest_df = quotes.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at"))
    incoming_df = materialize(ingest.attach_asset_meta(latest_df, assets))
    previous_df = warehouse.read_buckets(tables.LIVE_DOWNLOADS, incoming_df).toDF(
        "ticker", "previous"
    )
    current_df = materialize(
        incoming_df.join(previous_df, "ticker", "left").filter(
            "previous IS NULL OR previous <= fetched_at"
        )
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        bars_df = ingest.scan_quotes(quotes, settings.as_of, settings.years)
        existing_bars_df = existing_df.join(
            current_df, ["ticker", "fetched_at"], "left_semi"
        ).select(bars_df.columns)
        reloaded_df = ingest.ingest_prices(
            ingest.union_quotes([existing_bars_df, bars_df]), current_df
        )
        return existing_df.join(current_df, "ticker", "left_anti").unionByName(
            reloaded_df
        )

    warehouse.revise(tables.LIVE_PRICES, current_df, merge)
    warehouse.upsert(tables.LIVE_DOWNLOADS, current_df.select("ticker"), current_df)


def stream_quote_ingest(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a raw price table from a stream of downloads, keeping only the latest download per ticker."""
    stream = Stream(spark, source, "quotes", "quote_ingest", settings)
    stream.run(
        partial(
            load_batch,
            stream.warehouse,
            read_input(spark, source, "assets", settings),
            settings,
        )
    )
    return stream.warehouse.read(tables.LIVE_PRICES, missing_ok=True).select(
        tables.PRICES.columns
    )
