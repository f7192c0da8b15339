"""File-source streaming from an inbox directory, checkpointed to survive restarts.

Spark replays any micro-batch it did not commit, so every batch handler must be idempotent.
Streams have no watermark and no state outside their tables, so corrections apply however late they arrive.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import Settings
from lockstep.sources import files
from lockstep.sources.inputs import compute_input_fingerprint, read_input, stream_input
from lockstep.sources.scratch import scratch_scope
from lockstep.sources.warehouse import Warehouse

# The timestamp column that records when a row was sent, for each streaming input table.
ARRIVAL_TIME_COLUMNS = {"quotes": "fetched_at", "quote_feed": "sent_at"}


class Stream:
    """A named stream over an input table. It is the sole writer to its own warehouse directory."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table: str,
        name: str,
        settings: Settings,
    ):
        self.spark = spark
        self.source = source
        self.table = table
        self.name = name
        self.settings = settings
        self.warehouse = Warehouse(
            spark, f"{Warehouse.open(spark, settings).root}/streams/{name}"
        )

    def run(self, batch_handler: Callable[[DataFrame], None]) -> None:
        """Call `batch_handler` on each micro-batch of new rows.

        If no inbox is configured, the source table is replayed as a backfill: it is split into a few batches by
        arrival time, and the query restarts from its checkpoint for each. Batch directories are named by source
        fingerprint and time range, so repeating a replay writes no duplicates.
        """
        if self.settings.inbox:
            self._follow(self.settings, batch_handler)
            return
        root = self.warehouse.root
        replay_settings = replace(
            self.settings,
            warehouse=root,
            inbox=f"{root}/inbox",
            source_format="parquet",
        )
        fingerprint = compute_input_fingerprint(
            self.spark,
            self.source,
            [self.table],
            Settings(source_format=self.settings.source_format),
        )
        for period, batch_df in self._deliveries():
            batch_path = f"{replay_settings.inbox}/{fingerprint[:16]}-{period}"
            if not files.exists(self.spark, batch_path):
                temp_path = files.ManagedDirectory(self.spark, root, "delivery").path
                batch_df.write.parquet(temp_path)
                files.move(self.spark, temp_path, batch_path)
            self._follow(replay_settings, batch_handler)

    def _deliveries(self) -> Iterator[tuple[str, DataFrame]]:
        source_df = read_input(self.spark, self.source, self.table, self.settings)
        hour = F.expr(
            f"timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', {ARRIVAL_TIME_COLUMNS[self.table]})"
        )
        # Safe to collect: the number of distinct hours is bounded by the date range.
        hourly_counts = sorted(
            source_df.filter(hour.isNotNull()).groupBy(hour).count().collect()
        )
        cumulative_counts = list(accumulate(count for _, count in hourly_counts))
        n_batches = self.settings.replay_batches
        split_indices = (
            bisect_left(
                cumulative_counts, max(cumulative_counts, default=0) * i / n_batches
            )
            for i in range(1, n_batches)
        )
        boundaries = {
            hourly_counts[index][0]
            for index in split_indices
            if index < len(hourly_counts) - 1
        }
        for start, end in pairwise([float("-inf"), *sorted(boundaries), float("inf")]):
            yield f"{start}-to-{end}", source_df.filter((hour > start) & (hour <= end))

    def _follow(self, settings: Settings, batch_handler: Callable) -> None:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(self.spark):
                batch_handler(batch_df)

        poll_seconds = settings.poll_seconds
        query = (
            stream_input(self.spark, self.table, settings)
            .writeStream.option("checkpointLocation", f"{self.warehouse.root}/progress")
            .foreachBatch(process_batch)
            .trigger(
                **(
                    {"processingTime": f"{poll_seconds} seconds"}
                    if poll_seconds
                    else {"availableNow": True}
                )
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
