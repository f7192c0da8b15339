"""Helpers for feeding batches to a streaming job and injecting mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq

from lockstep import Settings
from lockstep.jobs import JOBS
from lockstep.sources import files, tables
from lockstep.sources.inputs import SCHEMAS
from tests import samples
from tests.compare import SQL, assert_same_rows, run_sql


class Inbox:
    """Test harness that writes batches to a landing directory and runs a streaming job over them."""

    def __init__(
        self, spark, source: str, folder: Path, job: str, table: str = "quote_feed"
    ):
        self.spark = spark
        self.source = source
        self.job = job
        self.table = table
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.settings = Settings(
            warehouse=str(folder / "warehouse"), inbox=str(self.folder)
        )

    def land(self, rows: list[tuple]) -> None:
        temp_path = self.folder.parent / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(samples.table(rows, SCHEMAS[self.table]), temp_path)
        temp_path.rename(self.folder / temp_path.name)

    def deliver(self, rows: list[tuple]):
        self.land(rows)
        return self.catch_up()

    def catch_up(self):
        return JOBS[self.job](self.spark, self.source, self.settings)

    def assert_final(self, result_df) -> None:
        assert_same_rows(result_df, run_sql(SQL[self.job], self.source))


def inject_write_failure(monkeypatch, target_table: tables.Table) -> None:
    original_publish_text = files.publish_text

    def publish_or_fail(spark, path: str, text: str) -> None:
        if f"/{target_table.layer}/{target_table.name}/" in path:
            raise OSError("the machine is gone")
        original_publish_text(spark, path, text)

    monkeypatch.setattr(files, "publish_text", publish_or_fail)
