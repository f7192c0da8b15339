"""Retention: find the data directories that a warehouse no longer needs.

A run only deletes data that it both wrote and replaced. It never deletes an earlier run's data, which may still have
readers. That data keeps earlier commits readable until a separate cleanup deletes the directories listed here.
"""

from dataclasses import dataclass

from lockstep.sources import files
from lockstep.sources.tables import PUBLISHED_TABLES, Table
from lockstep.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ExpiredFolder:
    """The path and size of a directory that is eligible for deletion."""

    path: str
    n_bytes: int


def _get_retained_paths(warehouse: Warehouse, table: Table, keep: int) -> set[str]:
    latest_commit = warehouse.commits.latest()
    retained_commits = map(
        warehouse.commits.read,
        range(max(latest_commit.number - keep, 0) + 1, latest_commit.number + 1),
    )
    # An interrupted refresh reuses its completed tables when it resumes, so retain those too.
    resumed_txn = warehouse.under(warehouse.versions(table).latest().stamp).begin()
    resumed_txn.resume([table])
    return warehouse.paths(table, *retained_commits) | resumed_txn.paths(table)


def find_expired_folders(
    warehouse: Warehouse, keep: int = 1, tables: tuple[Table, ...] = PUBLISHED_TABLES
) -> list[ExpiredFolder]:
    """Return directories not needed by the last `keep` commits or an interrupted refresh. Do not run during a write.

    A data directory is listed as a whole if all its partitions have expired, and by partition otherwise.
    """
    if keep < 1:
        raise ValueError("the latest commit must be kept")
    spark, expired_paths = warehouse.spark, []
    for table in tables:
        table_dir, retained_paths = warehouse.home(table), _get_retained_paths(
            warehouse, table, keep
        )
        for data_dir in (
            f"{table_dir}/{name}"
            for name in files.list_names(spark, table_dir)
            if name.startswith("data-")
        ):
            partition_paths = {
                f"{data_dir}/{name}"
                for name in files.list_names(spark, data_dir)
                if name.startswith("part=")
            }
            expired_paths += (
                sorted(partition_paths - retained_paths)
                if partition_paths & retained_paths
                else [data_dir]
            )
    return [ExpiredFolder(path, files.size(spark, path)) for path in expired_paths]
