"""Parquet tables with atomic commits, either per table or across all tables of a build.

Overwriting a directory in place loses the table if the job fails mid-write. Each write therefore goes to a new
directory, referenced by a numbered table version. That version becomes visible only once a commit references it:

    <root>/<layer>/<table>/data-<id>/part=<value>/*.parquet
    <root>/<layer>/<table>/versions/00000007.json
    <root>/commits/00000003.json

Only one application may write to a warehouse at a time. Directories from earlier runs are never deleted; see
`retention`.
"""

import copy
import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.config import DEFAULTS, Settings
from lockstep.session import setting, get_shuffle_partitions
from lockstep.sources import catalog, files, staging
from lockstep.sources.commits import Commit, AppendOnlyLog
from lockstep.sources.scratch import materialize, create_scratch_dir
from lockstep.sources.tables import (
    BUILD_TABLES,
    MARTS,
    MAX_BUCKETS,
    MEMBERS,
    PRICES,
    PUBLISHED_TABLES,
    Table,
    overlaps_date_range,
    whole_year,
)

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_commit_lock = RLock()
_listing_lock = RLock()

# Snappy cannot compress the hex digests that make up most of the largest table; zstd halves their size.
# Parquet v2 pages store string lengths separately from string data, which improves compression.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}
# Ten years of data split each bucket into 120 partitions, so more buckets would cause a small-files problem.
_TASKS_PER_DATED_BUCKET = 32


class StaleTableError(RuntimeError):
    """A table is older than one of its upstream tables and may be inconsistent with it."""


class CommitConflictError(RuntimeError):
    """Another job modified a table that the transaction wrote or depends on. Nothing is committed."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a completed table write: each partition's data directory, and the table's lineage.

    `upstream` holds the versions of the tables it was built from. `n_buckets` is 0 unless the table has a key.
    """

    number: int = 0
    stamp: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    upstream: dict[str, int] = field(default_factory=dict)
    n_buckets: int = 0


class Warehouse:
    """The tables under a root directory, as of the latest commit. Writes auto-commit outside a transaction (`begin`).

    `stamp` is a fingerprint of a job's inputs and is recorded with each write. A table written with a different
    stamp is stale: this job treats it as missing, and none of its rows are carried over.
    """

    def __init__(self, spark: SparkSession, root: str, stamp: str | None = None):
        self.spark = spark
        self.root = root
        self.stamp = stamp
        self.commits = AppendOnlyLog(spark, f"{root}/commits", Commit)
        self._reflected: tuple[Table, ...] = ()
        self._pinned: Commit | None = None
        self._staged: dict[Table, int] = {}
        self._versions: dict[Table, AppendOnlyLog] = {}
        self._written: dict[Table, dict[files.ManagedDirectory, set[str]]] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, settings: Settings, stamp: str | None = None
    ) -> "Warehouse":
        """Open the configured warehouse, falling back to an empty one in shared scratch space."""
        return cls(
            spark,
            settings.warehouse or create_scratch_dir(spark, "warehouse").path,
            stamp,
        )

    def under(self, stamp: str | None, *upstream_tables: Table) -> "Warehouse":
        """Return a copy with a different stamp, whose writes also record the versions of `upstream_tables`."""
        clone = copy.copy(self)
        clone.stamp, clone._reflected = stamp, upstream_tables
        return clone

    @property
    def base(self) -> Commit:
        """The commit used for reads, except for tables staged in this transaction."""
        return self._pinned or self.commits.latest()

    def served(self, commit_number: int | None = None) -> "Warehouse":
        """Return a snapshot of the tables served at a commit (default: latest), isolated from later commits."""
        commit = (
            self.commits.latest()
            if commit_number is None
            else self.commits.read(commit_number)
        )
        return self._pinned_to(replace(commit, tables=commit.served)).under(None)

    def begin(self) -> "Warehouse":
        """Start a transaction on the current snapshot. Its writes are invisible to others until `commit`."""
        return self._pinned_to(self.commits.latest())

    def resume(self, tables: Iterable[Table]) -> None:
        """Stage the table versions that an interrupted transaction finished writing with the same stamp."""
        for table in tables:
            latest = self.versions(table).latest()
            if (
                self.stamp
                and latest.stamp == self.stamp
                and latest.number > self.version(table).number
            ):
                self._staged[table] = latest.number

    def commit(self, message: str, rules: dict | None = None) -> None:
        """Atomically publish this transaction's writes and update the SQL catalog. Builds pass their `rules`."""
        with _commit_lock:
            latest = self.commits.latest()
            dependencies = {
                dep.full_name
                for table in self._staged
                for dep in (table, *table.follows)
            }
            if conflicts := sorted(
                name
                for name in dependencies
                if latest.tables.get(name) != self.base.tables.get(name)
            ):
                raise CommitConflictError(
                    f"{' and '.join(conflicts)} changed while '{message}' ran; run it again"
                )
            if self._staged:
                self._append(self._successor(latest, rules or latest.rules), message)
            # Sync even if nothing is staged: the previous run may have stopped just before updating the catalog.
            self._follow_in_catalog()
            self._pinned = self.commits.latest()
            # Delete this run's directories once they are two commits old. Readers may still use the previous commit.
            for table in self._staged:
                self._free(table, latest, self._pinned)
            self._staged.clear()

    def restore(self, commit_number: int) -> None:
        """Roll back by recommitting the build served at an earlier commit, e.g. after a bad load. Copies no data."""
        with _commit_lock:
            snapshot = self.served(commit_number)
            latest = self.commits.latest()
            for path in (
                path for table in BUILD_TABLES for path in snapshot.paths(table)
            ):
                if not files.exists(self.spark, path):
                    raise FileNotFoundError(
                        f"commit {commit_number} needs {path}, which has been removed"
                    )
            restored = latest.tables | {
                table.full_name: snapshot.version(table).number
                for table in BUILD_TABLES
            }
            self._append(
                replace(
                    latest, tables=restored, served=restored, rules=snapshot.base.rules
                ),
                f"restore {commit_number}",
            )
            self._follow_in_catalog()

    def versions(self, table: Table) -> AppendOnlyLog:
        """Return the table's version log, which includes completed but uncommitted writes."""
        return self._versions.setdefault(
            table,
            AppendOnlyLog(self.spark, f"{self.home(table)}/versions", TableVersion),
        )

    def version(self, table: Table) -> TableVersion:
        """Return the table's version, even if stale. Its number is 0 until a write has completed."""
        return self.versions(table).read(
            self._staged.get(table) or self.base.tables.get(table.full_name, 0)
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has a completed version matching this stamp."""
        version = self.version(table)
        return version.number > 0 and self.stamp in (None, version.stamp)

    def overtaken_by(self, table: Table) -> list[str]:
        """Return the names of the upstream tables that have changed since this table was written."""
        upstream_versions = self.version(table).upstream
        return [
            dep.name
            for dep in table.follows
            if self.version(dep).number != upstream_versions.get(dep.name, 0)
        ]

    def is_current(self, table: Table) -> bool:
        """Return whether the table exists and is up to date with its upstream tables."""
        return self.exists(table) and not self.overtaken_by(table)

    def read(
        self,
        table: Table,
        missing_ok: bool = False,
        parts: Callable[[int], bool] | None = None,
    ) -> DataFrame:
        """Read a table, with `parts` as an optional partition filter. With `missing_ok`, a missing table is empty."""
        if not (missing_ok or self.exists(table)):
            raise FileNotFoundError(
                f"{table.full_name} has not been built in {self.root}"
            )
        return self._scan(
            table,
            {
                p: name
                for p, name in self._folders(table).items()
                if not parts or parts(int(p))
            },
        )

    def read_buckets(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read all partitions of the buckets that contain the given keys."""
        buckets = self._distinct(keys_df, table.bucket(self._n_buckets(table)))
        return self.read(
            table, missing_ok=True, parts=lambda part: part % MAX_BUCKETS in buckets
        )

    def read_days(
        self, table: Table, start_date: date, end_date: date = date.max
    ) -> DataFrame:
        """Read the rows in an inclusive date range, pruning partitions outside it."""
        pruned_df = self.read(
            table, parts=lambda part: overlaps_date_range(part, start_date, end_date)
        )
        return pruned_df.filter(F.col(table.day).between(start_date, end_date))

    def read_since(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read a superset of each key's rows from its `since` date, pruning each bucket by its earliest `since`."""
        by_bucket = keys_df.selectExpr(
            f"{table.bucket(self._n_buckets(table))} AS bucket", "since"
        ).groupBy("bucket")
        start_dates = dict(by_bucket.agg(F.min("since")).collect())
        pruned_df = self.read(
            table,
            True,
            lambda part: overlaps_date_range(
                part, start_dates.get(part % MAX_BUCKETS, date.max)
            ),
        )
        return pruned_df.filter(
            F.col(table.day) >= min(start_dates.values(), default=date.max)
        )

    def read_rewritten(self, table: Table, after_version: int) -> DataFrame:
        """Read the partitions written after version `after_version`."""
        old_dirs = self.versions(table).read(after_version).folders
        current_dirs = self._folders(table)
        return self.read(
            table, parts=lambda part: old_dirs.get(str(part)) != current_dirs[str(part)]
        )

    def read_table(
        self, layer: str, name: str, anchor: str = DEFAULTS.anchor
    ) -> DataFrame:
        """Read a published table, or a staging model over the stored raw tables, by case-insensitive layer and name."""
        layer, name = layer.lower(), name.lower()
        if layer == "staging" and name in staging.MODELS:
            return staging.build_model(
                name, self.read(PRICES), self.read(MEMBERS, missing_ok=True), anchor
            )
        for table in PUBLISHED_TABLES:
            if (table.layer, table.name) == (layer, name):
                if self.exists(table) and (newer := self.overtaken_by(table)):
                    raise StaleTableError(
                        f"{table.full_name} is older than {' and '.join(newer)}; read the served build"
                    )
                return self.read(table)
        raise KeyError(f"there is no table {layer}.{name}")

    def enter_in_catalog(self, anchor: str = DEFAULTS.anchor) -> None:
        """Register served tables and staging models in the SQL catalog as `layer.name`. Each commit refreshes them.

        Staging models use the served build's anchor, or `anchor` if nothing has been built yet.
        """
        with _commit_lock:
            snapshot = self.served()
            locations = {
                table: snapshot._location(table)
                for table in PUBLISHED_TABLES
                if snapshot.exists(table)
            }
            catalog.publish_tables(
                self.spark,
                self.root,
                locations,
                snapshot.base.rules.get("anchor", anchor),
            )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `validate` runs before the data is published and may raise to reject it."""
        pending_version = self._draft(table)
        new_dirs = self._write(table, df, by_year=not table.key)
        if validate:
            validate(self._scan(table, new_dirs))
        if table.keeps_unchanged:
            new_dirs |= self._unchanged(table, pending_version.folders, new_dirs)
        self._publish(table, replace(pending_version, folders=new_dirs))

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, df)
        return self.read(table)

    def revise(
        self, table: Table, affected_df: DataFrame, transform: Transform
    ) -> DataFrame:
        """Apply `transform` to only the partitions that the rows of `affected_df` map to, and read them back."""
        return self._rewrite(
            table, self._distinct(affected_df, self._partition(table)), transform
        )

    def upsert(self, table: Table, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Replace all existing rows that match a key in `keys_df` with `updates_df`."""

        def merge(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
                updates_df.select(table.columns)
            )

        self.revise(table, keys_df, merge)

    def upsert_since(
        self, table: Table, changed_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        """Replace each series in `changed_df` from its `since` date onward, and return the materialized updates.

        Only partitions with actual changes are rewritten, so a historical correction does not touch periods
        outside the windows it affects.
        """

        def join_changed(existing_df: DataFrame, how: str) -> DataFrame:
            key_conditions = [
                existing_df[key].eqNullSafe(changed_df[key])
                for key in changed_df.columns
                if key != "since"
            ]
            return existing_df.join(
                changed_df,
                [*key_conditions, existing_df[table.day] >= changed_df["since"]],
                how,
            )

        candidates_df = self.read_since(table, changed_df)
        new_df = materialize(updates_df.select(table.given_columns))
        compare_exprs = [
            f"rint({name} * 1e13)" if dtype == "double" else name
            for name, dtype in new_df.dtypes
        ]
        partitions = _find_changed_partitions(
            join_changed(candidates_df, "left_semi"),
            new_df,
            compare_exprs,
            self._partition(table),
        )
        partition_filter = (
            f"{self._partition(table)} IN ({', '.join(map(str, partitions)) or 'NULL'})"
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            existing_df = existing_df.select(new_df.columns)
            unchanged_df = join_changed(
                existing_df.filter(partition_filter), "left_anti"
            )
            return unchanged_df.union(
                existing_df.filter(f"NOT {partition_filter}")
            ).union(new_df.filter(partition_filter))

        self._rewrite(table, partitions, merge)
        return new_df

    def free_replaced(self) -> None:
        """Delete superseded directories written by this run, without waiting for active readers."""
        for table in PUBLISHED_TABLES:
            self._free(table, self.commits.latest())

    def home(self, table: Table) -> str:
        """Return the base directory that contains all versions of the table."""
        return f"{self.root}/{table.layer}/{table.name}"

    def paths(self, table: Table, *commits: Commit) -> set[str]:
        """Return the table's current partition paths, or those referenced by any of `commits` if given."""
        version_numbers = {
            mapping.get(table.full_name, 0)
            for commit in commits
            for mapping in (commit.tables, commit.served)
        }
        versions = (
            map(self.versions(table).read, version_numbers)
            if commits
            else [self.version(table)]
        )
        return {
            path for version in versions for path in self._paths(table, version.folders)
        }

    def _pinned_to(self, commit: Commit) -> "Warehouse":
        clone = copy.copy(self)
        clone._pinned, clone._staged = commit, {}
        return clone

    def _successor(self, parent: Commit, rules: dict) -> Commit:
        tables = parent.tables | {
            table.full_name: number for table, number in self._staged.items()
        }
        snapshot = self._pinned_to(replace(parent, tables=tables))
        if stale_marts := [
            mart.name
            for mart in MARTS
            if snapshot.version(mart).number and snapshot.overtaken_by(mart)
        ]:
            log.warning(
                "readers keep the last whole build until these are rebuilt: %s",
                ", ".join(stale_marts),
            )
            previous_build = {
                table.full_name: parent.served.get(table.full_name, 0)
                for table in BUILD_TABLES
            }
            return replace(parent, tables=tables, served=tables | previous_build)
        return replace(parent, tables=tables, served=tables, rules=rules)

    def _append(self, commit: Commit, message: str) -> None:
        now = datetime.now(UTC).isoformat(timespec="seconds")
        self.commits.add(
            replace(commit, number=commit.number + 1, note=message, committed_at=now)
        )

    def _follow_in_catalog(self) -> None:
        if catalog.is_published(self.spark, self.root):
            self.enter_in_catalog()

    def _folders(self, table: Table) -> dict[str, str]:
        return self.version(table).folders if self.exists(table) else {}

    def _n_buckets(self, table: Table) -> int:
        """Return the bucket count, which is sized for the cluster on the first write and fixed thereafter."""
        if not table.key:
            return 0
        target_buckets = max(
            2,
            get_shuffle_partitions(self.spark)
            // (_TASKS_PER_DATED_BUCKET if table.day else 1),
        )
        return self.version(table).n_buckets or min(target_buckets, MAX_BUCKETS)

    def _partition(self, table: Table, by_year: bool = False) -> str:
        return table.cell(self._n_buckets(table), by_year)

    def _distinct(self, df: DataFrame, partition_expr: str) -> set[int]:
        """Collect the distinct partition values. Their cardinality is bounded by the date range and bucket count."""
        return {
            value for (value,) in df.selectExpr(partition_expr).distinct().collect()
        }

    def _paths(self, table: Table, partition_dirs: dict[str, str]) -> list[str]:
        return [
            f"{self.home(table)}/{name}/part={part}"
            for part, name in sorted(partition_dirs.items())
        ]

    def _scan(self, table: Table, partition_dirs: dict[str, str]) -> DataFrame:
        # Cap listing parallelism: Spark defaults to one task per directory, and a table has thousands of partitions.
        n_tasks = max(
            get_shuffle_partitions(self.spark) // 4,
            self.spark.sparkContext.defaultParallelism,
        )
        with _listing_lock, setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            n_tasks,
        ):
            return self.spark.read.schema(table.schema).parquet(
                *self._paths(table, partition_dirs)
            )

    def _location(self, table: Table) -> str | None:
        """Return a glob matching the table's partition directories, or None if it has none."""
        relative_paths = ",".join(
            f"{name}/part={part}" for part, name in sorted(self._folders(table).items())
        )
        return (
            f"{files.qualify_path(self.spark, self.home(table))}/{{{relative_paths}}}"
            if relative_paths
            else None
        )

    def _rewrite(
        self, table: Table, partitions: Collection[int], transform: Transform
    ) -> DataFrame:
        pending_version = self._draft(table)
        retained_dirs = dict(self._folders(table))
        affected_parts = {
            *partitions,
            *(map(whole_year, partitions) if table.day else ()),
        }
        replaced_dirs = {
            part: retained_dirs.pop(part)
            for part in map(str, affected_parts)
            if part in retained_dirs
        }
        new_dirs = (
            self._write(table, transform(self._scan(table, replaced_dirs)))
            if partitions
            else {}
        )
        if unexpected_parts := new_dirs.keys() & retained_dirs.keys():
            raise ValueError(
                f"rows for {table.name} lie in partitions not being replaced: {sorted(unexpected_parts)}"
            )
        self._publish(table, replace(pending_version, folders=retained_dirs | new_dirs))
        return self._scan(table, new_dirs)

    def _write(
        self, table: Table, df: DataFrame, by_year: bool = False
    ) -> dict[str, str]:
        data_dir = files.ManagedDirectory(self.spark, self.home(table), "data")
        part_names = self._written.setdefault(table, {})[data_dir] = set()
        output_df = _prepare_for_write(table, df, self._partition(table, by_year))
        output_df.write.options(**_PARQUET_OPTIONS).partitionBy("part").parquet(
            data_dir.path
        )
        part_names.update(
            name
            for name in files.list_names(self.spark, data_dir.path)
            if name.startswith("part=")
        )
        return {name.removeprefix("part="): data_dir.name for name in part_names}

    def _unchanged(
        self, table: Table, old_dirs: dict[str, str], new_dirs: dict[str, str]
    ) -> dict[str, str]:
        """Return the old directories of the partitions whose rows are unchanged."""
        if not (common_parts := old_dirs.keys() & new_dirs.keys()):
            return {}
        dfs = (
            self._scan(table, {part: dirs[part] for part in common_parts})
            for dirs in (old_dirs, new_dirs)
        )
        changed_parts = _find_changed_partitions(
            *dfs, table.columns, self._partition(table, by_year=not table.key)
        )
        return {
            part: old_dirs[part]
            for part in common_parts
            if int(part) not in changed_parts
        }

    def _draft(self, table: Table) -> TableVersion:
        """Build the next version's metadata, except for its directories. Called before the data is read."""
        upstream = {
            dep.name: self.version(dep).number
            for dep in (*table.follows, *self._reflected)
        }
        return replace(
            self.version(table),
            stamp=self.stamp,
            upstream=upstream,
            n_buckets=self._n_buckets(table),
        )

    def _publish(self, table: Table, pending_version: TableVersion) -> None:
        with _commit_lock:
            transaction = self if self._pinned else self.begin()
            new_version = replace(
                pending_version, number=self.versions(table).latest().number + 1
            )
            self.versions(table).add(new_version)
            transaction._staged[table] = new_version.number
            if transaction is not self:
                transaction.commit(f"write {table.full_name}")

    def _free(self, table: Table, *commits: Commit) -> None:
        """Delete the table's partitions that were written by this run and are not referenced by any of `commits`."""
        written_dirs = self._written.get(table, {})
        referenced_paths = self.paths(table, *commits) if written_dirs else ()
        for data_dir, part_names in list(written_dirs.items()):
            unreferenced = {
                name
                for name in part_names
                if f"{data_dir.path}/{name}" not in referenced_paths
            }
            part_names -= unreferenced
            if part_names:
                data_dir.remove_parts(unreferenced)
            else:
                data_dir.remove()
                del written_dirs[data_dir]


def _find_changed_partitions(
    old_df: DataFrame, new_df: DataFrame, compare_exprs: list[str], partition_expr: str
) -> set[int]:
    """Return the partitions whose rows differ on `compare_exprs`, shuffling only a 128-bit checksum for each."""
    hash_args = ", ".join(f"{expr}, isnull({expr})" for expr in compare_exprs)
    signed_hashes = [
        df.selectExpr(
            f"{partition_expr} AS part",
            *(
                f"{sign} * xxhash64({n}, {hash_args})::decimal(20) AS half{n}"
                for n in (0, 1)
            ),
        )
        for sign, df in (
            (-1, old_df),
            (1, new_df.to(old_df.select(new_df.columns).schema.toNullable())),
        )
    ]
    comparison_df = (
        signed_hashes[0]
        .union(signed_hashes[1])
        .groupBy("part")
        .agg(F.expr("sum(half0) = 0 AND sum(half1) = 0"))
    )
    return {part for part, is_equal in comparison_df.collect() if not is_equal}


def _prepare_for_write(table: Table, df: DataFrame, partition_expr: str) -> DataFrame:
    """Select the table's columns, enforce NOT NULL constraints, add the partition column and sort for writing."""
    columns = [
        (
            f"coalesce({name}, raise_error('{table.name}.{name} must not be null')) AS {name}"
            if name in table.required
            else name
        )
        for name in table.given_columns
    ]
    df = df.selectExpr(*columns, f"{partition_expr} AS part")
    if table.key:
        df = df.repartition(get_shuffle_partitions(df.sparkSession), "part")
    if table.order:
        df = df.sortWithinPartitions("part", *table.order)
    return table.generate(df) if table.generate else df
