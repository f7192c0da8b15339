"""Command-line interface for listing and running jobs, querying models with SQL, and maintaining a warehouse."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.config import Settings
from lockstep.jobs import JOBS
from lockstep.plans.publishing import expose_to_sql
from lockstep.session import build_session
from lockstep.sources.inputs import WRITE_OPTIONS, list_input_paths
from lockstep.sources.retention import find_expired_folders
from lockstep.sources.scratch import materialize, scratch_scope
from lockstep.sources.sizing import scale_shuffle_partitions
from lockstep.sources.warehouse import Warehouse

# Kept small because pair generation expands each stored byte of prices into dozens of bytes to sort.
_PARTITION_BYTES = 8 << 20
# Parsers for setting types that cannot be constructed directly from a string.
_ARG_PARSERS = {
    date: date.fromisoformat,
    tuple[int, ...]: lambda text: tuple(map(int, text.split(","))),
    tuple[date, ...]: lambda text: tuple(map(date.fromisoformat, text.split(","))),
    tuple[str, str]: lambda text: tuple(text.split(",")),
    str | None: str,
    int | None: int,
}
# For each job that runs checks, the SQL predicate that selects failures from its result.
_FAILURE_CONDITIONS = {
    "full_refresh": "NOT passed",
    "quality_report": "NOT passed",
    "build_models_gated": "status = 'failed'",
    "scheduled_refreshes": "exit_code != 0",
}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, help="the folder of the input tables"
    )
    common_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are printed",
    )
    common_parser.add_argument(
        "--output-format", default="parquet", choices=["parquet", "orc", "csv", "json"]
    )
    common_parser.add_argument(
        "--partition-bytes",
        type=int,
        default=_PARTITION_BYTES,
        help="the bytes of the largest input table for each shuffle partition, at most; default: %(default)s",
    )
    settings_group = common_parser.add_argument_group(
        "settings", "described in lockstep.Settings; lists are comma-separated"
    )
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        if field.type is bool:
            settings_group.add_argument(flag, action="store_true")
        else:
            arg_type = _ARG_PARSERS.get(field.type, field.type)
            settings_group.add_argument(
                flag, type=arg_type, default=field.default, help="default: %(default)s"
            )

    parser = argparse.ArgumentParser(
        "lockstep", description="Measure how financial assets move together."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run_parser = commands.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with 1 if a check fails in {', '.join(_FAILURE_CONDITIONS)}",
    )
    commands.add_parser(
        "sql", parents=[common_parser], help="query the views and stored tables"
    ).add_argument("statement")
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument("warehouse")
    commands.add_parser(
        "history", parents=[warehouse_parser], help="list a warehouse's commits"
    )
    restore_parser = commands.add_parser(
        "restore",
        parents=[warehouse_parser],
        help="serve an earlier commit's build again",
    )
    restore_parser.add_argument("number", type=int)
    superseded_parser = commands.add_parser(
        "superseded",
        parents=[warehouse_parser],
        help="list the folders that may be removed",
    )
    superseded_parser.add_argument(
        "--keep",
        type=int,
        default=1,
        help="the commits to keep readable; default: %(default)s",
    )
    superseded_parser.add_argument(
        "--sizes", action="store_true", help="put each folder's bytes before it"
    )
    return parser


def _run_maintenance_command(warehouse: Warehouse, args: argparse.Namespace) -> None:
    if args.command == "restore":
        warehouse.restore(args.number)
    elif args.command == "superseded":
        for folder in find_expired_folders(warehouse, args.keep):
            print(f"{folder.n_bytes}\t{folder.path}" if args.sizes else folder.path)
    else:
        for commit in map(warehouse.commits.read, range(1, warehouse.base.number + 1)):
            status = "served" if commit.tables == commit.served else "held back"
            print(commit.number, commit.committed_at, status, commit.note, sep="\t")


def _write_or_show(
    result: DataFrame, output_path: str | None, output_format: str
) -> None:
    if output_path:
        result.write.save(
            output_path, output_format, **WRITE_OPTIONS.get(output_format, {})
        )
    else:
        result.show(truncate=60)


def _has_failures(job_name: str, result: DataFrame, settings: Settings) -> bool:
    failures = result.filter(_FAILURE_CONDITIONS[job_name])
    if "run_date" in result.columns:
        failures = failures.filter(F.col("run_date").isin(*settings.run_dates))
    return not failures.isEmpty()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    if args.command in ("history", "restore", "superseded"):
        _run_maintenance_command(Warehouse(build_session(), args.warehouse), args)
        return
    strict = args.command == "run" and args.strict
    if strict and args.job not in _FAILURE_CONDITIONS:
        parser.error(f"{args.job} runs no checks, so --strict does not apply")
    if args.partition_bytes < 1:
        parser.error("--partition-bytes must be positive")
    try:
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lockstep").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark), scale_shuffle_partitions(
        spark, list_input_paths(spark, args.source, settings), args.partition_bytes
    ):
        if args.command == "run":
            result = JOBS[args.job](spark, args.source, settings)
        else:
            expose_to_sql(spark, args.source, settings)
            result = spark.sql(args.statement)
        if strict:
            result = materialize(result)
        _write_or_show(result, args.output, args.output_format)
        if strict and _has_failures(args.job, result, settings):
            raise SystemExit(1)
