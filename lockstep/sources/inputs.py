"""Input table readers. Each table is read with an explicit schema from `<source>/<name>.<format>`."""

import hashlib
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lockstep import __version__
from lockstep.config import DEFAULTS, Settings
from lockstep.session import set_min_shuffle_partitions
from lockstep.sources.files import exists, size

# Bytes of stored closes per task, sized so that sorting the resulting (pair, date) rows takes about 0.5 GB of memory.
BYTES_PER_TASK = 3 << 20
_HISTORY_TABLES = "prices", "quotes"

# Timestamps are UTC and stored as timestamp_ntz, so the session time zone cannot shift them.
SCHEMAS = {
    "quotes": "fetch_id long, ticker string, date string, close double, volume double, "
    "fetched_at timestamp_ntz",
    "quote_files": "file_id long, ticker string, landed_at timestamp_ntz, body string",
    "quote_feed": "message_id long, ticker string, bar_at timestamp_ntz, tz string, close double, "
    "volume double, sent_at timestamp_ntz",
    "prices": "date date, ticker string, name string, asset_class string, adj_close double, volume long",
    "assets": "ticker string, name string, asset_class string",
    "universe_members": "universe_id long, display_order int, ticker string, class_label string",
    "market_events": "event_id long, title string, start_date date, end_date date, remark string",
}

# CSV files have a header and doubled quotes. Whitespace is preserved, and an empty field is null unless it is quoted.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {"csv": _CSV_OPTIONS | {"nullValue": "\0"}}
WRITE_OPTIONS = {"csv": _CSV_OPTIONS}


def read_input(
    spark: SparkSession, source: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read an input table from a single file or a directory of files.

    Reading prices or quotes scales the session's shuffle partitions to the larger of the two, to bound task size.
    """
    file_format = settings.source_format
    if name in _HISTORY_TABLES:
        sizes = (
            size(spark, path)
            for table in _HISTORY_TABLES
            if exists(spark, path := f"{source}/{table}.{file_format}")
        )
        set_min_shuffle_partitions(spark, ceil(max(sizes, default=0) / BYTES_PER_TASK))
    return spark.read.load(
        f"{source}/{name}.{file_format}",
        file_format,
        SCHEMAS[name],
        **READ_OPTIONS.get(file_format, {}),
    )


def list_input_paths(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> list[str]:
    """Return the paths of the input tables that exist under `source`."""
    return [
        path
        for name in SCHEMAS
        if exists(spark, path := f"{source}/{name}.{settings.source_format}")
    ]


def stream_input(spark: SparkSession, name: str, settings: Settings) -> DataFrame:
    """Stream files from the inbox and its subdirectories, using the schema of input table `name`."""
    file_format = settings.source_format
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(settings.batch_bytes),
    }
    return spark.readStream.load(
        settings.inbox,
        file_format,
        SCHEMAS[name],
        **options,
        **READ_OPTIONS.get(file_format, {}),
    )


def compute_input_fingerprint(
    spark: SparkSession, source: str, names: list[str], settings: Settings = DEFAULTS
) -> str:
    """Hash the tables' file metadata, the rule settings and the library version. File contents are not read."""
    paths = [f"{source}/{name}.{settings.source_format}" for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup="true")
    n_files, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(
        f"{n_files} {digest} {settings.rules()} {__version__}".encode()
    ).hexdigest()
