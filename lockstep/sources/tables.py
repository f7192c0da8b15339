"""Warehouse table definitions: layer, schema and partitioning."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from lockstep.operators.correlation import with_corr_key
from lockstep.operators.pairs import ROUTING_COLUMNS
from lockstep.sources.inputs import SCHEMAS

# A partition ID (`cell`) is month key * MAX_BUCKETS + bucket. Month 00 denotes a yearly partition.
MAX_BUCKETS = 1000


def to_month_key(day: date) -> int:
    """Return a date's month as a YYYYMM integer, e.g. 202510."""
    return 100 * day.year + day.month


def whole_year(cell: int) -> int:
    """Return the ID of the yearly partition that holds a month's rows until the year is split into months."""
    return cell - cell // MAX_BUCKETS % 100 * MAX_BUCKETS


def overlaps_date_range(cell: int, start_date: date, end_date: date = date.max) -> bool:
    """Return whether a partition may contain rows in the inclusive date range."""
    month_key = cell // MAX_BUCKETS
    return month_key <= to_month_key(end_date) and to_month_key(start_date) <= (
        month_key if month_key % 100 else month_key + 12
    )


@dataclass(frozen=True)
class Table:
    """Definition of a Parquet table in the warehouse. Equality is based on layer and name only.

    Attributes:
        layer: Warehouse layer, the directory that groups related tables.
        name: Table name within the layer.
        schema: Column definitions as a DDL string.
        partition: Integer SQL expression to partition by. Rows with the same value are stored and replaced together.
        required: Non-nullable columns. A null in any of them fails the write.
        follows: Upstream tables. This table becomes stale when any of them changes.
        key: Key columns for streaming writes. If set, their hash bucket is used instead of `partition`.
        day: Date column used to subpartition the table. Keyed tables are partitioned by month. Others are
            written by year, and a year is split into months when it is first revised.
        order: Sort columns within each file, so that filters can skip Parquet pages.
        keeps_unchanged: Whether an overwrite reuses existing partitions whose rows are unchanged.
        generated: Columns derived from the others. They are stored normally, but computed just before the files
            are written, to keep them out of sorts and shuffles.
        generate: Function that adds the generated columns to a DataFrame with all other columns and `part`.
    """

    layer: str
    name: str
    schema: str = field(compare=False)
    partition: str = field(default="0", compare=False)
    required: tuple[str, ...] = field(default=(), compare=False)
    follows: tuple["Table", ...] = field(default=(), compare=False)
    key: str | None = field(default=None, compare=False)
    day: str | None = field(default=None, compare=False)
    order: tuple[str, ...] = field(default=(), compare=False)
    keeps_unchanged: bool = field(default=False, compare=False)
    generated: tuple[str, ...] = field(default=(), compare=False)
    generate: Callable[[DataFrame], DataFrame] | None = field(
        default=None, compare=False
    )

    @property
    def full_name(self) -> str:
        """The qualified SQL name, `layer.name`."""
        return f"{self.layer}.{self.name}"

    @property
    def fields(self) -> list[tuple[str, ...]]:
        """The name and type of each column, in order."""
        return [tuple(column.split()) for column in self.schema.split(",")]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [name for name, _ in self.fields]

    @property
    def given_columns(self) -> list[str]:
        """The non-generated columns that a writer must supply, in order."""
        return [name for name in self.columns if name not in self.generated]

    def bucket(self, n_buckets: int) -> str:
        """Return the SQL expression for a row's bucket within its month or year."""
        return (
            f"pmod(xxhash64({self.key}), {n_buckets})"
            if self.key
            else f"({self.partition})"
        )

    def cell(self, n_buckets: int, by_year: bool = False) -> str:
        """Return the SQL expression for a row's partition ID."""
        if not self.day:
            return self.bucket(n_buckets)
        month_key_sql = f"100 * year({self.day})" + (
            "" if by_year else f" + month({self.day})"
        )
        return f"(({month_key_sql}) * {MAX_BUCKETS}L + {self.bucket(n_buckets)})"


_PRICE_REQUIRED_COLUMNS = ("date", "ticker", "adj_close")
_MATRIX_SCHEMA = "universe_id long, price_date date, window_days int, ticker_a string, ticker_b string, correlation double"

PRICES = Table(
    "raw",
    "prices",
    SCHEMAS["prices"],
    required=_PRICE_REQUIRED_COLUMNS,
    day="date",
    keeps_unchanged=True,
)
# The same table with metadata columns for incremental updates: the message that set each close, if any.
MERGED_PRICES = replace(
    PRICES, schema=f"{PRICES.schema}, message_id long, sent_at timestamp_ntz"
)
MEMBERS = Table("raw", "universe_members", SCHEMAS["universe_members"])
FILE_PRICES = Table(
    "raw",
    "file_prices",
    f"{SCHEMAS['prices']}, file_id long",
    required=_PRICE_REQUIRED_COLUMNS,
)

# One row per ticker with a valid price: its latest name and asset class, and the date range of its history.
TICKERS = Table(
    "marts",
    "dim_tickers",
    "ticker string, name string, asset_class string, first_date date, last_date date",
    follows=(PRICES,),
)
# The pairs in each universe. A pair's correlations are stored in the shard (`shelf`) of its first `tile`.
PAIRS = Table(
    "marts",
    "dim_pairs",
    "universe_id long, ticker_a string, ticker_b string, tile long, shelf int",
)
N_PAIR_BUCKETS = MAX_BUCKETS // 2

CORRELATIONS = Table(
    "marts",
    "fct_rolling_correlations",
    "corr_key string, price_date date, ticker_a string, ticker_b string, window_days int, correlation double",
    follows=(PRICES,),
    day="price_date",
    order=("ticker_b", "ticker_a"),
    generated=("corr_key",),
    generate=lambda df: with_corr_key(
        df, *(name for name in (*ROUTING_COLUMNS, "part") if name in df.columns)
    ),
)
# The same table with the routing columns that a build adds: each pair's `shelf`, and its universe if it has only one.
# Each `shelf` maps to two buckets. The second holds the pairs shared by multiple universes.
ROUTED_CORRELATIONS = replace(
    CORRELATIONS,
    schema=f"{CORRELATIONS.schema}, shelf int, sole_universe long",
    partition="2 * shelf + int(sole_universe IS NULL)",
    follows=(PRICES, PAIRS),
)
# The same table keyed by pair, for maintaining it outside of a build.
REVISED_CORRELATIONS = replace(CORRELATIONS, key="ticker_a, ticker_b")
REGIMES = Table(
    "marts",
    "fct_stress_regimes",
    "universe_id long, price_date date, window_days int, avg_corr double, corr_dispersion double, "
    "min_corr double, max_corr double, n_pairs long, roll_mean double, roll_std double, "
    "corr_zscore double, regime string",
    follows=(PRICES, CORRELATIONS),
    day="price_date",
    order=("window_days", "universe_id"),
)
FLAGS = Table(
    "marts",
    "fct_decoupling_flags",
    "universe_id long, price_date date, window_days int, ticker string, asset_avg_corr double, "
    "baseline_corr double, decoupling_score double, decoupling_zscore double, decoupling_rank long, "
    "decoupling_flag boolean, contagion_flag boolean",
    follows=(PRICES, CORRELATIONS),
    day="price_date",
    order=("window_days", "price_date"),
)
# The flags on the latest date of each universe and window, regardless of age.
LATEST_FLAGS = Table(
    "marts", "fct_decoupling_latest", FLAGS.schema, "window_days", follows=(FLAGS,)
)
LATEST_MATRIX = Table(
    "marts",
    "fct_correlation_matrix_latest",
    _MATRIX_SCHEMA,
    "window_days",
    follows=(PRICES, CORRELATIONS),
)
MONTHLY_MATRIX = Table(
    "marts", "fct_correlation_matrix_monthly", _MATRIX_SCHEMA, "window_days"
)
ASSET_CATALOG = Table(
    "marts",
    "dim_assets",
    "universe_id long, display_order int, ticker string, name string, asset_class string, class_label string, "
    "label string",
    keeps_unchanged=True,
)

MISSING_TICKERS = Table(
    "audit",
    "missing_tickers",
    "ticker string, name string, asset_class string, n_quotes long, reason string",
)
LOAD_AUDIT = Table(
    "audit",
    "load_audit",
    "n_rows long, first_date date, last_date date, n_tickers long",
)
RUN_LOG = Table(
    "audit",
    "run_log",
    f"run_date date, status string, exit_code int, {LOAD_AUDIT.schema}, n_missing long, n_failed_checks long",
)
CLOSE_VERSIONS = Table(
    "audit",
    "close_versions",
    "ticker string, date date, version int, adj_close double, message_id long, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz",
    "year(date)",
)
REJECTED_LINES = Table(
    "audit",
    "rejected_lines",
    "file_id long, line_number int, ticker string, reason string, line string",
)
REJECTED_MESSAGES = Table(
    "audit",
    "rejected_messages",
    f"{SCHEMAS['quote_feed']}, reason string",
    "coalesce(100 * year(sent_at) + month(sent_at), 0)",
)
OUT_OF_BOUNDS = Table(
    "audit", "correlations_out_of_bounds", "corr_key string, correlation double"
)
QUALITY_REPORT = Table(
    "audit",
    "quality_report",
    "table_name string, column_name string, check_name string, n_rows long, n_failures long, passed boolean",
)

LIVE_CLOSES = Table(
    "live",
    "closes",
    "ticker string, date date, adj_close double, volume long, message_id long, sent_at timestamp_ntz, origin string, "
    "revision int",
    required=_PRICE_REQUIRED_COLUMNS,
    key="ticker",
    day="date",
)
# Each ticker's first and last close dates, which let a micro-batch decide whether it can skip older monthly partitions.
LIVE_EXTENTS = Table(
    "live",
    "extents",
    "ticker string, first_date date, last_date date",
    follows=(LIVE_CLOSES,),
    key="ticker",
)
# The anchor ticker's trading dates, stored separately to avoid scanning the closes.
LIVE_CALENDAR = Table("live", "calendar", "price_date date", follows=(LIVE_CLOSES,))
LIVE_DOWNLOADS = Table(
    "live", "downloads", "ticker string, fetched_at timestamp_ntz", key="ticker"
)
# A download restates its ticker's full history, so this table is not partitioned by month.
LIVE_PRICES = Table(
    "live",
    "prices",
    f"{SCHEMAS['prices']}, fetched_at timestamp_ntz",
    required=_PRICE_REQUIRED_COLUMNS,
    key="ticker",
)
LIVE_RETURNS = Table(
    "live",
    "returns",
    "ticker string, price_date date, adj_close double, log_return double",
    key="ticker",
    day="price_date",
)
LIVE_GAUGE = Table(
    "live",
    "gauge",
    "universe_id long, price_date date, window_days int, avg_corr double",
    key="universe_id",
    day="price_date",
)
LIVE_MEMBER_TOTALS = Table(
    "live",
    "member_totals",
    "universe_id long, price_date date, window_days int, ticker string, total_corr double, n_known long",
    key="universe_id",
    day="price_date",
)
LIVE_MATRIX = Table("live", "correlation_matrix", _MATRIX_SCHEMA, key="universe_id")
LIVE_ALERTS = Table(
    "live",
    "regime_alerts",
    "universe_id long, window_days int, price_date date, alert string, previous_regime string, regime string, "
    "corr_zscore double",
    day="price_date",
)
LIVE_LEADERBOARD = Table(
    "live",
    "decoupling_leaderboard",
    "universe_id long, price_date date, decoupling_rank long, ticker string, asset_avg_corr double, "
    "baseline_corr double, decoupling_score double, decoupling_zscore double, decoupling_flag boolean, "
    "contagion_flag boolean",
    key="universe_id",
)
SEEN_MESSAGES = Table(
    "live",
    "seen_messages",
    "message_id long, ticker string, hour_start timestamp_ntz, is_unusable boolean, is_late boolean",
    "unix_date(date(hour_start))",
)
FEED_HEALTH = Table(
    "live",
    "feed_health",
    "hour_start timestamp_ntz, n_messages long, n_unusable long, n_late long, n_tickers long",
    "100 * year(hour_start) + month(hour_start)",
)

MARTS = (CORRELATIONS, REGIMES, FLAGS, LATEST_MATRIX)
# The tables that make up a build. They are served atomically, so readers never see a mix of two builds.
BUILD_TABLES = (
    PRICES,
    MISSING_TICKERS,
    LOAD_AUDIT,
    MEMBERS,
    TICKERS,
    PAIRS,
    *MARTS,
    LATEST_FLAGS,
    QUALITY_REPORT,
)
# The tables exposed in the SQL catalog.
PUBLISHED_TABLES = (
    *BUILD_TABLES,
    FILE_PRICES,
    MONTHLY_MATRIX,
    ASSET_CATALOG,
    RUN_LOG,
    CLOSE_VERSIONS,
    REJECTED_LINES,
    REJECTED_MESSAGES,
    OUT_OF_BOUNDS,
)
