"""Shared job settings and domain constants."""

from dataclasses import asdict, dataclass, replace
from datetime import date

# The asset classes that the raw price table accepts.
ASSET_CLASSES = ("equity", "bond", "commodity", "crypto", "fx")

# The regime labels derived from the stress gauge.
REGIME_LABELS = ("STRESS", "NORMAL", "CALM", "WARMUP")

_OPERATIONAL_SETTINGS = (
    "source_format",
    "warehouse",
    "from_marts",
    "inbox",
    "poll_seconds",
    "batch_bytes",
    "replay_batches",
)
_SELECTION_SETTINGS = (
    "pair",
    "universe",
    "table",
    "commit",
    "run_dates",
    "report_window",
    "train_until",
)
_LOAD_AND_CHECK_SETTINGS = ("as_of", "years", "bounds_tolerance")


@dataclass(frozen=True)
class Settings:
    """Computation and storage settings for a job.

    Attributes:
        anchor: Broad-market ticker whose price dates define the trading calendar.
        pair: The two tickers whose correlation history is charted.
        universe: Universe to filter reports to. Defaults to all universes.
        table: Table returned by read_table, as layer.name.
        as_of: Last date to load, inclusive.
        run_dates: Dates for which scheduled_refreshes runs, in order.
        years: Years of history to load.
        windows: Correlation window lengths, in rows.
        report_window: Window length used by single-window reports.
        stress_lookback: Number of rows in the stress gauge's lookback window, including the current row.
        stress_min_rows: Minimum number of rows before a gauge leaves WARMUP.
        stress_threshold: Inclusive z-score threshold for STRESS; negated for CALM.
        baseline_lookback: Number of rows in an asset's baseline window, excluding the current row.
        signal_threshold: Inclusive z-score threshold for a contagion signal; negated for decoupling.
        bounds_tolerance: How far outside [-1, 1] a correlation may lie and still pass the bounds check.
        train_until: Training cutoff for the stress forecast. Only outcomes known by this date are used.
        source_format: File format of the source tables.
        warehouse: Directory of persisted tables. Defaults to a new scratch directory.
        from_marts: Whether reports read the warehouse's marts instead of deriving them from prices.
        commit: Commit number at which reports read the marts (time travel). Defaults to the latest.
        inbox: Landing directory that a stream watches. If unset, the source table is replayed.
        poll_seconds: Polling interval for the inbox. If unset, the stream stops once it has caught up.
        batch_bytes: Approximate maximum number of bytes read per micro-batch.
        replay_batches: Number of batches that a replayed table is split into.
    """

    anchor: str = "MKT00"
    pair: tuple[str, str] = ("MKT00", "BND00")
    universe: int | None = None
    table: str = "raw.prices"
    as_of: date = date(2025, 12, 31)
    run_dates: tuple[date, ...] = (
        date(2025, 10, 31),
        date(2025, 12, 30),
        date(2025, 12, 31),
        date(2026, 1, 2),
    )
    years: int = 10
    windows: tuple[int, ...] = (30, 90)
    report_window: int = 90
    stress_lookback: int = 252
    stress_min_rows: int = 60
    stress_threshold: float = 1.0
    baseline_lookback: int = 60
    signal_threshold: float = 1.5
    bounds_tolerance: float = 0.0001
    train_until: date = date(2025, 3, 31)
    source_format: str = "parquet"
    warehouse: str | None = None
    from_marts: bool = False
    commit: int | None = None
    inbox: str | None = None
    poll_seconds: int | None = None
    batch_bytes: int = 64 * 2**30
    replay_batches: int = 3

    def __post_init__(self) -> None:
        if (
            not self.windows
            or min(self.windows) < 2
            or len(set(self.windows)) < len(self.windows)
        ):
            raise ValueError(
                f"windows must be different lengths of at least 2, not {self.windows}"
            )
        if len(self.pair) != 2:
            raise ValueError(f"a pair is two tickers, not {self.pair}")
        if min(self.stress_lookback, self.baseline_lookback, self.replay_batches) < 1:
            raise ValueError("lookbacks and replay_batches must be at least 1")
        if (self.from_marts or self.inbox) and not self.warehouse:
            raise ValueError("from_marts and inbox need a warehouse")
        if self.commit is not None and not self.from_marts:
            raise ValueError("commit needs from_marts")
        if self.poll_seconds and not self.inbox:
            raise ValueError("poll_seconds needs an inbox")

    def rules(self) -> dict:
        """Return the settings that determine table contents, excluding operational and selection settings."""
        return {
            name: value
            for name, value in asdict(self).items()
            if name not in _OPERATIONAL_SETTINGS + _SELECTION_SETTINGS
        }

    def model_rules(self) -> dict:
        """Return the settings that determine how the marts are derived from raw prices."""
        rules = self.rules() | {"windows": sorted(self.windows)}
        return {
            name: value
            for name, value in rules.items()
            if name not in _LOAD_AND_CHECK_SETTINGS
        }

    def with_window(self, window_days: int | None = None) -> "Settings":
        """Return a copy with a single correlation window, defaulting to `report_window`."""
        return replace(self, windows=(window_days or self.report_window,))


DEFAULTS = Settings()
