"""Small input tables for tests. All tickers, prices and malformed strings are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lockstep.config import DEFAULTS
from lockstep.sources.inputs import SCHEMAS

ANCHOR = DEFAULTS.anchor

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema string."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema string."""
    return spark.createDataFrame(table(rows, schema))


def write_source(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def day(n: int) -> date:
    """Return the date `n` weekdays after Monday, 3 June 2024."""
    return date(2024, 6, 3) + timedelta(weeks=n // 5, days=n % 5)


def timestamp_at(n: int, hour: int = 0) -> datetime:
    """Return the timestamp at the given hour on `day(n)`."""
    return datetime.combine(day(n), time(hour))


def random_closes(
    tickers: Sequence[str], n_days: int, seed: int = 0
) -> dict[str, dict[int, float]]:
    """Generate random-walk closes by ticker and day index, sharing a common factor with time-varying volatility."""
    rng = np.random.default_rng(seed)
    common_factor = rng.normal(0, 0.01, n_days) * (1.2 + np.sin(np.arange(n_days) / 17))
    walks = 100 * np.exp(
        np.cumsum(common_factor + rng.normal(0, 0.01, (len(tickers), n_days)), axis=1)
    )
    return {
        ticker: dict(enumerate(walk.round(4).tolist()))
        for ticker, walk in zip(tickers, walks)
    }


def price_rows(closes: dict[str, dict[int, float]]) -> list[tuple]:
    """Convert closing prices to rows of the raw price table."""
    return [
        (day(n), ticker, ticker, "equity", close, 10)
        for ticker in closes
        for n, close in closes[ticker].items()
    ]


def quote_rows(
    closes: dict[str, dict[int, float]], fetched_at: datetime
) -> list[tuple]:
    """Convert closing prices to quote rows, with one fetch ID per ticker."""
    return [
        (fetch_id, ticker, f"{day(n)} 00:00:00+09:00", close, 10.0, fetched_at)
        for fetch_id, ticker in enumerate(closes)
        for n, close in closes[ticker].items()
    ]


def member_rows(*universes: Sequence[str]) -> list[tuple]:
    """Convert ticker lists to universe membership rows, with universe IDs starting at 0."""
    return [
        (u, position, ticker, "All")
        for u, tickers in enumerate(universes)
        for position, ticker in enumerate(tickers)
    ]


def make_edge_case_inputs() -> dict[str, list[tuple]]:
    """Build rows for all input tables, covering every data quality issue the jobs must handle."""
    tickers = [
        ANCHOR,
        "BND00",
        "A",
        "A-B",
        "B-C",
        "C",
        "é.x",
        "^GAPS",
        "FROZEN",
        "LATE",
        "GONE",
        "SPIKE",
    ]
    closes = random_closes(tickers, 260)
    closes["^GAPS"] = {
        n: close
        for n, close in closes["^GAPS"].items()
        if n % 7 != 3 and not 120 < n < 160
    }
    closes["FROZEN"] |= dict.fromkeys(range(60, 260), 42.0)
    closes["LATE"] = {n: close for n, close in closes["LATE"].items() if n >= 169}
    closes["GONE"] = {n: close for n, close in closes["GONE"].items() if n < 200}
    closes["SPIKE"][20] *= 100
    closes["COPY"] = {n: close * 3 for n, close in closes["A"].items()}
    closes["ONCE"] = {259: 5.0}
    closes[ANCHOR][100] = 0.0

    prices = price_rows(closes)
    prices += prices[:40]
    prices += [
        (day(30), "A", None, " Bond", close, None)
        for close in (nan, inf, -inf, -1.0, 0.0, -0.0, 1.0)
    ]
    prices += [
        (day(31), "A", name, None, closes["A"][31], None)
        for name in (None, "", "z", "é")
    ]
    prices += [(day(4) + timedelta(1), "C", "weekend", "", 9e9, 0)]

    restated = {
        t: {n: close * (0.5 if n < 50 else 1) for n, close in closes[t].items()}
        for t in tickers[:8]
    }
    quotes = quote_rows(closes, timestamp_at(300)) + quote_rows(
        restated, timestamp_at(301)
    )
    date_strings = [
        None,
        "",
        "junk",
        "2025-02-30",
        "2025-1-5",
        "2015-12-30",
        "2015-12-31T23:00",
        "2026-01-01",
    ]
    quotes += [(50, "A", text, 1.0, 1.0, timestamp_at(301)) for text in date_strings]
    quotes += [
        (50, "A", "2025-12-31", close, 2.9, timestamp_at(301))
        for close in (None, nan, -1.0, 0.0)
    ]
    quotes += [
        (50, "C", f"2025-12-0{n}", 7.0, volume, timestamp_at(301))
        for n, volume in enumerate([None, nan, -2.5, 1e19], 1)
    ]
    quotes += [
        (51, "GONE", "2025-01-02", nan, 1.0, timestamp_at(302)),
        (52, "a ", "2025-01-02", 1.0, 1.0, timestamp_at(302)),
    ]

    bars = [
        (t, timestamp_at(n, 5), "America/New_York", 90.0 + (n * i) % 13)
        for i, t in enumerate(tickers)
        for n in (260, 261)
    ]
    bars += [
        (ANCHOR, timestamp_at(99, 16), "Asia/Tokyo", 101.0),
        ("^GAPS", timestamp_at(130), "UTC", 77.0),
        ("NEW", timestamp_at(261), "UTC", 1.0),
    ]
    bars += [
        ("A", timestamp_at(240), "UTC", close)
        for close in (50.0, 60.0, None, nan, inf, 0.0)
    ]
    bars += [
        ("A", timestamp_at(241), zone, 55.0)
        for zone in (None, "", "utc", "+01:00", "PST", "Mars/Base")
    ]
    bars += [
        (None, timestamp_at(241), "UTC", 55.0),
        ("A", None, "UTC", 55.0),
        ("C", timestamp_at(262), "UTC", 88.0),
    ]
    feed = [(n, *bar, 3.7, timestamp_at(262, n // 2)) for n, bar in enumerate(bars)]

    header = "Date,Open,High,Low,Close,Volume"
    format_line = "2025-01-02 00:00:00-05:00,1,1,1,{},{}".format
    invalid_lines = [
        "2025-01-03,1,1,1,2",
        "2025-02-30,1,1,1,2,3",
        format_line("", 1),
        format_line("NaN", 1),
        format_line(" 2", 1),
        format_line("٣", 1),
    ]
    bodies = [
        (
            "A",
            "\r\n".join(
                [
                    header,
                    format_line(1, 2),
                    "",
                    header,
                    format_line("+.5e1", "7.9"),
                    *invalid_lines,
                ]
            ),
        ),
        (
            "C",
            "\n".join(
                [format_line("-3.", "1e30"), invalid_lines[0], invalid_lines[0], ""]
            ),
        ),
        ("C", format_line(4, "lots")),
        ("UNKNOWN", format_line(1, 1)),
        ("A", "<html>Try again later</html>"),
        ("A", ""),
        ("A", None),
    ]

    members = member_rows(
        [*tickers, "COPY", "ONCE", "UNPRICED"],
        ["BND00", ANCHOR, "BND00"],
        ["A", "COPY"],
        ["C"],
        ["FROZEN", "GONE"],
    )
    members += [members[0], (1, 0, "BND00", None), (2, 1, "a", None)]
    asset_classes = ["equity", " BOND ", "fx", None, "art"]
    return {
        "prices": prices,
        "quotes": quotes + quotes[-30:],
        "quote_feed": feed + feed[::3],
        "quote_files": [
            (n, ticker, timestamp_at(300), body)
            for n, (ticker, body) in enumerate(bodies)
        ],
        "assets": [
            (t, [None, "", f'"{t}", plc'][n % 3], asset_classes[n % 5])
            for n, t in enumerate([*tickers, "IDLE"])
        ],
        "universe_members": members,
        "market_events": [
            (1, "closed", day(120), day(170), None),
            (2, "open", day(160), None, None),
            (3, "backwards", day(200), day(190), None),
            (4, None, None, day(200), None),
        ],
    }
