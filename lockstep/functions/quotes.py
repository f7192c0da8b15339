"""Parsing and validation of dates, closing prices and volumes from data providers."""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
PLAIN_DECIMAL_PATTERN = r"^([+-]?\d+)(\.\d*)?\z"
BIGINT_LIMIT = 2.0**63


def is_usable_close(close: Column) -> Column:
    """Check that a close is positive and finite. Spark orders NaN above infinity, so NaN is also rejected."""
    return (close > 0) & (close < float("inf"))


def local_trade_date(text: Column) -> Column:
    """Parse the yyyy-MM-dd prefix of an exchange-local timestamp string; null if the date is invalid.

    The time and UTC offset are ignored: parsing them would shift midnight in London to the previous day.
    """
    return F.when(
        text.rlike(ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def to_local_trade_date(utc_time_col: str, tz_col: str) -> Column:
    """Convert timezone-naive UTC timestamps to local dates; null unless `tz_col` holds an exact IANA name."""
    is_iana_name = F.expr(f"{tz_col} IN ({_timezone_names_sql()})")
    # Python may list a time zone that the JVM doesn't support, and converting to it would fail the whole job.
    is_supported = F.expr(
        f"try_make_timestamp(2000, 1, 1, 0, 0, 0, {tz_col}) IS NOT NULL"
    )
    return F.when(
        is_iana_name & is_supported,
        F.convert_timezone(F.lit("UTC"), F.col(tz_col), utc_time_col).cast("date"),
    )


@cache
def _timezone_names_sql() -> str:
    return ", ".join(f"'{name}'" for name in sorted(zoneinfo.available_timezones()))


def format_iso_date(day: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return day.cast("string")


def fill_volume(volume: Column) -> Column:
    """Cast a volume to long, truncating toward zero; 0 if it is null, NaN or outside the 64-bit range."""
    return F.when(
        (volume >= -BIGINT_LIMIT) & (volume < BIGINT_LIMIT), volume.cast("long")
    ).otherwise(0)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null for anything else, such as padded strings or 'NaN'."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_volume(text: Column) -> Column:
    """Parse a volume string with `fill_volume` semantics. Plain decimals bypass double to avoid precision loss."""
    integer_part = F.regexp_extract(text, PLAIN_DECIMAL_PATTERN, 1)
    exact_volume = F.zeroifnull(integer_part.try_cast("long"))
    return F.when(integer_part != "", exact_volume).otherwise(
        fill_volume(parse_number(text))
    )
