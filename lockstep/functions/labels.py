"""Column expressions for surrogate keys and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lockstep.config import ASSET_CLASSES
from lockstep.functions.quotes import format_iso_date


def corr_key(
    ticker_a: Column, ticker_b: Column, window_days: Column, day: Column
) -> Column:
    """Build the hex MD5 surrogate key for a correlation; null if any component is null.

    Tickers may contain the hyphen delimiter, so keys can collide. Join on the component columns instead.
    """
    hyphen = F.lit("-")
    parts = (
        ticker_a,
        hyphen,
        ticker_b,
        hyphen,
        window_days.cast("string"),
        hyphen,
        format_iso_date(day),
    )
    return F.md5(F.concat(*parts))


def asset_label(ticker: Column, name: Column) -> Column:
    """Format a label as 'TICKER — name', falling back to the ticker if the name is null."""
    return F.concat(ticker, F.lit(" — "), F.coalesce(name, ticker))


def normalize_asset_class(asset_class: Column) -> Column:
    """Trim and lowercase an asset class; null if the result is not in `ASSET_CLASSES`."""
    normalized = F.lower(F.trim(asset_class))
    return F.when(normalized.isin(*ASSET_CLASSES), normalized)
