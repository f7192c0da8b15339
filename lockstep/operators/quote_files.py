"""Parse downloaded CSV quote files. Lines are validated independently, so a malformed line does not affect others."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.quotes import local_trade_date, parse_number, parse_volume
from lockstep.operators.ingest import attach_asset_meta

# The fields of a line, in order. They are separated by commas and never quoted.
CSV_FIELDS = ("Date", "Open", "High", "Low", "Close", "Volume")


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse lines into typed fields, skipping blanks and headers. Invalid lines keep their text and get a `reason`."""
    lines = (
        files.select(
            "*", F.posexplode(F.split("body", r"\r?\n")).alias("position", "line")
        )
        .filter("line != '' AND NOT startswith(line, 'Date,')")
        .withColumn("fields", F.split("line", ","))
    )
    fields = {
        name: F.get("fields", position) for position, name in enumerate(CSV_FIELDS)
    }
    parsed = lines.withColumns(
        {
            "line_number": F.col("position") + 1,
            "date": local_trade_date(fields["Date"]),
            "adj_close": parse_number(fields["Close"]),
            "volume": parse_volume(fields["Volume"]),
        }
    )
    rejection_reason = (
        F.when(F.size("fields") != len(CSV_FIELDS), "field_count")
        .when(F.isnull("date"), "bad_date")
        .when(F.isnull("adj_close"), "bad_close")
    )
    validated = parsed.withColumn("reason", rejection_reason).drop(
        "body", "position", "fields"
    )
    return validated.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their source location and first validation error."""
    return lines.filter("reason IS NOT NULL").select(
        "file_id", "line_number", "ticker", "reason", "line"
    )


def extract_prices(lines: DataFrame, assets: DataFrame) -> DataFrame:
    """Deduplicate to one price per configured ticker and date, keeping the last valid line of the latest file."""
    latest_record = F.max(
        F.struct("landed_at", "file_id", "line_number", "adj_close", "volume")
    ).alias("newest")
    bars = lines.filter("reason IS NULL").groupBy("date", "ticker").agg(latest_record)
    return attach_asset_meta(bars, assets).select(
        "date",
        "ticker",
        "name",
        "asset_class",
        "newest.adj_close",
        "newest.volume",
        "newest.file_id",
    )
