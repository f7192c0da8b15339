"""Test column functions against known expected values. The malformed strings are synthetic."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from lockstep.functions import labels, quotes, signals
from tests.samples import make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` cases with the given input types."""

    def assert_cases(column_fn, input_types: list[str], cases: list[tuple]) -> None:
        df = make_df(
            spark,
            [case[:-1] for case in cases],
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types)),
        )
        results = df.select(column_fn(*map(F.col, df.columns))).collect()
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_cases


def test_local_trade_date_ignores_time_and_utc_offset(check):
    valid = [
        "2024-06-03 00:00:00+01:00",
        "2024-06-03T23:59:59-11:00",
        "2024-06-03",
        "2024-06-03junk",
    ]
    invalid = [None, "", "2024-6-3", "2023-02-29", " 2024-06-03", "0000-01-01", "2024"]
    cases = [(text, date(2024, 6, 3)) for text in valid] + [
        (text, None) for text in invalid
    ]
    check(quotes.local_trade_date, ["string"], cases)


def test_to_local_trade_date_handles_dst_and_requires_exact_timezone_id(check):
    summer = datetime(2025, 7, 1, 23, 30)
    winter = datetime(2025, 1, 1, 23, 30)
    cases = [
        (summer, "Europe/London", date(2025, 7, 2)),
        (winter, "Europe/London", date(2025, 1, 1)),
    ]
    cases += [(summer, "UTC", date(2025, 7, 1)), (None, "UTC", None)]
    cases += [
        (summer, zone, None)
        for zone in (None, "", "utc", "+01:00", "PST", "UTC ", "Mars/Base")
    ]
    check(
        lambda *_: quotes.to_local_trade_date("c0", "c1"),
        ["timestamp_ntz", "string"],
        cases,
    )


def test_volumes_are_truncated_or_default_to_zero(check):
    cases = [
        (None, 0),
        (nan, 0),
        (inf, 0),
        (2.0**63, 0),
        (-(2.0**63), -(2**63)),
        (1.9, 1),
        (-1.9, -1),
    ]
    check(quotes.fill_volume, ["double"], cases)
    string_cases = [
        ("9007199254740993", 2**53 + 1),
        ("-7.9", -7),
        ("1.5e3", 1500),
        ("1e30", 0),
        ("", 0),
        (" 1", 0),
    ]
    check(quotes.parse_volume, ["string"], string_cases)


def test_only_finite_positive_closes_are_usable(check):
    check(
        quotes.is_usable_close,
        ["double"],
        [(1e-300, True), (0.0, False), (-1.0, False), (inf, False), (nan, False)],
    )


def test_corr_key_is_null_if_any_input_is_null(check):
    cases = [
        ("SPY", "TLT", 90, date(2020, 3, 10), "b2956b2aa01befd23d3ceaf5272c109b"),
        (None, "TLT", 90, date(2020, 3, 10), None),
    ]
    check(labels.corr_key, ["string", "string", "int", "date"], cases)


def test_asset_label_falls_back_to_ticker_only_for_null_name(check):
    cases = [("A", "Gold", "A — Gold"), ("A", None, "A — A"), ("A", "", "A — ")]
    check(labels.asset_label, ["string", "string"], cases)


def test_thresholds_are_inclusive(check):
    check(
        signals.regime_label,
        ["double"],
        [(1.0, "STRESS"), (0.999, "NORMAL"), (-1.0, "CALM"), (None, "WARMUP")],
    )
    buckets = [
        (-1.5, "decoupling"),
        (1.5, "contagion"),
        (1.499, "neutral"),
        (None, "neutral"),
    ]
    check(signals.signal_bucket, ["double"], buckets)
    flags = [(-1.5, [True, False]), (1.5, [False, True]), (None, [False, False])]
    check(lambda z: F.array(*signals.signal_flags(z)), ["double"], flags)


def test_stress_zscore_requires_min_observations_and_nonzero_stddev(check):
    cases = [
        (3.0, 1.0, 0.5, 60, 4.0),
        (3.0, 1.0, 0.5, 59, None),
        (3.0, 1.0, 0.0, 60, None),
        (None, 1.0, 1.0, 60, None),
    ]
    check(signals.stress_zscore, ["double", "double", "double", "long"], cases)


def test_constant_series_has_null_correlation_despite_rounding_error(check):
    def compute_moments(x, y):
        product_sums = (
            sum(a * b for a, b in zip(left, right))
            for left, right in [(x, x), (y, y), (x, y)]
        )
        return len(x), sum(x), sum(y), *product_sums

    cases = [
        (*compute_moments([1, 2, 3], [6, 4, 2]), -1.0),
        (*compute_moments([0.1] * 30, range(30)), None),
    ]
    check(signals.pearson_from_moments, ["long", *["double"] * 5], cases)
