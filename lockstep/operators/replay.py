"""Point-in-time replay: compute, in one pass, what each daily run would have reported from the quotes available then.

Runs are numbered from 0, followed by an extra final run that sees the complete feed. A run's history matches the final
history up to its first missing or later-corrected close, so histories are not copied per run. Instead, a revised
return stores its value for every run, and each pair is recomputed, in its own lane, only from its universe's first
difference onward. All runs are computed at once; see `run_arrays`.

Most runs only append new days to the previous run's data, which changes no earlier return or correlation. These runs
form an append-only segment, and only its last run is computed. The others reuse its values for the days they cover.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.config import Settings
from lockstep.functions.signals import regime_label, stress_zscore
from lockstep.operators.pairs import repartition_by_lane, with_lane
from lockstep.operators.partitioning import salted_join, repartition_by_keys
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.returns import LOG_RETURN_SQL, align_to_calendar, pack_returns
from lockstep.operators.run_arrays import compute_latest_gauge_stats, sum_correlations
from lockstep.operators.series import window_by_date, drop_warmup
from lockstep.sources.scratch import materialize

# The daily run starts after the close in New York.
RUN_ZONE, RUN_TIME = "America/New_York", time(18)

_MAX_DATE_SQL = f"DATE '{date.max}'"


def run_dates(feed: DataFrame) -> list[date]:
    """Return the sorted local weekdays on which any message was sent. The result size is bounded by the calendar."""
    days = feed.selectExpr(
        f"date(convert_timezone('UTC', '{RUN_ZONE}', sent_at)) AS day"
    ).filter("weekday(day) < 5")
    return sorted(days.agg(F.collect_set("day")).first()[0])


def compute_returns_by_run(
    versions: DataFrame, dates: Sequence[date], anchor: str
) -> DataFrame:
    """Compute `log_return` from versioned closes as an array with one value per run, null where unavailable.

    Each run has its own calendar. Returns before a ticker's first revised close store a single value for all runs.
    """
    cutoffs = (
        datetime.combine(day, RUN_TIME, ZoneInfo(RUN_ZONE)).astimezone(UTC)
        for day in dates
    )
    cutoffs_sql = ", ".join(
        f"TIMESTAMP_NTZ '{cutoff.replace(tzinfo=None)}'" for cutoff in cutoffs
    )
    final_run = len(dates)

    def build_first_visible_run_sql(timestamp_col: str, default: int) -> str:
        earlier_cutoffs_sql = f"filter(array({cutoffs_sql})::array<timestamp_ntz>, cut_off -> cut_off < {timestamp_col})"
        return f"IF({timestamp_col} IS NULL, {default}, size({earlier_cutoffs_sql}))"

    closes = versions.selectExpr(
        "ticker",
        "date AS price_date",
        "adj_close",
        f"{build_first_visible_run_sql('valid_from', 0)} AS first_run",
        f"{build_first_visible_run_sql('valid_to', final_run + 1)} - 1 AS last_run",
    )
    calendar = (
        closes.filter(F.col("ticker") == anchor)
        .groupBy("price_date")
        .agg(F.min("first_run").alias("opened"))
    )
    aligned = align_to_calendar(closes, calendar).withColumn(
        "first_run", F.greatest("first_run", "opened")
    )
    is_revised = F.expr(f"first_run > 0 OR last_run < {final_run}")
    # The last unrevised close also gets a `revised_from`, since the first revised return depends on it.
    through_next_row = window_by_date("ticker").rowsBetween(
        Window.unboundedPreceding, 1
    )
    window_cols = {
        "revised_from": F.min(F.when(is_revised, F.col("price_date"))).over(
            through_next_row
        ),
        "previous": F.lag("adj_close").over(window_by_date("ticker")),
    }
    annotated = repartition_by_keys(
        aligned.filter("first_run <= last_run"), "ticker"
    ).withColumns(window_cols)
    unrevised = drop_warmup(
        annotated.filter(f"price_date < coalesce(revised_from, {_MAX_DATE_SQL})"),
        "previous",
    )
    revised = _compute_revised_returns(
        annotated.filter("revised_from IS NOT NULL").select(closes.columns), final_run
    )
    return unrevised.selectExpr(
        "ticker", "price_date", f"array({LOG_RETURN_SQL}) AS log_return"
    ).union(revised)


def _compute_revised_returns(closes: DataFrame, final_run: int) -> DataFrame:
    """Compute per-run returns from closes that are each valid from `first_run` through `last_run`.

    A ticker's append-only segment (`spell`) ends before a run that corrects one of its closes or backfills a gap.
    """
    ticker_window = Window.partitionBy("ticker")
    segment_ends = F.expr(
        f"collect_set(IF(first_run > reached_by, first_run - 1, {final_run}))"
    ).over(ticker_window)
    lagged = (
        closes.withColumn(
            "reached_by",
            F.min("first_run").over(ticker_window.orderBy(F.desc("price_date"))),
        )
        .withColumn("ends", F.sort_array(segment_ends))
        .selectExpr("*", "posexplode(ends) AS (spell, run)")
        .filter("run BETWEEN first_run AND last_run")
        .withColumn(
            "n_runs", F.expr("run - greatest(first_run - 1, get(ends, spell - 1))")
        )
        .withColumn(
            "previous", F.lag("adj_close").over(window_by_date("ticker", "spell"))
        )
    )
    returns = drop_warmup(lagged, "previous").withColumn(
        "log_return", F.expr(f"array_repeat({LOG_RETURN_SQL}, n_runs)")
    )
    packed = pack_returns(returns, "spell", "price_date").withColumn(
        "known", F.flatten(F.array_compact("returns"))
    )
    # Once a run has a day's return, all later runs have one too, so only the start of the array needs padding.
    padded_sql = f"array_repeat(NULL, {final_run + 1} - size(known)) || known"
    return packed.selectExpr("ticker", "price_date", f"{padded_sql} AS log_return")


def get_final_returns(run_returns: DataFrame) -> DataFrame:
    """Select the final returns, based on the complete feed."""
    return run_returns.withColumn("log_return", F.element_at("log_return", -1))


def find_first_diff_dates(
    run_returns: DataFrame, members: DataFrame, n_runs: int
) -> DataFrame:
    """Build each universe's `differs_from` array: the first date each run's returns differ from the final returns."""
    exploded = run_returns.selectExpr("*", "posexplode(log_return) AS (run, known)")
    diffs = exploded.filter("known IS DISTINCT FROM element_at(log_return, -1)")
    ticker_diff_dates = diffs.groupBy("ticker", "run").agg(
        F.min("price_date").alias("since")
    )
    diff_dates_sql = f"transform(array_repeat(0, {n_runs}), (blank, run) -> coalesce(firsts[run], {_MAX_DATE_SQL}))"
    return (
        salted_join(
            members.select("universe_id", "ticker"),
            ticker_diff_dates,
            ["ticker"],
            "universe_id",
            how="left",
        )
        .groupBy("universe_id", F.expr("coalesce(run, -1) AS run"))
        .agg(F.min("since").alias("since"))
        .groupBy("universe_id")
        .agg(F.expr("map_from_entries(collect_list((run, since))) AS firsts"))
        .selectExpr("universe_id", f"{diff_dates_sql} AS differs_from")
    )


def _get_earliest_diff_date(diff_dates: DataFrame) -> DataFrame:
    """Return each universe's `n_runs` and the earliest date (`since`) on which any run differs from the final run."""
    return diff_dates.selectExpr(
        "universe_id",
        "array_min(differs_from) AS since",
        "size(differs_from) AS n_runs",
    )


def _pack_return_histories(run_returns: DataFrame) -> DataFrame:
    """Pack each ticker's history into a `days` array and a flattened `returns` array. Revised days come last."""
    entries = F.expr(
        "sort_array(collect_list(struct(unix_date(price_date) AS day, log_return))) AS entries"
    )
    packed = repartition_by_keys(run_returns, "ticker").groupBy("ticker").agg(entries)
    return packed.selectExpr(
        "ticker", "entries.day AS days", "flatten(entries.log_return) AS returns"
    )


def compute_revised_partial_sums(
    run_returns: DataFrame,
    pairs: DataFrame,
    diff_dates: DataFrame,
    windows: Sequence[int],
) -> DataFrame:
    """Compute per-lane partial `sums` of each universe's gauges for all runs, on the `days` from its first difference.

    A ticker's history is shuffled once to each lane that needs it. Pairs are never exploded by day or by run.
    """
    group_keys = ["universe_id", "lane", "since", "n_runs"]
    adjacency = materialize(
        with_lane(
            pairs.join(
                _get_earliest_diff_date(diff_dates).filter(f"since < {_MAX_DATE_SQL}"),
                "universe_id",
            )
        )
        .selectExpr(
            *group_keys,
            "stack(2, ticker_a, ticker_b, ticker_b, NULL) AS (ticker, partner)",
        )
        .groupBy(*group_keys, "ticker")
        .agg(F.collect_list("partner").alias("partners"))
    )
    histories = (
        adjacency.select("lane", "ticker")
        .distinct()
        .join(_pack_return_histories(run_returns).hint("merge"), "ticker")
    )
    joined = repartition_by_lane(adjacency).join(
        repartition_by_lane(histories).hint("merge"), ["ticker", "lane"]
    )
    schema = "universe_id long, window_days int, days array<int>, sums binary"
    return joined.groupBy("universe_id", "lane").applyInArrow(
        lambda table: sum_correlations(table, windows), schema
    )


def compute_latest_signals(
    final_gauge: DataFrame,
    revised_sums: DataFrame,
    diff_dates: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute each gauge's latest z-score and regime per run, reusing final values before the first difference."""
    lookback = settings.stress_lookback
    unrevised = final_gauge.join(
        _get_earliest_diff_date(diff_dates), "universe_id"
    ).filter("price_date < since")
    unrevised = unrevised.selectExpr(
        *GAUGE_KEYS, "n_runs", "unix_date(price_date) AS day", "avg_corr", "n_pairs"
    )
    cogrouped = (
        repartition_by_keys(unrevised, *GAUGE_KEYS)
        .groupBy(GAUGE_KEYS)
        .cogroup(repartition_by_keys(revised_sums, *GAUGE_KEYS).groupBy(GAUGE_KEYS))
    )
    latest = cogrouped.applyInArrow(
        lambda key, history, partial_sums: compute_latest_gauge_stats(
            key, history, partial_sums, lookback
        ),
        "universe_id long, window_days int, run long, day int, n_pairs long, "
        "avg_corr double, mean double, std double, n long",
    )
    zscore = stress_zscore(
        *map(F.col, ["avg_corr", "mean", "std", "n"]), settings.stress_min_rows
    ).alias("corr_zscore")
    scored = latest.select(
        "run",
        *GAUGE_KEYS,
        F.date_from_unix_date("day").alias("price_date"),
        "n_pairs",
        zscore,
    )
    return scored.withColumn(
        "regime", regime_label(F.col("corr_zscore"), settings.stress_threshold)
    )


def compare_with_final_signals(
    signals: DataFrame, final_signals: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Label signals with their run date, join the same day's final values and flag `revised` regimes."""
    join_keys = [*GAUGE_KEYS, "price_date"]
    final = final_signals.selectExpr(
        *join_keys,
        "n_pairs AS final_n_pairs",
        "corr_zscore AS final_zscore",
        "regime AS final_regime",
    )
    joined = signals.join(final, join_keys, "left").withColumn(
        "revised", F.expr("regime IS DISTINCT FROM final_regime")
    )
    return joined.select(
        F.lit(list(dates)).cast("array<date>")[F.col("run")].alias("run_date"), "*"
    ).drop("run")
