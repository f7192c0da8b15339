"""Hidden Markov model (HMM) of calm, normal and stress regimes, fitted independently to each gauge.

Emissions are Gaussian, and a sticky transition prior makes states persistent. Baum-Welch fitting is a
recurrence over days (Rabiner, 1989), which Spark's built-in functions cannot express. Each task receives complete
series, whose length is bounded by the trading calendar, and fits them in vectorized batches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.operators.partitioning import repartition_by_keys
from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.strips import ConvergenceError

STATES = ("CALM", "NORMAL", "STRESS")
# A fit has converged once an iteration changes the mean log-likelihood per day by less than this.
TOLERANCE = 1e-7
SERIES_BATCH_SIZE = 256

# Transition pseudocounts, in the order of STATES.
_TRANSITION_PRIOR = np.array([[20, 0.5, 0.1], [0.5, 20, 0.5], [0.1, 0.5, 20]])
_MAX_ITERATIONS = 20_000
# Variance floor, relative to the variance of the series.
_MIN_VARIANCE = 0.01


def run_forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the smoothed state probabilities, expected transition counts and log-likelihood of each series.

    `likelihood` is days x series x states, `transitions` series x states x states. `mask` is days x series, and
    false on the padding after a series ends, where the likelihood must be the same for all states.
    """
    forward = np.empty_like(likelihood)
    backward = np.ones_like(likelihood)
    predicted = np.ones_like(likelihood[0])
    evidence = np.empty_like(likelihood[..., :1])
    for day, day_likelihood in enumerate(likelihood):
        joint = predicted * day_likelihood
        evidence[day] = joint.sum(axis=1, keepdims=True)
        forward[day] = joint / evidence[day]
        predicted = np.einsum("si,sij->sj", forward[day], transitions)
    for day in range(len(likelihood) - 2, -1, -1):
        joint = np.einsum(
            "sij,sj->si", transitions, likelihood[day + 1] * backward[day + 1]
        )
        backward[day] = joint / joint.sum(axis=1, keepdims=True)

    future_likelihood = (likelihood * backward)[1:]
    weight = mask[1:] / np.einsum(
        "dsi,sij,dsj->ds", forward[:-1], transitions, future_likelihood
    )
    counts = transitions * np.einsum(
        "dsi,dsj->sij", forward[:-1] * weight[..., None], future_likelihood
    )
    smoothed = forward * backward
    return (
        smoothed / smoothed.sum(axis=2, keepdims=True),
        counts,
        np.log(evidence).sum(axis=(0, 2)),
    )


def fit_hmm(series: list[np.ndarray], tolerance: float = TOLERANCE) -> list[np.ndarray]:
    """Fit an HMM to each series and return its days x states posteriors, with states sorted by mean.

    Convergence is checked per series, so results don't depend on the other series in the batch.
    """
    lengths = np.array([len(gauge) for gauge in series])
    values = np.zeros((lengths.max(), len(series), 1))
    for i, gauge in enumerate(series):
        values[: len(gauge), i, 0] = (gauge - gauge.mean()) / max(gauge.std(), 1e-9)

    means, variances = np.tile([-1.0, 0.0, 1.0], (len(series), 1)), np.full(
        (len(series), len(STATES)), 0.25
    )
    counts = np.zeros((len(series), len(STATES), len(STATES)))
    results, active, loglik = {}, np.arange(len(series)), np.full(len(series), -np.inf)
    for _ in range(_MAX_ITERATIONS):
        mask = np.arange(len(values))[:, None] < lengths[active]
        transitions = (counts + _TRANSITION_PRIOR) / (counts + _TRANSITION_PRIOR).sum(
            axis=2, keepdims=True
        )
        emission_nll = (
            ((values - means) ** 2 / variances + np.log(variances))
            / 2
            * mask[..., None]
        )
        min_nll = emission_nll.min(axis=2, keepdims=True)
        posteriors, counts, log_evidence = run_forward_backward(
            np.exp(min_nll - emission_nll), transitions, mask
        )
        prev_loglik, loglik = (
            loglik,
            (log_evidence - min_nll.sum(axis=(0, 2))) / lengths[active],
        )
        unconverged = np.abs(loglik - prev_loglik) > tolerance
        for i in np.flatnonzero(~unconverged):
            results[active[i]] = posteriors[
                : lengths[active[i]], i, np.argsort(means[i])
            ]
        if not unconverged.any():
            return [results[i] for i in range(len(series))]

        # The previous estimate acts as one pseudo-observation, so a state with no observations keeps its parameters.
        weights = posteriors * mask[..., None]
        n_days = weights.sum(axis=0) + 1
        means = ((weights * values).sum(axis=0) + means) / n_days
        variances = (
            ((weights * (values - means) ** 2).sum(axis=0) + variances) / n_days
        ).clip(_MIN_VARIANCE)
        active, means, variances, counts, loglik = (
            arr[unconverged] for arr in (active, means, variances, counts, loglik)
        )
        values = values[: lengths[active].max(), unconverged]
    raise ConvergenceError(
        f"{len(active)} fits are not within {tolerance} after {_MAX_ITERATIONS} steps"
    )


def infer_hmm_regimes(gauge: DataFrame) -> DataFrame:
    """Return the state probabilities and most likely `state` for each day with a non-null gauge value.

    The probabilities are smoothed over the whole series, including later days. This look-ahead bias makes them
    suitable for historical analysis only, not as a trading signal.
    """
    probability_cols = [f"p_{state.lower()}" for state in STATES]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_BATCH_SIZE):
                chunk = batch.slice(start, SERIES_BATCH_SIZE)
                posteriors = fit_hmm(
                    [series.values.to_numpy() for series in chunk["avg_corr"]]
                )
                for state, name in enumerate(probability_cols):
                    chunk = chunk.append_column(
                        name,
                        pa.array([posterior[:, state] for posterior in posteriors]),
                    )
                yield chunk

    series_df = (
        repartition_by_keys(gauge.filter("avg_corr IS NOT NULL"), *GAUGE_KEYS)
        .groupBy(*GAUGE_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(price_date, avg_corr))) AS days"))
        .select(*GAUGE_KEYS, "days.price_date", "days.avg_corr")
    )
    schema = series_df.withColumns(
        dict.fromkeys(probability_cols, F.col("avg_corr"))
    ).schema
    # Batch series of similar length together to minimize padding.
    fitted_df = series_df.sortWithinPartitions(F.size("avg_corr")).mapInArrow(
        fit_partition, schema
    )
    daily_df = fitted_df.select(
        *GAUGE_KEYS, F.inline(F.arrays_zip("price_date", "avg_corr", *probability_cols))
    )
    argmax_pos = F.array_position(
        F.array(*probability_cols), F.greatest(*probability_cols)
    ).cast("int")
    return daily_df.withColumn("state", F.element_at(F.lit(list(STATES)), argmax_pos))
