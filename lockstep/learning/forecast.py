"""Forecast the probability that a universe is in the STRESS regime within the next few trading days."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.operators.regimes import GAUGE_KEYS
from lockstep.operators.series import window_by_date
from lockstep.sources.scratch import materialize

# Z-scores are clipped to this magnitude so that outliers cannot dominate the fit.
MAX_LEVEL = 4.0


def _build_features() -> dict[str, Column]:
    """Build point-in-time features for the gauge: level, stress flag, momentum and rolling volatility."""
    window = window_by_date(*GAUGE_KEYS)
    level = F.col("level")
    return {
        "level": level,
        "is_stressed": F.expr("double(regime = 'STRESS')"),
        "day_change": level - F.coalesce(F.lag(level, 1).over(window), level),
        "week_change": level - F.coalesce(F.lag(level, 5).over(window), level),
        "restlessness": F.stddev_pop(level).over(window.rowsBetween(-9, 0)),
    }


def build_forecast_examples(regimes: DataFrame, horizon: int = 5) -> DataFrame:
    """Build features, the `stress_ahead` label and its `known_on` date for scored days with `horizon` later rows."""
    window = window_by_date(*GAUGE_KEYS)
    clipped_zscore = F.expr(f"sign(corr_zscore) * least(abs(corr_zscore), {MAX_LEVEL})")
    return (
        regimes.withColumn("level", clipped_zscore)
        .select(
            "universe_id",
            "price_date",
            F.max(F.col("regime") == "STRESS")
            .over(window.rowsBetween(1, horizon))
            .alias("stress_ahead"),
            F.lead("price_date", horizon).over(window).alias("known_on"),
            *(feature.alias(name) for name, feature in _build_features().items()),
        )
        .filter("level IS NOT NULL AND known_on IS NOT NULL")
    )


def _fit_stress_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability expression; the base rate for one class, 0.5 if empty."""
    n_examples, n_positive = train_df.selectExpr(
        "count(*)", "count_if(stress_ahead)"
    ).first()
    if n_positive in (0, n_examples):
        return F.lit(n_positive / n_examples if n_examples else 0.5)
    feature_cols = list(_build_features())
    assembled_df = train_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.expr("double(stress_ahead) AS label"),
    )
    # With so few features, iteratively reweighted least squares (IRLS) converges in a few passes.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(
        assembled_df
    )
    # Round off the noise from nondeterministic summation order across tasks, so results are exactly reproducible.
    terms = (
        round(float(weight), 4) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, 4)))))


def predict_stress_probability(
    regimes: DataFrame, train_until: date, horizon: int = 5
) -> DataFrame:
    """Train on outcomes known by `train_until` and predict the `probability` of upcoming stress for later dates."""
    examples = materialize(build_forecast_examples(regimes, horizon))
    probability = _fit_stress_model(
        examples.filter(F.col("known_on") <= train_until)
    ).alias("probability")
    return examples.filter(F.col("price_date") > train_until).select(
        "universe_id", "price_date", "stress_ahead", probability
    )
