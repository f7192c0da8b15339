"""Asset class prediction from return series."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.labels import normalize_asset_class
from lockstep.sources.scratch import materialize


def _build_features() -> Column:
    """Build the feature array: scaled returns, the log of the scale, and the fraction of zero-return days.

    Scaling by the median nonzero absolute return and applying tanh limits the effect of a single bad close.
    """
    abs_returns_sql = (
        "sort_array(filter(transform(returns, value -> abs(value)), move -> move > 0))"
    )
    features_sql = """
        transform(returns, value -> tanh(value / (2 * moves[size(moves) DIV 2])))
        || array(ln(moves[size(moves) DIV 2]), 1 - size(moves) / size(returns))
    """
    return F.expr(f"transform(array({abs_returns_sql}), moves -> {features_sql})[0]")


def predict_asset_classes(profiles: DataFrame, assets: DataFrame) -> DataFrame:
    """Return `predicted_class` for each ticker in `profiles`, using multinomial logistic regression on returns only.

    Tickers without a `known_class`, plus a deterministic 25% sample of the rest, are `held_out` from training.
    """
    known_classes = assets.select(
        "ticker", normalize_asset_class(F.col("asset_class")).alias("known_class")
    )
    held_out = F.expr("known_class IS NULL OR md5(ticker) < '4' AS held_out")
    examples = materialize(
        profiles.join(known_classes, "ticker", "left").select(
            "ticker", "known_class", held_out, _build_features().alias("values")
        )
    ).withColumn("features", array_to_vector("values"))
    train_df = examples.filter("NOT held_out")
    class_names = sorted(
        name for (name,) in train_df.select("known_class").distinct().collect()
    )
    class_array = F.lit(class_names).cast("array<string>")

    if len(class_names) > 1:
        labelled_df = train_df.withColumn(
            "label", F.array_position(class_array, F.col("known_class")) - 1
        )
        scored_df = (
            LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4)
            .fit(labelled_df)
            .transform(examples)
        )
    else:
        scored_df = examples.withColumn("prediction", F.lit(0))
    predicted_class = F.get(class_array, F.col("prediction").cast("int")).alias(
        "predicted_class"
    )
    return scored_df.select("ticker", "known_class", "held_out", predicted_class)
