"""Score documents for junk and toxicity using co-training (Blum and Mitchell, 1998).

Each defect type has one classifier per feature view (see `quality_features`). Both are first trained on a bounded
sample of labelled documents. In each round, both score all unlabelled documents, and each is retrained with the other's
high-confidence pseudo-labels. A held-out set is used to calibrate and weight the views, so a view with no signal for a
defect produces no confident predictions of it and does not affect the score. A round is discarded unless it reduces
the held-out loss.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm import quality_features
from lockstep.llm.corpus import deduplicate_by_id, materialize_and_free_shuffle
from lockstep.llm.logistic import (
    Calibration,
    SparseModel,
    calibrate,
    fit_sparse_model,
    sigmoid,
)
from lockstep.llm.tasks import WorkerSingleton, Rows, map_partition_rows
from lockstep.sources.scratch import materialize

DEFECT_TYPES = ("junk", "toxic")
VIEWS = ("content", "metadata")
# Critical value of the G statistic (twice the log-likelihood ratio) at p = 0.0001.
_MIN_LIKELIHOOD_RATIO = 15.1
# Sentinel term added once to every document, so its frequency is the document count.
_ALL_DOCUMENTS_TERM = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. Classifiers are fitted in memory, and these settings limit the training set size."""

    # Maximum number of labelled documents to use, sampled by a hash of their ids.
    max_labelled: int = 30_000
    # Fraction of the labelled sample held out for calibration.
    held_out: float = 0.2
    exchanges: int = 2
    # Approximate maximum number of pseudo-labels that a view contributes per class and round.
    pseudo_labels: int = 1_000
    # Minimum calibrated probability for a prediction to be used as a pseudo-label.
    confidence: float = 0.97


@dataclass(frozen=True)
class DefectModel:
    """The per-view classifiers and calibrations for one defect type, with their ensemble and its held-out loss."""

    classifiers: dict[str, SparseModel]
    calibrations: dict[str, Calibration]
    combination: Calibration
    loss: float

    def chances(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        """Return the defect probabilities from each view, followed by the combined probabilities."""
        logits = [
            self.calibrations[view](self.classifiers[view].logits(rows[view]))
            for view in VIEWS
        ]
        return [sigmoid(values) for values in (*logits, self.combination(*logits))]


def _sample_labelled_documents(
    labels: DataFrame, documents: DataFrame, limit: int
) -> DataFrame:
    """Sample `doc_id`, `junk` and `toxic` for up to `limit` documents. Conflicting labels resolve to defective."""
    defects_df = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.expr("max(CAST(quality = 0 AS int)) AS junk"),
        F.expr("max(CAST(toxic != 0 AS int)) AS toxic"),
    )
    valid_df = defects_df.filter("coalesce(junk, toxic) IS NOT NULL").join(
        documents, "doc_id", "left_semi"
    )
    return materialize(valid_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def _extract_term_lists(rows: Rows) -> Rows:
    for text, *labels in rows:
        yield [
            _ALL_DOCUMENTS_TERM,
            *quality_features.hash_terms(set(quality_features.tokenize_words(text))),
        ], *labels


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(
        observed > 0, 2 * observed * F.log(F.try_divide(observed, expected))
    ).otherwise(0)


def _select_vocabulary(train_df: DataFrame) -> list[int]:
    """Select the terms significantly associated with a defect, using a likelihood-ratio test (Dunning, 1993).

    If defective documents are longer, they are more likely to contain any term. The baseline rate corrects for this.
    """
    terms_df = map_partition_rows(
        train_df.select("text", *DEFECT_TYPES),
        _extract_term_lists,
        "terms array<int>, junk int, toxic int",
    )
    count_exprs = [
        F.expr(f"{agg}({defect}) * 1D AS {agg}_{defect}")
        for defect in DEFECT_TYPES
        for agg in ("sum", "count")
    ]
    counts_df = materialize_and_free_shuffle(
        terms_df.selectExpr("explode(terms) AS term", *DEFECT_TYPES)
        .groupBy("term")
        .agg(*count_exprs)
    )
    rate_exprs = (
        F.expr(f"try_divide(sum(sum_{defect}), sum(count_{defect})) AS {defect}")
        for defect in DEFECT_TYPES
    )
    base_rates = (
        counts_df.groupBy(F.col("term") == _ALL_DOCUMENTS_TERM)
        .agg(*rate_exprs)
        .groupBy()
        .max(*DEFECT_TYPES)
        .first()
    )
    is_significant = F.lit(False)
    for defect, rate in zip(DEFECT_TYPES, base_rates):
        if rate and rate < 1:
            n_docs = F.col(f"count_{defect}")
            n_positive = F.col(f"sum_{defect}")
            g_stat = _g_test_term(n_positive, n_docs * rate) + _g_test_term(
                n_docs - n_positive, n_docs * (1 - rate)
            )
            is_significant |= (
                (n_positive > 1)
                & (n_positive > n_docs * rate)
                & (g_stat > _MIN_LIKELIHOOD_RATIO)
            )
    return sorted(
        counts_df.filter(is_significant).select("term").toArrow()["term"].to_pylist()
    )


def _extract_view_features(rows: Rows, content: WorkerSingleton) -> Rows:
    for text, source, lang, *passthrough in rows:
        yield content.get().features(text), quality_features.extract_metadata_features(
            text, source, lang
        ), *passthrough


def _fit_defect_model(
    sample: pa.Table,
    pseudo_labels: pa.Table | None,
    defect: str,
    feature_counts: dict[str, int],
) -> DefectModel:
    labelled = (
        sample.select([*VIEWS, "held_out", defect])
        .rename_columns({defect: "label"})
        .drop_null()
    )
    train = labelled.filter(~pc.field("held_out"))
    held_out = labelled.filter(pc.field("held_out"))
    y_true = held_out["label"].to_numpy()
    classifiers = {}
    calibrations = {}
    calibrated_logits = []
    for view in VIEWS:
        rows = train.select([view, "label"])
        if pseudo_labels:
            teacher_labels = pseudo_labels.filter(
                (pc.field("fault") == defect) & (pc.field("teacher") != view)
            )
            rows = pa.concat_tables(
                [rows, teacher_labels.select([view, "label"]).cast(rows.schema)]
            )
        classifiers[view] = fit_sparse_model(
            rows[view].combine_chunks(), rows["label"].to_numpy(), feature_counts[view]
        )
        logits = classifiers[view].logits(held_out[view].combine_chunks())
        calibrations[view] = calibrate(y_true, logits)
        calibrated_logits.append(calibrations[view](logits))
    combination = calibrate(y_true, *calibrated_logits)
    logits = combination(*calibrated_logits)
    return DefectModel(
        classifiers,
        calibrations,
        combination,
        (np.logaddexp(0, logits) - y_true * logits).sum(),
    )


def _with_probabilities(
    features_df: DataFrame, models: dict[str, DefectModel]
) -> DataFrame:
    """Return `doc_id`, the views, and the probabilities `<defect>_content`, `<defect>_metadata` and `<defect>_both`."""
    score_cols = [f"{defect}_{view}" for defect in models for view in (*VIEWS, "both")]

    def score_batches(batches):
        for batch in batches:
            probabilities = [
                values for model in models.values() for values in model.chances(batch)
            ]
            yield pa.record_batch(
                [*batch.columns, *probabilities], [*batch.schema.names, *score_cols]
            )

    schema = ", ".join(
        [
            "doc_id long",
            *(f"{view} array<int>" for view in VIEWS),
            *(f"{c} double" for c in score_cols),
        ]
    )
    return features_df.select("doc_id", *VIEWS).mapInArrow(score_batches, schema)


def _sample_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, DefectModel],
    round_index: int,
    config: TrainingConfig,
) -> pa.Table:
    """Sample high-confidence predictions uniformly, stratified by `fault`, `teacher` view and `label`."""
    stack_args = ", ".join(
        f"'{defect}', '{view}', {defect}_{view}" for defect in models for view in VIEWS
    )
    strata_cols = ["fault", "teacher", "label"]
    confident_df = (
        _with_probabilities(unlabelled_df, models)
        .selectExpr(
            "doc_id",
            *VIEWS,
            f"stack({len(models) * len(VIEWS)}, {stack_args}) AS (fault, teacher, chance)",
        )
        .filter(f"greatest(chance, 1 - chance) >= {config.confidence}")
        .withColumn("label", F.expr("CAST(chance > 0.5 AS int)"))
    )
    sample_df = confident_df.join(
        F.broadcast(confident_df.groupBy(*strata_cols).count()), strata_cols
    ).filter(f"pmod(xxhash64(doc_id, {round_index}), count) < {config.pseudo_labels}")
    return (
        sample_df.select("doc_id", *VIEWS, *strata_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in ["doc_id", *strata_cols]])
    )


def co_train(
    features_df: DataFrame, feature_counts: dict[str, int], config: TrainingConfig
) -> dict[str, DefectModel]:
    """Train a model for each defect whose training labels include both classes. `feature_counts` is keyed by view."""
    sample = features_df.filter("held_out IS NOT NULL").toArrow().sort_by("doc_id")
    train = sample.filter(~pc.field("held_out"))
    defects = [
        defect
        for defect in DEFECT_TYPES
        if pc.count_distinct(train[defect]).as_py() == 2
    ]
    models = {
        defect: _fit_defect_model(sample, None, defect, feature_counts)
        for defect in defects
    }
    accepted_labels = {defect: [] for defect in defects}
    for round_index in range(config.exchanges if models else 0):
        pseudo_labels = _sample_pseudo_labels(
            features_df.filter("held_out IS NULL"), models, round_index, config
        )
        for defect in defects:
            candidate_model = _fit_defect_model(
                sample,
                pa.concat_tables([*accepted_labels[defect], pseudo_labels]),
                defect,
                feature_counts,
            )
            if candidate_model.loss < models[defect].loss:
                models[defect] = candidate_model
                accepted_labels[defect].append(pseudo_labels)
    return models


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on `labels` (doc_id, quality, toxic) and score every document (doc_id, text, source, lang).

    `quality_score` and `toxic_score` are probabilities. `content_score` and `metadata_score` are single-view quality
    scores. `keep` is false if either defect probability is strictly greater than `threshold`.

    Null labels are ignored. A defect whose labels don't include both classes gets probability 0, so all documents are
    kept if there are no labels. Null text is scored as empty, and text is never truncated. Null and duplicate ids are
    handled by `deduplicate_by_id`. Other columns are not read, and empty `documents` returns no rows.
    """
    columns = (
        "CAST(doc_id AS long) AS doc_id",
        "CAST(coalesce(text, '') AS binary) AS text",
        "source",
        "lang",
    )
    documents = deduplicate_by_id(documents.selectExpr(*columns))
    sample_df = F.broadcast(
        _sample_labelled_documents(
            labels, documents.select("doc_id"), config.max_labelled
        )
    )
    # Split on a hash of the text so duplicates don't leak between the training and held-out sets.
    split_value = F.expr("pmod(xxhash64(text), 1000) / 1000")
    is_held_out = F.when(
        F.coalesce(*DEFECT_TYPES).isNotNull(), split_value < config.held_out
    )
    labelled_df = documents.join(sample_df, "doc_id", "left").withColumn(
        "held_out", is_held_out
    )
    featurizer_factory = partial(
        quality_features.ContentFeaturizer,
        _select_vocabulary(labelled_df.filter("NOT held_out")),
    )
    features_df = materialize_and_free_shuffle(
        map_partition_rows(
            labelled_df.select(
                "text", "source", "lang", "doc_id", "held_out", *DEFECT_TYPES
            ),
            partial(
                _extract_view_features,
                content=WorkerSingleton(documents.sparkSession, featurizer_factory),
            ),
            "content array<int>, metadata array<int>, doc_id long, held_out boolean, junk int, toxic int",
        )
    )
    feature_counts = {
        "content": featurizer_factory().n_features,
        "metadata": quality_features.N_METADATA_FEATURES,
    }
    models = co_train(features_df, feature_counts, config)
    default_scores = {
        f"{defect}_{view}": F.lit(0.0)
        for defect in DEFECT_TYPES
        if defect not in models
        for view in (*VIEWS, "both")
    }
    return (
        _with_probabilities(features_df, models)
        .withColumns(default_scores)
        .selectExpr(
            "doc_id",
            f"greatest(junk_both, toxic_both) <= {threshold} AS keep",
            "1 - junk_both AS quality_score",
            "toxic_both AS toxic_score",
            "1 - junk_content AS content_score",
            "1 - junk_metadata AS metadata_score",
        )
    )
