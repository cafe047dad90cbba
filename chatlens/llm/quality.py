"""A quality classifier co-trained on text content and page metadata (based on Blum and Mitchell, 1998).

Each view has its own classifier. In every round, both score all unlabelled documents and each is retrained with the
other's high-confidence pseudo-labels. The final score multiplies their calibrated odds, so an uninformative view
stays near the prior and does not degrade the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import (
    Workspace,
    bounded_sample,
    deterministic_uniform,
    clean_labels,
    deduplicate_by_id,
)
from chatlens.llm.logistic import fit_logistic, logit, sigmoid
from chatlens.llm.quality_views import (
    VIEW_DIMENSIONS,
    document_views,
    split_view_features,
)
from chatlens.llm.words import to_matrix

_OTHER_VIEW = {"content": "metadata", "metadata": "content"}
_KNOT_QUANTILES = 0.02, 0.25, 0.75, 0.9, 0.98
_NUM_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. Training uses at most ``max_labelled`` labelled documents.

    In each of the ``exchanges`` rounds, a view pseudo-labels at most ``pseudo_labels`` documents whose predicted
    class probability is at least ``confidence``. Each has weight ``pseudo_weight`` relative to a ground-truth label.
    """

    max_labelled: int = 20_000
    exchanges: int = 2
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    pseudo_weight: float = 0.25


@dataclass(frozen=True)
class ViewClassifier:
    """Logistic regression on piecewise linear features of one view, calibrated with Platt scaling."""

    view: str
    knots: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        view: str,
        labelled: pa.Table,
        pseudo_labelled: list[pa.Table],
        pseudo_weight: float,
    ) -> "ViewClassifier":
        """Fit the classifier and calibrate it on out-of-fold predictions, using only ground-truth labels to do so."""
        tables = [labelled, *pseudo_labelled]
        features = np.vstack(
            [to_matrix(table[view], VIEW_DIMENSIONS[view]) for table in tables]
        ).astype(float)
        labels = np.concatenate([table["label"].to_numpy() for table in tables])
        numeric = split_view_features(
            view, features if len(features) else np.zeros((1, VIEW_DIMENSIONS[view]))
        )[0]
        knots = np.quantile(numeric, _KNOT_QUANTILES, axis=0)
        scales = np.maximum(numeric.std(axis=0), 0.02)
        design = _build_design_matrix(view, features, knots, scales)
        is_gold = np.arange(len(labels)) < len(labelled)
        weights = np.where(is_gold, 1, pseudo_weight)
        folds = np.where(is_gold, np.arange(len(labels)) % _NUM_FOLDS, -1)

        train_masks = (folds != fold for fold in range(_NUM_FOLDS))
        models = np.array(
            [
                fit_logistic(design[mask], labels[mask], weights[mask], ridge=2)
                for mask in train_masks
            ]
        )
        oof_logits = (
            np.einsum("ij,ij->i", design[is_gold], models[folds[is_gold], :-1])
            + models[folds[is_gold], -1]
        )
        n_positive = labels[is_gold].sum()
        n_negative = (1 - labels[is_gold]).sum()
        smoothed_labels = np.where(
            labels[is_gold] == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        slope, intercept = fit_logistic(
            oof_logits[:, None], smoothed_labels, weights[is_gold], ridge=1
        )
        coefficients = slope * models.mean(axis=0)
        coefficients[-1] += intercept
        return cls(view, knots, scales, coefficients)

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        design = _build_design_matrix(
            self.view,
            to_matrix(batch[self.view], VIEW_DIMENSIONS[self.view]),
            self.knots,
            self.scales,
        )
        return design @ self.coefficients[:-1] + self.coefficients[-1]


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers, the positive class ``prior``, and the number of pseudo-labels each view ``received``."""

    classifiers: dict[str, ViewClassifier]
    prior: float
    received: dict[str, int]

    def score(self, views: DataFrame) -> DataFrame:
        """Add each view's predicted probability of good quality and the combined ``score``."""

        def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                log_odds = {
                    f"{view}_score": model.log_odds(batch)
                    for view, model in self.classifiers.items()
                }
                log_odds["score"] = sum(log_odds.values()) - logit(self.prior)
                for name, values in log_odds.items():
                    batch = batch.append_column(name, pa.array(sigmoid(values)))
                yield batch

        score_fields = "".join(f", {view}_score double" for view in self.classifiers)
        return views.mapInArrow(
            add_scores, f"{views.schema.toDDL()}{score_fields}, score double"
        )


def co_train(
    views: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train a model on ``document_views`` output and ``quality`` labels (1 is good) for a subset of documents."""
    with Workspace(views.sparkSession) as workspace:
        partly_labelled = workspace.store(
            views.join(clean_labels(labels, "quality"), "doc_id", "left")
        ).rows
        return _run_co_training(partly_labelled, config, workspace)


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``content_score``, ``metadata_score``, the combined ``score`` and a ``kept`` flag for each document.

    The threshold is inclusive. Labelled documents are scored like all others, and null text is treated as empty.
    If there are no usable labels, every score is 0.5.
    """
    views = Workspace(docs.sparkSession).store(document_views(docs)).rows
    scored = co_train(views, labels, config).score(views).drop(*VIEW_DIMENSIONS)
    return scored.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Filter out low-quality documents, preserving all columns. ``options`` are passed to ``quality_scores``."""
    scores = quality_scores(docs, labels, **options)
    rejected = Workspace(docs.sparkSession).store(
        scores.where(~F.col("kept")).select("doc_id")
    )
    return deduplicate_by_id(docs).join(rejected.lookup(), "doc_id", "left_anti")


def _run_co_training(
    views: DataFrame, config: CoTrainingConfig, workspace: Workspace
) -> QualityModel:
    labelled = bounded_sample(
        views.where(F.col("label").isNotNull()), "doc_id", config.max_labelled
    ).toArrow()
    unlabelled = views.where(F.col("label").isNull()).drop("label")
    prior = float(labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
    pseudo_labelled: dict[str, list[pa.Table]] = {view: [] for view in VIEW_DIMENSIONS}

    def fit() -> QualityModel:
        classifiers = {
            view: ViewClassifier.fit(
                view, labelled, pseudo_labelled[view], config.pseudo_weight
            )
            for view in VIEW_DIMENSIONS
        }
        return QualityModel(
            classifiers,
            prior,
            {view: sum(map(len, pseudo_labelled[view])) for view in VIEW_DIMENSIONS},
        )

    model = fit()
    for iteration in range(1, config.exchanges + 1):
        selected = _select_pseudo_labels(
            model,
            unlabelled,
            config,
            min(config.pseudo_labels, len(labelled)),
            iteration,
            workspace,
        )
        if not len(selected):
            break
        for teacher, student in _OTHER_VIEW.items():
            pseudo_labelled[student].append(
                selected.filter(np.asarray(selected["teacher"]) == teacher)
            )
        selected_ids = views.sparkSession.createDataFrame(selected.select(["doc_id"]))
        unlabelled = unlabelled.join(F.broadcast(selected_ids), "doc_id", "left_anti")
        model = fit()
    return model


def _select_pseudo_labels(
    model: QualityModel,
    unlabelled: DataFrame,
    config: CoTrainingConfig,
    n_per_view: int,
    seed: int,
    workspace: Workspace,
) -> pa.Table:
    """Sample about ``n_per_view`` high-confidence documents per ``teacher`` view, stratified by the class prior."""
    predictions = F.array(
        *(
            F.struct(
                F.lit(view).alias("teacher"), F.col(f"{view}_score").alias("belief")
            )
            for view in VIEW_DIMENSIONS
        )
    )
    high_confidence = (
        model.score(unlabelled)
        .select(*unlabelled.columns, F.inline(predictions))
        .where(F.greatest("belief", 1 - F.col("belief")) >= config.confidence)
        .withColumn("label", (F.col("belief") > 0.5).cast("int"))
    )
    strata = {
        f"{view}_{label}": (F.col("teacher") == view) & (F.col("label") == label)
        for view in VIEW_DIMENSIONS
        for label in (0, 1)
    }
    candidates = workspace.store(
        high_confidence,
        **{name: F.count_if(condition) for name, condition in strata.items()},
    )
    stratum_size = F.coalesce(
        *(
            F.when(condition, candidates.measures[name])
            for name, condition in strata.items()
        )
    )
    quota = n_per_view * F.when(F.col("label") == 1, model.prior).otherwise(
        1 - model.prior
    )
    sample_key = (
        deterministic_uniform("doc_id", seed)
        * stratum_size
        / F.greatest(quota, F.lit(1))
    )
    return (
        candidates.rows.where(sample_key < 1)
        .orderBy(sample_key, "doc_id", "teacher")
        .limit(len(VIEW_DIMENSIONS) * n_per_view)
        .toArrow()
    )


def _build_design_matrix(
    view: str, features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    numeric, flags = split_view_features(view, features)
    hinge_terms = [np.maximum(numeric - knot, 0) / scales for knot in knots]
    return np.hstack([(numeric - knots.mean(axis=0)) / scales, *hinge_terms, flags])
