"""A toxicity classifier using averaged subword embeddings and a linear softmax layer (after Joulin et al., 2017).

A word's embedding is the sum of its character n-gram embeddings, so an unseen misspelling still shares most
n-grams with the original word. A text's embedding is the average over its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import (
    MaterializedTable,
    Workspace,
    bounded_sample,
    document_texts,
    clean_labels,
)
from chatlens.llm.logistic import sigmoid
from chatlens.llm.subwords import SubwordBags, near_duplicate_keys
from chatlens.llm.words import bounded_batches

THRESHOLD = 0.3

# Smooth each average with this many neutral words, so that one ambiguous word cannot dominate a very short text.
_SMOOTHING_WORDS = 32

# Scale averages to a rate per 100 words, which gives rare but informative words a weight near 1.
_SCALE = 100

_BATCH_BYTES = 2**19
_COUNT_COLUMNS = "clean", "toxic", "clean_examples", "toxic_examples"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for sampling, feature selection and optimization.

    Training uses at most ``max_examples`` labelled documents, untruncated, and one per near-duplicate group.

    At most ``max_subwords`` subwords get an embedding: those at least ``min_ratio`` times as frequent in one class as
    in the other, with a likelihood-ratio statistic of at least ``min_evidence``. All others are zero. To avoid
    overfitting to one text's topic, a subword must occur in two examples of the same class, and feature selection
    caps its count at ``max_repeats`` per example. Training and scoring count every occurrence.
    """

    max_examples: int = 10_000
    max_subwords: int = 4_000
    min_ratio: float = 4
    min_evidence: float = 15
    max_repeats: int = 5
    dimensions: int = 8
    steps: int = 400
    learning_rate: float = 0.03
    weight_decay: float = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has one row per subword. ``output`` and ``bias`` map an averaged embedding to two logits."""

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each document's toxicity probability (``score``) and ``predicted``, 1 at or above the threshold.

        Only the text is used. Text that is null, empty or has no known subwords gets the softmax of the bias.
        """
        # The model is linear before the softmax, so project each embedding once instead of once per text.
        subword_margins = np.append(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0]), 0
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = pd.Index(self.subwords)
            for batch in bounded_batches(batches, _BATCH_BYTES):
                bags = SubwordBags(batch["text"])
                margins = bags.totals(
                    subword_margins[vocabulary.get_indexer(bags.hashes)]
                ) * _word_weights(bags)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": sigmoid(margins + self.bias[1] - self.bias[0]),
                    }
                )

        scores = _valid_utf8_texts(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on documents whose ``toxic`` label is 0 or 1. Without toxic examples, the model flags nothing."""
    with Workspace(docs.sparkSession) as workspace:
        examples = _sample_training_examples(
            _valid_utf8_texts(docs), clean_labels(labels, "toxic"), config, workspace
        )
        subwords = _select_discriminative_subwords(
            _count_subwords(examples, config, workspace), config
        )
        bags = _build_subword_bags(examples, subwords).toArrow().sort_by("doc_id")
    return ToxicityModel(subwords, *_fit_with_adam(bags, len(subwords), config))


def _build_subword_bags(examples: DataFrame, subwords: np.ndarray) -> DataFrame:
    """Encode each example as its in-vocabulary subword ``ids`` and their weights in the average (``shares``)."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pd.Index(subwords)
        for batch in bounded_batches(batches, _BATCH_BYTES):
            bags = SubwordBags(batch["text"])
            text_indices, ids, counts = bags.counts(vocabulary.get_indexer(bags.hashes))
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            features = {
                "ids": ids.astype(np.int32),
                "shares": (counts * _word_weights(bags)[text_indices]).astype(
                    np.float32
                ),
            }
            arrays = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in features.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "label": batch["label"], **arrays}
            )

    return examples.mapInArrow(
        encode_batches, "doc_id long, label int, ids array<int>, shares array<float>"
    )


def _valid_utf8_texts(docs: DataFrame) -> DataFrame:
    return document_texts(docs).withColumn("text", F.make_valid_utf8("text"))


def _word_weights(bags: SubwordBags) -> np.ndarray:
    return _SCALE / (bags.n_words + _SMOOTHING_WORDS)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig, workspace: Workspace
) -> DataFrame:
    """Sample examples and drop near-duplicates, since copies of a toxic text would make all its words look toxic."""
    sampled_labels = workspace.store(
        bounded_sample(
            labels.join(texts, "doc_id", "left_semi"), "doc_id", config.max_examples
        )
    )

    def add_dedup_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            yield batch.append_column(
                "family", pa.array(near_duplicate_keys(batch["text"]))
            )

    sample = texts.join(sampled_labels.lookup(), "doc_id").mapInArrow(
        add_dedup_key, "doc_id long, text string, label int, family long"
    )
    deduplicated = sample.groupBy("family", "label").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text")
    )
    return workspace.store(deduplicated.drop("family")).rows


def _count_subwords(
    examples: DataFrame, config: TrainingConfig, workspace: Workspace
) -> MaterializedTable:
    """Compute each subword's capped term frequency and document frequency per class, with term totals as measures."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            bags = SubwordBags(batch["text"])
            codes, subwords = pd.factorize(bags.hashes)
            text_indices, ids, counts = bags.counts(codes)
            bins = 2 * ids + batch["label"].to_numpy()[text_indices]
            n_bins = 2 * len(subwords)
            term_freq = np.bincount(
                bins, np.minimum(counts, config.max_repeats), n_bins
            ).astype(np.int64)
            doc_freq = np.bincount(bins, minlength=n_bins)
            yield pa.record_batch(
                [
                    subwords,
                    term_freq[0::2],
                    term_freq[1::2],
                    doc_freq[0::2],
                    doc_freq[1::2],
                ],
                ["subword", *_COUNT_COLUMNS],
            )

    partial_counts = examples.mapInArrow(
        count_batches,
        ", ".join(f"{name} long" for name in ("subword", *_COUNT_COLUMNS)),
    )
    subword_counts = partial_counts.groupBy("subword").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return workspace.store(
        subword_counts,
        **{name: F.coalesce(F.sum(name), F.lit(0)) for name in ("clean", "toxic")},
    )


def _select_discriminative_subwords(
    subword_counts: MaterializedTable, config: TrainingConfig
) -> np.ndarray:
    """Select subwords that separate the classes. Using term frequency finds them even in languages with few labels."""

    def log_likelihood(first: Column, second: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (first + second))).otherwise(0)
            for count in (first, second)
        )

    n_toxic = F.lit(float(subword_counts.measures["toxic"]))
    n_clean = F.lit(float(subword_counts.measures["clean"]))
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(n_toxic, n_clean))
    rates = toxic * n_clean, clean * n_toxic
    return (
        subword_counts.rows.where(F.greatest("clean_examples", "toxic_examples") > 1)
        .where(
            (F.greatest(*rates) >= config.min_ratio * F.least(*rates))
            & (g_statistic >= config.min_evidence)
        )
        .orderBy(g_statistic.desc(), "subword")
        .limit(config.max_subwords)
        .toArrow()["subword"]
        .to_numpy()
    )


def _fit_with_adam(
    bags: pa.Table, n_subwords: int, config: TrainingConfig
) -> list[np.ndarray]:
    """Jointly fit the embeddings, output layer and bias with full-batch Adam on the cross-entropy loss."""
    ids, weights = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("ids", "shares")
    )
    text_indices = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["ids"]).to_numpy()
    )
    # Append an empty example labelled clean, which also defines the prediction when there is no training data.
    targets = np.eye(2)[np.append(bags["label"].to_numpy(), 0)]
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.001, (n_subwords, config.dimensions))
    output = rng.normal(0, 0.3, (config.dimensions, 2))
    bias = np.zeros(2)
    parameters = [embeddings, output, bias]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, config.steps + 1):
        logits = (
            np.column_stack(
                [
                    np.bincount(text_indices, weights * row[ids], len(targets))
                    for row in (embeddings @ output).T
                ]
            )
            + bias
        )
        errors = (
            np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
            - targets
        )
        subword_logit_grads = np.column_stack(
            [
                np.bincount(ids, weights * row[text_indices], n_subwords)
                for row in errors.T
            ]
        )
        gradients = (
            subword_logit_grads @ output.T + config.weight_decay * embeddings,
            embeddings.T @ subword_logit_grads + config.weight_decay * output,
            errors.sum(axis=0),
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.steps)
        )
        for parameter, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.05 * (gradient**2 - exp_avg_sq)
            parameter -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + 1e-8)
            )
    return parameters
