"""Detect and redact PII using weak supervision (based on Ratner et al., 2016).

Regex, gazetteer and context labelers vote on candidate spans. Their reliabilities are estimated from the votes
across the corpus, and the resulting soft labels train the span classifier that makes the final prediction.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import (
    Workspace,
    bounded_sample,
    document_texts,
    deduplicate_by_id,
    text_or_empty,
)
from chatlens.llm.label_model import estimate_reliabilities, posterior
from chatlens.llm.logistic import fit_logistic, sigmoid
from chatlens.llm.pii_labelers import KINDS, LABELERS, Candidate, find_candidates
from chatlens.llm.words import to_list_array, to_matrix, bounded_batches

MAX_EXAMPLES = 10_000

_TRAITS, _TRAIT_BUCKETS = 4, 256
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
    "score": pa.float64(),
}
_SPANS = (
    "array<struct<kind: string, start: long, end: long, base: boolean, score: double>>"
)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's votes and hashed features, with the ``reliabilities`` used in training."""

    reliabilities: dict[str, float]
    coefficients: np.ndarray

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each document's PII ``spans``, sorted by start offset and then kind.

        Each span has ``kind``, ``start``, ``end``, ``base`` and ``score``. Offsets are in code points and ``end`` is
        exclusive. ``base`` spans (well-formed email addresses, IPv4 addresses, card numbers and international phone
        numbers) are always reported, even if they overlap. Any other span must score above 0.5 and not overlap a
        higher-priority span. Null and empty texts have no spans.
        """

        @F.arrow_udf(_SPANS)
        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.array(list(self._spans(texts)), pa.list_(pa.struct(_SPAN_FIELDS)))

        return document_texts(docs).select(
            "doc_id", detect_spans(_valid_utf8_text()).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

        All other columns are unchanged, and a null text stays null.
        """

        @F.arrow_udf("string")
        def redact_or_null(texts: pa.Array) -> pa.Array:
            pairs = zip(texts, self._spans(texts))
            return pa.array(
                (
                    _mask_spans(text.as_py(), spans) if spans else None
                    for text, spans in pairs
                ),
                pa.string(),
            )

        return deduplicate_by_id(docs).withColumn(
            "text", F.coalesce(redact_or_null(_valid_utf8_text()), "text")
        )

    def _spans(self, texts: pa.Array) -> Iterator[list[tuple]]:
        for batch in bounded_batches([pa.record_batch({"text": texts})]):
            candidates = list(find_candidates(batch["text"]))
            votes, hashes = _extract_span_features([span for _, span in candidates])
            weights = self.coefficients[:-1]
            intercept = self.coefficients[-1]
            scores = sigmoid(
                votes @ weights[: len(LABELERS)]
                + weights[len(LABELERS) + hashes].sum(axis=1)
                + intercept
            )
            accepted = [[] for _ in range(len(batch))]
            for (row_index, span), score in zip(candidates, scores.tolist()):
                if span.base or score > 0.5:
                    accepted[row_index].append(
                        (span.kind, span.start, span.end, span.base, score)
                    )
            yield from map(_without_rivals, accepted)


def train_span_classifier(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Train a span classifier on unlabelled documents.

    Labeler reliabilities are estimated from every candidate in the corpus. The classifier is fitted on at most
    ``max_examples`` distinct feature vectors plus every possible vote pattern, so it falls back to the labelers
    on unseen features and is defined even for an empty corpus.
    """
    texts = document_texts(docs).select(_valid_utf8_text().alias("text"))
    span_features = texts.mapInArrow(_votes, "votes array<int>, traits array<int>")
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            span_features.groupBy("votes", "traits").count()
        ).rows
        # Each labeler has three possible votes, so there are at most a few hundred patterns to collect.
        patterns = (
            examples.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
        )
        sample = bounded_sample(
            examples.withColumn("id", F.xxhash64("votes", "traits")), "id", max_examples
        ).toArrow()
    priors = np.array(list(LABELERS.values()))
    counts = patterns["count"].to_numpy()
    reliabilities = estimate_reliabilities(
        to_matrix(patterns["votes"], len(LABELERS)), counts, priors
    )

    all_patterns = np.indices([3] * len(LABELERS)).reshape(len(LABELERS), -1).T - 1
    votes = np.vstack([to_matrix(sample["votes"], len(LABELERS)), all_patterns])
    hashed_features = np.zeros((len(votes), _TRAIT_BUCKETS))
    np.add.at(
        hashed_features, (np.c_[: len(sample)], to_matrix(sample["traits"], _TRAITS)), 1
    )
    coefficients = fit_logistic(
        np.hstack([votes, hashed_features]),
        posterior(votes, reliabilities),
        np.ones(len(votes)),
        ridge=1,
    )
    return SpanClassifier(
        {fn.__name__: float(value) for fn, value in zip(LABELERS, reliabilities)},
        coefficients,
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        votes, hashes = _extract_span_features(
            [span for _, span in find_candidates(batch["text"])]
        )
        yield pa.record_batch(
            {"votes": to_list_array(votes), "traits": to_list_array(hashes)}
        )


def _extract_span_features(spans: list[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's labeler votes and the hash buckets of its kind, shape, length and preceding word."""
    rows = []
    for span in spans:
        shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d]+", "a", span.value))
        features = (
            "",
            f"shape {shape}",
            f"length {len(span.value) // 4}",
            f"after {span.before[-1:]}",
        )
        buckets = [
            zlib.crc32(f"{span.kind} {feature}".encode()) % _TRAIT_BUCKETS
            for feature in features
        ]
        rows.append([*(labeler(span) for labeler in LABELERS), *buckets])
    return tuple(
        np.hsplit(
            np.array(rows, np.int32).reshape(len(spans), len(LABELERS) + _TRAITS),
            [len(LABELERS)],
        )
    )


def _without_rivals(spans: list[tuple]) -> list[tuple]:
    """Keep all base spans, then greedily add non-overlapping spans in descending score order."""
    if len(spans) < 2:
        return spans
    covered = bytearray(max(end for _, _, end, _, _ in spans))
    selected = []
    for span in sorted(spans, key=lambda span: span[3:], reverse=True):
        _, start, end, is_base, _ = span
        if is_base or covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            selected.append(span)
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
