"""Content and metadata feature views for the quality classifier. The two views use disjoint input columns."""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import deduplicate_by_id, text_or_empty
from chatlens.llm.words import (
    NOT_WHITESPACE,
    WordBatch,
    to_list_array,
    bounded_batches,
    run_starts,
)

_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHARACTER_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_LANGUAGE_BUCKETS, _SOURCE_BUCKETS = 16, 64

# Number of stored features per view. Metadata holds the reported length and the language and source hash buckets.
VIEW_DIMENSIONS = {"content": len(_CHARACTER_CLASSES) + 9, "metadata": 3}


def document_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``content`` features from the full text, and ``metadata`` features for each document.

    Metadata features come from ``lang``, ``source`` and ``n_chars``. Nulls and missing columns get a default value.
    """
    column_types = {"lang": "string", "source": "string", "n_chars": "long"}
    metadata = [
        (F.col(name) if name in docs.columns else F.lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in column_types.items()
    ]
    unique_docs = deduplicate_by_id(
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text"), *metadata
        )
    )
    return unique_docs.mapInArrow(
        _extract_view_features,
        "doc_id long, content array<float>, metadata array<float>",
    )


def split_view_features(
    view: str, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a view's stored features into numeric features and one-hot encoded categorical features."""
    if view == "content":
        return features, np.empty((len(features), 0))
    languages = features[:, 1:2] == np.arange(_LANGUAGE_BUCKETS)
    sources = features[:, 2:] == np.arange(_SOURCE_BUCKETS)
    return features[:, :1], np.hstack([languages, sources])


def _extract_view_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        log_length = np.log1p(np.maximum(batch["n_chars"].fill_null(0).to_numpy(), 0))
        metadata = (
            log_length,
            _hash_to_buckets(batch["lang"], _LANGUAGE_BUCKETS),
            _hash_to_buckets(batch["source"], _SOURCE_BUCKETS),
        )
        views = {
            "content": _extract_content_features(batch["text"]),
            "metadata": metadata,
        }
        arrays = {
            name: to_list_array(np.column_stack(columns).astype(np.float32))
            for name, columns in views.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **arrays})


def _hash_to_buckets(values: pa.Array, n_buckets: int) -> np.ndarray:
    encoded = pc.dictionary_encode(values.cast(pa.binary()).fill_null(b""))
    return np.array(
        [zlib.crc32(value) % n_buckets for value in encoded.dictionary.to_pylist()]
    )[encoded.indices]


def _extract_content_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute language-independent features: character class ratios, word lengths and repetition."""
    words = WordBatch(texts, NOT_WHITESPACE)
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    text_spans = zip(words.text_starts, words.text_starts[1:])
    class_counts = np.array(
        [
            np.bincount(classes[start:end], minlength=len(_CHARACTER_CLASSES) + 1)
            for start, end in text_spans
        ]
    )
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    word_lengths = words.ends - words.starts

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    return [
        *(class_counts[:, 1:] / class_counts.sum(axis=1, keepdims=True)).T,
        np.log1p(words.counts),
        np.log1p(mean_over_words(word_lengths)),
        mean_over_words(word_lengths == 1),
        mean_over_words((word_lengths > 1) & (word_lengths <= 4)),
        mean_over_words(classes[words.starts] == 2),
        mean_over_words(classes[words.ends - 1] == 1),
        mean_over_words(~(run_starts(words.hashes) | run_starts(text_indices))),
        _repetition_ratio(words.hashes, words.counts),
        _repetition_ratio(*words.grams(4)),
    ]


def _repetition_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    packed_keys = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64) << 40, counts) | hashes >> 24
    )
    duplicate_text_indices = (packed_keys[~run_starts(packed_keys)] >> 40).astype(
        np.int64
    )
    return np.bincount(duplicate_text_indices, minlength=len(counts)) / np.maximum(
        counts, 1
    )
