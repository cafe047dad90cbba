"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import (
    NOT_WHITESPACE,
    WordBatch,
    to_list_array,
    bounded_batches,
    run_starts,
    splitmix64_mix,
)

# Number of shingles permuted at a time, small enough to fit in the CPU cache.
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Compares documents by the Jaccard similarity of their shingles of ``shingle_words`` consecutive words.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle forms a single shingle. The
    signature keeps the lowest ``bits`` bits of each of the ``permutations`` min-hashes. LSH bands use the greatest
    length for which a pair exactly at the ``threshold`` shares no band with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.permutations % 64
            or not 1 <= self.bits <= 16
        ):
            raise ValueError(
                "Expected a threshold in (0, 1], a multiple of 64 permutations and 1 to 16 bits"
            )

    @property
    def band_length(self) -> int:
        def false_negative_rate(length: int) -> float:
            return (1 - self.threshold**length) ** (self.permutations // length)

        return max(
            (
                length
                for length in range(1, 33)
                if false_negative_rate(length) <= self.miss_rate
            ),
            default=1,
        )

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return each document's shingle set ``size`` and ``digest``, packed ``signature`` and LSH keys (``bands``)."""
        schema = "doc_id long, size long, digest binary, signature array<long>, bands array<long>"
        return texts.mapInArrow(self._sketch, schema)

    def shingle_sets(self, texts: DataFrame) -> DataFrame:
        """Return each document's full set of ``shingles`` as 64-bit hashes."""
        return texts.mapInArrow(
            self._list_shingles, "doc_id long, shingles array<long>"
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions in the low bits."""
        width = self.permutations // 64
        # Each retained bit has one bit plane of this many 64-bit words. A min-hash differs if any of its bits does.
        xor_words = [left[i].bitwiseXOR(right[i]) for i in range(self.bits * width)]
        mismatches = sum(
            F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), xor_words[j::width]))
            for j in range(width)
        )
        p_collision = 0.5**self.bits
        return (1 - mismatches / self.permutations - p_collision) / (1 - p_collision)

    @property
    def least_plausible_estimate(self) -> float:
        """The minimum estimated similarity that warrants exact comparison: six standard errors below the threshold."""
        p_collision = 0.5**self.bits
        p_match = p_collision + (1 - p_collision) * self.threshold
        return self.threshold - 6 * math.sqrt(
            p_match * (1 - p_match) / self.permutations
        ) / (1 - p_collision)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, counts = WordBatch(texts, NOT_WHITESPACE, lower_ascii=True).grams(
            self.shingle_words, whole_if_short=True
        )
        sorted_shingles = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        return [shingles[run_starts(shingles)] for shingles in sorted_shingles]

    def _list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            shingle_sets = [
                shingles.view(np.int64) for shingles in self._sets(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd_coefficients = (
            splitmix64_mix(np.arange(1, self.permutations + 1, dtype=np.uint64)) | 1
        )
        multipliers = odd_coefficients.astype(np.uint32)
        band_length = self.band_length
        n_banded = self.permutations // band_length * band_length
        for batch in bounded_batches(batches):
            shingle_sets = self._sets(batch["text"])
            min_hashes = np.stack(
                [
                    _compute_min_hashes(shingles, multipliers)
                    for shingles in shingle_sets
                ]
            )
            bit_planes = np.hstack(
                [
                    np.packbits((min_hashes >> bit) & 1 == 1, axis=1)
                    for bit in range(self.bits)
                ]
            )
            bands = (
                (min_hashes * odd_coefficients)[:, :n_banded]
                .reshape(len(shingle_sets), -1, band_length)
                .sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": to_list_array(bit_planes.view(np.int64)),
                    "bands": to_list_array(splitmix64_mix(bands).view(np.int64)),
                }
            )


def _compute_min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute min-hashes, using odd multipliers to permute the odd 32-bit integers. Drop the constant low bit."""
    values = shingles.astype(np.uint32)[:, None] | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _BLOCK_SIZE):
        np.minimum(
            min_hashes,
            (values[start : start + _BLOCK_SIZE] * multipliers).min(axis=0),
            out=min_hashes,
        )
    return min_hashes >> 1
