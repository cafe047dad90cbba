"""Represent texts as bags of subwords (character n-grams within words)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chatlens.llm.words import (
    LETTERS_AND_DIGITS,
    WordBatch,
    concat_ranges,
    run_starts,
    splitmix64_mix,
)

SHORTEST, LONGEST = 3, 7


class SubwordBags:
    """Subwords for a batch of texts, computed once per distinct word.

    A word is a lowercased sequence of letters and digits, padded with a boundary marker at both ends. Its subwords
    are all character n-grams of length ``SHORTEST`` to ``LONGEST``, identified by their 64-bit ``hashes``.
    """

    def __init__(self, texts: pa.Array):
        words = WordBatch(pc.utf8_lower(texts), LETTERS_AND_DIGITS)
        self.n_words = words.counts
        self._texts = np.repeat(np.arange(len(texts)), words.counts)
        self._words, unique_hashes = pd.factorize(words.hashes)
        self._n_distinct = len(unique_hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[self._words] = np.arange(len(self._words))

        sizes = words.ends[unique_indices] - words.starts[unique_indices] + 1
        word_bytes = np.frombuffer(words.data, np.uint8)[
            concat_ranges(words.starts[unique_indices], sizes)
        ]
        word_bytes[np.cumsum(sizes) - 1] = ord(" ")
        code_points = np.frombuffer(
            f" {word_bytes.tobytes().decode()}".encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        is_boundary = code_points == ord(" ")
        word_ids = np.cumsum(is_boundary) - 1

        hashes = code_points
        within_word = np.ones(len(code_points), bool)
        ngrams = []
        for length in range(2, LONGEST + 1):
            hashes = hashes[:-1] * 0x9E3779B97F4A7C15 + code_points[length - 1 :]
            within_word = (
                within_word[:-1]
                if length == 2
                else within_word[:-1] & ~is_boundary[length - 2 : -1]
            )
            if length >= SHORTEST:
                starts = np.flatnonzero(within_word)
                ngrams.append((hashes[starts].view(np.int64), word_ids[starts]))
        self.hashes, self._owners = map(np.concatenate, zip(*ngrams))

    def counts(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, subword ids and counts, sorted by text. ``ids`` has an id per hash, or -1 to skip it."""
        known_indices = np.flatnonzero(ids >= 0)
        ids_by_word = np.sort(
            self._owners[known_indices] << 32 | ids[known_indices]
        ) & (2**32 - 1)
        sizes = np.bincount(self._owners[known_indices], minlength=self._n_distinct)
        offsets = (np.cumsum(sizes) - sizes)[self._words]
        sizes = sizes[self._words]
        pairs = np.sort(
            np.repeat(self._texts << 32, sizes)
            | ids_by_word[concat_ranges(offsets, sizes)]
        )
        starts = np.flatnonzero(run_starts(pairs))
        return (
            pairs[starts] >> 32,
            pairs[starts] & (2**32 - 1),
            np.diff(starts, append=len(pairs)),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which is aligned with ``hashes``, over all subwords of each text."""
        word_totals = np.bincount(self._owners, values, self._n_distinct)
        return np.bincount(self._texts, word_totals[self._words], len(self.n_words))


def near_duplicate_keys(texts: pa.Array) -> np.ndarray:
    """Return a single MinHash of each text's five-word shingles, which most of its near-duplicates share."""
    hashes, counts = WordBatch(texts, LETTERS_AND_DIGITS, lower_ascii=True).grams(
        5, whole_if_short=True
    )
    keys = np.zeros(len(texts), np.uint64)
    keys[counts > 0] = np.minimum.reduceat(
        hashes, (np.cumsum(counts) - counts)[counts > 0]
    )
    return splitmix64_mix(keys).view(np.int64)
