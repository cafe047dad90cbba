"""Scan documents for license texts and notices.

Winnowed fingerprints (Schleimer et al., 2003) of the templates form an inverted index. A document's fingerprints
vote for a template and a start position, and banded alignment runs only at those candidate positions.
The index is bounded in size and serialised with each task, so texts are read once and never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import document_texts
from chatlens.llm.license_templates import TEMPLATES
from chatlens.llm.words import (
    LETTERS_AND_DIGITS,
    WordBatch,
    to_record_batch,
    bounded_batches,
    concat_ranges,
    run_starts,
)

MAX_TEMPLATE_WORDS = 2_000_000

# Templates up to this length must match every word, since a different name or version is a different license.
NOTICE_WORDS = 15

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_SCHEMA = "doc_id long, license string, start long, end long, matched_words long, template_words long, coverage double"

# Typographic quotes, dashes and spaces would otherwise count as letters. Each is replaced by one space.
_TYPOGRAPHY_PATTERN = r"[\u00a0\u00ab\u00bb\u2000-\u206f]"


class Alignment(NamedTuple):
    """A local alignment with ``matched`` matching words, spanning word offsets ``start`` to ``end`` of the text."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(docs: DataFrame, index: "TemplateIndex | None" = None) -> DataFrame:
    """Return one row per license match in each document, using ``license_templates`` by default.

    Each row has the ``license``, the span from ``start`` to ``end`` (exclusive) in code points, and the ``coverage``
    (``matched_words`` / ``template_words``). Matching ignores ASCII case, punctuation and line breaks. When matches
    overlap, only the best is reported, with ties going to the first template. Documents with no match, including
    those with null or empty text, produce no rows.
    """
    index = index or TemplateIndex(TEMPLATES)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            matches = index.matches(batch["text"])
            if rows := [
                (batch["doc_id"][text_idx].as_py(), *match)
                for text_idx, *match in matches
            ]:
                yield to_record_batch(
                    rows, [field.split()[0] for field in _SCHEMA.split(",")]
                )

    return (
        document_texts(docs)
        .withColumn("text", F.regexp_replace("text", _TYPOGRAPHY_PATTERN, " "))
        .mapInArrow(scan_batches, _SCHEMA)
    )


def winnow(words: WordBatch, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rightmost minimum hash of every ``window`` consecutive n-grams in a text, and its first word's index.

    Two texts that share ``gram + window - 1`` consecutive words share a fingerprint.
    """
    hashes, counts = words.grams(gram)
    text_offsets = np.cumsum(counts) - counts
    window_starts = concat_ranges(text_offsets, np.maximum(counts - window + 1, 0))
    min_indices = window_starts
    for step in range(1, window):
        min_indices = np.where(
            hashes[window_starts + step] <= hashes[min_indices],
            window_starts + step,
            min_indices,
        )
    min_indices = min_indices[run_starts(min_indices)]
    return hashes[min_indices], concat_ranges(words.firsts, counts)[min_indices]


def align(
    template: list[int], text: list[int | None], origin: int, band: int
) -> Alignment:
    """Run banded Smith-Waterman, aligning template word ``i`` only within ``band`` of text word ``origin + i``."""
    empty_cell = (0, 0, 0)
    best, prev_row = Alignment(0, 0, 0, 0), {}
    for row, template_word in enumerate(template):
        curr_row = {}
        for column in range(
            max(origin + row - band, 0), min(origin + row + band + 1, len(text))
        ):
            score, matched, start = prev_row.get(column - 1, empty_cell)
            if text[column] == template_word:
                curr_row[column] = (
                    score + _MATCH,
                    matched + 1,
                    start if score else column,
                )
                if curr_row[column][:2] > best[:2]:
                    best = Alignment(*curr_row[column], column + 1)
            elif score or column in prev_row or column - 1 in curr_row:
                gap_source = max(
                    prev_row.get(column, empty_cell),
                    curr_row.get(column - 1, empty_cell),
                )
                cell = max(
                    (score + _MISMATCH, matched, start),
                    (gap_source[0] + _GAP, *gap_source[1:]),
                )
                if cell[0] > 0:
                    curr_row[column] = cell
        prev_row = curr_row
    return best


class TemplateIndex:
    """An inverted index from fingerprints to positions in ``templates``, given as (license, text) pairs.

    A match must cover ``min_coverage`` of a template's words, or all of them for a short notice. Insertions and
    deletions may shift the alignment by up to ``band`` words.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]],
        min_coverage: float = 0.7,
        band: int = 12,
        gram: int = 2,
        window: int = 2,
    ):
        templates = list(templates)
        template_texts = pa.array(
            [re.sub(_TYPOGRAPHY_PATTERN, " ", text) for _, text in templates],
            pa.string(),
        )
        words = WordBatch(template_texts, LETTERS_AND_DIGITS, lower_ascii=True)
        if (
            words.counts.sum() > MAX_TEMPLATE_WORDS
            or (words.counts < gram + window - 1).any()
        ):
            raise ValueError(
                f"Templates need {gram + window - 1} words each and {MAX_TEMPLATE_WORDS} at most together"
            )
        self._band = band
        self._gram = gram
        self._window = window
        self._licenses = [name for name, _ in templates]
        self._words = np.split(words.hashes, words.firsts[1:])
        self._coverages = np.where(words.counts <= NOTICE_WORDS, 1, min_coverage)

        fingerprints, positions = winnow(words, gram, window)
        order = np.argsort(fingerprints, kind="stable")
        self._fingerprints, self._firsts, self._counts = np.unique(
            fingerprints[order], return_index=True, return_counts=True
        )
        self._templates = (
            np.searchsorted(words.firsts, positions[order], side="right") - 1
        )
        self._offsets = positions[order] - words.firsts[self._templates]
        # A changed word alters every n-gram containing it. Require over half of the fingerprints expected to remain.
        intact_fraction = np.maximum(1 - gram * (1 - self._coverages), 0)
        self._votes_needed = (
            np.bincount(self._templates, minlength=len(templates))
            * intact_fraction
            // 2
            + 1
        )

    def matches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each match in a batch as the text's index followed by the match columns of ``scan_licenses``."""
        words = WordBatch(texts, LETTERS_AND_DIGITS, lower_ascii=True)
        for text_idx, origins in self._candidates(words).items():
            word_slice = slice(
                words.firsts[text_idx], words.firsts[text_idx] + words.counts[text_idx]
            )
            text, first_byte = (
                words.hashes[word_slice].tolist(),
                words.text_starts[text_idx],
            )
            hits = [
                (match, template)
                for template in origins
                for match in self._occurrences(template, text, origins[template])
            ]
            text_bytes = np.frombuffer(words.data, np.uint8)[
                first_byte : words.text_starts[text_idx + 1]
            ]
            code_points = np.cumsum(text_bytes & 0xC0 != 0x80) - 1
            is_covered = np.zeros(len(text), bool)
            for match, template in sorted(
                hits, key=lambda hit: (-hit[0].score, len(self._words[hit[1]]), hit[1])
            ):
                if not is_covered[match.start : match.end].any():
                    is_covered[match.start : match.end] = True
                    byte_span = np.array(
                        [
                            words.starts[word_slice][match.start],
                            words.ends[word_slice][match.end - 1],
                        ]
                    )
                    start, end = code_points[byte_span - first_byte].tolist()
                    size = len(self._words[template])
                    yield text_idx, self._licenses[
                        template
                    ], start, end, match.matched, size, match.matched / size

    def _candidates(self, words: WordBatch) -> dict[int, dict[int, list[int]]]:
        """Return the starting word offsets that have enough fingerprint votes, keyed by text and template."""
        fingerprints, positions = winnow(words, self._gram, self._window)
        entries = pd.Index(self._fingerprints).get_indexer(fingerprints)
        positions = positions[entries >= 0]
        entries = entries[entries >= 0]
        postings = concat_ranges(self._firsts[entries], self._counts[entries])
        positions = np.repeat(positions, self._counts[entries])
        text_ids = np.searchsorted(words.firsts, positions, side="right") - 1
        template_ids = self._templates[postings]
        origins = positions - words.firsts[text_ids] - self._offsets[postings]

        vote_keys = ((text_ids * len(self._licenses) + template_ids) << 32) + origins
        keys, first_indices, counts = np.unique(
            vote_keys, return_index=True, return_counts=True
        )
        vote_keys.sort()
        votes = vote_keys.searchsorted(
            keys + self._band, side="right"
        ) - vote_keys.searchsorted(keys - self._band)
        accepted = np.flatnonzero(
            votes >= self._votes_needed[template_ids[first_indices]]
        )
        candidates = defaultdict(lambda: defaultdict(list))
        for i in first_indices[accepted[np.argsort(-counts[accepted], kind="stable")]]:
            candidates[int(text_ids[i])][int(template_ids[i])].append(int(origins[i]))
        return candidates

    def _occurrences(
        self, template: int, text: list[int], origins: list[int]
    ) -> Iterator[Alignment]:
        """Yield all matching alignments at each origin, masking matched spans to avoid duplicates."""
        template_words = self._words[template].tolist()
        text = text.copy()
        min_matched = max(math.ceil(self._coverages[template] * len(template_words)), 1)
        for origin in origins:
            while True:
                band_words = set(
                    text[
                        max(origin - self._band, 0) : origin
                        + len(template_words)
                        + self._band
                    ]
                )
                if sum(word in band_words for word in template_words) < min_matched:
                    break
                match = align(template_words, text, origin, self._band)
                if match.matched < min_matched:
                    break
                text[match.start : match.end] = [None] * (match.end - match.start)
                yield match
