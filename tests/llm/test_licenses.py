import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import queries
from chatlens.llm.license_templates import TEMPLATES
from chatlens.llm.licenses import TemplateIndex, align, scan_licenses, winnow
from chatlens.llm.words import LETTERS_AND_DIGITS, WordBatch
from tests.comparison import assert_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)

NOTICES = {
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
}

SEQUENCES = st.lists(st.sampled_from("abc"), max_size=14)


def test_query_matches_regex_search_for_notices(spark, corpus_dir, corpus_texts):
    expected = [
        (doc_id, license_id, *match.span(), 1.0)
        for doc_id, text in corpus_texts.items()
        for notice, license_id in NOTICES.items()
        for match in re.finditer(re.sub(r"\W+", r"\\W+", notice), text, re.IGNORECASE)
    ]
    assert expected
    assert_rows(
        queries.license_matches(spark, corpus_dir).select(
            "doc_id", "license", "start", "end", "coverage"
        ),
        expected,
    )


def test_each_template_matches_only_its_own_license():
    texts = pa.array([f"Été {template_text} да" for _, template_text in TEMPLATES])
    actual = [
        (i, license_id, start, coverage)
        for i, license_id, start, *_, coverage in TemplateIndex(TEMPLATES).matches(
            texts
        )
    ]
    assert sorted(actual) == [
        (i, license_id, 4, 1.0) for i, (license_id, _) in enumerate(TEMPLATES)
    ]


def test_scan_handles_edited_repeated_and_edge_case_texts(spark):
    mit_words = re.findall(
        r"\w+",
        next(
            template_text
            for license_id, template_text in TEMPLATES
            if license_id == "MIT"
        ),
    )
    edited_words = [
        *mit_words[:5],
        *apply_random_edits(mit_words[5:40], 4, 1),
        "inserted",
        "words",
        *mit_words[43:],
    ]
    filler = " ".join(random_words(1, 50_000))
    texts = {
        1: "# " + "\n# ".join(edited_words),
        2: f"{filler} “ALL RIGHTS RESERVED”",
        3: "All rights reserved. " * 40,
        4: "Released under the Zlib License. " + " ".join(mit_words[:30]),
        5: None,
        6: "",
    }
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    expected = [
        (1, "MIT", 2, len(texts[1]), len(mit_words) - 7),
        (2, all_rights_reserved, len(filler) + 2, len(texts[2]) - 1, 3),
    ]
    expected += [(3, all_rights_reserved, 21 * i, 21 * i + 19, 3) for i in range(40)]
    assert_rows(
        scan_licenses(edge_case_documents(spark, texts)).drop(
            "template_words", "coverage"
        ),
        expected,
    )


def test_empty_corpus_or_template_index_returns_no_matches(spark):
    assert scan_licenses(documents(spark, {})).count() == 0
    assert not list(TemplateIndex([]).matches(pa.array(["All rights reserved."])))


def test_rejects_template_too_short_to_guarantee_a_fingerprint():
    with pytest.raises(ValueError, match="3 words"):
        TemplateIndex([("MIT", "MIT License")])


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES, st.lists(st.sampled_from("abc"), min_size=6, max_size=6))
def test_winnowing_detects_overlap_at_guarantee_threshold(prefix, suffix, overlap):
    def get_fingerprints(words):
        return set(
            winnow(
                WordBatch(pa.array([" ".join(words)]), LETTERS_AND_DIGITS),
                gram=3,
                window=4,
            )[0]
        )

    assert get_fingerprints(prefix + overlap) & get_fingerprints(overlap + suffix)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15))
def test_alignment_score_matches_smith_waterman_within_band(template, text, band):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for row, template_word in enumerate(template):
        for column in (
            column for column in range(len(text)) if abs(column - row) <= band
        ):
            diagonal_score = scores[row][column] + (
                2 if template_word == text[column] else -1
            )
            scores[row + 1][column + 1] = max(
                0,
                diagonal_score,
                scores[row][column + 1] - 1,
                scores[row + 1][column] - 1,
            )
    assert align(template, text, 0, band).score == max(map(max, scores))
