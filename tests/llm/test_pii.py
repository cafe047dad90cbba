import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import queries
from chatlens.llm.label_model import PRIOR, estimate_reliabilities
from chatlens.llm.pii import train_span_classifier
from chatlens.llm.pii_labelers import BASE_KINDS, find_candidates
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, documents, edge_case_documents

# All names, numbers, addresses and keys below are synthetic test data.
REDACTIONS = {
    "😀 ann@example.org, 10.0.0.255, 4111 1111 1111 1111, +1 (202) 555-0100.": "😀 [EMAIL], [IP], [CARD], [PHONE].",
    "Yesterday Maria Schmidt met Dr. Zorba Quill in New Town.": "Yesterday [NAME] met Dr. [NAME] in New Town.",
    "Call (202) 555-0199 or write ann [at] example [dot] org": "Call [PHONE] or write [EMAIL]",
    "SSN 123-45-6789, lives at 12 Made Up Street": "SSN [NATIONAL_ID], lives at [ADDRESS]",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "pay DE89 3704 0044 0532 0130 00 from 2001:db8::7:1": "pay [IBAN] from [IP]",
    "from 10.0.0.12 4111111111111111": "from [IP] [CARD]",
    "4111111111111111@example.org": "[EMAIL]",
}
NON_PII_TEXTS = [
    None,
    "",
    "version 1.2.3.999, order 9999888877776660, commit 0123456789abcdef0123456789abcdef",
    "a" * 300_000 + "@ " + "7" * 300_000 + " .1.2.3 " + "A" * 300_000,
]
FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    "\n",
    "0",
    "25",
    "256",
    "1.2",
    "b.c",
    "@b.c",
    "4111",
    "1111",
    "٣",
]


def test_query_reports_exactly_base_spans_plus_secrets_and_cards(
    spark, corpus_dir, corpus_texts
):
    actual = collect_by_doc_id(
        queries.personal_data(spark, corpus_dir),
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    )
    assert actual.keys() == corpus_texts.keys()
    for doc_id, text in corpus_texts.items():
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in brute_force.find_pii_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w+)"', text)
        ]
        card_candidates = re.finditer(r"\b[0-9]{16}\b", text)
        card_spans = [
            f"card:{card.start()}:{card.end()}"
            for card in card_candidates
            if brute_force.find_pii_spans(card[0])
        ]
        assert actual[doc_id][:5] == (*counts, brute_force.sha256(",".join(base_spans)))
        assert set(actual[doc_id][5].split(",")) - {""} == {
            *base_spans,
            *secret_spans,
            *card_spans,
        }


def test_redacts_every_pii_type_and_preserves_other_text(spark):
    docs = edge_case_documents(spark, dict(enumerate([*REDACTIONS, *NON_PII_TEXTS])))
    redacted_df = train_span_classifier(docs).redact(docs)
    assert redacted_df.columns == docs.columns
    assert collect_by_doc_id(redacted_df, "text") == dict(
        enumerate([*REDACTIONS.values(), *NON_PII_TEXTS])
    )


def test_classifier_trained_on_empty_corpus_falls_back_to_labelers(spark):
    classifier = train_span_classifier(documents(spark, {}))
    assert classifier.find(documents(spark, {})).count() == 0
    assert collect_by_doc_id(
        classifier.redact(documents(spark, {1: "Ask John Smith"})), "text"
    ) == {1: "Ask [NAME]"}


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    actual = [span[:3] for _, span in find_candidates(pa.array([text])) if span.base]
    assert sorted(actual) == sorted(brute_force.find_pii_spans(text))


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_rates = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < PRIOR, 1, -1)
    votes = np.where(
        rng.random((50_000, 4)) < true_rates, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.9)
    estimates = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), assumed=np.full(4, 0.8)
    )
    assert estimates == pytest.approx(true_rates, abs=0.05)
    assert sorted(estimates, reverse=True) == list(estimates)


def test_labeler_without_overlap_keeps_prior_reliability_at_any_corpus_size():
    for count in (1, 10**9):
        assert estimate_reliabilities(
            np.array([[1, 0]]), np.array([count]), np.full(2, 0.8)
        ) == pytest.approx(0.8)
