import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlens.llm import packing, queries
from chatlens.llm.packing_plan import (
    best_fit_decreasing,
    find_exact_fits,
    plan_packing_patterns,
    solve_repeat_counts,
)
from chatlens.llm.tokenization import TextEncoder
from tests.llm.corpora import documents, make_df, edge_case_documents, random_words

WHITE_SPACE = [" ", "  ", "\n", "\n\n", "\t", "\xa0", "\u2003", "\x85"]
FRAGMENTS = [
    *WHITE_SPACE,
    "'s",
    "'",
    "the",
    "Éa",
    "да",
    "語",
    "😀",
    "12",
    ".",
    "<",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(tokenizer_file)


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def decoded(ids) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_query_packs_every_token_once_with_low_padding(
    spark, corpus_dir, corpus_texts, tokenizer
):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    ids = {
        doc_id: np.array([*token_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in corpus_texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_encoder_reloads_tokenizer_after_unloading(encoder, tokenizer):
    text = "First words, then 語"
    for _ in range(2):
        with encoder:
            assert decoded(encoder.encode(pa.array([text]))[0].as_py()) == token_ids(
                tokenizer, text
            )
        assert not any(isinstance(value, Tokenizer) for value in vars(encoder).values())


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, tokenizer, tokenizer_file
):
    texts = {
        1: " ".join(random_words(1, 30_000)),
        2: None,
        3: "",
        4: " the" * 63,
        5: " the" * 64,
    }
    texts |= {doc_id: " the" * 20 for doc_id in range(10, 1210)}
    assigned_df = packing.assign_sequences(
        packing.tokenize_and_split(
            edge_case_documents(spark, texts), tokenizer_file, 64
        ),
        64,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(assigned_df, 64, pad_id=7).collect():
        ids = decoded(sequence.ids)
        assert ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 64 - sequence.n_tokens
        )
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    restored = {
        doc_id: [token for start in sorted(pieces) for token in pieces[start]]
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert restored == {
        doc_id: [*token_ids(tokenizer, text), 0] for doc_id, text in texts.items()
    }


def test_empty_input_produces_no_pieces(spark):
    assert (
        packing.assign_sequences(
            queries.checksummed_pieces(documents(spark, {}))
        ).count()
        == 0
    )


def test_rejects_piece_longer_than_context_window(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        packing.assign_sequences(
            make_df(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_chunked_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert list(map(decoded, encoder.encode(pa.array(texts)).to_pylist())) == [
        token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_are_used_unmodified(tokenizer_file):
    path = tokenizer_file.with_name("word_bpe_49k.json")
    text = "Two  Words"
    assert decoded(TextEncoder(path).encode(pa.array([text]))[0].as_py()) == token_ids(
        Tokenizer.from_file(str(path)), text
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=40))
def test_plan_uses_every_piece_exactly_once(counts):
    used = Counter()
    for pattern, repeats in plan_packing_patterns(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            used[length] += repeats
    assert [used[length + 1] for length in range(len(counts))] == counts


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 48))
    patterns = find_exact_fits(histogram)
    weights = np.arange(49) / 49
    pattern_matrix = np.stack(
        [np.bincount(pattern, minlength=49) for pattern in patterns]
    )
    repeats = solve_repeat_counts(patterns, histogram, weights)
    negative_gradient = pattern_matrix @ (
        weights * (histogram - repeats @ pattern_matrix)
    )
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 0.02
        and np.abs(negative_gradient[repeats > 0]).max() < 1e-6
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_packing_patterns(histogram) == {(4, 3, 3): 600}
    assert best_fit_decreasing(histogram).total() == 700
