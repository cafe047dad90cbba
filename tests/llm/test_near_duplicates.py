import random

import pytest
from pyspark.sql import functions as F

from chatlens.llm import prefix_filter, queries
from chatlens.llm.components import connected_components
from chatlens.llm.frames import Workspace, document_texts
from chatlens.llm.minhash import MinHash
from chatlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_df,
    edge_case_documents,
    random_words,
)

COLUMNS = "n_shingles", "component_id", "kept"


def test_query_matches_sql_and_brute_force(spark, corpus_dir, corpus_texts):
    result_df = queries.near_duplicates(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.NEAR_DUPLICATES_SQL)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force.near_duplicates(
        corpus_texts, 85
    )


def test_finds_all_near_duplicates_in_skewed_buckets(
    spark, without_broadcasts, monkeypatch
):
    """Cover edited copies with no original, a chain of incremental edits, and unrelated texts sharing a passage."""
    monkeypatch.setattr(prefix_filter, "TILE_ROWS", 30)
    original = random_words(1, 150)
    passage = random_words(2, 80)
    edit_chain = [random_words(3, 200)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, 900 + step))
    edited_copies = [apply_random_edits(original, 1 + i % 4, i) for i in range(240)]
    shared_passage_docs = [passage + random_words(100 + i, i % 40) for i in range(120)]
    corpus = [*edited_copies, *edit_chain, *shared_passage_docs]
    random.Random(0).shuffle(corpus)
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(corpus)}
    groups_df = near_duplicate_groups(documents(spark, texts), MinHash(threshold=0.85))
    assert collect_by_doc_id(groups_df, *COLUMNS) == brute_force.near_duplicates(
        texts, 85
    )


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    long_doc_words = random_words(4, 60_000)
    texts = {
        1: " ".join(words),
        2: " ".join(words[:84]).upper(),
        3: " ".join(words[21:]),
        4: None,
        5: "",
        6: " \t\n",
        7: "two words",
        -8: "TWO\nwords",
        9: "É x",
        10: "é x",
        2**62: " ".join(long_doc_words),
        2**62 + 1: " ".join(apply_random_edits(long_doc_words, 50, 1)),
    }
    expected = brute_force.near_duplicates(texts, 80)
    assert [expected[doc_id][1] for doc_id in (2, 3, 5, 7, 10)] == [1, 3, 5, -8, 10]
    docs_df = edge_case_documents(spark, texts)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text") == {
        doc_id: text for doc_id, text in texts.items() if expected[doc_id][2]
    }


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, {})).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(spark, bits):
    original = random_words(5, 400)
    minhash = MinHash(permutations=1024, bits=bits)
    texts = {
        n_edits: " ".join(apply_random_edits(original, n_edits, 1))
        for n_edits in (0, 5, 30, 5000)
    }
    sketches_df = minhash.sketches(document_texts(documents(spark, texts)))
    original_signature = F.array(
        *(
            F.lit(word).cast("long")
            for word in collect_by_doc_id(sketches_df, "signature")[0]
        )
    )
    estimates = collect_by_doc_id(
        sketches_df.withColumn(
            "estimate", minhash.similarity(original_signature, F.col("signature"))
        ),
        "estimate",
    )
    for doc_id, estimate in estimates.items():
        left = brute_force.shingles(texts[0])
        right = brute_force.shingles(texts[doc_id])
        assert estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.09
        )


def test_connected_components_handles_long_path_star_and_duplicate_edges(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
        (-1, -2),
        (-2, -1),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "left long, right long"), Workspace(spark)
    )
    assert collect_by_doc_id(components_df, "component_id") == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
