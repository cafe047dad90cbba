import random
from collections import defaultdict

from chatlens.llm import queries
from chatlens.llm.de_bruijn import find_repeated_paths
from chatlens.llm.frames import Workspace, document_texts
from chatlens.llm.substring_dedup import deduplicate_substrings
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)

COLUMNS = "n_words", "n_removed", "text"


def test_query_matches_sql_and_brute_force(spark, corpus_dir, corpus_texts):
    deduplicated = brute_force.remove_repeated_ngrams(corpus_texts, 20)
    expected = {
        doc_id: (n_words, n_removed, brute_force.sha256(text))
        for doc_id, (n_words, n_removed, text) in deduplicated.items()
    }
    result_df = queries.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.REPEATED_PASSAGES_SQL)
    assert (
        collect_by_doc_id(result_df, "n_words", "n_removed", "kept_sha256") == expected
    )


def test_handles_edge_case_rows_cycles_and_frequent_passages(spark, without_broadcasts):
    passage = random_words(1, 60)
    long_passage = random_words(2, 50_000)
    texts = {
        7: " ".join(passage),
        -3: "\t".join(passage[:20]),
        1: " ".join(passage[30:49]),
        2: " ".join(passage).upper(),
        3: "again " * 500,
        4: " ".join(random_words(3, 7) * 40),
        5: None,
        6: " \n",
        2**62: " ".join(long_passage),
        -(2**62): " ".join(apply_random_edits(long_passage, 30, 1)),
    }
    texts |= {
        100
        - n: " ".join(
            random_words(10 + n, n)
            + apply_random_edits(passage, n % 2, n)
            + random_words(90 + n, 5)
        )
        for n in range(80)
    }
    assert collect_by_doc_id(
        deduplicate_substrings(edge_case_documents(spark, texts)), *COLUMNS
    ) == brute_force.remove_repeated_ngrams(texts, 20)


def test_hash_collisions_cause_no_false_positives_or_negatives(spark):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=60))
        for doc_id in rng.sample(range(1000), 30)
    }
    deduplicated_df = deduplicate_substrings(
        documents(spark, texts), window=8, hash_bits=9
    )
    assert collect_by_doc_id(
        deduplicated_df, *COLUMNS
    ) == brute_force.remove_repeated_ngrams(texts, 8)


def test_repeated_paths_end_at_branch_nodes(spark):
    texts = {1: "a b c d e f g", 2: "a b c d e f g", 3: "x c d e y", 4: "p q r s"}
    occurrences = defaultdict(list)
    for path in find_repeated_paths(
        document_texts(documents(spark, texts)), 2, Workspace(spark)
    ).collect():
        occurrences[
            " ".join(texts[path.doc_id].split()[path.start : path.end]), path.source_id
        ].append(path.doc_id)
    actual = {path: sorted(doc_ids) for path, doc_ids in occurrences.items()}
    assert actual == {
        ("a b c", 1): [1, 2],
        ("c d e", 1): [1, 2, 3],
        ("e f g", 1): [1, 2],
    }


def test_empty_input_produces_no_rows(spark):
    assert deduplicate_substrings(documents(spark, {})).count() == 0
