import pytest

from chatlens.llm import queries
from chatlens.llm.decontamination import detect_contamination, drop_contaminated
from chatlens.llm.positional_index import PositionalIndex
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    edge_case_documents,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"


def test_query_matches_sql_and_brute_force(
    spark, corpus_dir, corpus_texts, benchmark_items
):
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for doc_id, (
            n_words,
            n_hit,
            item_ids,
            is_contaminated,
        ) in brute_force.contamination(corpus_texts, benchmark_items).items()
    }
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    assert (
        collect_by_doc_id(
            result_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, without_broadcasts):
    question = random_words(1, 20)
    items = [(10, " ".join(question))] * 2 + [
        (9, " ".join(question[3:])),
        (1, "Éa B"),
        (2, None),
        (3, "?!"),
        (None, "no id"),
    ]
    items.append((4, "ho " * 15))
    texts = {
        1: ", ".join(question),
        2: " ".join(question[:12]),
        3: " ".join(question[:13] + ["x"] * 247),
        4: " ".join(question[:13] + ["x"] * 248),
        5: "ÉA_b éa b no-ID",
        6: None,
        7: "",
        8: "Ho! " * 3000,
        2**62: " ".join(random_words(2, 60_000) + question),
    }
    expected = brute_force.contamination(texts, items)
    assert [expected[doc_id][3] for doc_id in (2, 3, 4)] == [False, True, False]
    report_df = detect_contamination(
        edge_case_documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    assert (
        collect_by_doc_id(report_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


@pytest.mark.parametrize(("texts", "items"), [({}, [(1, "a b")]), ({1: "a b"}, [])])
def test_empty_corpus_or_benchmark_drops_no_documents(spark, texts, items):
    assert (
        collect_by_doc_id(
            drop_contaminated(
                documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
            ),
            "text",
        )
        == texts
    )


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = {
        1: "the quick fox",
        2: "so the quick brown fox",
        3: "the quick and very brown fox",
        4: "the fox, the fox",
    }
    PositionalIndex.build(documents(spark, texts), str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    phrases_df = make_df(
        spark,
        [(1, ["the", "quick", "fox"]), (2, ["quick", "cat"]), (3, [])],
        "phrase_id long, terms array<string>",
    )
    assert index.postings.where("term != ''").count() == 18
    assert_rows(index.search(phrases_df, slop=1), [(1, 1, 0, 3, 0), (1, 2, 1, 5, 1)])
