import random

from chatlens.llm import queries
from chatlens.llm.quality import CoTrainingConfig, co_train, quality_scores
from chatlens.llm.quality_views import document_views
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_doc_id,
    documents,
    make_df,
    edge_case_documents,
    random_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_keeps_high_quality_and_rejects_low_quality_held_out_documents(
    spark, data_root
):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = quality_scores(docs, labels.where("doc_id % 3 != 0"))
    held_out_df = scores_df.join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.05, keep_rates
    assert scores_df.count() == docs.count()


def test_content_view_pseudo_labels_unlabelled_sources_for_metadata_view(spark):
    def make_row(doc_id: int) -> tuple:
        words = random_words(doc_id, random.Random(doc_id).randint(30, 90))
        text = " $$$ ".join(words) if doc_id % 2 else " ".join(words)
        return (
            doc_id,
            text,
            "en",
            f"{'known' if doc_id < 300 else 'new'} {'spam' if doc_id % 2 else 'news'}",
            None,
        )

    views = document_views(
        make_df(spark, list(map(make_row, range(900))), DOCUMENT_SCHEMA)
    )
    labels = make_df(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA
    )
    baseline, co_trained = (
        co_train(views, labels, CoTrainingConfig(exchanges=exchanges))
        for exchanges in (0, 2)
    )
    before, after = (
        collect_by_doc_id(model.score(views), "metadata_score")
        for model in (baseline, co_trained)
    )
    assert before[898] == before[899]
    assert after[898] > 0.8 and after[899] < 0.2
    assert min(co_trained.received.values()) > 0


def test_handles_edge_case_documents_and_labels(spark):
    texts = {
        doc_id: (" | " if doc_id % 2 else " ").join(random_words(doc_id, 50))
        for doc_id in range(40)
    }
    texts |= {100: None, 103: "", 102: " ".join(random_words(1, 80_000))}
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)] * 2 + [
        (0, 0),
        (31, None),
        (33, 7),
        (None, 1),
        (999, 0),
    ]
    scores = collect_by_doc_id(
        quality_scores(
            edge_case_documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
        ),
        "score",
        "kept",
    )
    assert scores.keys() == texts.keys() and all(
        0 <= score <= 1 for score, _ in scores.values()
    )
    assert scores[100] == scores[103]
    assert [scores[doc_id][1] for doc_id in range(40)] == [True, False] * 20


def test_keeps_all_documents_without_labels_or_metadata(spark):
    empty_labels = make_df(spark, [], LABEL_SCHEMA)
    assert collect_by_doc_id(
        quality_scores(
            documents(spark, {1: "a b"}).select("doc_id", "text"), empty_labels
        ),
        "score",
        "kept",
    ) == {1: (0.5, True)}
    assert quality_scores(documents(spark, {}), empty_labels).count() == 0
