import random
import zlib

from chatlens.llm import queries
from chatlens.llm.toxicity import train_toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    make_df,
    edge_case_documents,
    random_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults, and misspellings of them that do not appear in the training data.
INSULTS = "grumblewart", "snorklepuff"
MISSPELLINGS = "Grumblewarrt", "snorklepufff!", "xgrumblewarts"


def make_text(doc_id: int, extra_words: list[str]) -> str:
    words = random_words(doc_id, 60) + extra_words
    random.Random(doc_id).shuffle(words)
    return " ".join(words)


def test_held_out_precision_and_recall_exceed_95_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_doc_id(
        queries.document_toxicity(spark, data_dir), "held_out", "score", "predicted"
    )
    for doc_id, (held_out, score, predicted) in scores.items():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (score >= 0.3) and 0 <= score <= 1
    # Exclude low-quality documents: some are labelled toxic even though no toxic words remain in their text.
    labels = collect_by_doc_id(
        queries.read_table(spark, data_dir, "labels").where("quality = 1"), "toxic"
    )
    outcomes = [
        (toxic, scores[doc_id][2])
        for doc_id, toxic in labels.items()
        if scores[doc_id][0]
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp > 19 * fn and tp > 19 * fp, (tp, fn, fp)


def test_detects_unseen_misspellings_among_edge_case_rows(spark):
    texts = {
        doc_id: make_text(doc_id, [INSULTS[doc_id % 2]] * 2 * (doc_id < 60))
        for doc_id in range(200)
    }
    labels = [(doc_id, int(doc_id < 60)) for doc_id in texts] * 2 + [
        (None, 1),
        (300, None),
        (999, 1),
    ]
    texts |= {
        300 + index: make_text(index, [word] * 2)
        for index, word in enumerate(MISSPELLINGS)
    }
    texts |= {
        400: None,
        401: "",
        402: "?!",
        403: " ".join(random_words(1, 80_000)),
        404: "x" * 300_000,
    }
    docs = edge_case_documents(spark, texts)
    scores = collect_by_doc_id(
        train_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA)).score(docs),
        "score",
        "predicted",
    )
    assert scores.keys() == texts.keys()
    assert {doc_id for doc_id, (_, predicted) in scores.items() if predicted} == {
        *range(60),
        300,
        301,
        302,
    }
    assert scores[400] == scores[401] == scores[402]


def test_learns_insult_from_two_examples_without_overfitting_to_single_example_topic(
    spark,
):
    extra_words = {doc_id: [INSULTS[0]] * 2 * (doc_id < 40) for doc_id in range(300)}
    extra_words |= {
        0: [INSULTS[1]] * 4,
        1: [INSULTS[1]] * 4,
        2: [INSULTS[0]] * 2 + ["photography"] * 20,
    }
    labels = make_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in extra_words], LABEL_SCHEMA
    )
    model = train_toxicity(
        documents(
            spark,
            {doc_id: make_text(doc_id, extra_words[doc_id]) for doc_id in extra_words},
        ),
        labels,
    )
    unseen_df = documents(
        spark,
        {
            500: make_text(500, [INSULTS[1]] * 4),
            501: make_text(501, ["photography"] * 20),
        },
    )
    assert collect_by_doc_id(model.score(unseen_df), "predicted") == {500: 1, 501: 0}


def test_flags_no_documents_without_training_data(spark):
    model = train_toxicity(documents(spark, {}), make_df(spark, [], LABEL_SCHEMA))
    assert model.score(documents(spark, {})).count() == 0
    assert collect_by_doc_id(
        model.score(documents(spark, {1: None, 2: INSULTS[0]}).repartition(2)),
        "predicted",
    ) == {1: 0, 2: 0}
