import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    make_df,
    edge_case_documents,
    random_words,
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(30)] + [
        (doc_id, 1) for doc_id in (104, 105, 106)
    ]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_df(
        spark, [(1, " ".join(random_words(77, 20)))], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    texts = {
        doc_id: (" ### " if doc_id % 2 else " ").join(random_words(doc_id, 120))
        for doc_id in range(40)
    }
    texts[101] = " ".join(apply_random_edits(random_words(2, 120), 1, 1))
    texts[102] = " ".join(random_words(78, 100) + random_words(77, 20))
    # The email address is synthetic test data.
    texts[103] = " ".join([*random_words(79, 120), "ann@example.org"])
    texts |= {104: None, 105: "", 106: " ".join(random_words(80, 20_000))}
    docs = input_df = edge_case_documents(spark, texts)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = results[name] = spark.read.parquet(f"{folder}/{name}")

    high_quality_ids = {doc_id for doc_id in texts if doc_id > 100 or doc_id % 2 == 0}
    assert collect_by_doc_id(results["quality"], "text").keys() == high_quality_ids
    assert collect_by_doc_id(
        results["near_duplicates"], "text"
    ).keys() == high_quality_ids - {101}
    assert collect_by_doc_id(
        results["decontamination"], "text"
    ).keys() == high_quality_ids - {101, 102}
    expected_texts = {
        doc_id: texts[doc_id] and texts[doc_id].replace("ann@example.org", "[EMAIL]")
        for doc_id in high_quality_ids - {101, 102}
    }
    assert collect_by_doc_id(results["personal_data"], "text", "n_chars") == {
        doc_id: (text, len(text or "")) for doc_id, text in expected_texts.items()
    }
    assert (
        collect_by_doc_id(results["packing"].where("start = 0"), "doc_tokens").keys()
        == expected_texts.keys()
    )


def test_empty_input_produces_no_pieces(spark, folder):
    documents(spark, {}).write.parquet(f"{folder}/documents.parquet")
    pieces_df = corpus_pipeline.run(spark, folder)
    assert (
        " ".join(pieces_df.columns)
        == "doc_id start length ids_crc32 doc_tokens ids sequence_id offset"
    )
    assert pieces_df.count() == 0
