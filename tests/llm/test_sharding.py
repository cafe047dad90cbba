from collections import Counter

from chatlens.llm import queries, sharding
from tests.llm.corpora import collect_by_doc_id, documents, edge_case_documents


def reference_shards(docs, max_bytes: int) -> dict[int, int]:
    """Compute expected shard IDs by splitting oversized buckets one at a time on binary hash prefixes."""
    entries = collect_by_doc_id(
        docs.selectExpr(
            "doc_id", "lpad(bin(xxhash64(doc_id)), 64, '0') AS bits", "text"
        ),
        "bits",
        "text",
    )
    pending, shards = [""], {}
    for prefix in pending:
        sizes = {
            doc_id: len((text or "").encode())
            for doc_id, (bits, text) in entries.items()
            if bits.startswith(prefix)
        }
        if sum(sizes.values()) > max_bytes and len(sizes) > 1:
            pending += [prefix + "0", prefix + "1"]
        else:
            shards |= dict.fromkeys(sizes, int("1" + prefix, 2))
    return shards


def test_query_assigns_every_document_to_shard_within_size_limit(
    spark, corpus_dir, corpus_texts
):
    assignments = collect_by_doc_id(
        queries.document_shards(spark, corpus_dir), "n_bytes", "shard_id", "shard_bytes"
    )
    totals = Counter()
    for doc_id, text in corpus_texts.items():
        assert assignments[doc_id][0] == len(text.encode())
        totals[assignments[doc_id][1]] += assignments[doc_id][0]
    assert all(
        totals[shard_id] == shard_bytes <= sharding.SHARD_BYTES
        for _, shard_id, shard_bytes in assignments.values()
    )


def test_splits_only_oversized_buckets_at_any_depth(spark, without_broadcasts):
    docs = documents(spark, {doc_id: "é" * (doc_id % 7) ** 3 for doc_id in range(1500)})
    directory = sharding.build_directory(docs, max_bytes=400)
    assert directory.global_depth > 15
    assert collect_by_doc_id(
        sharding.assign_shards(docs, directory), "shard_id"
    ) == reference_shards(docs, 400)


def test_edge_case_documents_round_trip_with_one_file_per_shard(spark, tmp_path):
    texts = {doc_id: "x" * 100 for doc_id in range(40)} | {
        -1: None,
        -2: "",
        2**62: "y" * 1_000_000,
    }
    docs = edge_case_documents(spark, texts).selectExpr("*", "'extra' AS shard_id")
    written_df, directory = sharding.write_shards(docs, str(tmp_path), max_bytes=1000)
    expected = reference_shards(documents(spark, texts), 1000)
    assert written_df.columns == docs.columns
    assert collect_by_doc_id(written_df, "text", "shard_id") == {
        doc_id: (text, expected[doc_id]) for doc_id, text in texts.items()
    }
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == directory.size
        == len(set(expected.values()))
    )
    oversized = (
        spark.read.parquet(str(tmp_path / "directory")).where("oversized").collect()
    )
    assert [(shard.shard_id, shard.n_docs) for shard in oversized] == [
        (expected[2**62], 1)
    ]


def test_empty_input_produces_no_shards(spark, tmp_path):
    written_df, directory = sharding.write_shards(documents(spark, {}), str(tmp_path))
    assert written_df.count() == directory.size == 0
