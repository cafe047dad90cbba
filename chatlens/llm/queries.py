"""Named queries that run each corpus operator on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<table>.parquet``. When an operator
outputs text or token ids, its query returns their digests so that runs are cheap to compare. Queries that can be
expressed in SQL have a DuckDB reference implementation, ``<QUERY>_SQL``, which the tests compare against.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import packing, sharding
from chatlens.llm.decontamination import detect_contamination
from chatlens.llm.frames import Workspace
from chatlens.llm.licenses import scan_licenses
from chatlens.llm.minhash import MinHash
from chatlens.llm.near_duplicates import near_duplicate_groups
from chatlens.llm.neighbours import nearest_neighbours
from chatlens.llm.pii import train_span_classifier
from chatlens.llm.pii_labelers import BASE_KINDS
from chatlens.llm.quality import quality_scores
from chatlens.llm.substring_dedup import deduplicate_substrings
from chatlens.llm.toxicity import train_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x20\x09-\x0D]+"


def _ngrams_sql(
    table: str, key: str, text_expr: str, word_pattern: str, length: int
) -> str:
    """Build SQL returning each ``word``, its ``start`` and the n-gram (``run``) of up to ``length`` words from it."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS run_words
    FROM (SELECT * EXCLUDE (words), unnest(range(len(words))) AS start, unnest(words) AS word
          FROM (SELECT {key}, row_number() OVER () AS entry, regexp_extract_all({text_expr}, '{word_pattern}') AS words
                FROM {table}))
    WINDOW ahead AS (PARTITION BY entry ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every license text or notice in the corpus, with its span and template coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


BENCHMARK_CONTAMINATION_SQL = f"""
WITH places AS ({_ngrams_sql('documents', 'doc_id', _LOWERCASE_TEXT_SQL, _TERM, 13)}),
item_places AS ({_ngrams_sql('benchmark', 'item_id', _LOWERCASE_TEXT_SQL, _TERM, 13)}),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, unnest(range(p.start, p.start + i.run_words)) AS position
    FROM places p JOIN item_places i ON p.word = i.word AND starts_with(p.run || ' ', i.run || ' ')
    WHERE i.run_words = 13 OR i.start = 0),
sizes AS (SELECT doc_id, count(word) AS n_words FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matched benchmark items."""
    report = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


REPEATED_PASSAGES_SQL = f"""
WITH places AS ({_ngrams_sql('documents', 'doc_id', 'text', _WORD, 20)}),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS removed
    FROM (SELECT *, run_words = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1 AS repeats
          FROM places))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-grams and return each document's word counts and a digest of its remaining text."""
    deduplicated = deduplicate_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards of at most 32 MiB of text, and return the shard each document is read back from."""
    documents = read_table(spark, data_dir, "documents")
    sharded_docs, directory = sharding.write_shards(
        documents, Workspace(spark).path("corpus")
    )
    shards = directory.shards.withColumnsRenamed(
        {"n_docs": "shard_docs", "n_bytes": "shard_bytes"}
    )
    assignments = sharded_docs.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard_id"
    )
    return assignments.join(shards, "shard_id").select(
        "doc_id", "n_bytes", *shards.columns
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the fixed-format kinds."""
    documents = read_table(spark, data_dir, "documents")
    detections = train_span_classifier(documents).find(documents)
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    digest = _sha256(format_spans(base_spans)).alias("base_sha256")
    all_spans = format_spans(F.col("spans")).alias("spans")
    return detections.select("doc_id", *map(count_spans, BASE_KINDS), digest, all_spans)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, metadata and combined quality probabilities, and whether to keep it."""
    return quality_scores(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A quarter of the labels are ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE places AS ({_ngrams_sql('documents', 'doc_id', _LOWERCASE_TEXT_SQL, _WORD, 5)}),
shingles AS (SELECT DISTINCT doc_id, run AS shingle FROM places WHERE run_words = 5 OR start = 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS near, b.doc_id AS far FROM sized a JOIN sized b USING (shingle)
    GROUP BY near, far, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT far, origin FROM reach JOIN links ON near = doc_id WHERE origin < far)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reach.doc_id) AS n_shingles,
       min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reach GROUP BY doc_id"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the position of each document piece."""
    pieces = checksummed_pieces(read_table(spark, data_dir, "documents"))
    return packing.assign_sequences(pieces.drop("ids"))


QUERIES = (
    license_matches,
    benchmark_contamination,
    repeated_passages,
    document_shards,
    personal_data,
    document_quality,
    embedding_neighbours,
    document_toxicity,
    near_duplicates,
    packed_pieces,
)


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return document pieces with a checksum of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = packing.tokenize_and_split(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)
