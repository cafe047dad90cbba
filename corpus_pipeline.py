"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the data directory that also contains ``labels`` and ``benchmark``. All stages but the last preserve the input columns.
Edge-case rows are handled as documented in ``chatlens.llm``, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import build_session
from chatlens.llm.decontamination import drop_contaminated
from chatlens.llm.frames import Workspace
from chatlens.llm.near_duplicates import drop_near_duplicates
from chatlens.llm.packing import assemble_sequences, assign_sequences
from chatlens.llm.pii import train_span_classifier
from chatlens.llm.quality import drop_low_quality
from chatlens.llm.queries import checksummed_pieces, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier. If there are no labels, all documents are kept."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Documents are clustered by 5-word shingle similarity with a threshold of 0.8. All empty documents are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages. Empty documents are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, if present, for rows with non-null text."""
    redacted = train_span_classifier(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk the documents, then assign each chunk to a 1,024-token sequence.

    An empty document produces only the end-of-text token.
    """
    return assign_sequences(checksummed_pieces(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir)).rows
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data)).write.parquet(options.output)
