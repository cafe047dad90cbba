"""Detect benchmark contamination in training documents with a positional index. Uses only DataFrame functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import Workspace, deduplicate_by_id, text_or_empty
from chatlens.llm.positional_index import PositionalIndex, extract_terms

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``terms`` for every n-gram of ``window`` words in an item.

    A shorter item yields one window, and an item with no words yields none. Identical windows share a ``phrase_id``.
    """
    items = benchmark.select(
        "item_id", extract_terms(text_or_empty()).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    terms = F.slice("words", "start", window).alias("terms")
    windows = items.withColumn("start", F.explode(starts)).select("item_id", terms)
    return windows.withColumn("phrase_id", F.xxhash64(F.array_join("terms", " ")))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return each document's ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``contaminated`` flag.

    A hit is a word inside a match of a window from any item (``item_id``, ``text``). Matching is exact unless
    ``slop`` is set. A document is contaminated if it has hits and they make up at least ``percent``% of its words.
    Null texts have no words, duplicate items count once, and items with a null id produce hits but are not listed.
    """
    workspace = Workspace(docs.sparkSession)
    windows = workspace.store(benchmark_windows(benchmark, window)).rows
    with Workspace(docs.sparkSession) as scratch:
        index = PositionalIndex.build(
            docs,
            scratch.path("postings"),
            windows.select(F.explode("terms").alias("term")),
        )
        matches = workspace.store(
            index.search(windows.select("phrase_id", "terms").distinct(), slop)
        ).rows
        lengths = workspace.store(index.lengths()).rows

    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_rows)), F.lit(0)
    )
    hits = (
        matches.withColumn("new", n_new_hits)
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    item_matches = matches.join(windows.select("phrase_id", "item_id"), "phrase_id")
    items = item_matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return lengths.join(hits.join(items, "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags with these options, preserving all columns."""
    report = detect_contamination(docs, benchmark, **options)
    contaminated_ids = Workspace(docs.sparkSession).store(
        report.where("contaminated").select("doc_id")
    )
    return deduplicate_by_id(docs).join(
        contaminated_ids.lookup(), "doc_id", "left_anti"
    )
