"""Remove passages that occur earlier in the corpus, detected as repeated paths in its De Bruijn graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.de_bruijn import find_repeated_paths
from chatlens.llm.frames import Workspace, document_texts
from chatlens.operators.lookups import reset_partitioning

WINDOW_WORDS = 20

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def deduplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, hash_bits: int = 63
) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed``, ``removed`` word spans and deduplicated ``text``.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier in the same document
    or in one with a smaller id. Words are split on ASCII whitespace and compared exactly, and the remaining words are
    joined with single spaces. Text shorter than the window keeps all its words, and null text becomes an empty string.

    Lowering ``hash_bits`` causes more hash collisions to resolve, but never changes the result.
    """
    if window < 1 or not 1 <= hash_bits <= 63:
        raise ValueError("Expected a positive window and 1 to 63 hash bits")
    workspace = Workspace(docs.sparkSession)
    texts = document_texts(docs)
    spans = _merge_spans(
        _verify_spans(
            find_repeated_paths(texts, window, workspace, hash_bits),
            texts,
            window,
            workspace,
        )
    )

    removed = F.col("removed")
    n_words = F.size("words").cast("long")
    retained_segments = F.zip_with(
        F.array_prepend(removed["end"], F.lit(0).cast("long")),
        F.array_append(removed["start"], n_words),
        _slice_words,
    )
    return (
        texts.join(spans, "doc_id", "left")
        .select(
            "doc_id",
            _words().alias("words"),
            F.coalesce(removed, F.array()).alias("removed"),
        )
        .select(
            "doc_id",
            n_words.alias("n_words"),
            F.aggregate(
                removed,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ).alias("n_removed"),
            removed,
            F.array_join(F.flatten(retained_segments), " ").alias("text"),
        )
    )


def _verify_spans(
    occurrences: DataFrame, texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Compare candidate spans with their source spans by content and return the confirmed duplicates."""
    span_digests = workspace.store(_with_digest(occurrences, texts)).rows
    is_source = (F.col("doc_id") == F.col("source_id")) & (
        F.col("start") == F.col("source_start")
    )
    sources = span_digests.where(is_source).select(
        "source_id", "source_start", F.col("digest").alias("expected")
    )
    candidate_pairs = span_digests.where(~is_source).join(
        sources, ["source_id", "source_start"]
    )
    comparisons = workspace.store(
        candidate_pairs.select(
            *occurrences.columns, (F.col("digest") == F.col("expected")).alias("equal")
        ),
        collisions=F.count_if(~F.col("equal")),
    )
    duplicates = comparisons.rows.where("equal").select("doc_id", "start", "end")
    if comparisons.measures["collisions"]:
        return duplicates.unionByName(
            _resolve_hash_collisions(
                comparisons.rows.where(~F.col("equal")), texts, window, workspace
            )
        )
    return duplicates


def _resolve_hash_collisions(
    collisions: DataFrame, texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Compare the windows of mismatched spans and their sources by content, since a collision can hide a duplicate."""
    position_pair = F.array(
        F.struct("doc_id", (F.col("start") + F.col("step")).alias("start")),
        F.struct(
            F.col("source_id").alias("doc_id"),
            (F.col("source_start") + F.col("step")).alias("start"),
        ),
    )
    offsets = collisions.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("end") - F.col("start") - window))
    )
    windows = (
        offsets.select(F.inline(position_pair))
        .distinct()
        .withColumn("end", F.col("start") + window)
    )
    window_digests = workspace.store(_with_digest(windows, texts)).rows
    position = F.struct("doc_id", "start")
    first_occurrences = reset_partitioning(
        window_digests.groupBy("digest").agg(F.min(position).alias("first"))
    )
    return (
        window_digests.join(first_occurrences, "digest")
        .where(position != F.col("first"))
        .select("doc_id", "start", "end")
    )


def _with_digest(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the SHA-256 of each span's words, truncated to 128 bits. A document has at most two spans per word."""
    span_columns = [name for name in spans.columns if name != "doc_id"]
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*span_columns)).alias("spans")
    )
    span_text = F.array_join(_slice_words(F.col("start"), F.col("end")), " ")
    return (
        texts.join(spans_by_doc, "doc_id")
        .select("doc_id", "spans", _words().alias("words"))
        .select("doc_id", "words", F.inline("spans"))
        .select(
            *spans.columns,
            F.unhex(F.substring(F.sha2(span_text, 256), 1, 32)).alias("digest")
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans and collect them into a sorted ``removed`` array."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("apart", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("apart").over(window_spec)
    )
    merged = with_run_ids.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
    )


def _words() -> Column:
    return F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0)


def _slice_words(start: Column, end: Column) -> Column:
    return F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
