"""Candidate pairs for an exact set similarity join across components, using prefix, position and bitmap filters.

With each set sorted rarest shingle first, a pair's overlap is bounded by the shingles remaining in either set at their
first common shingle (Xiao et al., 2008). This gives ``reach``, the maximum size of a set first matched there.
Boilerplate shared by many unrelated documents sorts last, where ``reach`` is too small to produce candidates.

The cost is quadratic only for groups of documents whose pairwise similarity is just below the threshold, which no
exact method avoids. Even then the join is split into tiles, and bitmaps prune pairs before they are materialized.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import Workspace

TILE_ROWS = 4096

_BITMAP_WORDS = 4


def prefix_candidates(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return candidate pairs (``left``, ``right``) with different ``component_id``, with no false negatives."""
    prefixes = workspace.store(_build_prefixes(sets, threshold, workspace)).rows
    # Every cross-component pair has at least one set outside the shingle's most frequent component (``crowd``). Only
    # those sets go on the probe side of the join, which avoids comparing a large component with itself.
    shingle_stats = (
        prefixes.groupBy("shingle", "component_id")
        .agg(
            F.count("*").alias("count"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max_by("component_id", "count").alias("crowd"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.ceil(F.sum("count") / TILE_ROWS).alias("member_tiles"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_ROWS).alias("seeker_tiles"),
        )
    )
    shared_shingles = workspace.store(shingle_stats.where(F.col("seeker_tiles") > 0))
    eligible = prefixes.join(shared_shingles.lookup(), "shingle").where(
        "reach >= least_size AND size <= most_reach"
    )
    index_side = _assign_tiles(eligible, own="member_tiles", every="seeker_tiles")
    probe_side = _assign_tiles(
        eligible.where("component_id != crowd"),
        own="seeker_tiles",
        every="member_tiles",
    )

    # The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = sum(
        F.bit_count(F.col(f"a.bits{word}").bitwiseXOR(F.col(f"b.bits{word}")))
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = F.shiftright(
        F.col("a.n_shared") + F.col("b.n_shared") - hamming_distance, 1
    )
    return (
        probe_side.alias("a")
        .join(index_side.alias("b"), ["shingle", "member_tiles", "seeker_tiles"])
        .where(
            "a.component_id != b.component_id AND a.size <= b.reach AND b.size <= a.reach"
        )
        .where(is_similar(max_overlap, F.col("a.size") + F.col("b.size"), threshold))
        .select(
            F.least("a.doc_id", "b.doc_id").alias("left"),
            F.greatest("a.doc_id", "b.doc_id").alias("right"),
        )
    )


def is_similar(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity of two sets meets the threshold, using integer arithmetic."""
    overlap = overlap.cast("long")
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_prefixes(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each set's prefix shingles, considering only shingles that also occur in another component."""
    postings = sets.selectExpr(
        "doc_id",
        "component_id",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    is_cross_component = (F.min("component_id") < F.max("component_id")).alias("mixed")
    shared_shingles = workspace.store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("count"), is_cross_component)
        .where("mixed")
        .drop("mixed")
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    set_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    word_index = F.pmod(F.shiftright("shingle", 6), _BITMAP_WORDS)
    bitmap = {
        f"bits{word}": F.bit_xor(F.when(word_index == word, bit).otherwise(0))
        for word in range(_BITMAP_WORDS)
    }
    set_aggregates = {
        name: column.over(set_window)
        for name, column in {"n_shared": F.count("*"), **bitmap}.items()
    }
    numerator, denominator = threshold.as_integer_ratio()
    return (
        postings.join(shared_shingles.lookup(), "shingle")
        .withColumns(
            {"remaining": F.row_number().over(frequency_window), **set_aggregates}
        )
        .withColumn(
            "reach",
            F.expr(f"remaining * {numerator + denominator}L DIV {numerator} - size"),
        )
        .where(f"reach * {denominator} >= size * {numerator}")
        .drop("count", "remaining")
    )


def _assign_tiles(rows: DataFrame, own: str, every: str) -> DataFrame:
    """Salt the join key by replacing two tile count columns with tile indices.

    Each row is hashed to a single tile in the ``own`` column and replicated across all tiles in the ``every`` column.
    """
    salted = rows.withColumn(own, F.pmod(F.xxhash64("doc_id"), own))
    return salted.withColumn(every, F.explode(F.sequence(F.lit(0), F.col(every) - 1)))
