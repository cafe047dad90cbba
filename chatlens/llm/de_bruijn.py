"""Compact the repeated part of a corpus's De Bruijn graph into its nonbranching paths.

Each sequence of ``k`` words is an edge from its ``k - 1`` word prefix to its ``k - 1`` word suffix, and a document
is a walk through the graph. An edge is identified by its first occurrence, so a path has source coordinates and its
edges are ordered without pointer chasing: a fixed number of joins compacts paths of any length.

A path ends wherever a walk enters or leaves it, so every occurrence covers the full path. A document that repeats
its own edges forms a cycle, and each repetition references the previous one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.edge_blocks import BATCH, CORPUS, CYCLE, find_repeated_edges
from chatlens.llm.frames import Workspace

# Range join bin size, in edges. Binning avoids comparing every pair of intervals in a long document.
_TILE_SIZE = 128


def find_repeated_paths(
    texts: DataFrame, k: int, workspace: Workspace, hash_bits: int = 63
) -> DataFrame:
    """Return every occurrence of each repeated nonbranching path, including the first.

    An occurrence covers words [``start``, ``end``) of ``doc_id``. A path is identified by its first occurrence, at
    word ``source_start`` of ``source_id``. Edges are compared by hash, so occurrences still need to be verified.
    """
    with Workspace(texts.sparkSession) as scratch:
        walks = workspace.store(
            _build_walks(
                scratch.store(find_repeated_edges(texts, k, hash_bits)).rows, scratch
            )
        ).rows
    paths = workspace.store(_find_nonbranching_segments(walks)).rows
    repeats = _split_walks_by_segment(walks, paths).select(
        "doc_id", "start", "end", "source_id", "first"
    )
    originals = paths.select("source_id", "first", "last", "source_id", "first")
    return (
        repeats.union(originals)
        .withColumnRenamed("first", "source_start")
        .withColumn("end", F.col("end") + k - 1)
    )


def _build_walks(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the document spans that match a source, resolving batch-level links to their corpus-level source."""
    corpus_links, batch_links, cycles = (
        links.where(F.col("tie") == kind).drop("tie") for kind in (CORPUS, BATCH, CYCLE)
    )
    direct = workspace.store(_chain_edges(corpus_links)).rows
    resolved = _split_walks_by_segment(
        batch_links, direct.toDF("source_id", "first", "last", "origin_id", "onward")
    )
    resolved = resolved.withColumns(
        {"source_id": F.col("origin_id"), "shift": F.col("shift") + F.col("onward")}
    )
    not_self_link = (F.col("doc_id") != F.col("source_id")) | (F.col("shift") != 0)
    return (
        direct.where(not_self_link)
        .unionByName(resolved.select(direct.columns))
        .unionByName(cycles)
    )


def _chain_edges(edges: DataFrame) -> DataFrame:
    """Merge consecutive edges with the same source and shift into walks, using a self-join on their shared node.

    Unmatched edges mark the starts and ends of walks, which alternate.
    """
    walk_key = ["doc_id", "source_id", "shift"]
    outgoing = edges.select(
        F.col("start").alias("node"), *walk_key, F.lit(True).alias("leaves")
    )
    incoming = edges.select(
        F.col("end").alias("node"), *walk_key, F.lit(True).alias("arrives")
    )
    nodes = outgoing.join(incoming, ["node", *walk_key], "full")
    endpoints = nodes.where(F.col("leaves").isNull() | F.col("arrives").isNull())
    end = F.lead("node").over(Window.partitionBy(*walk_key).orderBy("node"))
    walks = endpoints.withColumn("end", end).where("leaves")
    return walks.select(
        "doc_id", F.col("node").alias("start"), "end", "source_id", "shift"
    )


def _find_nonbranching_segments(walks: DataFrame) -> DataFrame:
    """Return the source edge ranges [``first``, ``last``) covered by walks, split wherever a walk starts or ends."""
    events = walks.selectExpr(
        "source_id", "stack(2, start + shift, 1, end + shift, -1) AS (first, change)"
    )
    boundaries = events.groupBy("source_id", "first").agg(
        F.sum("change").alias("change")
    )
    window = Window.partitionBy("source_id").orderBy("first")
    segments = boundaries.withColumns(
        {"last": F.lead("first").over(window), "walks": F.sum("change").over(window)}
    )
    return segments.where(F.col("walks") > 0).select("source_id", "first", "last")


def _split_walks_by_segment(walks: DataFrame, segments: DataFrame) -> DataFrame:
    """Split each walk into its overlaps with the segments [``first``, ``last``) of its source."""

    def explode_tiles(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / _TILE_SIZE), F.floor((end - 1) / _TILE_SIZE))
        )

    source_start = F.col("start") + F.col("shift")
    source_end = F.col("end") + F.col("shift")
    overlap_start = F.greatest(source_start, "first")
    overlap_end = F.least(source_end, "last")
    return (
        walks.withColumn("tile", explode_tiles(source_start, source_end))
        .join(
            segments.withColumn("tile", explode_tiles(F.col("first"), F.col("last"))),
            ["source_id", "tile"],
        )
        .where(
            (overlap_start < overlap_end)
            & (F.floor(overlap_start / _TILE_SIZE) == F.col("tile"))
        )
        .withColumns(
            {
                "start": overlap_start - F.col("shift"),
                "end": overlap_end - F.col("shift"),
            }
        )
    )
