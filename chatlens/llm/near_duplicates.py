"""Group near-duplicate documents using b-bit MinHash candidates verified against the full shingle sets.

LSH buckets are never expanded into all pairs, so duplicate groups can be arbitrarily large:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each bucket member is compared only with the bucket's leader, its most central member. This connects a group of
   near-duplicates in a roughly linear number of comparisons.
3. If a bucket's other members (its followers) are still in different components, an exact prefix filter finds the
   edges between them.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.components import connected_components
from chatlens.llm.frames import (
    MaterializedTable,
    Workspace,
    document_texts,
    deterministic_uniform,
    deduplicate_by_id,
)
from chatlens.llm.minhash import MinHash
from chatlens.llm.prefix_filter import is_similar, prefix_candidates
from chatlens.operators.lookups import reset_partitioning


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (smallest id in its connected component) and ``kept``.

    Two documents share an edge if their similarity is at least the threshold. A document with no words or null
    text has no shingles and no edges, not even to another such document.
    """
    workspace = Workspace(docs.sparkSession)
    texts = document_texts(docs)
    sketches = workspace.store(minhash.sketches(texts)).rows
    originals = workspace.store(
        sketches.where(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    distinct_sketches = sketches.join(
        originals.lookup(originals.rows.select(F.col("original").alias("doc_id"))),
        "doc_id",
    )
    with Workspace(docs.sparkSession) as temp_workspace:
        components = workspace.store(
            _find_components(texts, distinct_sketches, minhash, temp_workspace).toDF(
                "original", "root"
            )
        ).rows

    component_id = F.coalesce("root", "original", "doc_id")
    return (
        sketches.select("doc_id", "size", "digest")
        .join(originals.rows, "digest", "left")
        .join(components, "original", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, minhash)
    duplicate_ids = Workspace(docs.sparkSession).store(
        groups.where(~F.col("kept")).select("doc_id")
    )
    return deduplicate_by_id(docs).join(duplicate_ids.lookup(), "doc_id", "left_anti")


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each sketched document connected to one with a smaller id."""
    threshold = Fraction(minhash.threshold).limit_denominator(10**6)
    followers, candidate_docs = _find_bucket_followers(sketches, workspace)
    shingle_sets = workspace.store(
        minhash.shingle_sets(texts.join(candidate_docs.lookup(), "doc_id", "left_semi"))
    ).rows
    signatures = sketches.select("doc_id", "signature").join(
        candidate_docs.lookup(), "doc_id", "left_semi"
    )

    def verify_pairs(candidates: DataFrame) -> MaterializedTable:
        estimate = minhash.similarity(F.col("left_value"), F.col("right_value"))
        filtered_pairs = _join_pair_values(candidates.distinct(), signatures).where(
            estimate >= minhash.least_plausible_estimate
        )
        intersection_size = F.size(F.array_intersect("left_value", "right_value"))
        meets_threshold = is_similar(
            intersection_size, F.size("left_value") + F.size("right_value"), threshold
        )
        return workspace.store(
            _join_pair_values(filtered_pairs.select("left", "right"), shingle_sets)
            .where(meets_threshold)
            .select("left", "right")
        )

    components = connected_components(
        verify_pairs(followers.select("leader", "doc_id").toDF("left", "right")).rows,
        workspace,
    )
    unresolved = workspace.store(
        _find_unresolved_followers(_with_component_id(followers, components))
    )
    if not unresolved.size:
        return components
    new_edges = verify_pairs(
        prefix_candidates(
            shingle_sets.join(unresolved.lookup(), "doc_id"), threshold, workspace
        )
    )
    if not new_edges.size:
        return components
    return connected_components(
        new_edges.rows.unionByName(components.toDF("left", "right")), workspace
    )


def _find_bucket_followers(
    sketches: DataFrame, workspace: Workspace
) -> tuple[DataFrame, MaterializedTable]:
    """Return non-leader bucket members (``band``, ``leader``, ``doc_id``) and all documents that share a bucket.

    The leader is the member whose shared buckets have the largest total size. In a group of edited copies, this is
    the original or the closest document to it, and therefore the one most members are similar to.
    """
    doc_bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared_buckets = workspace.store(
        doc_bands.groupBy("band").count().where(F.col("count") > 1)
    )
    members = workspace.store(doc_bands.join(shared_buckets.lookup(), "band")).rows
    precedence = F.sum("count") + deterministic_uniform("doc_id")
    candidate_docs = workspace.store(
        members.groupBy("doc_id").agg(precedence.alias("precedence"))
    )
    leaders = (
        members.join(candidate_docs.lookup(), "doc_id")
        .groupBy("band")
        .agg(F.max_by("doc_id", "precedence").alias("leader"))
    )
    followers = (
        members.drop("count")
        .join(reset_partitioning(leaders), "band")
        .where(F.col("doc_id") != F.col("leader"))
    )
    return workspace.store(followers).rows, candidate_docs


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a two-column table of ``doc_id`` and a value to both sides of each pair."""
    return pairs.join(values.toDF("left", "left_value"), "left").join(
        values.toDF("right", "right_value"), "right"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _find_unresolved_followers(followers: DataFrame) -> DataFrame:
    """Return the followers that share a bucket with a follower from another component."""
    buckets = followers.groupBy("band").agg(
        (F.min("component_id") < F.max("component_id")).alias("mixed")
    )
    mixed_buckets = reset_partitioning(buckets.where("mixed").select("band"))
    return (
        followers.join(mixed_buckets, "band", "left_semi")
        .select("doc_id", "component_id")
        .distinct()
    )
