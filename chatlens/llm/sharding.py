"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame functions.

A shard is the set of documents that share a hash prefix. A bucket that overflows splits on its next bit without
affecting other buckets, so most shards stay stable as the corpus grows, and a document's shard can be looked up
from just its id and the directory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import (
    MAX_BROADCAST_ROWS,
    Workspace,
    lean_write,
    deduplicate_by_id,
    temp_column_name,
    text_or_empty,
)

SHARD_BYTES = 32 * 2**20

# Leaves room for the leading 1 bit that turns a prefix of any length into a unique, positive shard id.
HASH_BITS = 62

# Maximum number of times a bucket can be split in one pass over the document sizes.
_BITS_PER_PASS = 8


class ShardDirectory(NamedTuple):
    """``shards`` has columns ``shard_id``, ``depth``, ``prefix``, ``n_docs``, ``n_bytes`` and ``oversized``."""

    shards: DataFrame
    size: int
    global_depth: int


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text. Empty buckets are omitted.

    Documents are never split: one that exceeds the limit by itself gets its own shard, marked ``oversized``.
    Null text counts as zero bytes.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    workspace = Workspace(docs.sparkSession)
    doc_sizes = deduplicate_by_id(docs).select(
        _doc_id_hash().alias("address"), text_bytes().alias("n_bytes")
    )
    pending = workspace.store(doc_sizes).rows
    shards = None
    n_shards = 0
    global_depth = 0
    for min_depth in range(0, HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, HASH_BITS)
        buckets = workspace.store(
            _split_buckets(pending, min_depth, max_depth, max_bytes),
            settled=F.count_if(~F.col("overflows")),
            depth=F.coalesce(F.max("depth"), F.lit(0)),
        )
        new_shards = buckets.rows.where(~F.col("overflows"))
        shards = new_shards if shards is None else shards.unionByName(new_shards)
        n_shards = n_shards + buckets.measures["settled"]
        global_depth = buckets.measures["depth"]
        if buckets.measures["settled"] == buckets.size:
            break
        overflowing = buckets.lookup(buckets.rows.where("overflows").select("prefix"))
        pending = pending.join(
            overflowing,
            _hash_prefix(F.col("address"), max_depth) == F.col("prefix"),
            "left_semi",
        )
    shard_id = F.call_function("shiftleft", F.lit(1).cast("long"), "depth") + F.col(
        "prefix"
    )
    oversized = F.col("n_bytes") > max_bytes
    columns = (
        shard_id.alias("shard_id"),
        "depth",
        "prefix",
        "n_docs",
        "n_bytes",
        oversized.alias("oversized"),
    )
    return ShardDirectory(shards.select(*columns), n_shards, global_depth)


def assign_shards(docs: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add a ``shard_id`` column to the documents, replacing any existing one.

    It is null for a document that was added after the directory was built and hashes to an empty bucket.
    """
    # A full directory has 2 ** global_depth slots, so two large documents with a long common hash prefix would make
    # it huge. Keep the slot count proportional to the shard count instead, and let the few deeper shards share slots.
    slot_bits = min(directory.global_depth, directory.size.bit_length() + 1)
    suffix_bits = HASH_BITS - F.col("depth")
    min_hash = F.call_function("shiftleft", "prefix", suffix_bits)
    max_hash = F.call_function("shiftleft", F.col("prefix") + 1, suffix_bits) - 1
    slot_col = temp_column_name("slot")
    min_col = temp_column_name("first")
    max_col = temp_column_name("last")
    slots = directory.shards.select(
        F.explode(
            F.sequence(
                _hash_prefix(min_hash, slot_bits), _hash_prefix(max_hash, slot_bits)
            )
        ).alias(slot_col),
        min_hash.alias(min_col),
        max_hash.alias(max_col),
        "shard_id",
    )
    if 2**slot_bits + directory.size <= MAX_BROADCAST_ROWS:
        slots = F.broadcast(slots)
    join_condition = (
        _hash_prefix(_doc_id_hash(), slot_bits) == F.col(slot_col)
    ) & _doc_id_hash().between(F.col(min_col), F.col(max_col))
    return (
        deduplicate_by_id(docs)
        .drop("shard_id")
        .join(slots, join_condition, "left")
        .drop(slot_col, min_col, max_col)
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, ShardDirectory]:
    """Write one Parquet file per ``shards/shard_id=N/`` partition, plus the ``directory``, under a new ``path``.

    Returns the documents as read back from the shards, and the directory.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, max_bytes)
    sharded_docs = assign_shards(docs, directory)
    with lean_write(spark):
        sorted_docs = sharded_docs.repartition("shard_id").sortWithinPartitions(
            "shard_id", "doc_id"
        )
        sorted_docs.write.partitionBy("shard_id").parquet(f"{path}/shards")
    directory.shards.write.parquet(f"{path}/directory")
    return spark.read.schema(sharded_docs.schema).parquet(f"{path}/shards"), directory


def text_bytes() -> Column:
    """Return the document's text size in bytes, as counted against the shard size limit."""
    return F.octet_length(text_or_empty()).cast("long")


def _split_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the depth range that fit but whose parent overflows, plus any that still overflow."""
    deepest_buckets = doc_sizes.groupBy(
        _hash_prefix(F.col("address"), max_depth).alias("finest")
    ).agg(F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))
    buckets = (
        deepest_buckets.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth",
            F.call_function("shiftright", "finest", max_depth - F.col("depth")).alias(
                "prefix"
            ),
        )
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn(
            "overflows",
            (F.col("n_bytes") > max_bytes)
            & (F.col("n_docs") > 1)
            & (F.col("depth") < HASH_BITS),
        )
    )
    children = buckets.where("overflows").select(
        (F.col("depth") + 1).alias("depth"),
        F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias(
            "prefix"
        ),
        F.lit(True).alias("parent_split"),
    )
    candidates = buckets.join(children, ["depth", "prefix"], "left").where(
        F.col("parent_split") | (F.col("depth") == min_depth)
    )
    return candidates.where(~F.col("overflows") | (F.col("depth") == max_depth)).drop(
        "parent_split"
    )


def _doc_id_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - HASH_BITS
    )


def _hash_prefix(hash_value: Column, bits: int) -> Column:
    return F.shiftright(hash_value, HASH_BITS - bits)
