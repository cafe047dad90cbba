"""Reconstruct the edit history that the archive discards from each message's stored text and later fetches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.feeds import deduplicate_by_fetch_id
from chatlens.operators.merge import MESSAGE_KEY
from chatlens.sources.key_filter import KeyFilter
from chatlens.sources.scratch import ScratchFolder

# Snapshots are first merged within fetch id blocks to bound the sort size for messages that are polled indefinitely.
_FETCH_BLOCK_BITS = 20


def edit_history(
    messages: DataFrame, group_messages: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return every ``version`` of each edited message, using the accepted records of both feeds.

    Snapshots are ordered by source: archive, group feed, then channel feed. A version is a run of consecutive
    snapshots with the same text. ``first_seen`` is null for the stored version and ``replaced_at`` for the latest.
    """
    columns = *MESSAGE_KEY, "message_text", "fetch_id", "fetched_at AS first_seen"
    fetched = group_messages.selectExpr("1 AS source", *columns).union(
        posts.selectExpr("2 AS source", *columns)
    )
    fetched = ScratchFolder(messages.sparkSession).materialize(
        deduplicate_by_fetch_id(fetched)
    )
    stored = KeyFilter(fetched, MESSAGE_KEY)(
        messages.selectExpr("0 AS source", *MESSAGE_KEY, "message_text")
    )
    snapshots = fetched.unionByName(stored, allowMissingColumns=True).selectExpr(
        *MESSAGE_KEY,
        "message_text",
        "struct(source, fetch_id, first_seen) AS since",
        "1L AS sighting_count"
    )
    block_cols = F.col("since.source"), F.shiftright(
        "since.fetch_id", _FETCH_BLOCK_BITS
    )
    versions = _merge_consecutive_duplicates(
        _merge_consecutive_duplicates(snapshots, *block_cols)
    )
    intervals = versions.withColumn(
        "until",
        F.lead("since").over(Window.partitionBy(*MESSAGE_KEY).orderBy("version")),
    )
    return intervals.where("version > 1 OR until IS NOT NULL").selectExpr(
        *MESSAGE_KEY,
        "version",
        "message_text",
        "sighting_count",
        "since.first_seen",
        "until.first_seen AS replaced_at"
    )


def _merge_consecutive_duplicates(
    snapshots: DataFrame, *block_cols: Column
) -> DataFrame:
    """Collapse consecutive rows with the same text into one, numbered by ``version`` per message and block."""
    window = Window.partitionBy(*MESSAGE_KEY, "block").orderBy("since")
    same_text = F.col("message_text").eqNullSafe(F.lag("message_text").over(window))
    changed = ~same_text | (F.row_number().over(window) == 1)
    flagged = snapshots.withColumn(
        "block", F.struct(*block_cols) if block_cols else F.lit(0)
    ).withColumn("changed", changed)
    versioned = flagged.withColumn("version", F.count_if("changed").over(window))
    return versioned.groupBy(*MESSAGE_KEY, "block", "version", "message_text").agg(
        F.expr("min(since) AS since"), F.expr("sum(sighting_count) AS sighting_count")
    )
