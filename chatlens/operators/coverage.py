"""Archive completeness checks: date ranges, missing posts, pending media and messages excluded from reports."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.calendar import utc_month_start

# Channels are archived starting from this timestamp.
ARCHIVE_FLOOR = datetime(2022, 2, 24, tzinfo=UTC)

# Increasing post id block sizes, as powers of two. A final level covers the whole channel.
ID_BLOCK_BITS = (16, 32, 48)

COVERAGE_MEASURES = (
    "min_date",
    "max_date",
    "message_count",
    "media_count",
    "uploaded_count",
)


def coverage_by_chat(messages: DataFrame, *label_cols: str) -> DataFrame:
    """Aggregate the date range and counts by ``chat_id`` and ``label_cols``. Also supports streaming DataFrames."""
    return messages.groupBy("chat_id", *label_cols).agg(
        F.expr("min(send_date) AS min_date"),
        F.expr("max(send_date) AS max_date"),
        F.expr("count(*) AS message_count"),
        F.expr("count(metadata) AS media_count"),
        F.expr("count(uploaded) AS uploaded_count"),
    )


def join_chat_names(coverage: DataFrame, chats: DataFrame) -> DataFrame:
    """Join ``coverage_by_chat`` output to ``chats`` for the ``id`` and ``username``, dropping unknown chats."""
    return chats.join(coverage.withColumnRenamed("chat_id", "id"), "id").select(
        "id", "username", *COVERAGE_MEASURES
    )


def chat_coverage(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """Return the date range and message, media and upload counts for each known chat that has messages."""
    return join_chat_names(coverage_by_chat(messages), chats)


def late_start_chats(
    messages: DataFrame, chats: DataFrame, floor: datetime = ARCHIVE_FLOOR
) -> DataFrame:
    """Return the coverage of chats whose first archived message is later than ``floor``."""
    return chat_coverage(messages, chats).where(F.col("min_date") > floor)


def pending_media_count(messages: DataFrame, chats: DataFrame) -> DataFrame:
    """One row: how many photos and videos of known chats have no link yet."""
    pending = (
        messages.where("content_type IN ('photo', 'video') AND uploaded IS NULL")
        .groupBy("chat_id")
        .count()
    )
    matched = pending.join(chats.selectExpr("id AS chat_id"), "chat_id", "left_semi")
    return matched.agg(F.expr("coalesce(sum(count), 0) AS pending_count"))


def channel_history_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing post ids in each channel, with the dates of the posts on either side.

    Adjacent posts are first compared within id blocks. Each block is then reduced to its first and last post and
    compared with adjacent blocks at the next level, and so on. This bounds every sort to one block of rows,
    regardless of channel size or id distribution.
    """
    spans = messages.where("sender_user_id = chat_id").selectExpr(
        "chat_id",
        "struct(id, send_date) AS first_post",
        "struct(id, send_date) AS last_post",
    )
    prev_post = (
        F.lag("last_post")
        .over(Window.partitionBy("chat_id", "block").orderBy("first_post.id"))
        .alias("before")
    )
    adjacent_pairs = []
    for block_sql in [
        f"shiftright(first_post.id, {bits})" for bits in ID_BLOCK_BITS
    ] + ["chat_id"]:
        spans = spans.withColumn("block", F.expr(block_sql)).repartition(
            "chat_id", "block"
        )
        adjacent_pairs.append(
            spans.select("chat_id", prev_post, F.expr("first_post AS after"))
        )
        spans = spans.groupBy("chat_id", "block").agg(
            F.expr("min(first_post) AS first_post"),
            F.expr("max(last_post) AS last_post"),
        )

    gaps = reduce(DataFrame.union, adjacent_pairs).where("before.id + 1 < after.id")
    return gaps.selectExpr(
        "chat_id",
        "before.id + 1 AS first_missing",
        "after.id - 1 AS last_missing",
        "try_subtract(after.id - 1, before.id) AS missing_count",
        "before.send_date AS date_before",
        "after.send_date AS date_after",
    )


def unreported_messages(
    messages: DataFrame, chats: DataFrame, users: DataFrame
) -> DataFrame:
    """Count the messages excluded from reports for an unknown chat, title or sender, per chat and ``reason``."""
    senders = messages.groupBy("chat_id", "sender_user_id").count()
    senders = senders.join(
        users.selectExpr("id AS sender_user_id", "true AS known_user"),
        "sender_user_id",
        "left",
    )
    # Separate channel posts from other unknown senders, and pre-aggregate to at most three rows per chat for the join.
    classified = senders.selectExpr(
        "*",
        """CASE WHEN known_user THEN NULL
                WHEN sender_user_id = chat_id THEN 'channel_post'
                ELSE 'no_user' END AS sender_reason""",
    )
    classified = classified.groupBy("chat_id", "sender_reason").agg(
        F.expr("sum(count) AS message_count"), F.expr("count(*) AS sender_count")
    )
    joined = classified.join(
        chats.selectExpr("id AS chat_id", "title IS NOT NULL AS titled"),
        "chat_id",
        "left",
    )
    reason_sql = "CASE WHEN titled IS NULL THEN 'no_chat' WHEN NOT titled THEN 'no_title' ELSE sender_reason END"
    excluded = joined.withColumn("reason", F.expr(reason_sql)).where(
        "reason IS NOT NULL"
    )
    return excluded.groupBy("chat_id", "reason").agg(
        F.expr("sum(message_count) AS message_count"),
        F.expr("sum(sender_count) AS sender_count"),
    )


def approx_monthly_authors(messages: DataFrame, lg_config_k: int = 13) -> DataFrame:
    """Count messages and approximate distinct senders per chat and month, per chat, per month and overall.

    HyperLogLog sketches are built once per chat and month, then merged for the coarser levels, where
    ``chat_id``, ``month`` or both are null. The standard error is about 1% at the default sketch size.
    """
    monthly = messages.groupBy(
        "chat_id", utc_month_start("send_date").alias("month")
    ).agg(
        F.expr("count(*) AS message_count"),
        F.hll_sketch_agg("sender_user_id", lg_config_k).alias("senders"),
    )
    return monthly.cube("chat_id", "month").agg(
        F.expr("sum(message_count) AS message_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(senders)) AS author_estimate"),
    )
