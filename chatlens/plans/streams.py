"""Plans that replay a table through a streaming job in batches, restarting after each, and return the result."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatlens.plans.coverage import CHAT_COVERAGE_SQL
from chatlens.plans.data_folder import Sandbox
from chatlens.plans.shared_sql import (
    GROUP_MESSAGES,
    NEW_GROUP_MESSAGES,
    POSTS,
    STORED,
    mentions_keywords,
    merged,
)
from chatlens.schemas import CHANNEL_POSTS, CHATS, GROUP_HISTORY, MESSAGES
from chatlens.streaming import ingest, monitors

STREAM_INGEST_SQL = f"WITH {STORED}, {POSTS}, {merged()} FROM merged"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the channel feed into the messages table and return the updated table."""
    return (
        Sandbox(spark, data_dir)
        .replay(CHANNEL_POSTS, ingest.ingest_channel_posts)
        .read(MESSAGES)
    )


STREAM_GROUP_INGEST_SQL = f"""
WITH {NEW_GROUP_MESSAGES} SELECT chat_id, id, send_date, sender_user_id, content_type, message_text FROM new_messages"""


def stream_group_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the group feed into the archive and return the appended messages."""
    sandbox = Sandbox(spark, data_dir)
    start_version = sandbox.archive.version
    appended_df = sandbox.replay(
        GROUP_HISTORY, ingest.ingest_group_history
    ).appended_since(MESSAGES, start_version)
    return appended_df.select(
        "chat_id", "id", "send_date", "sender_user_id", "content_type", "message_text"
    )


STREAM_CONVERSATION_SIZES_SQL = f"""
WITH {GROUP_MESSAGES}
SELECT chat_id, (send_date - INTERVAL 6 HOUR)::DATE AS day, count(DISTINCT (id, send_date)) AS n_messages
FROM group_messages WHERE fetched_at <= send_date + INTERVAL 72 HOUR GROUP BY ALL"""


def stream_conversation_sizes(
    spark: SparkSession,
    data_dir: str,
    allowed_delay: timedelta = monitors.ALLOWED_DELAY,
) -> DataFrame:
    """Count messages per chat and day on the live group feed, excluding backfill."""
    stream_job = partial(
        monitors.follow_conversation_sizes, allowed_delay=allowed_delay
    )
    return (
        Sandbox(spark, data_dir)
        .replay(GROUP_HISTORY, stream_job)
        .read(monitors.LIVE_SIZES)
    )


STREAM_STARTER_RESPONDER_SQL = f"""
WITH {STORED},
talk AS (
    SELECT chat_id, send_date::DATE AS day,
           list({{sender: sender_user_id, sent: send_date}} ORDER BY send_date, id) AS turns
    FROM stored WHERE hour(send_date) >= 7 GROUP BY ALL)
SELECT chat_id, day, opener.sender AS starter_id, opener.sent AS started_at, reply.sender AS responder_id,
       (epoch_us(reply.sent) - epoch_us(opener.sent)) // 1000000 AS wait_seconds
FROM (SELECT *, turns[1] AS opener, [turn FOR turn IN turns IF turn.sender != turns[1].sender][1] AS reply FROM talk)"""


def stream_starter_responder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starter, first responder and wait time per chat and day. Messages may arrive out of order."""
    archive = Sandbox(spark, data_dir).replay(MESSAGES, monitors.follow_openings)
    return monitors.waiting_times(archive.read(monitors.LIVE_OPENINGS))


STREAM_CHAT_COVERAGE_SQL = CHAT_COVERAGE_SQL


def stream_chat_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chat's coverage incrementally. Messages may arrive out of order."""
    sandbox = Sandbox(spark, data_dir)
    archive = sandbox.replay(
        MESSAGES, partial(monitors.follow_coverage, chats=sandbox.table(CHATS))
    )
    return archive.read(monitors.LIVE_COVERAGE)


STREAM_KEYWORD_MENTIONS_SQL = f"""
WITH {POSTS}
SELECT chat_id AS channel_id, send_date::DATE AS day, count(DISTINCT id) AS post_count,
       count(DISTINCT id) FILTER ({mentions_keywords('message_text')}) AS mention_count
FROM posts GROUP BY ALL"""


def stream_keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed posts that mention the keyword stems, per channel and day."""
    return (
        Sandbox(spark, data_dir)
        .replay(CHANNEL_POSTS, monitors.follow_mentions)
        .read(monitors.LIVE_MENTIONS)
    )
