"""Streaming ingestion of the channel post and group history feeds.

No watermark is used because it would drop the years of history backfilled for a newly tracked chat. Messages
are deduplicated against the archive, so the streams are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatlens.jobs.updates import append_group_messages, merge_channel_posts
from chatlens.operators.feeds import check
from chatlens.schemas import CHANNEL_POSTS, GROUP_HISTORY
from chatlens.streaming.runner import StreamTarget, start_stream


def ingest_channel_posts(posts: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Merge a stream of channel posts into the archive's messages. Input must arrive in fetch order."""
    return start_stream(check(posts, CHANNEL_POSTS), target, merge_channel_posts)


def ingest_group_history(records: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate a stream of group messages and append them to the archive. Input must arrive in fetch order."""
    return start_stream(check(records, GROUP_HISTORY), target, append_group_messages)
