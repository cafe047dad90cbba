"""Per-chat resume points (high-water marks) and incremental filtering of fetched messages.

Groups resume after their highest message id. Channels resume at their latest timestamp, inclusive, because
several posts can be sent in the same second.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.coverage import ARCHIVE_FLOOR
from chatlens.operators.lookups import salted_join
from chatlens.schemas import CHANNEL_POSTS, GROUP_HISTORY, Table

_INCREMENTAL_PREDICATES = {
    GROUP_HISTORY: "id > last_id",
    CHANNEL_POSTS: "send_date >= lower_bound",
}


def stored_resume_points(messages: DataFrame) -> DataFrame:
    """Return the resume point of every chat with messages, including chats missing from the chats table."""
    return messages.groupBy("chat_id").agg(
        F.expr("max(id) AS last_id"), F.expr("max(send_date) AS lower_bound")
    )


def resume_points(
    messages: DataFrame,
    chats: DataFrame,
    min_date: datetime = ARCHIVE_FLOOR,
    redownload: bool = False,
) -> DataFrame:
    """Return ``chat_id``, ``last_id`` and ``lower_bound`` for each ``id`` in ``chats``.

    Chats without messages default to id 0 and ``min_date``. ``redownload`` resets every ``lower_bound`` to ``min_date``.
    """
    lower_bound = (
        F.lit(min_date) if redownload else F.coalesce("lower_bound", F.lit(min_date))
    )
    resume_df = chats.selectExpr("id AS chat_id").join(
        stored_resume_points(messages), "chat_id", "left"
    )
    return resume_df.select(
        "chat_id",
        F.expr("coalesce(last_id, 0) AS last_id"),
        lower_bound.alias("lower_bound"),
    )


def filter_incremental(
    fetched: DataFrame, resume_df: DataFrame, feed: Table
) -> DataFrame:
    """Filter a feed's accepted messages by their chat's resume point. Chats without one are dropped."""
    return (
        salted_join(fetched, resume_df, ["chat_id"], "fetch_id")
        .where(_INCREMENTAL_PREDICATES[feed])
        .select(*fetched.columns)
    )


def filter_incremental_all_chats(
    fetched: DataFrame,
    resume_df: DataFrame,
    feed: Table,
    min_date: datetime = ARCHIVE_FLOOR,
) -> DataFrame:
    """Filter like ``filter_incremental``, but default missing resume points to id 0 and ``min_date``."""
    return (
        _join_resume_points(fetched, resume_df, "fetch_id", min_date)
        .where(_INCREMENTAL_PREDICATES[feed])
        .select(*fetched.columns)
    )


def fetch_counts(
    fetched_by_feed: Mapping[Table, DataFrame],
    resume_df: DataFrame,
    min_date: datetime = ARCHIVE_FLOOR,
) -> DataFrame:
    """Count fetched records, distinct messages and messages passing the incremental filter, per feed and chat.

    Expects the accepted records of each feed. Missing resume points default to id 0 and ``min_date``.
    """
    columns = "chat_id", "id", "fetch_id", "send_date"
    feed_dfs = [
        df.selectExpr(f"'{feed.name}' AS feed", *columns)
        for feed, df in fetched_by_feed.items()
    ]
    messages = (
        reduce(DataFrame.union, feed_dfs).distinct().groupBy("feed", "chat_id", "id")
    )
    messages = messages.agg(
        F.expr("count(*) AS copies"), F.expr("max(send_date) AS send_date")
    )
    joined = _join_resume_points(messages, resume_df, "id", min_date)
    is_incremental = " OR ".join(
        f"feed = '{feed.name}' AND {_INCREMENTAL_PREDICATES[feed]}"
        for feed in fetched_by_feed
    )
    return joined.groupBy("feed", "chat_id").agg(
        F.expr("sum(copies) AS fetched"),
        F.expr("count(*) AS message_count"),
        F.expr(f"count_if({is_incremental}) AS increment_count"),
    )


def _join_resume_points(
    df: DataFrame, resume_df: DataFrame, salt_col: str, min_date: datetime
) -> DataFrame:
    return salted_join(df, resume_df, ["chat_id"], salt_col, "left").withColumns(
        {
            "last_id": F.expr("coalesce(last_id, 0)"),
            "lower_bound": F.coalesce("lower_bound", F.lit(min_date)),
        }
    )
