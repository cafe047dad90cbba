"""Activity statistics for all chats: message shares by user, time, content type and keyword, and text lengths."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import lengths, shares
from chatlens.plans.data_folder import read_history
from chatlens.plans.shared_sql import (
    LABELLED,
    STORED,
    mentions_keywords,
    percent,
    rank_sql,
)
from chatlens.schemas import MESSAGES
from chatlens.sources.tables import read_table

_WHO = "username, first_name, last_name"
_WEEKDAY = "rpad(dayname(send_date), 9, ' ') AS day_of_week"
_MONTH = "rpad(monthname(send_date), 9, ' ') AS month"


def _share_sql(
    group_cols: str, source: str, order_by: str = "message_count DESC"
) -> str:
    share_pct = percent(
        "message_count", "sum(message_count) OVER (PARTITION BY chat_title)"
    )
    return f"""
WITH {LABELLED}
SELECT *, {share_pct} AS prop, {rank_sql(order_by)}
FROM (SELECT chat_title, {group_cols}, count(*) AS message_count FROM {source} GROUP BY ALL)"""


def _ranked_sql(dimension: str) -> str:
    source = "(SELECT *, count(*) OVER (PARTITION BY chat_title, sender_user_id) AS sent FROM authored)"
    group_cols = f"sent AS user_message_count, {_WHO}, {dimension}"
    return _share_sql(group_cols, source, "user_message_count DESC, message_count DESC")


CHAT_SHARE_SQL = f"""
SELECT title AS chat_title, count(*) AS message_count, {percent('count(*)', 'sum(count(*)) OVER ()')} AS prop,
       rank() OVER (ORDER BY count(*) DESC) AS place
FROM messages JOIN chats ON chats.id = chat_id GROUP BY title"""


def chat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat title's share of archived messages."""
    return shares.chat_share(read_history(spark, data_dir))


USER_SHARE_SQL = _share_sql(f"sender_user_id AS uid, {_WHO}", "authored")


def user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's message count and share per chat."""
    return shares.user_share(read_history(spark, data_dir))


USER_COUNT_VIEW_SQL = f"""
SELECT * EXCLUDE (place), row_number() OVER (PARTITION BY chat_title ORDER BY place, uid) AS position
FROM ({USER_SHARE_SQL}) QUALIFY position <= 10"""


def user_count_view(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    """Register a view of per-user counts and query the top ten users per chat title, optionally for one title."""
    shares.create_user_counts_view(read_history(spark, data_dir))
    return shares.most_active_users(spark, title)


WEEKDAY_SHARE_SQL = _share_sql(_WEEKDAY, "titled")


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's share of a chat's messages."""
    return shares.weekday_share(read_history(spark, data_dir))


USER_WEEKDAY_SHARE_SQL = _share_sql(f"{_WHO}, {_WEEKDAY}", "authored")


def user_weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's message shares by user and weekday."""
    return shares.user_weekday_share(read_history(spark, data_dir))


USER_WEEKDAY_RANKED_SQL = _ranked_sql(_WEEKDAY)


def user_weekday_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by chat, user and weekday, ranking the most active users first."""
    return shares.user_weekday_ranked(read_history(spark, data_dir))


MONTH_SHARE_SQL = _share_sql(_MONTH, "titled")


def month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's share of a chat's messages, aggregated across years."""
    return shares.month_share(read_history(spark, data_dir))


YEAR_MONTH_SHARE_SQL = _share_sql(
    f"strftime(send_date, '%Y') AS year, {_MONTH}", "titled"
)


def year_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year-month's share of a chat's messages."""
    return shares.year_month_share(read_history(spark, data_dir))


USER_MONTH_RANKED_SQL = _ranked_sql(_MONTH)


def user_month_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by chat, user and month of year, ranking the most active users first."""
    return shares.user_month_ranked(read_history(spark, data_dir))


CONTENT_TYPE_SHARE_SQL = _share_sql("content_type", "titled")


def content_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's message shares by content type (text, photo, sticker, etc.)."""
    return shares.content_type_share(read_history(spark, data_dir))


USER_CONTENT_TYPE_RANKED_SQL = _ranked_sql("content_type")


def user_content_type_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by chat, user and content type, ranking the most active users first."""
    return shares.user_content_type_ranked(read_history(spark, data_dir))


KEYWORD_FILTER_SQL = f"""
WITH {STORED}
SELECT chat_id, id, send_date, sender_user_id, message_text FROM stored WHERE {mentions_keywords('message_text')}"""


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived messages that contain a keyword stem."""
    return shares.keyword_messages(read_table(spark, data_dir, MESSAGES))


KEYWORD_MONTH_SHARE_SQL = _share_sql(
    _MONTH, f"titled WHERE {mentions_keywords('message_text')}"
)


def keyword_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each chat's keyword-matching messages by month of year."""
    return shares.keyword_month_share(read_history(spark, data_dir))


TEXT_LENGTHS_SQL = f"""
WITH {LABELLED} SELECT chat_id, id, chat_title, {_WHO}, text_length FROM authored WHERE content_type = 'messageText'"""


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length and author of each text message."""
    return lengths.text_lengths(read_history(spark, data_dir))


AVG_TEXT_LENGTH_SQL = f"""
SELECT *, {rank_sql('mean_length DESC NULLS FIRST')}
FROM (SELECT chat_title, {_WHO}, avg(text_length) AS mean_length FROM ({TEXT_LENGTHS_SQL}) GROUP BY ALL)"""


def avg_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each chat's users by average text length."""
    return lengths.mean_length_ranking(read_history(spark, data_dir))


MESSAGE_HOURS_SQL = f"""
WITH {LABELLED}
SELECT chat_id, id, chat_title, first_name, last_name,
       strftime(send_date, '%H') AS hod, rpad(dayname(send_date), 9, ' ') AS dow
FROM authored"""


def message_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its author, hour and weekday, ready for pivoting."""
    return shares.message_hours(read_history(spark, data_dir))
