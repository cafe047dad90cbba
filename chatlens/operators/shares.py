"""Message counts by chat, user, time and content, with their percentage (``prop``) and rank (``place``)."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.calendar import month_name, weekday_name
from chatlens.functions.numbers import percent_of
from chatlens.functions.text import KEYWORD_STEMS, contains_any
from chatlens.operators.history import NAME_COLUMNS, History, sum_message_counts
from chatlens.operators.ranking import rank_small_groups, rank_large_groups

USER_COUNT_VIEW = "users_by_message_count"


def chat_share(history: History) -> DataFrame:
    """Return each chat title's share of all messages in known chats. Untitled chats are grouped into one row."""
    counts = sum_message_counts(history.chat_tally(untitled=True))
    return _compute_shares(rank_large_groups(counts, [], "message_count"))


def user_share(history: History) -> DataFrame:
    """Return each user's share of a chat's messages, keyed by id rather than name. Totals exclude unknown senders."""
    counts = sum_message_counts(
        history.author_tally().withColumnRenamed("sender_user_id", "uid"),
        "uid",
        *NAME_COLUMNS
    )
    return _compute_shares(
        rank_large_groups(counts, ["chat_title"], "message_count"), "uid", *NAME_COLUMNS
    )


def weekday_share(history: History) -> DataFrame:
    """Return each weekday's share of a chat's messages."""
    return _compute_shares(_rank_within_chat(history, "day_number"), _weekday())


def month_share(history: History) -> DataFrame:
    """Return each month's share of a chat's messages, aggregated across years."""
    return _compute_shares(_rank_within_chat(history, "month_number"), _month())


def year_month_share(history: History) -> DataFrame:
    """Return each year-month's share of a chat's messages."""
    year = F.expr("lpad(string(year_number), 4, '0') AS year")
    return _compute_shares(
        _rank_within_chat(history, "year_number", "month_number"), year, _month()
    )


def content_type_share(history: History) -> DataFrame:
    """Return each content type's share of a chat's messages. Null is treated as a separate type."""
    return _compute_shares(_rank_within_chat(history, "content_type"), "content_type")


def keyword_messages(
    messages: DataFrame, stems: Iterable[str] = KEYWORD_STEMS
) -> DataFrame:
    """Return the messages whose text contains any of the stems."""
    matches = messages.where(contains_any("message_text", stems))
    return matches.select(
        "chat_id", "id", "send_date", "sender_user_id", "message_text"
    )


def keyword_month_share(
    history: History, stems: Iterable[str] = KEYWORD_STEMS
) -> DataFrame:
    """Return each month's share of a chat's messages that contain any of the stems."""
    return month_share(history.where(contains_any("message_text", stems)))


def user_weekday_share(history: History) -> DataFrame:
    """Return message shares by user and weekday. Users matching on all three name columns are merged."""
    counts = sum_message_counts(
        history.author_tally("day_number"), *NAME_COLUMNS, "day_number"
    )
    return _compute_shares(
        rank_large_groups(counts, ["chat_title"], "message_count"),
        *NAME_COLUMNS,
        _weekday()
    )


def user_weekday_ranked(history: History) -> DataFrame:
    """Count messages by user and weekday, ranking the most active users first."""
    return _rank_by_user_activity(history, "day_number", _weekday())


def user_month_ranked(history: History) -> DataFrame:
    """Count messages by user and month of year, ranking the most active users first."""
    return _rank_by_user_activity(history, "month_number", _month())


def user_content_type_ranked(history: History) -> DataFrame:
    """Count messages by user and content type, ranking the most active users first."""
    return _rank_by_user_activity(history, "content_type", "content_type")


def message_hours(history: History) -> DataFrame:
    """Return each message with its author, two-digit hour (``hod``) and fixed-width weekday (``dow``)."""
    hour_of_day = F.expr("lpad(string(hour), 2, '0') AS hod")
    day_of_week = weekday_name("day_number", padded=True).alias("dow")
    messages = history.authored("hour", "day_number")
    return messages.select(
        "chat_id",
        "id",
        "chat_title",
        "first_name",
        "last_name",
        hour_of_day,
        day_of_week,
    )


def create_user_counts_view(history: History, view_name: str = USER_COUNT_VIEW) -> None:
    """Create or replace a temporary view of per-user message counts."""
    user_share(history).drop("place").createOrReplaceTempView(view_name)


def most_active_users(
    spark: SparkSession,
    title: str | None = None,
    limit: int = 10,
    view_name: str = USER_COUNT_VIEW,
) -> DataFrame:
    """Query the view for the top users per chat title, optionally filtered to ``title``, using parameterized SQL."""
    query = """
        SELECT * EXCEPT (nth), bigint(nth) AS position
        FROM (
            SELECT *, row_number() OVER (PARTITION BY chat_title ORDER BY message_count DESC, uid) AS nth
            FROM IDENTIFIER(:view)
            WHERE :title IS NULL OR chat_title = :title
        )
        WHERE nth <= :limit
    """
    return spark.sql(query, args={"view": view_name, "title": title, "limit": limit})


def _rank_within_chat(history: History, *dimensions: str) -> DataFrame:
    return rank_small_groups(
        sum_message_counts(history.chat_tally(*dimensions), *dimensions),
        ["chat_title"],
        "message_count",
    )


def _rank_by_user_activity(
    history: History, dimension: str, label_col: Column | str
) -> DataFrame:
    """Rank counts grouped by user names and total. Users with the same names merge only if their totals are equal."""
    user_counts = sum_message_counts(
        history.author_tally(dimension), "sender_user_id", *NAME_COLUMNS, dimension
    )
    user_total = F.sum("message_count").over(
        Window.partitionBy("chat_title", "sender_user_id")
    )
    counts = sum_message_counts(
        user_counts.withColumn("user_message_count", user_total),
        "user_message_count",
        *NAME_COLUMNS,
        dimension
    )
    ranked = rank_large_groups(
        counts, ["chat_title"], "user_message_count", "message_count"
    )
    return _compute_shares(ranked, "user_message_count", *NAME_COLUMNS, label_col)


def _compute_shares(ranked: DataFrame, *keys: Column | str) -> DataFrame:
    share_pct = percent_of("message_count", "total").alias("prop")
    return ranked.select("chat_title", *keys, "message_count", share_pct, "place")


def _weekday() -> Column:
    return weekday_name("day_number", padded=True).alias("day_of_week")


def _month() -> Column:
    return month_name("month_number", padded=True).alias("month")
