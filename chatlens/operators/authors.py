"""Activity tables for the report. An author is identified by a display ``name`` within a ``chat_title``.

A ``tally`` argument is any DataFrame of pre-aggregated counts with ``chat_title``, ``name``, ``message_count`` and
the dimensions the function mentions, at that grain or finer. One materialized aggregate can therefore feed them all.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.calendar import weekday_name
from chatlens.operators.history import History, sum_message_counts
from chatlens.operators.ranking import (
    add_global_row_number,
    rank_small_groups,
    rank_large_groups,
)

# An author is active in a chat if their message count is strictly greater than this.
ACTIVE_AUTHOR_THRESHOLD = 100

CHARTED_WEEKDAYS = ("Friday", "Wednesday")
CHARTED_CONTENT_TYPES = ("messagePhoto", "messageSticker")


def chat_ranking(history: History) -> DataFrame:
    """Assign each title a ``position`` by descending message count, breaking ties by title. Includes all senders."""
    return add_global_row_number(
        sum_message_counts(history.chat_tally()),
        [F.desc("message_count"), "chat_title"],
    )


def enriched_messages(history: History) -> DataFrame:
    """Enrich each message with its display title and author name from ``history``, plus its weekday and hour."""
    messages = history.authored("day_number", "hour").withColumn(
        "day_of_week", weekday_name("day_number")
    )
    return messages.selectExpr(
        "chat_id",
        "id",
        "chat_title AS chat_alias",
        "name AS author_alias",
        "send_date",
        "content_type",
        "message_text",
        "day_of_week",
        "hour AS hour_of_day",
    )


def active_authors(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Return the authors above the activity threshold, with their ``message_count``."""
    return sum_message_counts(tally, "name").where(f"message_count > {active_above:d}")


def active_author_counts(
    tally: DataFrame, *dimensions: str, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Count messages by active author and ``dimensions``, adding the author's total as ``user_message_count``.

    The window holds one row per combination of dimension values, not per message.
    """
    author_total = F.sum("message_count").over(Window.partitionBy("chat_title", "name"))
    counts = sum_message_counts(tally, "name", *dimensions).withColumn(
        "user_message_count", author_total
    )
    return counts.where(f"user_message_count > {active_above:d}")


def author_counts(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Count messages per author, with the author's rank in the chat and an ``active`` flag."""
    ranked = rank_large_groups(
        sum_message_counts(tally, "name"), ["chat_title"], "message_count"
    )
    active_sql = f"message_count > {active_above:d} AS active"
    return ranked.selectExpr("chat_title", "name", "message_count", active_sql, "place")


def weekday_counts(tally: DataFrame) -> DataFrame:
    """Count messages per weekday. ``day_number`` gives calendar order and ``place`` the rank by message count."""
    ranked = rank_small_groups(
        sum_message_counts(tally, "day_number"), ["chat_title"], "message_count"
    )
    day_of_week = weekday_name("day_number").alias("day_of_week")
    return ranked.select(
        "chat_title", day_of_week, "day_number", "message_count", "place"
    )


def weekday_hour_heatmap(tally: DataFrame) -> DataFrame:
    """Count messages per ``day_number`` and ``hour``. Combinations with no messages are omitted."""
    counts = sum_message_counts(tally, "day_number", "hour").withColumn(
        "dow", weekday_name("day_number")
    )
    return counts.selectExpr("chat_title", "dow", "hour AS hod", "message_count")


def author_weekdays(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Count messages per active author and ``day_number``."""
    counts = active_author_counts(tally, "day_number", active_above=active_above)
    return counts.withColumn("day_of_week", weekday_name("day_number"))


def messages_with_weekday_counts(
    history: History, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Join each message from an active author to that author's message count for the same weekday."""
    counts = author_weekdays(history.author_tally("day_number"), active_above)
    messages = history.authored("day_number").join(
        counts, ["chat_title", "name", "day_number"]
    )
    return messages.select(
        "chat_id",
        "id",
        "chat_title",
        "name",
        "day_of_week",
        "message_count",
        "user_message_count",
    )


def author_hours(
    tally: DataFrame,
    weekdays: Sequence[str] = CHARTED_WEEKDAYS,
    active_above: int = ACTIVE_AUTHOR_THRESHOLD,
) -> DataFrame:
    """Count messages per active author and ``hour`` on ``weekdays``. Activity is summed over every ``day_number``."""
    counts = active_author_counts(
        tally, "day_number", "hour", active_above=active_above
    )
    filtered = counts.withColumn("dow", weekday_name("day_number")).where(
        F.col("dow").isin(*weekdays)
    )
    return filtered.selectExpr(
        "chat_title",
        "name",
        "dow",
        "hour AS hod",
        "message_count",
        "user_message_count",
    )


def content_type_counts(tally: DataFrame) -> DataFrame:
    """Count messages per ``content_type``, ranking the most frequent type first."""
    return rank_small_groups(
        sum_message_counts(tally, "content_type"), ["chat_title"], "message_count"
    ).drop("total")


def author_content_types(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Count messages per active author and ``content_type``, ranked by the author's total and then by count."""
    counts = active_author_counts(tally, "content_type", active_above=active_above)
    ranked = rank_large_groups(
        counts, ["chat_title"], "user_message_count", "message_count"
    )
    return ranked.select(
        "chat_title",
        "name",
        "content_type",
        "message_count",
        "user_message_count",
        "place",
    )


def content_type_leaders(
    tally: DataFrame,
    content_types: Sequence[str] = CHARTED_CONTENT_TYPES,
    active_above: int = ACTIVE_AUTHOR_THRESHOLD,
) -> DataFrame:
    """Rank active authors by message count for each selected ``content_type``."""
    counts = active_author_counts(tally, "content_type", active_above=active_above)
    filtered = counts.where(F.col("content_type").isin(*content_types))
    ranked = rank_large_groups(
        filtered, ["chat_title", "content_type"], "message_count"
    )
    return ranked.select(
        "chat_title",
        "content_type",
        "name",
        "message_count",
        "user_message_count",
        "place",
    )
