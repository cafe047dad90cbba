"""Message history for analysis, with its chat and author dimension tables.

Statistics start from a *tally*: message counts pre-aggregated by chat id, sender id and a few low-cardinality
dimensions before titles and names are joined. The message table is therefore aggregated map-side on integer
keys, and only counts are shuffled and joined. There are no join hints: chats and users grow with the archive,
so Spark broadcasts them only while they are below its broadcast threshold.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.calendar import utc_date, utc_day_of_week, utc_hour
from chatlens.functions.text import display_name, text_message_length

# Up to this many chat ids are pushed down as an IN filter, so the scan can skip other chats' data.
MAX_PUSHED_CHAT_IDS = 1000

# Messages before 06:00 belong to the previous conversation day; messages before 07:00 cannot open a conversation.
DAY_STARTS_AT = 6
DAYTIME_FROM = 7

NAME_COLUMNS = ("username", "first_name", "last_name")


@dataclass(frozen=True)
class History:
    """Messages, ``chats`` (``chat_id, chat_title``), ``authors`` (``sender_user_id``, names) and time settings.

    Chats are identified by exact title, so chats with the same title are analysed together. A conversation day
    starts at hour ``day_starts_at``; only messages sent at or after hour ``daytime_from`` can open one.
    """

    messages: DataFrame
    chats: DataFrame
    authors: DataFrame
    time_zone: str = "UTC"
    day_starts_at: int = DAY_STARTS_AT
    daytime_from: int = DAYTIME_FROM

    @classmethod
    def of(
        cls, messages: DataFrame, chats: DataFrame, users: DataFrame, **time_settings
    ) -> "History":
        """Build a ``History`` from the archive's message, chat and user tables."""
        authors = users.selectExpr("id AS sender_user_id", *NAME_COLUMNS)
        authors = authors.withColumn("name", display_name("first_name", "last_name"))
        return cls(
            messages,
            chats.selectExpr("id AS chat_id", "title AS chat_title"),
            authors,
            **time_settings,
        )

    def where(self, condition: Column | str) -> "History":
        """Filter messages by a condition."""
        return replace(self, messages=self.messages.where(condition))

    def titled(self, title: str | None) -> "History":
        """Filter to chats with exactly this title."""
        return self._scoped(F.col("chat_title") == F.lit(title))

    def titled_like(self, pattern: str) -> "History":
        """Filter to chats whose title matches a case-sensitive SQL ``LIKE`` pattern."""
        if pattern == "%":
            return replace(self, chats=self.chats.where("chat_title IS NOT NULL"))
        return self._scoped(F.col("chat_title").like(pattern))

    def with_dimensions(self, *dimensions: str) -> DataFrame:
        """Return all messages with the given dimension columns added; see ``dimension``."""
        missing = [name for name in dimensions if name not in self.messages.columns]
        return self.messages.select(
            "*", *(self.dimension(name).alias(name) for name in missing)
        )

    def authored(self, *dimensions: str) -> DataFrame:
        """Return messages from known authors in titled chats, with chat title, author names and dimensions."""
        return self.label(self.with_dimensions(*dimensions))

    def daytime(self) -> DataFrame:
        """Return candidate conversation openers and replies with ``day`` and ``hour``, without titles or names."""
        return self.with_dimensions("day", "hour").where(
            f"hour >= {self.daytime_from:d}"
        )

    def chat_tally(self, *dimensions: str, untitled: bool = False) -> DataFrame:
        """Compute ``message_count`` by known chat and the given dimensions, regardless of sender."""
        counts = self.with_dimensions(*dimensions).groupBy("chat_id", *dimensions)
        counts = counts.agg(F.expr("count(*) AS message_count"))
        return (
            counts.join(self.chats, "chat_id") if untitled else self.with_title(counts)
        )

    def author_tally(self, *dimensions: str, text_totals: bool = False) -> DataFrame:
        """Compute ``message_count`` by titled chat, known sender and the given dimensions, with title and names.

        ``text_totals`` adds ``text_count`` and ``text_chars``, aggregated over text messages with non-null text.
        """
        measures = ["count(*) AS message_count"]
        if text_totals:
            measures += [
                "count(text_length) AS text_count",
                "sum(text_length) AS text_chars",
            ]
        rows = self.with_dimensions(
            *dimensions, *(["text_length"] if text_totals else [])
        )
        return self.label(
            rows.groupBy("chat_id", "sender_user_id", *dimensions).agg(
                *map(F.expr, measures)
            )
        )

    def with_title(self, rows: DataFrame) -> DataFrame:
        """Add ``chat_title``, dropping rows from unknown or untitled chats."""
        return rows.join(self.chats.where("chat_title IS NOT NULL"), "chat_id")

    def label(self, rows: DataFrame) -> DataFrame:
        """Add ``chat_title`` and author names, dropping rows without a titled chat or a known author."""
        return self.with_title(rows.join(self.authors, "sender_user_id"))

    def of_known_senders(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose sender is a known user."""
        return rows.join(self.authors, "sender_user_id", "left_semi")

    def dimension(self, name: str) -> Column:
        """Return the column expression for a derived message dimension. Calendar dimensions use ``time_zone``."""
        sent_at = (
            "send_date"
            if self.time_zone == "UTC"
            else F.from_utc_timestamp("send_date", self.time_zone)
        )
        match name:
            case "day":
                return utc_date(sent_at)
            case "conversation_day":
                return utc_date(sent_at, self.day_starts_at)
            case "hour":
                return utc_hour(sent_at)
            case "day_number":
                return utc_day_of_week(sent_at)
            case "month_number":
                return F.month(utc_date(sent_at))
            case "year_number":
                return F.year(utc_date(sent_at))
            case "text_length":
                return text_message_length("content_type", "message_text")
        raise ValueError(f"unknown dimension {name!r}")

    def _scoped(self, condition: Column) -> "History":
        chats = self.chats.where(condition)
        chat_ids = [
            row.chat_id for row in chats.select("chat_id").take(MAX_PUSHED_CHAT_IDS + 1)
        ]
        if len(chat_ids) <= MAX_PUSHED_CHAT_IDS:
            messages = self.messages.where(F.col("chat_id").isin(chat_ids))
        else:
            messages = self.messages.join(chats, "chat_id", "left_semi")
        return replace(self, messages=messages, chats=chats)


def sum_message_counts(tally: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum a tally's ``message_count`` by ``chat_title`` and the given keys."""
    return tally.groupBy("chat_title", *keys).agg(
        F.expr("sum(message_count) AS message_count")
    )
