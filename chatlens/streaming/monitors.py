"""Live tables maintained by streaming queries. Final results are independent of micro-batch boundaries."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.calendar import utc_date, utc_hour
from chatlens.functions.text import KEYWORD_STEMS, contains_any
from chatlens.operators import feeds
from chatlens.operators.conversations import first_message_per_sender, opener_and_reply
from chatlens.operators.coverage import coverage_by_chat, join_chat_names
from chatlens.operators.history import DAY_STARTS_AT, DAYTIME_FROM
from chatlens.schemas import GROUP_HISTORY, QUARANTINE, Table
from chatlens.sources.archive import Archive
from chatlens.streaming.runner import StreamTarget, start_stream

ALLOWED_DELAY = timedelta(hours=72)

LIVE_COVERAGE = Table(
    "live_coverage",
    {
        "id": "bigint",
        "username": "string",
        "min_date": "timestamp",
        "max_date": "timestamp",
        "message_count": "bigint",
        "media_count": "bigint",
        "uploaded_count": "bigint",
    },
    key=("id",),
)

LIVE_MENTIONS = Table(
    "live_mentions",
    {
        "channel_id": "bigint",
        "day": "date",
        "post_count": "bigint",
        "mention_count": "bigint",
    },
    key=("channel_id", "day"),
)

LIVE_SIZES = Table(
    "live_sizes",
    {"chat_id": "bigint", "day": "date", "n_messages": "bigint"},
    key=("day", "chat_id"),
)

COUNTED_MESSAGES = Table(
    "counted_messages",
    {"day": "date", "chat_id": "bigint", "id": "bigint", "send_date": "timestamp"},
    key=("day", "chat_id", "id", "send_date"),
)

_TURN = "struct<send_date: timestamp, id: bigint, sender_user_id: bigint>"

LIVE_OPENINGS = Table(
    "live_openings",
    {"chat_id": "bigint", "day": "date", "opener": _TURN, "reply": _TURN},
    key=("day", "chat_id"),
)


def follow_coverage(
    messages: DataFrame, target: StreamTarget, chats: DataFrame
) -> StreamingQuery:
    """Maintain ``LIVE_COVERAGE`` for the known chats. State is one row per chat."""

    def upsert_batch(archive: Archive, updates_df: DataFrame) -> None:
        archive.commit(upsert={LIVE_COVERAGE: join_chat_names(updates_df, chats)})

    return start_stream(coverage_by_chat(messages), target, upsert_batch, "update")


def follow_mentions(
    posts: DataFrame, target: StreamTarget, stems: Iterable[str] = KEYWORD_STEMS
) -> StreamingQuery:
    """Maintain ``LIVE_MENTIONS``: daily posts per channel, and how many mention a stem in any version.

    Each version emits a ``post`` event, plus a ``mention`` event if it contains a stem. Deduplicating these
    events makes replays idempotent and lets a later edit add a mention.
    """
    versions_df = posts.dropna(subset=["id", "channel_id", "date"]).select(
        "channel_id",
        utc_date("date").alias("day"),
        "id",
        contains_any("message", stems).alias("mentions"),
    )
    event_expr = (
        "explode(IF(mentions, array('post', 'mention'), array('post'))) AS fact"
    )
    events_df = versions_df.selectExpr(
        "channel_id", "day", "id", event_expr
    ).dropDuplicates()
    counts_df = events_df.groupBy("channel_id", "day").agg(
        F.expr("count_if(fact = 'post') AS post_count"),
        F.expr("count_if(fact = 'mention') AS mention_count"),
    )

    def upsert_batch(archive: Archive, updates_df: DataFrame) -> None:
        archive.commit(upsert={LIVE_MENTIONS: updates_df})

    return start_stream(counts_df, target, upsert_batch, "update")


def follow_conversation_sizes(
    records: DataFrame, target: StreamTarget, allowed_delay: timedelta = ALLOWED_DELAY
) -> StreamingQuery:
    """Maintain ``LIVE_SIZES``: distinct group message counts per chat and conversation day, including partial days.

    A record fetched more than ``allowed_delay`` after it was sent is treated as backfill and quarantined as ``late``.
    Lateness is evaluated per record. A watermark would make it depend on micro-batch boundaries, and a single
    bad timestamp could advance the watermark past all other messages.
    """
    is_late = f"unix_micros(fetched_at) - unix_micros(send_date) > {allowed_delay // timedelta(microseconds=1)}"
    checked = feeds.check(records, GROUP_HISTORY, {"late": is_late})
    return start_stream(checked, target, _commit_sizes)


def follow_openings(messages: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain ``LIVE_OPENINGS``: each chat's first daytime message per day and the first from another sender.

    Later batches only need to be compared with those two messages, so the output table also serves as the state.
    """
    daytime_df = messages.where(utc_hour("send_date") >= DAYTIME_FROM)
    turns = daytime_df.select(
        "chat_id",
        utc_date("send_date").alias("day"),
        "send_date",
        "id",
        "sender_user_id",
    )
    return start_stream(turns, target, _commit_openings)


def waiting_times(openings_df: DataFrame) -> DataFrame:
    """Return the starter, start time, responder and response time in whole seconds per ``LIVE_OPENINGS`` row."""
    return openings_df.selectExpr(
        "chat_id",
        "day",
        "opener.sender_user_id AS starter_id",
        "opener.send_date AS started_at",
        "reply.sender_user_id AS responder_id",
        "(unix_micros(reply.send_date) - unix_micros(opener.send_date)) DIV 1000000 AS wait_seconds",
    )


def _commit_sizes(archive: Archive, checked: DataFrame) -> None:
    day = utc_date("send_date", DAY_STARTS_AT).alias("day")
    accepted_df = feeds.get_accepted_records(checked).select(
        day, "chat_id", "id", "send_date"
    )
    day_filter = _min_day_filter(accepted_df)
    counted_df = archive.read(COUNTED_MESSAGES).where(day_filter)
    new_df = archive.scratch.materialize(
        accepted_df.distinct().join(counted_df, accepted_df.columns, "left_anti")
    )
    sizes_df = new_df.groupBy("day", "chat_id").count()
    sizes_df = sizes_df.join(
        archive.read(LIVE_SIZES).where(day_filter), ["day", "chat_id"], "left"
    )
    archive.commit(
        append={COUNTED_MESSAGES: new_df},
        upsert={
            LIVE_SIZES: sizes_df.withColumn(
                "n_messages", F.expr("coalesce(n_messages, 0) + count")
            ),
            QUARANTINE: feeds.get_rejected_records(checked, GROUP_HISTORY),
        },
    )


def _commit_openings(archive: Archive, turns: DataFrame) -> None:
    existing = archive.read(LIVE_OPENINGS).where(_min_day_filter(turns))
    existing = existing.join(
        turns.select("chat_id", "day").distinct(), ["chat_id", "day"], "left_semi"
    )
    candidates = turns.unionByName(
        existing.selectExpr(
            "chat_id", "day", "inline(array_compact(array(opener, reply)))"
        )
    )
    archive.commit(
        upsert={LIVE_OPENINGS: opener_and_reply(first_message_per_sender(candidates))}
    )


def _min_day_filter(batch_df: DataFrame) -> Column:
    """Return a predicate for rows on or after the batch's earliest day.

    A live batch spans only a few days and these tables are sorted by day, so the scan can skip older files.
    """
    return F.col("day") >= F.lit(batch_df.agg(F.min("day")).first()[0])
